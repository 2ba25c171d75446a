"""Jobs that write: bulk changes, the change batch, the workbook import, per-user
datasets and order-list exports.

Every job writes its results to new locations under ``dest`` and never over its
inputs; the audit trail is only ever appended to. Where an output is read again
by a later step of the same job, it is written first and read back, which cuts
the lineage and lets a lost executor recompute from the written files.
"""

from __future__ import annotations

import datetime as dt
import functools
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargosight import schema as S
from cargosight.functions.clock import instant
from cargosight.operators import access as AC
from cargosight.operators import audit as AU
from cargosight.operators import changes as CH
from cargosight.operators import customers as CU
from cargosight.operators import followups as FO
from cargosight.operators import ingest as IN
from cargosight.operators import reports as R
from cargosight.operators import totals as TO
from cargosight.operators.sequence import dense_sequence
from cargosight.session import ensure_checkpoint_dir
from cargosight.sources.tables import CrmTables, table_path
from cargosight.sources.workbooks import workbook_rows

#: For writing exports and for reading them back: outer spaces, line breaks, quotes and nulls are kept.
CSV_OPTIONS = {
    "header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
    "nullValue": "\\N", "escape": '"', "multiLine": True,
}

AUDIT_LOG_COLUMNS = ("id", "user_id", "user_email", "table_name", "action", "record_id", "old_row", "new_row",
                     "changed_at")


def _path(dest: str, name: str) -> str:
    """Where a job writes a table: ``<dest>/<name>.parquet``, so a destination folder
    can be read back as a whole with ``CrmTables(spark, dest)``."""
    return table_path(dest, name)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write one table version as Parquet. The default refuses to overwrite anything."""
    df.write.mode(mode).parquet(path)


def numbered_audit(new_rows: DataFrame, audit_log: DataFrame | None, profiles: DataFrame) -> DataFrame:
    """Audit rows with the acting user's e-mail and ids continuing after the trail's
    largest id, increasing in (changed_at, step if given, table, record, action) order."""
    emails = profiles.select(F.col("id").alias("user_id"), F.col("email").alias("user_email"))
    rows = new_rows.join(emails, "user_id", "left")
    start = (audit_log.agg((F.coalesce(F.max("id"), F.lit(0)) + 1).alias("start"))
             if audit_log is not None else 1)
    steps = [c for c in ("step",) if c in new_rows.columns]
    order = [F.col(c) for c in ("changed_at", *steps, "table_name", "record_id", "action")]
    order.append(F.xxhash64("old_row", "new_row"))
    return dense_sequence(rows, order, "id", start).select(*AUDIT_LOG_COLUMNS)


def append_audit(new_rows: DataFrame, audit_log: DataFrame | None, profiles: DataFrame, audit_dir: str) -> None:
    """Append audit rows to the trail folder; earlier rows are never rewritten."""
    numbered_audit(new_rows, audit_log, profiles).write.mode("append").parquet(audit_dir)


def write_change(result: CH.ChangeResult, tables: CrmTables, dest: str, audit_dir: str | None = None) -> DataFrame:
    """Write a change's next table versions to ``dest/<table>`` and append its audit rows."""
    for name, df in result.tables.items():
        write_table(df, _path(dest, CH_TABLE_FILES.get(name, name)))
    if result.audit is not None:
        append_audit(result.audit, tables.audit_log, tables.profiles, audit_dir or _path(dest, "audit_log"))
    return result.report


CH_TABLE_FILES = {"orders": "freight_orders"}


def write_next(rows: DataFrame, dest: str, name: str) -> DataFrame:
    """Write a table's next version to ``dest`` and return it as written."""
    write_table(rows, _path(dest, name))
    return rows.sparkSession.read.schema(rows.schema).parquet(_path(dest, name))


def write_held(events: DataFrame, judged: DataFrame, held: str, dest: str) -> DataFrame:
    """Write the events whose judgement (a row of ``judged``) meets the condition ``held``, once each; return all judgements."""
    held_ids = judged.filter(held).select("change_id").distinct()
    write_table(events.dropDuplicates(["change_id"]).join(held_ids, "change_id", "left_semi"), _path(dest, "quarantine"))
    return judged


# --- the change batch ----------------------------------------------------------------------

def change_outcomes(t: CrmTables, events: DataFrame | None = None) -> DataFrame:
    """Outcome of every distinct change: refused, unknown_record, rejected, superseded or applied.

    Tables are judged as they were before the batch.
    """
    events = events if events is not None else t.change_event
    ev = events.dropDuplicates(["change_id"]).select("change_id", "table_name", "action")
    allowed = AC.authorize_changes(events, t.profiles, t.customers, t.freight_orders, t.fees, t.notes, checkpointed)
    issues = CH.validate_change_batch(events, t.customers, t.freight_orders, t.fees, t.notes, t.profiles, checkpointed)
    flags = issues.groupBy("change_id").agg(
        F.max((F.col("issue") == "unknown_record").cast("int")).alias("__unknown"),
        F.max((F.col("issue") == "superseded").cast("int")).alias("__superseded"))
    rejected = CH.insert_rejected(events).withColumn("__rejected", F.lit(1))
    joined = ev.join(allowed, "change_id", "left").join(flags, "change_id", "left").join(rejected, "change_id", "left")
    outcome = (F.when(~F.coalesce(F.col("allowed"), F.lit(False)), F.lit("refused"))
               .when(F.col("__unknown") == 1, F.lit("unknown_record"))
               .when(F.col("__rejected") == 1, F.lit("rejected"))
               .when(F.col("__superseded") == 1, F.lit("superseded"))
               .otherwise(F.lit("applied")))
    return joined.select("change_id", "table_name", "action", outcome.alias("outcome"))


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise a frame in the session's shared checkpoint folder, cutting its lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


@dataclass
class BatchResult:
    """What became of a batch's events, the rows it may have touched as they were and as they are now, all other rows, and audit rows."""
    outcomes: DataFrame
    before: dict[str, DataFrame]
    after: dict[str, DataFrame]
    rest: dict[str, DataFrame]
    audit: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        """The next version of every table."""
        return {name: rows.unionByName(self.after[name]) for name, rows in self.rest.items()}


def apply_change_batch(t: CrmTables, now=CH.DEFAULT_NOW, events: DataFrame | None = None,
                       cut=checkpointed):
    """Apply the applied events of a batch (see ``batch_changes``): (outcomes, next tables, audit rows)."""
    result = batch_changes(t, now, events, cut)
    return result.outcomes, result.tables(), result.audit


def batch_changes(t: CrmTables, now=CH.DEFAULT_NOW, events: DataFrame | None = None, cut=checkpointed) -> BatchResult:
    """Apply the applied events of a batch to the rows that they touch; the other rows are neither shuffled nor stored.

    Inserts and edits come first, deletions last: cascades then reach rows that the batch
    added, and no new row takes the id of a deleted one. There is one audit row per applied
    event and per cascaded change; ``step`` keeps the order of several changes to one
    record. ``cut`` materialises the touched rows at the start, before the deletions and at
    the end, so a lost executor redoes one half, and the rows that each step edits, so its audit rows don't repeat the work.
    """
    events = events if events is not None else t.change_event
    outcomes = cut(change_outcomes(t, events))
    applied = cut(events.dropDuplicates(["change_id"]).join(
        outcomes.filter(F.col("outcome") == "applied").select("change_id"), "change_id", "left_semi"))
    # The (table, action) kinds present: at most twelve, so reading them is bounded.
    kinds = {(r.table_name, r.action) for r in applied.select("table_name", "action").distinct().collect()}
    touched, rest = CH.split_touched(applied, {name: getattr(t, name) for name in ("customers", "freight_orders", "fees", "notes")})
    before = {name: cut(rows) for name, rows in touched.items()}
    tables = dict(before)
    changed: set[str] = set()
    audits = []

    def step(result: CH.ChangeResult) -> None:
        audits.append(result.audit.withColumn("step", F.lit(len(audits))))
        tables.update(result.tables)
        changed.update(result.tables)

    def store() -> None:
        tables.update({name: cut(tables[name]) for name in sorted(changed)})
        changed.clear()

    if ("customers", "INSERT") in kinds:
        step(CH.insert_customers(applied, tables["customers"], t.profiles, now, t.customers))
    if ("customers", "UPDATE") in kinds:
        step(CH.update_customers(applied, tables["customers"], now, with_stage=True, cut=cut))
    if ("orders", "INSERT") in kinds:
        step(CH.insert_orders(applied, tables["freight_orders"], now, t.freight_orders))
    if ("orders", "UPDATE") in kinds:
        step(CH.apply_order_edits(applied, tables["freight_orders"], now, log_all=True, cut=cut))
    if any(table == "fees" for table, _ in kinds):
        step(CH.fee_changes(applied, tables["fees"], now, t.fees, cut))
    if ("notes", "INSERT") in kinds:
        step(CH.insert_notes(applied, tables["notes"], now, t.notes))
    if ("notes", "UPDATE") in kinds:
        step(CH.edit_notes(applied, tables["notes"], now, cut))
    store()
    if ("notes", "DELETE") in kinds:
        step(CH.delete_rows(applied, tables["notes"], "notes", S.NOTES, now, cut))
    if ("orders", "DELETE") in kinds:
        step(CH.delete_orders(applied, tables["freight_orders"], tables["fees"], now, cut))
    if ("customers", "DELETE") in kinds:
        step(CH.delete_customers(applied, tables["customers"], tables["notes"], tables["freight_orders"], now, cut))
    store()
    if not audits:
        return BatchResult(outcomes, before, tables, rest, t.audit_log.limit(0).select(*CH.AUDIT_COLUMNS, F.lit(0).alias("step")))
    return BatchResult(outcomes, before, tables, rest, cut(functools.reduce(DataFrame.unionByName, audits)))


def run_change_batch(spark: SparkSession, src: str, dest: str, now=CH.DEFAULT_NOW,
                     audit_dir: str | None = None) -> DataFrame:
    """Validate, authorise, apply, stamp and audit a change batch; write every table to
    ``dest``, the events not applied to ``dest/quarantine``, the faults found in any event
    to ``dest/change_issues``, the rows changed per table to ``dest/changed_rows``, and
    return the per-event outcomes (read back from what was written)."""
    t = CrmTables(spark, src)
    batch = batch_changes(t, now)
    write_table(batch.outcomes, _path(dest, "change_outcomes"))
    written = spark.read.parquet(_path(dest, "change_outcomes"))
    held = t.change_event.join(written.filter(F.col("outcome") != "applied").select("change_id", "outcome"),
                               "change_id", "inner")
    write_table(held, _path(dest, "quarantine"))
    write_table(CH.validate_change_batch(t.change_event, t.customers, t.freight_orders, t.fees, t.notes, t.profiles, checkpointed),
                _path(dest, "change_issues"))
    for name, df in batch.tables().items():
        write_table(df, _path(dest, name))
    append_audit(batch.audit, t.audit_log, t.profiles, audit_dir or _path(dest, "audit_log"))
    write_table(batch_row_counts(t, batch), _path(dest, "changed_rows"))
    return written


def changed_row_counts(before: CrmTables, after: CrmTables) -> DataFrame:
    """Per table, the rows of two versions and how many were added, removed or changed.

    Rows are matched by id; one that differs only in ``updated_at`` did not change.
    Only ids and digests of the rows are shuffled.
    """
    options = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
    parts = []
    for name in ("customers", "freight_orders", "fees", "notes"):
        compared = [c for c in S.column_names(S.TABLE_SCHEMAS[name]) if c != "updated_at"]
        digest, none = F.sha2(F.to_json(F.struct(*compared), options), 256), F.lit(None).cast("string")
        versions = getattr(before, name).select("id", digest.alias("old"), none.alias("new")).unionByName(
            getattr(after, name).select("id", none.alias("old"), digest.alias("new")))
        rows = versions.groupBy("id").agg(F.max("old").alias("old"), F.max("new").alias("new"))
        parts.append(rows.agg(
            F.count("old").alias("before"), F.count("new").alias("after"),
            R.count_where(F.col("old").isNull()).alias("added"), R.count_where(F.col("new").isNull()).alias("removed"),
            R.count_where(F.col("old") != F.col("new")).alias("changed"),
        ).select(F.lit(name).alias("table_name"), "*"))
    return functools.reduce(DataFrame.unionByName, parts)


def batch_row_counts(t: CrmTables, batch: BatchResult) -> DataFrame:
    """``changed_row_counts`` of the tables before and after a batch, from the rows that it may have touched."""
    touched = changed_row_counts(t.with_tables(**batch.before), t.with_tables(**batch.after))
    rows = functools.reduce(DataFrame.unionByName, [
        getattr(t, name).select("id").distinct().agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows") for name in batch.before])
    return touched.join(rows, "table_name").select(
        "table_name", F.col("rows").alias("before"), (F.col("rows") + F.col("added") - F.col("removed")).alias("after"), "added", "removed", "changed")


def run_changed_totals(spark: SparkSession, src: str, dest: str, totals: str | None = None, now=CH.DEFAULT_NOW) -> DataFrame:
    """Apply the change batch and bring the report totals up to date; return every figure that moved.

    ``totals`` is the table of totals that the last batch left; without one they are counted. Those after this batch
    go to ``dest/report_totals`` for the next.
    """
    t = CrmTables(spark, src)
    batch = batch_changes(t, now)
    stored = spark.read.parquet(totals) if totals else write_next(TO.report_totals(t.customers, t.freight_orders, t.fees), dest, "totals_before")
    before, after, rest = (t.with_tables(**rows) for rows in (batch.before, batch.after, batch.rest))
    moved = write_next(TO.moved_totals(stored, before, after, batch.audit, checkpointed, rest), dest, "moved_totals")
    write_table(TO.next_totals(stored, moved), _path(dest, "report_totals"))
    return moved


# --- the workbook import -------------------------------------------------------------------

def run_workbook_import(spark: SparkSession, src: str, dest: str, mode: str = "append",
                        now: dt.datetime = CH.DEFAULT_NOW, audit_dir: str | None = None) -> DataFrame:
    """Import the workbooks of ``src/raw_sheet`` into new table versions under ``dest``.

    Every file is validated (owner known, rows typed and linked) before anything is
    written. ``append`` adds to the existing tables; ``replace`` swaps them whole, and
    refuses when no customer can be loaded. New ids follow the largest existing one in
    both modes, so notes and audit rows never point at strangers. Rejected rows go to ``dest/import_rejects`` and
    each inserted row gets an audit row with a null user. Returns the per-file report.
    """
    if mode not in ("append", "replace"):
        raise ValueError("mode must be 'append' or 'replace'")
    t = CrmTables(spark, src)
    starts = {name: getattr(t, name).agg((F.coalesce(F.max("id"), F.lit(0)) + 1).alias("start"))
              for name in ("customers", "freight_orders", "fees")}
    result = IN.import_workbooks(t.raw_sheet, t.manifest, t.profiles, starts, cut=checkpointed)
    if mode == "replace" and result.kept["customers"].isEmpty():
        raise ValueError("no customer can be loaded from these workbooks, so the tables are not replaced")
    # Validate first: the loaded rows and rejects are written to a staging folder and
    # read back, so the table writes below all see the same, complete import.
    staged = f"{dest.rstrip('/')}/_staged"
    new = IN.as_tables(result, now)
    for name, df in new.items():
        write_table(_full_frame(df, name), _path(staged, name))
    write_table(result.rejects, _path(dest, "import_rejects"))
    loaded = {name: spark.read.schema(S.TABLE_SCHEMAS[name]).parquet(_path(staged, name)) for name in new}
    for name, df in loaded.items():
        out = getattr(t, name).unionByName(df) if mode == "append" else df
        write_table(out, _path(dest, name))
    append_audit(import_audit(loaded, now), t.audit_log, t.profiles, audit_dir or _path(dest, "audit_log"))
    return IN.load_report(t.raw_sheet, result)


def import_audit(loaded: dict[str, DataFrame], now) -> DataFrame:
    """An audit row without a user for each imported row."""
    return functools.reduce(DataFrame.unionByName, [
        df.select(F.lit(None).cast("string").alias("user_id"), F.lit("orders" if name == "freight_orders" else name).alias("table_name"),
                  F.lit("INSERT").alias("action"), F.col("id").cast("string").alias("record_id"),
                  F.lit(None).cast("string").alias("old_row"), CH.image(df, S.TABLE_SCHEMAS[name]).alias("new_row"),
                  instant(now).alias("changed_at"))
        for name, df in loaded.items()])


def _full_frame(df: DataFrame, name: str) -> DataFrame:
    return df.select(*CH._full_columns(df, S.TABLE_SCHEMAS[name]))


# --- per-user datasets and exports ----------------------------------------------------------

def run_per_user_datasets(spark: SparkSession, src: str, dest: str) -> DataFrame:
    """Write each user's visible customers, orders, fees and notes (full rows, unchanged)
    under ``dest/<table>/visible_to=<user id>/`` and return the per-user row counts.

    The partition column is ``visible_to`` because notes carry their own ``user_id``
    (the author). A user who sees everything gets a plain copy of each table: a task that wrote
    for several of them at once would have to sort all of their rows first."""
    t = CrmTables(spark, src)
    datasets = {
        "customers": AC.visible_customers(t.profiles, t.customers, whole=True, own_only=True),
        "freight_orders": AC.visible_orders(t.profiles, t.customers, t.freight_orders, whole=True, own_only=True),
        "fees": AC.visible_fees(t.profiles, t.customers, t.freight_orders, t.fees, whole=True, own_only=True),
        "notes": AC.visible_notes(t.profiles, t.customers, t.notes, whole=True, own_only=True),
    }
    viewers = [r.user_id for r in AC.role_flags(t.profiles).filter("sees_all").select("user_id").collect()]
    for name, rows in datasets.items():
        rows.write.mode("errorifexists").partitionBy("visible_to").parquet(_path(dest, name))
        for viewer in viewers:
            getattr(t, name).withColumn("visible_to", F.lit(viewer)).write.mode("append").partitionBy("visible_to").parquet(_path(dest, name))
    return AC.visible_counts(t.profiles, t.customers, t.freight_orders, t.fees, t.notes)


def order_list_files(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """The default order list with the file each order goes to: (owner of its customer, month)."""
    listed = R.order_list(orders, customers)
    owners = orders.select("id", "customer_id").join(
        customers.select(F.col("id").alias("customer_id"), "owner_id"), "customer_id", "left").select("id", "owner_id")
    return listed.join(owners, "id", "left").withColumn("month", F.trunc("order_date", "month"))


def run_export_order_lists(spark: SparkSession, src: str, dest: str) -> DataFrame:
    """Write the order list as CSV, one folder per owner and month, with a header line
    and no index column; return the rows written per file."""
    t = CrmTables(spark, src)
    files = order_list_files(t.freight_orders, t.customers)
    out = files.withColumn("month", F.date_format("month", "yyyy-MM-dd"))
    # One owner may hold a large share of orders: rebalancing splits hot (owner, month)
    # partitions over several tasks; each file is in list order.
    (out.hint("rebalance", "owner_id", "month").sortWithinPartitions("seq")
     .write.mode("errorifexists").partitionBy("owner_id", "month").options(**CSV_OPTIONS).csv(dest))
    written = spark.read.schema(files.schema).options(**CSV_OPTIONS).csv(dest)
    return written.groupBy("owner_id", "month").agg(F.count(F.lit(1)).alias("rows"))


EXPORT_ORDER_LISTS_SQL = """
SELECT c.owner_id, CAST(date_trunc('month', o.order_date) AS DATE) AS month, CAST(COUNT(*) AS BIGINT) AS rows
FROM freight_orders o LEFT JOIN customers c ON c.id = o.customer_id
WHERE o.order_date IS NOT NULL GROUP BY 1, 2
"""


def run_export_receivables(spark: SparkSession, src: str, dest: str) -> DataFrame:
    """Write the orders still owed as CSV, one folder per owner of the customer (one for
    those without an owner), and return the orders and amount written per owner."""
    t = CrmTables(spark, src)
    owners = t.customers.select(F.col("id").alias("customer_id"), "customer_name", "owner_id")
    owed = t.freight_orders.filter(R.is_owed()).join(owners, "customer_id", "left").select(
        *R.RECEIVABLE_COLUMNS, "owner_id")
    (owed.hint("rebalance", "owner_id").write.mode("errorifexists").partitionBy("owner_id")
     .options(**CSV_OPTIONS).csv(dest))
    written = spark.read.schema(owed.schema).options(**CSV_OPTIONS).csv(dest)
    return written.groupBy("owner_id").agg(F.count(F.lit(1)).alias("rows"), R.sum0("revenue").alias("owed"))


EXPORT_RECEIVABLES_SQL = """
SELECT c.owner_id, COUNT(*) AS rows, CAST(COALESCE(SUM(o.revenue), 0) AS DECIMAL(30,4)) AS owed
FROM freight_orders o LEFT JOIN customers c ON c.id = o.customer_id
WHERE COALESCE(contains(lower(o.payment_status), 'chưa'), false)
   OR COALESCE(contains(lower(o.debt_note), 'chưa'), false)
GROUP BY 1
"""


# --- reports for one user ---------------------------------------------------------------------

def tables_for(t: CrmTables, user_id: str | None) -> CrmTables:
    """The tables cut down to the rows that one user sees, so that any report runs on them.

    Reads one row back, the user's role. An unknown user sees nothing.
    """
    role = AC.role_flags(t.profiles).filter(F.col("user_id") == F.lit(user_id)).head()
    if role is not None and role.sees_all:
        return t
    own = F.col("owner_id") == F.lit(user_id if role is not None else None)

    def linked(rows: DataFrame, key: str, parents: DataFrame) -> DataFrame:
        return rows.join(parents.select(F.col("id").alias(key)), key, "left_semi").select(*rows.columns)

    customers = t.customers.filter(own)
    orders = linked(t.freight_orders, "customer_id", customers)
    return t.with_tables(customers=customers, freight_orders=orders, fees=linked(t.fees, "order_id", orders),
                         notes=linked(t.notes, "customer_id", customers), audit_log=t.audit_log.filter(F.lit(False)))


def first_seller(t: CrmTables) -> str | None:
    """The smallest id of a user in sales who owns a customer."""
    owners = t.customers.select(F.col("owner_id").alias("id"))
    return t.profiles.filter(F.col("role") == "sales").join(owners, "id", "left_semi").agg(F.min("id")).head()[0]


def run_user_reports(spark: SparkSession, src: str, dest: str, user_id: str | None = None) -> DataFrame:
    """Write every report page for one user (by default ``first_seller``) to
    ``dest/<report>.parquet``, from only the rows that the user sees, and return the
    records that each report shows."""
    t = CrmTables(spark, src)
    seen = tables_for(t, user_id if user_id is not None else first_seller(t))
    reports = {
        "customers": ("id", seen.customers),
        "orders": ("id", R.order_list(seen.freight_orders, seen.customers)),
        "stages": ("customer_id", CU.stage_board(seen.customers)),
        "shipments": ("id", R.shipment_eta(seen.freight_orders, seen.customers)),
        "receivables": ("id", R.receivables(seen.freight_orders, seen.customers)),
        "followups": ("id", FO.open_followups(seen.notes, seen.customers)),
        "changes": ("id", AU.recent_changes(seen.audit_log)),
    }
    write_table(R.dashboard_kpis(seen.freight_orders, seen.customers), _path(dest, "dashboard_kpis"))
    shown = []
    for name, (key, report) in reports.items():
        write_table(report, _path(dest, name))
        shown.append(spark.read.schema(report.schema).parquet(_path(dest, name)).select(
            F.lit(name).alias("report"), F.col(key).alias("record_id")))
    return functools.reduce(DataFrame.unionByName, shown)


# --- workbook files ------------------------------------------------------------------------------

def run_read_workbooks(spark: SparkSession, src: str, dest: str) -> DataFrame:
    """Read the workbook files of ``src/workbook`` and write what the import needs to
    ``dest``: ``raw_sheet`` and ``manifest``, and the names of ``unreadable_files``.
    Returns the sheet rows."""
    files = CrmTables(spark, src).workbook
    rows = checkpointed(workbook_rows(files))
    write_table(rows.filter(F.col("sheet").isNotNull()), _path(dest, "raw_sheet"))
    write_table(rows.filter(F.col("sheet").isNull()).select("source_file"), _path(dest, "unreadable_files"))
    write_table(files.select("source_file", "owner_email"), _path(dest, "manifest"))
    return CrmTables(spark, dest).raw_sheet
