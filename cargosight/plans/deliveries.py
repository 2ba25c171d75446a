"""Import workbooks as they are delivered, each content once.

A ledger remembers the name and content of every loaded file. The rows of a delivery, its audit rows, its
report and the ledger become one new version of the tables, so no file is ever half loaded, and a
delivery that is sent again loads nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargosight import schema as S
from cargosight.operators import ingest as IN
from cargosight.operators.changes import DEFAULT_NOW
from cargosight.plans.runs import _full_frame, checkpointed, import_audit, numbered_audit
from cargosight.sources.tables import CrmTables
from cargosight.sources.versions import VersionedTables
from cargosight.sources.workbooks import workbook_rows

IMPORTED = ("customers", "freight_orders", "fees")
REPORT = "delivery INT, source_file STRING, outcome STRING, customers BIGINT, orders BIGINT, fees BIGINT"
SCHEMAS = {name: S.TABLE_SCHEMAS[name] for name in (*IMPORTED, "audit_log")} | {
    "loaded_files": "source_file STRING, content_hash STRING, delivery INT", "delivery_files": REPORT,
    "import_rejects": "source_file STRING, sheet STRING, row_no BIGINT, reason STRING"}


def open_deliveries(tables: CrmTables, dest: str) -> VersionedTables:
    """The versions under ``dest``; the first one is a copy of the stored tables."""
    store = VersionedTables(tables.spark, dest, SCHEMAS)
    if not store.history():
        store.commit(None, added={name: getattr(tables, name) for name in (*IMPORTED, "audit_log")})
    return store


def judge_files(files: DataFrame, readable: DataFrame, profiles: DataFrame, ledger: DataFrame) -> DataFrame:
    """What becomes of each file (``source_file``, ``owner_email``, ``content_hash``), in order of their names.

    The first that applies: ``unreadable``; ``unowned`` (no profile has exactly this e-mail); ``changed`` (loaded before
    under this name, but only with other content); ``known`` (this content was loaded, under any name); ``loaded``.
    """
    emails = profiles.select(F.col("email").alias("owner_email"), F.lit(True).alias("owned")).filter("owner_email IS NOT NULL").distinct()
    names = ledger.select("source_file", F.lit(True).alias("name_known")).distinct()
    same = ledger.select("source_file", "content_hash", F.lit(True).alias("same")).distinct()
    contents = ledger.select("content_hash", F.lit(True).alias("content_known")).distinct()
    judged = (files.join(readable.select("source_file", F.lit(True).alias("readable")).distinct(), "source_file", "left").join(emails, "owner_email", "left")
              .join(names, "source_file", "left").join(same, ["source_file", "content_hash"], "left").join(contents, "content_hash", "left"))
    outcome = (F.when(F.col("readable").isNull(), "unreadable").when(F.col("owned").isNull(), "unowned")
               .when(F.col("name_known") & F.col("same").isNull(), "changed").when(F.col("content_known"), "known"))
    judged = judged.select("source_file", "owner_email", "content_hash", outcome.alias("outcome"))
    # Of new files with the same content, the first one is loaded.
    first = judged.filter("outcome IS NULL").groupBy("content_hash").agg(F.min("source_file").alias("first"))
    fresh = F.when(F.col("source_file") == F.col("first"), "loaded").otherwise("known")
    return judged.join(first, "content_hash", "left").select("source_file", "owner_email", "content_hash", F.coalesce("outcome", fresh).alias("outcome"))


def import_delivery(store: VersionedTables, files: DataFrame, profiles: DataFrame, now=DEFAULT_NOW) -> DataFrame:
    """Load the new workbooks among ``files`` (``source_file``, ``owner_email``, ``content``) and return the report of this delivery.

    A name counts once in a delivery. Rows loaded from files get new ids; rejected rows are listed in ``import_rejects``.
    """
    head = store.version(store.history()[0].number)
    number = store.read(head, "delivery_files").agg(F.coalesce(F.max("delivery"), F.lit(0)) + 1).first()[0]
    files = files.dropDuplicates(["source_file"])
    rows = checkpointed(workbook_rows(files))
    unreadable = rows.filter("sheet IS NULL").select("source_file")
    hashed = files.select("source_file", "owner_email", F.sha2("content", 256).alias("content_hash"))
    judged = checkpointed(judge_files(hashed, hashed.join(unreadable, "source_file", "left_anti"), profiles, store.read(head, "loaded_files")))
    loaded = judged.filter("outcome = 'loaded'")

    starts = {name: store.read(head, name).agg((F.coalesce(F.max("id"), F.lit(0)) + 1).alias("start")) for name in IMPORTED}
    result = IN.import_workbooks(rows.join(loaded.select("source_file"), "source_file", "left_semi"),
                                 loaded.select("source_file", "owner_email"), profiles, starts, cut=checkpointed)
    new = {name: checkpointed(_full_frame(df, name)) for name, df in IN.as_tables(result, now).items()}
    counts = result.loaded_rows.groupBy("source_file").agg(*[F.count(F.when(F.col("kind") == k, 1)).alias(k) for k in ("customers", "orders", "fees")])
    report = checkpointed(judged.join(counts, "source_file", "left").select(
        F.lit(number).alias("delivery"), "source_file", "outcome", *[F.coalesce(k, F.lit(0)).alias(k) for k in ("customers", "orders", "fees")]))
    store.commit(head, added={
        **new, "audit_log": numbered_audit(import_audit(new, now), store.read(head, "audit_log"), profiles), "delivery_files": report,
        "loaded_files": loaded.select("source_file", "content_hash", F.lit(number).alias("delivery")), "import_rejects": result.rejects})
    return report


def import_deliveries(tables: CrmTables, deliveries: list[DataFrame], dest: str) -> DataFrame:
    """Import deliveries in turn into the versions under ``dest``; the reports of all so far."""
    store = open_deliveries(tables, dest)
    for files in deliveries:
        import_delivery(store, files, tables.profiles)
    return store.read(store.version(store.history()[0].number), "delivery_files")
