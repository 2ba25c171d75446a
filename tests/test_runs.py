"""Jobs that write: results land in new locations and read back as computed."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from cargosight import schema as S
from cargosight.operators import access as AC
from cargosight.operators import changes as CH
from cargosight.operators import ingest as IN
from cargosight.operators import reports as R
from cargosight.operators import totals as TO
from cargosight.plans import jobs
from cargosight.plans import runs as RU
from cargosight.sources.tables import CrmTables, table_path
from tests import golden as G


def _small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_change_batch_writes_tables_audit_and_quarantine(spark, tmp_path):
    src, dest = _small_dir(), str(tmp_path / "batch")
    t = CrmTables(spark, src)
    outcomes = RU.run_change_batch(spark, src, dest)
    rows = outcomes.collect()
    assert len(rows) == t.change_event.select("change_id").distinct().count()
    assert {r.outcome for r in rows} <= {"refused", "unknown_record", "rejected", "superseded", "applied"}
    applied = sum(r.outcome == "applied" for r in rows)
    held = spark.read.parquet(os.path.join(dest, "quarantine.parquet"))
    assert held.select("change_id").distinct().count() == len(rows) - applied
    audit = spark.read.parquet(os.path.join(dest, "audit_log.parquet"))
    assert audit.count() >= applied
    start = t.audit_log.agg(F.max("id")).first()[0]
    assert audit.agg(F.min("id")).first()[0] == start + 1
    assert audit.select("id").distinct().count() == audit.count()
    customers = spark.read.parquet(os.path.join(dest, "customers.parquet"))
    assert customers.select("id").distinct().count() == customers.count()
    inserted = sum(r.outcome == "applied" and r.table_name == "customers" and r.action == "INSERT" for r in rows)
    deleted = sum(r.outcome == "applied" and r.table_name == "customers" and r.action == "DELETE" for r in rows)
    assert customers.count() == t.customers.count() + inserted - deleted
    changed = {r.table_name: r for r in spark.read.parquet(os.path.join(dest, "changed_rows.parquet")).collect()}
    assert set(changed) == {"customers", "freight_orders", "fees", "notes"}
    assert (changed["customers"].added, changed["customers"].removed) == (inserted, deleted)
    assert all(r.before + r.added - r.removed == r.after for r in changed.values())


def test_user_sees_only_own_rows_in_reports(spark):
    t = CrmTables(spark, "", {"profiles": G.profiles(spark), "customers": G.customers(spark), "fees": G.fees(spark),
                              "freight_orders": G.orders(spark), "notes": G.notes(spark),
                              "audit_log": spark.createDataFrame([], S.AUDIT_LOG)})

    def ids(user):
        seen = RU.tables_for(t, user)
        return [sorted(r.id for r in getattr(seen, name).collect())
                for name in ("customers", "freight_orders", "fees", "notes")]

    everything = [[1, 2, 3, 4], [1, 2, 3, 4, 5, 6], [1, 2, 3, 4], [1, 2, 3, 4]]
    assert ids("u1") == ids("u2") == everything
    assert ids("u3") == [[1, 3], [1, 3, 5], [1, 2], [1, 2, 4]]
    assert ids("u4") == [[2], [2], [3], [3]]
    assert ids("u5") == ids("nobody") == [[], [], [], []]
    assert RU.first_seller(t) == "u3"


def test_receivables_export_reads_back(spark, tmp_path):
    src, dest = _small_dir(), str(tmp_path / "owed")
    t = CrmTables(spark, src)
    files = RU.run_export_receivables(spark, src, dest).collect()
    owed = R.receivables(t.freight_orders, t.customers)
    back = spark.read.options(**RU.CSV_OPTIONS).schema(owed.schema).csv(dest).select(owed.columns)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, owed.collect()), key=str)
    total = R.receivables_summary(t.freight_orders).first()
    assert (sum(f.rows for f in files), sum(f.owed for f in files)) == (total.orders, total.amount)


def test_replacing_import_refuses_to_empty_the_tables(spark, tmp_path):
    t, src = CrmTables(spark, _small_dir()), str(tmp_path / "src")
    for name in ("raw_sheet", "profiles", "customers", "freight_orders", "fees", "audit_log", "manifest"):
        table = getattr(t, name)
        (table.limit(0) if name == "manifest" else table).write.parquet(table_path(src, name))
    with pytest.raises(ValueError, match="no customer"):
        RU.run_workbook_import(spark, src, str(tmp_path / "next"), "replace")
    assert not os.path.exists(tmp_path / "next")


def test_workbook_import_append_and_replace(spark, tmp_path):
    src = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    t = CrmTables(spark, src)
    report = {r.source_file: r for r in RU.run_workbook_import(spark, src, str(tmp_path / "a"), "append").collect()}
    expected = {r.source_file: r for r in IN.load_report(
        t.raw_sheet, IN.import_workbooks(t.raw_sheet, t.manifest, t.profiles)).collect()}
    assert report == expected
    loaded = sum(r.customers for r in report.values())
    customers = spark.read.parquet(str(tmp_path / "a" / "customers.parquet"))
    assert customers.count() == t.customers.count() + loaded
    assert customers.select("id").distinct().count() == customers.count()
    orders = spark.read.parquet(str(tmp_path / "a" / "freight_orders.parquet"))
    new_orders = orders.join(t.freight_orders.select("id"), "id", "left_anti")
    linked = new_orders.filter(F.col("customer_id").isNotNull()).join(
        customers.select(F.col("id").alias("customer_id")), "customer_id", "left_anti")
    assert linked.count() == 0
    audit = spark.read.parquet(str(tmp_path / "a" / "audit_log.parquet"))
    assert audit.filter(F.col("user_id").isNotNull()).count() == 0
    assert audit.count() == loaded + sum(r.orders + r.fees for r in report.values())
    RU.run_workbook_import(spark, src, str(tmp_path / "r"), "replace")
    replaced = spark.read.parquet(str(tmp_path / "r" / "customers.parquet"))
    assert replaced.count() == loaded
    assert replaced.agg(F.min("id")).first()[0] > t.customers.agg(F.max("id")).first()[0]


def test_per_user_datasets_hold_exactly_the_visible_rows(spark, tmp_path):
    src, dest = _small_dir(), str(tmp_path / "per_user")
    t = CrmTables(spark, src)
    counts = {r.user_id: r for r in RU.run_per_user_datasets(spark, src, dest).collect()}
    written = spark.read.parquet(os.path.join(dest, "freight_orders.parquet"))
    by_user = {r.visible_to: r["count"] for r in written.groupBy("visible_to").count().collect()}
    for user, row in counts.items():
        assert by_user.get(user, 0) == row.orders
    pairs = AC.visible_orders(t.profiles, t.customers, t.freight_orders)
    got = sorted((r.visible_to, r.id) for r in written.select("visible_to", "id").collect())
    assert got == sorted((r.user_id, r.order_id) for r in pairs.collect())
    same = written.filter(F.col("visible_to") == next(iter(counts))).drop("visible_to")
    cols = t.freight_orders.columns
    stored = {r.id: tuple(r) for r in t.freight_orders.select(*cols).collect()}
    for r in same.select(*cols).collect():
        assert tuple(r) == stored[r.id]


def test_per_user_datasets_write_rows_for_one_user_at_a_time(spark, tmp_path, monkeypatch):
    src, dest, plans, parquet = str(tmp_path / "crm"), str(tmp_path / "per_user"), [], DataFrameWriter.parquet
    everyone = G.profiles(spark)
    # Made-up tables in which every user stands twice.
    tables = {"profiles": everyone.unionByName(everyone), "customers": G.customers(spark), "freight_orders": G.orders(spark), "fees": G.fees(spark), "notes": G.notes(spark)}
    for name, rows in tables.items():
        rows.write.parquet(table_path(src, name))
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, *a, **b: plans.append(self._df._jdf.queryExecution().toString()) or parquet(self, *a, **b))
    RU.run_per_user_datasets(spark, src, dest)
    # Rows multiplied by users would have to be sorted by user in every task that writes them.
    assert len(plans) > 4 and not any("explode" in plan for plan in plans)
    t = CrmTables(spark, src)
    seen = {"customers": AC.visible_customers(t.profiles, t.customers), "freight_orders": AC.visible_orders(t.profiles, t.customers, t.freight_orders),
            "fees": AC.visible_fees(t.profiles, t.customers, t.freight_orders, t.fees), "notes": AC.visible_notes(t.profiles, t.customers, t.notes)}
    for name, pairs in seen.items():
        written = spark.read.parquet(table_path(dest, name)).select("visible_to", "id")
        assert sorted(map(tuple, written.collect())) == sorted(map(tuple, pairs.collect())), name


def test_export_round_trip(spark, tmp_path):
    src, dest = _small_dir(), str(tmp_path / "export")
    t = CrmTables(spark, src)
    counts = {(r.owner_id, r.month): r.rows for r in RU.run_export_order_lists(spark, src, dest).collect()}
    listed = R.order_list(t.freight_orders, t.customers)
    written = RU.order_list_files(t.freight_orders, t.customers).drop("owner_id", "month").schema
    back = spark.read.options(**RU.CSV_OPTIONS).schema(written).csv(dest)
    assert back.count() == sum(counts.values())
    # Every column of every row reads back as it was; positions count within a file.
    columns = [c for c in listed.columns if c != "seq"]
    assert sorted(map(tuple, back.select(columns).collect()), key=str) == sorted(map(tuple, listed.select(columns).collect()), key=str)


def _changes(t):
    e = t.change_event
    return {
        "insert_customers": CH.insert_customers(e, t.customers, t.profiles), "update_customers": CH.update_customers(e, t.customers),
        "delete_customers": CH.delete_customers(e, t.customers, t.notes, t.freight_orders), "insert_orders": CH.insert_orders(e, t.freight_orders),
        "apply_order_edits": CH.apply_order_edits(e, t.freight_orders), "delete_orders": CH.delete_orders(e, t.freight_orders, t.fees),
        "purge_junk_orders": CH.purge_junk_orders(t.freight_orders, t.fees), "move_stages": CH.move_stages(e, t.customers),
        "insert_notes": CH.insert_notes(e, t.notes), "set_notes_done": CH.set_notes_done(e, t.notes),
        "note_updates": CH.note_updates(e, t.notes), "fee_changes": CH.fee_changes(e, t.fees)}


def test_held_events_and_next_versions_are_written(spark, tmp_path):
    t = CrmTables(spark, _small_dir())
    allowed = AC.authorize_changes(t.change_event, t.profiles, t.customers, t.freight_orders, t.fees, t.notes)
    RU.write_held(t.change_event, allowed, "NOT allowed", str(tmp_path))
    assert spark.read.parquet(table_path(str(tmp_path), "quarantine")).count() == allowed.filter("NOT allowed").count()
    # A made-up roster in three files: the last row by file name, then line, wins.
    for i, role in enumerate(["sales", "director", "accountant"]):
        spark.createDataFrame([("n@x", f"N{i}", role)], S.ROSTER).coalesce(1).write.parquet(str(tmp_path / "crm" / "roster.parquet" / f"part={i}"))
    t.profiles.write.parquet(str(tmp_path / "crm" / "profiles.parquet"))
    merged = jobs.upsert_profiles(spark, str(tmp_path / "crm"))
    assert merged.filter("email = 'n@x'").first().full_name == "N2"


def _one_edit(spark):
    """Made-up tables with a single edit, of order 1."""
    return CrmTables(spark, "", {
        "profiles": G.profiles(spark), "customers": G.customers(spark), "fees": G.fees(spark), "freight_orders": G.orders(spark), "notes": G.notes(spark),
        "audit_log": spark.createDataFrame([], S.AUDIT_LOG), "change_event": G.events(spark, [(1, "u1", "orders", "UPDATE", "1", ["goods"], {"goods": "Gạo"}, 0)])})


def test_batch_stores_only_touched_rows(spark):
    t, stored = _one_edit(spark), []
    RU.apply_change_batch(t, cut=lambda rows: stored.append(rows) or RU.checkpointed(rows))
    orders = [rows for rows in stored if "order_code" in rows.columns]
    assert orders and all([r.id for r in rows.collect()] == [1] for rows in orders)


def test_batch_row_counts_equal_those_of_whole_tables(spark):
    t = _one_edit(spark)
    batch = RU.batch_changes(t)
    whole = RU.changed_row_counts(t, t.with_tables(**batch.tables()))
    assert sorted(map(tuple, RU.batch_row_counts(t, batch).collect())) == sorted(map(tuple, whole.collect()))


def test_totals_after_a_batch_read_the_feed_and_other_rows_once_for_each_purpose(spark):
    priced = G.events(spark, [(1, "u1", "orders", "UPDATE", "1", ["revenue"], {"revenue": 999}, 0)])
    t, read = _one_edit(spark).with_tables(change_event=priced), {name: spark.sparkContext.accumulator(0) for name in ("change_event", "freight_orders")}
    sizes = {name: getattr(t, name).count() for name in read}

    def counted(name):
        def count(batches, total=read[name]):
            for batch in batches:
                total.add(batch.num_rows)
                yield batch
        return getattr(t, name).mapInArrow(count, getattr(t, name).schema)

    watched = t.with_tables(**{name: counted(name) for name in read})
    batch = RU.batch_changes(watched)
    assert read["change_event"].value <= 5 * sizes["change_event"]  # to judge, check, reject, list and apply
    stored = RU.checkpointed(TO.report_totals(t.customers, t.freight_orders, t.fees))
    before, after, rest = (watched.with_tables(**rows) for rows in (batch.before, batch.after, batch.rest))
    moved = TO.moved_totals(stored, before, after, batch.audit, RU.checkpointed, rest).collect()
    assert read["freight_orders"].value <= 5 * sizes["freight_orders"]  # to judge, look up, check and edit, and for the totals
    whole = TO.moved_totals(stored, t, t.with_tables(**batch.tables()), batch.audit)
    assert moved and sorted(map(tuple, moved)) == sorted(map(tuple, whole.collect()))
