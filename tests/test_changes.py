"""Bulk change operators on hand-made rows, plus laws (idempotence, audit replay).

Every table row and change request here is invented for the test.
"""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cargosight import schema as S
from cargosight.operators import changes as CH
from tests import golden as G

NOW = dt.datetime(2025, 1, 1)


@pytest.fixture(scope="module")
def crm(spark):
    return {"profiles": G.profiles(spark), "customers": G.customers(spark), "orders": G.orders(spark),
            "fees": G.fees(spark), "notes": G.notes(spark)}


def test_insert_customers_defaults_owner_and_rejects(spark, crm):
    ev = G.events(spark, [
        (1, "u3", "customers", "INSERT", None, [], {"customer_name": "Mới", "company": "  ", "stage": "",
                                                    "owner_id": "u4", "remarks": " giữ "}, 0),
        (2, "u1", "customers", "INSERT", None, [], {"customer_name": "Giao", "owner_id": "u4"}, 1),
        (3, "u1", "customers", "INSERT", None, [], {"customer_name": "   ", "owner_id": "u4"}, 2),
        (1, "u3", "customers", "INSERT", None, [], {"customer_name": "Mới", "company": "  ", "stage": "",
                                                    "owner_id": "u4", "remarks": " giữ "}, 0),
    ])
    res = CH.insert_customers(ev, crm["customers"], crm["profiles"], NOW)
    rows = {r.change_id: r for r in res.report.collect()}
    assert set(rows) == {1, 2}
    assert (rows[1].owner_id, rows[1].company, rows[1].stage, rows[1].remarks) == ("u3", None, "Tiềm năng", " giữ ")
    assert rows[2].owner_id == "u4"
    assert {rows[1].id, rows[2].id} == {5, 6}
    assert res.tables["customers"].count() == 6
    assert res.audit.count() == 2


def test_update_customers_explicit_null_and_empty(spark, crm):
    ev = G.events(spark, [
        (1, "u3", "customers", "UPDATE", "1", ["company", "email"], {"id": 1, "company": "A", "email": "e"}, 0),
        (2, "u3", "customers", "UPDATE", "1", ["company"], {"id": 1, "company": None}, 5),
        (3, "u3", "customers", "UPDATE", "3", ["phone"], {"id": 3, "phone": ""}, 0),
        (4, "u3", "customers", "UPDATE", "99", ["phone"], {"id": 99, "phone": "1"}, 0),
    ])
    res = CH.update_customers(ev, crm["customers"], NOW)
    rows = {r.id: r for r in res.report.collect()}
    assert len(rows) == 4
    assert (rows[1].company, rows[1].email, rows[1].updated_at) == (None, "e", NOW)
    assert (rows[3].phone, rows[3].updated_at) == ("", NOW)
    assert rows[2].updated_at == G.T0
    assert res.audit.count() == 2


def test_delete_customer_cascades(spark, crm):
    ev = G.events(spark, [(1, "u1", "customers", "DELETE", "1", [], None, 0),
                          (2, "u1", "customers", "DELETE", "77", [], None, 0)])
    res = CH.delete_customers(ev, crm["customers"], crm["notes"], crm["orders"], NOW)
    assert [(r.customer_id, r.notes_removed, r.orders_unlinked) for r in res.report.collect()] == [(1, 2, 1)]
    orders = {r.id: r for r in res.tables["freight_orders"].collect()}
    assert orders[1].customer_id is None and orders[1].updated_at == NOW
    assert sorted(r.id for r in res.tables["notes"].collect()) == [3, 4]
    assert res.audit.count() == 4
    unlinked = res.audit.filter("table_name = 'orders'").first()
    assert json.loads(unlinked.old_row)["customer_id"] == 1
    assert json.loads(unlinked.new_row)["customer_id"] is None
    assert json.loads(unlinked.new_row)["updated_at"].startswith("2025-01-01")
    impact = {r.customer_id: r.orders for r in CH.delete_impact(ev, crm["orders"]).collect()}
    assert impact == {1: 1, 77: 0}


def test_insert_orders_form_rule(spark, crm):
    ev = G.events(spark, [
        (1, "u3", "orders", "INSERT", None, [], {"customer_id": 3, "cost": 0, "revenue": 0, "profit": 9}, 0),
        (2, "u3", "orders", "INSERT", None, [], {"customer_id": 3, "cost": 100, "revenue": None, "goods": " "}, 1),
        (3, "u3", "orders", "INSERT", None, [], {"customer_id": None, "cost": 1}, 2),
        (4, "u3", "orders", "INSERT", None, [], {"customer_id": 3, "cost": -1}, 3),
    ])
    rows = {r.change_id: r for r in CH.insert_orders(ev, crm["orders"], NOW).report.collect()}
    assert set(rows) == {1, 2}
    assert (rows[1].cost, rows[1].revenue, rows[1].profit) == (None, None, None)
    assert (rows[2].cost, rows[2].revenue, rows[2].profit, rows[2].goods) == (Decimal(100), None, Decimal(-100), None)


def test_apply_order_edits_patches_only_real_changes(spark, crm):
    ev = G.events(spark, [
        (1, "u3", "orders", "UPDATE", "1", ["cost"], {"id": 1, "cost": None}, 0),
        (2, "u3", "orders", "UPDATE", "3", ["goods", "cargo_status"], {"id": 3, "goods": " Gạo ", "cargo_status": "Đã nhận hàng"}, 0),
        (3, "u3", "orders", "UPDATE", "2", ["payment_status"], {"id": 2, "payment_status": " Đã thanh toán "}, 0),
    ])
    res = CH.apply_order_edits(ev, crm["orders"], NOW)
    rows = {r.id: r for r in res.report.collect()}
    assert set(rows) == {1, 2}
    assert (rows[1].cost, rows[1].profit, rows[1].changed_cols) == (None, Decimal(1000), ["cost", "profit"])
    assert (rows[2].payment_status, rows[2].changed_cols) == ("Đã thanh toán", ["payment_status"])
    nxt = {r.id: r for r in res.tables["freight_orders"].collect()}
    assert len(nxt) == 6 and nxt[1].updated_at == NOW and nxt[3].updated_at == G.T0


def test_update_orders_overwrites_all_six(spark, crm):
    ev = G.events(spark, [(1, "u3", "orders", "UPDATE", "1", ["goods"], {"id": 1, "goods": "Mới", "revenue": 50}, 0)])
    row = CH.update_orders(ev, crm["orders"], NOW).report.first()
    assert (row.goods, row.cargo_status, row.cost, row.revenue, row.profit) == ("Mới", None, None, Decimal(50),
                                                                              Decimal(50))


def test_delete_and_purge_orders(spark, crm):
    ev = G.events(spark, [(1, "u1", "orders", "DELETE", "1", [], None, 0)])
    res = CH.delete_orders(ev, crm["orders"], crm["fees"], NOW)
    assert [(r.order_id, r.fees_removed) for r in res.report.collect()] == [(1, 2)]
    purged = CH.purge_junk_orders(crm["orders"], crm["fees"], NOW)
    assert [(r.order_id, r.fees_removed) for r in purged.report.collect()] == [(6, 0)]
    again = CH.purge_junk_orders(purged.tables["freight_orders"], purged.tables["fees"], NOW)
    assert again.report.count() == 0


def test_move_stages_law(spark, crm):
    ev = G.events(spark, [
        (1, "u3", "customers", "UPDATE", "1", ["stage"], {"id": 1, "stage": "Đã thanh toán"}, 0),
        (2, "u3", "customers", "UPDATE", "2", ["stage"], {"id": 2, "stage": "Tiềm năng"}, 0),
        (3, "u3", "customers", "UPDATE", "3", ["stage"], {"id": 3, "stage": "Đã chốt"}, 0),
        (4, "u3", "customers", "UPDATE", "3", ["stage"], {"id": 3, "stage": "Đang tư vấn"}, 9),
        (5, "u3", "customers", "UPDATE", "4", ["stage"], {"id": 4, "stage": ""}, 0),
    ])
    res = CH.move_stages(ev, crm["customers"], NOW)
    moves = sorted((r.customer_id, r.old_stage, r.new_stage) for r in res.report.collect())
    assert moves == [(1, "Đã chốt", "Đã thanh toán"), (4, "Khác", "Tiềm năng")]
    assert CH.move_stages(ev, res.tables["customers"], NOW).report.count() == 0


def test_notes_insert_and_done(spark, crm):
    ev = G.events(spark, [
        (1, "u3", "notes", "INSERT", None, [], {"customer_id": 1, "user_id": "u1", "body": "  Gọi  ", "follow_up_date": "2024-05-01"}, 0),
        (2, "u3", "notes", "INSERT", None, [], {"customer_id": 1, "body": "   "}, 0),
        (3, "u3", "notes", "UPDATE", "1", ["done"], {"id": 1, "done": True}, 0),
        (4, "u3", "notes", "UPDATE", "3", ["done"], {"id": 3, "done": None}, 0),
    ])
    ins = CH.insert_notes(ev, crm["notes"], NOW).report.collect()
    assert [(r.user_id, r.body, r.follow_up_date, r.done, r.id) for r in ins] == [
        ("u3", "Gọi", dt.date(2024, 5, 1), False, 5)]
    done = {r.id: (r.done_before, r.done_after) for r in CH.set_notes_done(ev, crm["notes"], NOW).report.collect()}
    assert done == {1: (False, True), 3: (True, True)}


def test_fee_changes_list_every_touched_line(spark, crm):
    ev = G.events(spark, [
        (1, "u3", "fees", "INSERT", None, [], {"order_id": 1, "description": " phí ", "amount": -2}, 0),
        (2, "u3", "fees", "UPDATE", "1", ["amount", "fee_type"], {"amount": None}, 1),
        (3, "u3", "fees", "UPDATE", "2", ["amount"], {"amount": 7}, 1),
        (4, "u3", "fees", "DELETE", "2", [], None, 0),
        (5, "u3", "fees", "DELETE", "99", [], None, 0),
    ])
    res = CH.fee_changes(ev, crm["fees"], NOW)
    rows = {(r.action, r.ref): (r.id, r.order_id, r.description, r.amount) for r in res.report.collect()}
    assert rows == {("INSERT", 1): (5, 1, " phí ", Decimal(-2)), ("UPDATE", 1): (1, 1, None, None),
                    ("DELETE", 2): (2, 1, None, None)}
    assert sorted(r.id for r in res.tables["fees"].collect()) == [1, 3, 4, 5]
    assert res.audit.count() == 3


def test_note_updates_never_lose_the_text(spark, crm):
    ev = G.events(spark, [
        (1, "u3", "notes", "UPDATE", "1", ["body", "follow_up_date"], {"body": "  Mới ", "follow_up_date": None}, 0),
        (2, "u3", "notes", "UPDATE", "1", ["body"], {"body": "  "}, 1),
        (3, "u3", "notes", "UPDATE", "2", ["body", "done"], {"body": None, "done": True}, 0),
        (4, "u3", "notes", "UPDATE", "3", ["user_id"], "[1]", 0),
        (5, "u3", "notes", "UPDATE", "4", ["customer_id", "body"], {"customer_id": 77}, 0),
    ])
    res = CH.note_updates(ev, crm["notes"], NOW)
    assert sorted((r.id, r.customer_id, r.body, r.follow_up_date) for r in res.report.collect()) == [
        (1, 1, "Mới", None), (4, 77, "Ghi chú", None)]
    assert CH.note_updates(ev, res.tables["notes"], NOW).tables["notes"].exceptAll(res.tables["notes"]).count() == 0


def test_validate_change_batch_issues(spark, crm):
    ev = G.events(spark, [
        (1, "u3", "orders", "UPDATE", "1", ["goods"], {"id": 1, "goods": "A"}, 0),
        (2, "u3", "orders", "UPDATE", "1", ["goods"], {"id": 1, "goods": "B"}, 5),
        (2, "u3", "orders", "UPDATE", "1", ["goods"], {"id": 1, "goods": "B"}, 5),
        (3, "ghost", "orders", "DELETE", "404", [], None, 0),
        (4, "u3", "orders", "UPDATE", "2", ["goods", "eta"], {"id": 2, "goods": "A"}, 0),
        (5, "u3", "orders", "INSERT", None, [], "[1, 2]", 0),
    ])
    issues = sorted((r.change_id, r.issue) for r in CH.validate_change_batch(
        ev, crm["customers"], crm["orders"], crm["fees"], crm["notes"], crm["profiles"]).collect())
    assert issues == [(1, "superseded"), (2, "repeated"), (3, "unknown_record"), (3, "unknown_user"),
                      (4, "bad_payload"), (5, "bad_payload")]


def test_upsert_profiles(spark, crm):
    roster = spark.createDataFrame(
        [("u3@x", "Ba mới", "accountant"), ("new@x", "Mới", "sales"), ("new@x", "Mới hơn", "director"),
         ("", "Trống", "sales"), ("bad@x", "Sai", "boss"), ("u4@x", "Bốn", "sales")],
        "email string, full_name string, role string")
    out = {r.email: r for r in CH.upsert_profiles(crm["profiles"], roster, NOW).collect()}
    assert len(out) == 6
    assert (out["u3@x"].id, out["u3@x"].full_name, out["u3@x"].role) == ("u3", "Ba mới", "accountant")
    assert out["u4@x"].active is True and out["u5@x"].active is False
    assert (out["new@x"].full_name, out["new@x"].role, out["new@x"].created_at) == ("Mới hơn", "director", NOW)


def test_now_is_utc_whatever_the_session_zone(spark, crm):
    from pyspark.sql import functions as F
    ev = G.events(spark, [(1, "u3", "notes", "INSERT", None, [], {"customer_id": 1, "body": "x"}, 0)])
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Ho_Chi_Minh")
    try:
        row = CH.insert_notes(ev, crm["notes"], NOW).report.select(F.unix_timestamp("created_at").alias("t")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row.t == int(dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc).timestamp())


@pytest.mark.parametrize("change", ["update_orders", "apply_order_edits", "delete_orders", "delete_customers"])
def test_rows_without_a_request_are_not_shuffled(spark, tmp_path, change):
    # Made-up orders and fees, a few of them touched. All stand in one file, so those that aren't shuffled stay in one partition.
    rows = spark.range(1, 1001, 1, 1).select("id", F.col("id").alias("customer_id"), F.col("id").alias("order_id"))
    tables = []
    for name in ("freight_orders", "fees", "customers", "notes"):
        CH._full_row(rows, S.TABLE_SCHEMAS[name]).write.parquet(str(tmp_path / name))
        tables.append(spark.read.schema(S.TABLE_SCHEMAS[name]).parquet(str(tmp_path / name)))
    orders, fees, customers, notes = tables
    at = dt.datetime(2024, 1, 1)
    asked = [(1, "UPDATE", "orders"), (2, "UPDATE", "orders"), (3, "DELETE", "orders"), (4, "DELETE", "customers")]
    events = spark.createDataFrame([(i, "u1", table, action, str(i), ["goods"], None, '{"goods": "Gạo"}', at) for i, action, table in asked], S.CHANGE_EVENT)
    inputs = {"delete_orders": (orders, fees), "delete_customers": (customers, notes, orders)}.get(change, (orders,))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    usual = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        for name, after in getattr(CH, change)(events, *inputs).tables.items():
            parts = [r["count"] for r in after.groupBy(F.spark_partition_id()).agg(F.count("*").alias("count"), F.max(F.struct("*"))).collect()]
            assert sum(parts) >= 999 and max(parts) >= 996, (name, parts)
    finally:
        for key, value in usual.items():
            spark.conf.set(key, value)
