"""Stays in stages and restored tables, from the audit trail; report totals kept current by changed rows."""

import datetime as dt
import decimal
import json

from cargosight import schema as S
from cargosight.operators import history as H
from cargosight.operators import totals as TO
from cargosight.plans import runs as RU
from cargosight.sources.tables import CrmTables
from tests.test_edits import frame

T0 = dt.datetime(2024, 7, 1)


def trail(spark, rows):
    """Audit rows from (minutes after T0, table, action, record, old, new), numbered in this order."""
    text = lambda v: json.dumps(v) if isinstance(v, dict) else v
    return frame(spark, S.AUDIT_LOG, [{"id": i, "changed_at": T0 + dt.timedelta(minutes=m), "table_name": t, "action": a, "record_id": r, "old_row": text(o), "new_row": text(n)}
                                      for i, (m, t, a, r, o, n) in enumerate(rows)])


def test_stays(spark):
    rows = [(1, "customers", "INSERT", "7", None, {"stage": ""}), (3, "customers", "UPDATE", "7", {}, {"stage": "Đã chốt"}), (2, "customers", "UPDATE", "7", {}, {"stage": None}),
            (4, "customers", "UPDATE", "7", {}, {"email": "x"}), (5, "customers", "UPDATE", "7", {}, "[1]"), (6, "customers", "DELETE", "7", {}, None),
            (6, "customers", "DELETE", "7", {}, None), (7, "customers", "INSERT", "7", None, {"stage": "Đã chốt"}), (1, "customers", "DELETE", "8", {}, None),
            (1, "orders", "INSERT", "7", None, {"stage": "x"}), (1, "customers", "INSERT", None, None, {"stage": "x"})]
    at = lambda m: T0 + dt.timedelta(minutes=m)
    assert {tuple(r) for r in H.stage_history(trail(spark, rows)).collect()} == {
        ("7", 1, "Tiềm năng", at(1), at(3), "Đã chốt"), ("7", 2, "Đã chốt", at(3), at(6), None), ("7", 3, "Đã chốt", at(7), None, None)}


def test_restored_tables(spark):
    fees = [{"id": i, "order_id": i, "amount": decimal.Decimal(5), "fee_type": "Thu", "created_at": T0} for i in (1, 2, 3, 4)]
    rows = [(0, "fees", "UPDATE", "4", {"id": 4, "amount": 1}, {}),  # at the moment itself: not undone
            (9, "fees", "UPDATE", "1", {"id": 1, "amount": 7}, {}), (8, "fees", "UPDATE", "1", {"id": 1, "amount": 12345678901234.5678, "fee_type": None}, {}),
            (5, "fees", "INSERT", "2", None, {"id": 2}), (6, "fees", "DELETE", "9", {"id": 9, "amount": 2.5}, None),
            (5, "fees", "INSERT", "8", None, {}), (6, "fees", "DELETE", "8", {"id": 8}, None),  # came and went
            (5, "fees", "UPDATE", "3", "null", {}), (5, None, "UPDATE", "3", {}, {}), (5, "fees", "UPDATE", None, {}, {})]
    tables = {name: frame(spark, S.TABLE_SCHEMAS[name], fees if name == "fees" else []) for name in H.RESTORED.values()}
    result = H.restore_tables(trail(spark, rows), tables, T0)
    assert {(r.record_id, r.outcome, r.image is None) for r in result.report.collect()} == {("1", "reset", False), ("2", "removed", True), ("9", "returned", False)}
    after = {r.id: (r.order_id, float(r.amount), r.fee_type) for r in result.tables["fees"].collect()}
    assert after == {1: (1, 12345678901234.568, None), 3: (3, 5, "Thu"), 4: (4, 5, "Thu"), 9: (None, 2.5, None)}
    assert {(r.record_id, r.action) for r in result.audit.collect()} == {("1", "UPDATE"), ("2", "DELETE"), ("9", "INSERT")}


def test_totals_equal_a_full_count(spark, sf_dir, tmp_path):
    t = CrmTables(spark, sf_dir)
    _, tables, audit = RU.apply_change_batch(t)
    after = t.with_tables(**tables)
    count = lambda v: {(r.report, r.item, r.measure): r.value for r in TO.report_totals(v.customers, v.freight_orders, v.fees).collect()}
    old, new = count(t), count(after)
    stored = TO.report_totals(t.customers, t.freight_orders, t.fees)
    moved = RU.write_next(TO.moved_totals(stored, t, after, audit), str(tmp_path), "moved")
    assert {tuple(r) for r in moved.collect()} == {(*k, old.get(k, 0), new.get(k, 0)) for k in old.keys() | new.keys() if old.get(k, 0) != new.get(k, 0)}
    assert {(r.report, r.item, r.measure): r.value for r in TO.next_totals(stored, moved).collect()} == new
    assert TO.moved_totals(stored, t, t, audit).isEmpty()
