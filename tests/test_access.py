"""Row visibility and write rules, cell by cell, for active and inactive users."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cargosight.operators import access as AC
from tests import golden as G


@pytest.fixture(scope="module")
def crm(spark):
    return {"profiles": G.profiles(spark), "customers": G.customers(spark), "orders": G.orders(spark),
            "fees": G.fees(spark), "notes": G.notes(spark)}


def _seen(df, user, col):
    return sorted(r[col] for r in df.filter(df.user_id == user).collect())


EVERYTHING = {"customers": [1, 2, 3, 4], "orders": [1, 2, 3, 4, 5, 6], "fees": [1, 2, 3, 4], "notes": [1, 2, 3, 4]}
EXPECTED = {
    "u1": EVERYTHING,
    "u2": EVERYTHING,
    "u3": {"customers": [1, 3], "orders": [1, 3, 5], "fees": [1, 2], "notes": [1, 2, 4]},
    "u4": {"customers": [2], "orders": [2], "fees": [3], "notes": [3]},
    "u5": {"customers": [], "orders": [], "fees": [], "notes": []},
}


@pytest.mark.parametrize("user", sorted(EXPECTED))
def test_visibility_matrix(crm, user):
    p, c, o, f, n = crm["profiles"], crm["customers"], crm["orders"], crm["fees"], crm["notes"]
    assert _seen(AC.visible_customers(p, c), user, "customer_id") == EXPECTED[user]["customers"]
    assert _seen(AC.visible_orders(p, c, o), user, "order_id") == EXPECTED[user]["orders"]
    assert _seen(AC.visible_fees(p, c, o, f), user, "fee_id") == EXPECTED[user]["fees"]
    assert _seen(AC.visible_notes(p, c, n), user, "note_id") == EXPECTED[user]["notes"]


def test_visible_counts_match_pairs(crm):
    p, c, o, f, n = crm["profiles"], crm["customers"], crm["orders"], crm["fees"], crm["notes"]
    counts = {r.user_id: (r.customers, r.orders, r.fees, r.notes) for r in AC.visible_counts(p, c, o, f, n).collect()}
    for user, exp in EXPECTED.items():
        assert counts[user] == tuple(len(exp[k]) for k in ("customers", "orders", "fees", "notes"))


def test_per_user_totals_include_users_who_see_nothing(crm):
    p, c, o = crm["profiles"], crm["customers"], crm["orders"]
    rows = {r.user_id: r for r in AC.dashboard_by_user(p, c, o).collect()}
    assert set(rows) == {"u1", "u2", "u3", "u4", "u5"}
    assert (rows["u5"].profit, rows["u5"].customers, rows["u5"].unpaid) == (0, 0, 0)
    assert (rows["u1"].profit, rows["u1"].customers, rows["u1"].unpaid) == (850, 4, 2)
    assert (rows["u3"].profit, rows["u3"].customers) == (350, 2)
    rec = {r.user_id: (r.orders, r.amount) for r in AC.receivables_by_user(p, c, o).collect()}
    assert rec["u3"] == (1, 200) and rec["u4"] == (1, 500) and rec["u1"] == (3, 1600)


def test_audit_visibility_is_all_or_nothing(spark, crm):
    audit = spark.createDataFrame([(1,), (2,)], "id long")
    seen = AC.visible_audit(crm["profiles"], audit)
    assert sorted((r.user_id, r.audit_id) for r in seen.collect()) == [("u1", 1), ("u1", 2), ("u2", 1), ("u2", 2)]


# Change requests invented for the test:
# (change_id, user, table, action, record_id, changed_cols, payload, minute), allowed
RULES = [
    ((1, "u3", "customers", "INSERT", None, ["customer_name", "owner_id"], {"customer_name": "A", "owner_id": "u3"}, 0), True),
    ((2, "u3", "customers", "INSERT", None, ["customer_name", "owner_id"], {"customer_name": "A", "owner_id": "u4"}, 0), False),
    ((3, "u1", "customers", "INSERT", None, ["customer_name", "owner_id"], {"customer_name": "A", "owner_id": "u4"}, 0), True),
    ((4, "u3", "customers", "UPDATE", "1", ["company"], {"id": 1, "company": "X"}, 0), True),
    ((5, "u4", "customers", "UPDATE", "2", ["company"], {"id": 2, "company": "X"}, 0), False),
    ((6, "u3", "customers", "UPDATE", "1", ["owner_id"], {"id": 1, "owner_id": "u4"}, 0), False),
    ((7, "u3", "customers", "DELETE", "1", [], None, 0), False),
    ((8, "u1", "customers", "DELETE", "1", [], None, 0), True),
    ((9, "u2", "customers", "UPDATE", "1", ["company"], {"id": 1, "company": "X"}, 0), False),
    ((10, "u4", "orders", "UPDATE", "2", ["goods"], {"id": 2, "goods": "X"}, 0), True),
    ((11, "u3", "orders", "UPDATE", "2", ["goods"], {"id": 2, "goods": "X"}, 0), False),
    ((12, "u3", "orders", "DELETE", "1", [], None, 0), False),
    ((13, "u3", "orders", "INSERT", None, ["customer_id"], {"customer_id": 3}, 0), True),
    ((14, "u3", "orders", "INSERT", None, ["customer_id"], {"customer_id": 2}, 0), False),
    ((15, "u2", "fees", "UPDATE", "1", ["amount"], {"id": 1, "amount": 5}, 0), True),
    ((16, "u3", "fees", "DELETE", "1", [], None, 0), True),
    ((17, "u3", "fees", "DELETE", "3", [], None, 0), False),
    ((18, "u3", "notes", "INSERT", None, ["customer_id", "user_id", "body"], {"customer_id": 1, "user_id": "u3", "body": "x"}, 0), True),
    ((19, "u3", "notes", "INSERT", None, ["customer_id", "user_id", "body"], {"customer_id": 1, "user_id": "u1", "body": "x"}, 0), False),
    ((20, "u4", "notes", "DELETE", "3", [], None, 0), True),
    ((21, "u3", "notes", "DELETE", "2", [], None, 0), False),
    ((22, None, "orders", "UPDATE", "1", ["goods"], {"id": 1, "goods": "X"}, 0), False),
    ((23, "ghost", "orders", "UPDATE", "1", ["goods"], {"id": 1, "goods": "X"}, 0), False),
    ((24, "u1", "orders", "UPDATE", "999", ["goods"], {"id": 999, "goods": "X"}, 0), False),
    ((25, "u5", "orders", "UPDATE", "1", ["goods"], {"id": 1, "goods": "X"}, 0), False),
    ((26, "u4", "orders", "INSERT", None, ["customer_id"], {"customer_id": 2}, 0), True),
]


def test_write_rules(spark, crm):
    ev = G.events(spark, [e for e, _ in RULES])
    got = {r.change_id: r.allowed for r in AC.authorize_changes(
        ev, crm["profiles"], crm["customers"], crm["orders"], crm["fees"], crm["notes"]).collect()}
    assert got == {e[0]: allowed for e, allowed in RULES}


def test_inactive_owners_keep_their_rows_and_nobody_sees_all(spark, crm):
    from pyspark.sql import functions as F
    inactive = crm["profiles"].withColumn("active", F.lit(False))
    seen = sorted((r.user_id, r.customer_id) for r in AC.visible_customers(inactive, crm["customers"]).collect())
    assert seen == [("u3", 1), ("u3", 3), ("u4", 2)]
    totals = {r.user_id: r.customers for r in AC.dashboard_by_user(inactive, crm["customers"], crm["orders"]).collect()}
    assert totals == {"u1": 0, "u2": 0, "u3": 2, "u4": 1, "u5": 0}


def test_whole_rows_are_unchanged_and_not_shuffled_for_those_who_see_all(spark, tmp_path):
    # Made-up notes in one file: those that aren't shuffled stay in one partition.
    rows = spark.range(1, 201, 1, 1).selectExpr("id", "1 + id % 4 AS customer_id", "'someone' AS user_id", "concat('note ', id) AS body")
    rows.write.parquet(str(tmp_path / "notes"))
    notes, profiles, customers = spark.read.parquet(str(tmp_path / "notes")), G.profiles(spark), G.customers(spark)
    seen = AC.visible_notes(profiles, customers, notes, whole=True)
    stored = {r.id: tuple(r) for r in notes.collect()}
    got = seen.select("visible_to", *notes.columns).collect()
    assert all(tuple(r)[1:] == stored[r.id] for r in got)
    assert sorted((r.visible_to, r.id) for r in got) == sorted(map(tuple, AC.visible_notes(profiles, customers, notes).collect()))
    everyone = [r.user_id for r in AC.role_flags(profiles).filter("sees_all").collect()]
    parts = seen.select("visible_to", F.spark_partition_id()).filter(F.col("visible_to").isin(everyone)).distinct().collect()
    assert len(everyone) == len(parts) == 2
