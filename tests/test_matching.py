"""Customers found by name, and records of the same customer, against plain comparisons of all pairs."""

import datetime as dt
import json
import random

from pyspark.sql import functions as F

from cargosight import schema as S
from cargosight.functions.text import match_key
from cargosight.operators import matching as M
from cargosight.operators.changes import _full_columns
from tests.test_edits import frame

DAY, NOW = dt.datetime(2024, 1, 1), dt.datetime(2025, 1, 1)


def rows_by_id(df):
    return {r.id: r.asDict() for r in df.collect()}


def test_relinked_orders(spark):
    customers = [(1, "Công ty Bình Minh", None), (2, "Hải Âu", "Sao Mai"), (3, "Sao Mai", "sao  mai"), (4, "", None), (5, "Đức Anh", "Hải Âu")]
    customers = frame(spark, S.CUSTOMERS, [{"id": i, "customer_name": n, "company": c} for i, n, c in customers])
    orders = [(1, None, " cong ty BINH MINH", None),  # one candidate
              (2, 99, "Hải Âu", "Sao Mai"),           # customers 2, 3 and 5; 2 holds both names
              (3, 2, "Công ty Bình Minh", None),      # has a customer already
              (4, None, "", None), (5, None, None, "nobody"), (6, None, "duc anh", "DUC ANH")]
    orders = frame(spark, S.FREIGHT_ORDERS, [{"id": i, "customer_id": c, "shipper": s, "consignee": r, "updated_at": DAY} for i, c, s, r in orders])
    result = M.relink_orders(orders, customers, NOW)
    assert {tuple(r) for r in result.report.collect()} == {(1, 1, 1), (2, 3, None), (6, 1, 5)}
    after = rows_by_id(result.tables["freight_orders"])
    assert {i: r["customer_id"] for i, r in after.items()} == {1: 1, 2: 99, 3: 2, 4: None, 5: None, 6: 5}
    assert {i for i, r in after.items() if r["updated_at"] != DAY} == {1, 6}
    assert {(r.record_id, json.loads(r.old_row)["customer_id"], json.loads(r.new_row)["customer_id"]) for r in result.audit.collect()} == {("1", None, 1), ("6", None, 5)}
    again = M.relink_orders(result.tables["freight_orders"], customers, NOW).report
    assert [tuple(r) for r in again.collect()] == [(2, 3, None)]


def test_marks(spark):
    phones = ["(+84) 336962475 / 0336962482", "490355916.0", " 0283 845 501 ", "12345678", "84 12345678.0 ", None]
    rows = frame(spark, S.CUSTOMERS, [{"id": i, "phone": p, "email": " A@x.VN ", "customer_name": " "} for i, p in enumerate(phones)])
    marks = M.customer_marks(rows).orderBy("id").collect()
    assert [r.phone for r in marks] == ["336962475", "490355916", "283845501", None, "412345678", None]
    assert {(r.name, r.code, r.email) for r in marks} == {(None, None, "a@x.vn")}


def test_merged_customers(spark):
    rng = random.Random(4)
    # Made up so that many records share one or two marks by chance.
    customers = [{"id": i, "customer_name": rng.choice(["An", "AN ", "Bình", "Chi", "", None]), "customer_code": rng.choice([None, "k1", "K2", "k3", *map(str, range(20))]),
                  "email": rng.choice([None, " ", f"{rng.randrange(25)}@x", f" {rng.randrange(25)}@X"]), "phone": rng.choice([None, "123", f"09000000{rng.randrange(10, 40)}"]),
                  "company": rng.choice([None, " ", f"co {i}"]), "birthday": rng.choice([None, dt.date(2000, 1, 1 + i % 28)]), "created_at": DAY, "updated_at": DAY}
                 for i in range(1, 81)]
    orders = [{"id": i, "customer_id": rng.choice([None, 999, *range(1, 81)]), "updated_at": DAY} for i in range(150)]
    notes = [{"id": i, "customer_id": rng.choice([None, *range(1, 81)]), "body": "x"} for i in range(90)]
    table = frame(spark, S.CUSTOMERS, customers)
    result = M.merge_customers(table, frame(spark, S.FREIGHT_ORDERS, orders), frame(spark, S.NOTES, notes), NOW)

    keys = {r.id: (r.n or None, r.c or None) for r in table.select("id", match_key("customer_name").alias("n"), match_key("customer_code").alias("c")).collect()}
    marks = {c["id"]: (*keys[c["id"]], (c["email"] or "").strip().lower() or None, c["phone"][-9:] if c["phone"] and len(c["phone"]) > 8 else None) for c in customers}
    kept = {i: i for i in marks}
    for _ in marks:  # the least id spreads until nothing changes
        for a in marks:
            for b in marks:
                if sum(x is not None and x == y for x, y in zip(marks[a], marks[b])) > 1:
                    kept[a] = kept[b] = min(kept[a], kept[b])
    groups = {}
    for i, least in kept.items():
        groups.setdefault(least, []).append(i)
    groups = {least: members for least, members in groups.items() if len(members) > 1}
    assert len(groups) > 3 and max(map(len, groups.values())) > 2

    count = lambda rows, i: sum(r["customer_id"] == i for r in rows)
    assert {tuple(r) for r in result.report.collect()} == {(i, least, count(orders, i), count(notes, i)) for least, members in groups.items() for i in members}
    to = {i: least for least, members in groups.items() for i in members}
    for name, rows in (("freight_orders", orders), ("notes", notes)):
        after = rows_by_id(result.tables[name])
        assert {i: r["customer_id"] for i, r in after.items()} == {r["id"]: to.get(r["customer_id"], r["customer_id"]) for r in rows}
    merged, stored = rows_by_id(result.tables["customers"]), {c["id"]: c for c in customers}
    assert set(merged) == {i for i in stored if to.get(i, i) == i}
    for i, row in merged.items():
        members = groups.get(i, [i])
        for field in ("company", "birthday", "email"):
            values = [stored[m][field] for m in members]
            assert row[field] == next((v for v in values if str(v or "").strip()), values[0]), (i, field)
        assert row["updated_at"] == (NOW if i in groups else DAY)
    changed = [(r.table_name, r.action) for r in result.audit.collect()]
    moved = lambda rows: sum(to.get(r["customer_id"], r["customer_id"]) != r["customer_id"] for r in rows)
    assert {k: changed.count(k) for k in set(changed)} == {
        ("customers", "UPDATE"): len(groups), ("customers", "DELETE"): len(to) - len(groups), ("orders", "UPDATE"): moved(orders), ("notes", "UPDATE"): moved(notes)}


def test_linked_orders_are_not_shuffled(spark, tmp_path):
    # Made-up orders in one file, of which only the first has no customer: the others stay in one partition.
    rows = spark.range(1, 1001, 1, 1).selectExpr("id", "IF(id > 1, 1L, NULL) AS customer_id", "'An' AS shipper", "'An' AS customer_name")
    tables = []
    for name in ("freight_orders", "customers"):
        (rows if name == "freight_orders" else rows.filter("id = 1")).select(*_full_columns(rows, S.TABLE_SCHEMAS[name])).write.parquet(str(tmp_path / name))
        tables.append(spark.read.schema(S.TABLE_SCHEMAS[name]).parquet(str(tmp_path / name)))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    usual = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        after = M.relink_orders(*tables).tables["freight_orders"]
        parts = [r.n for r in after.groupBy(F.spark_partition_id()).agg(F.count("*").alias("n"), F.max(F.struct("*"))).collect()]
    finally:
        for key, value in usual.items():
            spark.conf.set(key, value)
    assert sum(parts) == 1000 and max(parts) >= 998, parts
