"""Customers recognised by what is written about them: orders without a customer, and
several records of one customer.

Names are typed by hand, and a common one can be held by a large share of all rows. So
rows that agree are never paired: each value is first reduced to one row, and rows are
compared with that.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargosight import schema as S
from cargosight.functions.clock import instant
from cargosight.functions.text import is_blank, match_key, strip_text
from cargosight.operators.changes import DEFAULT_NOW, ChangeResult, audit_rows_of, image
from cargosight.operators.customers import MATCH_KEY_SQL
from cargosight.operators.groups import connected, rows_with, set_apart, with_found

def _as_is(rows: DataFrame) -> DataFrame:
    return rows


# --- orders without a customer ---------------------------------------------------------------

def _names(*columns: str) -> Column:
    """The match keys of a row's names in every combination: each by itself, and two different ones together."""
    keys = F.array_sort(F.array_distinct(F.array_compact(F.array(*[F.nullif(match_key(c), F.lit("")) for c in columns]))))
    return F.concat(F.transform(keys, lambda k: F.array(k)), F.when(F.size(keys) > 1, F.array(keys)).otherwise(F.array().cast("array<array<string>>")))


def relink_orders(orders: DataFrame, customers: DataFrame, now=DEFAULT_NOW, cut: Callable[[DataFrame], DataFrame] = _as_is) -> ChangeResult:
    """Link orders that have no customer to the one that their shipper or consignee names.

    An order counts as unlinked if its ``customer_id`` is null or no customer's. Candidates are the customers whose
    name or company has the same match key as its shipper or consignee. Only a single candidate is linked, since
    namesakes can't be told apart. Reports every unlinked order with a candidate: how many there are, and the one
    linked. ``cut`` stores the report, which the next table and the audit rows are built from.
    """
    held = customers.select("id", F.explode(_names("customer_name", "company")).alias("names")).groupBy("names").agg(
        F.count("*").alias("holders"), F.min("id").alias("least"))
    # Each customer id is looked up once, so neither orders nor the many of one customer are shuffled.
    lost = orders.select("customer_id").distinct().join(customers.select(F.col("id").alias("customer_id")), "customer_id", "left_anti")
    unlinked = orders.filter("customer_id IS NULL").unionByName(rows_with(orders, "customer_id", lost))
    asked = unlinked.select(F.col("id").alias("order_id"), F.explode(_names("shipper", "consignee")).alias("names"))
    # A customer who holds both names is counted for each, and once too often.
    alone = F.size("names") == 1
    found = asked.join(held, "names").groupBy("order_id").agg(
        F.sum(F.when(alone, F.col("holders")).otherwise(-F.col("holders"))).alias("candidates"), F.min("least").alias("least"))
    report = cut(found.select("order_id", "candidates", F.when(F.col("candidates") == 1, F.col("least")).alias("customer_id")))

    linked = report.filter("customer_id IS NOT NULL").select(F.col("order_id").alias("id"), F.col("customer_id").alias("found"))
    new = {"customer_id": F.coalesce("found", "customer_id"), "updated_at": F.when(F.col("found").isNotNull(), instant(now)).otherwise(F.col("updated_at"))}
    changed = set_apart(orders, {"id": linked.select("id")})[0].join(linked, "id")
    audit = audit_rows_of(changed, "orders", "UPDATE", F.col("id"), image(changed, S.FREIGHT_ORDERS), image(changed, S.FREIGHT_ORDERS, new), None, instant(now))
    after = with_found(orders, "id", linked).withColumns(new).select(*orders.columns)
    return ChangeResult(report, {"freight_orders": after}, audit)


def _relink_orders_sql() -> str:
    key = lambda c: MATCH_KEY_SQL.format(c=c)
    return f"""
WITH k AS (SELECT id, {key('customer_name')} AS name FROM customers UNION SELECT id, {key('company')} FROM customers),
u AS (SELECT * FROM freight_orders o WHERE NOT EXISTS (SELECT 1 FROM customers c WHERE c.id = o.customer_id)),
n AS (SELECT id, {key('shipper')} AS name FROM u UNION SELECT id, {key('consignee')} FROM u),
found AS (SELECT DISTINCT n.id AS order_id, k.id FROM n JOIN k USING (name) WHERE name <> '')
SELECT order_id, COUNT(*) AS candidates, CASE WHEN COUNT(*) = 1 THEN MIN(id) END AS customer_id FROM found GROUP BY 1
"""


RELINK_ORDERS_SQL = _relink_orders_sql()


# --- several records of one customer -----------------------------------------------------------

def customer_marks(customers: DataFrame) -> DataFrame:
    """What tells a customer: match keys of name and code, the e-mail address, and the last nine digits of the first phone number.

    A mark is null if the field is blank, or holds fewer than nine digits of a phone number.
    """
    phone = F.regexp_replace(strip_text(F.substring_index("phone", "/", 1)), r"\.0$", "")  # ".0" is left by spreadsheets
    digits = F.regexp_replace(phone, "[^0-9]", "")
    marks = {"name": match_key("customer_name"), "code": match_key("customer_code"), "email": F.lower(strip_text("email")),
             "phone": F.when(F.length(digits) >= 9, F.right(digits, F.lit(9)))}
    return customers.select("id", *[F.nullif(value, F.lit("")).alias(name) for name, value in marks.items()])


def same_customers(customers: DataFrame) -> DataFrame:
    """``customer_id`` and ``kept_id``, the least id of the same customer, for every customer with several records.

    Records are of the same customer if at least two marks agree, or if a chain of such records connects them.
    """
    marks = customer_marks(customers)
    # Two records agree in two marks if they share a pair of marks; each is linked with the least id that has the pair.
    pairs = [F.struct(F.lit(f"{a} {b}").alias("kind"), F.col(a).alias("one"), F.col(b).alias("other"))
             for a, b in itertools.combinations([c for c in marks.columns if c != "id"], 2)]
    shared = marks.select("id", F.explode(F.array(*pairs)).alias("pair")).filter("pair.one IS NOT NULL AND pair.other IS NOT NULL")
    least = shared.groupBy("pair").agg(F.min("id").alias("least"), F.count("*").alias("holders")).filter("holders > 1")
    links = shared.join(least, "pair").filter("id != least").select(F.col("id").alias("a"), F.col("least").alias("b"))
    return connected(links).select(F.col("node").alias("customer_id"), F.col("label").alias("kept_id"))


def merge_customers(customers: DataFrame, orders: DataFrame, notes: DataFrame, now=DEFAULT_NOW) -> ChangeResult:
    """Merge records of the same customer into the one with the least id, and move their orders and notes to it.

    A blank field of the kept record takes the first value that is not blank among the others, by id. Reports each
    merged record, the kept one too, with the orders and notes it had before.
    """
    when = instant(now)
    same = same_customers(customers)
    counts = [rows_with(rows, "customer_id", same).groupBy("customer_id").agg(F.count("*").alias(name)) for name, rows in (("orders", orders), ("notes", notes))]
    report = functools.reduce(lambda rows, count: rows.join(count, "customer_id", "left"), counts, same).select(
        "customer_id", "kept_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("orders", "notes")])

    records = customers.join(same.withColumnRenamed("customer_id", "id"), "id")
    fields = [f for f in S.T._parse_datatype_string(S.CUSTOMERS).fields if f.name not in ("id", "updated_at")]
    filled = lambda f: is_blank(f.name) if f.dataType.typeName() == "string" else F.col(f.name).isNull()
    merged = records.groupBy("kept_id").agg(
        F.min_by(F.struct(*customers.columns), "id").alias("stored"),
        *[F.min_by(f.name, F.when(~filled(f), F.col("id"))).alias(f.name) for f in fields])
    kept = merged.select("stored", F.col("kept_id").alias("id"), when.alias("updated_at"), *[F.coalesce(f.name, f"stored.{f.name}").alias(f.name) for f in fields])
    gone = records.filter("id != kept_id")
    moves = same.filter("customer_id != kept_id")

    def moved(rows: DataFrame, ddl: str, feed: str) -> tuple[DataFrame, DataFrame]:
        """The table with its rows moved, and their audit rows."""
        new = {"customer_id": F.coalesce("kept_id", "customer_id")}
        if "updated_at" in rows.columns:
            new["updated_at"] = F.when(F.col("kept_id").isNotNull(), when).otherwise(F.col("updated_at"))
        hit = rows.join(moves, "customer_id")
        return (rows.join(moves, "customer_id", "left").withColumns(new).select(*rows.columns),
                audit_rows_of(hit, feed, "UPDATE", F.col("id"), image(hit, ddl), image(hit, ddl, new), None, when))

    next_orders, order_audit = moved(orders, S.FREIGHT_ORDERS, "orders")
    next_notes, note_audit = moved(notes, S.NOTES, "notes")
    audit = [
        audit_rows_of(kept, "customers", "UPDATE", F.col("id"), F.to_json("stored", {"ignoreNullFields": "false"}), image(kept, S.CUSTOMERS), None, when),
        audit_rows_of(gone, "customers", "DELETE", F.col("id"), image(gone, S.CUSTOMERS), None, None, when), order_audit, note_audit]
    rest = customers.join(same.select(F.col("customer_id").alias("id")), "id", "left_anti").select(*customers.columns)
    return ChangeResult(report, {"customers": rest.unionByName(kept.select(*customers.columns)), "freight_orders": next_orders, "notes": next_notes},
                        functools.reduce(DataFrame.unionByName, audit))
