"""Per-order and per-customer views: history, 360 summary, labels, status tones,
choice lists, export formatting and filter facets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargosight import vocab
from cargosight.functions.classify import status_tone
from cargosight.functions.display import format_date, format_usd, order_label
from cargosight.functions.text import strip_text
from cargosight.operators.reports import DEFAULT_AS_OF, _date, count_where, is_owed, receivables, sum0
from cargosight.operators.sequence import sequence_within


def customer_history(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Each existing customer's orders, newest first (undated last, then id descending)."""
    ids = customers.select(F.col("id").alias("customer_id"))
    linked = orders.join(ids, "customer_id", "left_semi").select(
        "customer_id", F.col("id").alias("order_id"), "order_code", "order_date", "goods",
        "revenue", "profit", "cargo_status", "payment_status",
    )
    placed = sequence_within(linked, ["customer_id"],
                             [F.col("order_date").desc_nulls_last(), F.col("order_id").desc()], "seq")
    return placed.select("customer_id", "seq", "order_id", "order_code", "order_date", "goods",
                         "revenue", "profit", "cargo_status", "payment_status")


CUSTOMER_HISTORY_SQL = """
SELECT o.customer_id,
       ROW_NUMBER() OVER (PARTITION BY o.customer_id ORDER BY o.order_date DESC NULLS LAST, o.id DESC) AS seq,
       o.id AS order_id, o.order_code, o.order_date, o.goods, o.revenue, o.profit, o.cargo_status, o.payment_status
FROM freight_orders o WHERE o.customer_id IN (SELECT id FROM customers)
"""


def customer_360(customers: DataFrame, orders: DataFrame, fees: DataFrame, notes: DataFrame,
                 as_of=DEFAULT_AS_OF) -> DataFrame:
    """One summary row per customer: orders, revenue, profit, last order date, owed
    amount, fee total, notes and open follow-ups.

    Each source is aggregated to one row per customer id before the joins, so the
    joins are one-to-one and a busy customer never multiplies rows.
    """
    per_order = orders.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), sum0("revenue").alias("revenue"), sum0("profit").alias("profit"),
        F.max("order_date").alias("last_order_date"),
        sum0(F.when(is_owed(), F.col("revenue"))).alias("owed"),
    )
    order_owner = orders.select(F.col("id").alias("order_id"), "customer_id").filter(
        F.col("customer_id").isNotNull())
    per_fee = (
        fees.filter(F.col("order_id").isNotNull()).groupBy("order_id").agg(sum0("amount").alias("fee_total"))
        .join(order_owner, "order_id").groupBy("customer_id").agg(sum0("fee_total").alias("fee_total"))
    )
    overdue = F.col("follow_up_date") < _date(as_of)
    is_open = F.col("follow_up_date").isNotNull() & (F.col("done") == F.lit(False))
    per_note = notes.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("notes"),
        count_where(is_open & overdue).alias("open_overdue"),
        count_where(is_open & ~overdue).alias("open_upcoming"),
    )
    base = customers.select(F.col("id").alias("customer_id"))
    joined = base.join(per_order, "customer_id", "left").join(per_fee, "customer_id", "left").join(
        per_note, "customer_id", "left")
    zero = F.lit(0)
    return joined.select(
        "customer_id",
        F.coalesce("orders", zero).cast("long").alias("orders"),
        F.coalesce("revenue", zero).cast("decimal(30,4)").alias("revenue"),
        F.coalesce("profit", zero).cast("decimal(30,4)").alias("profit"),
        "last_order_date",
        F.coalesce("owed", zero).cast("decimal(30,4)").alias("owed"),
        F.coalesce("fee_total", zero).cast("decimal(30,4)").alias("fee_total"),
        F.coalesce("notes", zero).cast("long").alias("notes"),
        F.coalesce("open_overdue", zero).cast("long").alias("open_overdue"),
        F.coalesce("open_upcoming", zero).cast("long").alias("open_upcoming"),
    )


CUSTOMER_360_SQL = """
WITH o AS (SELECT customer_id, COUNT(*) AS orders, SUM(revenue) AS revenue, SUM(profit) AS profit,
                  MAX(order_date) AS last_order_date,
                  SUM(revenue) FILTER (WHERE COALESCE(contains(lower(payment_status), 'chưa'), false)
                                          OR COALESCE(contains(lower(debt_note), 'chưa'), false)) AS owed
           FROM freight_orders GROUP BY customer_id),
f AS (SELECT o.customer_id, SUM(f.amount) AS fee_total FROM fees f JOIN freight_orders o ON o.id = f.order_id
      GROUP BY o.customer_id),
n AS (SELECT customer_id, COUNT(*) AS notes,
             COUNT(*) FILTER (WHERE follow_up_date IS NOT NULL AND NOT done AND follow_up_date < DATE '2024-12-31') AS ov,
             COUNT(*) FILTER (WHERE follow_up_date IS NOT NULL AND NOT done AND follow_up_date >= DATE '2024-12-31') AS up
      FROM notes GROUP BY customer_id)
SELECT c.id AS customer_id, CAST(COALESCE(o.orders, 0) AS BIGINT) AS orders,
       CAST(COALESCE(o.revenue, 0) AS DECIMAL(30,4)) AS revenue, CAST(COALESCE(o.profit, 0) AS DECIMAL(30,4)) AS profit,
       o.last_order_date, CAST(COALESCE(o.owed, 0) AS DECIMAL(30,4)) AS owed,
       CAST(COALESCE(f.fee_total, 0) AS DECIMAL(30,4)) AS fee_total, CAST(COALESCE(n.notes, 0) AS BIGINT) AS notes,
       CAST(COALESCE(n.ov, 0) AS BIGINT) AS open_overdue, CAST(COALESCE(n.up, 0) AS BIGINT) AS open_upcoming
FROM customers c LEFT JOIN o ON o.customer_id = c.id LEFT JOIN f ON f.customer_id = c.id
LEFT JOIN n ON n.customer_id = c.id
"""


def order_labels(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """A one-line label per order: customer – goods · date [code]."""
    names = customers.select(F.col("id").alias("customer_id"), "customer_name")
    return orders.join(names, "customer_id", "left").select(
        "id", order_label("customer_name", "goods", "order_date", "order_code").alias("label")
    )


ORDER_LABELS_SQL = """
SELECT o.id,
       COALESCE(NULLIF(c.customer_name, ''), '—') || ' – ' || COALESCE(NULLIF(o.goods, ''), '(chưa có hàng)')
       || COALESCE(' · ' || strftime(o.order_date, '%d/%m/%Y'), '')
       || COALESCE(' [' || NULLIF(o.order_code, '') || ']', '') AS label
FROM freight_orders o LEFT JOIN customers c ON c.id = o.customer_id
"""


def order_status_tones(orders: DataFrame) -> DataFrame:
    """Good, bad, warning or neutral tone of each order's statuses and debt note."""
    return orders.select(
        "id", status_tone("deal_status").alias("deal_tone"), status_tone("cargo_status").alias("cargo_tone"),
        status_tone("payment_status").alias("payment_tone"), status_tone("debt_note").alias("debt_tone"),
    )


def status_options(orders: DataFrame) -> DataFrame:
    """Choice lists of cargo and payment status: suggested values plus every stored value,
    numbered in binary order within each field."""
    spark = orders.sparkSession
    suggested = spark.createDataFrame(
        [("cargo_status", v) for v in vocab.CARGO_STATUS_OPTIONS]
        + [("payment_status", v) for v in vocab.PAYMENT_STATUS_OPTIONS],
        "field string, value string",
    )
    seen = orders.select(
        F.explode(F.array(
            F.struct(F.lit("cargo_status").alias("field"), F.col("cargo_status").alias("value")),
            F.struct(F.lit("payment_status").alias("field"), F.col("payment_status").alias("value")),
        )).alias("s")
    ).select("s.field", "s.value").filter(F.col("value").isNotNull())
    distinct = seen.unionByName(suggested).distinct()
    placed = sequence_within(distinct, ["field"], [F.col("value").asc()], "pos")
    return placed.select("field", "value", F.col("pos").cast("int").alias("pos"))


STATUS_OPTIONS_SQL = """
WITH v AS (
  SELECT 'cargo_status' AS field, cargo_status AS value FROM freight_orders WHERE cargo_status IS NOT NULL
  UNION SELECT 'payment_status', payment_status FROM freight_orders WHERE payment_status IS NOT NULL
  UNION SELECT 'cargo_status', x FROM (VALUES ('Đã nhận hàng'), ('Đã giao hàng'), ('Đang trung chuyển'),
                                              ('Đang làm hải quan'), ('Đã rời cảng')) t(x)
  UNION SELECT 'payment_status', x FROM (VALUES ('Đã thanh toán'), ('Chưa thanh toán')) t(x))
SELECT field, value, CAST(ROW_NUMBER() OVER (PARTITION BY field ORDER BY value COLLATE "binary") AS INTEGER) AS pos FROM v
"""


def receivables_report(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """The receivables list for export: dates as dd/MM/yyyy and revenue as dollars."""
    rows = receivables(orders, customers)
    return rows.select(
        "id", "order_code", format_date("order_date").alias("order_date"), "customer_name", "goods",
        format_usd("revenue").alias("revenue"), "payment_status", "debt_note", format_date("eta").alias("eta"),
    )


def facet_values(orders: DataFrame, audit_log: DataFrame) -> DataFrame:
    """Filter choices: trimmed non-empty values of the three order statuses and the audit
    trail's table names, numbered in binary order within each facet."""
    statuses = orders.select(
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("facet"), strip_text(c).alias("value"))
            for c in ("deal_status", "payment_status", "cargo_status")
        ])).alias("s")
    ).select("s.facet", "s.value").filter(F.col("value").isNotNull() & (F.col("value") != ""))
    tables = audit_log.select(F.lit("table_name").alias("facet"), F.col("table_name").alias("value")).filter(
        F.col("value").isNotNull())
    distinct = statuses.unionByName(tables).distinct()
    placed = sequence_within(distinct, ["facet"], [F.col("value").asc()], "pos")
    return placed.select("facet", "value", F.col("pos").cast("int").alias("pos"))


FACET_VALUES_SQL = """
WITH v AS (
  SELECT 'deal_status' AS facet, trim(deal_status) AS value FROM freight_orders
  UNION SELECT 'payment_status', trim(payment_status) FROM freight_orders
  UNION SELECT 'cargo_status', trim(cargo_status) FROM freight_orders
  UNION SELECT 'table_name', table_name FROM audit_log)
SELECT facet, value, CAST(ROW_NUMBER() OVER (PARTITION BY facet ORDER BY value COLLATE "binary") AS INTEGER) AS pos
FROM v WHERE value IS NOT NULL AND value <> ''
"""



def _tone_sql(column: str) -> str:
    def any_of(words):
        return " OR ".join(f"contains(lower({column}), '{w}')" for w in words)
    return (f"CASE WHEN {any_of(vocab.TONE_GOOD)} THEN 'good' WHEN {any_of(vocab.TONE_BAD)} THEN 'bad' "
            f"WHEN {any_of(vocab.TONE_WARNING)} THEN 'warning' ELSE 'neutral' END")


ORDER_STATUS_TONES_SQL = f"""
SELECT id, {_tone_sql('deal_status')} AS deal_tone, {_tone_sql('cargo_status')} AS cargo_tone,
       {_tone_sql('payment_status')} AS payment_tone, {_tone_sql('debt_note')} AS debt_tone
FROM freight_orders
"""

RECEIVABLES_REPORT_SQL = """
SELECT o.id, o.order_code, strftime(o.order_date, '%d/%m/%Y') AS order_date, c.customer_name, o.goods,
       CASE WHEN o.revenue IS NULL THEN '-'
            ELSE '$' || format('{:,.2f}', CAST(round_even(o.revenue, 2) AS DOUBLE)) END AS revenue,
       o.payment_status, o.debt_note, strftime(o.eta, '%d/%m/%Y') AS eta
FROM freight_orders o LEFT JOIN customers c ON c.id = o.customer_id
WHERE COALESCE(contains(lower(o.payment_status), 'chưa'), false) OR COALESCE(contains(lower(o.debt_note), 'chưa'), false)
"""
