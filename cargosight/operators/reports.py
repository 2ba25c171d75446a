"""Dashboard, order, shipment and receivables reports.

Each report is one lazy plan over the stored tables: filters and projections
reach the Parquet scan, aggregates run partial-then-final, and one-row results
are built by unioning partial rows into a single aggregate rather than joining
one-row frames. ``as_of`` replaces the wall clock.

The ``*_SQL`` constants state what each report returns as DuckDB SQL over the
same tables, with the default parameters; the tests compare the two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cargosight import vocab
from cargosight.functions.display import days_until, format_rate, format_trend, month_of
from cargosight.functions.text import contains_any, contains_text, strip_text
from cargosight.operators.sequence import dense_sequence

DEFAULT_AS_OF = dt.date(2024, 12, 31)


def _date(value) -> Column:
    return F.lit(value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value)))


def sum0(c: Column | str) -> Column:
    """Sum of the non-null values, 0 when there are none, as decimal(30,4)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(col), F.lit(0)).cast("decimal(30,4)")


def count_where(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1))).cast("long")


def is_unpaid(orders_payment: Column | str = "payment_status") -> Column:
    """Payment status says "not yet" (literal, case-insensitive, accent-sensitive)."""
    return contains_text(orders_payment, vocab.UNPAID_KEYWORD)


def is_owed(payment: str = "payment_status", debt: str = "debt_note") -> Column:
    """Payment status or debt note says "not yet": the receivables rule."""
    return contains_any([payment, debt], vocab.UNPAID_KEYWORD)


def is_delivered(cargo: str = "cargo_status") -> Column:
    return contains_any([cargo], list(vocab.DELIVERED_KEYWORDS))


def period_orders(orders: DataFrame, days: int | None = None, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Orders of the last ``days`` days up to no upper bound; all orders when ``days`` is None.

    The cutoff day itself is included and undated orders are left out of a period.
    """
    if days is None:
        return orders
    return orders.filter(F.col("order_date") >= F.date_sub(_date(as_of), int(days)))


def customer_names(customers: DataFrame) -> DataFrame:
    return customers.select(F.col("id").alias("customer_id"), "customer_name")


def orders_with_customer(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders with the name of their customer; orders without one keep a null name."""
    return orders.join(customer_names(customers), "customer_id", "left")


# --- dashboard -------------------------------------------------------------------------

def dashboard_kpis(orders: DataFrame, customers: DataFrame, days: int | None = None,
                   as_of=DEFAULT_AS_OF) -> DataFrame:
    """Total profit, total revenue, customer count and unpaid order count of a period.

    The customer count ignores the period. Orders and customers are unioned as
    partial rows into one aggregate, so the plan is two scans and one aggregate.
    """
    o = period_orders(orders, days, as_of).select(
        F.col("profit"), F.col("revenue"),
        is_unpaid().cast("int").alias("unpaid"), F.lit(0).alias("customer"),
    )
    c = customers.select(
        F.lit(None).cast("decimal(20,4)").alias("profit"), F.lit(None).cast("decimal(20,4)").alias("revenue"),
        F.lit(0).alias("unpaid"), F.lit(1).alias("customer"),
    )
    return o.unionByName(c).agg(
        sum0("profit").alias("profit"),
        sum0("revenue").alias("revenue"),
        F.coalesce(F.sum("customer"), F.lit(0)).cast("long").alias("customers"),
        F.coalesce(F.sum("unpaid"), F.lit(0)).cast("long").alias("unpaid"),
    )


DASHBOARD_KPIS_SQL = """
SELECT CAST(COALESCE((SELECT SUM(profit) FROM freight_orders), 0) AS DECIMAL(30,4)) AS profit,
       CAST(COALESCE((SELECT SUM(revenue) FROM freight_orders), 0) AS DECIMAL(30,4)) AS revenue,
       CAST((SELECT COUNT(*) FROM customers) AS BIGINT) AS customers,
       CAST((SELECT COUNT(*) FROM freight_orders
             WHERE COALESCE(contains(lower(payment_status), 'chưa'), false)) AS BIGINT) AS unpaid
"""


def monthly_totals(orders: DataFrame, days: int | None = None, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Revenue and profit per calendar month of dated period orders; gaps are not filled."""
    return (
        period_orders(orders, days, as_of)
        .filter(F.col("order_date").isNotNull())
        .groupBy(month_of("order_date").alias("month"))
        .agg(sum0("revenue").alias("revenue"), sum0("profit").alias("profit"))
    )


MONTHLY_TOTALS_SQL = """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month,
       CAST(COALESCE(SUM(revenue), 0) AS DECIMAL(30,4)) AS revenue,
       CAST(COALESCE(SUM(profit), 0) AS DECIMAL(30,4)) AS profit
FROM freight_orders WHERE order_date IS NOT NULL GROUP BY 1
"""


def month_over_month(orders: DataFrame, days: int | None = None, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Percent change of profit and revenue, latest month with orders against the calendar
    month before it (0 when that month is empty, so a gap is not skipped).

    The monthly totals have one row per month, so the self-join on
    ``add_months(-1)`` and the top-1 run on a table bounded by the calendar.
    """
    months = monthly_totals(orders, days, as_of)
    latest = months.agg(F.max("month").alias("current_month"))
    cur = latest.join(months, latest["current_month"] == months["month"]).select(
        "current_month", F.col("revenue").alias("cur_revenue"), F.col("profit").alias("cur_profit")
    )
    prev = months.select(
        F.col("month").alias("prev_month"), F.col("revenue").alias("prev_revenue"),
        F.col("profit").alias("prev_profit"),
    )
    both = cur.join(prev, F.add_months(cur["current_month"], -1) == prev["prev_month"], "left")
    rows = both.select(
        "current_month",
        F.explode(F.array(
            F.struct(F.lit("profit").alias("measure"), F.col("cur_profit").alias("current"),
                     F.coalesce("prev_profit", F.lit(0)).cast("decimal(30,4)").alias("previous")),
            F.struct(F.lit("revenue").alias("measure"), F.col("cur_revenue").alias("current"),
                     F.coalesce("prev_revenue", F.lit(0)).cast("decimal(30,4)").alias("previous")),
        )).alias("m"),
    )
    cur_d, prev_d = F.col("m.current").cast("double"), F.col("m.previous").cast("double")
    return rows.select(
        F.col("m.measure").alias("measure"), "current_month",
        F.col("m.current").alias("current"), F.col("m.previous").alias("previous"),
        F.when(prev_d != 0, (cur_d - prev_d) / F.abs(prev_d) * 100).alias("change_pct"),
    )


MONTH_OVER_MONTH_SQL = """
WITH m AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS month,
         CAST(COALESCE(SUM(revenue), 0) AS DECIMAL(30,4)) AS revenue,
         CAST(COALESCE(SUM(profit), 0) AS DECIMAL(30,4)) AS profit
  FROM freight_orders WHERE order_date IS NOT NULL GROUP BY 1),
c AS (SELECT * FROM m WHERE month = (SELECT MAX(month) FROM m)),
p AS (SELECT c.month AS current_month, c.profit AS cp, c.revenue AS cr,
             CAST(COALESCE(pm.profit, 0) AS DECIMAL(30,4)) AS pp,
             CAST(COALESCE(pm.revenue, 0) AS DECIMAL(30,4)) AS pr
      FROM c LEFT JOIN m pm ON pm.month = CAST(c.month - INTERVAL 1 MONTH AS DATE))
SELECT 'profit' AS measure, current_month, cp AS current, pp AS previous,
       CASE WHEN pp <> 0 THEN (CAST(cp AS DOUBLE) - CAST(pp AS DOUBLE)) / abs(CAST(pp AS DOUBLE)) * 100 END AS change_pct
FROM p
UNION ALL
SELECT 'revenue', current_month, cr, pr,
       CASE WHEN pr <> 0 THEN (CAST(cr AS DOUBLE) - CAST(pr AS DOUBLE)) / abs(CAST(pr AS DOUBLE)) * 100 END
FROM p
"""


def delivery_rate(orders: DataFrame, days: int | None = None, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Orders whose cargo was delivered or received, the rest, and the delivered percentage."""
    agg = period_orders(orders, days, as_of).agg(
        count_where(is_delivered()).alias("delivered"), F.count(F.lit(1)).alias("n")
    )
    return agg.select(
        "delivered",
        (F.col("n") - F.col("delivered")).alias("other"),
        F.when(F.col("n") > 0, F.col("delivered").cast("double") / F.col("n") * 100)
        .otherwise(F.lit(0.0)).alias("rate_pct"),
    )


DELIVERY_RATE_SQL = """
WITH a AS (SELECT COUNT(*) FILTER (WHERE COALESCE(contains(lower(cargo_status), 'đã giao')
                                              OR contains(lower(cargo_status), 'đã nhận'), false)) AS d,
                  COUNT(*) AS n FROM freight_orders)
SELECT CAST(d AS BIGINT) AS delivered, CAST(n - d AS BIGINT) AS other,
       CASE WHEN n > 0 THEN CAST(d AS DOUBLE) / n * 100 ELSE 0.0 END AS rate_pct FROM a
"""


def cargo_status_mix(orders: DataFrame, days: int | None = None, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Orders per cargo status as stored (null and '' read as "unknown") and their share."""
    status = F.coalesce(F.nullif(F.col("cargo_status"), F.lit("")), F.lit(vocab.UNKNOWN_STATUS))
    period = period_orders(orders, days, as_of)
    counts = period.groupBy(status.alias("cargo_status")).agg(F.count(F.lit(1)).alias("orders"))
    total = period.agg(F.count(F.lit(1))).scalar()
    return counts.select("cargo_status", "orders",
                         (F.col("orders").cast("double") / total * 100).alias("share_pct"))


CARGO_STATUS_MIX_SQL = """
SELECT COALESCE(NULLIF(cargo_status, ''), 'Chưa rõ') AS cargo_status, COUNT(*) AS orders,
       CAST(COUNT(*) AS DOUBLE) / (SELECT COUNT(*) FROM freight_orders) * 100 AS share_pct
FROM freight_orders GROUP BY 1
"""


def top_customers(orders: DataFrame, customers: DataFrame, days: int | None = 365,
                  as_of=DEFAULT_AS_OF, k: int = 5) -> DataFrame:
    """The k customer names with the highest summed profit in the period.

    Namesakes merge because orders are grouped by the stored name. Empty when no
    period order has a profit at all.
    """
    period = period_orders(orders, days, as_of)
    any_profit = period.filter(F.col("profit").isNotNull()).exists()
    per_customer = period.groupBy("customer_id").agg(sum0("profit").alias("profit"))
    totals = per_customer.join(customer_names(customers), "customer_id").groupBy("customer_name").agg(
        sum0("profit").alias("profit"))
    top = totals.orderBy(F.col("profit").desc(), F.col("customer_name").asc()).limit(int(k)).filter(any_profit)
    # At most k rows remain, so numbering them in one window is free.
    rank = F.row_number().over(Window.orderBy(F.col("profit").desc(), F.col("customer_name").asc()))
    return top.select(rank.cast("int").alias("rank"), "customer_name", "profit")


TOP_CUSTOMERS_SQL = """
WITH p AS (SELECT * FROM freight_orders WHERE order_date >= DATE '2024-12-31' - INTERVAL 365 DAY),
t AS (SELECT c.customer_name, CAST(COALESCE(SUM(p.profit), 0) AS DECIMAL(30,4)) AS profit
      FROM p JOIN customers c ON c.id = p.customer_id GROUP BY 1)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY profit DESC, customer_name) AS INTEGER) AS rank, customer_name, profit
FROM t WHERE EXISTS (SELECT 1 FROM p WHERE profit IS NOT NULL)
QUALIFY rank <= 5
"""


def customer_totals(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Order count, revenue and profit of every customer; zeros when it has no orders.

    Orders are aggregated per customer id first (partial aggregation absorbs a busy
    customer), then joined to customers one row per id.
    """
    per = orders.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), sum0("revenue").alias("revenue"), sum0("profit").alias("profit")
    )
    return customers.select(F.col("id").alias("customer_id"), "customer_name").join(
        per, "customer_id", "left"
    ).select(
        "customer_id", "customer_name",
        F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(30,4)").alias("revenue"),
        F.coalesce("profit", F.lit(0)).cast("decimal(30,4)").alias("profit"),
    )


CUSTOMER_TOTALS_SQL = """
SELECT c.id AS customer_id, c.customer_name, CAST(COUNT(o.id) AS BIGINT) AS orders,
       CAST(COALESCE(SUM(o.revenue), 0) AS DECIMAL(30,4)) AS revenue,
       CAST(COALESCE(SUM(o.profit), 0) AS DECIMAL(30,4)) AS profit
FROM customers c LEFT JOIN freight_orders o ON o.customer_id = c.id
GROUP BY c.id, c.customer_name
"""


# --- order list ------------------------------------------------------------------------

def order_filter(deal: str | None = None, payment: str | None = None, cargo: str | None = None,
                 dated_only: bool = True) -> Column:
    """The order-list filter: exact match of trimmed statuses; undated orders hidden by default."""
    cond = F.lit(True)
    for column, value in (("deal_status", deal), ("payment_status", payment), ("cargo_status", cargo)):
        if value is not None:
            cond = cond & F.coalesce(strip_text(column) == strip_text(F.lit(value)), F.lit(False))
    if dated_only:
        cond = cond & F.col("order_date").isNotNull()
    return cond


def order_totals(orders: DataFrame, deal: str | None = None, payment: str | None = None,
                 cargo: str | None = None, dated_only: bool = True) -> DataFrame:
    """Rows kept by the filter, rows in all, kept revenue and profit, and margin (0 if no revenue)."""
    kept = order_filter(deal, payment, cargo, dated_only)
    agg = orders.agg(
        count_where(kept).alias("kept"), F.count(F.lit(1)).alias("total"),
        sum0(F.when(kept, F.col("revenue"))).alias("revenue"),
        sum0(F.when(kept, F.col("profit"))).alias("profit"),
    )
    return agg.select(
        "kept", "total", "revenue", "profit",
        F.when(F.col("revenue") != 0,
               F.col("profit").cast("double") / F.col("revenue").cast("double") * 100)
        .otherwise(F.lit(0.0)).alias("margin_pct"),
    )


ORDER_TOTALS_SQL = """
WITH a AS (SELECT COUNT(*) FILTER (WHERE order_date IS NOT NULL) AS kept, COUNT(*) AS total,
                  CAST(COALESCE(SUM(revenue) FILTER (WHERE order_date IS NOT NULL), 0) AS DECIMAL(30,4)) AS revenue,
                  CAST(COALESCE(SUM(profit) FILTER (WHERE order_date IS NOT NULL), 0) AS DECIMAL(30,4)) AS profit
           FROM freight_orders)
SELECT CAST(kept AS BIGINT) AS kept, CAST(total AS BIGINT) AS total, revenue, profit,
       CASE WHEN revenue <> 0 THEN CAST(profit AS DOUBLE) / CAST(revenue AS DOUBLE) * 100 ELSE 0.0 END AS margin_pct
FROM a
"""

ORDER_LIST_COLUMNS = (
    "id", "order_code", "order_date", "customer_name", "goods", "incoterm", "quantity_text",
    "origin_port", "destination_port", "revenue", "profit", "cargo_status", "payment_status", "eta",
)


def order_list(orders: DataFrame, customers: DataFrame, deal: str | None = None,
               payment: str | None = None, cargo: str | None = None, dated_only: bool = True) -> DataFrame:
    """The filtered order list, newest first (undated last, then id), numbered from 1."""
    kept = orders.filter(order_filter(deal, payment, cargo, dated_only))
    rows = orders_with_customer(kept, customers).select(*ORDER_LIST_COLUMNS)
    numbered = dense_sequence(rows, [F.col("order_date").desc_nulls_last(), F.col("id").asc()], "seq")
    return numbered.select("seq", *ORDER_LIST_COLUMNS)


ORDER_LIST_SQL = """
SELECT ROW_NUMBER() OVER (ORDER BY o.order_date DESC NULLS LAST, o.id) AS seq,
       o.id, o.order_code, o.order_date, c.customer_name, o.goods, o.incoterm, o.quantity_text,
       o.origin_port, o.destination_port, o.revenue, o.profit, o.cargo_status, o.payment_status, o.eta
FROM freight_orders o LEFT JOIN customers c ON c.id = o.customer_id
WHERE o.order_date IS NOT NULL
"""


def fee_totals(fees: DataFrame, orders: DataFrame) -> DataFrame:
    """Fee lines and their summed amount per order, for every order; profit is copied as stored."""
    per = fees.filter(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("fee_lines"), sum0("amount").alias("fee_total")
    )
    return orders.select(F.col("id").alias("order_id"), "profit").join(per, "order_id", "left").select(
        "order_id",
        F.coalesce("fee_lines", F.lit(0)).cast("long").alias("fee_lines"),
        F.coalesce("fee_total", F.lit(0)).cast("decimal(30,4)").alias("fee_total"),
        "profit",
    )


FEE_TOTALS_SQL = """
SELECT o.id AS order_id, CAST(COUNT(f.id) AS BIGINT) AS fee_lines,
       CAST(COALESCE(SUM(f.amount), 0) AS DECIMAL(30,4)) AS fee_total, o.profit
FROM freight_orders o LEFT JOIN fees f ON f.order_id = o.id GROUP BY o.id, o.profit
"""


# --- shipments ---------------------------------------------------------------------------

def _eta_bucket(days_left: Column) -> Column:
    return (F.when(days_left < 0, F.lit("overdue"))
            .when(days_left <= 7, F.lit("due_soon")).otherwise(F.lit("later")))


def shipment_eta(orders: DataFrame, customers: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every order with an ETA, its signed days left and its bucket; cargo status plays no part."""
    days_left = days_until("eta", _date(as_of))
    return orders_with_customer(orders.filter(F.col("eta").isNotNull()), customers).select(
        "id", "order_code", "customer_name", "goods", "cargo_status", "eta",
        days_left.cast("int").alias("days_left"), _eta_bucket(days_left).alias("bucket"),
    )


SHIPMENT_ETA_SQL = """
SELECT o.id, o.order_code, c.customer_name, o.goods, o.cargo_status, o.eta,
       CAST(o.eta - DATE '2024-12-31' AS INTEGER) AS days_left,
       CASE WHEN o.eta - DATE '2024-12-31' < 0 THEN 'overdue'
            WHEN o.eta - DATE '2024-12-31' <= 7 THEN 'due_soon' ELSE 'later' END AS bucket
FROM freight_orders o LEFT JOIN customers c ON c.id = o.customer_id
WHERE o.eta IS NOT NULL
"""


def shipment_list(shipments: DataFrame, bucket: str | None = None) -> DataFrame:
    """Due-soon, overdue or all shipments by ascending days left (then id), numbered from 1."""
    rows = shipments if bucket is None else shipments.filter(F.col("bucket") == F.lit(bucket))
    numbered = dense_sequence(rows, [F.col("days_left").asc(), F.col("id").asc()], "seq")
    return numbered.select("seq", *shipments.columns)


def due_soon_shipments(orders: DataFrame, customers: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Shipments arriving within the next seven days (0 to 7 days left), soonest first."""
    return shipment_list(shipment_eta(orders, customers, as_of), "due_soon")


def overdue_shipments(orders: DataFrame, customers: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Shipments whose ETA has passed, whatever their cargo status, most overdue first."""
    return shipment_list(shipment_eta(orders, customers, as_of), "overdue")


OVERDUE_SHIPMENTS_SQL = f"""
WITH s AS ({SHIPMENT_ETA_SQL})
SELECT ROW_NUMBER() OVER (ORDER BY days_left, id) AS seq, * FROM s WHERE bucket = 'overdue'
"""

DUE_SOON_SHIPMENTS_SQL = f"""
WITH s AS ({SHIPMENT_ETA_SQL})
SELECT ROW_NUMBER() OVER (ORDER BY days_left, id) AS seq, * FROM s WHERE bucket = 'due_soon'
"""


def eta_summary(orders: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Tracked, due-soon and overdue shipment counts."""
    days_left = days_until("eta", _date(as_of))
    return orders.agg(
        F.count("eta").cast("long").alias("tracked"),
        count_where((days_left >= 0) & (days_left <= 7)).alias("due_soon"),
        count_where(days_left < 0).alias("overdue"),
    )


ETA_SUMMARY_SQL = """
SELECT CAST(COUNT(eta) AS BIGINT) AS tracked,
       CAST(COUNT(*) FILTER (WHERE eta - DATE '2024-12-31' BETWEEN 0 AND 7) AS BIGINT) AS due_soon,
       CAST(COUNT(*) FILTER (WHERE eta < DATE '2024-12-31') AS BIGINT) AS overdue
FROM freight_orders
"""


# --- receivables -------------------------------------------------------------------------

RECEIVABLE_COLUMNS = ("id", "order_code", "order_date", "customer_name", "goods", "revenue",
                      "payment_status", "debt_note", "eta")


def receivables(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders still owed: payment status or debt note contains "chưa" ("not yet")."""
    return orders_with_customer(orders.filter(is_owed()), customers).select(*RECEIVABLE_COLUMNS)


_OWED_SQL = ("(COALESCE(contains(lower(payment_status), 'chưa'), false) "
             "OR COALESCE(contains(lower(debt_note), 'chưa'), false))")

RECEIVABLES_SQL = f"""
SELECT o.id, o.order_code, o.order_date, c.customer_name, o.goods, o.revenue, o.payment_status,
       o.debt_note, o.eta
FROM freight_orders o LEFT JOIN customers c ON c.id = o.customer_id
WHERE {_OWED_SQL}
"""


def receivables_summary(orders: DataFrame) -> DataFrame:
    """Number of owed orders and their full sale price (there are no part payments)."""
    return orders.filter(is_owed()).agg(
        F.count(F.lit(1)).cast("long").alias("orders"), sum0("revenue").alias("amount")
    )


RECEIVABLES_SUMMARY_SQL = f"""
SELECT CAST(COUNT(*) AS BIGINT) AS orders, CAST(COALESCE(SUM(revenue), 0) AS DECIMAL(30,4)) AS amount
FROM freight_orders WHERE {_OWED_SQL}
"""


def _owed_by_name(orders: DataFrame, customers: DataFrame) -> DataFrame:
    per_customer = orders.filter(is_owed()).groupBy("customer_id").agg(
        sum0("revenue").alias("owed"), F.count(F.lit(1)).alias("orders"))
    return per_customer.join(customer_names(customers), "customer_id").groupBy("customer_name").agg(
        sum0("owed").alias("owed"), F.sum("orders").alias("orders"))


def receivables_by_customer(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Amount owed per customer name (namesakes merge), ranked largest first, ties by name."""
    owed = _owed_by_name(orders, customers)
    ranked = dense_sequence(owed, [F.col("owed").desc(), F.col("customer_name").asc()], "rank")
    return ranked.select(F.col("rank").cast("int").alias("rank"), "customer_name", "owed", "orders")


RECEIVABLES_BY_CUSTOMER_SQL = f"""
WITH t AS (SELECT c.customer_name, CAST(COALESCE(SUM(o.revenue), 0) AS DECIMAL(30,4)) AS owed,
                  CAST(COUNT(*) AS BIGINT) AS orders
           FROM freight_orders o JOIN customers c ON c.id = o.customer_id
           WHERE {_OWED_SQL} GROUP BY 1)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY owed DESC, customer_name) AS INTEGER) AS rank, customer_name, owed, orders
FROM t
"""


def top_debtor(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """The name that owes most, or '-' when nobody owes (owed 0)."""
    top = _owed_by_name(orders, customers).orderBy(
        F.col("owed").desc(), F.col("customer_name").asc()
    ).limit(1)
    # Union with a default row, then keep the real row if there is one: no join needed.
    fallback = top.sparkSession.range(1).select(
        F.lit("-").alias("customer_name"), F.lit(0).cast("decimal(30,4)").alias("owed"),
        F.lit(1).alias("__fallback"),
    )
    both = top.select("customer_name", "owed", F.lit(0).alias("__fallback")).unionByName(fallback)
    best = both.agg(F.min_by(F.struct("customer_name", "owed"), "__fallback").alias("b"))
    return best.select(F.col("b.customer_name").alias("top_debtor"), F.col("b.owed").alias("owed"))


TOP_DEBTOR_SQL = f"""
WITH t AS (SELECT c.customer_name, CAST(COALESCE(SUM(o.revenue), 0) AS DECIMAL(30,4)) AS owed
           FROM freight_orders o JOIN customers c ON c.id = o.customer_id
           WHERE {_OWED_SQL} GROUP BY 1
           ORDER BY owed DESC, customer_name LIMIT 1)
SELECT COALESCE((SELECT customer_name FROM t), '-') AS top_debtor,
       CAST(COALESCE((SELECT owed FROM t), 0) AS DECIMAL(30,4)) AS owed
"""


def trend_badges(orders: DataFrame, days: int | None = None, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Display texts: '▲ 12%' / '▼ 5%' per month-over-month measure and the delivery rate '33.3%'."""
    trends = month_over_month(orders, days, as_of).select(
        "measure", format_trend("change_pct").alias("text")
    )
    rate = delivery_rate(orders, days, as_of).select(
        F.lit("delivery_rate").alias("measure"), format_rate("rate_pct").alias("text")
    )
    return trends.unionByName(rate)


TREND_BADGES_SQL = f"""
WITH m AS ({MONTH_OVER_MONTH_SQL}), r AS ({DELIVERY_RATE_SQL})
SELECT measure, CASE WHEN change_pct IS NULL THEN NULL
                     ELSE (CASE WHEN change_pct >= 0 THEN '▲ ' ELSE '▼ ' END)
                          || CAST(CAST(round_even(abs(change_pct), 0) AS BIGINT) AS VARCHAR) || '%' END AS text
FROM m
UNION ALL
SELECT 'delivery_rate', printf('%.1f', round_even(rate_pct, 1)) || '%' FROM r
"""
