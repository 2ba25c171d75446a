"""Customer and order search.

Search text is literal (regex characters are plain text), case-insensitive and
accent-sensitive; null never matches. The tests are JVM ``contains`` calls, so a
search is a filtered scan with no Python in the plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cargosight.functions.text import contains_any
from cargosight.operators.reports import orders_with_customer

CUSTOMER_SEARCH_COLUMNS = ("customer_name", "customer_code", "company", "email", "phone", "contact_person")
ORDER_SEARCH_COLUMNS = ("order_code", "goods", "shipper", "consignee", "customer_name")


def find_customers(customers: DataFrame, q: str = "đức") -> DataFrame:
    """Customers whose name or code contains q (not trimmed); empty q keeps all."""
    rows = customers if q == "" else customers.filter(contains_any(["customer_name", "customer_code"], q))
    return rows.select("id", "customer_code", "customer_name")


def customer_search(customers: DataFrame, q: str = " sao mai ") -> DataFrame:
    """Customers matching the trimmed q in name, code, company, email, phone or contact."""
    term = q.strip()
    rows = customers if term == "" else customers.filter(contains_any(list(CUSTOMER_SEARCH_COLUMNS), term))
    return rows.select("id", "customer_name", "customer_code", "company", "email", "phone", "contact_person")


def search_preview(customers: DataFrame, q: str = " sao mai ", k: int = 20) -> DataFrame:
    """The first k customer hits in name order (then id)."""
    order = [F.col("customer_name").asc(), F.col("id").asc()]
    top = customer_search(customers, q).orderBy(*order).limit(int(k))
    # At most k rows: numbering them in one window costs nothing.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "id", "customer_name")


def order_search(orders: DataFrame, customers: DataFrame, q: str = " cà phê ") -> DataFrame:
    """Orders matching the trimmed q in code, goods, shipper, consignee or customer name."""
    term = q.strip()
    rows = orders_with_customer(orders, customers)
    if term != "":
        rows = rows.filter(contains_any(list(ORDER_SEARCH_COLUMNS), term))
    return rows.select("id", "order_code", "order_date", "customer_name", "goods", "revenue",
                       "cargo_status", "payment_status")


def search_counts(customers: DataFrame, orders: DataFrame, q: str = " sao mai ") -> DataFrame:
    """Customer hits and order hits of one search, before any display limit."""
    c = customer_search(customers, q).agg(F.count(F.lit(1)).alias("hits")).select(
        F.lit("customers").alias("entity"), F.col("hits").cast("long").alias("hits"))
    o = order_search(orders, customers, q).agg(F.count(F.lit(1)).alias("hits")).select(
        F.lit("orders").alias("entity"), F.col("hits").cast("long").alias("hits"))
    return c.unionByName(o)


def _any_sql(cols, term):
    return "(" + " OR ".join(f"COALESCE(contains(lower({c}), lower('{term}')), false)" for c in cols) + ")"


FIND_CUSTOMERS_SQL = f"""
SELECT id, customer_code, customer_name FROM customers
WHERE {_any_sql(['customer_name', 'customer_code'], 'đức')}
"""

CUSTOMER_SEARCH_SQL = f"""
SELECT id, customer_name, customer_code, company, email, phone, contact_person FROM customers
WHERE {_any_sql(CUSTOMER_SEARCH_COLUMNS, 'sao mai')}
"""

SEARCH_PREVIEW_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY customer_name, id) AS INTEGER) AS rank, id, customer_name
FROM customers WHERE {_any_sql(CUSTOMER_SEARCH_COLUMNS, 'sao mai')}
QUALIFY rank <= 20
"""

ORDER_SEARCH_SQL = f"""
SELECT o.id, o.order_code, o.order_date, c.customer_name, o.goods, o.revenue, o.cargo_status, o.payment_status
FROM freight_orders o LEFT JOIN customers c ON c.id = o.customer_id
WHERE {_any_sql(['o.order_code', 'o.goods', 'o.shipper', 'o.consignee', 'c.customer_name'], 'cà phê')}
"""

SEARCH_COUNTS_SQL = f"""
SELECT 'customers' AS entity, CAST(COUNT(*) AS BIGINT) AS hits FROM customers
WHERE {_any_sql(CUSTOMER_SEARCH_COLUMNS, 'sao mai')}
UNION ALL
SELECT 'orders', CAST(COUNT(*) AS BIGINT)
FROM freight_orders o LEFT JOIN customers c ON c.id = o.customer_id
WHERE {_any_sql(['o.order_code', 'o.goods', 'o.shipper', 'o.consignee', 'c.customer_name'], 'sao mai')}
"""
