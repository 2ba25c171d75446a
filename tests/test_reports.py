"""Dashboard, order, shipment and receivables reports against their SQL statements."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cargosight.operators import reports as R
from cargosight.sources.tables import CrmTables
from tests.conftest import assert_matches_sql

CASES = [
    ("dashboard_kpis", lambda t: R.dashboard_kpis(t.freight_orders, t.customers), R.DASHBOARD_KPIS_SQL),
    ("monthly_totals", lambda t: R.monthly_totals(t.freight_orders), R.MONTHLY_TOTALS_SQL),
    ("month_over_month", lambda t: R.month_over_month(t.freight_orders), R.MONTH_OVER_MONTH_SQL),
    ("delivery_rate", lambda t: R.delivery_rate(t.freight_orders), R.DELIVERY_RATE_SQL),
    ("cargo_status_mix", lambda t: R.cargo_status_mix(t.freight_orders), R.CARGO_STATUS_MIX_SQL),
    ("top_customers", lambda t: R.top_customers(t.freight_orders, t.customers), R.TOP_CUSTOMERS_SQL),
    ("customer_totals", lambda t: R.customer_totals(t.freight_orders, t.customers), R.CUSTOMER_TOTALS_SQL),
    ("order_totals", lambda t: R.order_totals(t.freight_orders), R.ORDER_TOTALS_SQL),
    ("order_list", lambda t: R.order_list(t.freight_orders, t.customers), R.ORDER_LIST_SQL),
    ("fee_totals", lambda t: R.fee_totals(t.fees, t.freight_orders), R.FEE_TOTALS_SQL),
    ("shipment_eta", lambda t: R.shipment_eta(t.freight_orders, t.customers), R.SHIPMENT_ETA_SQL),
    ("eta_summary", lambda t: R.eta_summary(t.freight_orders), R.ETA_SUMMARY_SQL),
    ("receivables", lambda t: R.receivables(t.freight_orders, t.customers), R.RECEIVABLES_SQL),
    ("receivables_summary", lambda t: R.receivables_summary(t.freight_orders), R.RECEIVABLES_SUMMARY_SQL),
    ("receivables_by_customer", lambda t: R.receivables_by_customer(t.freight_orders, t.customers),
     R.RECEIVABLES_BY_CUSTOMER_SQL),
    ("top_debtor", lambda t: R.top_debtor(t.freight_orders, t.customers), R.TOP_DEBTOR_SQL),
]


@pytest.mark.parametrize("name,build,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, sf_dir, name, build, sql):
    assert_matches_sql(build(CrmTables(spark, sf_dir)), sf_dir, sql)


@pytest.mark.parametrize("name,build,sql", CASES[:8], ids=[c[0] for c in CASES[:8]])
def test_report_matches_sql_on_odd_rows(spark, odd_dir, name, build, sql):
    assert_matches_sql(build(CrmTables(spark, odd_dir)), odd_dir, sql)


def _golden(spark):
    """Hand-made orders and customers that pin the edge cases (invented rows)."""
    customers = spark.createDataFrame(
        [(1, "KH1", "u3", "Nguyễn Văn Đức", "Đã chốt"), (2, None, "u4", "Nguyễn Văn Đức", ""),
         (3, "KH3", "u3", "Acme", "Đang tư vấn"), (4, "KH4", None, "Trần Hoa", "Khác")],
        "id long, customer_code string, owner_id string, customer_name string, stage string",
    )
    d = dt.date.fromisoformat
    orders = spark.createDataFrame(
        [(1, "DH1", 1, d("2024-03-10"), Decimal(700), Decimal(1000), Decimal(300), "Đã giao hàng",
          d("2024-03-14"), "Đã thanh toán", None),
         (2, "DH2", 2, d("2024-02-14"), Decimal(600), Decimal(500), Decimal(-100), "Đang trung chuyển",
          d("2024-03-15"), "Chưa thanh toán", None),
         (3, "DH3", 3, d("2024-02-13"), Decimal(150), Decimal(200), Decimal(50), "Đã nhận hàng",
          d("2024-03-22"), "Đã thanh toán", "chưa đủ"),
         (4, "DH4", None, d("2023-12-01"), Decimal(300), Decimal(900), Decimal(600), "",
          d("2024-03-23"), "Chưa thanh toán", None),
         (5, None, 3, None, None, None, None, None, None, None, None),
         (6, None, None, None, Decimal(0), Decimal(0), Decimal(0), None, None, None, None)],
        "id long, order_code string, customer_id long, order_date date, cost decimal(20,4), "
        "revenue decimal(20,4), profit decimal(20,4), cargo_status string, eta date, "
        "payment_status string, debt_note string",
    )
    return customers, orders


def test_golden_dashboard(spark):
    customers, orders = _golden(spark)
    as_of = dt.date(2024, 3, 15)
    k = R.dashboard_kpis(orders, customers, None, as_of).first()
    assert (k.profit, k.revenue, k.customers, k.unpaid) == (Decimal(850), Decimal(2600), 4, 2)
    assert sorted(r.id for r in R.period_orders(orders, 30, as_of).collect()) == [1, 2]
    mom = {r.measure: r.change_pct for r in R.month_over_month(orders, None, as_of).collect()}
    assert mom["profit"] == pytest.approx(700.0)
    assert mom["revenue"] == pytest.approx(300 / 700 * 100)
    mom30 = {r.measure: r.change_pct for r in R.month_over_month(orders, 30, as_of).collect()}
    assert mom30 == {"profit": pytest.approx(400.0), "revenue": pytest.approx(100.0)}
    rate = R.delivery_rate(orders).first()
    assert (rate.delivered, rate.other) == (2, 4)
    mix = {r.cargo_status: r.orders for r in R.cargo_status_mix(orders).collect()}
    assert mix["Chưa rõ"] == 3
    t = R.order_totals(orders).first()
    assert (t.kept, t.total) == (4, 6) and t.margin_pct == pytest.approx(850 / 2600 * 100)
    e = R.eta_summary(orders, as_of).first()
    assert (e.tracked, e.due_soon, e.overdue) == (4, 2, 1)
    s = R.receivables_summary(orders).first()
    assert (s.orders, s.amount) == (3, Decimal(1600))
    by = [(r.customer_name, r.owed) for r in R.receivables_by_customer(orders, customers).orderBy("rank").collect()]
    assert by == [("Nguyễn Văn Đức", Decimal(500)), ("Acme", Decimal(200))]
    top = [(r.customer_name, r.profit) for r in R.top_customers(orders, customers, None, as_of).orderBy("rank").collect()]
    assert top == [("Nguyễn Văn Đức", Decimal(200)), ("Acme", Decimal(50))]


def test_top_customers_empty_without_profit(spark):
    customers, orders = _golden(spark)
    no_profit = orders.withColumn("profit", F.lit(None).cast("decimal(20,4)"))
    assert R.top_customers(no_profit, customers, None).count() == 0


def test_top_debtor_defaults_when_nobody_owes(spark):
    customers, orders = _golden(spark)
    paid = orders.withColumn("payment_status", F.lit("paid")).withColumn("debt_note", F.lit(None).cast("string"))
    row = R.top_debtor(paid, customers).first()
    assert (row.top_debtor, row.owed) == ("-", Decimal(0))


def test_results_do_not_depend_on_partitioning(spark, sf_dir):
    t = CrmTables(spark, sf_dir)
    a = R.order_list(t.freight_orders, t.customers).orderBy("seq").collect()
    b = R.order_list(t.freight_orders.repartition(13), t.customers.repartition(3)).orderBy("seq").collect()
    assert a == b


@pytest.mark.parametrize("name", ["customer_history", "note_timeline", "stage_board", "open_followups"])
def test_positions_do_not_depend_on_partitioning(spark, sf_dir, name):
    from cargosight.operators import customers as C
    from cargosight.operators import followups as N
    from cargosight.operators import order_views as V
    t = CrmTables(spark, sf_dir)
    build = {
        "customer_history": lambda o, c, n: V.customer_history(o, c),
        "note_timeline": lambda o, c, n: N.note_timeline(n),
        "stage_board": lambda o, c, n: C.stage_board(c),
        "open_followups": lambda o, c, n: N.open_followups(n, c),
    }[name]
    plain = build(t.freight_orders, t.customers, t.notes).collect()
    shuffled = build(t.freight_orders.repartition(17), t.customers.repartition(5), t.notes.repartition(11)).collect()
    key = lambda r: tuple(str(v) for v in r)
    assert sorted(plain, key=key) == sorted(shuffled, key=key)
