"""Report totals that follow the changes of a batch, without a new count of the tables.

All of these figures are sums or counts over rows. So what a batch does to them follows from the
rows it touched, as they were and as they are now: the reports run on these rows alone.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargosight.operators import customers as CU
from cargosight.operators import reports as R
from cargosight.operators.changes import record_key
from cargosight.operators.groups import rows_with, set_apart
from cargosight.sources.tables import CrmTables

_KEY = ["report", "item", "measure"]


def report_totals(customers: DataFrame, orders: DataFrame, fees: DataFrame, owners: DataFrame | None = None, fee_orders: DataFrame | None = None) -> DataFrame:
    """The figures of all reports as rows of ``report``, ``item``, ``measure`` and ``value``, without those that are zero.

    ``owners`` and ``fee_orders`` are the customers and orders that orders and fee lines can belong to, if these are
    others than the ones counted.
    """
    reports = {
        "monthly_totals": (R.monthly_totals(orders), "month", ["revenue", "profit"]),
        "customer_totals": (R.customer_totals(orders, customers if owners is None else owners), "customer_id", ["orders", "revenue", "profit"]),
        "fee_totals": (R.fee_totals(fees, orders if fee_orders is None else fee_orders), "order_id", ["fee_lines", "fee_total"]),
        "cargo_status_mix": (R.cargo_status_mix(orders), "cargo_status", ["orders"]),
        "stage_funnel": (CU.stage_funnel(customers), "stage", ["customers"]),
        "receivables_summary": (R.receivables_summary(orders), None, ["orders", "amount"]),
        "dashboard_kpis": (R.dashboard_kpis(orders, customers), None, ["profit", "revenue", "customers", "unpaid"]),
    }
    parts = []
    for name, (rows, item, measures) in reports.items():
        figures = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("decimal(30,4)").alias("value")) for m in measures])
        parts.append(rows.select(F.lit(name).alias("report"), (F.col(item).cast("string") if item else F.lit("all")).alias("item"), F.inline(figures)))
    return functools.reduce(DataFrame.unionByName, parts).filter("value != 0")


def moved_totals(totals: DataFrame, before: CrmTables, after: CrmTables, audit: DataFrame,
                 cut: Callable[[DataFrame], DataFrame] = lambda rows: rows, rest: CrmTables | None = None) -> DataFrame:
    """Every figure that differs between two versions of the tables: ``before`` and ``after``, 0 where there is no such item.

    ``totals`` are those of the first version, and ``audit`` has a row for each row changed since. An order whose
    customer was removed, and a fee line whose order was, must have been changed too. ``cut`` stores the rows counted.
    Rows that are the same in both versions can be left out of them and given as ``rest``, which is then read once for both.
    """
    names = cut(audit.select("table_name", record_key().alias("id")).distinct())
    counted = [[cut(rows_with(rows, "id", names.filter(F.col("table_name") == feed).select("id"))) for rows, feed in (
        (tables.customers, "customers"), (tables.freight_orders, "orders"), (tables.fees, "fees"))] for tables in (before, after)]

    def parents(table: str, columns: list[str], key: str, of: int) -> list[DataFrame]:
        """The rows of a table, in each version, that counted rows belong to."""
        ids = [rows[of].select(key) for rows in counted]
        found = [rows_with(getattr(tables, table).select(*columns), "id", i) for tables, i in zip((before, after), ids)]
        if rest is not None:
            same = cut(rows_with(getattr(rest, table).select(*columns), "id", ids[0].unionByName(ids[1])))
            found = [rows.unionByName(same) for rows in found]
        return [cut(rows) for rows in found]

    was, now = (report_totals(*rows, *with_parents) for rows, *with_parents in zip(
        counted, parents("customers", ["id", "customer_name"], "customer_id", 1), parents("freight_orders", ["id", "profit"], "order_id", 2)))
    moved = now.unionByName(was.withColumn("value", -F.col("value"))).groupBy(*_KEY).agg(F.sum("value").cast("decimal(30,4)").alias("more")).filter("more != 0")
    stored = F.coalesce("value", F.lit(0)).cast("decimal(30,4)")
    moved = cut(moved)
    return moved.join(set_apart(totals, {"item": moved.select("item")})[0], _KEY, "left").select(*_KEY, stored.alias("before"), (stored + F.col("more")).cast("decimal(30,4)").alias("after"))


def next_totals(totals: DataFrame, moved: DataFrame) -> DataFrame:
    """The totals after a batch, from those before it and the figures that moved."""
    near, rest = set_apart(totals, {"item": moved.select("item")})
    return rest.unionByName(near.join(moved, _KEY, "left_anti")).unionByName(moved.filter("after != 0").select(*_KEY, F.col("after").alias("value")))
