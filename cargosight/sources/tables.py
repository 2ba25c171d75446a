"""Typed readers of the stored tables.

Each table is one Parquet dataset ``<src>/<name>.parquet`` (a file or a folder of
part files). Reads use an explicit schema, so nothing is inferred and column
pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargosight import schema as S


def table_path(src: str, name: str) -> str:
    return f"{src.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, src: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    ddl = S.TABLE_SCHEMAS.get(name)
    reader = spark.read
    if ddl is not None:
        reader = reader.schema(ddl)
    return reader.parquet(table_path(src, name))


class CrmTables:
    """Lazy handles on the CRM tables of one folder.

    Attribute access reads the table on first use; nothing is scanned until an
    action runs, and each query only touches the columns it selects.
    """

    NAMES = tuple(S.TABLE_SCHEMAS)

    def __init__(self, spark: SparkSession, src: str, overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.src = src
        self._cache: dict[str, DataFrame] = dict(overrides or {})

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in self.NAMES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.src, name)
        return self._cache[name]

    def with_tables(self, **frames: DataFrame) -> "CrmTables":
        """A copy where the given tables are replaced (for next versions and tests)."""
        merged = dict(self._cache)
        merged.update(frames)
        return CrmTables(self.spark, self.src, merged)


def scan_orders(orders: DataFrame) -> DataFrame:
    """Orders newest first, undated last, then by id."""
    return orders.orderBy(F.col("order_date").desc_nulls_last(), F.col("id").asc())


def scan_fees(fees: DataFrame, order_id: int | None = None) -> DataFrame:
    """Fee lines, optionally of one order (the filter reaches the Parquet scan)."""
    return fees if order_id is None else fees.filter(F.col("order_id") == F.lit(order_id))


def scan_profiles(profiles: DataFrame, user_id: str | None = None) -> DataFrame:
    """Id, name and role of every user, or of one user."""
    out = profiles.select("id", "full_name", "role")
    return out if user_id is None else out.filter(F.col("id") == F.lit(user_id))


def scan_notes(notes: DataFrame, customer_id: int | None = None) -> DataFrame:
    """Notes newest first, optionally of one customer."""
    out = notes if customer_id is None else notes.filter(F.col("customer_id") == F.lit(customer_id))
    return out.orderBy(F.col("created_at").desc(), F.col("id").desc())


def combine_sources(frames: list[DataFrame]) -> DataFrame:
    """Union-all of frames whose columns differ (missing columns become null); no deduplication."""
    return functools.reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
