"""Shared fixtures: a local Spark session, the test-table folders, and a DuckDB comparison."""

from __future__ import annotations

import decimal
import math
import os

import duckdb
import pandas as pd
import pytest

from cargosight.session import build_session

CRM_TABLES = ("profiles", "customers", "freight_orders", "fees", "notes", "audit_log",
              "change_event", "raw_sheet", "manifest", "roster")


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8)
    yield session


@pytest.fixture(scope="session")
def sf_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        path = os.path.join(data_root(), "sf0.001")
    return path


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return round(float(v), 4)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo is not None else v
    if hasattr(v, "item") and not hasattr(v, "__len__"):
        v = v.item()
    if hasattr(v, "tolist") and hasattr(v, "__len__"):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return pd.Timestamp(v).tz_localize(None) if getattr(v, "tzinfo", None) else pd.Timestamp(v)
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in pdf.itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def duck_rows(src: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in CRM_TABLES:
        path = os.path.join(src, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    pdf = con.execute(sql).fetchdf()
    return list(pdf.columns), rows_of(pdf)


def assert_matches_sql(df, src: str, sql: str):
    """The Spark result and the DuckDB statement give the same columns and rows."""
    cols, expected = duck_rows(src, sql)
    assert df.columns == cols, (df.columns, cols)
    got = rows_of(df.toPandas())
    assert len(got) == len(expected), (len(got), len(expected))
    for g, e in zip(got, expected):
        assert g == e, (g, e)
