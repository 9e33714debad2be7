"""Shared fixtures: a local Spark session, table folders and a row-set comparison with DuckDB."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

PROJECT_TABLES = ("indicator_observations", "landed_files", "area_region_map", "area_population")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[4]")
        .config("spark.checkpoint.dir", folder)
        .appName("indicator-lake-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(session.conf.get("spark.checkpoint.dir"))
    yield session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


def duck_for(table_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in PROJECT_TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", v)
    if hasattr(v, "isoformat"):
        return ("t", v.replace(tzinfo=None).isoformat() if hasattr(v, "tzinfo") else v.isoformat())
    if hasattr(v, "item"):
        return _norm(v.item())
    return ("v", v)


def _sort_key(row):
    out = []
    for v in row:
        n = _norm(v)
        if n[0] == "f":
            out.append((1, f"{n[1]:.6g}"))
        elif v is None:
            out.append((2, ""))
        else:
            out.append((0, repr(n)))
    return out


def _close(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    na, nb = _norm(a), _norm(b)
    if na[0] == "f" and nb[0] == "f":
        return math.isclose(na[1], nb[1], rel_tol=rel, abs_tol=abs_tol)
    if na[0] == "f" and nb[0] == "v" and isinstance(nb[1], int):
        return math.isclose(na[1], nb[1], rel_tol=rel, abs_tol=abs_tol)
    if nb[0] == "f" and na[0] == "v" and isinstance(na[1], int):
        return math.isclose(na[1], nb[1], rel_tol=rel, abs_tol=abs_tol)
    return na == nb


def assert_same_rows(spark_df, con: duckdb.DuckDBPyConnection, sql: str, columns=None) -> int:
    """Assert that a Spark DataFrame and a DuckDB query hold the same multiset of rows."""
    cols = columns or spark_df.columns
    got = [tuple(r[c] for c in cols) for r in spark_df.select(*cols).collect()]
    rel = con.sql(sql)
    want_cols = rel.columns
    assert list(want_cols) == list(cols), f"columns differ: {want_cols} vs {cols}"
    want = [tuple(r) for r in rel.fetchall()]
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs duckdb {len(want)}"
    got.sort(key=_sort_key)
    want.sort(key=_sort_key)
    for g, w in zip(got, want):
        assert all(_close(a, b) for a, b in zip(g, w)), f"row differs:\n spark  {g}\n duckdb {w}"
    return len(got)
