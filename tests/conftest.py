"""Shared fixtures: one local Spark session and DuckDB views over the same test tables."""

from __future__ import annotations

import datetime
import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

from eventide.session import DEFAULT_SETTINGS
from eventide.sources.tables import SCHEMAS


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="eventide-test-")
    builder = SparkSession.builder.master("local[*]").appName("eventide-tests")
    for k, v in DEFAULT_SETTINGS.items():
        builder = builder.config(k, v)
    builder = (
        builder.config("spark.sql.shuffle.partitions", "8")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.driver.extraJavaOptions", f"-Dderby.system.home={scratch}")
    )
    session = builder.getOrCreate()
    session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def scratch_dir():
    return tempfile.mkdtemp(prefix="eventide-scratch-")


def sf_dir(scale: str = "sf0.01") -> str:
    return os.path.join(data_root(), scale)


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = os.path.join(base, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, (int,)) and not isinstance(v, bool):
        return int(v)
    if hasattr(v, "dtype") and getattr(v, "ndim", 1) == 0 and v.dtype.kind in "iu":
        return int(v)
    if hasattr(v, "dtype") and getattr(v, "ndim", 1) == 0 and v.dtype.kind == "f":
        return None if math.isnan(float(v)) else round(float(v), 6)
    if hasattr(v, "dtype") and getattr(v, "ndim", 1) == 0 and v.dtype.kind == "M":
        return pd.Timestamp(v).to_datetime64().astype("datetime64[us]")
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_datetime64().astype("datetime64[us]")
    if hasattr(v, "isoformat") and hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return pd.Timestamp(v).tz_convert("UTC").tz_localize(None).to_datetime64().astype("datetime64[us]")
    if hasattr(v, "isoformat") and hasattr(v, "hour"):
        return pd.Timestamp(v).to_datetime64().astype("datetime64[us]")
    if isinstance(v, datetime.date):
        return pd.Timestamp(v).to_datetime64().astype("datetime64[us]")
    if isinstance(v, dict):
        return tuple(sorted((k, _norm_value(x)) for k, x in v.items()))
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm_value(v) for v in rec))
    key = lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r)
    return sorted(out, key=lambda r: repr(key(r)))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    pdf = df.toPandas()
    return list(pdf.columns), rows_of(pdf, list(pdf.columns))


def assert_same_as_sql(df, sql: str, base: str):
    """The Spark result equals the DuckDB result as a multiset of rows, column names included."""
    cols, got = spark_rows(df)
    ref = duck(base).sql(sql).df()
    assert list(ref.columns) == cols, (list(ref.columns), cols)
    want = rows_of(ref, cols)
    assert len(got) == len(want), (len(got), len(want))
    if got != want:
        diff = [(g, w) for g, w in zip(got, want) if g != w][:5]
        raise AssertionError(f"rows differ, first differences: {diff}")
