"""Comparing a Spark result with a DuckDB statement of the same rules."""

from __future__ import annotations

import math
import os
from datetime import datetime, timezone

import duckdb
import pandas as pd

TABLES = ("position_reports", "report_files", "report_lines", "events")


def duckdb_rows(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 9)
    if isinstance(value, pd.Timestamp):
        value = value.to_pydatetime()
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            value = value.astimezone(timezone.utc).replace(tzinfo=None)
        return value
    if hasattr(value, "tolist"):
        return tuple(value.tolist())
    if isinstance(value, (list, tuple)):
        return tuple(value)
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return int(value)
    return value


def _rows(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    pdf = pdf[columns].astype(object).where(pdf[columns].notna(), None)
    return [tuple(_norm(v) for v in row) for row in pdf.itertuples(index=False, name=None)]


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_same_rows(spark_df, expected: pd.DataFrame) -> int:
    """Assert that a Spark DataFrame and a pandas frame hold the same multiset of rows."""
    columns = list(spark_df.columns)
    assert list(expected.columns) == columns, (list(expected.columns), columns)
    got = sorted(_rows(spark_df.toPandas(), columns), key=_key)
    want = sorted(_rows(expected, columns), key=_key)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs oracle {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"first difference: spark {g} vs oracle {w}"
    return len(got)
