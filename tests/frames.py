"""Comparing a Spark result with rows from DuckDB, independent of row order."""

import datetime as dt
import decimal

import numpy as np
import pandas as pd


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, np.datetime64):
        v = pd.Timestamp(v)
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if v != v:
            return None
        return str(int(v)) if v.is_integer() else repr(round(v, 6))
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        s = v.isoformat(sep=" ")
        return s[:-9] if s.endswith(" 00:00:00") else s
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, float):
        return str(int(v)) if v.is_integer() else repr(round(v, 6))
    return str(v)


def rows(df: pd.DataFrame) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in df.itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((x is None, x or "") for x in r))


def assert_same_rows(spark_df, duck_df: pd.DataFrame):
    got = spark_df.toPandas()
    assert list(got.columns) == list(duck_df.columns)
    a, b = rows(got), rows(duck_df)
    assert len(a) == len(b)
    assert a == b
