"""Comparing a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("stations", "readings", "array_values", "water_samples", "weather_obs", "external_weather",
          "tide_stations", "tide_levels", "tide_responses", "campaign_tide_responses")


def duck_frame(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return (v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v).to_datetime64()
    if v is pd.NaT:
        return None
    return v


def _rows(df: pd.DataFrame, key):
    key = key or list(df.columns)
    recs = [{c: _norm(v) for c, v in r.items()} for r in df.to_dict("records")]
    return sorted(recs, key=lambda r: tuple((r[k] is None, r[k]) for k in key))


def assert_same(spark_df, expected: pd.DataFrame, key, rel=1e-9, abs_=1e-9):
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), (len(got), len(expected))
    for g, e in zip(_rows(got, key), _rows(expected, key)):
        for c in got.columns:
            a, b = g[c], e[c]
            if a is None or b is None:
                assert a is None and b is None, (c, g, e)
            elif isinstance(a, float) or isinstance(b, float):
                assert math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_), (c, a, b, g)
            else:
                assert a == b, (c, a, b, g)
