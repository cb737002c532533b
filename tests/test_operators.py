"""Operators without a SQL statement, checked against plain-Python versions on small built tables."""

import math
from datetime import datetime, timedelta

import pandas as pd
import pytest
from pyspark.sql import functions as F

from brinescope.operators import correlation as C
from brinescope.operators import windows as W
from brinescope.operators.dedup import first_by_rank
from brinescope.operators.recurrences import exp_smooth, peak_envelope
from brinescope.operators.resample import resample_hourly

T0 = datetime(2024, 3, 1)


def hourly_rows(values_by_station):
    """(station_id, hour, x) rows: one per hour, values may be None."""
    rows = []
    for sid, values in values_by_station.items():
        for i, v in enumerate(values):
            rows.append((sid, T0 + timedelta(hours=i), v))
    return rows


SERIES = {
    1: [None, None, 3.0, 5.0, None, 4.0, 10.0, None, None, 2.0, 8.0, 1.0, None, 7.0, 7.0, 0.5],
    2: [6.0, 6.0, 6.0],
    3: [None, None],
    4: [-1.0, None, 40.0, 2.0, 1.0, 0.0, None, 90.0, 3.0, 3.0, 3.0, 3.0, 60.0, 1.0],
}


@pytest.fixture(scope="module")
def series(spark):
    return spark.createDataFrame(hourly_rows(SERIES), "station_id bigint, hour timestamp, x double")


def by_station(df, col):
    out = {}
    for r in df.orderBy("station_id", "hour").collect():
        out.setdefault(r["station_id"], []).append(r[col])
    return out


def close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def brute_smooth(xs, alpha):
    y, out = None, []
    for x in xs:
        if x is not None:
            y = x if y is None else (1 - alpha) * y + alpha * x
        out.append(y)
    return out


@pytest.mark.parametrize("block_hours", [3, 168])
def test_exp_smooth_matches_loop(spark, series, block_hours):
    got = by_station(exp_smooth(series, ["station_id"], "hour", "x", alpha=0.05, block_hours=block_hours), "smoothed")
    for sid, xs in SERIES.items():
        want = brute_smooth(xs, 0.05)
        assert all(close(a, b) for a, b in zip(got[sid], want)), (sid, got[sid], want)


def brute_envelope(xs, events, decay):
    y, out = None, []
    for x, ev in zip(xs, events):
        if x is None:
            continue
        y = x if (y is None or ev) else max(x, decay * y)
        out.append(y)
    return out


@pytest.mark.parametrize("block_hours", [4, 168])
def test_peak_envelope_matches_loop(spark, series, block_hours):
    event = F.col("x") > 50
    got = by_station(peak_envelope(series, ["station_id"], "hour", "x", event, decay=0.85, block_hours=block_hours),
                     "envelope")
    for sid, xs in SERIES.items():
        events = [x is not None and x > 50 for x in xs]
        want = brute_envelope(xs, events, 0.85)
        assert len(got.get(sid, [])) == len(want)
        assert all(close(a, b) for a, b in zip(got.get(sid, []), want)), (sid, got.get(sid), want)


def test_interpolate_and_fill_match_pandas(spark, series):
    inter = by_station(W.interpolate(series, ["x"], ["station_id"], "hour"), "x")
    filled = by_station(W.fill_forward(series, ["x"], ["station_id"], "hour"), "x")
    for sid, xs in SERIES.items():
        s = pd.Series(xs, dtype="float64")
        want_i = s.interpolate(method="linear", limit_direction="both").tolist()
        want_f = s.ffill().bfill().tolist()
        norm = [None if (v is None or math.isnan(v)) else v for v in want_i]
        normf = [None if (v is None or math.isnan(v)) else v for v in want_f]
        assert all(close(a, b) for a, b in zip(inter[sid], norm)), (sid, inter[sid], norm)
        assert all(close(a, b) for a, b in zip(filled[sid], normf)), (sid, filled[sid], normf)


def test_pairwise_correlation_matches_pandas(spark):
    rows = [
        (1, 1.0, 2.0, None, 5.0), (1, 2.0, 4.1, 1.0, 5.0), (1, 3.0, None, 2.0, 5.0), (1, 4.0, 8.2, 2.5, 5.0),
        (1, None, 1.0, 7.0, 5.0), (1, 6.0, 11.0, 3.0, 5.0), (2, 1.0, 1.0, 1.0, 1.0), (2, 2.0, None, None, 2.0),
    ]
    df = spark.createDataFrame(rows, "station_id bigint, a double, b double, c double, d double")
    got = {(r["station_id"], r["a"], r["b"]): (r["n"], r["r"])
           for r in C.correlation_matrix(df, ["station_id"], ["a", "b", "c", "d"]).collect()}
    pdf = pd.DataFrame(rows, columns=["station_id", "a", "b", "c", "d"])
    for sid, part in pdf.groupby("station_id"):
        for x in "abcd":
            for y in "abcd":
                if x == y:
                    continue
                both = part[[x, y]].dropna()
                n, r = got[(sid, x, y)]
                assert n == len(both)
                want = both[x].corr(both[y]) if len(both) >= 2 else float("nan")
                if math.isnan(want):
                    assert r is None  # constant column or fewer than two pairs
                else:
                    assert close(r, want)


def test_first_by_rank_keeps_smallest(spark):
    # repeated instants with revised values; the (file, line) order decides
    rows = [(1, "t1", "b.csv", 5, 1.0), (1, "t1", "a.csv", 9, 2.0), (1, "t1", "a.csv", 3, 3.0),
            (1, "t2", "z.csv", 1, None), (2, "t1", "a.csv", 1, 4.0), (2, "t1", "a.csv", 1, 4.0)]
    df = spark.createDataFrame(rows, "sid bigint, t string, f string, line bigint, v double")
    got = {(r["sid"], r["t"]): r["v"] for r in first_by_rank(df, ["sid", "t"], ["v"], ["f", "line"]).collect()}
    assert got == {(1, "t1"): 3.0, (1, "t2"): None, (2, "t1"): 4.0}


def test_resample_fills_empty_hours_and_sums_to_zero(spark):
    rows = [(7, T0 + timedelta(minutes=5), 1.0, 2.0), (7, T0 + timedelta(minutes=50), 3.0, None),
            (7, T0 + timedelta(hours=3, minutes=1), None, None), (8, T0, None, 4.0)]
    df = spark.createDataFrame(rows, "sid bigint, time timestamp, a double, rain double")
    got = resample_hourly(df, ["sid"], ["a", "rain"], rules={"rain": "sum"}).orderBy("sid", "hour").collect()
    assert [(r["sid"], r["hour"], r["a"], r["rain"]) for r in got] == [
        (7, T0, 2.0, 2.0), (7, T0 + timedelta(hours=1), None, 0.0), (7, T0 + timedelta(hours=2), None, 0.0),
        (7, T0 + timedelta(hours=3), None, 0.0), (8, T0, None, 4.0)]
