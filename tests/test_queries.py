"""Queries whose result is checked against a plain-Python version computed from their own inputs."""

import math

import pandas as pd

from brinescope import profiles as P
from brinescope.plans import buoys, weather


def test_exp_smooth_query_matches_loop(spark, small_dir):
    hours = weather.hourly_weather(spark, small_dir).select("weather_station", "hour", "barometric_pressure").toPandas()
    got = weather.exp_smooth(spark, small_dir).toPandas()
    merged = hours.merge(got, on=["weather_station", "hour"]).sort_values(["weather_station", "hour"])
    assert len(merged) == len(hours) == len(got)
    for _, part in merged.groupby("weather_station"):
        y = None
        for x, out in zip(part["barometric_pressure"], part["pressure_smooth"]):
            if x is not None and not pd.isna(x):
                y = x if y is None else 0.95 * y + 0.05 * x
            if y is None:
                assert pd.isna(out)
            else:
                assert math.isclose(out, y, rel_tol=1e-9)


def _holding_rules(row, tier):
    out = []
    for rule in P.PIER_RULES:
        if rule.tier != tier:
            continue
        values = [row[c] for c in rule.columns]
        if any(v is None or pd.isna(v) for v in values):
            continue
        if bool(rule.test(*values)):
            out.append(rule.name)
    return out


def test_explanations_name_every_rule_of_the_tier(spark, odd_dir):
    hours = buoys.hourly_with_profile(spark, odd_dir, ("pier",)).toPandas()
    expl = buoys.explain_pier_labels(spark, odd_dir).toPandas()
    rows = hours.merge(expl, on=["station_id", "hour"])
    assert len(rows) == len(expl) == len(hours)
    for _, row in rows.iterrows():
        label = row["safety_label"]
        expected = len(_holding_rules(row, label)) if label > 0 else 0
        assert row["reason_count"] == expected
        if label > 0:
            assert len(row["explanation"].split("; ")) == expected
        else:
            assert row["explanation"]


def test_first_examples_are_the_earliest_hour_of_each_class(spark, small_dir):
    expl = buoys.explain_pier_labels(spark, small_dir).toPandas()
    first = buoys.first_examples(spark, small_dir).toPandas()
    want = expl.sort_values("hour").groupby(["station_id", "safety_label"], as_index=False).first()
    got = first.sort_values(["station_id", "safety_label"]).reset_index(drop=True)
    want = want.sort_values(["station_id", "safety_label"]).reset_index(drop=True)
    assert list(got["hour"]) == list(want["hour"])
    assert list(got["reason_count"]) == list(want["reason_count"])
