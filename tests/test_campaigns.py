"""Campaign reports and the hazard rules behind them, on small made-up rows and on the stored campaign tables."""

from datetime import datetime, timedelta

import pandas as pd
import pytest

from brinescope import profiles as P
from brinescope.operators.labels import classify, explain
from brinescope.plans import  weather

START = datetime(2024, 1, 1)

# Column, value, and the label that the profile's published limits give it.
LIMITS = {
    "array": (P.ARRAY_RULES, [
        ("dissolved_oxygen_mgl", 1.99, 2), ("dissolved_oxygen_mgl", 2.0, 1), ("dissolved_oxygen_mgl", 4.0, 0),
        ("dissolved_oxygen_pct", 29.9, 2), ("dissolved_oxygen_pct", 30.0, 1), ("dissolved_oxygen_pct", 50.0, 0),
        ("ph", 6.49, 2), ("ph", 6.5, 1), ("ph", 7.5, 0), ("ph", 8.3, 0), ("ph", 9.0, 1), ("ph", 9.01, 2),
        ("water_temp", 7.9, 2), ("water_temp", 8.0, 1), ("water_temp", 10.0, 0), ("water_temp", 24.0, 0),
        ("water_temp", 28.0, 1), ("water_temp", 28.1, 2), ("salinity", 14.9, 2), ("salinity", 15.0, 1), ("salinity", 28.0, 0),
        ("turbidity", 20.0, 0), ("turbidity", 50.0, 1), ("turbidity", 50.1, 2), ("chlorophyll", 20.0, 0),
        ("chlorophyll", 20.1, 1), ("chlorophyll_eco", 20.1, 1), ("fdom", 50.0, 0), ("fdom", 50.1, 1)]),
    "reef": (P.REEF_RULES, [
        ("phycoerythrin_rfu", 50.0, 0), ("phycoerythrin_rfu", 100.0, 1), ("phycoerythrin_rfu", 100.1, 2),
        ("dissolved_oxygen_pct", 29.9, 2), ("dissolved_oxygen_pct", 30.0, 1), ("dissolved_oxygen_pct", 70.0, 0),
        ("ph", 5.99, 2), ("ph", 6.0, 1), ("ph", 6.5, 0), ("ph", 8.5, 0), ("ph", 9.0, 1), ("ph", 9.01, 2),
        ("turbidity", 50.0, 0), ("turbidity", 150.0, 1), ("turbidity", 150.1, 2), ("chlorophyll_rfu", 20.0, 0),
        ("chlorophyll_rfu", 20.1, 1), ("nitrate", 10.0, 0), ("nitrate", 10.1, 1), ("specific_conductance", 30.0, 0),
        ("specific_conductance", 29.9, 1)]),
    "generic": (P.GENERIC_RULES, [
        ("phycocyanin", 10.0, 0), ("phycocyanin", 20.0, 1), ("phycocyanin", 20.1, 2), ("dissolved_oxygen", 1.99, 2),
        ("dissolved_oxygen", 2.0, 1), ("dissolved_oxygen", 5.0, 0), ("ph", 5.99, 2), ("ph", 6.0, 1), ("ph", 8.5, 0),
        ("ph", 9.01, 2), ("turbidity", 50.0, 0), ("turbidity", 150.0, 1), ("turbidity", 150.1, 2), ("chlorophyll", 20.1, 1),
        ("nitrate", 10.0, 0), ("nitrate", 10.1, 1)]),
}


@pytest.mark.parametrize("profile", sorted(LIMITS))
def test_labels_at_the_limits(spark, profile):
    rules, cases = LIMITS[profile]
    columns = sorted({c for r in rules for c in r.columns})
    rows = [(k, *[v if c == name else None for c in columns]) for k, (name, v, _) in enumerate(cases)]
    df = spark.createDataFrame(rows, ", ".join(["id int", *[f"{c} double" for c in columns]]))
    got = {r.id: r for r in explain(classify(df, rules), rules).collect()}
    assert [got[k].safety_label for k in range(len(cases))] == [label for _, _, label in cases]
    assert all((r.reason_count == 0) == (r.safety_label == 0) for r in got.values())


@pytest.mark.parametrize("rules,turbidity", [(P.REEF_RULES, 30.0), (P.GENERIC_RULES, 50.0)])
def test_turbid_water_after_rain(spark, rules, turbidity):
    columns = sorted({c for r in rules for c in r.columns})
    cases = [(25.1, turbidity + 0.1), (25.0, turbidity), (25.1, turbidity), (None, turbidity)]
    rows = [[{"rain_cumulative_24h": rain, "turbidity": t}.get(c) for c in columns] for rain, t in cases]
    df = explain(classify(spark.createDataFrame(rows, ", ".join(f"{c} double" for c in columns)), rules), rules)
    found = [(r.safety_label, "rain_cumulative_24h = 25.1" in r.explanation) for r in df.collect()]
    assert found == [(1, True), (0, False), (0, False), (0, False)]


def test_merge_counts_by_hand(spark):
    def hours(*pairs):
        return spark.createDataFrame([(s, START + timedelta(hours=h)) for s, h in pairs], "station_id long, hour timestamp")

    stations = spark.createDataFrame([(1,), (2,), (3,)], "station_id long")
    got = weather.merge_counts(stations, [hours((1, 0), (1, 1)), hours((1, 1), (1, 2), (2, 0)), hours((1, 0), (2, 5))])
    assert sorted(map(tuple, got.collect())) == [(1, 2, 3, 3, 3), (2, 0, 1, 2, 2), (3, 0, 0, 0, 0)]
