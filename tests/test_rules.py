"""Hazard labels at, below and above every threshold; a NULL value matches no rule."""

import pytest

from brinescope import profiles as P
from brinescope.operators.labels import classify, trigger_counts

# (column, value, expected label) for pier stations
PIER_CASES = [
    ("dissolved_oxygen_mgl", 1.99, 2), ("dissolved_oxygen_mgl", 2.0, 1), ("dissolved_oxygen_mgl", 3.99, 1),
    ("dissolved_oxygen_mgl", 4.0, 0),
    ("dissolved_oxygen_pct", 29.9, 2), ("dissolved_oxygen_pct", 30.0, 1), ("dissolved_oxygen_pct", 49.9, 1),
    ("dissolved_oxygen_pct", 50.0, 0),
    ("ph", 6.49, 2), ("ph", 6.5, 1), ("ph", 7.49, 1), ("ph", 7.5, 0), ("ph", 8.3, 0), ("ph", 8.31, 1), ("ph", 9.0, 1),
    ("ph", 9.01, 2),
    ("water_temp", 7.99, 2), ("water_temp", 8.0, 1), ("water_temp", 9.99, 1), ("water_temp", 10.0, 0),
    ("water_temp", 24.0, 0), ("water_temp", 24.01, 1), ("water_temp", 28.0, 1), ("water_temp", 28.01, 2),
    ("salinity", 14.99, 2), ("salinity", 15.0, 1), ("salinity", 27.99, 1), ("salinity", 28.0, 0),
    ("chlorophyll", 20.0, 0), ("chlorophyll", 20.01, 1), ("chlorophyll", 40.01, 1), ("chlorophyll", -1.0, 0),
    ("conductivity", 99.0, 0),
]

UPWELLING_CASES = [
    ("dissolved_oxygen_pct", 24.9, 2), ("dissolved_oxygen_pct", 25.0, 1), ("dissolved_oxygen_pct", 49.9, 1),
    ("dissolved_oxygen_pct", 50.0, 0),
    ("dissolved_oxygen_umol", 59.9, 2), ("dissolved_oxygen_umol", 60.0, 1), ("dissolved_oxygen_umol", 149.9, 1),
    ("dissolved_oxygen_umol", 150.0, 0),
    ("ph", 6.99, 2), ("ph", 7.0, 1), ("ph", 7.59, 1), ("ph", 7.6, 0), ("ph", 8.3, 0), ("ph", 8.31, 1), ("ph", 9.0, 1),
    ("ph", 9.01, 2),
    ("water_temp", 5.99, 2), ("water_temp", 6.0, 1), ("water_temp", 7.99, 1), ("water_temp", 8.0, 0),
    ("water_temp", 18.0, 0), ("water_temp", 18.01, 1), ("water_temp", 22.0, 1), ("water_temp", 22.01, 2),
    ("salinity", 24.99, 2), ("salinity", 25.0, 1), ("salinity", 29.99, 1), ("salinity", 30.0, 0),
    ("nitrate", 15.0, 0), ("nitrate", 15.01, 1), ("nitrate", 40.0, 1), ("nitrate", 40.01, 2),
    ("fluorescence", 30.0, 0), ("fluorescence", 30.01, 1), ("fluorescence", 80.0, 1), ("fluorescence", 80.01, 2),
    ("beam_attenuation", 40.0, 0), ("beam_attenuation", 40.01, 1),
]


def one_value_rows(spark, columns, cases):
    """One row per case with only that case's column set; a last row with every column NULL."""
    rows = []
    for i, (col, value, _) in enumerate(cases):
        rows.append(tuple([i] + [value if c == col else None for c in columns]))
    rows.append(tuple([len(cases)] + [None] * len(columns)))
    schema = "case_id int, " + ", ".join(f"{c} double" for c in columns)
    return spark.createDataFrame(rows, schema)


@pytest.mark.parametrize("rules, columns, cases", [
    (P.PIER_RULES, P.PIER_COLUMNS, PIER_CASES),
    (P.UPWELLING_RULES, P.UPWELLING_COLUMNS, UPWELLING_CASES),
], ids=["pier", "upwelling"])
def test_labels_at_thresholds(spark, rules, columns, cases):
    df = one_value_rows(spark, columns, cases)
    got = {r["case_id"]: r["safety_label"] for r in classify(df, rules).collect()}
    for i, (col, value, want) in enumerate(cases):
        assert got[i] == want, (col, value, got[i], want)
    assert got[len(cases)] == 0


def test_danger_outranks_caution_and_rules_overlap(spark):
    df = spark.createDataFrame([(1, 1.0, 45.0, 7.0)], "station_id bigint, dissolved_oxygen_mgl double, "
                                                      "chlorophyll double, ph double")
    assert classify(df, P.PIER_RULES).first()["safety_label"] == 2
    counts = {(r["tier"], r["rule"]): r["hours"] for r in trigger_counts(df, P.PIER_RULES, ["station_id"]).collect()}
    assert counts == {("DANGER", "do_mgl"): 1, ("CAUTION", "chlorophyll_20"): 1, ("CAUTION", "chlorophyll_40"): 1,
                      ("CAUTION", "ph"): 1}
