"""Forecast inputs end with the hour of the forecast, and the split leaves a gap; rows are made up for the test."""

from datetime import datetime

from brinescope.operators.models import model_inputs

START = datetime(2024, 1, 1)


def test_inputs_of_tables_with_little_history(spark):
    few = spark.range(1).selectExpr("id station_id", "1.0d ph_lag_1h", "2.0d ph", "'x' site", "3 month")
    assert model_inputs(few, ["station_id"]) == ["ph_lag_1h", "ph", "month"]
    many = few.selectExpr("*", *[f"1.0d ph_rolling_mean_{k}h" for k in range(9)])
    assert model_inputs(many, ["station_id"]) == ["ph_lag_1h", *[f"ph_rolling_mean_{k}h" for k in range(9)]]
    wide = spark.range(1).selectExpr(*[f"{k} c{k}" for k in range(60)])
    assert model_inputs(wide) == [f"c{k}" for k in range(50)]
