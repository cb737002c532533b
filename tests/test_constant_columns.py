"""Constant columns, quartiles of any group, long hourly grids and episodes."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from brinescope.operators.correlation import correlation_matrix
from brinescope.operators.features import upwelling_index
from brinescope.operators.labels import episodes_of
from brinescope.operators.models import standardize
from brinescope.operators.quantiles import exact_quantiles
from brinescope.operators.resample import resample_hourly


def test_constant_columns_have_no_correlation_index_or_scale(spark):
    rows = spark.range(0, 196, 1, 4).select(
        F.lit(1).alias("station_id"), F.col("id").alias("hour"), F.lit(8.1).alias("ph"),
        F.rand(3).alias("water_temp"), F.rand(4).alias("nitrate"))
    r = {(x.a, x.b): x.r for x in correlation_matrix(rows, ["station_id"], ["ph", "water_temp", "nitrate"]).collect()}
    assert r["ph", "water_temp"] is None and r["nitrate", "ph"] is None and r["nitrate", "water_temp"] is not None
    assert upwelling_index(rows).where("upwelling_index is not null").count() == 0
    scaled = standardize(rows.withColumn("ph", F.when(F.col("hour") < 150, F.lit(8.1)).otherwise(8.6)), ["station_id"], ["ph"], F.col("hour") < 150)
    assert scaled.agg(F.max("ph")).first()[0] == pytest.approx(0.5)


def test_quartiles_equal_numpy(spark):
    rng = np.random.default_rng(5)
    groups = {"one": [3.5], "small": rng.normal(size=7), "ties": np.round(rng.normal(size=20_000), 1),
              "constant": np.full(500, 2.25), "outlier": [*rng.normal(size=999), 1e9]}
    rows = spark.createDataFrame([(k, float(v)) for k, vs in groups.items() for v in vs] + [("none", None)], "g string, v double")
    got = {r.g: r[1:] for r in exact_quantiles(rows, ["g"], "v", [0.25, 0.5, 0.75], ["a", "b", "c"]).collect()}
    assert set(got) == set(groups)
    for k, vs in groups.items():
        assert got[k] == pytest.approx(np.quantile(vs, [0.25, 0.5, 0.75]), rel=1e-12)


def test_grid_of_many_years_and_episodes(spark):
    rows = spark.sql("select 1 as station_id, timestamp'1970-01-01 05:10:00' as time, 1.0d as v union all select 1, timestamp'2024-02-29 03:59:00', 2.0d")
    grid = resample_hourly(rows, ["station_id"], ["v"])
    assert grid.agg(F.count("*"), F.min("hour").cast("string"), F.max("hour").cast("string")).first()[:] == (
        474_767, "1970-01-01 05:00:00", "2024-02-29 03:00:00")
    labels = [0, 1, 2, 1, 0, 2, None, 1]
    hours = spark.createDataFrame([(1, k, v) for k, v in enumerate(labels) if k != 6], "station_id long, k int, safety_label int")
    runs = episodes_of(hours.select("station_id", F.timestamp_seconds(F.col("k") * 3600).alias("hour"), "safety_label"))
    assert sorted((r.hours, r.danger_hours, r.worst_label) for r in runs.collect()) == [(1, 0, 1), (1, 1, 2), (3, 1, 2)]
