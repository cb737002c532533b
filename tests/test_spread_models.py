"""Steps that work on blocks or samples of a series give what the whole series gives."""

from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from brinescope import profiles as P
from brinescope.operators import clusters, history, models, training, windows
from brinescope.operators import features as FE

T0 = datetime(2024, 1, 1)


@pytest.fixture(scope="module")
def hours(spark):
    """Made-up pier hours of two stations with missing values; one series skips hours."""
    rng = np.random.default_rng(4)
    rows = [(s, T0 + timedelta(hours=i * s), *[None if rng.random() < 0.1 else float(v) for v in rng.normal(10, 3, len(P.PIER_COLUMNS))], i % 3)
            for s in (1, 2) for i in range(400)]
    return spark.createDataFrame(rows, "station_id long, hour timestamp, " + ", ".join(f"{c} double" for c in P.PIER_COLUMNS) + ", safety_label int")


def test_windows_over_blocks_equal_those_over_the_series(hours, monkeypatch):
    monkeypatch.setattr(windows, "BLOCK_ROWS", 60)
    got = FE.pier_features(hours).orderBy("station_id", "hour").toPandas()
    want = hours.withColumns(FE.history_columns(hours, P.PIER_FEATURES)).orderBy("station_id", "hour").toPandas()
    assert len(got) == 800
    for column in want.columns[2:]:
        assert np.allclose(got[column].astype(float), want[column].astype(float), rtol=1e-9, atol=1e-9, equal_nan=True), column


def test_history_equals_window_functions(hours, monkeypatch):
    monkeypatch.setattr(windows, "BLOCK_ROWS", 60)
    odd = F.when(F.col("ph") > 14, float("nan")).otherwise(F.col("ph"))
    rows = hours.select("station_id", "hour", odd.alias("ph"), F.when(F.hour("hour") > 3, 0.1).alias("salinity"), F.when(F.hour("hour") == 5, F.col("chlorophyll")).alias("nitrate"))
    names, keys = ["ph", "salinity", "nitrate"], ["station_id"]
    made = windows.rolling_anomaly_columns(names, keys, "hour") | windows.lag_columns(names, [1, 7], keys, "hour") | windows.diff_columns(names, [6], keys, "hour")
    wanted = {f"{c}_{f}": (f, c, 24) for c in names for f in ("anomaly", "zscore")} | {f"{c}_lag_{n}h": ("lag", c, n) for c in names for n in (1, 7)}
    wanted |= {f"{c}_diff_6h": ("change", c, 6) for c in names}
    for c in names:
        made |= windows.rolling_sum_columns(c, [5], keys, "hour", f"{c}_sum")
        wanted[f"{c}_sum_5h"] = ("sum", c, 5)
    for f in ("mean", "std", "min", "max"):
        made |= windows.rolling_columns(names, [5], keys, "hour", f)
        wanted |= {f"{c}_rolling_{f}_5h": (f, c, 5) for c in names}
    got, want = history.with_history(rows, keys, "hour", wanted), rows.withColumns(made)
    assert set(got.columns) == set(want.columns)
    assert got.select(*want.columns).exceptAll(want).count() == 0 and got.count() == 800


def test_feature_tables_run_no_window_function_over_each_frame(hours):
    for made in (FE.pier_features(hours), FE.weather_features(hours.withColumn("rain_accumulation", F.col("ph")))):
        assert "stddev_samp" not in made._jdf.queryExecution().executedPlan().toString()


def test_rolling_columns_match_pandas(hours):
    made = windows.over_blocks(hours, ["station_id"], "hour", 12, lambda part: {
        k: v for stat in ("mean", "std", "min", "max") for k, v in windows.rolling_columns(["ph"], [12], part, "hour", stat).items()})
    got = made.where("station_id = 2").orderBy("hour").toPandas()
    rolling = got["ph"].astype(float).rolling(12, min_periods=1)
    for stat in ("mean", "min", "max"):
        assert np.allclose(got[f"ph_rolling_{stat}_12h"].astype(float), getattr(rolling, stat)(), equal_nan=True)
    assert np.allclose(got["ph_rolling_std_12h"].astype(float), got["ph"].astype(float).rolling(12, min_periods=2).std(), equal_nan=True)
    assert made.columns == [*hours.columns, *[f"ph_rolling_{s}_12h" for s in ("mean", "std", "min", "max")]]


def test_samples_are_bounded_and_whole_where_they_fit(hours):
    drawn = training.samples(hours, ["station_id"], 3, 100).groupBy("station_id", "sample").count().collect()
    assert len(drawn) == 6 and all(60 < r["count"] < 140 for r in drawn)
    assert training.samples(hours, ["station_id"], 2, 400).count() == 1600


def test_long_series_are_not_sent_whole_to_one_task(hours, tmp_path):
    hours.write.parquet(str(tmp_path / "hours"))
    rows = training.with_inputs(hours.sparkSession.read.parquet(str(tmp_path / "hours")), P.PIER_COLUMNS).select("station_id", "hour", "_x")
    fitted = rows.groupBy("station_id").agg(F.count("*").alias("n"))
    found = training.predict(rows, fitted, ["station_id"], ["hour"], lambda x, m: np.full(len(x), m.column("n")[0].as_py(), np.int32), len(P.PIER_COLUMNS))
    for made in (training.samples(rows, ["station_id"], 1, 65_536), found):
        plan = made._jdf.queryExecution().executedPlan().toString()
        assert "BuildRight" in plan and "BuildLeft" not in plan
    assert {(r.station_id, r.prediction) for r in found.collect()} == {(1, 400), (2, 400)}


def test_naive_bayes_judges_rows_in_blocks(hours):
    rows = hours.na.fill(0.0).withColumn("split", F.when(F.hour("hour") < 12, "train").otherwise("test"))
    found = models.gaussian_nb(rows, ["station_id"], P.PIER_COLUMNS)
    assert "_block" in found._jdf.queryExecution().executedPlan().toString()
    assert found.count() == rows.where("split = 'test'").count()


def test_gap_filling_deals_series_over_many_tasks(hours):
    filled = windows.interpolate(hours, ["ph"], ["station_id"], "hour")
    assert "REPARTITION_BY_NUM" in filled._jdf.queryExecution().executedPlan().toString()


def test_gaps_are_filled_once_for_both_results(hours):
    from brinescope.plans import weather

    for made in weather.clean_generic_of(hours.drop("safety_label")):
        assert "Window" not in made._jdf.queryExecution().executedPlan().toString()
    assert made.groupBy("station_id").count().collect()


def test_summaries_keep_weights_and_distances():
    rng = np.random.default_rng(3)
    x = np.concatenate([rng.normal(c, 1, (3000, 3)) for c in (0, 4, 9)])
    means, weight, spread = clusters.summarize(x, 512, rng)
    centre = rng.normal(size=3)
    assert len(means) <= 512 and weight.sum() == len(x)
    assert (weight * ((means - centre) ** 2).sum(axis=1) + spread).sum() == pytest.approx(((x - centre) ** 2).sum())


def test_clusters_of_blocks_are_as_tight_as_those_of_all_points(spark, monkeypatch):
    monkeypatch.setattr(models, "SUMMARY_POINTS", 1_000)
    rng = np.random.default_rng(6)
    x = rng.normal(size=(6000, 3)) * (1, 2, 3)
    points = spark.createDataFrame([(1, T0 + timedelta(hours=i), p.tolist()) for i, p in enumerate(x)], "station_id long, hour timestamp, x array<double>")
    got = models.best_runs(models.kmeans_runs(points, ["station_id"], {4: 10}), ["station_id"]).first().inertia
    every = np.ones(len(x))
    want = min(clusters.lloyd(x, every, 0 * every, clusters.spread_centers(x, every, 4, rng))[2].sum() for _ in range(10))
    assert got <= 1.01 * want


def test_correlations_do_not_depend_on_how_rows_are_dealt(hours):
    from brinescope.operators.correlation import correlation_matrix, target_correlation

    far = hours.withColumn("ph", F.col("ph") + 1e7)
    got = {(r.station_id, r.a, r.b): (r.n, r.r) for r in correlation_matrix(far.repartition(9), ["station_id"], ["ph", "salinity", "safety_label"]).collect()}
    frame = far.toPandas()
    for (station, a, b), (n, r) in got.items():
        pair = frame[frame.station_id == station][[a, b]].dropna().astype(float)
        assert n == len(pair) and r == pytest.approx(np.corrcoef(pair[a], pair[b])[0, 1], abs=1e-7) and r == got[station, b, a][1]
    target = {(x.station_id, x.feature): x.r for x in target_correlation(far, ["station_id"], ["ph"], "salinity").collect()}
    assert all(target[s, "ph"] == pytest.approx(got[s, "ph", "salinity"][1], abs=1e-9) for s in (1, 2))


def test_quantiles_with_outliers_and_ties_match_numpy(spark):
    from brinescope.operators.quantiles import exact_quantiles

    rng = np.random.default_rng(12)
    groups = {"outlier": np.append(rng.normal(size=9000), [1e9, -1e12]), "ties": rng.integers(0, 4, 8000).astype(float),
              "one": np.array([2.5]), "few": rng.normal(size=7), "steps": np.repeat([1.0, 2.0], [4000, 4000])}
    frame = spark.createDataFrame([(g, float(v)) for g, values in groups.items() for v in values] + [("few", None), ("none", None)], "g string, v double")
    probs = [0.25, 0.5, 0.75, 0.01]
    got = {r.g: r[1:] for r in exact_quantiles(frame.repartition(6), ["g"], "v", probs, ["a", "b", "c", "d"]).collect()}
    assert set(got) == set(groups)
    for g, values in groups.items():
        assert got[g] == pytest.approx(np.quantile(values, probs)), g
