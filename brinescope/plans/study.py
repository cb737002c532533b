"""Model queries on pier stations, sensor arrays, and the study of all buoy and array sites."""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brinescope import profiles as P
from brinescope.operators import correlation as C
from brinescope.operators import features as FE
from brinescope.operators import models as M
from brinescope.operators import reports as R
from brinescope.operators.labels import classify, trigger_counts
from brinescope.operators.resample import resample_hourly
from brinescope.operators.training import with_figures
from brinescope.functions.cleaning import in_range, nan_to_null
from brinescope.plans import analysis, buoys, upwelling
from brinescope.session import new_output_dir
from brinescope.sources.sinks import persist_stage, write_table
from brinescope.sources.tables import read_table, stations_of
from brinescope.sources.tides import hourly_tide, join_tide_hourly

KEYS = ["station_id"]
LABEL = "safety_label"


# ---------------------------------------------------------------- classifier inputs

def split_of(spark: SparkSession, feats: DataFrame, out_dir: str) -> tuple[DataFrame, list[str]]:
    """Model inputs of labelled hours (NULL = 0) with their train/test split, written once; and the features' names."""
    names = M.model_inputs(feats, exclude=(*KEYS, LABEL))
    rows = M.temporal_split(feats.select(*KEYS, "hour", LABEL, *names).na.fill(0.0, names).na.fill(0, names), KEYS)
    return persist_stage(spark, rows, os.path.join(out_dir, "split_features"), KEYS), names


def pier_split(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> tuple[DataFrame, list[str]]:
    return split_of(spark, analysis.features_pier_rows(spark, data_dir), out_dir or new_output_dir(spark, "pier_features"))


def scaled(rows: DataFrame, names: list[str], keys: list[str] = KEYS) -> DataFrame:
    """Features scaled with the mean and deviation of each station's training rows."""
    return M.standardize(rows, keys, names, F.col("split") == "train")


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.temporal_split(buoys.label_pier_hours(spark, data_dir), KEYS).select(*KEYS, "hour", "split")


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, names = pier_split(spark, data_dir)
    return R.long_values(scaled(rows, names), [*KEYS, "hour"], names, "feature", "value")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = M.temporal_split(buoys.label_pier_hours(spark, data_dir), KEYS)
    return M.class_weights(rows.where(F.col("split") == "train"), KEYS).select(*KEYS, LABEL, "count", "weight")


def logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, names = pier_split(spark, data_dir)
    return M.logistic_regression(scaled(rows, names), KEYS, names)


def naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, names = pier_split(spark, data_dir)
    return M.gaussian_nb(scaled(rows, names), KEYS, names)


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    out_dir = new_output_dir(spark, "random_forest")
    rows, names = pier_split(spark, data_dir, out_dir)
    return M.random_forest(rows, KEYS, names, os.path.join(out_dir, "forest"))


def predictions_of(spark: SparkSession, rows: DataFrame, names: list[str], out_dir: str, keys: list[str] = KEYS,
                   kept: Sequence[str] = M.KEPT) -> DataFrame:
    """Test-row predictions of the three classifiers on one feature table, written once: (keys, kept, prediction, model).

    There is one model of each kind for each value of keys.
    """
    inputs = persist_stage(spark, scaled(rows, names, keys), os.path.join(out_dir, "scaled_features"), keys)
    found = {
        "logistic_regression": M.logistic_regression(inputs, keys, names, kept),
        "naive_bayes": M.gaussian_nb(inputs, keys, names, kept=kept),
        "random_forest": M.random_forest(rows, keys, names, os.path.join(out_dir, "forest"), kept),
    }
    paths = [write_table(df.withColumn("model", F.lit(name)), os.path.join(out_dir, "predictions", name)) for name, df in found.items()]
    return spark.read.parquet(*paths)


def pier_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    out_dir = new_output_dir(spark, "predictions")
    return predictions_of(spark, *pier_split(spark, data_dir, out_dir), out_dir)


def model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.metrics(pier_predictions(spark, data_dir), KEYS)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.confusion(pier_predictions(spark, data_dir), KEYS)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = persist_stage(spark, analysis.features_pier_rows(spark, data_dir), new_output_dir(spark, "pier_features"), KEYS)
    names = [c for c, t in feats.dtypes if t in ("double", "int", "bigint") and c not in (*KEYS, LABEL)]
    return M.forest_importance(feats, KEYS, names).select(*KEYS, "feature", "importance", "rank")


# ---------------------------------------------------------------- regimes

CORE = list(P.CLUSTER_COLUMNS)


def core_points(hours: DataFrame, core: list[str]) -> DataFrame:
    """Complete hours of the core parameters, standardised per station (population std)."""
    complete = hours.na.drop(subset=core).select(*KEYS, "hour", *core)
    points = M.standardize(complete, KEYS, core)
    return points.select(*KEYS, "hour", F.array(*[F.col(c) for c in core]).alias("x"))


def without_unmeasured(hours: DataFrame, core: list[str]) -> DataFrame:
    """Hours in which a parameter that the station never measures is constant, so that the others decide its regimes."""
    station = Window.partitionBy(*KEYS)
    return hours.withColumns({c: F.when(F.count(c).over(station) == 0, F.lit(0.0)).otherwise(F.col(c)) for c in core})


def pier_core_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pier stations' points, written once as several steps read them."""
    points = core_points(buoys.hourly_with_profile(spark, data_dir, ("pier",), P.PIER_COLUMNS), CORE)
    return persist_stage(spark, points, new_output_dir(spark, "core_points"))


def regimes_of(points: DataFrame, k: int = 4, starts: int = 20) -> DataFrame:
    """Cluster of each point, numbered by ascending mean of the first parameter, from the best of several starts."""
    runs = M.kmeans_runs(points, KEYS, {k: starts})
    best = M.best_runs(runs, KEYS)
    chosen = runs.join(best.select(*KEYS, "k", "start"), [*KEYS, "k", "start"], "left_semi")
    order = Window.partitionBy(*KEYS).orderBy(F.col("center")[0], F.col("cluster"))
    numbered = chosen.withColumn("cluster", (F.row_number().over(order) - 1).cast("int"))
    return M.assign(points, numbered.select(*KEYS, "k", "start", "cluster", "center"), KEYS).select(*KEYS, "hour", "cluster")


def kmeans_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    return regimes_of(pier_core_points(spark, data_dir))


def elbow_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    runs = M.kmeans_runs(pier_core_points(spark, data_dir), KEYS, {k: 10 for k in range(2, 8)})
    return M.best_runs(runs, KEYS).select(*KEYS, F.col("k").cast("int"), "inertia")


def cluster_profile_of(assigned: DataFrame, labelled: DataFrame, core: list[str]) -> DataFrame:
    rows = assigned.join(labelled.select(*KEYS, "hour", LABEL, *core), [*KEYS, "hour"])
    out = rows.groupBy(*KEYS, "cluster").agg(
        F.count(F.lit(1)).alias("size"), *[F.avg(c).alias(c) for c in core],
        *[F.count_if(F.col(LABEL) == k).alias(f"_c{k}") for k in (0, 1, 2)])
    total = F.sum("size").over(Window.partitionBy(*KEYS))
    return out.select(
        *KEYS, F.col("cluster").cast("int"), "size", R.pct(F.col("size"), total).alias("share_pct"), *core,
        R.pct(F.col("_c0"), F.col("size")).alias("safe_pct"), R.pct(F.col("_c1"), F.col("size")).alias("caution_pct"),
        R.pct(F.col("_c2"), F.col("size")).alias("danger_pct"))


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled = persist_stage(spark, buoys.labelled_hours(spark, data_dir, "pier"), new_output_dir(spark, "labelled"), KEYS)
    return cluster_profile_of(regimes_of(core_points(labelled, CORE)), labelled, CORE)


def pca_of(points: DataFrame, dim: int) -> DataFrame:
    comps = M.pca_two(points, KEYS, dim)
    joined = with_figures(points, comps, KEYS)
    centred = F.zip_with(F.col("x"), F.col("mean"), lambda a, b: a - b)
    return joined.select(*KEYS, "hour", M.dot(centred, F.col("v1")).alias("pc1"), M.dot(centred, F.col("v2")).alias("pc2"),
                         "explained1", "explained2")


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    return pca_of(pier_core_points(spark, data_dir), len(CORE))


# ---------------------------------------------------------------- sensor arrays

def array_wide_of(values: DataFrame) -> DataFrame:
    """One row per (station_id, file, idx): known variables as columns, flags as <column>_qc.

    A single grouped aggregate with one conditional max per known name; exact
    repeats of a record collapse because they carry the same value.
    """
    name, v = F.col("long_name"), nan_to_null(F.col("value"))
    v = F.when(v >= P.ARRAY_SENTINEL_BELOW, v)
    aggs = [F.min("epoch_s").alias("_epoch")]
    aggs += [F.max(F.when(name == long, v)).alias(col) for long, col in P.ARRAY_VARIABLES.items()]
    aggs += [F.max(F.when(name == long + P.ARRAY_FLAG_SUFFIX, v)).cast("int").alias(f"{col}_qc")
             for long, col in P.ARRAY_VARIABLES.items()]
    known = list(P.ARRAY_VARIABLES) + [n + P.ARRAY_FLAG_SUFFIX for n in P.ARRAY_VARIABLES]
    wide = values.where(name.isin(*known)).groupBy("station_id", "file", "idx").agg(*aggs)
    return wide.select("station_id", "file", "idx", F.timestamp_seconds("_epoch").alias("time"),
                       *P.ARRAY_COLUMNS, *[f"{c}_qc" for c in P.ARRAY_COLUMNS])


def array_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    return array_wide_of(read_table(spark, data_dir, "array_values"))


ARRAY_OUT = [*P.ARRAY_COLUMNS, "tide_height"]


def array_masked(wide: DataFrame) -> DataFrame:
    """Array samples without values outside the valid ranges."""
    return wide.withColumns({c: in_range(F.col(c), *b) for c, b in P.ARRAY_RANGES.items()})


def array_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gapless hourly means of the range-masked array samples."""
    return resample_hourly(array_masked(array_wide(spark, data_dir)), KEYS, P.ARRAY_COLUMNS)


def array_labelled(spark: SparkSession, data_dir: str, hours: DataFrame, levels: DataFrame | None = None) -> DataFrame:
    """Array hours with the gauge's hourly tide and hazard labels; levels defaults to the stored tide levels."""
    tide = hourly_tide(read_table(spark, data_dir, "tide_levels") if levels is None else levels)
    joined = join_tide_hourly(hours, stations_of(spark, data_dir, "array"), tide)
    return classify(joined.select(*KEYS, "hour", *ARRAY_OUT), P.ARRAY_RULES)


def array_station_run(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The whole array job; writes samples, hourly and labelled tables and reports, returns the labelled hourly table."""
    out_dir = output_dir or new_output_dir(spark, "array_station_run")
    samples = persist_stage(spark, array_masked(array_wide(spark, data_dir)), os.path.join(out_dir, "samples"), KEYS)
    hours = persist_stage(spark, resample_hourly(samples, KEYS, P.ARRAY_COLUMNS), os.path.join(out_dir, "hourly"), KEYS)
    labelled = persist_stage(spark, array_labelled(spark, data_dir, hours), os.path.join(out_dir, "labelled"), KEYS)
    reports = {
        "summary_stats": R.summary_stats(samples, KEYS, P.ARRAY_COLUMNS),
        "label_distribution": R.label_distribution(labelled, KEYS),
        "trigger_summary": trigger_counts(labelled, P.ARRAY_RULES, KEYS),
        "correlation_matrix": C.correlation_matrix(labelled, KEYS, [*ARRAY_OUT, LABEL]),
        "label_correlation": C.target_correlation(labelled, KEYS, ARRAY_OUT, LABEL),
        "features": FE.pier_features(labelled),
    }
    for name, df in reports.items():
        write_table(df, os.path.join(out_dir, name))
    return labelled


# ---------------------------------------------------------------- all profiles

def all_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    pier = buoys.labelled_hours(spark, data_dir, "pier").select(*KEYS, "hour", LABEL)
    up = buoys.labelled_hours(spark, data_dir, "upwelling").select(*KEYS, "hour", LABEL)
    arr = classify(array_hours(spark, data_dir), P.ARRAY_RULES).select(*KEYS, "hour", LABEL)
    return pier.unionByName(up).unionByName(arr)


def station_label_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    summary = R.label_summary_wide(all_labels(spark, data_dir), KEYS)
    st = stations_of(spark, data_dir).select("station_id", "site", "profile")
    return summary.join(st, KEYS, "inner").select(
        *KEYS, "site", "profile", "total_hours", "safe_hours", "caution_hours", "danger_hours",
        "safe_pct", "caution_pct", "danger_pct")


@dataclass(frozen=True)
class Site:
    """What the study looks at for one kind of station."""

    rows: Callable[[SparkSession, str], DataFrame]
    variables: tuple[str, ...]
    features: Callable[[DataFrame], DataFrame]
    core: tuple[str, ...]


def array_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return array_labelled(spark, data_dir, array_hours(spark, data_dir))


SITES = {
    "pier": Site(buoys.pier_rows, (*P.PIER_COLUMNS, "tide_height"), FE.pier_features, P.CLUSTER_COLUMNS),
    "upwelling": Site(upwelling.upwelling_rows, P.UPWELLING_COLUMNS, FE.upwelling_features, P.UPWELLING_CLUSTER_COLUMNS),
    "array": Site(array_rows, tuple(ARRAY_OUT), FE.pier_features, P.CLUSTER_COLUMNS),
}


def site_reports(spark: SparkSession, data_dir: str, profile: str, out_dir: str) -> str:
    """Write all reports on the stations of one profile; returns where its model comparison lies."""
    site = SITES[profile]
    core = list(site.core)
    rows = persist_stage(spark, site.rows(spark, data_dir), os.path.join(out_dir, "hours"), KEYS)
    corr = persist_stage(spark, C.supported(C.target_correlation(rows, KEYS, site.variables, LABEL)),
                         os.path.join(out_dir, "supported_correlation"))
    predictions = predictions_of(spark, *split_of(spark, site.features(rows), out_dir), out_dir)
    points = persist_stage(spark, core_points(without_unmeasured(rows, core), core), os.path.join(out_dir, "core_points"))
    regimes = persist_stage(spark, regimes_of(points), os.path.join(out_dir, "regimes"))
    reports = {
        "top_by_sign": C.top_by_sign(corr, KEYS),
        "top_predictor": C.top_predictor(corr, stations_of(spark, data_dir, profile), KEYS),
        "confusion_matrix": M.confusion(predictions, KEYS),
        "cluster_profile": cluster_profile_of(regimes, rows, core),
        "pca_projection": pca_of(points, len(core)),
    }
    for name, df in reports.items():
        write_table(df, os.path.join(out_dir, name))
    return write_table(M.metrics(predictions, KEYS), os.path.join(out_dir, "model_metrics"))


def multi_site_study(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Label summaries, correlations, classifiers with metrics, regimes and projection of pier, upwelling and array stations.

    Writes a folder of reports for each profile and returns the model comparison of all stations.
    """
    out_dir = output_dir or new_output_dir(spark, "multi_site_study")
    write_table(station_label_summary(spark, data_dir), os.path.join(out_dir, "label_summary"))
    return spark.read.parquet(*[site_reports(spark, data_dir, profile, os.path.join(out_dir, profile)) for profile in SITES])
