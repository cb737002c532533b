"""Analysis of what drives unsafe hours at pier stations: correlations, rankings, class contrasts, features."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brinescope import profiles as P
from brinescope.functions.calendar import calendar_columns, cyclic_columns
from brinescope.operators import correlation as C
from brinescope.operators import features as FE
from brinescope.operators import reports as R
from brinescope.operators import windows as W
from brinescope.plans import buoys
from brinescope.session import new_output_dir
from brinescope.sources.sinks import persist_stage, write_table
from brinescope.sources.tables import stations_of

KEYS = ["station_id"]
PIER_VARIABLES = [*P.PIER_COLUMNS, "tide_height"]
LABEL = "safety_label"


def driver_reports(table: DataFrame, keys, params, rain_col: str | None = None,
                   importance: bool = True) -> dict[str, DataFrame]:
    """Reports of a labelled table: statistics, correlations, class contrast, unsafe shares.

    The forest importances join the bundle when importance is true.
    """
    keys = list(keys)
    params = [p for p in params if p in table.columns]
    out = {
        "summary_stats": R.summary_stats(table, keys, params),
        "correlation_matrix": C.correlation_matrix(table, keys, [*params, LABEL]),
        "label_correlation": C.target_correlation(table, keys, params, LABEL),
        "class_comparison": R.class_comparison(table, keys, params),
        "unsafe_by_hour": R.unsafe_share(table, keys, "hour_of_day", F.hour("hour")),
        "unsafe_by_month": R.unsafe_share(table, keys, "month", F.month("hour")),
    }
    if rain_col and rain_col in table.columns:
        out["unsafe_by_rain"] = R.unsafe_share(table, keys, "heavy_rain", F.coalesce(F.col(rain_col) > 25, F.lit(False)))
    if importance:
        from brinescope.operators.models import forest_importance
        feats = [c for c, t in table.dtypes if t in ("double", "int", "bigint") and c not in (*keys, LABEL)]
        out["feature_importance"] = forest_importance(table, keys, feats)
    return out


# ---------------------------------------------------------------- correlation queries

def label_correlation_of(rows: DataFrame) -> DataFrame:
    return C.target_correlation(rows, KEYS, PIER_VARIABLES, LABEL)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.correlation_matrix(buoys.pier_rows(spark, data_dir), KEYS, [*PIER_VARIABLES, LABEL])


def label_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_correlation_of(buoys.pier_rows(spark, data_dir))


def supported_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.supported(label_correlation(spark, data_dir))


def signed_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.signed_extremes(label_correlation(spark, data_dir), KEYS, k=5)


def top_absolute(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.top_absolute(label_correlation(spark, data_dir), KEYS, k=15)


def top_by_sign(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.top_by_sign(supported_correlation(spark, data_dir), KEYS, k_pos=15, k_neg=5)


def top_predictor(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.top_predictor(supported_correlation(spark, data_dir), stations_of(spark, data_dir, "pier"), KEYS)


def top_submatrix_of(rows: DataFrame, k: int = 5) -> DataFrame:
    corr = label_correlation_of(rows)
    chosen = C.top_absolute(corr, KEYS, k).select(*KEYS, F.col("feature").alias("variable"))
    stations = rows.select(*KEYS).distinct().withColumn("variable", F.lit(LABEL))
    chosen = chosen.unionByName(stations)
    variables = [*PIER_VARIABLES, LABEL]
    counts = R.long_values(rows, KEYS, variables, "variable").groupBy(*KEYS, "variable").agg(F.count("value").alias("n"))
    matrix = C.correlation_matrix(rows, KEYS, variables)
    return C.submatrix(matrix, chosen, counts, KEYS)


def top_submatrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_submatrix_of(buoys.pier_rows(spark, data_dir))


def correlation_report(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Save the labelled pier table, read it back, and write its correlation reports.

    Returns the label-correlation ranking by absolute value.
    """
    out_dir = output_dir or new_output_dir(spark, "correlation_report")
    rows = persist_stage(spark, buoys.pier_rows(spark, data_dir), os.path.join(out_dir, "labelled"), KEYS)
    corr = label_correlation_of(rows)
    long = R.long_values(rows, [*KEYS, LABEL], P.PIER_COLUMNS)
    reports = {
        "correlation_matrix": C.correlation_matrix(rows, KEYS, [*PIER_VARIABLES, LABEL]),
        "label_correlation": corr,
        "signed_extremes": C.signed_extremes(corr, KEYS, 5),
        "top_absolute": C.top_absolute(corr, KEYS, 15),
        "top_submatrix": top_submatrix_of(rows),
        "class_histogram": R.class_histogram(long, [*KEYS, "parameter", LABEL]),
    }
    for name, df in reports.items():
        write_table(df, os.path.join(out_dir, name))
    return C.top_absolute(corr, KEYS, 15)


def driver_analysis(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the driver-analysis bundle for the labelled pier table; return the class comparison."""
    out_dir = output_dir or new_output_dir(spark, "driver_analysis")
    rows = persist_stage(spark, buoys.pier_rows(spark, data_dir), os.path.join(out_dir, "labelled"), KEYS)
    reports = driver_reports(rows, KEYS, PIER_VARIABLES)
    for name, df in reports.items():
        write_table(df, os.path.join(out_dir, name))
    return spark.read.parquet(os.path.join(out_dir, "class_comparison"))


# ---------------------------------------------------------------- pier feature queries

def pier_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    hours = buoys.hourly_with_profile(spark, data_dir, ("pier",), P.PIER_COLUMNS)
    return hours.select(*KEYS, "hour", *P.PIER_COLUMNS)


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = W.lag_columns(P.PIER_COLUMNS, (1, 6, 12, 24, 48), KEYS, "hour")
    return pier_hours(spark, data_dir).select(*KEYS, "hour", *[c.alias(n) for n, c in cols.items()])


def diff_features(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = W.diff_columns(P.PIER_FEATURES.diff_columns, (1, 6, 24), KEYS, "hour")
    return pier_hours(spark, data_dir).select(*KEYS, "hour", *[c.alias(n) for n, c in cols.items()])


CALENDAR_PARTS = ("hour_of_day", "day_of_week", "month", "day_of_year", "is_weekend", "is_wet_season", "is_day", "season")


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    base = pier_hours(spark, data_dir).select(*KEYS, "hour")
    out = base.withColumns(calendar_columns(F.col("hour"), CALENDAR_PARTS))
    return out.withColumns(cyclic_columns(("hour", "day_of_week", "month", "day_of_year")))


def pier_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    df = pier_hours(spark, data_dir)
    cols = FE.pier_interactions(df)
    return df.select(*KEYS, "hour", *[c.alias(n) for n, c in cols.items()])


def interpolate_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.interpolate(pier_hours(spark, data_dir), P.PIER_COLUMNS, KEYS, "hour").select(*KEYS, "hour", *P.PIER_COLUMNS)


def fill_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.fill_forward(pier_hours(spark, data_dir), P.PIER_COLUMNS, KEYS, "hour").select(*KEYS, "hour", *P.PIER_COLUMNS)


def features_pier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pier feature table over the labelled, tide-joined pier hours."""
    return FE.pier_features(buoys.pier_rows(spark, data_dir))


def trend_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """24-row mean on the grid, and 168-row mean over the non-missing hours, per parameter.

    Unpivoted first so each (station, parameter) series is its own window
    partition; the 168-row mean runs over the series with missing rows dropped.
    """
    from pyspark.sql import Window
    long = R.long_values(pier_hours(spark, data_dir), [*KEYS, "hour"], P.PIER_COLUMNS)
    part = [*KEYS, "parameter"]
    w = Window.partitionBy(*part).orderBy("hour")
    whole = Window.partitionBy(*part)
    t24 = F.when(F.count(F.lit(1)).over(whole) > 24, F.avg("value").over(w.rowsBetween(-23, 0)))
    long = long.withColumn("trend_24h", t24)
    kept = long.where(F.col("value").isNotNull())
    t168 = F.when(F.count(F.lit(1)).over(whole) > 168, F.avg("value").over(w.rowsBetween(-167, 0)))
    kept = kept.select(*part, "hour", t168.alias("trend_168h"))
    return long.join(kept, [*part, "hour"], "left").select(*KEYS, "parameter", "hour", "trend_24h", "trend_168h")
