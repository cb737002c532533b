"""Pier and upwelling buoys: cleaned readings, hourly grid, labels and their reports."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brinescope import profiles as P
from brinescope.operators import reports as R
from brinescope.operators.labels import classify, explain, trigger_counts
from brinescope.operators.resample import resample_hourly
from brinescope.session import new_output_dir
from brinescope.sources.readings import clean_readings_frame
from brinescope.sources.samples import parse_water_samples
from brinescope.sources.sensor_files import (
    FLAG_NAMES,
    MEASUREMENT_NAMES,
    READING_TYPES,
    SONDE_NAMES,
    SONDE_TYPES,
    read_sensor_files,
)
from brinescope.sources.sinks import persist_stage, read_back, write_table
from brinescope.sources.tables import read_table, stations_of
from brinescope.sources.tides import hourly_tide, join_tide_hourly

KEYS = ["station_id"]
RULES = {"pier": P.PIER_RULES, "upwelling": P.UPWELLING_RULES}


# ---------------------------------------------------------------- frames

PROFILE_COLUMNS = {"pier": P.PIER_COLUMNS, "upwelling": P.UPWELLING_COLUMNS}


def cleaned(spark: SparkSession, data_dir: str, profiles=("pier", "upwelling"), columns=P.READING_COLUMNS) -> DataFrame:
    """Cleaned readings with their profile (see sources.readings)."""
    return clean_readings_frame(read_table(spark, data_dir, "readings"), stations_of(spark, data_dir), profiles,
                                columns)


def hourly(clean: DataFrame, columns=P.READING_COLUMNS) -> DataFrame:
    """Gapless hourly means of the measurements per station."""
    return resample_hourly(clean, KEYS, [c for c in columns if c in clean.columns])


def hourly_with_profile(spark: SparkSession, data_dir: str, profiles=("pier", "upwelling"),
                        columns=P.READING_COLUMNS) -> DataFrame:
    hours = hourly(cleaned(spark, data_dir, profiles, columns), columns)
    st = stations_of(spark, data_dir, *profiles).select("station_id", "profile")
    return hours.join(st, KEYS, "inner")


def labelled_hours(spark: SparkSession, data_dir: str, profile: str) -> DataFrame:
    """Hourly rows of one profile with its own measurement columns and safety_label."""
    hours = hourly_with_profile(spark, data_dir, (profile,), PROFILE_COLUMNS[profile]).drop("profile")
    return classify(hours, RULES[profile])


def pier_hours_with_tide(spark: SparkSession, data_dir: str, levels: DataFrame | None = None) -> DataFrame:
    """Pier hourly table with the gauge's hourly tide mean and labels; levels defaults to the stored tide levels."""
    hours = hourly_with_profile(spark, data_dir, ("pier",), P.PIER_COLUMNS).drop("profile")
    hours = hours.select(*KEYS, "hour", *P.PIER_COLUMNS)
    tide = hourly_tide(read_table(spark, data_dir, "tide_levels") if levels is None else levels)
    joined = join_tide_hourly(hours, stations_of(spark, data_dir, "pier"), tide)
    return classify(joined.select(*KEYS, "hour", *P.PIER_COLUMNS, "tide_height"), P.PIER_RULES)


# ---------------------------------------------------------------- queries

def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned readings of pier and upwelling stations, one row per station and instant.

    Written as a table partitioned by station and returned from the written copy.
    """
    out = cleaned(spark, data_dir).drop("profile")
    path = new_output_dir(spark, "clean_readings")
    return persist_stage(spark, out, path, partition_by=KEYS)


def load_sensor_files(spark: SparkSession, reading_paths: Sequence[str], sonde_paths: Sequence[str], stations: DataFrame,
                      output_dir: str | None = None) -> DataFrame:
    """Load yearly CSV files into a cleaned readings table and a water sonde table; returns the readings."""
    out_dir = output_dir or new_output_dir(spark, "sensor_files")
    sondes = read_sensor_files(spark, sonde_paths, SONDE_TYPES, SONDE_NAMES)
    write_table(parse_water_samples(sondes, stations), os.path.join(out_dir, "water_samples"))
    readings = read_sensor_files(spark, reading_paths, READING_TYPES, {**MEASUREMENT_NAMES, **FLAG_NAMES})
    return persist_stage(spark, clean_readings_frame(readings, stations).drop("profile"), os.path.join(out_dir, "readings"), KEYS)


def hourly_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gapless hourly grid per station with the mean of each measurement."""
    return hourly(cleaned(spark, data_dir))


def label_pier_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled_hours(spark, data_dir, "pier").select(*KEYS, "hour", "safety_label")


def label_upwelling_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled_hours(spark, data_dir, "upwelling").select(*KEYS, "hour", "safety_label")


def explain_pier_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    out = explain(labelled_hours(spark, data_dir, "pier"), P.PIER_RULES)
    return out.select(*KEYS, "hour", "safety_label", "reason_count", "explanation")


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.label_distribution(labelled_hours(spark, data_dir, "pier"), KEYS)


def trigger_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    hours = hourly_with_profile(spark, data_dir, ("pier",), P.PIER_COLUMNS)
    return trigger_counts(hours, P.PIER_RULES, KEYS)


def first_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    ex = explain(labelled_hours(spark, data_dir, "pier"), P.PIER_RULES)
    return R.first_of_each_class(ex, KEYS, "hour", ["reason_count", "explanation"])


def distinct_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    lab = labelled_hours(spark, data_dir, "pier")
    return lab.groupBy(*KEYS).agg(F.count_distinct("safety_label").alias("classes"))


def unsafe_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    lab = labelled_hours(spark, data_dir, "pier")
    return R.unsafe_share(lab, KEYS, "hour_of_day", F.hour("hour"))


def unsafe_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    lab = labelled_hours(spark, data_dir, "pier")
    return R.unsafe_share(lab, KEYS, "month", F.month("hour"))


def summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact per-parameter profile of the cleaned readings."""
    clean = persist_stage(spark, cleaned(spark, data_dir), new_output_dir(spark, "summary_readings"))
    return R.summary_stats(clean, KEYS, P.READING_COLUMNS, exact=True)


def approx_summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same profile with sketch quartiles (rank error at most n / 10,000)."""
    return R.summary_stats(cleaned(spark, data_dir), KEYS, P.READING_COLUMNS, exact=False)


def missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.missing_report(hourly_readings(spark, data_dir), KEYS, P.READING_COLUMNS)


def class_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    lab = labelled_hours(spark, data_dir, "pier")
    long = R.long_values(lab, [*KEYS, "safety_label"], P.PIER_COLUMNS)
    hist = R.class_histogram(long, [*KEYS, "parameter", "safety_label"])
    return hist.select(*KEYS, "parameter", "safety_label", "bin", "bin_lo", "bin_hi", "count", "density")


def readings_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, repeated instants, late arrivals and bad flags per raw source file.

    A row repeats an instant when a row of the same (station_id, time) comes
    earlier in (source_file, line_no) order.  Counting per instant the rows that
    are not the first one is an aggregate keyed by (station_id, time, file): the
    instant's first row is found with min over a struct, so no window sort over
    a busy station is needed.
    """
    rd = read_table(spark, data_dir, "readings")
    flags = [c for c in P.READING_QC if c in rd.columns]
    bad = sum((F.coalesce(F.col(f).isin(*P.BAD_QC_CODES), F.lit(False)).cast("int") for f in flags), F.lit(0))
    late = (F.unix_micros(F.col("received_at")) - F.unix_micros(F.col("time"))) > 24 * 3600 * 1_000_000
    per_file = rd.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(late).alias("late_rows"), F.sum(bad).cast("bigint").alias("flagged_values"),
        F.min("time").alias("first_time"), F.max("time").alias("last_time"))
    first = rd.groupBy("station_id", "time").agg(F.min(F.struct("source_file", "line_no")).alias("_first"))
    per_instant_file = rd.groupBy("station_id", "time", "source_file").agg(F.count(F.lit(1)).alias("_n"))
    rep = per_instant_file.join(first, ["station_id", "time"]).select(
        "source_file",
        (F.col("_n") - F.when((F.col("_first.source_file") == F.col("source_file")), 1).otherwise(0)).alias("_rep"))
    repeated = rep.groupBy("source_file").agg(F.sum("_rep").cast("bigint").alias("repeated_rows"))
    return per_file.join(repeated, "source_file", "left").select(
        "source_file", "rows", F.coalesce("repeated_rows", F.lit(0)).cast("bigint").alias("repeated_rows"),
        "late_rows", F.coalesce("flagged_values", F.lit(0)).cast("bigint").alias("flagged_values"),
        "first_time", "last_time")


# ---------------------------------------------------------------- pier job

def pier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled pier hours with tide_height (the pier job's main table)."""
    return pier_hours_with_tide(spark, data_dir)


def dataset_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = pier_rows(spark, data_dir)
    out = rows.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("hours"), F.min("hour").alias("first_hour"), F.max("hour").alias("last_hour"),
        F.min("tide_height").alias("tide_min"), F.max("tide_height").alias("tide_max"))
    days = F.floor((F.unix_seconds("last_hour") - F.unix_seconds("first_hour")) / 86400).cast("bigint")
    return out.select(*KEYS, "hours", "first_hour", "last_hour", days.alias("days"),
                      F.floor(F.col("hours") / 24).cast("bigint").alias("full_days"), "tide_min", "tide_max")


def tide_coverage_report(rows: DataFrame) -> DataFrame:
    out = rows.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("hours"), F.count("tide_height").alias("tide_hours"))
    return out.withColumn("tide_pct", R.pct(F.col("tide_hours"), F.col("hours")))


def tide_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return tide_coverage_report(pier_rows(spark, data_dir))


def class_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.class_comparison(pier_rows(spark, data_dir), KEYS, [*P.PIER_COLUMNS, "tide_height"])


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.preview(pier_rows(spark, data_dir), KEYS, "hour", 10)


def rule_exceedances_pier(hours: DataFrame) -> DataFrame:
    metrics = {
        "chlorophyll_over_20": F.col("chlorophyll") > 20,
        "salinity_under_28": F.col("salinity") < 28,
        "do_pct_under_50": F.col("dissolved_oxygen_pct") < 50,
    }
    wide = hours.groupBy(*KEYS).agg(*[F.count_if(F.coalesce(c, F.lit(False))).alias(n) for n, c in metrics.items()])
    stack = F.explode(F.array(*[F.struct(F.lit(n).alias("metric"), F.col(n).cast("double").alias("value"))
                                for n in metrics]))
    return wide.select(*KEYS, stack.alias("_r")).select(*KEYS, "_r.*")


def pier_station_run(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The whole pier job.

    Writes the cleaned, hourly and labelled tables (partitioned by station), a
    (station, hour, label) table, and the reports an analyst reads: summary
    statistics, label distribution, trigger summary, tide coverage, the pier
    feature table and the driver analysis.  Returns the labelled hourly table.
    """
    from brinescope.operators.features import pier_features
    from brinescope.plans.analysis import driver_reports

    out_dir = output_dir or new_output_dir(spark, "pier_station_run")
    clean = persist_stage(spark, cleaned(spark, data_dir, ("pier",), P.PIER_COLUMNS), os.path.join(out_dir, "cleaned"),
                          KEYS)
    hours = persist_stage(spark, hourly(clean, P.PIER_COLUMNS), os.path.join(out_dir, "hourly"), KEYS)
    tide = hourly_tide(read_table(spark, data_dir, "tide_levels"))
    joined = join_tide_hourly(hours.select(*KEYS, "hour", *P.PIER_COLUMNS), stations_of(spark, data_dir, "pier"), tide)
    labelled = classify(joined.select(*KEYS, "hour", *P.PIER_COLUMNS, "tide_height"), P.PIER_RULES)
    labelled = persist_stage(spark, labelled, os.path.join(out_dir, "labelled"), KEYS)
    write_table(labelled.select(*KEYS, "hour", "safety_label"), os.path.join(out_dir, "labels"))
    reports = {
        "summary_stats": R.summary_stats(clean.drop("profile"), KEYS, P.PIER_COLUMNS),
        "label_distribution": R.label_distribution(labelled, KEYS),
        "trigger_summary": trigger_counts(labelled, P.PIER_RULES, KEYS),
        "tide_coverage": tide_coverage_report(labelled),
    }
    for name, df in reports.items():
        write_table(df, os.path.join(out_dir, "reports", name))
    feats = pier_features(labelled)
    feats = persist_stage(spark, feats, os.path.join(out_dir, "features"), KEYS)
    for name, df in driver_reports(feats, KEYS, [*P.PIER_COLUMNS, "tide_height"]).items():
        write_table(df, os.path.join(out_dir, "driver_analysis", name))
    return read_back(spark, os.path.join(out_dir, "labelled"), labelled)
