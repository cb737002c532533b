"""Looking back on hazard labels: what late data and other thresholds change, and how reefs react to storms."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brinescope import profiles as P
from brinescope.operators.labels import classify
from brinescope.operators.reports import pct
from brinescope.operators.resample import hour_of
from brinescope.plans import buoys, campaigns, study, weather
from brinescope.session import new_output_dir
from brinescope.sources.readings import clean_readings_frame
from brinescope.sources.sinks import persist_stage, write_table
from brinescope.sources.tables import read_table, stations_of

KEYS = ["station_id"]
LABEL = "safety_label"


# ---------------------------------------------------------------- late data

def revisions_of(readings: DataFrame, stations: DataFrame, profile: str, hours_late: int = 24) -> DataFrame:
    """(station_id, hour, late_readings, first_label, final_label) of each hour that has late readings.

    A reading is late if it arrived more than `hours_late` hours after its hour ended.  first_label rests on the readings in
    time alone; it is null for an hour without any.
    """
    own = readings.join(stations.where(F.col("profile") == profile).select(*KEYS), KEYS, "left_semi")
    hour = hour_of(F.col("time"))
    late = F.unix_micros("received_at") > F.unix_micros(hour) + (hours_late + 1) * 3_600_000_000

    def labels(rows: DataFrame, name: str) -> DataFrame:
        clean = clean_readings_frame(rows, stations, (profile,), buoys.PROFILE_COLUMNS[profile])
        return classify(buoys.hourly(clean, buoys.PROFILE_COLUMNS[profile]), buoys.RULES[profile]).select(*KEYS, "hour", F.col(LABEL).alias(name))

    touched = own.where(late).select(*KEYS, hour.alias("hour"), "source_file", "line_no").distinct().groupBy(*KEYS, "hour").agg(
        F.count("*").alias("late_readings"))
    known = own.where(~late).select(*KEYS, hour.alias("hour"), F.lit(True).alias("_known")).distinct()
    out = touched.join(known, [*KEYS, "hour"], "left").join(labels(own.where(~late), "_first"), [*KEYS, "hour"], "left").join(
        labels(own, "final_label"), [*KEYS, "hour"], "left")
    return out.select(*KEYS, "hour", "late_readings", F.when(F.col("_known"), F.col("_first")).alias("first_label"), "final_label")


def label_revisions(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Each hour that late data reached: its label as known a day later beside its final one; changes are counted by station."""
    out_dir = output_dir or new_output_dir(spark, "label_revisions")
    readings, stations = read_table(spark, data_dir, "readings"), stations_of(spark, data_dir)
    both = revisions_of(readings, stations, "pier").unionByName(revisions_of(readings, stations, "upwelling"))
    out = persist_stage(spark, both, os.path.join(out_dir, "revisions"))
    first, final = F.col("first_label"), F.col("final_label")
    write_table(out.groupBy(*KEYS).agg(F.count_if(final > first).alias("rose"), F.count_if(final < first).alias("fell"),
                                       F.count_if(final == first).alias("stayed"), F.count_if(first.isNull()).alias("unknown_at_first")),
                os.path.join(out_dir, "changes"))
    return out


# ---------------------------------------------------------------- other thresholds

def impact_of(hours: DataFrame) -> DataFrame:
    """(station_id, own_label, common_label, hours, pct): hours by their own and the common label, all nine pairs listed."""
    rated = classify(hours, P.COMMON_RULES, "common_label")
    counts = rated.groupBy(*KEYS, F.col(LABEL).alias("own_label"), "common_label").agg(F.count("*").alias("hours"))
    pairs = F.explode(F.array(*[F.struct(F.lit(a).alias("own_label"), F.lit(b).alias("common_label")) for a in range(3) for b in range(3)]))
    grid = counts.select(*KEYS).distinct().select(*KEYS, pairs.alias("p")).select(*KEYS, "p.*")
    out = grid.join(counts, [*KEYS, "own_label", "common_label"], "left").na.fill(0, ["hours"])
    return out.withColumn("pct", pct(F.col("hours"), F.sum("hours").over(Window.partitionBy(*KEYS))))


def threshold_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many hours of each buoy and array station change class under the common thresholds; nitrate counts at moorings only."""
    array = classify(study.array_hours(spark, data_dir), P.ARRAY_RULES)
    hours = None
    for part, nitrate in ((buoys.labelled_hours(spark, data_dir, "pier"), False), (buoys.labelled_hours(spark, data_dir, "upwelling"), True), (array, False)):
        values = [F.col(c) if c in part.columns and (c != "nitrate" or nitrate) else F.lit(None).cast("double").alias(c) for c in P.COMMON_COLUMNS]
        part = part.select(*KEYS, LABEL, *values)
        hours = part if hours is None else hours.unionByName(part)
    return impact_of(hours)


# ---------------------------------------------------------------- storms

def storms_of(filled: DataFrame) -> DataFrame:
    """One row for each storm in reef hours (see weather.backup_fill_of): a run of hours with over 25 mm of rain in a day.

    Turbidity and nitrate are as measured: their mean over the 24 hours before the storm, and their highest in it.
    """
    measured = {f"_{c}": F.col(c) for c in ("turbidity", "nitrate")}
    seconds = F.unix_seconds("hour")
    day_before = Window.partitionBy(*KEYS).orderBy(seconds).rangeBetween(-86_400, -3_600)
    hours = weather.reef_labelled_of(filled.withColumns(measured)).withColumns(
        {f"{c}_before": F.avg(f"_{c}").over(day_before) for c in ("turbidity", "nitrate")})
    wet = hours.where(F.col("rain_cumulative_24h") > 25)
    run = (seconds / 3600).cast("long") - F.row_number().over(Window.partitionBy(*KEYS).orderBy("hour"))
    highest = F.when(F.col("_turbidity").isNotNull(), F.struct(-F.col("_turbidity"), "hour"))
    out = wet.withColumn("_run", run).groupBy(*KEYS, "_run").agg(
        F.min("hour").alias("start_hour"), F.max("hour").alias("end_hour"), F.max("rain_cumulative_24h").alias("rain_peak"),
        F.min_by("turbidity_before", "hour").alias("turbidity_before"), F.max("_turbidity").alias("turbidity_peak"),
        F.min_by("hour", highest).alias("turbidity_peak_hour"), F.min_by("nitrate_before", "hour").alias("nitrate_before"),
        F.max("_nitrate").alias("nitrate_peak"), F.count_if(F.col(LABEL) > 0).alias("unsafe_hours"))
    return out.drop("_run")


def storm_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """How campaign reefs react to heavy rain."""
    filled = weather.backup_weather_fill(spark, campaigns.tables(data_dir))
    return storms_of(persist_stage(spark, filled, new_output_dir(spark, "reef_hours"), KEYS))
