"""Reef and generic stations: sondes joined with weather stations, weather service and tides."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brinescope import profiles as P
from brinescope.functions.calendar import calendar_columns
from brinescope.functions.cleaning import clip_keep_null, clipped
from brinescope.functions.stats import deviation, safe_div
from brinescope.operators import features as FE
from brinescope.operators import reports as R
from brinescope.operators import windows as W
from brinescope.operators.labels import classify, episodes_of
from brinescope.operators.recurrences import exp_smooth as exp_smooth_op
from brinescope.operators.recurrences import peak_envelope
from brinescope.operators.resample import resample_hourly
from brinescope.session import new_output_dir
from brinescope.sources import samples as S
from brinescope.sources.sinks import persist_stage, read_back, write_table
from brinescope.sources.tables import read_table, stations_of
from brinescope.sources.tides import hourly_tide, join_tide_hourly
from brinescope.sources.weather_files import read_weather_files

KEYS = ["station_id"]
WKEYS = ["weather_station"]
WEATHER_HOURLY = list(S.HOURLY_WEATHER_COLUMNS)
REEF_FILL_COLUMNS = [*P.REEF_WATER_COLUMNS, *WEATHER_HOURLY]


# ---------------------------------------------------------------- weather stations

def parsed_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.parse_weather_obs(read_table(spark, data_dir, "weather_obs"))


def weather_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.hourly_weather(parsed_weather(spark, data_dir))


def parse_weather_obs(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsed_weather(spark, data_dir)


def parse_water_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.parse_water_samples(read_table(spark, data_dir, "water_samples"), stations_of(spark, data_dir))


def hourly_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather_hours(spark, data_dir)


def rain_cumulative(spark: SparkSession, data_dir: str) -> DataFrame:
    hours = weather_hours(spark, data_dir)
    cols = W.rolling_sum_columns("rain_accumulation", (24, 48, 168), WKEYS, "hour", "rain_cumulative")
    return hours.select(*WKEYS, "hour", *[c.alias(n) for n, c in cols.items()])


def days_since_rain(spark: SparkSession, data_dir: str) -> DataFrame:
    hours = weather_hours(spark, data_dir)
    cols = W.days_since_event(F.col("rain_accumulation") > 10, WKEYS, "hour")
    return hours.select(*WKEYS, "hour", *[c.alias(n) for n, c in cols.items()])


def centered_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    hours = weather_hours(spark, data_dir)
    cols = W.centered_mean("air_temp", WKEYS, "hour", "air_temp_smooth")
    return hours.select(*WKEYS, "hour", *[c.alias(n) for n, c in cols.items()])


def exp_smooth(spark: SparkSession, data_dir: str) -> DataFrame:
    hours = weather_hours(spark, data_dir).select(*WKEYS, "hour", "barometric_pressure")
    out = exp_smooth_op(hours, WKEYS, "hour", "barometric_pressure", 0.05, "pressure_smooth")
    return out.select(*WKEYS, "hour", "pressure_smooth")


def load_weather_files(spark: SparkSession, folder: str, stations: Sequence[int], output_dir: str | None = None) -> DataFrame:
    """Load the CSV files of weather stations into one cleaned weather table, and report each station's rows and period."""
    out_dir = output_dir or new_output_dir(spark, "weather_files")
    out = persist_stage(spark, S.parse_weather_obs(read_weather_files(spark, folder, stations)), os.path.join(out_dir, "weather"))
    write_table(out.groupBy(*WKEYS).agg(F.count("*").alias("rows"), F.min("time").alias("first_time"), F.max("time").alias("last_time")),
                os.path.join(out_dir, "periods"))
    return out


def derived_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.derived_weather(parsed_weather(spark, data_dir))


# ---------------------------------------------------------------- reef stations

def reef_sources(spark: SparkSession, data_dir: str):
    """Parsed water samples, parsed weather and the reef station catalogue rows."""
    stations = stations_of(spark, data_dir, "reef")
    water = S.parse_water_samples(read_table(spark, data_dir, "water_samples"), stations)
    return water, parsed_weather(spark, data_dir), stations


def _station_weather(weather: DataFrame, stations: DataFrame, link: str) -> DataFrame:
    """Weather rows re-keyed by the station that uses that weather station as `link`."""
    m = stations.select("station_id", F.col(link).cast("bigint").alias("weather_station")).where(F.col("weather_station").isNotNull())
    return weather.join(m, "weather_station").drop("weather_station")


def overlap_of(water: DataFrame, weather: DataFrame, stations: DataFrame) -> DataFrame:
    """Latest start and earliest end over water, primary and backup weather, per reef station."""
    def span(df, tag):
        return df.groupBy(*KEYS).agg(F.min("time").alias(f"_lo_{tag}"), F.max("time").alias(f"_hi_{tag}"))
    w = span(water, "w")
    p = span(_station_weather(weather.select("weather_station", "time"), stations, "weather_station"), "p")
    b = span(_station_weather(weather.select("weather_station", "time"), stations, "backup_weather_station"), "b")
    out = w.join(p, KEYS).join(b, KEYS)
    return out.select(*KEYS, F.greatest("_lo_w", "_lo_p", "_lo_b").alias("start"),
                      F.least("_hi_w", "_hi_p", "_hi_b").alias("end"))


def overlap_period(spark: SparkSession, data_dir: str) -> DataFrame:
    water, weather, stations = reef_sources(spark, data_dir)
    return overlap_of(water, weather, stations)


def backup_fill_of(water: DataFrame, weather: DataFrame, stations: DataFrame) -> DataFrame:
    """Hourly water full-joined to primary weather, then gaps filled from the backup station.

    All three inputs are aggregated to hours first and trimmed to the overlap,
    so the joins are between hourly tables keyed by (station_id, hour).
    """
    overlap = overlap_of(water, weather, stations)
    hw = resample_hourly(water, KEYS, P.REEF_WATER_COLUMNS)
    wh = S.hourly_weather(weather)

    def link(col):
        m = stations.select("station_id", F.col(col).cast("bigint").alias("weather_station")).where(F.col("weather_station").isNotNull())
        return wh.join(m, "weather_station").drop("weather_station")

    def trim(df):
        return df.join(overlap, KEYS).where((F.col("hour") >= F.col("start")) & (F.col("hour") <= F.col("end"))).drop("start", "end")

    primary = trim(link("weather_station"))
    backup = trim(link("backup_weather_station"))
    backup = backup.select(*KEYS, "hour", *[F.col(c).alias(f"_b_{c}") for c in P.BACKUP_FILL_COLUMNS])
    joined = trim(hw).join(primary, [*KEYS, "hour"], "full").join(backup, [*KEYS, "hour"], "left")
    filled = {c: F.coalesce(F.col(c), F.col(f"_b_{c}")) for c in P.BACKUP_FILL_COLUMNS}
    return joined.withColumns(filled).select(*KEYS, "hour", *REEF_FILL_COLUMNS)


def backup_weather_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    return backup_fill_of(*reef_sources(spark, data_dir))


def reef_labelled_of(filled: DataFrame) -> DataFrame:
    """Interpolated reef hours with 24-row rain accumulation and reef labels."""
    interp = W.interpolate(filled, REEF_FILL_COLUMNS, KEYS, "hour")
    rain = W.rolling_sum_columns("rain_accumulation", (24,), KEYS, "hour", "rain_cumulative")
    return classify(interp.withColumns(rain), P.REEF_RULES)


def reef_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return reef_labelled_of(backup_weather_fill(spark, data_dir))


def label_reef_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return reef_labelled(spark, data_dir).select(*KEYS, "hour", "safety_label")


def danger_conditions() -> dict:
    """The four reef DANGER conditions a DANGER hour is attributed to."""
    return {
        "ph_low": F.col("ph") < 6,
        "oxygen_low": F.col("dissolved_oxygen_pct") < 30,
        "turbidity_high": F.col("turbidity") > 150,
        "phycoerythrin_high": F.col("phycoerythrin_rfu") > 100,
    }


def danger_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.condition_shares(reef_labelled(spark, data_dir), KEYS, danger_conditions())


def danger_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.danger_timing(reef_labelled(spark, data_dir), KEYS)


def unsafe_by_rain(spark: SparkSession, data_dir: str) -> DataFrame:
    lab = reef_labelled(spark, data_dir)
    return R.unsafe_share(lab, KEYS, "heavy_rain", F.coalesce(F.col("rain_cumulative_24h") > 25, F.lit(False)))


def rain_report(filled: DataFrame) -> DataFrame:
    rain = F.col("rain_accumulation")
    wide = filled.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("_h"), F.count_if(rain > 0).alias("_rainy"),
                                     F.sum(rain).alias("_total"))
    metrics = [("rainy_hours", F.col("_rainy").cast("double")), ("rainy_pct", R.pct(F.col("_rainy"), F.col("_h"))),
               ("rain_total", F.coalesce(F.col("_total"), F.lit(0.0)))]
    stack = F.explode(F.array(*[F.struct(F.lit(n).alias("metric"), v.alias("value")) for n, v in metrics]))
    return wide.select(*KEYS, stack.alias("_r")).select(*KEYS, "_r.*")


def rule_exceedances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pier alert-threshold counts and reef rain figures, one row per station and metric."""
    from brinescope.plans import buoys
    pier = buoys.rule_exceedances_pier(buoys.hourly_with_profile(spark, data_dir, ("pier",), P.PIER_COLUMNS))
    return pier.unionByName(rain_report(backup_weather_fill(spark, data_dir)))


def peak_decay(spark: SparkSession, data_dir: str) -> DataFrame:
    filled = backup_weather_fill(spark, data_dir).select(*KEYS, "hour", "turbidity", "rain_accumulation")
    out = peak_envelope(filled, KEYS, "hour", "turbidity", F.col("rain_accumulation") > 5, 0.85, "turbidity_envelope")
    return out.select(*KEYS, "hour", "turbidity_envelope")


def reef_station_run(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The whole reef job; writes each stage and the analysis, returns the labelled feature table."""
    from brinescope.plans.analysis import driver_reports
    out_dir = output_dir or new_output_dir(spark, "reef_station_run")
    water, weather, stations = reef_sources(spark, data_dir)
    write_table(overlap_of(water, weather, stations), os.path.join(out_dir, "overlap"))
    filled = persist_stage(spark, backup_fill_of(water, weather, stations), os.path.join(out_dir, "aligned"), KEYS)
    labelled = reef_labelled_of(filled)
    feats = persist_stage(spark, FE.weather_features(labelled), os.path.join(out_dir, "features"), KEYS)
    write_table(feats.select(*KEYS, "hour", "safety_label"), os.path.join(out_dir, "labels"))
    reports = {
        "label_distribution": R.label_distribution(feats, KEYS),
        "danger_attribution": R.condition_shares(feats, KEYS, danger_conditions()),
        "danger_timing": R.danger_timing(feats, KEYS),
        "rain": rain_report(filled),
    }
    reports.update(driver_reports(feats, KEYS, REEF_FILL_COLUMNS, rain_col="rain_cumulative_24h"))
    for name, df in reports.items():
        write_table(df, os.path.join(out_dir, "reports", name))
    return read_back(spark, os.path.join(out_dir, "features"), feats)


# ---------------------------------------------------------------- generic stations

GENERIC_MERGED = [*P.GENERIC_WATER_COLUMNS, *[c for c in WEATHER_HOURLY if c != "humidity"], "humidity",
                  *[c for c in P.EXTERNAL_WEATHER_COLUMNS if c != "humidity"], "tide_height"]


def merged_weather(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Hourly water, station weather and weather-service hours full-joined, and the row counts after each join."""
    stations = stations_of(spark, data_dir, "generic")
    water = S.generic_water_samples(read_table(spark, data_dir, "water_samples"), stations)
    hw = resample_hourly(water, KEYS, P.GENERIC_WATER_COLUMNS)
    link = stations.select("station_id", F.col("weather_station").cast("bigint").alias("weather_station")).where(
        F.col("weather_station").isNotNull())
    wanted = parsed_weather(spark, data_dir).join(link.select("weather_station").distinct(), "weather_station", "left_semi")
    station_weather = S.hourly_weather(wanted).join(link, "weather_station").drop("weather_station").withColumnRenamed(
        "humidity", "_hum_station")
    external = S.external_hourly(read_table(spark, data_dir, "external_weather"), stations).withColumnRenamed(
        "humidity", "_hum_external")
    joined = hw.join(station_weather, [*KEYS, "hour"], "full").join(external, [*KEYS, "hour"], "full")
    versions = F.array_compact(F.array("_hum_station", "_hum_external"))
    humidity = F.try_divide(F.aggregate(versions, F.lit(0.0), lambda a, x: a + x), F.size(versions))
    merged = joined.withColumn("humidity", F.when(F.size(versions) > 0, humidity)).drop("_hum_station", "_hum_external")
    return merged, merge_counts(stations, [hw, station_weather, external])


def merged_of(spark: SparkSession, data_dir: str, levels: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The merged hourly table with the tide, and its merge report; levels defaults to the stored tide levels."""
    merged, counts = merged_weather(spark, data_dir)
    tide = hourly_tide(read_table(spark, data_dir, "tide_levels") if levels is None else levels)
    joined = join_tide_hourly(merged, stations_of(spark, data_dir, "generic"), tide)
    return joined.select(*KEYS, "hour", *GENERIC_MERGED), counts


def merge_counts(stations: DataFrame, sources: list[DataFrame]) -> DataFrame:
    """Per station the rows of the hourly water table and after each join; a station without data has zeros.

    A full join on (station, hour) has a row for each hour that any of its sides knows, so the hours are counted and no
    join is run.  The tide has one row for each gauge and hour and is left-joined, which adds none.
    """
    hours = None
    for step, source in enumerate(sources):
        part = source.select(*KEYS, "hour", F.lit(step).alias("step"))
        hours = part if hours is None else hours.unionByName(part)
    known = hours.groupBy(*KEYS, "hour").agg(F.min("step").alias("step"))
    names = ["water_quality_records", "after_weather_station", "after_weather_external"]
    counts = known.groupBy(*KEYS).agg(*[F.count_if(F.col("step") <= k).alias(n) for k, n in enumerate(names)])
    full = stations.select(*KEYS).join(counts, KEYS, "left").na.fill(0, names)
    return full.withColumn("after_tide", F.col("after_weather_external"))


def merge_sources(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    merged, counts = merged_of(spark, data_dir)
    out_dir = output_dir or new_output_dir(spark, "merge_sources")
    write_table(counts, os.path.join(out_dir, "merge_report"))
    return merged


GENERIC_NUMERIC = GENERIC_MERGED


def clean_generic_of(merged: DataFrame, z: float = 4.0) -> tuple[DataFrame, DataFrame]:
    """Interpolate gaps, then repair and clip; returns the cleaned table and the count of clipped cells."""
    return repaired_of(W.interpolate(merged, [c for c in GENERIC_NUMERIC if c in merged.columns], KEYS, "hour"), KEYS, z)


def repaired_of(first: DataFrame, keys: list[str], z: float = 4.0) -> tuple[DataFrame, DataFrame]:
    """Null and re-fill values beyond z sample deviations of their series, clip, add calendar columns.

    keys name a series.  Returns the cleaned table and the per-column count of clipped cells.  Both tables without gaps are
    written, as each is read twice.
    """
    spark, out_dir = first.sparkSession, new_output_dir(first.sparkSession, "gap_filling")
    first = persist_stage(spark, first.hint("rebalance"), os.path.join(out_dir, "first"))
    cols = [c for c in GENERIC_NUMERIC if c in first.columns]
    stats = first.groupBy(*keys).agg(*[F.avg(c).alias(f"_m_{c}") for c in cols],
                                     *[deviation(F.col(c)).alias(f"_s_{c}") for c in cols])
    flagged = first.join(stats, keys, "left")
    masked = {}
    for c in cols:
        s = F.col(f"_s_{c}")
        out = F.coalesce((s > 0) & (F.abs(F.col(c) - F.col(f"_m_{c}")) / s > z), F.lit(False))
        masked[c] = F.when(out, F.lit(None).cast("double")).otherwise(F.col(c))
    flagged = flagged.withColumns(masked).drop(*[f"_m_{c}" for c in cols], *[f"_s_{c}" for c in cols])
    second = W.interpolate(flagged, cols, keys, "hour")
    second = persist_stage(spark, second.hint("rebalance"), os.path.join(out_dir, "second"))
    bounds = {c: b for c, b in P.GENERIC_CLIP_BOUNDS.items() if c in cols}
    counts = second.groupBy(*keys).agg(*[F.count_if(clipped(F.col(c), *b)).alias(c) for c, b in bounds.items()])
    stack = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("bigint").alias("clipped")) for c in bounds]))
    clip_report = counts.select(*keys, stack.alias("_r")).select(*keys, "_r.*")
    clipped_df = second.withColumns({c: clip_keep_null(F.col(c), *b) for c, b in bounds.items()})
    cal = calendar_columns(F.col("hour"), ("hour_of_day", "day_of_week", "month", "day_of_year", "is_weekend", "is_wet_season"))
    return clipped_df.withColumns(cal), clip_report


def generic_clean(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    merged, _ = merged_of(spark, data_dir)
    cleaned, clip_report = clean_generic_of(merged)
    out_dir = output_dir or new_output_dir(spark, "generic_clean")
    write_table(clip_report, os.path.join(out_dir, "clipped_cells"))
    return cleaned


def generic_labelled_of(cleaned: DataFrame) -> DataFrame:
    rain = W.rolling_sum_columns("rain_accumulation", (24,), KEYS, "hour", "rain_cumulative")
    return classify(cleaned.withColumns(rain), P.GENERIC_RULES)


def label_generic_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    merged, _ = merged_of(spark, data_dir)
    return generic_labelled_of(clean_generic_of(merged)[0]).select(*KEYS, "hour", "safety_label")


def hazard_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's runs of consecutive unsafe hours, with length and worst class: an incident list over all profiles."""
    from brinescope.plans import study

    columns = [*KEYS, "hour", "safety_label"]
    hours = None
    for part in (study.all_labels(spark, data_dir), label_reef_hours(spark, data_dir), label_generic_hours(spark, data_dir)):
        hours = part.select(*columns) if hours is None else hours.unionByName(part.select(*columns))
    return episodes_of(hours)


def weather_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    merged, _ = merged_of(spark, data_dir)
    cleaned = clean_generic_of(merged)[0]
    cols = FE.weather_interactions(cleaned)
    return cleaned.select(*KEYS, "hour", *[c.alias(n) for n, c in cols.items()])


def rain_adjusted_water(spark: SparkSession, data_dir: str) -> DataFrame:
    merged, _ = merged_of(spark, data_dir)
    rain = F.coalesce(F.col("rain_accumulation"), F.lit(0.0))
    turb = clip_keep_null(F.col("turbidity") * (1 + rain / 10), 0, 200)
    nitrate = clip_keep_null(F.col("nitrate") * (1 + rain / 25), 0, 20)
    return merged.select(*KEYS, "hour", turb.alias("turbidity_adj"), nitrate.alias("nitrate_adj"))


def generic_station_run(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The whole generic job; writes each stage and the analysis, returns the labelled feature table."""
    from brinescope.plans.analysis import driver_reports
    out_dir = output_dir or new_output_dir(spark, "generic_station_run")
    merged, counts = merged_of(spark, data_dir)
    merged = persist_stage(spark, merged, os.path.join(out_dir, "merged"), KEYS)
    write_table(counts, os.path.join(out_dir, "reports", "merge_report"))
    cleaned, clip_report = clean_generic_of(merged)
    cleaned = persist_stage(spark, cleaned, os.path.join(out_dir, "cleaned"), KEYS)
    write_table(clip_report, os.path.join(out_dir, "reports", "clipped_cells"))
    feats = FE.weather_features(generic_labelled_of(cleaned))
    feats = persist_stage(spark, feats, os.path.join(out_dir, "features"), KEYS)
    write_table(feats.select(*KEYS, "hour", "safety_label"), os.path.join(out_dir, "labels"))
    reports = {"label_distribution": R.label_distribution(feats, KEYS)}
    reports.update(driver_reports(feats, KEYS, GENERIC_NUMERIC, rain_col="rain_cumulative_24h"))
    for name, df in reports.items():
        write_table(df, os.path.join(out_dir, "reports", name))
    return read_back(spark, os.path.join(out_dir, "features"), feats)


def features_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather-driven feature tables of reef and generic stations, stacked by column name."""
    reef = FE.weather_features(reef_labelled(spark, data_dir)).withColumn("profile", F.lit("reef"))
    merged, _ = merged_of(spark, data_dir)
    generic = FE.weather_features(generic_labelled_of(clean_generic_of(merged)[0])).withColumn("profile", F.lit("generic"))
    return reef.unionByName(generic, allowMissingColumns=True)
