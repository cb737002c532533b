"""Sonde water samples, weather-station records and weather-service hours."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brinescope import profiles as P
from brinescope.functions.cleaning import floor_zero, in_range, nan_to_null
from brinescope.operators.resample import hour_of, resample_hourly


def parse_water_samples(samples: DataFrame, stations: DataFrame, profile: str = "reef") -> DataFrame:
    """Reef sonde rows: epoch ms -> time, NaN and out-of-range -> NULL, negative nitrate -> 0."""
    st = stations.where(F.col("profile") == profile).select("station_id")
    rows = samples.join(st, "station_id", "inner")
    cols = {}
    for c in P.REEF_WATER_COLUMNS:
        v = nan_to_null(F.col(c))
        if c in P.REEF_WATER_RANGES:
            v = in_range(v, *P.REEF_WATER_RANGES[c])
        if c == "nitrate":
            v = floor_zero(v)
        cols[c] = v
    return rows.select("station_id", F.timestamp_millis("timestamp_ms").alias("time"),
                       *[v.alias(c) for c, v in cols.items()])


def generic_water_samples(samples: DataFrame, stations: DataFrame) -> DataFrame:
    """Generic sonde rows: epoch ms -> time and NaN -> NULL (no range screening)."""
    st = stations.where(F.col("profile") == "generic").select("station_id")
    rows = samples.join(st, "station_id", "inner")
    return rows.select("station_id", F.timestamp_millis("timestamp_ms").alias("time"),
                       *[nan_to_null(F.col(c)).alias(c) for c in P.GENERIC_WATER_COLUMNS])


def parse_weather_obs(obs: DataFrame) -> DataFrame:
    """Weather records: epoch ms -> time, twelve kept columns, NaN and out-of-range -> NULL, negative rain -> 0."""
    cols = {}
    for c in P.WEATHER_COLUMNS:
        v = nan_to_null(F.col(c))
        if c in P.WEATHER_RANGES:
            v = in_range(v, *P.WEATHER_RANGES[c])
        if c == "rain_accumulation":
            v = floor_zero(v)
        cols[c] = v
    return obs.select("weather_station", F.timestamp_millis("timestamp_ms").alias("time"),
                      *[v.alias(c) for c, v in cols.items()])


HOURLY_WEATHER_COLUMNS = tuple(c for c in P.WEATHER_COLUMNS if P.WEATHER_HOURLY_RULES.get(c, "mean") is not None)


def hourly_weather(parsed: DataFrame) -> DataFrame:
    """Gapless hourly grid per weather station; max, sum or mean per column by the weather rules."""
    return resample_hourly(parsed, ["weather_station"], P.WEATHER_COLUMNS, rules=P.WEATHER_HOURLY_RULES)


def external_hourly(external: DataFrame, stations: DataFrame) -> DataFrame:
    """Weather-service rows of generic stations, NaN -> NULL, averaged per hour (no gap filling)."""
    st = stations.where(F.col("profile") == "generic").select("station_id")
    rows = external.join(st, "station_id", "inner").select(
        "station_id", "time", *[nan_to_null(F.col(c)).alias(c) for c in P.EXTERNAL_WEATHER_COLUMNS])
    return (rows.groupBy("station_id", hour_of(F.col("time")).alias("hour"))
            .agg(*[F.avg(c).alias(c) for c in P.EXTERNAL_WEATHER_COLUMNS]))


def derived_weather(parsed: DataFrame) -> DataFrame:
    """Dew point (Magnus form), rain intensity from accumulation and duration, UV index from radiation."""
    t, rh = F.col("air_temp"), F.col("humidity")
    alpha = F.lit(17.27) * t / (F.lit(237.7) + t) + F.log(F.when(rh > 0, rh / 100))
    dew = F.when(rh.isNotNull() & (rh > 0) & t.isNotNull(), F.lit(237.7) * alpha / (F.lit(17.27) - alpha))
    dur = F.col("rain_duration")
    intensity = F.when(F.coalesce(dur > 0, F.lit(False)) & F.col("rain_accumulation").isNotNull(),
                       F.col("rain_accumulation") / dur).otherwise(F.lit(0.0))
    rad = F.col("solar_radiation") / 100
    uv = F.bround(F.when(rad < 0, 0.0).when(rad > 11, 11.0).otherwise(rad), 0)
    return parsed.select("weather_station", "time", dew.alias("dew_point"),
                         intensity.alias("rain_intensity_derived"), uv.cast("double").alias("uv_index"))
