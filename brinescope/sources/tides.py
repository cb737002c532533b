"""Tide gauge series: saved 6-minute levels and raw tide-service responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brinescope.functions.cleaning import nan_to_null
from brinescope.operators.resample import hour_of
from brinescope.session import spread


def hourly_tide(levels: DataFrame) -> DataFrame:
    """Mean tide height per gauge and hour.

    Overlapping download chunks repeat rows: an exact repeat counts once, while
    differing heights at one instant all count.  NULL and NaN heights are ignored.
    De-duplication and the hourly mean are both aggregates keyed by gauge and
    time, so they combine map-side.
    """
    clean = levels.select("tide_station", "time", "product", nan_to_null(F.col("tide_height")).alias("tide_height"))
    distinct = clean.where(F.col("tide_height").isNotNull()).dropDuplicates(["tide_station", "time", "product", "tide_height"])
    return (distinct.groupBy("tide_station", hour_of(F.col("time")).alias("hour"))
            .agg(F.avg("tide_height").alias("tide_height")))


def join_tide_hourly(hourly: DataFrame, stations: DataFrame, tide_hours: DataFrame, keys=("station_id",),
                     time_col: str = "hour") -> DataFrame:
    """Left-join each station's gauge mean for the hour as tide_height (NULL without a gauge)."""
    gauge = stations.select("station_id", "tide_station").where(F.col("tide_station").isNotNull())
    per_station = gauge.join(tide_hours.withColumnRenamed("hour", time_col), "tide_station").drop("tide_station")
    base = hourly.drop("tide_height") if "tide_height" in hourly.columns else hourly
    return base.join(per_station, [*keys, time_col], "left")


# Schema of a tide-service response body.  Values stay strings; they are parsed leniently.
_RECORD = T.StructType([T.StructField("t", T.StringType()), T.StructField("v", T.StringType())])
BODY_SCHEMA = T.StructType([
    T.StructField("data", T.ArrayType(_RECORD)),
    T.StructField("predictions", T.ArrayType(_RECORD)),
    T.StructField("error", T.StructType([T.StructField("message", T.StringType())])),
])


def parse_responses(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split saved responses into parsed records and failed responses.

    Records come from the data array, else the predictions array.  A body that
    is not valid JSON, carries an error object, or has neither array fails and
    is returned with its reason.

    A stored body is small but holds thousands of records, so responses are
    dealt over many tasks before they are parsed.
    """
    parsed = spread(responses, "response_id").withColumn(
        "_b", F.from_json(F.col("body"), BODY_SCHEMA, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"}))
    # from_json gives NULL fields for malformed text; a valid body always parses to an object
    valid_json = F.get_json_object(F.col("body"), "$").isNotNull() | F.col("body").rlike(r"^\s*\{\s*\}\s*$")
    records = F.coalesce(F.col("_b.data"), F.col("_b.predictions"))
    reason = (
        F.when(~valid_json, F.lit("malformed JSON"))
        .when(F.col("_b.error").isNotNull(),
              F.concat(F.lit("service error: "), F.coalesce(F.col("_b.error.message"), F.lit(""))))
        .when(records.isNull(), F.lit("no data or predictions array"))
    )
    tagged = parsed.withColumn("_reason", reason).withColumn("_records", records)
    failed = tagged.where(F.col("_reason").isNotNull()).select(
        "response_id", "tide_station", "product", "begin_date", "end_date", "fetched_at", F.col("_reason").alias("reason"))
    # A failed response gives one record without time, which is dropped below.  A filter on the reason would run before the
    # responses are dealt out, and parse them all in the few tasks that read them.
    rows = tagged.select("response_id", "tide_station", "product", "fetched_at",
                         F.explode_outer(F.when(F.col("_reason").isNull(), F.col("_records"))).alias("_rec"))
    t = F.col("_rec.t")
    v = F.trim(F.col("_rec.v"))
    rows = rows.select(
        "response_id", "tide_station", "product", "fetched_at",
        F.coalesce(F.try_to_timestamp(t, F.lit("yyyy-MM-dd HH:mm")),
                   F.try_to_timestamp(t, F.lit("yyyy-MM-dd'T'HH:mm"))).alias("time"),
        nan_to_null(v.try_cast("double")).alias("tide_height"),
    ).where(F.col("time").isNotNull())
    return rows, failed
