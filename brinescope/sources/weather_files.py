"""CSV files of weather stations under the provider's headers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Names of measurements in the files, double blanks included.
WEATHER_NAMES = {
    "barometric_pressure": "Barometric Pressure Hecto Pascals",
    "wind_dir_avg": "Wind direction average Degrees",
    "wind_speed_avg": "Wind speed average m/s",
    "wind_speed_max": "Wind speed maximum m/s",
    "air_temp": "Air temperature Celsius",
    "humidity": "Relative humidity  % RH",
    "rain_accumulation": "Rain accumulation  Millimeters",
    "rain_duration": "Rain duration Hours",
    "rain_intensity": "Rain intensity mm/h",
    "rain_peak_intensity": "Rain peak intensity mm/h",
    "water_level": "Water level Meters",
    "solar_radiation": "Solar radiation W/m^2",
    "ref_voltage": "3.5V ref. voltage Volts",
}
TIME_NAME = "Timestamp"


def station_file(folder: str, station: int) -> str:
    """Where the records of a weather station lie: a CSV file or a folder of them.

    A folder that ends in `name=` is a table partitioned by name, with a partition for each station.
    """
    return f"{folder if folder.endswith('=') else folder.rstrip('/') + '/'}weather-station-{station}.csv"


def read_weather_files(spark: SparkSession, folder: str, stations: Sequence[int]) -> DataFrame:
    """(weather_station, timestamp_ms, measurements) of the requested stations' files; fails if one of them has no file.

    Each file's columns are found by the names in its own first line, so their order and number are free.  Unknown columns
    are ignored, absent ones are null, and so is text that is no number.  Only the file's name tells the station.  Files are
    read as lines, so a large one is shared by several tasks; fields hold no line breaks.
    """
    try:
        lines = spark.read.text([station_file(folder, s) for s in stations])
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        raise FileNotFoundError(f"a requested weather station has no file: {error.getMessage()}") from error
    path = F.col("_metadata.file_path")
    fields = lines.select(path.alias("file"), F.split(F.regexp_replace("value", '"', ""), ",", -1).alias("fields"))
    is_header = F.array_contains("fields", TIME_NAME)
    headers = fields.where(is_header).select(F.col("file").alias("_file"), F.col("fields").alias("header")).distinct()
    rows = fields.where(~is_header).join(headers, F.col("file") == F.col("_file"))

    def value(name: str, kind: str) -> Column:
        place = F.array_position("header", F.lit(name)).cast("int")
        return F.when(place > 0, F.get("fields", place - 1)).try_cast(kind)

    station = F.regexp_extract("file", r"weather-station-(-?[0-9]+)\.csv", 1).cast("long").alias("weather_station")
    return rows.select(station, value(TIME_NAME, "long").alias("timestamp_ms"), *[value(n, "double").alias(c) for c, n in WEATHER_NAMES.items()])
