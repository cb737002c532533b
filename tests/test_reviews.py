"""Reviews of labels, gap-free tides, storms, the feature catalogue and weather files, on small made-up rows."""

from datetime import datetime, timedelta

import pandas as pd
import pytest
from pyspark.sql import functions as F

from brinescope import profiles as P
from brinescope.operators.labels import classify
from brinescope.plans import reviews, weather
from brinescope.plans.buoys import label_pier_hours, label_upwelling_hours
from brinescope.sources import weather_files
from brinescope.sources.tables import read_table, stations_of

START = datetime(2024, 1, 1)


def at(hours):
    return START + timedelta(hours=hours)


@pytest.mark.parametrize("column,value,label", [
    ("dissolved_oxygen_mgl", 4.9, 2), ("dissolved_oxygen_mgl", 5.0, 1), ("dissolved_oxygen_mgl", 6.5, 1), ("dissolved_oxygen_mgl", 6.6, 0),
    ("ph", 6.9, 2), ("ph", 7.0, 1), ("ph", 7.5, 1), ("ph", 7.6, 0), ("ph", 8.2, 0), ("ph", 8.3, 1), ("ph", 8.5, 1), ("ph", 8.6, 2),
    ("chlorophyll", 19.9, 0), ("chlorophyll", 20.0, 1), ("chlorophyll", 50.0, 1), ("chlorophyll", 50.1, 2),
    ("nitrate", 24.9, 0), ("nitrate", 25.0, 1), ("nitrate", 35.0, 1), ("nitrate", 35.1, 2), ("nitrate", None, 0)])
def test_common_thresholds(spark, column, value, label):
    row = spark.createDataFrame([(value,)], f"{column} double")
    assert classify(row, P.COMMON_RULES).first().safety_label == label


def test_first_labels_equal_those_of_the_readings_in_time(spark, small_dir, tmp_path):
    """Labels of a folder that lacks the late readings are what was known at first."""
    readings, stations = read_table(spark, small_dir, "readings"), stations_of(spark, small_dir)
    late = F.unix_micros("received_at") > F.unix_micros(F.date_trunc("hour", "time")) + 25 * 3_600_000_000
    readings.where(~late).write.parquet(f"{tmp_path}/readings.parquet")
    stations.write.parquet(f"{tmp_path}/stations.parquet")
    in_time = {(r.station_id, r.hour) for r in readings.where(~late).select("station_id", F.date_trunc("hour", "time").alias("hour")).distinct().collect()}
    first, final = ({(r.station_id, r.hour): r.safety_label for q in (label_pier_hours, label_upwelling_hours) for r in q(spark, d).collect()}
                    for d in (str(tmp_path), small_dir))
    got = reviews.label_revisions(spark, small_dir).collect()
    assert got and {(r.station_id, r.hour): r.late_readings for r in got} == {
        (r.station_id, r.hour): r["count"] for r in readings.where(late).join(stations.where("profile in ('pier', 'upwelling')"), "station_id", "left_semi")
        .select("station_id", F.date_trunc("hour", "time").alias("hour"), "source_file", "line_no").distinct().groupBy("station_id", "hour").count().collect()}
    for r in got:
        key = (r.station_id, r.hour)
        assert r.final_label == final[key] and r.first_label == (first[key] if key in in_time else None)


def reef_hours(spark, rain, turbidity):
    columns = weather.REEF_FILL_COLUMNS
    rows = [(1, at(h), *[{"rain_accumulation": rain.get(h, 0.0), "turbidity": turbidity.get(h), "nitrate": float(h), "ph": 8.0}.get(c) for c in columns])
            for h in range(100) if h != 60]
    return spark.createDataFrame(rows, "station_id long, hour timestamp, " + ", ".join(f"{c} double" for c in columns))


def test_storms_are_runs_of_wet_hours(spark):
    """Rain at hour 30 keeps a day wet; a missing hour splits the second storm."""
    got = reviews.storms_of(reef_hours(spark, {30: 26.0, 50: 40.0}, {10: 4.0, 20: 6.0, 31: 90.0, 40: 90.0, 62: 7.0})).orderBy("start_hour").collect()
    assert [(r.start_hour, r.end_hour) for r in got] == [(at(30), at(59)), (at(61), at(74))]
    first, second = got
    assert (first.rain_peak, first.turbidity_before, first.turbidity_peak, first.turbidity_peak_hour) == (66.0, 5.0, 90.0, at(31))
    assert (first.nitrate_before, first.nitrate_peak) == (sum(range(6, 30)) / 24, 59.0) and first.unsafe_hours > 0
    assert (second.turbidity_before, second.turbidity_peak, second.turbidity_peak_hour) == (90.0, 7.0, at(62))
    assert reviews.storms_of(reef_hours(spark, {}, {})).count() == 0


def test_reef_reports_on_storm_hours(spark):
    labelled = weather.reef_labelled_of(reef_hours(spark, {30: 26.0}, {h: 160.0 if h == 70 else 40.0 for h in range(100)})).toPandas()
    dangerous = labelled[labelled.safety_label == 2]
    assert list(dangerous.hour) == [pd.Timestamp(at(70))] and (labelled[labelled.rain_cumulative_24h > 25].safety_label == 1).all()


def test_weather_files_are_read_by_their_headers(spark, tmp_path):
    names = weather_files.WEATHER_NAMES
    (tmp_path / "weather-station-7.csv").write_text(
        f'"{names["humidity"]}",Extra,Timestamp,{names["air_temp"]}\n55.5,x,1000,21.25\nn/a,,2000,NaN\n55.5,x,1000,21.25\n')
    (tmp_path / "weather-station-8.csv").write_text(f"Timestamp,{names['air_temp']}\n3000,-3.0\n4000,")
    got = weather.load_weather_files(spark, str(tmp_path), [7, 8], str(tmp_path / "out"))
    rows = sorted((r.weather_station, r.time.timestamp(), r.humidity, r.air_temp, r.solar_radiation) for r in got.where("air_temp is not null").collect())
    assert rows == [(7, 1.0, 55.5, 21.25, None)] * 2 + [(8, 3.0, None, -3.0, None)] and got.count() == 5
    periods = {r.weather_station: r["rows"] for r in spark.read.parquet(str(tmp_path / "out" / "periods")).collect()}
    assert periods == {7: 3, 8: 2}
    with pytest.raises(FileNotFoundError):
        weather.load_weather_files(spark, str(tmp_path), [7, 9], str(tmp_path / "none"))
