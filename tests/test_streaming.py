"""Streams that are stopped inside a batch and restarted end with the tables of the batch jobs."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from brinescope.plans import buoys
from brinescope.sources.tables import read_table, stations_of
from brinescope.streaming import LabelTable, ReadingsTable, ingest, start_pier_labels, start_readings_ingest


@pytest.fixture(scope="module")
def landing(spark, small_dir, tmp_path_factory):
    """The readings in three files, dealt so that each brings late rows for hours of the others, and one file repeated."""
    path = str(tmp_path_factory.mktemp("landing"))
    readings = read_table(spark, small_dir, "readings")
    for k in (0, 1, 2, 1):
        part = readings.where(F.pmod(F.xxhash64("source_file", "line_no"), F.lit(3)) == k)
        part.coalesce(1).write.mode("append").parquet(path)
    return path


def run_with_stop(start, monkeypatch, stop_at):
    """Fail right after the stop_at-th table write, then start again without the fault."""
    write, calls = ingest.write_table, []

    def failing(df, path, partition_by):
        write(df.limit(3), path, partition_by)
        calls.append(path)
        if len(calls) == stop_at:
            raise OSError("stopped")
        write(df, path, partition_by)

    with monkeypatch.context() as patch:
        patch.setattr(ingest, "write_table", failing)
        with pytest.raises(StreamingQueryException):
            start().awaitTermination()
    start().awaitTermination()


def assert_same(got, want):
    assert got.dtypes == want.dtypes
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_readings_survive_a_stop(spark, small_dir, landing, tmp_path, monkeypatch):
    def start():
        return start_readings_ingest(spark, landing, stations_of(spark, small_dir), f"{tmp_path}/table", f"{tmp_path}/progress")

    run_with_stop(start, monkeypatch, stop_at=2)
    assert_same(ReadingsTable(f"{tmp_path}/table").read(spark), buoys.clean_readings(spark, small_dir))


@pytest.mark.parametrize("stop_at", [3, 4])
def test_labels_survive_a_stop(spark, small_dir, landing, tmp_path, monkeypatch, stop_at):
    def start():
        return start_pier_labels(spark, landing, stations_of(spark, small_dir), f"{tmp_path}/readings", f"{tmp_path}/labels",
                                 f"{tmp_path}/progress")

    run_with_stop(start, monkeypatch, stop_at)
    assert_same(LabelTable(f"{tmp_path}/labels").read(spark), buoys.label_pier_hours(spark, small_dir))


def test_live_folders_hold_each_batch_once():
    for last in [0, 14, 15, 16, 255, 256, 4096 + 300, 123_456]:
        covered = [n for level, end in ingest.live_folders(last) for n in (end - ingest.FAN ** level + 1, end)]
        assert covered[0] == 0 and covered[-1] == last and all(b == a + 1 for a, b in zip(covered[1:-1:2], covered[2::2], strict=True))
        assert len(ingest.live_folders(last)) <= 15 * 5


def test_many_batches_are_read_from_few_folders(spark, small_dir, tmp_path, monkeypatch):
    """Twenty batches with merges of three: a batch reads at most six folders, and the tables equal the batch jobs'."""
    monkeypatch.setattr(ingest, "FAN", 3)
    stations = stations_of(spark, small_dir)
    pier = stations.where("profile = 'pier'").orderBy("station_id").limit(1)
    rows = read_table(spark, small_dir, "readings").join(pier, "station_id", "left_semi").where("time < '2023-04-01'").cache()
    readings, labels, counts = ReadingsTable(f"{tmp_path}/readings"), LabelTable(f"{tmp_path}/labels"), []
    for batch in range(20):
        ingest.add_readings(rows.where(F.pmod(F.xxhash64("source_file", "line_no"), F.lit(20)) == batch), batch, stations, readings, ("pier",))
        ingest.revise_labels(spark, batch, readings, labels)
        counts.append(len(readings.completed(spark)))
    assert max(counts) <= 6 and counts[17] == 2 and counts[19] == 4
    rows.write.parquet(f"{tmp_path}/tables/readings.parquet")
    pier.write.parquet(f"{tmp_path}/tables/stations.parquet")
    assert_same(readings.read(spark), buoys.clean_readings(spark, f"{tmp_path}/tables"))
    assert_same(labels.read(spark), buoys.label_pier_hours(spark, f"{tmp_path}/tables"))
