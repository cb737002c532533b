"""Streaming upserts of cleaned readings and of hourly pier labels.

Reading files arrive in a landing folder in any order, late rows and repeated files included.  Each micro-batch writes a
folder of its own, split by month, and never changes what other batches have written.  Every 16 folders are merged into
one of the next level, 16 of those into one of the level above, and so on; so a table of thousands of batches is read from
a few dozen folders.  Which folders these are follows from the number of the last batch.  Readers merge: per (station_id,
time) the row with the smallest (source_file, line_no) counts, and per (station_id, hour) the label of the latest batch.  A
batch that is stopped half-way is replayed into the same folders after the restart, and no other row can be lost.  Merged
folders stay where they are, as a reader may still use them.  Progress is kept in the stream's checkpoint folder.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from brinescope import profiles as P
from brinescope.operators.dedup import first_by_rank
from brinescope.operators.labels import classify
from brinescope.operators.resample import hour_grid, hour_of
from brinescope.session import configure
from brinescope.sources.readings import clean_values, tag_profile
from brinescope.sources.sinks import existing_folders, write_table

RANK = ["source_file", "line_no"]
FOLDERS = "level int, batch long, month int"
#: Folders that are merged into one of the next level.
FAN = 16


def _month(time: Column) -> Column:
    return F.year(time) * 100 + F.month(time)


def live_folders(last: int) -> list[tuple[int, int]]:
    """(level, last batch) of the folders that together hold the batches 0 to last, each batch once."""
    out, start, level = [], 0, 0
    while FAN ** (level + 1) <= last + 1:
        level += 1
    while start <= last:
        while start + FAN ** level > last + 1:
            level -= 1
        start += FAN ** level
        out.append((level, start - 1))
    return out


@dataclass
class BatchTable:
    """A table whose rows lie in folders level=L/batch=N/month=M."""

    path: str
    columns: ClassVar[str]
    time: ClassVar[str]

    def merged(self, versions: DataFrame) -> DataFrame:
        """One row for each key out of all versions."""
        raise NotImplementedError

    def folder(self, level: int, batch: int) -> str:
        return f"level={level}/batch={batch}"

    def completed(self, spark: SparkSession) -> list[tuple[int, int]]:
        """The folders to read now: those of the last whole batch, with parts in place of a merged folder that is not whole."""
        whole = {tuple(int(part.split("=")[1]) for part in path.split("/")[-2:])
                 for path in existing_folders(spark, f"{self.path}/level=*/batch=*", "_SUCCESS")}

        def parts(level: int, batch: int) -> list[tuple[int, int]]:
            if (level, batch) in whole:
                return [(level, batch)]
            step = FAN ** (level - 1) if level else 0
            return [p for k in reversed(range(FAN)) for p in parts(level - 1, batch - k * step)] if level else []

        return [p for f in live_folders(max((b for level, b in whole if not level), default=-1)) for p in parts(*f)]

    def versions(self, spark: SparkSession, folders: Sequence[tuple[int, int]], months: Sequence[int] = ()) -> DataFrame:
        """The rows of folders, of the given months or of all."""
        reader = spark.read.schema(f"{self.columns}, {FOLDERS}").option("basePath", self.path)
        places = [f"{self.folder(*f)}{m}" for f in folders for m in ([f"/month={m}" for m in months] or [""])]
        # Hadoop takes alternatives with slashes as paths of their own and passes over those that don't exist.
        return reader.parquet(f"{self.path}/{{{','.join(places)}}}") if len(places) > 1 else reader.parquet(*[f"{self.path}/{p}" for p in places])

    def write(self, rows: DataFrame, level: int, batch: int) -> None:
        write_table(rows.withColumn("month", _month(F.col(self.time))), os.path.join(self.path, self.folder(level, batch)), ["month"])

    def add(self, rows: DataFrame, batch: int) -> None:
        """Write a batch, and merge the folders that it completes."""
        self.write(rows, 0, batch)
        level = 1
        while (batch + 1) % FAN ** level == 0:
            parts = [(level - 1, batch - k * FAN ** (level - 1)) for k in range(FAN)]
            self.write(self.merged(self.versions(rows.sparkSession, parts)), level, batch)
            level += 1


@dataclass
class ReadingsTable(BatchTable):
    """The cleaned readings kept by a stream."""

    columns = ", ".join(["station_id long", "time timestamp", *[f"{c} double" for c in P.READING_COLUMNS], "source_file string", "line_no long"])
    time = "time"

    def merged(self, versions: DataFrame) -> DataFrame:
        return first_by_rank(versions, ["station_id", "time"], [*P.READING_COLUMNS, *RANK], RANK)

    def read(self, spark: SparkSession) -> DataFrame:
        return self.merged(self.versions(spark, self.completed(spark))).drop(*RANK)


@dataclass
class LabelTable(BatchTable):
    """The hourly labels kept by a stream."""

    columns = "station_id long, hour timestamp, safety_label int"
    time = "hour"

    def merged(self, versions: DataFrame) -> DataFrame:
        return versions.groupBy("station_id", "hour").agg(F.max_by("safety_label", "batch").alias("safety_label"))

    def read(self, spark: SparkSession) -> DataFrame:
        """Every hour between a station's first and last reading; an hour without readings breaks no rule and is SAFE."""
        latest = self.merged(self.versions(spark, self.completed(spark)))
        bounds = latest.groupBy("station_id").agg(F.min("hour").alias("lo"), F.max("hour").alias("hi"))
        hours = hour_grid(bounds, ["station_id"], "lo", "hi")
        return hours.join(latest, ["station_id", "hour"], "left").na.fill(0, ["safety_label"])


def add_readings(batch: DataFrame, batch_id: int, stations: DataFrame, table: ReadingsTable,
                 profiles: Sequence[str] = ("pier", "upwelling")) -> None:
    """Clean one batch of raw readings and write it as the table's folder of that batch."""
    tagged = tag_profile(batch, stations, profiles)
    first = first_by_rank(tagged, ["station_id", "time"], ["profile", *P.READING_COLUMNS, *P.READING_QC, *RANK], RANK)
    table.add(clean_values(first).select("station_id", "time", *P.READING_COLUMNS, *RANK), batch_id)


def revise_labels(spark: SparkSession, batch_id: int, readings: ReadingsTable, labels: LabelTable) -> None:
    """Label the hours that a batch of readings touches anew, from all readings of these hours."""
    touched = readings.versions(spark, [(0, batch_id)])
    # At most one number for each month of the batch's time span.
    months = [r.month for r in touched.select("month").distinct().collect()]
    hours = touched.select("station_id", hour_of(F.col("time")).alias("hour")).distinct()
    known = readings.merged(readings.versions(spark, live_folders(batch_id) if months else [(0, batch_id)], months))
    rows = known.withColumn("hour", hour_of(F.col("time"))).join(hours, ["station_id", "hour"], "left_semi")
    hourly = rows.groupBy("station_id", "hour").agg(*[F.avg(c).alias(c) for c in P.PIER_COLUMNS])
    labels.add(classify(hourly, P.PIER_RULES).select("station_id", "hour", "safety_label"), batch_id)


def _start(spark: SparkSession, source: str, schema: StructType | None, files_per_batch: int, checkpoint_dir: str,
           available_now: bool, step: Callable[[DataFrame, int], None]) -> StreamingQuery:
    """Run step on every batch of reading files under source, a folder or a glob of folders.

    Without a schema, that of the files already present is taken.
    """
    configure(spark)
    schema = schema or spark.read.parquet(source).schema
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    writer = stream.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def start_readings_ingest(spark: SparkSession, source_dir: str, stations: DataFrame, table_dir: str,
                          checkpoint_dir: str, available_now: bool = True, files_per_batch: int = 1,
                          schema: StructType | None = None) -> StreamingQuery:
    """Stream reading files from source_dir into the cleaned readings table at table_dir."""

    def upsert(batch: DataFrame, batch_id: int) -> None:
        add_readings(batch, batch_id, stations, ReadingsTable(table_dir))

    return _start(spark, source_dir, schema, files_per_batch, checkpoint_dir, available_now, upsert)


def start_pier_labels(spark: SparkSession, source_dir: str, stations: DataFrame, readings_dir: str, labels_dir: str,
                      checkpoint_dir: str, available_now: bool = True, files_per_batch: int = 1,
                      schema: StructType | None = None) -> StreamingQuery:
    """Stream reading files into the cleaned pier readings and keep hourly pier labels current."""
    readings, labels = ReadingsTable(readings_dir), LabelTable(labels_dir)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        add_readings(batch, batch_id, stations, readings, ("pier",))
        revise_labels(batch.sparkSession, batch_id, readings, labels)

    return _start(spark, source_dir, schema, files_per_batch, checkpoint_dir, available_now, upsert)
