"""Writing stage tables and reading them back (which also cuts the lineage)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), fmt: str = "parquet",
                mode: str = "overwrite") -> str:
    """Write a stage table.

    With partition columns, a rebalance hint lets adaptive execution split a
    station that holds a large share of the rows over several writers and merge
    small stations into one, so file sizes stay even.
    """
    out = df
    writer_opts = {}
    if partition_by:
        out = out.hint("rebalance", *partition_by)
    if fmt == "csv":
        writer_opts["header"] = "true"
    w = out.write.mode(mode).format(fmt).options(**writer_opts)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)
    return path


def read_back(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read a written table with the original schema and column order."""
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)


def persist_stage(spark: SparkSession, df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write df and continue from the written copy instead of recomputing it."""
    write_table(df, path, partition_by)
    return read_back(spark, path, df)


def existing_folders(spark: SparkSession, pattern: str, holding: str = "") -> list[str]:
    """Folders that match a pattern, in any store that the cluster reads; hidden ones are left out.

    With `holding`, only those that hold a file of that name.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{pattern}/{holding}" if holding else pattern)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or []
    paths = [str(f.getPath().getParent() if holding else f.getPath()) for f in found if holding or f.isDirectory()]
    return [p for p in paths if not p.rsplit("/", 1)[1].startswith(("_", "."))]
