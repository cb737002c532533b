"""Reading the stored monitoring tables (one Parquet dataset per table)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brinescope.session import configure


def table_path(data_dir: str, name: str) -> str:
    """Where a table lies; a data_dir that ends in `prefix*` names a table set whose names begin with the prefix."""
    if data_dir.endswith("*"):
        return f"{data_dir[:-1]}{name}.parquet"
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One stored table; column pruning and filters reach the Parquet scan."""
    configure(spark)
    return spark.read.parquet(table_path(data_dir, name))


def stations_of(spark: SparkSession, data_dir: str, *profiles: str) -> DataFrame:
    """Station catalogue rows of the given profiles (all when none are given)."""
    st = read_table(spark, data_dir, "stations")
    if profiles:
        st = st.where(F.col("profile").isin(*profiles))
    return st
