"""Raw pier and upwelling reading files: de-duplicate instants, mask bad values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brinescope import profiles as P
from brinescope.functions.cleaning import in_range, mask_qc, nan_to_null
from brinescope.operators.dedup import first_by_rank

BUOY_PROFILES = ("pier", "upwelling")
PROFILE_RANGES = {"pier": P.PIER_RANGES, "upwelling": P.UPWELLING_RANGES}
# Profiles whose quality flags are applied (upwelling feeds carry flags that are not trusted).
QC_PROFILES = ("pier",)


def tag_profile(readings: DataFrame, stations: DataFrame, profiles=BUOY_PROFILES) -> DataFrame:
    """Attach each reading's station profile; readings of other profiles are dropped.

    The station catalogue is a small dimension: the planner broadcasts it when
    its size allows, and a shuffle join takes over beyond that.
    """
    st = stations.where(F.col("profile").isin(*profiles)).select("station_id", "profile")
    return readings.join(st, "station_id", "inner")


def clean_values(df: DataFrame, profile_col: str = "profile", columns=P.READING_COLUMNS) -> DataFrame:
    """NaN -> NULL, bad quality flags -> NULL (pier), out-of-range -> NULL, per profile."""
    prof = F.col(profile_col)
    qc_for = {v: k for k, v in P.READING_QC.items()}
    out = {}
    for c in columns:
        v = nan_to_null(F.col(c))
        if c in qc_for and qc_for[c] in df.columns:
            v = F.when(prof.isin(*QC_PROFILES), mask_qc(v, F.col(qc_for[c]), P.BAD_QC_CODES)).otherwise(v)
        expr = v
        for name, ranges in PROFILE_RANGES.items():
            if c in ranges:
                lo, hi = ranges[c]
                expr = F.when(prof == name, in_range(v, lo, hi)).otherwise(expr)
        out[c] = expr
    return df.withColumns(out)


def clean_readings_frame(readings: DataFrame, stations: DataFrame, profiles=BUOY_PROFILES,
                         columns=P.READING_COLUMNS) -> DataFrame:
    """One cleaned row per (station_id, time), with the given measurement columns.

    Among rows of one instant the smallest (source_file, line_no) wins; the
    choice is an aggregate, so it is combined map-side and the shuffle is keyed
    by (station_id, time), which spreads a busy station over all tasks.  Only
    the requested measurements and their flags are carried: the winning row
    travels as one struct, which the optimizer cannot prune afterwards, so the
    column list is what keeps the scan narrow.
    """
    columns = list(columns)
    flags = [f for f, c in P.READING_QC.items() if c in columns]
    tagged = tag_profile(readings, stations, profiles)
    carried = ["profile", *columns, *flags]
    first = first_by_rank(tagged, ["station_id", "time"], carried, ["source_file", "line_no"])
    cleaned = clean_values(first, columns=columns)
    return cleaned.select("station_id", "profile", "time", *columns)
