"""Value-cleaning expressions: NaN, quality flags, valid ranges, clamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL, so a missing value can never pass a threshold test."""
    return F.nanvl(c, F.lit(None).cast("double"))


def in_range(c: Column, lo: float | None, hi: float | None) -> Column:
    """Keep c when lo <= c <= hi (None is an open end), else NULL."""
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (c >= F.lit(float(lo)))
    if hi is not None:
        cond = cond & (c <= F.lit(float(hi)))
    return F.when(cond, c)


def mask_qc(c: Column, flag: Column, bad_codes=(4, 9)) -> Column:
    """NULL when the flag is one of the bad codes; a NULL flag keeps the value."""
    return F.when(F.coalesce(flag.isin(*bad_codes), F.lit(False)), F.lit(None).cast("double")).otherwise(c)


def floor_zero(c: Column) -> Column:
    """Negative values become 0; NULL stays NULL."""
    return F.when(c < 0, F.lit(0.0)).otherwise(c)


def clip_keep_null(c: Column, lo: float | None, hi: float | None) -> Column:
    """Clamp to [lo, hi] without turning NULL into a bound (least/greatest would)."""
    out = c
    if lo is not None:
        out = F.when(out < F.lit(float(lo)), F.lit(float(lo))).otherwise(out)
    if hi is not None:
        out = F.when(out > F.lit(float(hi)), F.lit(float(hi))).otherwise(out)
    return out


def clipped(c: Column, lo: float | None, hi: float | None) -> Column:
    """True when clamping changes a real (non-NULL) value."""
    cond = F.lit(False)
    if lo is not None:
        cond = cond | (c < F.lit(float(lo)))
    if hi is not None:
        cond = cond | (c > F.lit(float(hi)))
    return F.coalesce(cond, F.lit(False))
