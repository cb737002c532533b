"""Calendar parts, flags and cyclic encodings of an hour column (UTC)."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Period of each calendar part for the sine / cosine encodings.
CYCLE_PERIODS = {"hour": 24, "day_of_week": 7, "month": 12, "day_of_year": 365}
# Column holding each part.
CYCLE_SOURCES = {"hour": "hour_of_day", "day_of_week": "day_of_week", "month": "month",
                 "day_of_year": "day_of_year"}


def calendar_columns(t: Column, parts=("hour_of_day", "day_of_week", "month", "day_of_year",
                                        "is_weekend", "is_wet_season", "is_day", "season")) -> dict[str, Column]:
    """Calendar columns of timestamp t.  day_of_week counts Monday as 0."""
    hour = F.hour(t)
    dow = F.weekday(t)
    month = F.month(t)
    exprs = {
        "hour_of_day": hour,
        "day_of_week": dow,
        "month": month,
        "day_of_year": F.dayofyear(t),
        "is_weekend": F.when(dow >= 5, 1).otherwise(0),
        "is_wet_season": F.when(month.between(5, 10), 1).otherwise(0),
        "is_day": F.when(hour.between(7, 19), 1).otherwise(0),
        # Dec-Feb 0, Mar-May 1, Jun-Aug 2, Sep-Nov 3
        "season": F.floor((month % 12) / 3).cast("int"),
    }
    return {p: exprs[p].cast("int") for p in parts}


def cyclic_columns(parts, available=None) -> dict[str, Column]:
    """{p}_sin and {p}_cos of 2*pi*p/period for each calendar part present."""
    out: dict[str, Column] = {}
    for p in parts:
        src = CYCLE_SOURCES[p]
        if available is not None and src not in available:
            continue
        angle = F.col(src).cast("double") * F.lit(2 * math.pi / CYCLE_PERIODS[p])
        out[f"{p}_sin"] = F.sin(angle)
        out[f"{p}_cos"] = F.cos(angle)
    return out
