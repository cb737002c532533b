"""History of hourly series: earlier values, changes and trailing figures, worked out for blocks of each series at once.

A frame of n rows is added up over whole columns, one offset after the other from the oldest row on.  This is the order in
which a window function adds up a frame, so both give the same numbers.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brinescope.operators import windows as W

#: What a history column holds: a figure, the column it is of, and how many rows it looks back on.
Wanted = tuple[str, str, int]
#: Values that a frame needs for an anomaly.
LEAST_VALUES = 6


def _trailing(x: np.ndarray, has: np.ndarray, figure: str, n: int) -> tuple[np.ndarray, np.ndarray]:
    """A figure of each column over every row and the n - 1 rows before it, and where it is defined."""
    frames = [(np.vstack([np.zeros((d, x.shape[1])), x[:len(x) - d]]), np.vstack([np.zeros((d, x.shape[1]), bool), has[:len(x) - d]]))
              for d in range(min(n, len(x)) - 1, -1, -1)]
    count = sum(there.astype(np.int64) for _, there in frames)
    if figure in ("min", "max"):
        # NaN is larger than any number.
        pick, worst = (np.fmin, np.nan) if figure == "min" else (np.maximum, -np.inf)
        out = np.full(x.shape, worst)
        for value, there in frames:
            out = pick(out, np.where(there, value, worst))
        return out, count > 0
    if figure in ("sum", "mean"):
        total = sum(np.where(there, value, 0.0) for value, there in frames)
        return (total if figure == "sum" else total / np.maximum(count, 1)), count > 0
    seen, mean, apart = np.zeros(x.shape), np.zeros(x.shape), np.zeros(x.shape)
    for value, there in frames:
        seen += there
        away = np.where(there, value - mean, 0.0)
        step = away / np.maximum(seen, 1)
        mean += step
        apart += away * (away - step)
    return np.sqrt(apart / np.maximum(count - 1, 1)), count > 1


def _figures(x: np.ndarray, has: np.ndarray, figure: str, n: int) -> tuple[np.ndarray, np.ndarray]:
    """A figure of each column of a block in time order, and where it is defined."""
    if figure in ("lag", "change"):
        earlier, there = np.zeros(x.shape), np.zeros(x.shape, bool)
        earlier[n:], there[n:] = x[:-n], has[:-n]
        return (earlier, there) if figure == "lag" else (x - earlier, has & there)
    if figure in ("anomaly", "zscore"):
        mean, _ = _trailing(x, has, "mean", n)
        enough = has & (_trailing(has.astype(float), has, "sum", n)[0] >= LEAST_VALUES)
        if figure == "anomaly":
            return x - mean, enough
        std, _ = _trailing(x, has, "std", n)
        return (x - mean) / np.where(std != 0, std, 1), enough & (std != 0)
    return _trailing(x, has, figure, n)


def with_history(df: DataFrame, keys: Sequence[str], order: str, wanted: Mapping[str, Wanted]) -> DataFrame:
    """df with the wanted columns, by name; a column of that name is replaced.

    Figures are "lag" and "change" (from n rows before), "sum", "mean", "std", "min" and "max" (over the row and the n - 1
    before it), and "anomaly" and "zscore" (distance from that mean, and in deviations).  Missing values are left out; a
    figure without values, and a deviation of one, is null.
    """
    keys, columns = list(keys), [c for c in df.columns if c not in wanted]
    sources = list(dict.fromkeys(c for _, c, _ in wanted.values()))
    together: dict[tuple[str, int], list[str]] = {}
    for name, (figure, _, n) in wanted.items():
        together.setdefault((figure, n), []).append(name)
    schema = T.StructType([*[df.schema[c] for c in columns], *[T.StructField(name, T.DoubleType()) for name in wanted]])

    def run(group: tuple, part: pa.Table) -> pa.Table:
        part = part.sort_by("_place")
        own = pa.array(part.column("_own").to_numpy(zero_copy_only=False))
        values = {c: part.column(f"_in_{i}") for i, c in enumerate(sources)}
        x = np.column_stack([v.fill_null(0.0).to_numpy() for v in values.values()])
        has = np.column_stack([v.is_valid().to_numpy() for v in values.values()])
        made = {}
        with np.errstate(invalid="ignore", over="ignore"):
            for (figure, n), names in together.items():
                at = [sources.index(wanted[name][1]) for name in names]
                found, defined = _figures(x[:, at], has[:, at], figure, n)
                made |= {name: pa.array(found[:, i], mask=~defined[:, i]) for i, name in enumerate(names)}
        return pa.table([*[part.column(c) for c in columns], *[made[name] for name in wanted]], schema.names).filter(own)

    inputs = {f"_in_{i}": F.col(c).cast("double") for i, c in enumerate(sources)}
    blocks = W.in_blocks(df.withColumns(inputs), keys, order, max(n for _, _, n in wanted.values()))
    rows = blocks.select(*columns, *inputs, "_place", "_own", "_block")
    made = rows.groupBy(*keys, "_block").applyInArrow(run, schema)
    return made.select(*df.columns, *[name for name in wanted if name not in df.columns])
