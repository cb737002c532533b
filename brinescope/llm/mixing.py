"""Mix sources to target weights: rake token weights to several marginals, then sample documents at those rates,
repeating those of categories that have too few tokens for their target.

Iterative proportional fitting runs on the table of cells (source, language, topic), whose size is that of the
catalogue of categories and not of the corpus.  Each step scales the cells so that one marginal matches its target.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brinescope.llm.components import checkpointed
from brinescope.llm.hashing import text_slices, word_hashes
from brinescope.operators.clusters import lloyd, spread_centers

TOPICS = 8
_DIMENSIONS = 256
#: Directions are whole numbers of this scale, so their sums do not depend on how documents are spread over tasks.
_SCALE = 65_535
#: Groups of similar documents that stand for all documents when topics are fitted, and how often k-means starts anew.
_GROUPS, _STARTS = 1024, 10


def _word_profile(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Per text: how often words fall into each of 256 buckets, and how many words there are."""
    out = [np.zeros((0, _DIMENSIONS), np.float32)]
    for _, data, offsets in text_slices(column):
        words, bounds = word_hashes(data, offsets)
        text = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
        at = text * _DIMENSIONS + (words & np.uint64(_DIMENSIONS - 1)).astype(np.int64)
        out.append(np.bincount(at, minlength=(len(offsets) - 1) * _DIMENSIONS).reshape(-1, _DIMENSIONS).astype(np.float32))
    counts = np.concatenate(out)
    return counts, counts.sum(axis=1)


def _directions(counts: np.ndarray) -> np.ndarray:
    scaled = np.sqrt(counts)
    return np.rint(scaled * (_SCALE / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1e-9))).astype(np.uint16)


def _points(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, _DIMENSIONS).astype(np.float32)


def profiles(docs: DataFrame) -> DataFrame:
    """(doc_id, source, lang, tokens, profile) of every row of docs; tokens counts words, and a null text has none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, tokens = _word_profile(batch.column(3))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(tokens.astype(np.int64)), pa.array([d.tobytes() for d in _directions(counts)], pa.binary())],
                ["doc_id", "source", "lang", "tokens", "profile"])

    return docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), F.col("lang").cast("string"), "text").mapInArrow(
        run, "doc_id long, source string, lang string, tokens long, profile binary")


def _spread_profiles(points: DataFrame, near: np.ndarray, count: int) -> np.ndarray:
    """`count` profiles, each drawn with a chance in proportion to its distance from the nearest of `near`."""

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waits, profiles = np.zeros(0), np.zeros(0, object)
        for batch in batches:
            own = _points(batch.column(1))
            far = 1 - (own @ near.T).max(axis=1, initial=-np.inf) / _SCALE if len(near) else np.ones(len(own))
            chance = (batch.column(0).to_numpy().view(np.uint64) + 0.5) / 2.0 ** 64
            # The first of exponential waiting times fall on each profile with a chance in proportion to its rate.
            wait = -np.log(chance) / np.maximum(far, 1e-4)
            waits, profiles = np.append(waits, wait[far > 1e-4]), np.append(profiles, np.array(batch.column(1).to_pylist(), object)[far > 1e-4])
            first = np.argsort(waits, kind="stable")[:count]
            waits, profiles = waits[first], profiles[first]
        yield pa.RecordBatch.from_arrays([pa.array(waits, pa.float64()), pa.array(profiles.tolist(), pa.binary())], ["wait", "profile"])

    seeded = points.select(F.xxhash64(F.lit(len(near)), "doc_id", "profile").alias("chance"), "profile")
    drawn = seeded.mapInArrow(draw, "wait double, profile binary").orderBy("wait", "profile").limit(count).select("profile").toArrow()
    return np.vstack([near, _points(drawn.column("profile")) / np.float32(_SCALE)])


def fit_topics(described: DataFrame, topics: int = TOPICS) -> np.ndarray:
    """Topic centres: spherical k-means over the profiles of all documents that have words, in three passes over them.

    Two passes draw about a thousand profiles that lie far apart.  The third adds up all documents by the nearest of these,
    and k-means runs on the sums.  So the number of passes does not depend on the number of documents.
    """
    points = described.where("tokens > 0").select("doc_id", "profile")
    near = np.zeros((0, _DIMENSIONS), np.float32)
    for count in (_GROUPS // 4, _GROUPS - _GROUPS // 4):
        near = _spread_profiles(points, near, count)
    if not len(near):
        return np.zeros((1, _DIMENSIONS), np.float32)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(near), _DIMENSIONS + 1))
        for batch in batches:
            own = _points(batch.column(0))
            member = np.argmax(own @ near.T, axis=1)
            order = np.argsort(member, kind="stable")
            present, first = np.unique(member[order], return_index=True)
            if len(present):
                sums[present, :-1] += np.add.reduceat(own[order].astype(np.float64), first)
                sums[present, -1] += np.diff(np.append(first, len(own)))
        place = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(sums.ravel()[place].astype(np.int64))], ["place", "total"])

    rows = points.select("profile").mapInArrow(add, "place long, total long").groupBy("place").agg(F.sum("total").alias("total")).toArrow()
    sums = np.zeros(len(near) * (_DIMENSIONS + 1))
    sums[rows.column("place").to_numpy()] = rows.column("total").to_numpy()
    sums = sums.reshape(len(near), -1)
    sums = sums[sums[:, -1] > 0]
    means, weight, rng = sums[:, :-1] / sums[:, -1:] / _SCALE, sums[:, -1], np.random.default_rng(len(sums))
    runs = [lloyd(means, weight, np.zeros(len(means)), spread_centers(means, weight, topics, rng)) for _ in range(_STARTS)]
    centres = min(runs, key=lambda run: run[2].sum())[0]
    return (centres / np.linalg.norm(centres, axis=1, keepdims=True)).astype(np.float32)


def with_topics(described: DataFrame, centres: np.ndarray) -> DataFrame:
    """(doc_id, source, lang, tokens, topic): the number of the nearest centre in place of the profile."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            topic = np.argmax(_points(batch.column(4)) @ centres.T, axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(topic.astype(np.int32))],
                                             ["doc_id", "source", "lang", "tokens", "topic"])

    return described.mapInArrow(run, "doc_id long, source string, lang string, tokens long, topic int")


def tempered_targets(cells: DataFrame, column: str, temperature: float) -> DataFrame:
    """(column, target): each category's share of all tokens raised to `temperature` and scaled to a sum of 1."""
    sums = cells.groupBy(column).agg(F.sum("tokens").alias("t")).where("t > 0")
    powered = sums.withColumn("p", F.pow("t", F.lit(temperature)))
    return powered.join(powered.agg(F.sum("p").alias("all"))).select(column, (F.col("p") / F.col("all")).alias("target"))


def rake(cells: DataFrame, targets: dict[str, DataFrame], tolerance: float = 1e-3) -> DataFrame:
    """cells with a column `factor`, so that tokens * factor meets the target share of every marginal.

    cells has one row per combination of the marginals' columns and `tokens`; targets maps a column to its
    (column, target).  Null is a category of its own.  Fitting ends when every marginal is within `tolerance` of its
    target, relatively.  Targets that contradict each other have no solution; fitting then ends once it comes no closer, with
    a warning that names the remaining gap.
    """
    columns = list(targets)
    now = cells.where("tokens > 0")
    for c in columns:
        t = targets[c].select(F.col(c).alias("_c"), F.col("target").alias(f"_target_{c}"))
        now = now.join(t, F.col(c).eqNullSafe(F.col("_c"))).drop("_c")
    now = now.withColumn("factor", F.lit(1.0))
    last = math.inf
    while True:
        for _ in range(4):
            for c in columns:
                share = F.sum(F.col("tokens") * F.col("factor")).over(Window.partitionBy(c))
                now = now.withColumn("factor", F.col("factor") * F.col(f"_target_{c}") / share)
        now = checkpointed(now)
        sums = now
        for c in columns:
            sums = sums.withColumn(f"_sum_{c}", F.sum(F.col("tokens") * F.col("factor")).over(Window.partitionBy(c)))
        off = sums.agg(*[F.coalesce(F.max(F.abs(F.col(f"_sum_{c}") / F.col(f"_target_{c}") - 1)), F.lit(0.0)) for c in columns]).first()
        if max(off) < tolerance:
            break
        if max(off) > 0.99 * last:
            warnings.warn(f"the targets contradict each other; a category misses its target by {max(off):.1%}", stacklevel=2)
            break
        last = max(off)
    return now.drop(*[f"_target_{c}" for c in columns])


def sampling_scale(raked: DataFrame, keep: float) -> DataFrame:
    """One row with the `scale` at which chances of min(1, scale * factor) keep the share `keep` of all tokens.

    With the n largest factors at rate 1, the kept tokens are a straight line in the scale, and the true curve is the
    lowest of these lines; so the scale is the largest at which a line reaches the wanted number.
    """
    above = Window.orderBy(F.desc("factor"), "source", "lang", "topic").rowsBetween(Window.unboundedPreceding, -1)
    rest = Window.orderBy(F.desc("factor"), "source", "lang", "topic").rowsBetween(0, Window.unboundedFollowing)
    full = F.coalesce(F.sum("tokens").over(above), F.lit(0))
    part = F.sum(F.col("tokens") * F.col("factor")).over(rest)
    lines = raked.select(full.alias("full"), part.alias("part"), F.sum("tokens").over(Window.partitionBy()).alias("all"))
    return lines.agg(F.max((keep * F.col("all") - F.col("full")) / F.col("part")).alias("scale"))


def mixing_rates(docs: DataFrame, temperature: float = 0.7, keep: float = 0.8, seed: int = 17) -> DataFrame:
    """How often the sample holds each row of docs (doc_id, text, source, lang).

    Returns doc_id, source, lang, topic, tokens, weight, rate, selected, expected_copies and copies.  Token weights are
    raked to tempered shares of source, language and topic, which lifts rare categories.  `expected_copies` is proportional
    to the weight, so the sample meets these shares; categories with too few tokens for theirs are repeated.  `copies` is
    that number, rounded up or down by a hash of doc_id and seed, so rows that repeat an id are drawn alike.  `rate` is the
    chance that a document stays at all, and `selected` says whether it does; documents with the share `keep` of all tokens
    are expected to stay.

    A null source or language is a category of its own.  Texts without words carry no tokens; they have weight and rate 1
    and are kept once, as is a row without doc_id.
    """
    profiled = checkpointed(profiles(docs))
    described = checkpointed(with_topics(profiled, fit_topics(profiled)))
    margins = ["source", "lang", "topic"]
    cells = checkpointed(described.groupBy(*margins).agg(F.sum("tokens").alias("tokens")))
    raked = rake(cells, {c: tempered_targets(cells, c, temperature) for c in margins})
    rates = raked.join(F.broadcast(sampling_scale(raked, keep))).select(
        *[F.col(c).alias(f"_{c}") for c in margins], (F.col("factor") * F.col("scale")).alias("expected"), "factor")
    total = cells.agg(F.sum("tokens").alias("all_tokens"))
    match = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in margins]
    known = F.col("tokens") > 0
    draw = F.xxhash64(F.lit(seed), "doc_id") / F.lit(2.0 ** 64) + 0.5
    out = described.join(rates, match[0] & match[1] & match[2], "left").join(F.broadcast(total))
    expected = F.when(known, F.col("expected")).otherwise(1.0)
    whole = F.floor(expected)
    copies = whole + (draw < expected - whole).cast("long")
    copies = F.when(F.col("doc_id").isNull(), 1).otherwise(copies)
    return out.select("doc_id", *margins, "tokens",
                      F.when(known, F.col("factor") * F.col("all_tokens")).otherwise(1.0).alias("weight"),
                      F.least(F.lit(1.0), expected).alias("rate"), (copies > 0).alias("selected"),
                      expected.alias("expected_copies"), copies.alias("copies"))


def sample_to_targets(docs: DataFrame, temperature: float = 0.7, keep: float = 0.8, seed: int = 17) -> DataFrame:
    """The rows of docs with all their columns, each as often as `mixing_rates` says.

    Rows that repeat a doc_id all take the smallest number of copies among them; a row without doc_id is kept once.
    """
    copies = mixing_rates(docs, temperature, keep, seed).where("doc_id is not null").groupBy(F.col("doc_id").alias("_id")).agg(
        F.min("copies").alias("_copies")).where("_copies <> 1")
    times = F.coalesce("_copies", F.lit(1)).cast("int")
    return docs.join(copies, F.col("doc_id") == F.col("_id"), "left").select(
        *docs.columns, F.explode(F.array_repeat(F.lit(True), times)).alias("_copy")).drop("_copy")


def marginal_report(rates: DataFrame, columns: Sequence[str] = ("source", "lang", "topic")) -> DataFrame:
    """(column, category, tokens, expected_tokens) before and after sampling, for each marginal."""
    out = None
    for c in columns:
        part = rates.groupBy(F.lit(c).alias("column"), F.col(c).cast("string").alias("category")).agg(
            F.sum("tokens").alias("tokens"), F.sum(F.col("tokens") * F.col("expected_copies")).alias("expected_tokens"))
        out = part if out is None else out.union(part)
    return out
