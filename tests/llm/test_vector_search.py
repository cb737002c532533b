"""Searches over vectors against brute force on small tables with ties, repeats and vectors that take no part."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from brinescope.llm import hard_negatives, vectors
from brinescope.llm.hard_negatives import mine_hard_negatives
from brinescope.llm.top_products import top_products as search

SCHEMA = "vec_id long, embedding array<float>, label int, score string, block string"


@pytest.fixture(scope="module")
def table():
    """Made-up vectors of very different lengths around a few directions, with exact copies and odd rows."""
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 20))
    rows = []
    for k in range(900):
        v = centres[k % 6] + rng.normal(size=20) * (0.1 if k % 2 else 1.0)
        rows.append((k, (v / np.linalg.norm(v) * 10 ** rng.uniform(-1.5, 0.5)).astype(np.float32).tolist(), int(rng.integers(4))))
    rows += [(900 + k, rows[7][1], 1 + k % 2) for k in range(60)] + [(960 + k, [0.0] * 20, k % 3) for k in range(30)]
    return rows + [(1000, None, 1), (1001, [1.0, None], 1), (1002, [float("nan")] * 20, 1), (1003, [float("inf")] * 20, 2),
                   (1010, rows[3][1], None), (1020, rows[3][1][:5], 3), (1030, [], 0), (None, rows[3][1], 1)]


@pytest.fixture(scope="module")
def rows(spark, table):
    df = spark.createDataFrame([(*r, "x", "y") for r in table], SCHEMA)
    return df.union(df.where("vec_id < 50")).repartition(3)


def whole(table, scale, labelled):
    out = {}
    for i, v, label in table:
        if i is not None and v is not None and None not in v and np.isfinite(v).all() and not (labelled and label is None):
            out[i] = (np.pad(np.floor(np.array(v, float) * scale), (0, 20 - len(v))).astype(np.int64), label)
    return out


@pytest.fixture(params=[False, True], ids=["one-block", "many-blocks"])
def blocks(request, monkeypatch):
    """The same search in one task, and in many blocks and groups of queries."""
    if request.param:
        monkeypatch.setattr(vectors, "BLOCK_BYTES", 20_000)


def test_top_products_equal_brute_force(rows, table, blocks):
    known = whole(table, 1024, labelled=False)
    expected = {}
    for q in known:
        if q % 10 == 0:
            scores = sorted((-int(known[q][0] @ v), i) for i, (v, _) in known.items() if i != q)[:7]
            expected |= {(q, k + 1): (i, -s) for k, (s, i) in enumerate(scores)}
    got = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in search(rows, F.col("vec_id") % 10 == 0, 7).collect()}
    assert got == expected


def test_few_and_no_rows(rows):
    few = rows.where("vec_id in (0, 10, 11)")
    assert search(few, F.lit(True), 5).count() == 6
    assert search(rows.where("false"), F.lit(True)).count() == 0
    assert mine_hard_negatives(rows.where("false"), F.lit(True)).count() == 0


def test_hard_negatives_equal_brute_force(rows, table, blocks):
    known = whole(table, 256, labelled=True)
    expected = {}
    for a in known:
        if a % 10:
            continue
        scores = sorted((-int(known[a][0] @ v), i, label) for i, (v, label) in known.items() if i != a)
        for p, i, _ in [s for s in scores if s[2] == known[a][1]][:5]:
            near = [(-s, j) for s, j, label in scores if label != known[a][1] and 30 * -p <= 100 * -s <= 90 * -p][:10]
            expected |= {(a, i, k + 1): (j, -p, s) for k, (s, j) in enumerate(near)}
    got = {(r["anchor_id"], r["positive_id"], r["rank"]): (r["negative_id"], r["positive_score"], r["negative_score"])
           for r in mine_hard_negatives(rows, F.col("vec_id") % 10 == 0).collect()}
    assert got == expected


def test_index_leaves_out_covered_components():
    """Vectors that point along the first components are indexed by those alone at a high threshold."""
    rng = np.random.default_rng(1)
    many = np.floor(rng.normal(size=(500, 64)) * np.where(np.arange(64) < 8, 1000, 10))
    index = hard_negatives._Index(many)
    scores = many[:20] @ many.T
    level = np.quantile(scores, 0.99, axis=1)
    query, row, score = index.join(many[:20], level)
    assert set(zip(query.tolist(), row.tolist(), strict=True)) == set(zip(*map(np.ndarray.tolist, np.nonzero(scores >= level[:, None])), strict=True))
    assert np.array_equal(score, scores[query, row])
