"""Ranked search against a plain version on small tables with ties, repeats, long texts and odd rows."""

import math
import random
import re
from collections import Counter

import pytest

from brinescope.llm import lexical_search
from brinescope.llm.lexical_search import rank_documents

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(docs, items, k):
    counts = [(i, Counter(terms(t))) for i, t in docs]
    filled = [c for _, c in counts if c]
    n, total, df = len(filled), sum(sum(c.values()) for c in filled), Counter(t for c in filled for t in c)
    out = {}
    for item, text in items:
        scores = []
        for doc, c in counts:
            m = 10 + 90 * sum(c.values()) * n // max(1, total)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in set(terms(text)) if c[t])
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        out |= {(item, r + 1): (d, -s) for r, (s, d) in enumerate(sorted(scores)[:k])}
    return out


@pytest.fixture(scope="module")
def texts():
    """Made-up texts whose words range from very rare to present in most of them."""
    rng = random.Random(3)
    words = [f"w{k}é" if k % 7 == 0 else f"W{k}" for k in range(600)]
    weights = [1 / (k + 1) for k in range(600)]
    docs = [(k, rng.choice([" ", "-", "\n"]).join(rng.choices(words, weights, k=rng.randint(2, 120)))) for k in range(1500)]
    docs += [(2000 + k, docs[5][1]) for k in range(300)]
    docs += [(3000, None), (3001, ""), (3002, " - "), (3003, "w1 " * 40_000), (None, docs[9][1])]
    items = [(k, " ".join(rng.choices(words, weights, k=20))) for k in range(12)]
    return docs, [*items, (20, docs[5][1]), (21, None), (22, "!"), (23, "unknown"), (24, "w0é")]


@pytest.mark.parametrize("groups", [1, 3])
def test_ranks_equal_plain_version(spark, texts, groups, monkeypatch):
    docs, items = texts
    monkeypatch.setattr(lexical_search, "ITEMS", -(-len(items) // groups))
    table = spark.createDataFrame([(i, t, "x", 1) for i, t in docs], "doc_id long, text string, item_id string, score int").repartition(3)
    asked = spark.createDataFrame([(i, t, 5) for i, t in [*items, items[0]]], "item_id long, text string, doc_id int")
    got = {(r["item_id"], r["rank"]): (r["doc_id"], r["score"]) for r in rank_documents(table, asked, 10).collect()}
    assert got == plain(docs, items, 10)


def test_empty_tables(spark, texts):
    docs, items = (spark.createDataFrame(rows, f"{name}_id long, text string") for rows, name in zip(texts, ("doc", "item"), strict=True))
    assert rank_documents(docs.where("false"), items).count() == 0
    assert rank_documents(docs, items.where("false")).count() == 0
