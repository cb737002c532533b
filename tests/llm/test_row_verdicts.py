"""Verdicts on single rows: quality measures against plain Python, trust between hosts, and rows judged by their own text."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from brinescope.llm import decontamination, quality_rules, toxicity, url_filter

WORDS = [f"w{k}" for k in range(60)]


def measures(text):
    words = re.findall("[^\x20\x09-\x0d]+", text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often, lines = Counter(windows), [x for x in (text or "").split("\n") if re.search("[^\x20\x09-\x0d]", x)]
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))


def test_quality_measures_match_plain_python(spark):
    rng = random.Random(8)
    texts = [None, "", " \n\t", "one", "a b", "x y z　", "é|<>\né|<>\n \n"]
    texts += ["".join(rng.choice([*WORDS[:rng.randint(2, 60)], "#", "\n", "\r\n"]) + rng.choice(" \n\t ") for _ in range(rng.randint(1, 300))) for _ in range(80)]
    texts.append("\n".join(rng.choice(WORDS) for _ in range(30_000)))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("source", F.lit("h"))
    for r in quality_rules.judge_quality(docs).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == measures(texts[r.doc_id]), r.doc_id
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert not (r.base_failed and r.kept)
    assert quality_rules.judge_quality(docs.where("false")).count() == 0


def test_text_that_passes_only_once_cleaned_is_not_kept(spark):
    rng = random.Random(2)
    menu = "a b c d\n" * 30  # made up: a menu that a page repeats
    rows = [(k, menu + " ".join(rng.choices([f"v{j}" for j in range(5000)], k=100)), "h") for k in range(8)]
    got = quality_rules.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, source string"), limit=5, least_left=0.1).collect()
    assert all(r.base_failed and not r.kept and len(r.cleaned.split()) == 100 for r in got)


def test_unrelated_hosts_do_not_share_distrust(spark):
    hosts = ["bad.co.uk", "www.bad.co.uk", "other.co.uk", "10.0.1.2", "99.9.1.2", "shop.bad.org", "bad.org:80", "deep.shop.bad.org"]
    pages = spark.createDataFrame([(k, f"http://{h}/", None) for k, h in enumerate(hosts)], "page_id int, url string, html string")
    rules = [url_filter.UrlRule(h, "/", False) for h in ("bad.co.uk", "10.0.1.2", "shop.bad.org")]
    got = {r.host: r.verdict for r in url_filter.judge_urls(pages, rules).collect()}
    assert [h for h in hosts if got[h] == "allow"] == ["other.co.uk", "99.9.1.2", "bad.org:80"]
    links = {tuple(r) for r in url_filter.host_links(pages).collect()}
    assert ("shop.bad.org", "bad.org") in links and not any("co.uk" in pair or "1.2" in pair for pair in links)
    assert url_filter.judge_urls(pages.where("false"), rules).count() == 0


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up texts: abusive ones hold one of two words."""
    rng = random.Random(5)
    rows = [(k, " ".join([*rng.choices(WORDS, k=20), *(["idiot", "moron"][k % 2:][:1] if k % 4 == 0 else [])]).replace("w", "word"), k % 4 == 0) for k in range(1200)]
    return spark.createDataFrame(rows, "doc_id long, text string, toxic boolean").withColumn("toxic", F.col("toxic").cast("int"))


def test_rows_are_judged_by_their_own_text(spark, labelled):
    model = toxicity.train(labelled, labelled.select("doc_id", "toxic"))
    assert labelled.join(toxicity.score(labelled, model), "doc_id").where("(score >= 0.3) <> (toxic = 1)").count() == 0
    clean, abusive = "word1 word2 word3", "word1 you idiot moron"
    item = " ".join(f"item{k}" for k in range(12))
    rows = [(1, clean, [1]), (1, abusive, None), (None, abusive, [2]), (None, clean, [3]), (2, None, [4]), (1, item, [5]), (None, item, [6])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, extra array<int>")
    kept = toxicity.drop_toxic(docs, model)
    assert kept.dtypes == docs.dtypes and {(r.doc_id, r.text) for r in kept.collect()} == {(1, clean), (None, clean), (2, None), (1, item), (None, item)}
    items = spark.createDataFrame([(7, item)], "item_id long, text string")
    assert {(r.doc_id, r.text) for r in decontamination.drop_contaminated(docs, items).collect()} == {(i, t) for i, t, _ in rows if t != item}
    assert toxicity.drop_toxic(docs.where("false"), model).count() == 0
