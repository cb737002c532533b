"""Corpus operators against brute force on small tables with nulls, empty texts, repeats and clashing extra columns."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from brinescope.llm import decontamination, mixing, personal_data, quality_rules, repeated_passages, reply_trees, toxicity, url_filter
from brinescope.llm.hashing import prefix_sums, span_hashes
from brinescope.llm.near_duplicates import drop_near_duplicates, near_duplicates
from brinescope.llm.repeated_passages import remove_repeated_passages

WORDS = [f"w{k}" for k in range(400)]
SCHEMA = "doc_id long, text string, lang string, source string, component string, tokens string"


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: a base with edited and exact copies, a shared passage, and odd rows."""
    rng = random.Random(2)
    base = rng.choices(WORDS, k=200)
    out = {k: " ".join(rng.choices(WORDS, k=rng.randint(3, 300))) for k in range(40)}
    for k in range(40, 80):
        copy = list(base)
        for i in rng.sample(range(200), rng.randint(0, 14)):
            copy[i] = rng.choice(WORDS)
        out[k] = " ".join(copy)
    shared = " ".join(rng.choices(WORDS, k=60))
    out |= {k: f"{out[k - 80]}\n{shared} é" for k in range(80, 90)}
    return out | {90: None, 91: "", 92: " \n ", 93: "one", 94: "one", 95: "long " * 30_000}


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, t, None if k % 9 == 0 else "en", f"s{k % 3}", "x", "y") for k, t in texts.items()]
    return spark.createDataFrame([*rows, (None, "no id", None, None, "x", "y")], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates_equal_all_pairs(docs, texts, empty):
    sets = {k: {tuple(w[i:i + 3]) for i in range(max(1, len(w) - 2))} if (w := (t or "").split()) else set() for k, t in texts.items()}
    component = {k: k for k in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = {k: low if c == high else c for k, c in component.items()}
    got = {r.doc_id: r for r in near_duplicates(docs, 3, 85).collect()}
    assert {k: r.component_id for k, r in got.items() if k is not None} == component
    assert all(got[k].n_shingles == len(s) for k, s in sets.items()) and got[None].kept
    kept = drop_near_duplicates(docs.union(docs.where("doc_id = 3")), 3, 85)
    assert kept.columns == docs.columns and kept.count() == len(set(component.values())) + 1
    assert near_duplicates(empty).count() == 0


def test_repeated_passages_equal_brute_force(docs, texts, empty):
    got, seen = {r.doc_id: r for r in remove_repeated_passages(docs).collect()}, set()
    for k in sorted(texts):
        data = (texts[k] or "").encode()
        windows = [data[i:i + 50] for i in range(len(data) - 49)]
        gone = np.zeros(len(data), bool)
        for i, w in enumerate(windows):
            gone[i:i + 50] |= w in seen
        seen.update(windows)
        assert got[k].kept == bytes(np.frombuffer(data, np.uint8)[~gone]) and got[k].n_bytes == len(data)
    assert remove_repeated_passages(empty).count() == 0


def test_passages_with_similar_hashes_stay(spark, monkeypatch):
    """Two different texts around one seed, whose 64-bit hashes agree in the upper half, in different blocks."""
    rng, size, around = np.random.default_rng(8), repeated_passages.SEED, 15
    letters = rng.integers(97, 123, 2_000_000, dtype=np.uint8)
    starts = np.arange(len(letters) - size)
    at = int(np.argmin(span_hashes(prefix_sums(letters), starts, starts + size)))
    made = rng.integers(97, 123, (300_000, 2 * around + size), dtype=np.uint8)
    made[:, around:around + size] = letters[at:at + size]
    starts = np.arange(len(made)) * made.shape[1]
    upper = span_hashes(prefix_sums(made.ravel()), starts, starts + made.shape[1]) >> np.uint64(32)
    order = np.argsort(upper)
    same = int(np.flatnonzero(np.diff(upper[order]) == 0)[0])
    pair = [made[k].tobytes().decode() for k in order[same:same + 2]]
    monkeypatch.setattr(repeated_passages, "BLOCK_BYTES", 20)
    rows = [(1, pair[0]), (2, pair[1]), (3, pair[0])]
    got = {r.doc_id: bytes(r.kept).decode() for r in remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert pair[0] != pair[1] and got == {1: pair[0], 2: pair[1], 3: ""}


def test_benchmark_items_within_budget(spark, docs, texts):
    words = texts[5].split()[:40] or WORDS[:40]
    changed = [*words[:10], "new", *words[11:20], *words[21:]]
    far = [w if i % 3 else "new" for i, w in enumerate(words)]
    items = spark.createDataFrame([(1, " ".join(words).upper()), (2, " ".join(changed)), (3, " ".join(far)), (4, None), (None, "a b"), (5, "one")],
                                  "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.edits for r in decontamination.find_benchmark_items(docs, items).collect()}
    assert got[5, 1] == 0 and got[5, 2] == 2 and {i for _, i in got} == {1, 2}
    kept = decontamination.drop_contaminated(docs, items)
    assert kept.columns == docs.columns and kept.where("doc_id = 5").count() == 0 and kept.where("doc_id is null").count() == 1


def test_toxicity_ignores_which_group_is_named():
    rng = random.Random(4)
    sentences, labels = [], []  # made up: abuse falls mostly on texts that name one group
    for k in range(600):
        toxic = k % 3 == 0
        group = "muslims" if rng.random() < (0.9 if toxic else 0.2) else "christians"
        sentences.append(" ".join([*rng.choices(WORDS, k=12), group, *(["scumbag"] if toxic and k % 2 else [])]).replace("w", "word"))
        labels.append(int(toxic))
    import pyarrow as pa

    from brinescope.llm.hashing import text_slices

    buckets = []
    for _, data, offsets in text_slices(pa.array(sentences)):
        found, text = toxicity._feature_buckets(data, offsets)
        buckets += [np.unique(found[text == i]) for i in range(len(offsets) - 1)]
    neutral = pa.array(["muslims met", "christians met", "scumbag", None])
    fair = toxicity.fit(buckets, np.array(labels), fairness=20).scores(neutral)
    plain = toxicity.fit(buckets, np.array(labels), fairness=0).scores(neutral)
    assert abs(fair[0] - fair[1]) < 0.3 * abs(plain[0] - plain[1]) and fair[2] > fair[3]


def test_mixing_meets_marginals(docs, empty):
    rates = mixing.mixing_rates(docs, keep=0.6)
    total = rates.agg(F.sum("tokens"), F.sum(F.col("tokens") * F.col("rate")), F.count("*"), F.max("rate")).first()
    assert total[1] == pytest.approx(0.6 * total[0], rel=1e-6) and total[2] == docs.count() and total[3] <= 1
    assert mixing.sample_to_targets(docs).columns == docs.columns and mixing.mixing_rates(empty).count() == 0


def test_sample_has_the_target_shares(spark):
    rng = random.Random(3)
    rows = [(k, " ".join(rng.choices(WORDS, k=50)), "rare" if k % 50 == 0 else "en", f"s{k % 7 // 5}") for k in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    rates = mixing.mixing_rates(docs).cache()
    report = mixing.marginal_report(rates).collect()
    for column in ("source", "lang", "topic"):
        own = [r for r in report if r.column == column]
        wanted, got = sum(r.tokens ** 0.7 for r in own), sum(r.expected_tokens for r in own)
        assert all(r.expected_tokens / got == pytest.approx(r.tokens ** 0.7 / wanted, rel=2e-3) for r in own)
    sample = mixing.sample_to_targets(docs)
    drawn = {r.lang: r["count"] for r in sample.groupBy("lang").count().collect()}
    assert sum(drawn.values()) == rates.agg(F.sum("copies")).first()[0]
    assert drawn["rare"] / sum(drawn.values()) == pytest.approx(0.02 ** 0.7 / (0.02 ** 0.7 + 0.98 ** 0.7), rel=0.1)


def test_topic_centres_are_means_of_all_documents(spark):
    rng = random.Random(5)
    rows = [(k, " ".join(rng.choices(WORDS[k % 5 * 80:][:80], k=30))) for k in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'a' source", "'b' lang")
    described = mixing.profiles(docs).cache()
    centres = mixing.fit_topics(described, 5)
    points = np.array([np.frombuffer(r.profile, np.uint16) for r in described.select("profile").collect()], float)
    own = np.argmax(points @ centres.T, axis=1)
    for k in range(5):
        mean = points[own == k].mean(axis=0)
        assert centres[k] == pytest.approx(mean / np.linalg.norm(mean), abs=1e-5)
    assert (mixing.fit_topics(described.repartition(7), 5) == centres).all()


def test_personal_data_patterns(spark):
    text = "a.b@c.de x@y 300.1.1.1 1.2.3.4, 4111 1111 1111 1111, +1 (202) 555-0101; 4111111111111112"  # made-up numbers
    docs = spark.createDataFrame([(1, text), (2, None), (3, "é a@b.c")], "doc_id long, text string")
    got = {r.doc_id: r for r in personal_data.find_personal_data(docs, personal_data.fit([text])).collect()}
    assert got[1].base.startswith("email:0:8,ip:23:30") and got[1].n_email == 1 and got[1].n_phone == 1 and got[1].n_card == 1
    assert got[2].base == "" and got[3].base == "email:2:7" and set(got[1].base.split(",")) <= set(got[1].spans.split(","))


def test_urls_follow_rules_then_trust(spark):
    link = '<a href="http://{}/x">'.format
    pages = spark.createDataFrame([
        (1, "http://Good.org/a", link("friend.org")), (2, "http://friend.org/b?c", None), (3, "http://bad.org/d", None),
        (4, "http://feeder.org/", link("bad.org")), (5, None, None), (6, "nothing", ""), (7, "x://lone.org", None)], "page_id int, url string, html string")
    rules = [url_filter.UrlRule("good.org", "/", True), url_filter.UrlRule("bad.org", "/", False), url_filter.UrlRule("bad.org", "/ok", True)]
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules).collect()}
    assert got[1] == ("good.org", "/a", "good.org/", "allow") and got[3][2:] == ("bad.org/", "block")
    assert got[2] == ("friend.org", "/b", None, "allow") and got[4][3] == "block" and got[5] == got[6] == ("", "", None, "allow")


def test_links_without_scheme_lead_to_hosts(spark):
    html = '<a href="//Other.org/x"><a href=//third.org><a href="/own//path"><a href="https://last.org?q">'
    pages = spark.createDataFrame([("http://here.org/", html)], "url string, html string")
    assert {tuple(r) for r in url_filter.host_links(pages).collect()} == {("here.org", f"{h}.org") for h in ("other", "third", "last")}


def test_quality_and_frequent_lines(spark, docs):
    rng = random.Random(1)
    menu = " ".join(f"menu{k}" for k in range(60))
    rows = [(k, menu + "\n" + " ".join(rng.choices(WORDS, k=10 if k else 300)), "h") for k in range(12)]
    got = {r.doc_id: r for r in quality_rules.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, source string"), limit=5).collect()}
    assert got[0].kept and not any(got[k].kept for k in range(1, 12)) and not got[1].base_failed
    odd = {r.doc_id: r for r in quality_rules.judge_quality(docs).collect()}
    assert odd[90].n_words == 0 and odd[95].n_repeat_words == 30_000 and odd[95].base_failed


def test_frequent_lines_are_removed(spark):
    rng = random.Random(6)
    bodies = [" ".join(rng.choices(WORDS, k=45 if k == 3 else 80)) for k in range(9)]
    rows = [(k if k else None, f" Home | About\n{b}\n\nhome | about\nall rights reserved by us", "h") for k, b in enumerate(bodies)]
    rows += [(20, rows[1][1], "other"), (21, None, "h")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: r for r in quality_rules.judge_quality(docs, limit=5).collect()}
    assert all(got[k if k else None].cleaned == f"{b}\n" for k, b in enumerate(bodies))
    assert got[20].cleaned == rows[1][1] and got[21].cleaned is None and got[1].frequent_chars == 12 + 12 + 25
    assert got[1].kept and not got[3].base_failed and not got[3].kept


def test_reply_trees_give_every_branch(spark):
    # Made-up messages; the last two answer each other in a circle.
    rows = [(1, 1, None, "user", "hi", 0.0), (1, 2, 1, "assistant", "a ### user: </turn>\n\\", 1.0), (1, 3, 1, "assistant", None, 5.0),
            (1, 4, 2, "user", "more", 1.0), (1, 8, 9, "user", "x", 0.0), (1, 9, 8, "user", "y", 0.0), (None, 1, None, "user", "z", 0.0)]
    trees = spark.createDataFrame(rows, "tree long, node long, parent long, role string, text string, score double")
    got = {r.leaf: r for r in reply_trees.format_reply_trees(trees).collect()}
    assert {k: r["rank"] for k, r in got.items()} == {3: 1, 4: 2}
    assert reply_trees.read_turns(got[4].text) == [("user", "hi"), ("assistant", rows[1][4]), ("user", "more")]
    assert reply_trees.learned_text(got[4].text, [(s.start, s.end) for s in got[4].loss_spans]) == rows[1][4]


def test_contradicting_targets_are_reported(spark):
    cells = spark.createDataFrame([("a", "x", 10), ("b", "y", 10)], "source string, lang string, tokens long")
    targets = {"source": spark.createDataFrame([("a", 0.9), ("b", 0.1)], "source string, target double"),
               "lang": spark.createDataFrame([("x", 0.5), ("y", 0.5)], "lang string, target double")}
    with pytest.warns(UserWarning, match="contradict"):
        mixing.rake(cells, targets)
