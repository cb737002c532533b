"""Model invariants on small built tables: planted structure is found, metrics match hand counts."""

import math
import random
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from brinescope.operators import models as M

T0 = datetime(2024, 1, 1)


def separable(spark, stations=(1, 2), n=400, seed=3):
    """Label = band of x (0 below 3, 1 up to 6, 2 above); noise column y. First 80 % train."""
    rnd = random.Random(seed)
    rows = []
    for sid in stations:
        for i in range(n):
            x = rnd.uniform(0, 9)
            label = 0 if x < 3 else (1 if x < 6 else 2)
            rows.append((sid, T0 + timedelta(hours=i), x, rnd.uniform(-1, 1), label, "train" if i < 0.8 * n else "test"))
    return spark.createDataFrame(rows, "station_id bigint, hour timestamp, x double, y double, "
                                       "safety_label int, split string")


@pytest.mark.parametrize("kind", ["random_forest", "logistic_regression"])
def test_classifiers_learn_separable_classes(spark, kind, tmp_path):
    df = separable(spark)
    place = [str(tmp_path / "forest")] if kind == "random_forest" else []
    pred = getattr(M, kind)(df, ["station_id"], ["x", "y"], *place).withColumn("model", F.lit(kind))
    acc = {r["station_id"]: r["accuracy"] for r in M.metrics(pred, ["station_id"]).collect()}
    assert set(acc) == {1, 2}
    assert min(acc.values()) >= 0.9


def test_naive_bayes_learns_separable_classes(spark):
    pred = M.gaussian_nb(separable(spark), ["station_id"], ["x", "y"]).withColumn("model", F.lit("nb"))
    acc = [r["accuracy"] for r in M.metrics(pred, ["station_id"]).collect()]
    assert min(acc) >= 0.9


def test_forest_importances_sum_to_one_and_rank_the_signal_first(spark):
    df = separable(spark, stations=(5,))
    imp = M.forest_importance(df, ["station_id"], ["x", "y"], trees=20, depth=5).collect()
    assert math.isclose(sum(r["importance"] for r in imp), 1.0, rel_tol=1e-9)
    assert [r["feature"] for r in sorted(imp, key=lambda r: r["rank"])][0] == "x"


def test_metrics_and_confusion_match_hand_counts(spark):
    # actual, predicted for one station and model; class 2 never predicted
    pairs = [(0, 0), (0, 0), (0, 1), (1, 1), (1, 0), (2, 1), (2, 0)]
    rows = [(1, T0 + timedelta(hours=i), a, p, "m") for i, (a, p) in enumerate(pairs)]
    pred = spark.createDataFrame(rows, "station_id bigint, hour timestamp, safety_label int, prediction int, model string")
    cm = {(r["actual"], r["predicted"]): r["count"] for r in M.confusion(pred, ["station_id"]).collect()}
    assert len(cm) == 9 and cm[(0, 0)] == 2 and cm[(2, 2)] == 0 and cm[(2, 1)] == 1
    m = M.metrics(pred, ["station_id"]).first()
    assert math.isclose(m["accuracy"], 3 / 7)
    # per class precision / recall: 0 -> 2/4, 2/3; 1 -> 1/3, 1/2; 2 -> 0, 0 (supports 3, 2, 2)
    p = (3 * 0.5 + 2 * (1 / 3) + 0) / 7
    r = (3 * (2 / 3) + 2 * 0.5 + 0) / 7
    f = (3 * (2 * 0.5 * (2 / 3) / (0.5 + 2 / 3)) + 2 * (2 * (1 / 3) * 0.5 / (1 / 3 + 0.5))) / 7
    assert math.isclose(m["precision"], p) and math.isclose(m["recall"], r) and math.isclose(m["f1"], f)
    assert m["danger_recall"] == 0.0


def test_kmeans_finds_planted_clusters(spark):
    rnd = random.Random(7)
    centres = [(-5.0, 0.0), (5.0, 0.0), (0.0, 8.0)]
    rows = []
    for sid in (1, 2):
        for i in range(150):
            cx, cy = centres[i % 3]
            rows.append((sid, T0 + timedelta(hours=i), [cx + rnd.gauss(0, 0.3), cy + rnd.gauss(0, 0.3)], i % 3))
    points = spark.createDataFrame(rows, "station_id bigint, hour timestamp, x array<double>, truth int")
    runs = M.kmeans_runs(points.drop("truth"), ["station_id"], {3: 5})
    best = M.best_runs(runs, ["station_id"])
    chosen = runs.join(best.select("station_id", "k", "start"), ["station_id", "k", "start"], "left_semi")
    assigned = M.assign(points.drop("truth"), chosen.select("station_id", "k", "start", "cluster", "center"),
                        ["station_id"]).join(points.select("station_id", "hour", "truth"), ["station_id", "hour"])
    # every planted group maps to exactly one cluster and back
    pairs = {(r["station_id"], r["truth"], r["cluster"]) for r in assigned.collect()}
    assert len(pairs) == 6
    assert len({(s, c) for s, _, c in pairs}) == 6


def test_pca_matches_numpy_up_to_sign(spark):
    rng = np.random.default_rng(11)
    base = rng.normal(size=(200, 3)) @ np.array([[3.0, 0.5, 0.0], [0.0, 1.0, 0.2], [0.0, 0.0, 0.3]])
    rows = [(1, T0 + timedelta(hours=i), [float(v) for v in base[i]]) for i in range(len(base))]
    points = spark.createDataFrame(rows, "station_id bigint, hour timestamp, x array<double>")
    comp = M.pca_two(points, ["station_id"], 3).first()
    vals, vecs = np.linalg.eigh(np.cov(base, rowvar=False))
    order = np.argsort(vals)[::-1]
    for n, name in enumerate(("v1", "v2")):
        want = vecs[:, order[n]]
        got = np.array(comp[name])
        assert min(np.abs(got - want).max(), np.abs(got + want).max()) < 1e-9
    assert math.isclose(comp["explained1"], vals[order[0]] / vals.sum(), rel_tol=1e-9)


def test_logistic_fit_has_no_slope_left():
    """At the minimum the loss gradient equals the penalty's; a shift of the classes' scores changes nothing."""
    rng = np.random.default_rng(2)
    x, weight = rng.normal(size=(300, 4)), rng.uniform(0.5, 2, 300)
    y = np.argmax(x[:, :3] + rng.normal(size=(300, 3)), axis=1)
    coef = M.fit_logistic(x, y, weight, 3)
    odds = np.exp(x @ coef[:-1] + coef[-1])
    miss = weight[:, None] * (odds / odds.sum(axis=1, keepdims=True) - np.eye(3)[y])
    assert np.abs(x.T @ miss + coef[:-1]).max() < 1e-3
    assert np.abs(miss.sum(axis=0)).max() < 1e-3


def test_stations_with_one_class_or_no_training_rows(spark, tmp_path):
    df = separable(spark, stations=(1,), n=40)
    one = df.withColumns({"station_id": F.lit(2).cast("long"), "safety_label": F.lit(1)})
    none = df.where("split = 'test'").withColumn("station_id", F.lit(3).cast("long"))
    rows = df.unionByName(one).unionByName(none)
    for pred in (M.logistic_regression(rows, ["station_id"], ["x", "y"]),
                 M.random_forest(rows, ["station_id"], ["x", "y"], str(tmp_path / "forest"))):
        got = {r.station_id: (r.n, r.p) for r in pred.groupBy("station_id").agg(F.count("*").alias("n"), F.max("prediction").alias("p")).collect()}
        assert set(got) == {1, 2} and got[2] == (8, 1) and got[1][0] == 8
    shares = M.forest_importance(one, ["station_id"], ["x", "y"]).collect()
    assert [(r.feature, r.importance, r["rank"]) for r in shares] == [("x", 0.5, 1), ("y", 0.5, 2)]


def test_kmeans_with_fewer_different_points_than_clusters(spark):
    points = spark.createDataFrame([(1, T0 + timedelta(hours=i), [float(i % 2)]) for i in range(6)],
                                   "station_id bigint, hour timestamp, x array<double>")
    runs = M.kmeans_runs(points, ["station_id"], {4: 2}).collect()
    assert {(r.start, r.center[0], r["size"], r["sse"]) for r in runs} == {(s, c, 3, 0.0) for s in (0, 1) for c in (0.0, 1.0)}
