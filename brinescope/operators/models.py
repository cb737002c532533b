"""Per-station models: time split, scaling, class weights, classifiers, clustering, projection.

All stations train in one distributed plan: scaling statistics, class weights,
Gaussian naive Bayes and the covariance for PCA are grouped aggregates.  Forests and
logistic regression are fitted in tasks on bounded samples, k-means on summaries of
blocks of points, so no task holds a whole series.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brinescope.functions.stats import deviation
from brinescope.operators import training
from brinescope.operators.clusters import lloyd, spread_centers, summarize
from brinescope.operators.forests import apply_forests, fit_forests, importance
from brinescope.session import spread
from brinescope.sources.sinks import persist_stage

LABEL = "safety_label"
CLASSES = (0, 1, 2)
SEED = 42


# ---------------------------------------------------------------- inputs

def history_features(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Numeric columns whose name marks them as history: lagged values, rolling values and rates of change."""
    numeric = {"double", "float", "int", "bigint", "smallint"}
    return [c for c, t in df.dtypes
            if t in numeric and c not in exclude and any(part in c for part in ("lag", "rolling", "roc"))]


def model_inputs(df: DataFrame, exclude: Sequence[str] = (), least: int = 10, most: int = 50) -> list[str]:
    """The history features of a table; of one with fewer than `least`, the first `most` numeric columns instead."""
    found = history_features(df, exclude)
    numeric = [c for c, t in df.dtypes if t in {"double", "float", "int", "bigint", "smallint"} and c not in exclude]
    return found if len(found) >= least else numeric[:most]


def temporal_split(df: DataFrame, keys: Sequence[str], order: str = "hour", train_share: float = 0.8) -> DataFrame:
    """split = 'train' for the first floor(share * n) rows of each station by time, else 'test'."""
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy(order)
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    cut = F.floor(n * F.lit(train_share))
    return df.withColumn("split", F.when(F.row_number().over(w) <= cut, "train").otherwise("test"))


def _moments(df: DataFrame, keys: Sequence[str], features: Sequence[str]) -> DataFrame:
    """Row count, mean and population deviation of each feature per group: one array `_moments`, in the order of features.

    Values are stacked first: two aggregates over many short rows compile, hundreds over one wide row do not.
    """
    values = df.select(*keys, F.posexplode(F.array(*[F.col(c).cast("double") for c in features])).alias("_at", "_v"))
    each = values.groupBy(*keys, "_at").agg(
        F.count("*").alias("n"), F.avg("_v").alias("mean"), deviation(F.col("_v"), population=True).alias("std"))
    return each.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("_at", "n", "mean", "std"))).alias("_moments"))


def standardize(df: DataFrame, keys: Sequence[str], features: Sequence[str], fit_on: Column | None = None) -> DataFrame:
    """(x - mean) / population std per station, statistics from the rows where fit_on holds.

    NULL features count as 0 first; a zero std divides by 1.
    """
    keys = list(keys)
    filled = df.na.fill(0.0, list(features))
    stats = _moments(filled.where(fit_on) if fit_on is not None else filled, keys, features)
    out = filled.join(stats, keys, "left")
    scaled = {}
    for i, c in enumerate(features):
        fitted = F.col("_moments")[i]
        scaled[c] = (F.col(c) - fitted["mean"]) / F.when(fitted["std"] > 0, fitted["std"]).otherwise(1.0)
    return out.withColumns(scaled).drop("_moments")


def class_weights(train: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Balanced weights n / (classes present * class count) per station and class."""
    keys = list(keys)
    counts = train.groupBy(*keys, LABEL).agg(F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy(*keys)
    n = F.sum("count").over(w)
    k = F.count(F.lit(1)).over(w)
    return counts.withColumn("weight", n / (k * F.col("count")))


# ---------------------------------------------------------------- logistic regression

#: Rows whose share of the second derivatives is worked out at a time.
_ROWS_AT_A_TIME = 8_192


def _class_odds(x: np.ndarray, coef: np.ndarray) -> np.ndarray:
    """Log probability of each class for each row; the last row of coef holds the intercepts."""
    z = x @ coef[:-1] + coef[-1]
    z -= z.max(axis=1, keepdims=True)
    return z - np.log(np.exp(z).sum(axis=1, keepdims=True))


def _newton_sums(x: np.ndarray, y: np.ndarray, weight: np.ndarray, coef: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and second derivatives of the weighted log loss, without the penalty."""
    width, classes = coef.shape
    first, second = np.zeros((classes, width)), np.zeros((classes, width, classes, width))
    for at in range(0, len(x), _ROWS_AT_A_TIME):
        rows = slice(at, at + _ROWS_AT_A_TIME)
        part = np.hstack([x[rows].astype(np.float64), np.ones((len(x[rows]), 1))])
        p, w = np.exp(_class_odds(part[:, :-1], coef)), weight[rows]
        first += (w[:, None] * (p - np.eye(classes)[y[rows]])).T @ part
        for i in range(classes):
            for j in range(i, classes):
                block = part.T @ ((w * p[:, i] * ((i == j) - p[:, j]))[:, None] * part)
                second[i, :, j] += block
                if i != j:
                    second[j, :, i] += block
    return first, second


def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, classes: int, max_steps: int = 1000) -> np.ndarray:
    """Coefficients (features + intercept, classes) that minimise the weighted log loss plus half their squared length.

    Newton steps, halved until the loss falls; intercepts carry no penalty.
    """
    width = x.shape[1] + 1
    coef = np.zeros((width, classes))
    penalty = np.tile(np.append(np.ones(width - 1), 0.0), classes)

    def loss(c: np.ndarray) -> float:
        return -(weight * _class_odds(x, c)[np.arange(len(y)), y]).sum() + 0.5 * (c[:-1] ** 2).sum()

    now = loss(coef)
    for _ in range(max_steps):
        first, second = _newton_sums(x, y, weight, coef)
        slope = first.ravel() + penalty * coef.T.ravel()
        curve = second.reshape(classes * width, -1) + np.diag(penalty + 1e-6)
        step = np.linalg.solve(curve, slope)
        gain, size = float(slope @ step), 1.0
        if gain <= 1e-12 * max(1.0, now):
            break
        while size > 1e-9 and (after := loss(coef - size * step.reshape(classes, width).T)) > now - 1e-4 * size * gain:
            size /= 2
        if size <= 1e-9:
            break
        coef, now = coef - size * step.reshape(classes, width).T, after
    return coef


def logistic_models(train: DataFrame, keys: Sequence[str], features: Sequence[str]) -> DataFrame:
    """(keys, classes, coef): a fitted model for each group of training rows; coef lists the classes' values feature by feature.

    Classes weigh the same in sum.  Features must be scaled; rows without label are left out.  A model is fitted on at most
    about 65,536 rows, drawn evenly from a longer series.
    """
    keys, features = list(keys), list(features)
    rows = training.with_inputs(train.where(F.col(LABEL).isNotNull()), features).select(*keys, F.col(LABEL).cast("int").alias("_y"), "_x")
    schema = T.StructType([*[train.schema[k] for k in keys], T.StructField("classes", T.ArrayType(T.IntegerType())),
                           T.StructField("coef", T.ArrayType(T.DoubleType()))])

    def fit(part: pa.Table) -> pa.Table:
        x = training.matrix(part.column("_x"), len(features))
        classes, y, counts = np.unique(part.column("_y").to_numpy(), return_inverse=True, return_counts=True)
        coef = np.zeros((len(features) + 1, len(classes)))
        if len(classes) > 1:
            varies = np.append(x.min(axis=0) < x.max(axis=0), True)
            coef[varies] = fit_logistic(x[:, varies[:-1]], y, (len(y) / (len(classes) * counts))[y], len(classes))
        out = part.select(keys).slice(0, 1).append_column("classes", pa.array([classes], pa.list_(pa.int32())))
        return out.append_column("coef", pa.array([coef.ravel()], pa.list_(pa.float64())))

    return training.samples(rows, keys, 1, training.MOST_ROWS).groupBy(*keys, "sample").applyInArrow(fit, schema)


#: Columns of a test row that its prediction carries.
KEPT = ("hour", LABEL)


def logistic_regression(df: DataFrame, keys: Sequence[str], features: Sequence[str], kept: Sequence[str] = KEPT) -> DataFrame:
    """Multinomial logistic regression for every station: fit on split == 'train', predict split == 'test'.

    A prediction is always a class of the station's training rows; a station with one class predicts that class, one without
    training rows predicts nothing.  Features must be scaled.  Returns (keys, kept, prediction).
    """
    def score(x: np.ndarray, fitted: pa.Table) -> np.ndarray:
        classes, coef = (np.array(fitted.column(c)[0].as_py()) for c in ("classes", "coef"))
        return classes[_class_odds(x, coef.reshape(-1, len(classes))).argmax(axis=1)].astype(np.int32)

    models = logistic_models(df.where(F.col("split") == "train"), keys, features)
    test = training.with_inputs(df.where((F.col("split") == "test") & F.col(LABEL).isNotNull()), features)
    return training.predict(test.select(*keys, *kept, "_x"), models, keys, list(kept), score, len(features))


# ---------------------------------------------------------------- random forests

def random_forest(df: DataFrame, keys: Sequence[str], features: Sequence[str], path: str, kept: Sequence[str] = KEPT) -> DataFrame:
    """A balanced forest per station: fit on split == 'train', predict split == 'test'.

    The forests are written to path, one row for each tree, and can be applied to other rows with `apply_forests`.  A
    prediction is always a class of the station's training rows; a station without such rows predicts nothing.  Returns
    (keys, kept, prediction).
    """
    grown = fit_forests(df.where(F.col("split") == "train"), keys, LABEL, features, balanced=True)
    forests = persist_stage(df.sparkSession, grown, path)
    return apply_forests(df.where(F.col("split") == "test"), forests, keys, list(kept), features)


def forest_importance(df: DataFrame, keys: Sequence[str], features: Sequence[str], trees: int = 100, depth: int = 10) -> DataFrame:
    """Impurity importances of an unweighted forest per station on all rows (NULL = 0), ranked."""
    return importance(fit_forests(df, keys, LABEL, features, balanced=False, trees=trees, depth=depth), keys, features)


# ---------------------------------------------------------------- Gaussian naive Bayes (aggregates)

def gaussian_nb(df: DataFrame, keys: Sequence[str], features: Sequence[str], var_smoothing: float = 1e-9,
                kept: Sequence[str] = KEPT) -> DataFrame:
    """Gaussian naive Bayes for every station at once, from grouped moments.

    Per station and class: prior, feature means and population variances; every
    variance gets var_smoothing * the largest feature variance of the station's
    training rows added.  Test rows take the class of highest log posterior,
    worked out for blocks of rows at a time.
    """
    keys = list(keys)
    train = df.where(F.col("split") == "train")
    x = F.array(*[F.col(c).cast("double") for c in features])
    widest = F.array_max(F.transform("_moments", lambda m: m["std"] * m["std"]))
    overall = _moments(train, keys, features).select(*keys, F.col("_moments")[0]["n"].alias("_total"), widest.alias("_widest"))
    variances = F.transform("_moments", lambda m: m["std"] * m["std"] + var_smoothing * F.col("_widest"))
    models = _moments(train, [*keys, LABEL], features).join(overall, keys).select(
        *keys, F.col(LABEL).cast("int").alias("cls"), F.log(F.col("_moments")[0]["n"] / F.col("_total")).alias("logprior"),
        F.transform("_moments", lambda m: m["mean"]).alias("mu"), variances.alias("var")).withColumn(
        "logvar", F.transform("var", lambda v: -0.5 * F.log(F.lit(2 * math.pi) * v)))

    def score(rows: np.ndarray, fitted: pa.Table) -> np.ndarray:
        fitted = fitted.sort_by("cls")
        mu, var, logvar = (training.matrix(fitted.column(c), len(features)) for c in ("mu", "var", "logvar"))
        odds = np.zeros((len(rows), len(mu)))
        with np.errstate(divide="ignore", invalid="ignore"):
            for i in range(len(features)):
                away = rows[:, i:i + 1] - mu[:, i]
                odds += logvar[:, i] - away * away / (2 * var[:, i])
        odds += fitted.column("logprior").to_numpy()
        # Equal classes, and those of features without any variance, go to the highest.
        best = np.where(np.isnan(odds), np.inf, odds)[:, ::-1].argmax(axis=1)
        return fitted.column("cls").to_numpy()[::-1][best].astype(np.int32)

    test = df.where(F.col("split") == "test").select(*keys, *kept, x.alias("_x"))
    return training.predict(test, models, keys, list(kept), score, len(features))


# ---------------------------------------------------------------- evaluation

def confusion(pred: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Counts for the full 3 x 3 grid of actual x predicted per station and model."""
    keys = list(keys)
    counts = pred.groupBy(*keys, "model", F.col(LABEL).alias("actual"), F.col("prediction").alias("predicted")).agg(
        F.count(F.lit(1)).alias("count"))
    cells = F.explode(F.array(*[F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"))
                                for a in CLASSES for p in CLASSES])).alias("_c")
    grid = pred.select(*keys, "model").distinct().select(*keys, "model", cells).select(*keys, "model", "_c.*")
    out = grid.join(counts, [*keys, "model", "actual", "predicted"], "left")
    return out.select(*keys, "model", F.col("actual").cast("int"), F.col("predicted").cast("int"),
                      F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"))


def metrics(pred: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Accuracy, support-weighted precision / recall / F1 (0/0 = 0) and DANGER recall per station and model."""
    keys = list(keys)
    g = [*keys, "model"]
    cm = confusion(pred, keys)
    per_class = cm.groupBy(*g, F.col("actual").alias("cls")).agg(
        F.sum("count").alias("support"), F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("count"))).alias("tp"))
    predicted = cm.groupBy(*g, F.col("predicted").alias("cls")).agg(F.sum("count").alias("pred_n"))
    pc = per_class.join(predicted, [*g, "cls"])
    prec = F.coalesce(F.try_divide(F.col("tp"), F.col("pred_n")), F.lit(0.0))
    rec = F.coalesce(F.try_divide(F.col("tp"), F.col("support")), F.lit(0.0))
    f1 = F.coalesce(F.try_divide(2 * prec * rec, prec + rec), F.lit(0.0))
    pc = pc.select(*g, "cls", "support", "tp", prec.alias("p"), rec.alias("r"), f1.alias("f"))
    total = F.sum("support")
    return pc.groupBy(*g).agg(
        (F.sum("tp") / total).alias("accuracy"),
        (F.sum(F.col("p") * F.col("support")) / total).alias("precision"),
        (F.sum(F.col("r") * F.col("support")) / total).alias("recall"),
        (F.sum(F.col("f") * F.col("support")) / total).alias("f1"),
        F.max(F.when((F.col("cls") == 2) & (F.col("support") > 0), F.col("r"))).alias("danger_recall"),
    )


# ---------------------------------------------------------------- k-means

#: Points that a task summarises at a time, and the most groups it makes of them.
SUMMARY_POINTS, SUMMARY_GROUPS = 8_192, 2_048


def summaries(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """(keys, x, weight, spread): the points (keys, hour, x) of each station as groups of nearby ones.

    A station's points are dealt over blocks, so a long series spreads over tasks.
    """
    keys = list(keys)
    schema = T.StructType([*[points.schema[c] for c in [*keys, "x"]], T.StructField("weight", T.DoubleType()), T.StructField("spread", T.DoubleType())])

    def run(group: tuple, part: pa.Table) -> pa.Table:
        x = np.array(part.column("x").to_pylist())
        means, weight, spread = summarize(x, SUMMARY_GROUPS, np.random.default_rng((SEED, group[-1].as_py())))
        names = [pa.array([k.as_py()] * len(means), k.type) for k in group[:-1]]
        return pa.table([*names, pa.array(list(means), pa.list_(pa.float64())), weight, spread], schema.names)

    blocks = points.groupBy(*keys).agg(F.ceil(F.count("*") / SUMMARY_POINTS).cast("int").alias("_blocks"))
    dealt = training.with_figures(points, blocks, keys).select(*keys, "x", F.pmod(F.xxhash64("hour"), "_blocks").cast("int").alias("_block"))
    return dealt.groupBy(*keys, "_block").applyInArrow(run, schema)


def kmeans_runs(points: DataFrame, keys: Sequence[str], starts: dict[int, int]) -> DataFrame:
    """Lloyd's algorithm for every station, k and start at once.

    points holds (keys, hour, x array<double>); starts maps k to the number of random starts.  Runs work on summaries of the
    points, which are exact for a station with few different points; sse is that of all its points.  An empty cluster keeps
    its centre; a station with fewer different points than k has fewer clusters.
    Returns (keys, k, start, cluster, center, size, sse).
    """
    keys = list(keys)
    schema = T.StructType([*[points.schema[k] for k in keys], *[T.StructField(n, T.IntegerType()) for n in ("k", "start", "cluster")],
                           T.StructField("center", T.ArrayType(T.DoubleType())), T.StructField("size", T.LongType()),
                           T.StructField("sse", T.DoubleType())])

    def run(group: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        x, k, out = np.stack(rows["x"]), int(group[-1]), []
        order = np.lexsort(x.T)
        x, weight, spread = x[order], rows["weight"].to_numpy()[order], rows["spread"].to_numpy()[order]
        for start in range(starts[k]):
            first = spread_centers(x, weight, k, np.random.default_rng((SEED, k, start)))
            centers, size, sse = lloyd(x, weight, spread, first)
            out += [(*group, start, j, centers[j].tolist(), round(size[j]), sse[j]) for j in range(len(centers))]
        return pd.DataFrame(out, columns=schema.names)

    each_k = F.explode(F.array(*[F.lit(k) for k in sorted(starts)])).alias("k")
    return spread(summaries(points, keys).select("*", each_k), *keys, "k").groupBy(*keys, "k").applyInPandas(run, schema)


def _explode_runs(points: DataFrame, runs: DataFrame, keys) -> DataFrame:
    joined = training.with_figures(points, runs, keys)
    pick = F.transform(F.col("_runs"), lambda r: F.struct(r["k"].alias("k"), r["start"].alias("start"),
                                                           _nearest(F.col("x"), r["centers"]).alias("n")))
    return joined.select(*keys, "hour", "x", F.explode(pick).alias("_a")).select(
        *keys, "hour", "x", F.col("_a.k").alias("k"), F.col("_a.start").alias("start"),
        F.col("_a.n.j").alias("cluster"), F.col("_a.n.d").alias("d"))


def _nearest(x: Column, centers: Column) -> Column:
    """struct(d, j): squared distance to and index of the nearest centre."""
    idx = F.sequence(F.lit(0), F.size(centers) - 1)
    dist = F.transform(idx, lambda j: F.struct(
        F.aggregate(F.zip_with(x, F.element_at(centers, j + 1), lambda a, b: (a - b) * (a - b)),
                    F.lit(0.0), lambda acc, t: acc + t).alias("d"),
        j.alias("j")))
    return F.array_min(dist)


def _by_run(centers: DataFrame, keys) -> DataFrame:
    """One row per station: array of runs, each with its centres ordered by cluster index."""
    per_run = (centers.groupBy(*keys, "k", "start")
               .agg(F.array_sort(F.collect_list(F.struct("cluster", "center"))).alias("_c"))
               .select(*keys, F.struct("k", "start", F.transform("_c", lambda e: e["center"]).alias("centers"))
                       .alias("_run")))
    return per_run.groupBy(*keys).agg(F.collect_list("_run").alias("_runs"))


def _assignments(points: DataFrame, centers: DataFrame, keys) -> DataFrame:
    return _explode_runs(points, _by_run(centers, keys), keys)


def best_runs(run_stats: DataFrame, keys) -> DataFrame:
    """Per station and k: the start with the lowest inertia (ties to the lower start)."""
    keys = list(keys)
    inertia = run_stats.groupBy(*keys, "k", "start").agg(F.sum("sse").alias("inertia"))
    best = inertia.groupBy(*keys, "k").agg(F.min_by(F.struct("start", "inertia"), F.struct("inertia", "start")).alias("_b"))
    return best.select(*keys, "k", F.col("_b.start").alias("start"), F.col("_b.inertia").alias("inertia"))


def assign(points: DataFrame, centers: DataFrame, keys) -> DataFrame:
    """Nearest-centre assignment of points for one centre set per station (and k)."""
    return _assignments(points, centers, keys)


# ---------------------------------------------------------------- PCA from per-station covariance

def pca_two(points: DataFrame, keys: Sequence[str], dim: int) -> DataFrame:
    """Two leading principal components per station from its covariance matrix.

    The covariance sums are one grouped aggregate; each station's small matrix
    is decomposed in a grouped pandas function (one row per group).  Each
    component's sign makes its largest-magnitude loading positive.
    Returns (keys, mean array, v1 array, v2 array, explained1, explained2).
    """
    keys = list(keys)
    xi = [F.col("x")[i] for i in range(dim)]
    aggs = [F.count(F.lit(1)).alias("n")] + [F.avg(xi[i]).alias(f"m{i}") for i in range(dim)]
    aggs += [F.covar_samp(xi[i], xi[j]).alias(f"c{i}_{j}") for i in range(dim) for j in range(i, dim)]
    cov = points.groupBy(*keys).agg(*aggs)

    def decompose(pdf: pd.DataFrame) -> pd.DataFrame:
        row = pdf.iloc[0]
        c = np.zeros((dim, dim))
        for i in range(dim):
            for j in range(i, dim):
                v = row[f"c{i}_{j}"]
                v = 0.0 if v is None or (isinstance(v, float) and math.isnan(v)) else float(v)
                c[i, j] = c[j, i] = v
        vals, vecs = np.linalg.eigh(c)
        order = np.argsort(vals)[::-1]
        vals, vecs = vals[order], vecs[:, order]
        total = vals.sum()
        out = {k: [row[k]] for k in keys}
        out["mean"] = [[float(row[f"m{i}"]) for i in range(dim)]]
        for n in (0, 1):
            v = vecs[:, n]
            if v[np.argmax(np.abs(v))] < 0:
                v = -v
            out[f"v{n + 1}"] = [v.tolist()]
            out[f"explained{n + 1}"] = [float(vals[n] / total) if total > 0 else None]
        return pd.DataFrame(out)

    key_fields = ", ".join(f"{k} bigint" for k in keys)
    schema = f"{key_fields}, mean array<double>, v1 array<double>, v2 array<double>, explained1 double, explained2 double"
    return cov.groupBy(*keys).applyInPandas(decompose, schema)


def dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda p, q: p * q), F.lit(0.0), lambda acc, t: acc + t)
