"""Churn models on the scaled feature table: baselines, boosted experts and the mixture.

All fitting is MLlib (distributed); every model's output is the same long
score table ``(model_name, customer_id, split, label, score)`` so the
evaluation operators apply to any of them. Per-segment experts are fitted
one segment at a time on a filter of one persisted table, each fit
distributed over the cluster; routing is a small table joined back to
the rows.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit.session import cut_lineage, shared_dir

#: Training rows times trees that are fitted, saved or loaded at once: deep trees grow with the rows, and all pass the driver.
FOREST_PART = 2_000_000


def with_vector(df: DataFrame, cols, out: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid="keep").transform(df)


def class_weight(train: DataFrame, label: str = "exited") -> DataFrame:
    """Adds ``weight``: ``n0 / max(n1, 1)`` for positives, 1 for negatives."""
    counts = train.agg(F.count_if(F.col(label) == 0).alias("_n0"), F.count_if(F.col(label) == 1).alias("_n1"))
    w = F.when(F.col(label) == 1, F.col("_n0") / F.greatest(F.col("_n1"), F.lit(1))).otherwise(F.lit(1.0))
    return train.crossJoin(F.broadcast(counts)).withColumn("weight", w.cast("double")).drop("_n0", "_n1")


def fit_logistic(train: DataFrame, cols, label: str = "exited", max_iter: int = 1000, c: float = 1.0):
    """L2 logistic regression equivalent to an inverse regularisation strength ``c``.

    MLlib minimises mean loss + regParam/2 |w|^2, so C corresponds to
    regParam = 1 / (C n) on unstandardised (already scaled) features.
    """
    n = train.count()
    lr = LogisticRegression(featuresCol="features", labelCol=label, maxIter=max_iter, regParam=1.0 / (c * max(n, 1)),
                            elasticNetParam=0.0, standardization=False, tol=1e-8)
    return lr.fit(with_vector(train, cols))


def fit_random_forest(train: DataFrame, cols, label: str = "exited", trees: int = 200, max_depth: int = 30, seed: int = 42):
    """Random forest with square-root feature sampling; MLlib caps depth at 30.

    Tasks keep each row's node. Otherwise they would get all trees anew for
    every level, which takes most of the time when trees are deep.
    """
    shared_dir(train.sparkSession)
    rf = RandomForestClassifier(featuresCol="features", labelCol=label, numTrees=trees, maxDepth=max_depth,
                                featureSubsetStrategy="sqrt", seed=seed, maxMemoryInMB=1024, cacheNodeIds=True)
    return rf.fit(with_vector(train, cols))


def fit_forest_parts(train: DataFrame, cols, path: str, label: str = "exited", trees: int = 200, max_depth: int = 30,
                     seed: int = 42, part_size: int = FOREST_PART) -> list[str]:
    """A random forest saved below ``path`` in parts, as few as keep the trees on the driver bounded; returns their folders."""
    most = max(1, part_size // max(train.count(), 1))
    parts = []
    for k, start in enumerate(range(0, trees, most)):
        parts.append(f"{path}/part_{k:04d}")
        fit_random_forest(train, cols, label, min(most, trees - start), max_depth, seed + k).write().overwrite().save(parts[-1])
    return parts


def fit_boosted(train: DataFrame, cols, label: str = "exited", rounds: int = 200, depth: int = 5, rate: float = 0.05,
                weighted: bool = True, subsample: float = 1.0, feature_share: str = "all", seed: int = 42):
    """Gradient-boosted trees; with ``weighted`` churners count ``n0 / max(n1, 1)`` times."""
    data = class_weight(train, label) if weighted else train
    shared_dir(train.sparkSession)
    gbt = GBTClassifier(featuresCol="features", labelCol=label, maxIter=rounds, maxDepth=depth, stepSize=rate,
                        subsamplingRate=subsample, featureSubsetStrategy=feature_share, seed=seed, checkpointInterval=10)
    if weighted:
        gbt.setWeightCol("weight")
    return gbt.fit(with_vector(data, cols))


def score_rows(model, rows: DataFrame, cols, name: str, keep=("customer_id", "split", "exited")) -> DataFrame:
    """Long score table of one model: ``model_name, <keep>, score`` (churn probability)."""
    out = model.transform(with_vector(rows, cols))
    return out.select(F.lit(name).alias("model_name"), *keep, vector_to_array("probability")[1].alias("score"))


def score_forest(parts: list[str], rows: DataFrame, cols, name: str = "forest", keep=("customer_id", "split", "exited")) -> DataFrame:
    """As :func:`score_rows`, by a forest saved in parts, of which the driver holds one at a time."""
    if len(parts) == 1:
        return score_rows(RandomForestClassificationModel.load(parts[0]), rows, cols, name, keep)
    scored, trees = with_vector(rows, cols).select(*keep, "features", F.lit(0.0).alias("score")), 0
    for part in parts:
        model = RandomForestClassificationModel.load(part)
        votes = F.col("score") + model.getNumTrees * vector_to_array("probability")[1]
        scored = cut_lineage(model.transform(scored).select(*keep, "features", votes.alias("score")))
        trees += model.getNumTrees
    return scored.select(F.lit(name).alias("model_name"), *keep, (F.col("score") / trees).alias("score"))


def gain_importance(model, cols, k: int = 15) -> list[tuple[str, float]]:
    """Top-k features by MLlib's normalised split-gain importance."""
    imp = model.featureImportances.toArray()
    ranked = sorted(zip(cols, imp), key=lambda p: (-p[1], p[0]))
    return [(c, float(v)) for c, v in ranked[:k]]


def fit_segment_experts(train: DataFrame, routing_rows: list, cols, label: str = "exited", rounds: int = 200,
                        depth: int = 5, rate: float = 0.05, seed: int = 42) -> dict:
    """One boosted expert per segment that owns a tree expert (0.8 row and column sampling, no weight)."""
    experts = {}
    for r in routing_rows:
        if r["kind"] == "tree" and r["own"]:
            seg_rows = train.where(F.col("segment") == r["segment"])
            experts[int(r["segment"])] = fit_boosted(seg_rows, cols, label, rounds, depth, rate, weighted=False,
                                                     subsample=0.8, feature_share="0.8", seed=seed)
    return experts


def expert_scores(rows: DataFrame, experts: dict, routing_rows: list, fallback, cols) -> DataFrame:
    """Each row scored by its segment's routed tree expert, or by ``fallback`` when none is routed."""
    route = {int(r["segment"]): r["expert_segment"] for r in routing_rows if r["kind"] == "tree"}
    parts = []
    by_expert: dict = {}
    for segment, expert in route.items():
        by_expert.setdefault(expert, []).append(segment)
    known = list(route)
    for expert, segments in by_expert.items():
        model = experts.get(int(expert)) if expert is not None else None
        chunk = rows.where(F.col("segment").isin(segments))
        parts.append(score_rows(model if model is not None else fallback, chunk, cols, "tree_expert"))
    others = rows.where(~F.col("segment").isin(known) | F.col("segment").isNull()) if known else rows
    parts.append(score_rows(fallback, others, cols, "tree_expert"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def blend(tree: DataFrame, sequence: DataFrame, weight: float = 0.5, name: str = "mixture") -> DataFrame:
    """``weight * p_tree + (1 - weight) * p_sequence`` per customer."""
    s = sequence.select("customer_id", F.col("score").alias("_ps"))
    joined = tree.join(s, "customer_id", "left")
    p = F.lit(weight) * F.col("score") + F.lit(1.0 - weight) * F.coalesce(F.col("_ps"), F.col("score"))
    return joined.select(F.lit(name).alias("model_name"), *[c for c in tree.columns if c not in ("model_name", "score")], p.alias("score"))
