"""Per-row additive explanations (TreeSHAP) of an MLlib boosted-tree model.

Path-dependent TreeSHAP (Lundberg et al., 2020) distributes each leaf's
value over the features on the path to it. For a row, a leaf's share
depends only on which of its path features the row agrees with (the
"one" fractions are 0 or 1; the "zero" fractions are cover ratios of the
model). A depth-d tree has at most d distinct features per path, so each
leaf's contributions are tabulated once for all 2**u agreement patterns
(model-sized work on the driver), and rows are explained in
``mapInPandas`` by computing each leaf's pattern with vectorised
comparisons and looking the contributions up.

MLlib's boosted margin is ``sum(w_t * tree_t(x))`` and its churn
probability ``1 / (1 + exp(-2 * margin))``, so log-odds contributions
scale every tree by ``2 * w_t``. The base value plus a row's
contributions equals the model's log-odds for that row.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class _Elem:
    __slots__ = ("d", "z", "o", "w")

    def __init__(self, d, z, o, w):
        self.d, self.z, self.o, self.w = d, z, o, w


def _extend(m, pz, po, pi):
    m = [_Elem(e.d, e.z, e.o, e.w) for e in m]
    length = len(m)
    m.append(_Elem(pi, pz, po, 1.0 if length == 0 else 0.0))
    for i in range(length - 1, -1, -1):
        m[i + 1].w += po * m[i].w * (i + 1) / (length + 1)
        m[i].w = pz * m[i].w * (length - i) / (length + 1)
    return m


def _unwound_sum(m, i):
    """Sum of path weights after removing element i."""
    length = len(m) - 1
    n = m[length].w
    total = 0.0
    o, z = m[i].o, m[i].z
    for j in range(length - 1, -1, -1):
        if o != 0:
            t = n * (length + 1) / ((j + 1) * o)
            total += t
            n = m[j].w - t * z * (length - j) / (length + 1)
        else:
            total += (m[j].w * (length + 1)) / (z * (length - j))
    return total


def leaf_table(features: list[int], zeros: list[float]) -> np.ndarray:
    """Contributions per unit of leaf value, shape (2**u, u), for every agreement pattern."""
    u = len(features)
    table = np.zeros((2 ** u, u))
    for pattern in range(2 ** u):
        m = _extend([], 1.0, 1.0, -1)
        for i in range(u):
            m = _extend(m, zeros[i], float((pattern >> i) & 1), i)
        for i in range(1, len(m)):
            table[pattern, m[i].d] = _unwound_sum(m, i) * (m[i].o - m[i].z)
    return table


def tree_leaves(nodes: dict, scale: float):
    """Per leaf: path conditions, unique features with zero fractions, table, scaled value; and the expectation."""
    out = []
    root_cover = nodes[0]["cover"]
    expected = 0.0

    def walk(nid, conds):
        nonlocal expected
        nd = nodes[nid]
        if nd["left"] < 0:
            feats, zeros = [], []
            for f, _, _, frac in conds:
                if f in feats:
                    zeros[feats.index(f)] *= frac
                else:
                    feats.append(f)
                    zeros.append(frac)
            value = nd["value"] * scale
            expected += nd["cover"] / root_cover * value
            out.append({"conds": list(conds), "features": feats, "table": leaf_table(feats, zeros) * value})
            return
        f, t = nd["feature"], nd["threshold"]
        for child, left in ((nd["left"], True), (nd["right"], False)):
            frac = nodes[child]["cover"] / nd["cover"] if nd["cover"] > 0 else 0.0
            walk(child, conds + [(f, t, left, frac)])

    walk(0, [])
    return out, expected


def model_trees(model, path: str, spark) -> tuple[list, float]:
    """Save an MLlib GBT model to ``path`` and read back its trees as leaf tables."""
    model.write().overwrite().save(path)
    rows = spark.read.parquet(f"{path}/data").select(
        "treeID", "nodeData.id", "nodeData.prediction", "nodeData.impurityStats", "nodeData.leftChild",
        "nodeData.rightChild", "nodeData.split.featureIndex", "nodeData.split.leftCategoriesOrThreshold",
    ).collect()
    weights = list(model.treeWeights)
    by_tree: dict = {}
    for r in rows:
        by_tree.setdefault(r["treeID"], {})[r["id"]] = {
            "value": r["prediction"], "cover": float(r["impurityStats"][0]), "left": r["leftChild"],
            "right": r["rightChild"], "feature": r["featureIndex"],
            "threshold": (r["leftCategoriesOrThreshold"] or [None])[0],
        }
    leaves, base = [], 0.0
    for tid in sorted(by_tree):
        ls, e = tree_leaves(by_tree[tid], 2.0 * weights[tid])
        leaves.extend(ls)
        base += e
    return leaves, base


def explain_batch(x: np.ndarray, leaves: list, n_features: int) -> np.ndarray:
    """Contributions (rows x features) of a batch of feature rows."""
    phi = np.zeros((x.shape[0], n_features))
    for leaf in leaves:
        feats = leaf["features"]
        agree = {f: np.ones(x.shape[0], dtype=bool) for f in feats}
        for f, t, left, _ in leaf["conds"]:
            ok = x[:, f] <= t if left else x[:, f] > t
            agree[f] &= ok
        pattern = np.zeros(x.shape[0], dtype=np.int64)
        for i, f in enumerate(feats):
            pattern |= agree[f].astype(np.int64) << i
        contrib = leaf["table"][pattern]
        for i, f in enumerate(feats):
            phi[:, f] += contrib[:, i]
    return phi


def shap_values(rows: DataFrame, model, cols, model_path: str, id_col: str = "customer_id") -> DataFrame:
    """Long table ``(customer_id, feature, value)`` plus a ``base`` column, for every row of ``rows``."""
    spark = rows.sparkSession
    leaves, base = model_trees(model, model_path, spark)
    shared = spark.sparkContext.broadcast(leaves)
    cols = list(cols)
    schema = T.StructType([T.StructField(id_col, rows.schema[id_col].dataType)] + [T.StructField(c, T.DoubleType()) for c in cols])

    def run(batches):
        lv = shared.value
        for pdf in batches:
            if len(pdf) == 0:
                continue
            x = pdf[cols].to_numpy(dtype="float64")
            phi = explain_batch(x, lv, len(cols))
            out = pd.DataFrame(phi, columns=cols)
            out.insert(0, id_col, pdf[id_col].to_numpy())
            yield out

    wide = rows.select(id_col, *[F.col(c).cast("double") for c in cols]).mapInPandas(run, schema)
    stack = ", ".join(f"'{c}', `{c}`" for c in cols)
    return wide.selectExpr(id_col, f"stack({len(cols)}, {stack}) AS (feature, value)").withColumn("base", F.lit(base))


def mean_abs_importance(contributions: DataFrame, k: int = 15) -> DataFrame:
    """Top-k features by mean absolute contribution."""
    agg = contributions.groupBy("feature").agg(F.avg(F.abs("value")).alias("mean_abs"))
    return agg.orderBy(F.col("mean_abs").desc(), F.col("feature")).limit(k)
