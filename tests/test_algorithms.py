"""Operators checked against independent brute-force calculations on small tables built here."""

from __future__ import annotations

import datetime
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Window
from pyspark.sql import functions as F

from churnkit.functions.ordering import running_total
from churnkit.functions.stats import student_t_two_sided
from churnkit.operators import evaluation, explain
from churnkit.operators.neighbours import deal_to_cells, knn_join, smallest
from churnkit.operators.sampling import smote
from churnkit.operators.sequence_model import LSTMNet, fit_sequence_model, score_sequences
from churnkit.session import output_path


def test_running_total_equals_plain_window(spark):
    rng = np.random.default_rng(1)
    data = [(int(g), float(x), int(i)) for i, (g, x) in enumerate(zip(rng.integers(0, 3, 500), rng.integers(0, 40, 500)))]
    df = spark.createDataFrame(data, "g int, x double, id long").withColumn("one", F.lit(1).cast("long"))
    got = running_total(df, ["g"], ["x", "id"], ["one", "x"], buckets=8)
    w = Window.partitionBy("g").orderBy("x", "id").rowsBetween(Window.unboundedPreceding, 0)
    want = df.select("id", F.sum("one").over(w).alias("a"), F.sum("x").over(w).alias("b"))
    joined = got.join(want, "id").where((F.col("cum_one") != F.col("a")) | (F.col("cum_x") != F.col("b")))
    assert joined.count() == 0


def test_auc_matches_pairwise_count(spark):
    rng = np.random.default_rng(2)
    y = rng.integers(0, 2, 300)
    s = np.round(rng.random(300) * 0.5 + 0.3 * y, 2)
    df = spark.createDataFrame([(int(i), "m", "r", int(a), float(b)) for i, (a, b) in enumerate(zip(y, s))],
                               "customer_id long, model_name string, run_date string, label int, score double")
    pos, neg = s[y == 1], s[y == 0]
    want = ((pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()) / (len(pos) * len(neg))
    assert math.isclose(evaluation.roc_auc(df).head()["auc"], want, rel_tol=1e-12)


def test_bootstrap_close_to_independent_numpy_bootstrap(spark):
    rng = np.random.default_rng(3)
    n = 120
    y = rng.integers(0, 2, n)
    a = np.round(rng.random(n) * 0.6 + 0.3 * y, 3)
    b = np.round(rng.random(n) * 0.6 + 0.2 * y, 3)
    pairs = spark.createDataFrame([(int(i), "r", int(t), float(u), float(v)) for i, (t, u, v) in enumerate(zip(y, a, b))],
                                  "customer_id long, run_date string, label int, score_a double, score_b double")
    got = evaluation.bootstrap_auc_gap(pairs, replicates=400).head()

    def auc(s, t):
        p, q = s[t == 1], s[t == 0]
        return ((p[:, None] > q[None, :]).sum() + 0.5 * (p[:, None] == q[None, :]).sum()) / (len(p) * len(q))

    ip, ineg = np.flatnonzero(y == 1), np.flatnonzero(y == 0)
    gaps = []
    for _ in range(400):
        idx = np.concatenate([rng.choice(ip, len(ip)), rng.choice(ineg, len(ineg))])
        gaps.append(100 * (auc(a[idx], y[idx]) - auc(b[idx], y[idx])))
    lo, hi = np.percentile(gaps, [2.5, 97.5])
    width = hi - lo
    assert got["replicates"] == 400
    assert abs(got["lo"] - lo) <= 0.5 + 0.3 * width and abs(got["hi"] - hi) <= 0.5 + 0.3 * width


@pytest.mark.parametrize("rows, k, block_rows", [(150, 3, 40), (700, 5, 25), (6, 9, 4)])
def test_knn_matches_brute_force(spark, rows, k, block_rows):
    """Made-up points in clusters, a third of them in one place."""
    rng = np.random.default_rng(4)
    points = rng.normal(size=(rows, 3)) + 12.0 * rng.integers(0, 4, size=(rows, 3))
    points[::3] = points[0] + rng.normal(scale=1e-3, size=points[::3].shape)
    df = spark.createDataFrame([(int(i), *map(float, p)) for i, p in enumerate(points)], "id long, a double, b double, c double")
    got = knn_join(df, df, ["a", "b", "c"], k, exclude_self=True, block_rows=block_rows).collect()
    d = np.sqrt(((points[:, None, :] - points[None, :, :]) ** 2).sum(-1))
    np.fill_diagonal(d, np.inf)
    want = {(i, r + 1): int(j) for i in range(rows) for r, j in enumerate(np.argsort(d[i], kind="stable")[: min(k, rows - 1)])}
    assert {(r["id"], r["rank"]): r["neighbour_id"] for r in got} == want
    assert knn_join(df, df.limit(0), ["a", "b", "c"], k).count() == 0


def test_most_cells_are_ruled_out_by_distance(spark):
    rng = np.random.default_rng(5)
    points = rng.normal(size=(4000, 3)) + 12.0 * rng.integers(0, 4, size=(4000, 3))
    df = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "id long, v array<double>")
    _, cells = deal_to_cells(df, 50)
    limits = np.partition(np.linalg.norm(points[:200, None] - points[None], axis=2), 5)[:, 5]
    assert len(cells.pivots) == 80 and cells.within(points[:200], limits).mean() < 0.1


def test_smote_rows_lie_between_parent_and_neighbour(spark):
    rng = np.random.default_rng(5)
    rows = [(int(i), float(x), float(y), int(i < 10)) for i, (x, y) in enumerate(rng.normal(size=(40, 2)))]
    df = spark.createDataFrame(rows, "customer_id long, a double, b double, exited int")
    out = smote(df, ["a", "b"], k=3).toPandas()
    assert (out.exited == 1).sum() == (out.exited == 0).sum()
    base = {r[0]: np.array(r[1:3]) for r in rows}
    for r in out[out.is_synthetic].itertuples():
        p, q, x = base[r.parent_id], base[r.neighbour_id], np.array([r.a, r.b])
        t = np.dot(x - p, q - p) / max(np.dot(q - p, q - p), 1e-12)
        assert -1e-9 <= t <= 1 + 1e-9 and np.allclose(p + t * (q - p), x, atol=1e-9)


def _page_hinkley_loop(values, threshold, delta):
    n, mean, cum, low, alarms = 0, 0.0, 0.0, 0.0, []
    for i, x in enumerate(values):
        n += 1
        mean += (x - mean) / n
        cum += x - mean - delta
        low = min(low, cum)
        if cum - low > threshold:
            alarms.append(i)
            n, mean, cum, low = 0, 0.0, 0.0, 0.0
    return alarms


def test_student_t_tail():
    assert math.isclose(student_t_two_sided(2.0, 10.0), 0.07338803477074, rel_tol=1e-9)
    assert math.isclose(student_t_two_sided(0.0, 5.0), 1.0)


def test_tree_shap_is_additive(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(400, 4))
    y = ((x[:, 0] + 0.5 * x[:, 1] * (x[:, 2] > 0) + 0.3 * rng.normal(size=400)) > 0).astype(int)
    cols = ["f0", "f1", "f2", "f3"]
    df = spark.createDataFrame([(int(i), *map(float, r), int(t)) for i, (r, t) in enumerate(zip(x, y))],
                               "customer_id long, f0 double, f1 double, f2 double, f3 double, y int")
    model = GBTClassifier(labelCol="y", maxIter=15, maxDepth=4, stepSize=0.1, seed=1).fit(
        VectorAssembler(inputCols=cols, outputCol="features").transform(df))
    contrib = explain.shap_values(df, model, cols, output_path(spark, "tests", "shap_model"))
    total = contrib.groupBy("customer_id").agg((F.sum("value") + F.first("base")).alias("s")).toPandas().set_index("customer_id")
    prob = model.transform(VectorAssembler(inputCols=cols, outputCol="features").transform(df)).select(
        "customer_id", F.col("probability")).toPandas().set_index("customer_id")
    p = prob["probability"].map(lambda v: float(v[1]))
    logit = np.log(p / (1 - p))
    assert np.allclose(total.loc[logit.index, "s"].to_numpy(), logit.to_numpy(), atol=1e-6)
    imp = explain.mean_abs_importance(contrib, 2).collect()
    assert imp[0]["feature"] == "f0"


def test_lstm_gradients_match_finite_differences():
    net = LSTMNet(n_in=3, hidden=4, dropout=0.0, seed=3)
    rng = np.random.default_rng(8)
    x = rng.normal(size=(5, 6, 3))
    y = np.array([0, 1, 1, 0, 1], dtype=float)
    _, g = net.grads(x, y, 1.7, rng)
    for name in ("W1", "b2", "Wo"):
        p = net.params[name]
        idx = tuple(int(i) for i in rng.integers(0, np.array(p.shape)))
        old = p[idx]
        losses = []
        for h in (1e-6, -1e-6):
            p[idx] = old + h
            loss, _ = net.grads(x, y, 1.7, rng)
            losses.append(loss)
        p[idx] = old
        assert math.isclose((losses[0] - losses[1]) / 2e-6, g[name][idx], rel_tol=1e-4, abs_tol=1e-8)


def test_lstm_learns_order_alone(spark):
    # Made-up sequences: the same values, rising for churners and falling for the rest.
    rng = np.random.default_rng(9)
    rows = []
    for i in range(400):
        vals = np.sort(rng.normal(size=12))
        label = i % 2
        seq = vals if label else vals[::-1]
        rows.append((i, [[float(v)] for v in seq], label))
    df = spark.createDataFrame(rows, "customer_id long, sequence array<array<double>>, exited int").repartition(4)
    w = fit_sequence_model(df, epochs=8, hidden=8, lr=0.01)
    scored = score_sequences(df, w, hidden=8, keep=("customer_id",)).join(df.select("customer_id", "exited"), "customer_id")
    lab = scored.withColumn("label", F.col("exited")).withColumn("run_date", F.lit("r"))
    assert evaluation.roc_auc(lab).head()["auc"] > 0.9


def test_lstm_does_not_depend_on_partitioning(spark):
    rng = np.random.default_rng(13)
    rows = [(i, rng.normal(size=(4, 2)).tolist(), int(i % 3 == 0)) for i in range(90)]
    df = spark.createDataFrame(rows, "customer_id long, sequence array<array<double>>, exited int")
    one, many = (fit_sequence_model(df.repartition(k), epochs=2, hidden=4, rows_per_task=n) for k, n in ((1, 1000), (7, 20)))
    assert np.allclose(one, many, atol=1e-9)


def test_spearman_matches_pandas(spark):
    rng = np.random.default_rng(10)
    pdf = pd.DataFrame({"a": rng.integers(0, 5, 200).astype(float), "b": rng.normal(size=200), "c": rng.integers(0, 2, 200).astype(float)})
    from churnkit.operators.describe import spearman_matrix
    got = {(r["col_a"], r["col_b"]): r["rho"] for r in spearman_matrix(spark.createDataFrame(pdf), ["a", "b", "c"]).collect()}
    want = pdf.corr(method="spearman")
    for (a, b), v in got.items():
        assert math.isclose(v, want.loc[a, b], rel_tol=1e-9, abs_tol=1e-12)


def test_smallest_distances_are_those_of_a_stable_sort():
    """Among many equal entries; a row with fewer finite ones than asked for ends with infinite ones."""
    distances = np.random.default_rng(5).integers(0, 6, (50, 40)).astype(float)
    distances[0, 3:] = np.inf
    order = np.argsort(distances, axis=1, kind="stable")[:, :5]
    columns, found = smallest(distances.copy(), 5)
    assert (found == np.take_along_axis(distances, order, axis=1)).all() and (columns == order)[np.isfinite(found)].all()
    assert smallest(distances.copy(), 90)[0].shape == (50, 40)
