"""Fitted models, their inputs and the verdicts on them, on small made-up tables with known answers."""

from __future__ import annotations

import datetime
import math

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import functions as F

from churnkit.operators import churn_rates, evaluation, models, segments
from churnkit.operators.panel import attach_sequences
from churnkit.operators.sequence_model import normalize_sequences
from churnkit.plans import training


@pytest.fixture(scope="module")
def customers(spark):
    """Customers who leave when x and y have the same sign; z says nothing."""
    rng = np.random.default_rng(1)
    points = rng.normal(size=(600, 3))
    rows = [(i, "train", *map(float, p), int(p[0] * p[1] > 0)) for i, p in enumerate(points)]
    return spark.createDataFrame(rows, "customer_id long, split string, x double, y double, z double, exited int").persist()


def test_logistic_model_is_at_the_optimum(spark):
    """The slope of the penalised loss is zero: with C = 1, sum((p - label) * x) + w = 0, and sum(p - label) = 0."""
    rng = np.random.default_rng(2)
    x = rng.normal(size=(300, 2))
    label = (x @ [1.5, -1.0] + 0.5 + rng.logistic(size=300) > 0).astype(int)
    rows = spark.createDataFrame([(*map(float, r), int(t)) for r, t in zip(x, label)], "a double, b double, exited int")
    model = models.fit_logistic(rows, ["a", "b"])
    w = model.coefficients.toArray()
    error = 1 / (1 + np.exp(-(x @ w + model.intercept))) - label
    assert np.allclose(error @ x + w, 0, atol=1e-2) and abs(error.sum()) < 1e-2


@pytest.mark.parametrize("fit", [lambda rows, cols: models.fit_random_forest(rows, cols, trees=30, max_depth=8), lambda rows, cols: models.fit_boosted(rows, cols, rounds=15)])
def test_trees_learn_what_no_line_separates(customers, fit):
    model = fit(customers, ["x", "y", "z"])
    scored = models.score_rows(model, customers, ["x", "y", "z"], "trees")
    assert scored.where((F.col("score") >= 0.5).cast("int") == F.col("exited")).count() > 0.93 * 600
    (first, a), (second, b), (last, c) = models.gain_importance(model, ["x", "y", "z"])
    assert {first, second} == {"x", "y"} and a >= b > 2 * c and math.isclose(a + b + c, 1, abs_tol=1e-9)


def test_forest_in_parts_scores_like_the_mean_of_its_trees(customers, tmp_path):
    """600 rows and room for 1,800 make ten parts of three trees."""
    cols = ["x", "y", "z"]
    parts = models.fit_forest_parts(customers, cols, str(tmp_path), trees=30, max_depth=8, part_size=1800)
    loaded = [RandomForestClassificationModel.load(p) for p in parts]
    assert [m.getNumTrees for m in loaded] == [3] * 10 and len({m.toDebugString.split("\n", 1)[1] for m in loaded}) == 10
    found = {r["customer_id"]: r["score"] for r in models.score_forest(parts, customers, cols).collect()}
    each = [{r["customer_id"]: r["score"] for r in models.score_rows(m, customers, cols, "part").collect()} for m in loaded]
    assert all(math.isclose(found[c], sum(e[c] for e in each) / 10, abs_tol=1e-9) for c in range(600))
    assert len(models.fit_forest_parts(customers, cols, str(tmp_path / "whole"), trees=3, max_depth=2)) == 1


def test_churners_weigh_as_much_as_stayers(customers):
    rows = models.class_weight(customers.where("exited = 0 OR customer_id < 100"))
    weights = {r["exited"]: r["w"] for r in rows.groupBy("exited").agg(F.sum("weight").alias("w")).collect()}
    assert math.isclose(weights[0], weights[1])


def test_mixture_is_the_mean_of_both_experts(spark):
    tree = spark.createDataFrame([("tree", 1, 0.2), ("tree", 2, 0.6)], "model_name string, customer_id long, score double")
    sequence = spark.createDataFrame([("sequence", 1, 0.8)], tree.schema)
    assert {r["customer_id"]: r["score"] for r in models.blend(tree, sequence).collect()} == {1: 0.5, 2: 0.6}


def test_unknown_customers_have_a_sequence_of_zeros(spark):
    known = spark.createDataFrame([(1, [[1.0, 2.0]] * 3)], "customer_id long, sequence array<array<double>>")
    found = attach_sequences(spark.range(1, 3).withColumnRenamed("id", "customer_id"), known, steps=3, features=2)
    assert {r["customer_id"]: r["sequence"] for r in found.collect()} == {1: [[1.0, 2.0]] * 3, 2: [[0.0, 0.0]] * 3}


def test_sequences_are_scaled_by_the_fitting_rows(spark):
    rows = spark.createDataFrame([(True, [[1.0, 5.0], [3.0, 5.0]]), (False, [[4.0, 6.0], [2.0, 5.0]])], "fit boolean, sequence array<array<double>>")
    found = {r["fit"]: np.array(r["sequence"]) for r in normalize_sequences(rows, F.col("fit"), eps=1e-3).collect()}
    assert np.allclose(found[True], [[-1 / 1.001, 0], [1 / 1.001, 0]]) and np.allclose(found[False], [[2 / 1.001, 1000], [0, 0]])


def test_synthetic_rows_take_the_sequence_of_the_nearest_real_row(spark):
    zeros = [0.0] * (len(training.Z) - 1)
    rows = [(1, 0.0, *zeros, False), (2, 10.0, *zeros, False), (-1, 7.0, *zeros, True), (-2, 1.0, *zeros, True)]
    train = spark.createDataFrame(rows, f"customer_id long, {', '.join(f'{c} double' for c in training.Z)}, is_synthetic boolean")
    seqs = spark.createDataFrame([(1, [[1.0]]), (2, [[2.0]])], "customer_id long, sequence array<array<double>>")
    assert {r["customer_id"]: r["sequence"][0][0] for r in training.inherit_sequences(train, seqs).collect()} == {1: 1.0, 2: 2.0, -1: 2.0, -2: 1.0}


def test_sequences_are_built_once_for_their_statistics_and_their_scaling(spark, monkeypatch):
    rows = [(i, "train", int(i < 2), *[float(i)] * len(training.Z)) for i in range(5)]
    z = spark.createDataFrame(rows, f"customer_id long, split string, exited int, {', '.join(f'{c} double' for c in training.Z)}")
    seqs = spark.createDataFrame([(i, [[float(i)]]) for i in range(5)], "customer_id long, sequence array<array<double>>")
    built = []
    monkeypatch.setattr(training, "prepared", lambda *_: (z, None))
    monkeypatch.setattr(training, "sequences", lambda *_: built.append(1) or seqs)
    found = {r["customer_id"]: r["sequence"][0][0] for r in training.normalize_sequences_query(spark, "").collect()}
    assert len(built) == 1 and sorted(found, key=found.get) == list(range(5))


def test_customers_find_the_nearest_of_many_segments(spark):
    rng = np.random.default_rng(3)
    centers = rng.normal(size=(700, 2)).round(2)
    centers[650] = centers[20]
    points = np.vstack([rng.normal(size=(200, 2)), centers[[20, 650]]])
    rows = spark.createDataFrame([(i, *map(float, p)) for i, p in enumerate(points)], "customer_id long, z_x double, z_y double")
    found = segments.assign_segment(rows, {s: c.tolist() for s, c in enumerate(centers)}, ["x", "y"]).toPandas().sort_values("customer_id")
    distances = ((points[:, None] - centers) ** 2).sum(axis=2)
    assert (found.segment.to_numpy() == distances.argmin(axis=1)).all() and np.allclose(found.distance_sq, distances.min(axis=1))


def test_segments_need_enough_rows_of_both_classes(spark):
    """Segment 0 can train everything, 1 has stayers only, 2 is too small for a sequence model, 3 for any."""
    sizes = {0: (40, 10, 6, 1), 1: (50, 0, 9, 0), 2: (25, 5, 4, 1), 3: (10, 2, 5, 5)}
    rows = []
    for segment, (train, leavers, validation, gone) in sizes.items():
        rows += [(segment, int(k < leavers), "train") for k in range(train)] + [(segment, int(k < gone), "validation") for k in range(validation)]
    rows = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "customer_id long, segment int, exited int, split string")
    found = {r["segment"]: (r["single_class"], r["tree_ok"], r["sequence_ok"], r["local_val_ok"]) for r in segments.segment_eligibility(rows.drop("split"), rows).collect()}
    assert found == {0: (False, True, True, True), 1: (True, False, False, False), 2: (False, True, False, False), 3: (False, False, False, False)}


def test_churn_follows_one_series_and_every_series_has_a_row(spark):
    months = [datetime.date(2020, m, 1) for m in range(1, 7)]
    churn = spark.createDataFrame([(m, 0.01 + 0.02 * k) for k, m in enumerate(months)], "month date, churn_rate double")
    monthly = spark.createDataFrame([(m, float(k), None) for k, m in enumerate(months)], "month date, rate double, index double")
    found = {r["series"]: r for r in churn_rates.churn_vs_macro(churn, monthly, ("rate", "index")).collect()}
    assert (found["rate"]["n"], found["index"]["n"], found["index"]["slope"]) == (6, 0, None)
    assert math.isclose(found["rate"]["slope"], 0.02) and math.isclose(found["rate"]["intercept"], 0.01) and math.isclose(found["rate"]["r2"], 1)


@pytest.mark.parametrize("order, steady, verdicts", [((4, 3, 2, 1), (0.9, 0.8), (True, True, True)), ((4, 3, 1, 2), (0.8, 0.8), (True, False, False)), ((1, 3, 2, 1), (0.7, 0.8), (False, False, False))])
def test_verdicts_follow_the_numbers(spark, order, steady, verdicts):
    auc = spark.createDataFrame([(m, 0.5 + 0.1 * x) for m, x in zip(("mixture", "boosted", "forest", "logistic"), order)], "model_name string, auc double")
    r = spark.createDataFrame(list(zip(("mixture", "boosted"), steady)), "model_name string, r double")
    assert {x["hypothesis"]: x["holds"] for x in evaluation.hypothesis_summary(auc, r).collect()} == dict(zip(("h1", "h2", "h3"), verdicts))
