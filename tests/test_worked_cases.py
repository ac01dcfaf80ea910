"""Small hand-worked cases for the operators: ties, nulls, boundaries and empty groups."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from churnkit.functions.parsing import day_first_date
from churnkit.operators import (
    churn_rates, customers, describe, evaluation, market, panel, profit, sampling, segments,
)


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_day_first_dates(spark):
    df = spark.createDataFrame([("31/12/2023",), ("1/2/2023",), ("31/02/2023",), ("x",), (None,)], "t string")
    got = [r[0] for r in df.select(day_first_date(F.col("t"))).collect()]
    assert got == [dt.date(2023, 12, 31), dt.date(2023, 2, 1), None, None, None]


def test_latest_row_per_month_keeps_its_own_date(spark):
    df = spark.createDataFrame([(dt.date(2023, 11, 1), 1.0), (dt.date(2023, 12, 1), 2.0), (dt.date(2023, 12, 31), 3.0)],
                               "obs_date date, eur_rate double")
    out = market.monthly_series(df, series=("eur_rate",)).orderBy("month")
    assert rows(out, "obs_date", "eur_rate") == [(dt.date(2023, 11, 1), 1.0), (dt.date(2023, 12, 31), 3.0)]


def _frozen(spark, values):
    days = [dt.date(2020, 1, 1) + dt.timedelta(days=i) for i in range(len(values))]
    df = spark.createDataFrame(list(zip(days, values)), "obs_date date, eur_rate double")
    return market.frozen_series(df, series=("eur_rate",)).head()


def test_frozen_series_null_breaks_run_and_earliest_wins(spark):
    r = _frozen(spark, [1.0, 1.0, None, 1.0, 2.0, 2.0])
    assert (r["run_length"], r["value"], r["start_date"]) == (2, 1.0, dt.date(2020, 1, 1))


def test_frozen_series_alert_threshold(spark):
    assert not _frozen(spark, [5.0] * 11)["alert"]
    assert _frozen(spark, [5.0] * 12)["alert"]
    assert _frozen(spark, [None, None])["run_length"] == 0


def test_histogram_two_bins(spark):
    df = spark.createDataFrame([(float(v), 0) for v in range(5)], "x double, exited int")
    out = describe.class_histogram(df, variables=("x",), bins=2).orderBy("bin")
    assert rows(out, "count") == [(2,), (3,)]
    assert [round(r[0], 6) for r in rows(out, "density")] == [0.2, 0.3]


def test_histogram_constant_column_spans_one(spark):
    df = spark.createDataFrame([(7.0, 1), (7.0, 1)], "x double, exited int")
    out = describe.class_histogram(df, variables=("x",), bins=2).orderBy("bin").collect()
    assert (out[0]["lo"], out[1]["hi"]) == (6.5, 7.5)
    assert sum(r["count"] for r in out) == 2


def test_rolling_indicators(spark):
    months = [dt.date(2020, m, 1) for m in range(1, 5)]
    df = spark.createDataFrame([(1, m, 0.0, float(b), float(f), 1000.0) for m, f, b in zip(months, [10, 6, 8, 4], [10, 6, 8, 4])],
                               "customer_id long, month date, spend double, balance double, frequency double, monthly_income double")
    out = panel.panel_indicators(df).orderBy("month").collect()
    assert [r["frequency_mean"] for r in out] == [10, 8, 8, 6]
    assert [round(r["balance_std"], 6) for r in out] == [0.0, 2.828427, 2.0, 2.0]
    assert [round(r["frequency_change"], 6) for r in out] == [0.0, -0.4, 0.333333, -0.5]
    assert [r["is_break"] for r in out] == [0, 1, 0, 1]


def test_running_balance_floors_at_zero(spark):
    df = spark.createDataFrame([(1, i, 5.0, f) for i, f in enumerate([-10.0, 3.0, -1.0, 4.0])],
                               "k long, t int, opening double, flow double")
    out = panel.floored_running_balance(df, "k", "t", "opening", "flow").orderBy("t")
    assert [r[0] for r in rows(out, "balance")] == [0.0, 3.0, 2.0, 6.0]


def test_sequences_left_padded(spark):
    df = spark.createDataFrame([(1, dt.date(2020, 1, 1), 7.0), (1, dt.date(2020, 2, 1), 9.0)], "customer_id long, month date, x double")
    out = panel.last_sequences(df, features=("x",), steps=4).head()
    assert out["sequence"] == [[0.0], [0.0], [7.0], [9.0]]
    assert out["last_month"] == dt.date(2020, 2, 1)


def test_standardize_population_sd_and_constant(spark):
    df = spark.createDataFrame([(1, 1.0, 5.0), (2, 2.0, 5.0), (3, 3.0, 5.0)], "id long, a double, b double")
    stats = sampling.fit_standardizer(df, ["a", "b"])
    out = sampling.apply_standardizer(df, stats, ["a", "b"]).orderBy("id").collect()
    assert [round(r["z_a"], 6) for r in out] == [-1.224745, 0.0, 1.224745]
    assert [r["z_b"] for r in out] == [0.0, 0.0, 0.0]


def _one_d(spark, values):
    return spark.createDataFrame([(i, 0, float(v)) for i, v in enumerate(values)], "customer_id long, exited int, z_x double")


def test_nearest_centroid_lowest_segment_wins_tie(spark):
    out = segments.assign_segment(_one_d(spark, [6]), {0: [1.0], 1: [11.0]}, features=("x",)).head()
    assert (out["segment"], out["distance_sq"]) == (0, 25.0)


def test_cluster_indices(spark):
    assigned = segments.assign_segment(_one_d(spark, [0, 2, 10, 12]), {0: [1.0], 1: [11.0]}, features=("x",))
    assert segments.cluster_inertia(assigned).head()["inertia"] == 4.0
    assert math.isclose(segments.davies_bouldin(assigned, features=("x",)).head()["davies_bouldin"], 0.2)
    assert math.isclose(segments.calinski_harabasz(assigned, features=("x",)).head()["calinski_harabasz"], 50.0)


def test_update_centroids_moves_fifteen_percent(spark):
    cents = spark.createDataFrame([(0, "x", 0.0), (1, "x", 10.0)], "segment int, feature string, center double")
    assigned = segments.assign_segment(_one_d(spark, [2, 4]), {0: [0.0], 1: [10.0]}, features=("x",))
    out = segments.update_centroids(cents, assigned, features=("x",)).orderBy("segment")
    assert [round(r[0], 6) for r in rows(out, "center")] == [0.45, 10.0]


def test_routing_borrows_largest_eligible(spark):
    elig = spark.createDataFrame([(0, 100, True, True), (1, 25, True, False), (2, 10, False, False)],
                                 "segment int, train_rows long, tree_ok boolean, sequence_ok boolean")
    out = {(r["segment"], r["kind"]): r["expert_segment"] for r in segments.route_experts(elig).collect()}
    assert [out[(s, "tree")] for s in range(3)] == [0, 1, 0]
    assert [out[(s, "sequence")] for s in range(3)] == [0, 0, 0]


def test_routing_without_eligible_falls_back(spark):
    elig = spark.createDataFrame([(0, 5, False, False)], "segment int, train_rows long, tree_ok boolean, sequence_ok boolean")
    r = segments.route_experts(elig).where("kind = 'tree'").head()
    assert r["expert_segment"] is None and r["fallback"]


def test_gating_em_step(spark):
    df = spark.createDataFrame([(1, 1, "a", 0.8), (1, 1, "b", 0.2), (2, 0, "a", 0.4), (2, 0, "b", 0.6)],
                               "customer_id long, label int, model_name string, score double").withColumn("run_date", F.lit("r"))
    out = {r["model_name"]: r["weight"] for r in evaluation.gating_em_step(df).collect()}
    assert round(out["a"], 6) == 0.633333 and round(out["b"], 6) == 0.366667


def _scores(spark, labels, scores, model="m"):
    return spark.createDataFrame([(i, model, "r", y, s) for i, (y, s) in enumerate(zip(labels, scores))],
                                 "customer_id long, model_name string, run_date string, label int, score double")


def test_auc_confusion_f1(spark):
    lab = _scores(spark, [0, 0, 1, 1], [0.1, 0.5, 0.5, 0.9])
    assert evaluation.roc_auc(lab).head()["auc"] == 0.875
    cm = evaluation.confusion_matrix(lab).head()
    assert (cm["tn"], cm["fp"], cm["fn"], cm["tp"]) == (1, 1, 0, 2)
    assert round(evaluation.precision_recall_f1(evaluation.confusion_matrix(lab)).head()["f1"], 6) == 0.8


def test_auc_single_class_is_null(spark):
    assert evaluation.roc_auc(_scores(spark, [1, 1], [0.2, 0.3])).head()["auc"] is None


def test_roc_curve_points(spark):
    pts = evaluation.roc_curve(_scores(spark, [0, 0, 1, 1], [0.1, 0.5, 0.5, 0.9])).orderBy("rank").collect()
    assert [(r["fpr"], r["tpr"]) for r in pts] == [(0.0, 0.0), (0.0, 0.5), (0.5, 1.0), (1.0, 1.0)]


def test_delong(spark):
    labels = [0, 0, 1, 1]
    a = _scores(spark, labels, [0.1, 0.5, 0.5, 0.9], "a")
    b = _scores(spark, labels, [0.6, 0.2, 0.4, 0.5], "b")
    pairs = evaluation.paired_scores(a.unionByName(b), "a", "b")
    r = evaluation.delong_test(pairs).head()
    assert round(r["auc_a"] - r["auc_b"], 6) == 0.375
    assert round(r["z"], 6) == 0.588348
    same = evaluation.delong_test(evaluation.paired_scores(a.unionByName(a.withColumn("model_name", F.lit("c"))), "a", "c")).head()
    assert same["z"] == 0.0 and math.isclose(same["p_value"], 1.0)


def test_robustness_ratio(spark):
    auc = spark.createDataFrame([("m", "2023-03-31", 0.80), ("m", "2023-12-31", 0.72)], "model_name string, run_date string, auc double")
    assert evaluation.robustness_index(auc).head()["r"] == 0.9


def test_customer_value_bounds(spark):
    df = spark.createDataFrame([(1, 1200.0), (2, 60000.0), (3, 600000.0), (4, None)], "customer_id long, estimated_salary double")
    assert [r[0] for r in rows(customers.customer_value(df).orderBy("customer_id"), "value")] == [500.0, 6000.0, 30000.0, 10000.0]


def test_expected_profit(spark):
    scores = spark.createDataFrame([(i, "m", "r", 1, s) for i, s in enumerate([0.49, 0.5, 0.8])],
                                   "score_id long, model_name string, run_date string, customer_id long, score double")
    values = spark.createDataFrame([(1, 6000.0)], "customer_id long, value double")
    got = [round(r[0], 6) for r in rows(profit.expected_profit(scores, values).orderBy("score_id"), "profit")]
    assert got == [0.0, 597.5, 959.0]


def test_profit_curve_matches_per_threshold_sums(spark):
    # Scores on a threshold, just below one, null, 1.0, a second model, and a customer without a value row.
    data = [(0, "m", 1, 0.15), (1, "m", 1, 0.15 - 1e-12), (2, "m", 1, None), (3, "m", 1, 0.95), (4, "m", 1, 1.0),
            (5, "m", 2, 0.9), (6, "m2", 1, 0.3)]
    scores = spark.createDataFrame([(i, m, "r", c, s) for i, m, c, s in data],
                                   "score_id long, model_name string, run_date string, customer_id long, score double")
    values = spark.createDataFrame([(1, 1000.0)], "customer_id long, value double")
    got = {(r["model_name"], r["threshold"]): r for r in profit.profit_curve(scores, values).collect()}
    assert len(got) == 2 * len(profit.CURVE_THRESHOLDS)
    for model in ("m", "m2"):
        kept = [s for _, m, c, s in data if m == model and c == 1 and s is not None]
        expected = {}
        for t in profit.CURVE_THRESHOLDS:
            hit = [s for s in kept if s >= t]
            expected[t] = sum(s * 1000.0 * 0.2 - (1 - s) * 5.0 for s in hit)
            r = got[(model, t)]
            assert (r["scored"], r["targeted"]) == (len(kept), len(hit))
            assert math.isclose(r["expected_profit"], expected[t], rel_tol=1e-12, abs_tol=1e-9)
        top = max(round(v, 2) for v in expected.values())
        best = min(t for t, v in expected.items() if round(v, 2) == top)
        assert [t for t in profit.CURVE_THRESHOLDS if got[(model, t)]["best"]] == [best]
    assert got[("m", 0.15)]["targeted"] == 3 and got[("m", 0.2)]["targeted"] == 2


def test_monthly_churn_rate_by_segment(spark):
    # id 3 churned without movements (ignored); id 4 has no valid label (ignored).
    people = spark.createDataFrame([
        (1, 0, 0, dt.date(2023, 10, 15)), (2, 1, 1, dt.date(2023, 9, 1)),
        (3, 1, 1, dt.date(2023, 1, 1)), (4, 0, None, dt.date(2023, 9, 1)),
    ], "customer_id long, segment int, exited int, opened_on date")
    moves = spark.createDataFrame([(2, dt.datetime(2023, 11, 20, 12)), (2, dt.datetime(2023, 10, 2, 8))],
                                  "customer_id long, booked_at timestamp")
    out = churn_rates.monthly_churn_rate(people, moves, start="2023-09-01", end="2023-12-01", by=["segment"])
    got = sorted(rows(out, "segment", "month", "at_risk", "leavers", "churn_rate"))
    m = [dt.date(2023, k, 1) for k in (9, 10, 11, 12)]
    assert got == [
        (0, m[0], 0, 0, None), (0, m[1], 1, 0, 0.0), (0, m[2], 1, 0, 0.0), (0, m[3], 1, 0, 0.0),
        (1, m[0], 1, 0, 0.0), (1, m[1], 1, 0, 0.0), (1, m[2], 1, 1, 1.0), (1, m[3], 0, 0, None),
    ]


def test_geography_flags_ignore_case_and_space(spark):
    df = spark.createDataFrame([(" france ",), ("SPAIN",), (None,), ("Italy",)], "geography string")
    got = rows(df.select(*customers.geography_flags(F.col("geography"))), "geo_france", "geo_germany", "geo_spain")
    assert got == [(1, 0, 0), (0, 0, 1), (0, 0, 0), (0, 0, 0)]


@pytest.mark.parametrize("m", [10, 30, 78, 434])
def test_split_sizes_round_half_up(spark, m):
    df = spark.createDataFrame([(i, 1) for i in range(m)], "customer_id long, exited int")
    got = {r["split"]: r["count"] for r in sampling.stratified_split(df).groupBy("split").count().collect()}
    test, val = (20 * m + 50) // 100, (15 * m + 50) // 100
    assert got.get("test", 0) == test and got.get("validation", 0) == val and got.get("train", 0) == m - test - val
