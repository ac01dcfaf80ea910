"""Training and scoring follow the tables: new data gives new models, and every customer gets a score row.

Few trees and epochs keep the fits short; the code is that of the full jobs.
"""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from comparison import tables_dir

from churnkit.plans import training
from churnkit.plans.inputs import current
from churnkit.sources import tables

SMALL = {"boost_rounds": 2, "forest_trees": 2, "forest_depth": 3, "epochs": 1, "seed": 42, "version": 3}
USED = ("bank_customers", "card_transactions", "segment_centroids")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    copy = str(tmp_path_factory.mktemp("bank"))
    for name in USED:
        spark.read.parquet(tables.table_path(tables_dir("sf0.001"), name)).write.parquet(tables.table_path(copy, name))
    return copy


@pytest.fixture(scope="module")
def trained(spark, folder):
    return training.Trained(spark, training.train_churn_models(spark, folder, SMALL))


def test_every_current_customer_gets_one_numbered_row_per_model(spark, folder, trained, tmp_path):
    log = str(tmp_path / "log")
    first = training.append_scores(training.score_current_customers(spark, folder, trained), log)
    second = training.append_scores(first.drop("score_id"), log)
    customers = current(spark, folder).count()
    assert first.count() == second.count() == customers * len(training.MODELS)
    assert first.select("customer_id", "model_name").distinct().count() == first.count()
    assert first.union(second).select("score_id").distinct().count() == 2 * first.count()
    complete = training.customer_features(current(spark, folder), labelled=False).select("customer_id")
    trees = first.where(F.col("model_name") == "boosted")
    assert trees.join(complete, "customer_id", "left_semi").where("score IS NULL OR segment IS NULL").count() == 0
    assert trees.join(complete, "customer_id", "left_anti").where("score IS NOT NULL").count() == 0


def test_segments_follow_the_features(spark, folder, trained):
    back = training.unstandardize(trained.rows, trained.stats, training.MODEL_FEATURES)
    again = training.segments_of(spark, folder, back)
    stored = training.stored_segments(spark, folder)
    assert again.exceptAll(stored).count() == 0
    older = training.segments_of(spark, folder, back.withColumn("age", F.col("age") + 40))
    assert older.exceptAll(stored).count() > 0


def test_each_expert_is_validated_once(spark, folder, trained, monkeypatch):
    monkeypatch.setattr(training, "load", lambda *_: trained)
    found = training.expert_validation(spark, folder).collect()
    experts = [("tree", s) for s in trained.experts] + [("sequence", s) for s in trained.seq_experts]
    assert sorted((r["kind"], r["segment"]) for r in found) == sorted(experts)
    assert all(r["auc"] is None or 0 <= r["auc"] <= 1 for r in found)
    sizes = {(r["segment"], r["split"]): r["count"] for r in training._segmented(trained, spark, folder).groupBy("segment", "split").count().collect()}
    for r in found:
        if r["local"]:
            assert r["positives"] + r["negatives"] <= sizes[r["segment"], "validation"]


def test_sequence_scores_read_the_given_sequences_once(spark, folder, trained):
    """However many experts score the rows, the sequences are computed once for each customer."""
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    seqs = spark.createDataFrame(training.sequences(spark, folder).collect(), "customer_id long, sequence array<array<double>>")
    rows = training._segmented(trained, spark, folder)
    scored = trained.sequence_scores(rows, seqs.mapInArrow(count, seqs.schema))
    assert scored.count() == rows.count() and seen.value == seqs.count()


def test_robustness_compares_the_same_rows(spark, folder, trained, monkeypatch):
    monkeypatch.setattr(training, "load", lambda *_: trained)
    found = training.drift_robustness(spark, folder).collect()
    assert sorted(r["model_name"] for r in found) == sorted(training.MODELS)
    for r in found:
        assert r["r"] == pytest.approx(1 - (r["before"] - r["after"]) / r["before"], abs=1e-4)
    # The sequence model reads no customer features; only its routing can change.
    assert {r["model_name"] for r in found if r["before"] != r["after"]} & {"logistic", "forest", "boosted"}


def test_scenarios_are_graded_by_their_own_errors(spark, folder, trained, monkeypatch):
    monkeypatch.setattr(training, "load", lambda *_: trained)
    found = {(r["scenario"], r["detector"]): r for r in training.drift_scenarios_job(spark, folder).collect()}
    n = trained.rows.where("split = 'test'").count()
    assert sorted(found) == [(s, d) for s in ("abrupt", "gradual") for d in ("adwin", "page_hinkley")]
    for (scenario, _), r in found.items():
        assert (r["rows"], r["change_at"], r["tolerance"]) == (n, n // (2 if scenario == "abrupt" else 3), max(3, n // 20))
        assert (r["true_alarms"] > 0) == (r["delay"] is not None and r["delay"] <= r["tolerance"])


def test_changed_tables_call_for_a_new_run(spark, folder, trained, monkeypatch):
    assert training.latest_run(spark, folder, SMALL) == trained.path
    rows = spark.read.parquet(tables.table_path(folder, "segment_centroids")).limit(0)
    rows.write.mode("append").parquet(tables.table_path(folder, "segment_centroids"))
    monkeypatch.setattr(training, "train_churn_models", lambda *_: "new run")
    assert training.latest_run(spark, folder, SMALL) == "new run"
    assert training.latest_run(spark, folder, SMALL, any_version=True) == trained.path


def test_model_reports_read_the_current_tables_and_the_stored_split(spark, folder, trained, monkeypatch):
    monkeypatch.setattr(training, "latest_run", lambda *_, **__: trained.path)
    rows = training.load(spark, folder).rows
    assert rows.select("customer_id", "split").exceptAll(trained.rows.select("customer_id", "split")).count() == 0
    assert rows.count() == trained.rows.count() > 0
    assert any(tables.table_path(folder, "bank_customers") in path for path in rows.inputFiles())
    first, again = (training.stored_split(spark, folder).inputFiles() for _ in range(2))
    assert sorted(first) == sorted(again)


#: The models that a report reads, by the names of their files. No segment of the small tables can train a sequence expert.
READS = {
    "fit_logistic": {"logistic"},
    "expert_validation": {"expert"},
    "mixture_predict": {"boosted", "expert", "sequence"},
    "score_sequences_query": {"sequence"},
    "fit_sequence_model": {"sequence"},
    "fit_segment_experts": {"expert"},
    "perturb_abrupt_query": set(),
    "perturb_gradual_query": set(),
    "drift_scenarios_job": {"boosted"},
    "shap_importance": {"boosted"},
    "shap_values": {"boosted"},
    "gain_importance": {"boosted"},
    "fit_boosted": {"boosted"},
}


@pytest.mark.parametrize("report", READS)
def test_a_report_trains_only_the_models_it_reads(spark, folder, monkeypatch, report):
    for name, value in {**SMALL, "version": "reports"}.items():
        monkeypatch.setitem(training.SETTINGS, name, value)
    runs = []
    monkeypatch.setattr(training, "record_run", lambda spark, runs_list, path, version: runs.append(path))
    assert getattr(training, report)(spark, folder).count() > 0
    fitted = {re.sub(r"_\d+(_lstm)?$|_lstm$", "", name) for name in os.listdir(runs[0])}
    assert fitted - {"rows", "stats", "train", "eligibility", "routing", "train_sequences", "forest_parts", "boosted_trees"} == READS[report]
