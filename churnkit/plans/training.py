"""End-to-end churn model training, saved models, and the queries that use them.

``train_churn_models`` runs the whole chain on a folder of tables:

1. current customers -> feature table -> stored stratified split;
2. z-scores fitted on the training split;
3. SMOTE on the training rows (synthetic rows inherit the parent's segment);
4. segments from the stored centroids; eligibility and routing;
5. global models: logistic, random forest, boosted trees;
6. one boosted expert per eligible segment;
7. monthly panel -> last-12-month sequences (synthetic rows inherit the
   sequence of their nearest real training row) -> normalised -> LSTM,
   global and per eligible segment;
8. the mixture: each row's routed tree expert and sequence expert, 50/50.

Independent fits run concurrently (Spark schedules jobs from several
threads), every fit is distributed, and the trained models, statistics
and routing are saved below the shared folder, each run in a folder of its
own. A run fits all models or only those that a report reads. Reports,
explanations and robustness use the latest run over the tables as they are
now, and train if there is none. Scoring uses the latest run, however old, on
today's customers.
"""

from __future__ import annotations

import hashlib
import json
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

import numpy as np
from pyspark.errors import AnalysisException
from pyspark.ml.classification import GBTClassificationModel, LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnkit.operators import evaluation
from churnkit.operators import models as mdl
from churnkit.operators import segments as seg
from churnkit.operators.customers import MODEL_FEATURES, customer_features
from churnkit.operators.drift import adwin_alarms, grade_scenarios, page_hinkley_alarms, perturb_abrupt, perturb_gradual
from churnkit.operators.explain import mean_abs_importance, shap_values as tree_shap
from churnkit.operators.neighbours import knn_join
from churnkit.operators.panel import attach_sequences, last_sequences, monthly_panel, panel_indicators
from churnkit.operators.sampling import apply_standardizer, fit_standardizer, smote, unstandardize
from churnkit.operators.sequence_model import fit_sequence_model as train_lstm, normalize_sequences, score_sequences
from churnkit.plans.inputs import current, last_run, record_run, stored_split, tables_version
from churnkit.session import cut_lineage, output_path, run_path
from churnkit.sources import tables
from churnkit.sources.sinks import write_and_reload

Z = [f"z_{c}" for c in MODEL_FEATURES]
#: Boosting rounds and optimiser steps are many short jobs; this many fits side by side keep the cluster busy between them.
CONCURRENT_FITS = 12
TRAINED_ON = ("bank_customers", "card_transactions", "segment_centroids")
MODELS = ("logistic", "forest", "boosted", "sequence", "mixture")
#: What a run can fit: the global models, and the tree and sequence experts of the segments.
FITTED = ("logistic", "forest", "boosted", "experts", "sequence", "sequence_experts")
SETTINGS = {"boost_rounds": 200, "forest_trees": 200, "forest_depth": 30, "epochs": 25, "seed": 42, "version": 4}


def run_list(spark: SparkSession, tables_dir: str, settings: dict = SETTINGS, fitted=FITTED) -> str:
    """The table that lists the finished runs on a folder that fitted these models: path, tables_version, finished_at."""
    left_out = [name for name in FITTED if name not in fitted]
    key = hashlib.md5(json.dumps([tables_dir, settings, *left_out], sort_keys=True).encode()).hexdigest()[:16]
    return output_path(spark, "models", key)


def prepared(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """``(z, stats)``: z-scored feature rows of every split, and the training statistics."""
    feats = customer_features(current(spark, tables_dir))
    rows = feats.join(stored_split(spark, tables_dir).select("customer_id", "split"), "customer_id")
    stats = fit_standardizer(rows, list(MODEL_FEATURES), fit_on=F.col("split") == "train")
    z = apply_standardizer(rows, stats, list(MODEL_FEATURES), keep=["customer_id", "split", "exited"])
    # Oversampling, neighbour search and fitting read z many times over; start them from written rows.
    return cut_lineage(z), stats


def segments_of(spark: SparkSession, tables_dir: str, rows: DataFrame) -> DataFrame:
    """Segment of rows in raw units by the stored centroids, on the scale of all current customers."""
    centers = seg.centroid_matrix(tables.segment_centroids(spark, tables_dir))
    cols = list(seg.SEGMENT_FEATURES)
    stats = fit_standardizer(customer_features(current(spark, tables_dir)), cols)
    return seg.assign_segment(apply_standardizer(rows, stats, cols, keep=["customer_id"]), centers).select("customer_id", "segment")


def stored_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segment of every customer by the stored centroids."""
    return segments_of(spark, tables_dir, customer_features(current(spark, tables_dir)))


def sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last-12-month indicator sequences of every current customer."""
    panel = monthly_panel(current(spark, tables_dir), tables.card_transactions(spark, tables_dir))
    return last_sequences(panel_indicators(panel)).select("customer_id", "sequence")


def inherit_sequences(train: DataFrame, seqs: DataFrame) -> DataFrame:
    """Sequences for training rows: real rows their own, synthetic rows their nearest real row's."""
    real = train.where(~F.col("is_synthetic"))
    synth = train.where(F.col("is_synthetic"))
    donors = knn_join(synth, real, Z, 1, left_id="customer_id", right_id="customer_id")
    donated = donors.select(F.col("customer_id").alias("heir"), F.col("neighbour_id").alias("customer_id"))
    donor_seq = attach_sequences(donated, seqs).select(F.col("heir").alias("customer_id"), "sequence")
    own = attach_sequences(real.select("customer_id"), seqs)
    return own.unionByName(donor_seq.select("customer_id", "sequence"))


def _routing_rows(eligibility: DataFrame) -> list:
    return [r.asDict() for r in seg.route_experts(eligibility).collect()]


def train_churn_models(spark: SparkSession, tables_dir: str, settings: dict = SETTINGS, fitted=FITTED) -> str:
    """Train models on the tables as they are now and save the run in a folder of its own; returns that folder.

    ``fitted`` names the models, all of them unless told otherwise; without any, the run holds the scaled rows.
    """
    path, version = run_path(spark, "models"), tables_version(spark, tables_dir, TRAINED_ON)
    z, stats = prepared(spark, tables_dir)
    z = write_and_reload(z, f"{path}/rows")
    write_and_reload(stats, f"{path}/stats")
    if fitted:
        _fit_models(spark, tables_dir, path, z, settings, fitted)
    record_run(spark, run_list(spark, tables_dir, settings, fitted), path, version)
    return path


def _fit_models(spark: SparkSession, tables_dir: str, path: str, z: DataFrame, settings: dict, fitted) -> None:
    """Oversample the training rows, route the experts, and fit and save the named models below ``path``."""
    seed = settings["seed"]
    segs = stored_segments(spark, tables_dir)
    train = smote(z.where(F.col("split") == "train"), Z, seed=seed)
    train = train.join(segs, "customer_id", "left").join(
        segs.select(F.col("customer_id").alias("parent_id"), F.col("segment").alias("_ps")), "parent_id", "left"
    ).withColumn("segment", F.coalesce("segment", "_ps")).drop("_ps")
    train = write_and_reload(train, f"{path}/train")
    eligibility = seg.segment_eligibility(z.join(segs, "customer_id"), z.select("customer_id", "split"))
    eligibility = write_and_reload(eligibility, f"{path}/eligibility")
    routing = _routing_rows(eligibility)
    spark.createDataFrame(routing).write.mode("overwrite").parquet(f"{path}/routing")

    if {"sequence", "sequence_experts"} & set(fitted):
        seqs = sequences(spark, tables_dir)
        train_seq = inherit_sequences(train, seqs).join(train.select("customer_id", "exited", "segment"), "customer_id")
        train_seq = write_and_reload(train_seq, f"{path}/train_sequences")
        normed = normalize_sequences(train_seq, F.lit(True))

    def tree_job(name):
        if name == "logistic":
            m = mdl.fit_logistic(train, Z)
        elif name == "forest":
            parts = mdl.fit_forest_parts(train, Z, f"{path}/forest", trees=settings["forest_trees"], max_depth=settings["forest_depth"], seed=seed)
            spark.createDataFrame([(p,) for p in parts], "path string").write.mode("overwrite").parquet(f"{path}/forest_parts")
            return name
        elif name == "boosted":
            m = mdl.fit_boosted(train, Z, rounds=settings["boost_rounds"], seed=seed)
        else:
            segment = int(name.split(":")[1])
            m = mdl.fit_boosted(train.where(F.col("segment") == segment), Z, rounds=settings["boost_rounds"], weighted=False,
                                subsample=0.8, feature_share="0.8", seed=seed)
        m.write().overwrite().save(f"{path}/{name.replace(':', '_')}")
        return name

    def seq_job(name):
        rows = normed if name == "sequence" else normed.where(F.col("segment") == int(name.split(":")[1]))
        w = train_lstm(rows, epochs=settings["epochs"], seed=seed)
        spark.createDataFrame([(name, w.tolist())], "name string, weights array<double>").write.mode("overwrite").parquet(
            f"{path}/{name.replace(':', '_')}_lstm")
        return name

    jobs = [(tree_job, n) for n in ("logistic", "forest", "boosted") if n in fitted]
    jobs += [(tree_job, f"expert:{r['segment']}") for r in routing if r["kind"] == "tree" and r["own"] and "experts" in fitted]
    jobs += [(seq_job, "sequence")] if "sequence" in fitted else []
    jobs += [(seq_job, f"seq_expert:{r['segment']}") for r in routing if r["kind"] == "sequence" and r["own"] and "sequence_experts" in fitted]
    with ThreadPoolExecutor(max_workers=CONCURRENT_FITS) as pool:
        list(pool.map(lambda j: j[0](j[1]), jobs))


def latest_run(spark: SparkSession, tables_dir: str, settings: dict = SETTINGS, any_version: bool = False, fitted=FITTED) -> str:
    """Folder of the latest run over the tables as they are now, or over any earlier state of them; trains if there is none.

    A run that fitted all models serves every report; the next choice is one that fitted just the named ones.
    """
    version = None if any_version else tables_version(spark, tables_dir, TRAINED_ON)
    for models in (FITTED, fitted):
        if path := last_run(spark, run_list(spark, tables_dir, settings, models), version):
            return path
    return train_churn_models(spark, tables_dir, settings, fitted)


class Trained:
    """Artefacts of a training run, each loaded when it is first used."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self.rows = spark.read.parquet(f"{path}/rows")
        self.stats = spark.read.parquet(f"{path}/stats")

    @cached_property
    def train(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/train")

    @cached_property
    def train_sequences(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/train_sequences")

    @cached_property
    def routing(self) -> list[dict]:
        return [r.asDict() for r in self.spark.read.parquet(f"{self.path}/routing").collect()]

    @cached_property
    def logistic(self) -> LogisticRegressionModel:
        return LogisticRegressionModel.load(f"{self.path}/logistic")

    @cached_property
    def forest(self) -> list[str]:
        return sorted(r["path"] for r in self.spark.read.parquet(f"{self.path}/forest_parts").collect())

    @cached_property
    def boosted(self) -> GBTClassificationModel:
        return GBTClassificationModel.load(f"{self.path}/boosted")

    @cached_property
    def experts(self) -> dict[int, GBTClassificationModel]:
        return {s: GBTClassificationModel.load(f"{self.path}/expert_{s}") for s in self._owners("tree")}

    @cached_property
    def lstm(self) -> np.ndarray:
        return self._weights("sequence")

    @cached_property
    def seq_experts(self) -> dict[int, np.ndarray]:
        return {s: self._weights(f"seq_expert_{s}") for s in self._owners("sequence")}

    def _owners(self, kind: str) -> list[int]:
        return [int(r["segment"]) for r in self.routing if r["kind"] == kind and r["own"]]

    def _weights(self, name: str) -> np.ndarray:
        return np.asarray(self.spark.read.parquet(f"{self.path}/{name}_lstm").head()["weights"])

    def sequence_scores(self, rows: DataFrame, seqs: DataFrame) -> DataFrame:
        """Routed sequence-expert score of each row (global LSTM when no expert is routed)."""
        route = {int(r["segment"]): r["expert_segment"] for r in self.routing if r["kind"] == "sequence"}
        with_seq = attach_sequences(rows.select("customer_id", "split", "exited", "segment"), seqs)
        # Every expert reads these rows; without a written copy each would build the monthly panel anew.
        normed = cut_lineage(_normalize_like(with_seq, self.train_sequences))
        parts = []
        for expert in set(route.values()) | {None}:
            members = [s for s, e in route.items() if e == expert]
            chosen = F.col("segment").isin(members)
            if expert is None:
                chosen = chosen | F.col("segment").isNull() | ~F.col("segment").isin(list(route))
            weights = self.lstm if expert is None else self.seq_experts[int(expert)]
            parts.append(score_sequences(normed.where(chosen), weights, keep=("customer_id", "split", "exited")))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def tree_scores(self, rows: DataFrame) -> DataFrame:
        return mdl.expert_scores(rows, self.experts, self.routing, self.boosted, Z)

    def all_scores(self, rows: DataFrame, seqs: DataFrame) -> DataFrame:
        """Long score table of the five models for ``rows`` (z columns, split, exited, segment)."""
        keep = ("customer_id", "split", "exited")
        base = [mdl.score_rows(self.logistic, rows, Z, "logistic", keep), mdl.score_forest(self.forest, rows, Z, "forest", keep),
                mdl.score_rows(self.boosted, rows, Z, "boosted", keep)]
        # Read twice: as a model of its own and within the mixture.
        seq = cut_lineage(self.sequence_scores(rows, seqs))
        mix = mdl.blend(self.tree_scores(rows), seq)
        out = base[0]
        for p in base[1:] + [seq, mix]:
            out = out.unionByName(p.select(*out.columns))
        return out


def _normalize_like(rows: DataFrame, fit_rows: DataFrame) -> DataFrame:
    """Sequences of ``rows`` z-scored with the statistics of ``fit_rows``; other columns stay."""
    tagged = rows.withColumn("_fit", F.lit(False)).unionByName(fit_rows.select("sequence", F.lit(True).alias("_fit")), allowMissingColumns=True)
    return normalize_sequences(tagged, F.col("_fit")).where(~F.col("_fit")).drop("_fit")


def load(spark: SparkSession, tables_dir: str, fitted=FITTED) -> Trained:
    """The latest models, with the customers of the tables as they are now in their split and on the scale of training."""
    t = Trained(spark, latest_run(spark, tables_dir, fitted=fitted))
    rows = customer_features(current(spark, tables_dir)).join(stored_split(spark, tables_dir).select("customer_id", "split"), "customer_id")
    t.rows = apply_standardizer(rows, t.stats, list(MODEL_FEATURES), keep=["customer_id", "split", "exited"])
    return t


def _evaluated(scores: DataFrame) -> DataFrame:
    # Each metric reads the scores; they are computed once.
    lab = cut_lineage(scores.withColumnRenamed("exited", "label"))
    return evaluation.compare_models(lab, ("model_name", "split"), 0.5)


def _segmented(t: Trained, spark: SparkSession, tables_dir: str) -> DataFrame:
    return t.rows.join(stored_segments(spark, tables_dir), "customer_id", "left")


# ------------------------------------------------------------------ queries

def train_churn_models_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train everything anew, save the models, and report each model on validation and test."""
    t = Trained(spark, train_churn_models(spark, tables_dir))
    rows = _segmented(t, spark, tables_dir).where(F.col("split") != "train")
    return _evaluated(t.all_scores(rows, sequences(spark, tables_dir)))


def _single(spark, tables_dir, attr: str, name: str) -> DataFrame:
    t = load(spark, tables_dir, (attr,))
    model = getattr(t, attr)
    return _evaluated(mdl.score_rows(model, t.rows, Z, name))


def fit_logistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logistic baseline (C = 1, up to 1,000 iterations): metrics per split."""
    return _single(spark, tables_dir, "logistic", "logistic")


def fit_random_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Random-forest baseline (200 trees, square-root features): metrics per split."""
    t = load(spark, tables_dir, ("forest",))
    return _evaluated(mdl.score_forest(t.forest, t.rows, Z))


def fit_boosted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Global boosted trees (200 rounds, depth 5, rate 0.05, class weight): metrics per split."""
    return _single(spark, tables_dir, "boosted", "boosted")


def fit_segment_experts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One boosted expert per eligible segment: metrics of each on its own segment per split."""
    t = load(spark, tables_dir, ("experts",))
    rows = _segmented(t, spark, tables_dir)
    parts = [mdl.score_rows(m, rows.where(F.col("segment") == s), Z, f"expert_{s}") for s, m in t.experts.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return _evaluated(out)


def fit_sequence_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Global LSTM and segment experts: metrics per split of the routed sequence scores."""
    t = load(spark, tables_dir, ("sequence", "sequence_experts"))
    rows = _segmented(t, spark, tables_dir)
    return _evaluated(t.sequence_scores(rows, sequences(spark, tables_dir)))


def score_sequences_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Churn probability of every customer from its sequence (global LSTM)."""
    t = load(spark, tables_dir, ("sequence",))
    seqs = sequences(spark, tables_dir)
    rows = attach_sequences(t.rows.select("customer_id", "split", "exited"), seqs)
    normed = cut_lineage(_normalize_like(rows, t.train_sequences))
    return score_sequences(normed, t.lstm, keep=("customer_id", "split", "exited"))


def mixture_predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's routed tree and sequence expert scores blended half and half."""
    t = load(spark, tables_dir, ("boosted", "experts", "sequence", "sequence_experts"))
    rows = _segmented(t, spark, tables_dir)
    tree = t.tree_scores(rows).select("customer_id", "split", "exited", F.col("score").alias("tree_score"))
    seq = t.sequence_scores(rows, sequences(spark, tables_dir)).select("customer_id", F.col("score").alias("sequence_score"))
    out = tree.join(seq, "customer_id", "left")
    return out.withColumn("score", F.lit(0.5) * F.col("tree_score") + F.lit(0.5) * F.coalesce("sequence_score", "tree_score"))


def expert_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """AUC of each tree and sequence expert on its segment's validation rows, or on all of them without local validation."""
    t = load(spark, tables_dir, ("experts", "sequence_experts"))
    rows = _segmented(t, spark, tables_dir).where(F.col("split") == "validation")
    normed = cut_lineage(_normalize_like(attach_sequences(rows, sequences(spark, tables_dir)), t.train_sequences))
    local = {r["segment"]: bool(r["local_val_ok"]) for r in spark.read.parquet(f"{t.path}/eligibility").collect()}
    out = spark.createDataFrame([], "kind string, segment int, local boolean, label int, score double")
    for kind, experts, source in (("tree", t.experts, rows), ("sequence", t.seq_experts, normed)):
        for s, model in experts.items():
            chunk = source.where(F.col("segment") == s) if local.get(s) else source
            scored = mdl.score_rows(model, chunk, Z, kind) if kind == "tree" else score_sequences(chunk, model, keep=("exited",))
            out = out.union(scored.select(F.lit(kind), F.lit(s), F.lit(local.get(s, False)), "exited", "score"))
    return evaluation.roc_auc(out, ("kind", "segment", "local"))


def score_current_customers(spark: SparkSession, tables_dir: str, t: Trained) -> DataFrame:
    """One row per current customer and model: customer_id, segment, model_name and score.

    Features come from the tables as they are now, scaled as in training.
    Customers with a missing feature have a null segment and null scores.
    """
    customers = current(spark, tables_dir)
    known = customer_features(customers, labelled=False)
    segs = segments_of(spark, tables_dir, known)
    rows = apply_standardizer(known, t.stats, list(MODEL_FEATURES), keep=["customer_id", "exited"]).withColumn("split", F.lit("current"))
    scores = t.all_scores(rows.join(segs, "customer_id"), sequences(spark, tables_dir)).select("customer_id", "model_name", "score")
    wanted = customers.select("customer_id", F.explode(F.array(*map(F.lit, MODELS))).alias("model_name"))
    return wanted.join(segs, "customer_id", "left").join(scores, ["customer_id", "model_name"], "left")


def append_scores(scores: DataFrame, log: str) -> DataFrame:
    """Append a run to the score log at ``log``, numbered on from its last score_id; returns the written rows."""
    spark = scores.sparkSession
    try:
        last = spark.read.parquet(log).agg(F.max("score_id")).first()[0] or 0
    except AnalysisException:
        last = 0
    scores.select(
        (F.monotonically_increasing_id() + F.lit(last + 1)).alias("score_id"), F.current_date().alias("run_date"), "model_name",
        F.lit("v1.0").alias("model_version"), "customer_id", F.current_timestamp().alias("scored_at"),
        F.round("score", 3).alias("score"), "segment",
    ).write.mode("append").parquet(log)
    return spark.read.parquet(log).where(F.col("score_id") > last)


def batch_scoring_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every current customer with the latest saved models and append the run to the folder's score log."""
    t = Trained(spark, latest_run(spark, tables_dir, any_version=True))
    return append_scores(score_current_customers(spark, tables_dir, t), f"{run_list(spark, tables_dir)}-scores")


def gain_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 15 features with the greatest split-gain importance in the boosted model."""
    t = load(spark, tables_dir, ("boosted",))
    top = mdl.gain_importance(t.boosted, Z, 15)
    return spark.createDataFrame([(i + 1, f, v) for i, (f, v) in enumerate(top)], "rank int, feature string, importance double")


def shap_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-customer, per-feature contributions of the boosted model to its log-odds, whole table."""
    t = load(spark, tables_dir, ("boosted",))
    return tree_shap(t.rows, t.boosted, Z, f"{t.path}/boosted_trees")


def shap_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 15 features with the greatest mean absolute contribution."""
    return mean_abs_importance(shap_values(spark, tables_dir), 15)


def held_out_rows(t: Trained) -> DataFrame:
    return t.rows.where(F.col("split") == "test")


def perturb_abrupt_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test rows with abrupt noise (0.30 sd) from the middle row on."""
    t = load(spark, tables_dir, ())
    return perturb_abrupt(held_out_rows(t), Z, "customer_id")


def perturb_gradual_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test rows with noise ramping to 0.20 sd over a window from one third of the rows."""
    t = load(spark, tables_dir, ())
    return perturb_gradual(held_out_rows(t), Z, "customer_id")


def drift_robustness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test AUC of each model before and after abrupt perturbation, and R = 1 - drop / before."""
    t = load(spark, tables_dir)
    segs = stored_segments(spark, tables_dir)
    seqs = cut_lineage(sequences(spark, tables_dir))
    stable = held_out_rows(t).join(segs, "customer_id", "left")
    drifted = cut_lineage(perturb_abrupt(held_out_rows(t), Z, "customer_id").drop("seq", "perturbed"))
    # Drifted rows keep their sequences and are assigned to segments anew by their drifted features.
    drifted = drifted.join(segments_of(spark, tables_dir, unstandardize(drifted, t.stats, MODEL_FEATURES)), "customer_id")
    before = evaluation.roc_auc(t.all_scores(stable, seqs).withColumnRenamed("exited", "label"), ["model_name"])
    after = evaluation.roc_auc(t.all_scores(drifted, seqs).withColumnRenamed("exited", "label"), ["model_name"])
    both = before.select("model_name", F.col("auc").alias("before")).join(after.select("model_name", F.col("auc").alias("after")), "model_name")
    r = F.when(F.col("before") > 0, F.round(1 - (F.col("before") - F.col("after")) / F.col("before"), 4))
    return both.select("model_name", "before", "after", (F.col("before") - F.col("after")).alias("drop"), r.alias("r"))


def drift_scenarios_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well each detector finds an abrupt and a gradual change of the test customers in the boosted model's errors."""
    t = load(spark, tables_dir, ("boosted",))
    rows = held_out_rows(t)
    parts = []
    for scenario, perturb, share in (("abrupt", perturb_abrupt, 2), ("gradual", perturb_gradual, 3)):
        scored = mdl.score_rows(t.boosted, perturb(rows, Z, "customer_id"), Z, scenario, keep=("seq", "exited"))
        error = ((F.col("score") >= 0.5).cast("int") != F.col("exited")).cast("int")
        parts.append(scored.select(F.col("model_name").alias("scenario"), "seq", error.alias("error"), F.lit(share).alias("share")))
    errors = parts[0].union(parts[1])
    # Both detectors and the grading read the scored rows.
    errors = cut_lineage(errors.withColumn("change_at", F.floor(F.count(F.lit(1)).over(Window.partitionBy("scenario")) / F.col("share"))))
    found = adwin_alarms(errors, "scenario", keep=()).withColumn("detector", F.lit("adwin")).union(
        page_hinkley_alarms(errors, "scenario", keep=()).withColumn("detector", F.lit("page_hinkley")))
    return grade_scenarios(errors, found)


def smote_oversample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scaled training rows with synthetic churners added until the classes are equal."""
    z, _ = prepared(spark, tables_dir)
    return smote(z.where(F.col("split") == "train"), Z)


def inherit_sequences_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sequences of the oversampled training rows, synthetic rows taking their nearest real row's."""
    z, _ = prepared(spark, tables_dir)
    train = smote(z.where(F.col("split") == "train"), Z)
    return inherit_sequences(train, sequences(spark, tables_dir))


def normalize_sequences_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All customers' sequences z-scored with statistics of the (oversampled) training sequences."""
    z, _ = prepared(spark, tables_dir)
    train = smote(z.where(F.col("split") == "train"), Z)
    # Both the statistics and the scaled rows read them; the monthly panel is built once.
    seqs = cut_lineage(sequences(spark, tables_dir))
    fit_rows = inherit_sequences(train, seqs)
    rows = attach_sequences(z.select("customer_id", "split", "exited"), seqs)
    return _normalize_like(rows, fit_rows)
