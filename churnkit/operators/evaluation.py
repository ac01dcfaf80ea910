"""Model evaluation over a long score table.

Every function here reads labelled scores: one row per scored customer
with ``score`` and a 0/1 ``label``, plus grouping columns such as
``model_name`` and ``run_date``. Nothing depends on how the scores were
made, so logged scores and freshly computed ones are evaluated alike.

Exact AUC, ROC points and DeLong placements all come from per-(group,
score) class counts: the rows collapse to one row per distinct score
before any ordering, and the remaining ordering runs through
:func:`churnkit.functions.ordering.running_total`, so no group is sorted
by a single task.
"""

from __future__ import annotations

import zlib
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnkit.functions.ordering import running_total
from churnkit.functions.stats import z_two_sided_p


def labelled_scores(scores: DataFrame, current: DataFrame) -> DataFrame:
    """Scores with a non-null value joined to the current customer's 0/1 label."""
    labels = current.select("customer_id", F.col("exited").alias("label")).where(F.col("label").isin(0, 1))
    return scores.where(F.col("score").isNotNull()).join(labels, "customer_id")


def score_counts(labelled: DataFrame, group_cols) -> DataFrame:
    """Positives and negatives per group and distinct score."""
    return labelled.groupBy(*group_cols, "score").agg(
        F.sum((F.col("label") == 1).cast("long")).alias("pos"),
        F.sum((F.col("label") == 0).cast("long")).alias("neg"),
    )


def _counts_with_totals(counts: DataFrame, group_cols) -> DataFrame:
    """Adds ascending cumulative pos/neg/distinct counts and the group totals."""
    counts = counts.withColumn("one", F.lit(1).cast("long"))
    cum = running_total(counts, group_cols, ["score"], ["pos", "neg", "one"])
    totals = counts.groupBy(*group_cols).agg(
        F.sum("pos").alias("P"), F.sum("neg").alias("N"), F.count(F.lit(1)).alias("K")
    )
    return cum.join(totals, list(group_cols)) if group_cols else cum.crossJoin(F.broadcast(totals))


def auc_from_counts(counts: DataFrame, group_cols) -> DataFrame:
    """Exact AUC with ties as one half, from :func:`score_counts` rows."""
    group_cols = list(group_cols)
    cum = running_total(counts, group_cols, ["score"], ["neg"])
    part = F.col("pos") * ((F.col("cum_neg") - F.col("neg")) + F.lit(0.5) * F.col("neg"))
    out = cum.groupBy(*group_cols).agg(
        F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"), F.sum(part).alias("_u")
    )
    auc = F.when(
        (F.col("positives") > 0) & (F.col("negatives") > 0),
        F.col("_u") / (F.col("positives").cast("double") * F.col("negatives").cast("double")),
    )
    return out.select(*group_cols, "positives", "negatives", auc.alias("auc"))


def roc_auc(labelled: DataFrame, group_cols=("model_name", "run_date")) -> DataFrame:
    """Per group: positives, negatives and exact AUC (null without both classes)."""
    return auc_from_counts(score_counts(labelled, group_cols), group_cols)


def roc_curve(labelled: DataFrame, group_cols=("model_name", "run_date")) -> DataFrame:
    """ROC points per group: one per distinct threshold, descending, after (0, 0)."""
    group_cols = list(group_cols)
    full = _counts_with_totals(score_counts(labelled, group_cols), group_cols).where(
        (F.col("P") > 0) & (F.col("N") > 0)
    )
    points = full.select(
        *group_cols,
        (F.col("K") - F.col("cum_one") + 1).cast("int").alias("rank"),
        F.col("score").alias("threshold"),
        ((F.col("N") - F.col("cum_neg") + F.col("neg")) / F.col("N")).alias("fpr"),
        ((F.col("P") - F.col("cum_pos") + F.col("pos")) / F.col("P")).alias("tpr"),
    )
    origin = full.select(*group_cols).distinct().select(
        *group_cols, F.lit(0).alias("rank"), F.lit(None).cast("double").alias("threshold"),
        F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"),
    )
    return origin.unionByName(points)


def confusion_matrix(labelled: DataFrame, group_cols=("model_name", "run_date"), threshold: float = 0.5) -> DataFrame:
    """TN, FP, FN and TP per group when churn is predicted at ``score >= threshold``."""
    pred = F.col("score") >= F.lit(threshold)
    pos = F.col("label") == 1
    return labelled.groupBy(*group_cols).agg(
        F.count_if(~pos & ~pred).alias("tn"),
        F.count_if(~pos & pred).alias("fp"),
        F.count_if(pos & ~pred).alias("fn"),
        F.count_if(pos & pred).alias("tp"),
    )


def _ratio(num, den):
    return F.when(den > 0, num.cast("double") / den.cast("double")).otherwise(F.lit(0.0))


def precision_recall_f1(confusion: DataFrame) -> DataFrame:
    """Adds precision, recall and F1, each 0 when its denominator is 0."""
    p = _ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    r = _ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    out = confusion.withColumn("precision", p).withColumn("recall", r)
    return out.withColumn(
        "f1", F.when(F.col("precision") + F.col("recall") > 0,
                     F.lit(2.0) * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))).otherwise(F.lit(0.0))
    )


def compare_models(labelled: DataFrame, group_cols=("model_name", "run_date"), threshold: float = 0.5) -> DataFrame:
    """AUC, precision, recall and F1 per group, with the number of labelled rows."""
    group_cols = list(group_cols)
    auc = roc_auc(labelled, group_cols)
    prf = precision_recall_f1(confusion_matrix(labelled, group_cols, threshold))
    joined = auc.join(prf, group_cols)
    return joined.select(
        *group_cols, (F.col("positives") + F.col("negatives")).alias("rows"),
        "auc", "precision", "recall", "f1",
    )


def paired_scores(labelled: DataFrame, model_a: str, model_b: str, by=("run_date",)) -> DataFrame:
    """Rows scored by both models in the same group: ``by, customer_id, label, score_a, score_b``."""
    by = list(by)
    a = labelled.where(F.col("model_name") == model_a).select(*by, "customer_id", "label", F.col("score").alias("score_a"))
    b = labelled.where(F.col("model_name") == model_b).select(*by, "customer_id", F.col("score").alias("score_b"))
    return a.join(b, by + ["customer_id"])


def _placements(long: DataFrame, group_cols) -> DataFrame:
    """For each (group, score): placement of a positive and of a negative with that score."""
    counts = score_counts(long, group_cols)
    full = _counts_with_totals(counts, group_cols)
    # A positive's placement: share of negatives below plus half those tied.
    v = F.try_divide(F.col("cum_neg") - F.col("neg") + F.lit(0.5) * F.col("neg"), F.col("N"))
    # A negative's placement: share of positives above plus half those tied.
    w = F.try_divide(F.col("P") - F.col("cum_pos") + F.lit(0.5) * F.col("pos"), F.col("P"))
    return full.select(*group_cols, "score", v.alias("v_pos"), w.alias("w_neg"))


def delong_test(pairs: DataFrame, by=("run_date",), alpha: float = 0.001) -> DataFrame:
    """Paired DeLong test of AUC(a) - AUC(b) per group, from placement values.

    ``pairs`` has ``by, customer_id, label, score_a, score_b``.
    """
    by = list(by)
    # Both models' rows are read twice (placements, then lookup); keep them rather than recompute.
    long = pairs.select(*by, "customer_id", "label", F.lit("a").alias("_m"), F.col("score_a").alias("score")).unionByName(
        pairs.select(*by, "customer_id", "label", F.lit("b").alias("_m"), F.col("score_b").alias("score"))
    ).persist()
    grp = by + ["_m"]
    place = _placements(long, grp)
    placed = long.join(place, grp + ["score"]).select(
        *by, "customer_id", "label", "_m",
        F.when(F.col("label") == 1, F.col("v_pos")).otherwise(F.col("w_neg")).alias("p"),
    )
    per_row = placed.groupBy(*by, "customer_id", "label").agg(
        F.sum(F.when(F.col("_m") == "a", F.col("p"))).alias("pa"),
        F.sum(F.when(F.col("_m") == "b", F.col("p"))).alias("pb"),
    )
    pos = F.col("label") == 1
    d = F.col("pa") - F.col("pb")
    agg = per_row.groupBy(*by).agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count_if(pos).alias("P"), F.count_if(~pos).alias("N"),
        F.avg(F.when(pos, F.col("pa"))).alias("auc_a"),
        F.avg(F.when(pos, F.col("pb"))).alias("auc_b"),
        F.var_samp(F.when(pos, d)).alias("var_pos"),
        F.var_samp(F.when(~pos, d)).alias("var_neg"),
    )
    var = F.col("var_pos") / F.col("P") + F.col("var_neg") / F.col("N")
    z = (F.col("auc_a") - F.col("auc_b")) / F.sqrt(F.greatest(var, F.lit(1e-12)))
    out = agg.select(*by, "pairs", "auc_a", "auc_b", (F.lit(100.0) * (F.col("auc_a") - F.col("auc_b"))).alias("gap_points"), z.alias("z"))
    out = out.withColumn("p_value", z_two_sided_p(F.col("z")))
    return out.withColumn("significant", F.col("p_value") < F.lit(alpha))


#: Replicates drawn by one task.
REPLICATE_BLOCK = 50


def bootstrap_auc_gap(pairs: DataFrame, by=("run_date",), replicates: int = 2000, seed: int = 42, decimals: int = 3) -> DataFrame:
    """Class-stratified bootstrap of ``100 * (AUC(a) - AUC(b))`` on paired rows.

    Each replicate draws ``n_c`` rows with replacement from each class c of
    size ``n_c``, the same rows for both models. Rows of one class with equal
    scores are interchangeable, so they first collapse to one row with a
    count; scores have ``decimals`` places, which bounds the number of such
    rows whatever the size of the table. A replicate is then a multinomial
    draw over the counts. Blocks of replicates are spread over the tasks.
    """
    by = list(by)
    scores = [F.round(c, decimals).alias(c) for c in ("score_a", "score_b")]
    counted = pairs.select(*by, "label", *scores).groupBy(*by, "label", "score_a", "score_b").agg(F.count(F.lit(1)).alias("n"))
    blocks = -(-replicates // REPLICATE_BLOCK)
    dealt = counted.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def draw(cells: pd.DataFrame) -> pd.DataFrame:
        cells = cells.sort_values(["label", "score_a", "score_b"])
        block = int(cells["block"].iloc[0])
        size = min(REPLICATE_BLOCK, replicates - block * REPLICATE_BLOCK)
        group = cells[by].iloc[[0] * size].reset_index(drop=True)
        classes = [np.flatnonzero(cells["label"] == c) for c in (0, 1)]
        counts = [cells["n"].to_numpy()[c] for c in classes]
        if not (len(classes[0]) and len(classes[1])):
            return group.assign(gap=np.nan)
        ranks = [np.unique(cells[c], return_inverse=True)[1] for c in ("score_a", "score_b")]
        rng = np.random.default_rng([seed, block, zlib.crc32(str(cells[by].iloc[0].tolist()).encode())])
        gaps = []
        for _ in range(size):
            drawn = [rng.multinomial(n.sum(), n / n.sum()) for n in counts]
            wins = []
            for rank in ranks:
                negatives, positives = (np.bincount(rank[c], w, rank.max() + 1) for c, w in zip(classes, drawn))
                wins.append((positives * (np.cumsum(negatives) - negatives / 2)).sum())
            gaps.append(100.0 * (wins[0] - wins[1]) / (counts[0].sum() * counts[1].sum()))
        return group.assign(gap=gaps)

    schema = T.StructType([*(pairs.schema[c] for c in by), T.StructField("gap", T.DoubleType())])
    gap = dealt.groupBy(*by, "block").applyInPandas(draw, schema).withColumn("gap", F.nanvl("gap", F.lit(None).cast("double")))
    return gap.groupBy(*by).agg(
        F.count(F.lit(1)).alias("replicates"),
        F.percentile(F.col("gap"), F.lit(0.025)).alias("lo"),
        F.percentile(F.col("gap"), F.lit(0.975)).alias("hi"),
        (F.lit(100.0) * F.avg((F.col("gap") > 0).cast("double"))).alias("share_above"),
    )


def robustness_index(auc_by_run: DataFrame, model_col: str = "model_name", run_col: str = "run_date") -> DataFrame:
    """AUC in a model's earliest run (before) against its latest (after), and R."""
    per_model = auc_by_run.groupBy(model_col).agg(
        F.min_by("auc", run_col).alias("before"), F.max_by("auc", run_col).alias("after")
    )
    drop = F.col("before") - F.col("after")
    r = F.when(F.col("before").isNotNull() & (F.col("before") != 0), F.round(F.lit(1.0) - drop / F.col("before"), 4))
    return per_model.select(model_col, "before", "after", drop.alias("drop"), r.alias("r"))


def auc_by_period(labelled: DataFrame, model_col: str = "model_name", ts_col: str = "scored_at") -> DataFrame:
    """Rows and AUC per model and calendar month of scoring."""
    monthly = labelled.withColumn("month", F.trunc(F.to_date(F.col(ts_col)), "month"))
    auc = roc_auc(monthly, [model_col, "month"])
    return auc.select(model_col, "month", (F.col("positives") + F.col("negatives")).alias("rows"), "auc")


def hypothesis_summary(comparison: DataFrame, robustness: DataFrame, a: str = "mixture", b: str = "boosted",
                       ladder=("mixture", "boosted", "forest", "logistic")) -> DataFrame:
    """Three verdicts from one comparison table (one row per model) and robustness."""
    aucs = comparison.agg(*[F.max(F.when(F.col("model_name") == m, F.col("auc"))).alias(m) for m in set(ladder) | {a, b}])
    rs = robustness.agg(
        F.coalesce(F.max(F.when(F.col("model_name") == a, F.col("r"))), F.lit(0.0)).alias("r_a"),
        F.coalesce(F.max(F.when(F.col("model_name") == b, F.col("r"))), F.lit(0.0)).alias("r_b"),
    )
    h1 = F.coalesce(F.col(a) > F.col(b), F.lit(False))
    chain = reduce(lambda x, y: x & y, [F.col(ladder[i]) > F.col(ladder[i + 1]) for i in range(len(ladder) - 1)])
    h2 = F.coalesce(chain, F.lit(False))
    h3 = F.col("r_a") > F.col("r_b")
    both = aucs.crossJoin(rs).select(h1.alias("h1"), h2.alias("h2"), h3.alias("h3"))
    return both.selectExpr("stack(3, 'h1', h1, 'h2', h2, 'h3', h3) AS (hypothesis, holds)")


def gating_em_step(labelled: DataFrame, by=("run_date",), expert_col: str = "model_name", eta: float = 1.5) -> DataFrame:
    """One EM step of gating weights from uniform, over rows scored by every expert of the group."""
    by = list(by)
    experts = labelled.select(*by, expert_col).distinct()
    k = experts.groupBy(*by).agg(F.count(F.lit(1)).alias("k"))
    per_row = labelled.groupBy(*by, "customer_id").agg(F.count_distinct(expert_col).alias("_n"))
    complete = per_row.join(k, by).where(F.col("_n") == F.col("k")).select(*by, "customer_id", "k")
    rows = labelled.join(complete, by + ["customer_id"])
    lik = F.when(F.col("label") == 1, F.col("score")).otherwise(F.lit(1.0) - F.col("score"))
    rows = rows.withColumn("_wl", lik / F.col("k"))
    row_win = Window.partitionBy(*by, "customer_id")
    resp = rows.withColumn("_r", F.col("_wl") / (F.sum("_wl").over(row_win) + F.lit(1e-10)))
    sums = resp.groupBy(*by, expert_col).agg(F.sum("_r").alias("_s"))
    raw = experts.join(sums, by + [expert_col], "left").withColumn(
        "_w", F.greatest(F.coalesce(F.col("_s"), F.lit(0.0)) + F.lit(eta - 1.0), F.lit(1e-6))
    )
    total = Window.partitionBy(*by)
    return raw.select(*by, expert_col, (F.col("_w") / F.sum("_w").over(total)).alias("weight"))
