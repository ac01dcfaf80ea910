"""Retention-campaign economics.

A customer is contacted when the churn score reaches the threshold. The
expected gain of a contact is the chance of churn times the customer's
lifetime value times the campaign's success rate, minus the contact cost
when the customer would have stayed anyway. Like the scores it reads, the
formula never looks at the true label, so it rewards confident scores;
compare models on the same customers, as ``profit_by_segment`` does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def profit_expr(score: Column, value: Column, success: float = 0.20, cost: float = 5.0, threshold: float = 0.5) -> Column:
    return F.when(
        score >= F.lit(threshold),
        score * value * F.lit(success) - (F.lit(1.0) - score) * F.lit(cost),
    ).otherwise(F.lit(0.0))


def expected_profit(scores: DataFrame, values: DataFrame, success: float = 0.20, cost: float = 5.0,
                    threshold: float = 0.5) -> DataFrame:
    """Per non-null score of a known customer: whether targeted, and the expected profit."""
    s = scores.where(F.col("score").isNotNull()).join(values, "customer_id")
    return s.select(
        "score_id", "model_name", "run_date", "customer_id",
        (F.col("score") >= F.lit(threshold)).alias("targeted"),
        profit_expr(F.col("score"), F.col("value"), success, cost, threshold).alias("profit"),
    )


def profit_by_segment(scores: DataFrame, current: DataFrame, values: DataFrame, model_a: str = "mixture",
                      model_b: str = "boosted", success: float = 0.20, cost: float = 5.0, threshold: float = 0.5) -> DataFrame:
    """Campaign profit of ``model_a`` against ``model_b`` per run and segment, with a total row.

    Customers count when both models scored them in the run; the segment
    comes from ``model_a``'s row, and rows without a segment are left out.
    Money and percentages are rounded after summing.
    """
    valued = scores.where(F.col("score").isNotNull()).join(values, "customer_id")
    a = valued.where(F.col("model_name") == model_a).select(
        "run_date", "customer_id", "segment", "value",
        profit_expr(F.col("score"), F.col("value"), success, cost, threshold).alias("profit_a"),
    ).where(F.col("segment").isNotNull())
    b = valued.where(F.col("model_name") == model_b).select(
        "run_date", "customer_id", profit_expr(F.col("score"), F.col("value"), success, cost, threshold).alias("profit_b")
    )
    labels = current.select("customer_id", "exited")
    both = a.join(b, ["run_date", "customer_id"]).join(labels, "customer_id")
    rolled = both.rollup("run_date", "segment").agg(
        F.grouping("run_date").alias("_g_run"),
        F.count(F.lit(1)).alias("customers"),
        F.avg(F.col("exited").cast("double")).alias("_churn"),
        F.avg("value").alias("_value"),
        F.sum("profit_a").alias("_pa"),
        F.sum("profit_b").alias("_pb"),
    ).where(F.col("_g_run") == 0)
    gain = F.col("_pa") - F.col("_pb")
    return rolled.select(
        "run_date", F.col("segment").cast("int").alias("segment"), "customers",
        F.round(F.lit(100.0) * F.col("_churn"), 2).alias("churn_pct"),
        F.round("_value", 2).alias("mean_value"),
        F.round("_pa", 2).alias("profit_a"),
        F.round("_pb", 2).alias("profit_b"),
        F.round(gain, 2).alias("gain"),
        F.round(F.lit(100.0) * gain / F.greatest(F.abs(F.col("_pb")), F.lit(1.0)), 2).alias("gain_pct"),
    )


# Targeting thresholds of the profit curve: 0.05, 0.10, ..., 0.95.
CURVE_THRESHOLDS = tuple(j / 20 for j in range(1, 20))


def profit_curve(scores: DataFrame, values: DataFrame, thresholds=CURVE_THRESHOLDS, success: float = 0.20,
                 cost: float = 5.0, group_cols=("model_name", "run_date")) -> DataFrame:
    """Expected campaign profit at each targeting threshold, per model and run.

    A contact's expected gain does not depend on the threshold; only whether
    the contact is made does. So each score is put in the band of the
    highest threshold it reaches, one aggregation gives the count and gain
    of every band (at most one row per threshold and group, combined on each
    task before the shuffle), and a threshold's profit is the sum over the
    bands at or above it. ``best`` marks the threshold with the greatest
    profit in cents, the lowest such threshold on ties.
    """
    ts = sorted(float(t) for t in thresholds)
    cuts = F.array(*[F.lit(t) for t in ts])
    group_cols = list(group_cols)
    s = scores.where(F.col("score").isNotNull()).join(values, "customer_id")
    band = F.size(F.filter(cuts, lambda t: F.col("score") >= t))
    gain = F.col("score") * F.col("value") * F.lit(success) - (F.lit(1.0) - F.col("score")) * F.lit(cost)
    bands = s.groupBy(*group_cols, band.alias("band")).agg(F.count(F.lit(1)).alias("n"), F.sum(gain).alias("gain"))
    spread = bands.select(*group_cols, "band", "n", "gain", F.explode(F.sequence(F.lit(1), F.lit(len(ts)))).alias("j"))
    reached = F.col("band") >= F.col("j")
    curve = spread.groupBy(*group_cols, "j").agg(
        F.sum("n").alias("scored"),
        F.sum(F.when(reached, F.col("n")).otherwise(F.lit(0))).alias("targeted"),
        F.sum(F.when(reached, F.col("gain")).otherwise(F.lit(0.0))).alias("expected_profit"),
    )
    rank = Window.partitionBy(*group_cols).orderBy(F.round("expected_profit", 2).desc(), F.col("j"))
    return curve.select(
        *group_cols,
        F.element_at(cuts, F.col("j")).alias("threshold"),
        "scored", "targeted",
        (F.col("targeted") / F.col("scored")).alias("target_share"),
        "expected_profit",
        (F.row_number().over(rank) == 1).alias("best"),
    )


def false_positive_cost(confusion: DataFrame, cost: float = 5.0, group_cols=("model_name", "run_date")) -> DataFrame:
    """Money spent contacting customers who would have stayed: ``fp * cost``."""
    return confusion.select(*group_cols, "fp", (F.col("fp") * F.lit(cost)).alias("cost"))
