"""Validation of the score log written by deployed models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KNOWN_MODELS = ("logistic", "forest", "boosted", "sequence", "mixture")


def validate_scores(scores: DataFrame, customers: DataFrame, models=KNOWN_MODELS) -> DataFrame:
    """Every score row with ``valid`` and the first failing ``reason``.

    Reasons in priority order: null_score, out_of_range, unknown_customer,
    unknown_model.
    """
    known = customers.select("customer_id").where(F.col("customer_id").isNotNull()).distinct().withColumn("_known", F.lit(True))
    tagged = scores.join(known, "customer_id", "left")
    model = F.lower(F.trim(F.col("model_name")))
    reason = (
        F.when(F.col("score").isNull(), "null_score")
        .when((F.col("score") < 0) | (F.col("score") > 1), "out_of_range")
        .when(F.col("_known").isNull(), "unknown_customer")
        .when(model.isNull() | ~model.isin(*models), "unknown_model")
    )
    return tagged.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull()).drop("_known")
