"""The dense customer-by-month activity panel, its indicators and sequences.

Layout: the panel is built, joined and windowed under one hash
partitioning by ``customer_id``. Monthly movement totals are aggregated
first (the hot account shrinks to one row per month) and then
repartitioned by customer; customer months are generated per customer
with ``explode(sequence(...))`` (no cross join). Because a hash
partitioning on ``customer_id`` also clusters by ``(customer_id, month)``,
the join and every window over ``partitionBy(customer_id)`` reuse it
without another exchange.

The running balance ``b = max(b_prev + flow, 0)`` needs no recursion: with
``S`` the opening balance plus the running sum of flows,
``b = S - min(0, running min of S)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnkit.operators.transactions import distinct_movements, utc_month

PANEL_START = "2015-01-01"
PANEL_END = "2023-12-01"
SEQUENCE_FEATURES = (
    "spend", "balance", "frequency", "frequency_mean", "balance_mean", "balance_std",
    "frequency_change", "spend_ratio", "is_break",
)


def monthly_movements(txns: DataFrame, start: str = PANEL_START, end: str = PANEL_END) -> DataFrame:
    """Per customer and month: debit spend and the count of distinct movements."""
    # Copies of a movement are booked at the same time, so those outside the span go before the shuffle.
    booked = F.col("booked_at")
    inside = txns.where((booked >= F.lit(start).cast("timestamp")) & (booked < F.add_months(F.lit(end).cast("date"), 1).cast("timestamp")))
    moves = distinct_movements(inside).withColumn("month", utc_month(booked))
    return moves.groupBy("customer_id", "month").agg(
        F.sum(F.when(F.col("amount") < 0, -F.col("amount")).otherwise(F.lit(0.0))).alias("spend"),
        F.count(F.lit(1)).alias("movements"),
    )


def floored_running_balance(df: DataFrame, key: str, order: str, opening: str, flow: str, out: str = "balance") -> DataFrame:
    """``b = max(b_prev + flow, 0)`` from ``max(opening, 0)``, per key in ``order``, without recursion."""
    w = Window.partitionBy(key).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    level = df.withColumn("_s", F.greatest(F.col(opening), F.lit(0.0)) + F.sum(flow).over(w))
    return level.withColumn(out, F.col("_s") - F.least(F.lit(0.0), F.min("_s").over(w))).drop("_s")


def monthly_panel(current: DataFrame, txns: DataFrame, start: str = PANEL_START, end: str = PANEL_END,
                  frequency_floor: float = 0.5, flow_share: float = 0.1, default_income: float = 5000.0,
                  default_opening: float = 10000.0, partitions: int | None = None) -> DataFrame:
    """Dense panel: spend, frequency, monthly income and running balance for every customer and month."""
    spark = current.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    income = F.when(F.col("estimated_salary").isNotNull(), F.round(F.col("estimated_salary") / 12.0, 2)).otherwise(
        F.lit(default_income))
    opening = F.when(F.col("balance").isNotNull(), F.greatest(F.col("balance"), F.lit(0.0))).otherwise(F.lit(default_opening))
    months = F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)), F.expr("INTERVAL 1 MONTH"))
    grid = current.select(
        "customer_id", income.alias("monthly_income"), opening.alias("_opening"), F.explode(months).alias("month")
    ).repartition(n, "customer_id")
    activity = monthly_movements(txns, start, end).repartition(n, "customer_id")
    panel = grid.join(activity, ["customer_id", "month"], "left").select(
        "customer_id", "month",
        F.coalesce(F.col("spend"), F.lit(0.0)).alias("spend"),
        F.greatest(F.coalesce(F.col("movements"), F.lit(0)).cast("double"), F.lit(frequency_floor)).alias("frequency"),
        "monthly_income", "_opening",
    )
    panel = panel.withColumn("_flow", F.lit(flow_share) * (F.col("monthly_income") - F.col("spend")))
    panel = floored_running_balance(panel, "customer_id", "month", "_opening", "_flow")
    return panel.select("customer_id", "month", "spend", "frequency", "monthly_income", "balance")


def panel_indicators(panel: DataFrame, window: int = 3, eps: float = 1e-6, theta: float = 0.30) -> DataFrame:
    """Rolling means, balance volatility, frequency change, spend ratio and break flag."""
    by = Window.partitionBy("customer_id").orderBy("month")
    frame = by.rowsBetween(-(window - 1), 0)
    prev = F.coalesce(F.lag("frequency").over(by), F.col("frequency"))
    out = panel.select(
        "customer_id", "month", "spend", "balance", "frequency",
        F.avg("frequency").over(frame).alias("frequency_mean"),
        F.avg("balance").over(frame).alias("balance_mean"),
        F.coalesce(F.stddev_samp("balance").over(frame), F.lit(0.0)).alias("balance_std"),
        ((F.col("frequency") - prev) / (prev + F.lit(eps))).alias("frequency_change"),
        (F.col("spend") / (F.col("monthly_income") + F.lit(eps))).alias("spend_ratio"),
    )
    return out.withColumn("is_break", (F.col("frequency_change") < -theta).cast("int"))


def panel_summary(indicators: DataFrame) -> DataFrame:
    """Rows, customers, months, break rate and mean spend and frequency of a panel."""
    return indicators.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("month").alias("months"),
        F.avg(F.col("is_break").cast("double")).alias("break_rate"),
        F.avg("spend").alias("mean_spend"),
        F.avg("frequency").alias("mean_frequency"),
    )


def last_sequences(indicators: DataFrame, features=SEQUENCE_FEATURES, steps: int = 12) -> DataFrame:
    """Each customer's last ``steps`` monthly feature vectors, oldest first, left-padded with zeros."""
    features = list(features)
    latest = Window.partitionBy("customer_id").orderBy(F.col("month").desc())
    recent = indicators.withColumn("_r", F.row_number().over(latest)).where(F.col("_r") <= steps)
    step = F.array(*[F.col(f).cast("double") for f in features])
    grouped = recent.groupBy("customer_id").agg(
        F.sort_array(F.collect_list(F.struct("month", step.alias("v")))).alias("_steps"),
        F.max("month").alias("last_month"),
    )
    seq = F.transform("_steps", lambda s: s["v"])
    pad = F.array_repeat(F.array(*[F.lit(0.0)] * len(features)), F.lit(steps) - F.size("_steps"))
    return grouped.select("customer_id", F.concat(pad, seq).alias("sequence"), "last_month")


def attach_sequences(rows: DataFrame, sequences: DataFrame, steps: int = 12, features: int = len(SEQUENCE_FEATURES)) -> DataFrame:
    """``rows`` with each customer's ``sequence``; all zeros for customers without a panel."""
    nothing = F.array_repeat(F.array_repeat(F.lit(0.0), features), steps)
    joined = rows.join(sequences.select("customer_id", "sequence"), "customer_id", "left")
    return joined.withColumn("sequence", F.coalesce("sequence", nothing))
