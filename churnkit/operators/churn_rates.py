"""Observed monthly churn and its relation to the market series.

At-risk counts use a difference table instead of one row per customer and
month: each customer adds +1 in the month it becomes at risk and -1 after
its last at-risk month, and a running sum over the (108-row) calendar
gives the count. Work is one aggregation over customers, whatever their
tenure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnkit.operators.describe import least_squares
from churnkit.operators.market import SERIES
from churnkit.operators.panel import PANEL_END, PANEL_START
from churnkit.operators.transactions import utc_month


def calendar(spark, start: str = PANEL_START, end: str = PANEL_END) -> DataFrame:
    """One row per calendar month from ``start`` to ``end``."""
    return spark.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)), F.expr("INTERVAL 1 MONTH"))).alias("month")
    )


def monthly_churn_rate(current: DataFrame, txns: DataFrame, start: str = PANEL_START, end: str = PANEL_END,
                       by=()) -> DataFrame:
    """At-risk customers, leavers and churn rate for every month of the calendar.

    A churned customer leaves in the month of its last booked movement (one
    without movements is ignored); a customer is at risk from its opening
    month to its leaving month, or to the end of the calendar if it stays.

    ``by`` names columns of ``current`` (a segment, say) that split the
    rates: every group that has a customer gets every calendar month.
    """
    spark = current.sparkSession
    by = list(by)
    # Exact copies do not change a maximum, so no de-duplication is needed.
    last_move = txns.groupBy("customer_id").agg(F.max("booked_at").alias("_last"))
    people = current.where(F.col("exited").isin(0, 1)).select("customer_id", "exited", "opened_on", *by)
    people = people.join(last_move, "customer_id", "left").where((F.col("exited") == 0) | F.col("_last").isNotNull())
    first = F.to_date(F.lit(start))
    last = F.to_date(F.lit(end))
    leave = F.when(F.col("exited") == 1, utc_month(F.col("_last")))
    begin = F.greatest(F.trunc("opened_on", "month"), first)
    stop = F.least(F.coalesce(leave, last), last)
    spans = people.select(*by, begin.alias("begin"), stop.alias("stop"), leave.alias("leave"))
    live = spans.where(F.col("begin") <= F.col("stop"))
    opens = live.groupBy(*by, F.col("begin").alias("month")).agg(F.count(F.lit(1)).alias("d"))
    closes = live.groupBy(*by, F.add_months("stop", 1).alias("month")).agg((-F.count(F.lit(1))).alias("d"))
    leavers = spans.where(F.col("leave").isNotNull()).groupBy(*by, F.col("leave").alias("month")).agg(
        F.count(F.lit(1)).alias("leavers"))
    deltas = opens.unionByName(closes).groupBy(*by, "month").agg(F.sum("d").alias("d"))
    months = calendar(spark, start, end)
    keys = ["month", *by]
    if by:
        # Groups x months is small (segments times 108), but it grows with
        # the number of groups, so it is joined without a broadcast hint.
        groups = people.select(*by).distinct()
        months = groups.crossJoin(F.broadcast(months))
        grid = months.join(deltas, keys, "left").join(leavers, keys, "left")
    else:
        grid = months.join(F.broadcast(deltas), "month", "left").join(F.broadcast(leavers), "month", "left")
    run = Window.partitionBy(*by).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    out = grid.select(
        *by, "month",
        F.sum(F.coalesce(F.col("d"), F.lit(0))).over(run).cast("long").alias("at_risk"),
        F.coalesce(F.col("leavers"), F.lit(0)).cast("long").alias("leavers"),
    )
    return out.withColumn("churn_rate", F.when(F.col("at_risk") > 0, F.col("leavers") / F.col("at_risk")))


def survival(people: DataFrame, txns: DataFrame, end: str = PANEL_END, by: str = "segment") -> DataFrame:
    """Share of each group's customers who stay longer than 0, 1, 2 ... months (Kaplan and Meier, 1958).

    A churned customer stays until the month of the last booked movement
    (one without movements is ignored), all others at least until ``end``.
    Customers who would have left before they came are ignored.
    """
    last_move = txns.groupBy("customer_id").agg(F.max("booked_at").alias("_last"))
    until = F.when(F.col("exited") == 1, F.to_date("_last")).otherwise(F.to_date(F.lit(end)))
    months = 12 * (F.year(until) - F.year("opened_on")) + F.month(until) - F.month("opened_on")
    stays = people.join(last_move, "customer_id", "left").select(by, "exited", months.alias("months")).where("months >= 0")
    counts = stays.groupBy(by, "months").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("exited") == 1).alias("leavers"))
    grid = counts.groupBy(by).agg(F.max("months").alias("m")).select(by, F.explode(F.sequence(F.lit(0), "m")).alias("months"))
    # From here on a group has one row per month.
    months_of = Window.partitionBy(by).orderBy("months")
    rows = grid.join(counts, [by, "months"], "left").fillna(0, ["n", "leavers"])
    rows = rows.withColumn("at_risk", F.sum("n").over(months_of.rowsBetween(0, Window.unboundedFollowing)))
    stay = F.product(1 - F.col("leavers") / F.col("at_risk")).over(months_of.rowsBetween(Window.unboundedPreceding, 0))
    return rows.select(by, "months", "at_risk", "leavers", stay.alias("survival"))


def churn_vs_macro(churn: DataFrame, monthly: DataFrame, series=SERIES) -> DataFrame:
    """Least-squares fit of the monthly churn rate on each market series; one without usable months has n = 0."""
    joined = churn.select("month", "churn_rate").join(monthly, "month")
    stack = ", ".join(f"'{s}', `{s}`" for s in series)
    long = joined.selectExpr("churn_rate", f"stack({len(series)}, {stack}) AS (series, value)")
    names = churn.sparkSession.createDataFrame([(s,) for s in series], "series string")
    return names.join(least_squares(long, "value", "churn_rate", by=["series"]), "series", "left").fillna(0, ["n"])


def volatility_churn_index(monthly: DataFrame, base_rate: DataFrame, col: str = "volatility", shift: float = 0.03,
                           lo: float = 0.01, hi: float = 0.60) -> DataFrame:
    """Churn-pressure index from volatility: ``clip(base + shift * z, lo, hi)`` per month, with its fit.

    ``base_rate`` is a one-row table with column ``base``.
    """
    stats = monthly.agg(F.avg(col).alias("_m"), F.stddev_samp(col).alias("_sd"))
    rows = monthly.select("month", F.col(col).alias("volatility")).crossJoin(F.broadcast(stats.crossJoin(base_rate)))
    z = F.try_divide(F.col("volatility") - F.col("_m"), F.col("_sd"))
    idx = F.when(F.col("volatility").isNotNull(), F.least(F.greatest(F.col("base") + F.lit(shift) * z, F.lit(lo)), F.lit(hi)))
    series = rows.select("month", "volatility", z.alias("z"), idx.alias("index"))
    fit = least_squares(series, "volatility", "index").drop("n")
    return series.crossJoin(F.broadcast(fit))
