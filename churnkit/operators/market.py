"""The daily market and survey feed: parsing, monthly reduction and feed checks.

The feed is delivered as text: day-first dates, decimal commas and several
missing-value markers. It is small and fixed in size (one row per business
day), so the per-series windows here run over a few thousand rows; the
customer-sized work joins it as a broadcast month table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnkit.functions.parsing import day_first_date, decimal_comma_number

SERIES = ("eur_rate", "bank_index", "volatility", "confidence", "credit_spread")

# Market regimes by observation date, both ends included.
REGIMES = (
    ("pre_covid", "2015-01-01", "2019-12-31"),
    ("covid", "2020-01-01", "2020-12-31"),
    ("post_covid", "2021-01-01", "2023-12-31"),
)


def parse_market_quotes(raw: DataFrame, date_col: str = "obs_date", series=SERIES) -> tuple[DataFrame, DataFrame]:
    """Parse the feed; returns ``(daily, quarantine)``.

    ``daily`` has one row per distinct parsed row with a valid date;
    ``quarantine`` keeps the raw text of rows whose date is missing or invalid.
    """
    parsed = raw.select(
        "*",
        day_first_date(F.col(date_col)).alias("_date"),
        *[decimal_comma_number(F.col(s)).alias(f"_{s}") for s in series],
    )
    good = parsed.where(F.col("_date").isNotNull()).select(
        F.col("_date").alias(date_col), *[F.col(f"_{s}").alias(s) for s in series]
    ).dropDuplicates()
    bad = parsed.where(F.col("_date").isNull()).select(*raw.columns)
    return good, bad


def valid_raw_rows(raw: DataFrame, date_col: str = "obs_date") -> DataFrame:
    """Raw rows (repeats included) with a parsed date column ``_date``."""
    return raw.withColumn("_date", day_first_date(F.col(date_col))).where(F.col("_date").isNotNull())


def monthly_series(daily: DataFrame, date_col: str = "obs_date", series=SERIES) -> DataFrame:
    """One row per calendar month: the latest observation, keeping its own date.

    Among distinct rows sharing that latest date the one with the most
    non-null series wins; remaining ties go to the greatest values.
    """
    filled = sum((F.col(s).isNotNull().cast("int") for s in series), F.lit(0))
    key = F.struct(F.col(date_col), filled.alias("_filled"), *[F.col(s) for s in series])
    best = daily.groupBy(F.trunc(F.col(date_col), "month").alias("month")).agg(F.max(key).alias("_best"))
    return best.select("month", F.col(f"_best.{date_col}").alias(date_col), *[F.col(f"_best.{s}").alias(s) for s in series])


def duplicate_months(raw: DataFrame, date_col: str = "obs_date") -> DataFrame:
    """Raw rows, distinct dates and surplus rows per calendar month (valid dates only)."""
    rows = valid_raw_rows(raw, date_col)
    out = rows.groupBy(F.trunc("_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("_date").alias("distinct_dates")
    )
    return out.withColumn("surplus", F.col("rows") - F.col("distinct_dates"))


def frozen_series(daily: DataFrame, date_col: str = "obs_date", series=SERIES, min_run: int = 12) -> DataFrame:
    """Longest run of equal consecutive non-null values per series, with an alert flag.

    Rows sharing a date keep the smallest non-null value of each series.
    A null ends a run; the earliest run wins a tie in length.
    """
    per_day = daily.groupBy(date_col).agg(*[F.min(s).alias(s) for s in series])
    stack = ", ".join(f"'{s}', `{s}`" for s in series)
    long = per_day.selectExpr(date_col, f"stack({len(series)}, {stack}) AS (series, value)")
    w = Window.partitionBy("series").orderBy(date_col)
    prev = F.lag("value").over(w)
    starts = F.when(F.col("value").isNull() | prev.isNull() | (F.col("value") != prev), 1).otherwise(0)
    runs = long.withColumn("_new", starts).withColumn(
        "_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0))
    ).where(F.col("value").isNotNull())
    lengths = runs.groupBy("series", "_run").agg(
        F.count(F.lit(1)).alias("run_length"), F.first("value").alias("value"),
        F.min(date_col).alias("start_date"), F.max(date_col).alias("end_date"),
    )
    best = lengths.groupBy("series").agg(
        F.max_by(F.struct("run_length", "value", "start_date", "end_date"),
                 F.struct(F.col("run_length"), F.negative(F.datediff("start_date", F.lit("1970-01-01"))))).alias("b")
    )
    names = daily.sparkSession.createDataFrame([(s,) for s in series], "series string")
    out = names.join(F.broadcast(best), "series", "left")
    return out.select(
        "series",
        F.coalesce(F.col("b.run_length"), F.lit(0)).cast("long").alias("run_length"),
        F.col("b.value").alias("value"),
        F.col("b.start_date").alias("start_date"),
        F.col("b.end_date").alias("end_date"),
        (F.coalesce(F.col("b.run_length"), F.lit(0)) >= min_run).alias("alert"),
    )


def period_coverage(raw: DataFrame, date_col: str = "obs_date", expected: int = 108) -> DataFrame:
    """First and last month, distinct months and missing months against ``expected``."""
    rows = valid_raw_rows(raw, date_col)
    cov = rows.agg(
        F.min(F.trunc("_date", "month")).alias("first_month"),
        F.max(F.trunc("_date", "month")).alias("last_month"),
        F.count_distinct(F.trunc("_date", "month")).alias("months"),
    )
    span = (F.months_between("last_month", "first_month").cast("long") + 1)
    missing = F.when(F.col("first_month").isNotNull(), span - F.col("months")).otherwise(F.lit(0).cast("long"))
    return cov.select(
        "first_month", "last_month", "months", F.lit(expected).cast("long").alias("expected"),
        missing.alias("missing"), ((F.col("months") == expected) & (missing == 0)).alias("ok"),
    )


def regimes_table(spark) -> DataFrame:
    return spark.createDataFrame(
        [(r, s, e) for r, s, e in REGIMES], "regime string, start string, end string"
    ).select("regime", F.to_date("start").alias("start"), F.to_date("end").alias("end"))


def regime_stats(monthly: DataFrame, date_col: str = "obs_date", series=SERIES) -> DataFrame:
    """n, mean, sample std, min and max per regime and series, to three places; n is 0 where there are no values."""
    regimes = F.broadcast(regimes_table(monthly.sparkSession))
    tagged = regimes.join(monthly, F.col(date_col).between(F.col("start"), F.col("end")), "left")
    stack = ", ".join(f"'{s}', `{s}`" for s in series)
    long = tagged.selectExpr("regime", f"stack({len(series)}, {stack}) AS (series, value)")
    return long.groupBy("regime", "series").agg(
        F.count("value").alias("n"),
        F.round(F.avg("value"), 3).alias("mean"),
        F.round(F.stddev_samp("value"), 3).alias("std"),
        F.round(F.min("value"), 3).alias("min"),
        F.round(F.max("value"), 3).alias("max"),
    )


def series_moments(monthly: DataFrame, series=SERIES) -> DataFrame:
    """One row: mean, sample std, min and max of every series over non-null months."""
    aggs = []
    for s in series:
        aggs += [F.avg(s).alias(f"{s}_mean"), F.stddev_samp(s).alias(f"{s}_std"),
                 F.min(s).alias(f"{s}_min"), F.max(s).alias(f"{s}_max")]
    return monthly.agg(*aggs)
