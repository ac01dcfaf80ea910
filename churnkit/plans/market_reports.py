"""Jobs over the daily market feed and its relation to churn."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.operators import churn_rates, market
from churnkit.operators.customers import MODEL_FEATURES
from churnkit.plans.inputs import current, features
from churnkit.session import run_path
from churnkit.sources import tables
from churnkit.sources.sinks import write_and_reload, write_table


def parsed_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    daily, _ = market.parse_market_quotes(tables.market_quotes(spark, tables_dir))
    return daily


def monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.monthly_series(parsed_quotes(spark, tables_dir))


def parse_market_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed daily feed; rows without a valid date go to a quarantine table with their raw text."""
    daily, quarantine = market.parse_market_quotes(tables.market_quotes(spark, tables_dir))
    write_table(quarantine, run_path(spark, "market", "quarantine"))
    return write_and_reload(daily, run_path(spark, "market", "daily"))


def monthly_market_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest observation of every calendar month."""
    return monthly(spark, tables_dir)


def market_duplicate_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw and surplus rows per month of the feed."""
    return market.duplicate_months(tables.market_quotes(spark, tables_dir))


def frozen_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longest run of an unchanged value per series, with a stale-feed alert."""
    return market.frozen_series(parsed_quotes(spark, tables_dir))


def period_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months covered by the feed against the expected 108."""
    return market.period_coverage(tables.market_quotes(spark, tables_dir))


def regime_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series statistics within the three market regimes."""
    return market.regime_stats(monthly(spark, tables_dir))


def fuse_customer_macro(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer features with the market series' overall moments attached."""
    moments = market.series_moments(monthly(spark, tables_dir))
    return features(spark, tables_dir).crossJoin(F.broadcast(moments))


def monthly_churn_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leavers over customers at risk for each month of 2015-2023."""
    return churn_rates.monthly_churn_rate(current(spark, tables_dir), tables.card_transactions(spark, tables_dir))


def churn_vs_macro(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares fit of the monthly churn rate on each market series."""
    return churn_rates.churn_vs_macro(monthly_churn_rate(spark, tables_dir), monthly(spark, tables_dir))


def volatility_churn_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly churn-pressure index from volatility, with its fit."""
    base = features(spark, tables_dir).agg(F.avg((F.col("exited") == 1).cast("double")).alias("base"))
    return churn_rates.volatility_churn_index(monthly(spark, tables_dir), base)


PARSED_SQL = """
WITH raw AS (
  SELECT trim(obs_date) AS d, * FROM market_quotes
), p AS (
  SELECT CASE WHEN regexp_full_match(d, '\\d{1,2}/\\d{1,2}/\\d{4}') THEN try_strptime(d, '%d/%m/%Y')::DATE END AS obs_date,
         """ + ",\n         ".join(
    f"CASE WHEN regexp_full_match(trim({s}), '-?(\\d+(,\\d*)?|,\\d+)') THEN TRY_CAST(replace(trim({s}), ',', '.') AS DOUBLE) END AS {s}"
    for s in market.SERIES) + """
  FROM raw
), daily AS (SELECT DISTINCT * FROM p WHERE obs_date IS NOT NULL)"""

PARSE_MARKET_QUOTES_SQL = PARSED_SQL + "\nSELECT * FROM daily\n"

MONTHLY_SQL = PARSED_SQL + """,
mon AS (
  SELECT date_trunc('month', obs_date)::DATE AS month, * FROM daily
  QUALIFY row_number() OVER (PARTITION BY date_trunc('month', obs_date)
    ORDER BY obs_date DESC, (""" + " + ".join(f"CAST({s} IS NOT NULL AS INTEGER)" for s in market.SERIES) + """) DESC,
    """ + ", ".join(f"{s} DESC NULLS LAST" for s in market.SERIES) + """) = 1
)"""

MONTHLY_MARKET_SERIES_SQL = MONTHLY_SQL + "\nSELECT * FROM mon\n"

MARKET_DUPLICATE_MONTHS_SQL = PARSED_SQL + """,
v AS (SELECT * FROM p WHERE obs_date IS NOT NULL)
SELECT date_trunc('month', obs_date)::DATE AS month, count(*) AS rows, count(DISTINCT obs_date) AS distinct_dates,
       count(*) - count(DISTINCT obs_date) AS surplus
FROM v GROUP BY ALL
"""

PERIOD_COVERAGE_SQL = PARSED_SQL + """,
v AS (SELECT DISTINCT date_trunc('month', obs_date)::DATE AS m FROM p WHERE obs_date IS NOT NULL)
SELECT min(m) AS first_month, max(m) AS last_month, count(*) AS months, CAST(108 AS BIGINT) AS expected,
       CAST(date_diff('month', min(m), max(m)) + 1 - count(*) AS BIGINT) AS missing,
       count(*) = 108 AND date_diff('month', min(m), max(m)) + 1 - count(*) = 0 AS ok
FROM v
"""

REGIME_STATS_SQL = MONTHLY_SQL + """,
reg AS (
  SELECT * FROM (VALUES ('pre_covid', DATE '2015-01-01', DATE '2019-12-31'), ('covid', DATE '2020-01-01', DATE '2020-12-31'),
                        ('post_covid', DATE '2021-01-01', DATE '2023-12-31')) r(regime, s, e)
), long AS (
  UNPIVOT (SELECT reg.regime, """ + ", ".join(market.SERIES) + """ FROM mon JOIN reg ON mon.obs_date BETWEEN reg.s AND reg.e)
  ON """ + ", ".join(market.SERIES) + """ INTO NAME series VALUE x
)
SELECT regime, series, count(x) AS n, round(avg(x), 3) AS mean, round(stddev_samp(x), 3) AS std,
       round(min(x), 3) AS min, round(max(x), 3) AS max
FROM long WHERE x IS NOT NULL GROUP BY ALL
"""

FUSE_CUSTOMER_MACRO_SQL = MONTHLY_SQL + """,
mom AS (
  SELECT """ + ", ".join(
    f"avg({s}) AS {s}_mean, stddev_samp({s}) AS {s}_std, min({s}) AS {s}_min, max({s}) AS {s}_max" for s in market.SERIES) + """
  FROM mon
), cur AS (
  SELECT * FROM bank_customers
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1
), feat AS (
  SELECT customer_id, """ + ", ".join(
    f"CAST({c} AS DOUBLE) AS {c}" for c in MODEL_FEATURES[:8]) + """,
         CAST(coalesce(lower(trim(geography)) = 'france', false) AS INTEGER) AS geo_france,
         CAST(coalesce(lower(trim(geography)) = 'germany', false) AS INTEGER) AS geo_germany,
         CAST(coalesce(lower(trim(geography)) = 'spain', false) AS INTEGER) AS geo_spain,
         exited
  FROM cur
  WHERE """ + " AND ".join(f"{c} IS NOT NULL" for c in MODEL_FEATURES[:8]) + """ AND exited IN (0, 1)
)
SELECT feat.*, mom.* FROM feat, mom
"""
