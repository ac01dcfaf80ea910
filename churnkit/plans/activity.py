"""Jobs over account movements: quality, spend, the monthly panel and sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.operators import panel as pn
from churnkit.operators import transactions as tx
from churnkit.plans.inputs import current
from churnkit.session import run_path
from churnkit.sources import tables
from churnkit.sources.sinks import write_and_reload


def transaction_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeats, late arrivals, nulls and unexpected values in the movement feed."""
    return tx.transaction_quality_report(tables.card_transactions(spark, tables_dir), tables.bank_customers(spark, tables_dir))


def customer_monthly_spend_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Card spend per customer, month and merchant category."""
    return tx.monthly_spend_by_category(tables.card_transactions(spark, tables_dir))


def panel_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pn.monthly_panel(current(spark, tables_dir), tables.card_transactions(spark, tables_dir))


def monthly_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dense customer-by-month panel, written partitioned by month.

    Rows are clustered by month before the write, each month spread over
    ``shuffle partitions // 108`` customer buckets (at least one), so the
    table gets a bounded number of files per month at any scale.
    """
    panel = panel_frame(spark, tables_dir)
    per_month = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")) // 108)
    bucket = F.pmod(F.xxhash64("customer_id"), F.lit(per_month))
    clustered = panel.repartition("month", bucket)
    return write_and_reload(clustered, run_path(spark, "activity", "panel"), partition_by=["month"]).select(
        "customer_id", "month", "spend", "frequency", "monthly_income", "balance")


def indicators_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pn.panel_indicators(panel_frame(spark, tables_dir))


def panel_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rolling activity indicators per customer and month."""
    return indicators_frame(spark, tables_dir)


def panel_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, customers, months, break rate and mean activity of the indicator panel."""
    return pn.panel_summary(indicators_frame(spark, tables_dir))


def customer_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last twelve monthly indicator vectors of each customer."""
    return pn.last_sequences(indicators_frame(spark, tables_dir))


CURRENT_SQL = """
WITH cur AS (
  SELECT * FROM bank_customers
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1
), mv AS (
  SELECT * FROM card_transactions QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY ingested_at) = 1
)"""

CUSTOMER_MONTHLY_SPEND_BY_CATEGORY_SQL = CURRENT_SQL + """
SELECT customer_id, date_trunc('month', booked_at AT TIME ZONE 'UTC')::DATE AS month,
       coalesce(lower(trim(merchant_category)), 'unknown') AS category,
       count(*) AS n, sum(-amount) AS spend, count(*) FILTER (WHERE amount > 0) AS refunds
FROM mv WHERE kind = 'card' AND amount IS NOT NULL GROUP BY ALL
"""

TRANSACTION_QUALITY_REPORT_SQL = """
WITH t AS (SELECT * FROM card_transactions),
c AS (
  SELECT count(*) AS rows_, count(DISTINCT txn_id) AS d,
         count(*) FILTER (WHERE ingested_at > booked_at + INTERVAL 24 HOURS) AS late,
         count(*) FILTER (WHERE amount IS NULL) AS na, count(*) FILTER (WHERE currency IS NULL) AS nc,
         count(*) FILTER (WHERE currency IS NOT NULL AND upper(trim(currency)) <> 'EUR') AS non_eur,
         count(*) FILTER (WHERE currency IS NOT NULL AND currency <> 'EUR' AND upper(trim(currency)) = 'EUR') AS var,
         count(*) FILTER (WHERE memo IS NULL) AS nm, count(*) FILTER (WHERE length(memo) > 1000) AS lm,
         count(*) FILTER (WHERE customer_id NOT IN (SELECT customer_id FROM bank_customers WHERE customer_id IS NOT NULL)) AS orphan
  FROM t
)
SELECT * FROM (
  SELECT 'rows' AS check, rows_ AS n FROM c UNION ALL SELECT 'distinct_txn', d FROM c UNION ALL
  SELECT 'repeated_rows', rows_ - d FROM c UNION ALL SELECT 'late_rows', late FROM c UNION ALL
  SELECT 'null_amount', na FROM c UNION ALL SELECT 'null_currency', nc FROM c UNION ALL
  SELECT 'non_eur_currency', non_eur FROM c UNION ALL SELECT 'raw_currency_variants', var FROM c UNION ALL
  SELECT 'null_memo', nm FROM c UNION ALL SELECT 'long_memo', lm FROM c UNION ALL
  SELECT 'orphan_customer', orphan FROM c
)
"""

PANEL_SQL = CURRENT_SQL + """,
months AS (SELECT CAST(m AS DATE) AS month FROM range(DATE '2015-01-01', DATE '2024-01-01', INTERVAL 1 MONTH) r(m)),
agg AS (
  SELECT customer_id, date_trunc('month', booked_at AT TIME ZONE 'UTC')::DATE AS month,
         sum(CASE WHEN amount < 0 THEN -amount ELSE 0 END) AS spend, count(*) AS k
  FROM mv GROUP BY ALL
), grid AS (
  SELECT c.customer_id, m.month,
         CASE WHEN c.estimated_salary IS NULL THEN 5000.0 ELSE CAST(round(CAST(CAST(c.estimated_salary / 12 AS VARCHAR) AS DECIMAL(38, 17)), 2) AS DOUBLE) END AS monthly_income,
         CASE WHEN c.balance IS NULL THEN 10000.0 ELSE greatest(c.balance, 0) END AS opening
  FROM cur c, months m
), p AS (
  SELECT g.customer_id, g.month, coalesce(a.spend, 0.0) AS spend, greatest(coalesce(a.k, 0), 0.5) AS frequency,
         g.monthly_income, g.opening
  FROM grid g LEFT JOIN agg a USING (customer_id, month)
), rec AS (
  SELECT customer_id, month, spend, frequency, monthly_income,
         opening + sum(0.1 * (monthly_income - spend)) OVER w AS s
  FROM p WINDOW w AS (PARTITION BY customer_id ORDER BY month ROWS UNBOUNDED PRECEDING)
), panel AS (
  SELECT customer_id, month, spend, frequency, monthly_income,
         s - least(0, min(s) OVER (PARTITION BY customer_id ORDER BY month ROWS UNBOUNDED PRECEDING)) AS balance
  FROM rec
)"""

MONTHLY_PANEL_SQL = PANEL_SQL + "\nSELECT * FROM panel\n"

INDICATORS_SQL = PANEL_SQL + """,
ind AS (
  SELECT customer_id, month, spend, balance, frequency,
         avg(frequency) OVER w3 AS frequency_mean, avg(balance) OVER w3 AS balance_mean,
         coalesce(stddev_samp(balance) OVER w3, 0.0) AS balance_std,
         (frequency - coalesce(lag(frequency) OVER w, frequency)) / (coalesce(lag(frequency) OVER w, frequency) + 1e-6) AS frequency_change,
         spend / (monthly_income + 1e-6) AS spend_ratio
  FROM panel
  WINDOW w AS (PARTITION BY customer_id ORDER BY month), w3 AS (PARTITION BY customer_id ORDER BY month ROWS 2 PRECEDING)
), ind2 AS (SELECT *, CAST(frequency_change < -0.30 AS INTEGER) AS is_break FROM ind)"""

PANEL_INDICATORS_SQL = INDICATORS_SQL + "\nSELECT * FROM ind2\n"

PANEL_SUMMARY_SQL = INDICATORS_SQL + """
SELECT count(*) AS rows, count(DISTINCT customer_id) AS customers, count(DISTINCT month) AS months,
       avg(is_break) AS break_rate, avg(spend) AS mean_spend, avg(frequency) AS mean_frequency
FROM ind2
"""

CUSTOMER_SEQUENCES_SQL = INDICATORS_SQL + """,
last12 AS (
  SELECT * FROM ind2 QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY month DESC) <= 12
)
SELECT customer_id,
       list([spend, balance, frequency, frequency_mean, balance_mean, balance_std, frequency_change, spend_ratio,
             CAST(is_break AS DOUBLE)] ORDER BY month) AS sequence,
       max(month) AS last_month
FROM last12 GROUP BY customer_id
"""
