"""Readers for the bank's tables stored as Parquet, one folder per table set.

Each reader selects only the columns it declares, so Catalyst prunes the
Parquet scan to them, and filters written by callers are pushed into the
scan as ``PushedFilters``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnkit.session import prepare

BANK_CUSTOMERS = (
    "customer_id", "surname", "credit_score", "geography", "gender", "age", "tenure",
    "balance", "num_of_products", "has_cr_card", "is_active_member", "estimated_salary",
    "exited", "opened_on", "updated_at",
)
CARD_TRANSACTIONS = (
    "txn_id", "customer_id", "booked_at", "kind", "amount", "currency",
    "merchant_category", "channel", "memo", "ingested_at",
)
SCORE_LOG = (
    "score_id", "run_date", "model_name", "model_version", "customer_id", "scored_at",
    "score", "segment",
)
MARKET_QUOTES = ("obs_date", "eur_rate", "bank_index", "volatility", "confidence", "credit_spread")
SEGMENT_CENTROIDS = ("segment", "feature", "center")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, columns=None) -> DataFrame:
    """Read one Parquet table of a table set, optionally pruned to ``columns``."""
    prepare(spark)
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df


def bank_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "bank_customers", BANK_CUSTOMERS)


def card_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "card_transactions", CARD_TRANSACTIONS)


def score_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "score_log", SCORE_LOG)


def market_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "market_quotes", MARKET_QUOTES)


def segment_centroids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "segment_centroids", SEGMENT_CENTROIDS)
