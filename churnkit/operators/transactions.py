"""Account movements: de-duplication, quality counts and spend by category.

The movement feed is the largest table, and one house account holds about
a tenth of its rows. Everything keyed by customer therefore aggregates
before it shuffles (partial aggregation collapses the hot account to one
row per task and group), and de-duplication shuffles by ``txn_id``, which
is spread evenly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit.operators.customers import strip_space


def distinct_movements(txns: DataFrame) -> DataFrame:
    """One row per ``txn_id``; re-deliveries are exact copies, so any copy will do."""
    return txns.dropDuplicates(["txn_id"])


def tidy_currency(c):
    return F.upper(strip_space(c))


def utc_month(ts) -> "F.Column":
    return F.trunc(F.to_date(ts), "month")


def transaction_quality_report(txns: DataFrame, customers: DataFrame, late_hours: int = 24,
                               long_memo: int = 1000) -> DataFrame:
    """Counts of repeats, late arrivals, nulls and unexpected values in the feed."""
    cur = tidy_currency(F.col("currency"))
    late = F.col("ingested_at") > F.col("booked_at") + F.expr(f"INTERVAL {late_hours} HOURS")
    # Rows per customer first, so the orphan check joins one row per customer
    # instead of every movement of the hot account.
    per_customer = txns.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(late).alias("_late"),
        F.count_if(F.col("amount").isNull()).alias("_null_amount"),
        F.count_if(F.col("currency").isNull()).alias("_null_currency"),
        F.count_if(F.col("currency").isNotNull() & (cur != "EUR")).alias("_non_eur"),
        F.count_if(F.col("currency").isNotNull() & (F.col("currency") != "EUR") & (cur == "EUR")).alias("_variants"),
        F.count_if(F.col("memo").isNull()).alias("_null_memo"),
        F.count_if(F.char_length("memo") > long_memo).alias("_long_memo"),
    )
    known = customers.select("customer_id").distinct().withColumn("_known", F.lit(True))
    tagged = per_customer.join(known, "customer_id", "left")
    totals = tagged.agg(
        F.sum("_rows").alias("rows"), F.sum("_late").alias("late_rows"),
        F.sum("_null_amount").alias("null_amount"), F.sum("_null_currency").alias("null_currency"),
        F.sum("_non_eur").alias("non_eur_currency"), F.sum("_variants").alias("raw_currency_variants"),
        F.sum("_null_memo").alias("null_memo"), F.sum("_long_memo").alias("long_memo"),
        F.sum(F.when(F.col("_known").isNull(), F.col("_rows")).otherwise(0)).alias("orphan_customer"),
    )
    distinct = txns.agg(F.count_distinct("txn_id").alias("distinct_txn"))
    both = totals.crossJoin(distinct).withColumn("repeated_rows", F.col("rows") - F.col("distinct_txn"))
    checks = ["rows", "distinct_txn", "repeated_rows", "late_rows", "null_amount", "null_currency",
              "non_eur_currency", "raw_currency_variants", "null_memo", "long_memo", "orphan_customer"]
    stack = ", ".join(f"'{c}', CAST(coalesce(`{c}`, 0) AS BIGINT)" for c in checks)
    return both.selectExpr(f"stack({len(checks)}, {stack}) AS (check, n)")


def monthly_spend_by_category(txns: DataFrame) -> DataFrame:
    """Card spend per customer, month and merchant category (refunds reduce spend)."""
    # Copies of a movement are identical, so what is not wanted can go before they are matched.
    card = distinct_movements(txns.where((F.col("kind") == "card") & F.col("amount").isNotNull()))
    category = F.coalesce(F.lower(strip_space(F.col("merchant_category"))), F.lit("unknown"))
    return card.groupBy(
        "customer_id", utc_month(F.col("booked_at")).alias("month"), category.alias("category")
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(-F.col("amount")).alias("spend"),
        F.count_if(F.col("amount") > 0).alias("refunds"),
    )
