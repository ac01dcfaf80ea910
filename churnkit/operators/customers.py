"""Customer export cleaning, features and data-quality counts.

The core banking system delivers one row per export; a customer appears
again when a row is re-delivered (an exact copy) or corrected (a later
``updated_at``). The current state of a customer is its row with the
greatest ``updated_at``.

Picking that row is a ``row_number() = 1`` filter over a window by
customer. Spark plans it as a group limit on both sides of the shuffle: each
task keeps only its newest row per customer before the exchange, so a
customer with many versions moves at most one row per task, like a partial
aggregation. Unlike an aggregation over a struct of all columns, the window
lets Catalyst prune the scan to the columns a query actually uses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnkit.functions.parsing import tidy_title

GEOGRAPHIES = ("France", "Germany", "Spain")
NUMERIC_FEATURES = (
    "credit_score", "age", "tenure", "balance", "num_of_products",
    "has_cr_card", "is_active_member", "estimated_salary",
)
GEO_FEATURES = ("geo_france", "geo_germany", "geo_spain")
MODEL_FEATURES = NUMERIC_FEATURES + GEO_FEATURES


def strip_space(c: Column) -> Column:
    """Remove leading and trailing white space (not only blanks)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def latest_rows(df: DataFrame, key: str = "customer_id", version: str = "updated_at") -> DataFrame:
    """One row per ``key``: the row with the greatest ``version`` (any one of equal copies)."""
    newest = Window.partitionBy(key).orderBy(F.col(version).desc_nulls_last())
    return df.withColumn("_rn", F.row_number().over(newest)).where(F.col("_rn") == 1).drop("_rn")


def current_customers(bank_customers: DataFrame) -> DataFrame:
    """Each customer's current row from the raw export."""
    return latest_rows(bank_customers)


def valid_label(c: Column) -> Column:
    return c.isNotNull() & c.isin(0, 1)


def clean_customers(bank_customers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Current customers with tidy text; returns ``(clean, rejected)``.

    ``rejected`` holds current rows whose churn label is not 0 or 1.
    """
    current = current_customers(bank_customers)
    tidy = current.select(
        "customer_id",
        strip_space(F.col("surname")).alias("surname"),
        "credit_score",
        tidy_title(strip_space(F.col("geography"))).alias("geography"),
        "gender", "age", "tenure", "balance", "num_of_products", "has_cr_card",
        "is_active_member", "estimated_salary", "exited", "opened_on", "updated_at",
    )
    ok = valid_label(F.col("exited"))
    return tidy.where(ok), tidy.where(~ok | F.col("exited").isNull())


def geography_flags(geography: Column) -> list[Column]:
    g = F.lower(strip_space(geography))
    return [F.coalesce((g == F.lit(level.lower())).cast("int"), F.lit(0)).alias(f"geo_{level.lower()}") for level in GEOGRAPHIES]


def customer_features(current: DataFrame, labelled: bool = True) -> DataFrame:
    """Model feature table from current customers: doubles, one-hot geography, complete rows.

    Customers without a valid churn label are left out unless ``labelled`` is false.
    """
    complete = valid_label(F.col("exited")) if labelled else F.lit(True)
    for c in NUMERIC_FEATURES:
        complete = complete & F.col(c).isNotNull()
    kept = current.where(complete)
    return kept.select(
        "customer_id",
        *[F.col(c).cast("double").alias(c) for c in NUMERIC_FEATURES],
        *geography_flags(F.col("geography")),
        F.col("exited").cast("int").alias("exited"),
    )


def customer_quality_report(bank_customers: DataFrame) -> DataFrame:
    """Counts of rows, exact repeats, superseded versions, nulls and bad geography."""
    cols = bank_customers.columns
    geo = F.lower(strip_space(F.col("geography")))
    raw = bank_customers.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum((geo.isNotNull() & ~geo.isin(*[g.lower() for g in GEOGRAPHIES])).cast("long")).alias("bad_geography"),
        *[F.sum(F.col(c).isNull().cast("long")).alias(f"null_{c}") for c in cols],
    )
    # Exact copies compare every column with nulls equal: a grouping on all
    # columns treats nulls as one value, which is what dropDuplicates does.
    distinct = bank_customers.dropDuplicates().agg(F.count(F.lit(1)).alias("distinct_rows"))
    both = raw.crossJoin(distinct)
    checks = ["rows", "distinct_rows", "exact_repeats", "customers", "superseded", "bad_geography"] + [f"null_{c}" for c in cols]
    both = both.withColumn("exact_repeats", F.col("rows") - F.col("distinct_rows")).withColumn(
        "superseded", F.col("distinct_rows") - F.col("customers")
    )
    stack = ", ".join(f"'{c}', CAST(coalesce(`{c}`, 0) AS BIGINT)" for c in checks)
    return both.selectExpr(f"stack({len(checks)}, {stack}) AS (check, n)")


def upsert_versions(table: DataFrame, batch: DataFrame, key: str = "customer_id", version: str = "updated_at") -> DataFrame:
    """Merge one export batch into a table: insert new keys, replace older versions.

    Repeats and older versions are ignored, so replaying a batch leaves the
    table unchanged and any batch order gives the same final table.
    """
    return latest_rows(table.unionByName(batch), key, version)


def customer_value(current: DataFrame, months: int = 24, margin: float = 0.05, lo: float = 500.0,
                   hi: float = 30000.0, default: float = 10000.0) -> DataFrame:
    """Lifetime value: ``clip(salary / 12 * months * margin, lo, hi)``, ``default`` without salary."""
    salary = F.col("estimated_salary")
    value = F.when(
        salary.isNotNull(),
        F.least(F.greatest(salary / F.lit(12.0) * F.lit(float(months)) * F.lit(margin), F.lit(lo)), F.lit(hi)),
    ).otherwise(F.lit(default))
    return current.select("customer_id", value.cast("double").alias("value"))
