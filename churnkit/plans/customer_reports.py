"""Jobs over the customer export: cleaning, quality, features and descriptions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.operators import customers as cust
from churnkit.operators import describe
from churnkit.operators.sampling import apply_standardizer, fit_standardizer
from churnkit.plans.inputs import features, stored_split
from churnkit.session import run_path
from churnkit.sources import tables
from churnkit.sources.sinks import write_and_reload, write_table


def clean_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current customers with tidy text, written as the clean customer table.

    Current rows whose churn label is not 0 or 1 go to a rejects table.
    """
    clean, rejected = cust.clean_customers(tables.bank_customers(spark, tables_dir))
    write_table(rejected, run_path(spark, "customers", "rejected"))
    return write_and_reload(clean, run_path(spark, "customers", "clean"))


def customer_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row, repeat, version and null counts of the raw customer export."""
    return cust.customer_quality_report(tables.bank_customers(spark, tables_dir))


def customer_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model feature table, written for the training jobs."""
    return write_and_reload(features(spark, tables_dir), run_path(spark, "customers", "features"))


def upsert_customer_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the export day by day into the customer table, newest version winning.

    Each calendar day of ``updated_at`` is one batch; the merge keeps, per
    customer, the row with the greatest ``updated_at``, so a replayed or
    reordered batch changes nothing. Merging all days at once gives the same
    table as merging them one after another, which is what runs here.
    """
    raw = tables.bank_customers(spark, tables_dir).select(
        "customer_id", "surname", "credit_score", "geography", "balance", "is_active_member", "exited", "updated_at"
    )
    merged = cust.latest_rows(raw)
    return write_and_reload(merged, run_path(spark, "customers", "versions"))


def class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers per churn class and each class's share."""
    return describe.class_balance(features(spark, tables_dir))


MOMENT_COLUMNS = cust.MODEL_FEATURES + ("exited",)


def column_moments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, sample std, min and max of each numeric feature and the label."""
    return describe.column_moments(features(spark, tables_dir), MOMENT_COLUMNS)


def class_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """35-bin density histograms of six variables by churn class."""
    return describe.class_histogram(features(spark, tables_dir))


def spearman_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spearman correlations of nine customer columns, lower triangle."""
    return describe.spearman_matrix(features(spark, tables_dir))


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train, validation and test assignment, persisted for later jobs."""
    return stored_split(spark, tables_dir)


def standardize_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features z-scored with training-split statistics, for every split."""
    rows = features(spark, tables_dir).join(stored_split(spark, tables_dir).select("customer_id", "split"), "customer_id")
    cols = list(cust.MODEL_FEATURES)
    stats = fit_standardizer(rows, cols, fit_on=F.col("split") == "train")
    return apply_standardizer(rows, stats, cols, keep=["customer_id", "split", "exited"])


CURRENT_SQL = """
WITH cur AS (
  SELECT * FROM bank_customers
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1
)"""

FEATURES_SQL = CURRENT_SQL + """,
feat AS (
  SELECT customer_id, CAST(credit_score AS DOUBLE) AS credit_score, CAST(age AS DOUBLE) AS age,
         CAST(tenure AS DOUBLE) AS tenure, balance, CAST(num_of_products AS DOUBLE) AS num_of_products,
         CAST(has_cr_card AS DOUBLE) AS has_cr_card, CAST(is_active_member AS DOUBLE) AS is_active_member,
         estimated_salary,
         CAST(coalesce(lower(trim(geography)) = 'france', false) AS INTEGER) AS geo_france,
         CAST(coalesce(lower(trim(geography)) = 'germany', false) AS INTEGER) AS geo_germany,
         CAST(coalesce(lower(trim(geography)) = 'spain', false) AS INTEGER) AS geo_spain,
         exited
  FROM cur
  WHERE credit_score IS NOT NULL AND age IS NOT NULL AND tenure IS NOT NULL AND balance IS NOT NULL
    AND num_of_products IS NOT NULL AND has_cr_card IS NOT NULL AND is_active_member IS NOT NULL
    AND estimated_salary IS NOT NULL AND exited IN (0, 1)
)"""

CUSTOMER_FEATURES_SQL = FEATURES_SQL + "\nSELECT * FROM feat\n"

CLEAN_CUSTOMERS_SQL = CURRENT_SQL + """
SELECT customer_id, trim(surname) AS surname, credit_score,
       upper(substr(trim(geography), 1, 1)) || lower(substr(trim(geography), 2)) AS geography,
       gender, age, tenure, balance, num_of_products, has_cr_card, is_active_member, estimated_salary,
       exited, opened_on, updated_at
FROM cur WHERE exited IN (0, 1)
"""

UPSERT_CUSTOMER_VERSIONS_SQL = CURRENT_SQL + """
SELECT customer_id, surname, credit_score, geography, balance, is_active_member, exited, updated_at FROM cur
"""

CUSTOMER_QUALITY_REPORT_SQL = """
WITH t AS (SELECT * FROM bank_customers),
d AS (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM t)),
c AS (
  SELECT count(*) AS rows_, count(DISTINCT customer_id) AS customers,
         count(*) FILTER (WHERE geography IS NOT NULL AND lower(trim(geography)) NOT IN ('france', 'germany', 'spain')) AS bad_geo,
         count(*) FILTER (WHERE customer_id IS NULL) AS n1, count(*) FILTER (WHERE surname IS NULL) AS n2,
         count(*) FILTER (WHERE credit_score IS NULL) AS n3, count(*) FILTER (WHERE geography IS NULL) AS n4,
         count(*) FILTER (WHERE gender IS NULL) AS n5, count(*) FILTER (WHERE age IS NULL) AS n6,
         count(*) FILTER (WHERE tenure IS NULL) AS n7, count(*) FILTER (WHERE balance IS NULL) AS n8,
         count(*) FILTER (WHERE num_of_products IS NULL) AS n9, count(*) FILTER (WHERE has_cr_card IS NULL) AS n10,
         count(*) FILTER (WHERE is_active_member IS NULL) AS n11, count(*) FILTER (WHERE estimated_salary IS NULL) AS n12,
         count(*) FILTER (WHERE exited IS NULL) AS n13, count(*) FILTER (WHERE opened_on IS NULL) AS n14,
         count(*) FILTER (WHERE updated_at IS NULL) AS n15
  FROM t
)
SELECT * FROM (
  SELECT 'rows' AS check, rows_ AS n FROM c UNION ALL
  SELECT 'distinct_rows', d.n FROM d UNION ALL
  SELECT 'exact_repeats', c.rows_ - d.n FROM c, d UNION ALL
  SELECT 'customers', customers FROM c UNION ALL
  SELECT 'superseded', d.n - c.customers FROM c, d UNION ALL
  SELECT 'bad_geography', bad_geo FROM c UNION ALL
  SELECT 'null_customer_id', n1 FROM c UNION ALL SELECT 'null_surname', n2 FROM c UNION ALL
  SELECT 'null_credit_score', n3 FROM c UNION ALL SELECT 'null_geography', n4 FROM c UNION ALL
  SELECT 'null_gender', n5 FROM c UNION ALL SELECT 'null_age', n6 FROM c UNION ALL
  SELECT 'null_tenure', n7 FROM c UNION ALL SELECT 'null_balance', n8 FROM c UNION ALL
  SELECT 'null_num_of_products', n9 FROM c UNION ALL SELECT 'null_has_cr_card', n10 FROM c UNION ALL
  SELECT 'null_is_active_member', n11 FROM c UNION ALL SELECT 'null_estimated_salary', n12 FROM c UNION ALL
  SELECT 'null_exited', n13 FROM c UNION ALL SELECT 'null_opened_on', n14 FROM c UNION ALL
  SELECT 'null_updated_at', n15 FROM c
)
"""

CLASS_BALANCE_SQL = FEATURES_SQL + """
SELECT exited, count(*) AS n, count(*) / sum(count(*)) OVER () AS share FROM feat GROUP BY exited
"""

COLUMN_MOMENTS_SQL = FEATURES_SQL + """,
long AS (
  UNPIVOT (SELECT credit_score, age, tenure, balance, num_of_products, has_cr_card, is_active_member,
                  estimated_salary, CAST(geo_france AS DOUBLE) AS geo_france, CAST(geo_germany AS DOUBLE) AS geo_germany,
                  CAST(geo_spain AS DOUBLE) AS geo_spain, CAST(exited AS DOUBLE) AS exited FROM feat)
  ON COLUMNS(*) INTO NAME feature VALUE x
)
SELECT feature, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min, max(x) AS max FROM long GROUP BY feature
"""

STRATIFIED_SPLIT_SQL = FEATURES_SQL + """,
u AS (
  SELECT customer_id, exited,
         (CAST(('0x' || substr(md5('42:split:' || CAST(customer_id AS VARCHAR)), 1, 8)) AS BIGINT) + 0.5) / 4294967296.0 AS u
  FROM feat
), r AS (
  SELECT *, row_number() OVER (PARTITION BY exited ORDER BY u, customer_id) - 1 AS pos,
         count(*) OVER (PARTITION BY exited) AS m FROM u
)
SELECT customer_id, exited,
       CASE WHEN pos < floor((m * 2000 + 5000) / 10000) THEN 'test'
            WHEN pos < floor((m * 2000 + 5000) / 10000) + floor((m * 1500 + 5000) / 10000) THEN 'validation'
            ELSE 'train' END AS split
FROM r
"""

STANDARDIZE_FEATURES_SQL = """
WITH s AS (""" + STRATIFIED_SPLIT_SQL + """), f AS (""" + CUSTOMER_FEATURES_SQL + """),
x AS (SELECT f.*, s.split FROM f JOIN s USING (customer_id)),
st AS (
  SELECT """ + ", ".join(
    f"avg({c}) AS m_{c}, CASE WHEN min({c}) = max({c}) OR stddev_pop({c}) = 0 THEN 1.0 ELSE stddev_pop({c}) END AS s_{c}"
    for c in cust.MODEL_FEATURES) + """
  FROM x WHERE split = 'train'
)
SELECT customer_id, split, exited, """ + ", ".join(f"({c} - m_{c}) / s_{c} AS z_{c}" for c in cust.MODEL_FEATURES) + """
FROM x, st
"""

CLASS_HISTOGRAM_SQL = FEATURES_SQL + """,
long AS (
  UNPIVOT (SELECT exited, credit_score, age, tenure, balance, num_of_products, estimated_salary FROM feat)
  ON credit_score, age, tenure, balance, num_of_products, estimated_salary INTO NAME variable VALUE x
), rg AS (
  SELECT variable, exited, count(*) AS n,
         CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo0,
         CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi0
  FROM long GROUP BY ALL
), grid AS (
  SELECT rg.*, b.bin, lo0 + b.bin * ((hi0 - lo0) / 35.0) AS lo,
         CASE WHEN b.bin = 34 THEN hi0 ELSE lo0 + (b.bin + 1) * ((hi0 - lo0) / 35.0) END AS hi
  FROM rg, (SELECT range AS bin FROM range(35)) b
)
SELECT g.variable, g.exited, CAST(g.bin AS INTEGER) AS bin, g.lo, g.hi,
       count(l.x) AS count, count(l.x) / (g.n * ((g.hi0 - g.lo0) / 35.0)) AS density
FROM grid g LEFT JOIN long l
  ON l.variable = g.variable AND l.exited = g.exited AND l.x >= g.lo AND (l.x < g.hi OR (g.bin = 34 AND l.x <= g.hi))
GROUP BY g.variable, g.exited, g.bin, g.lo, g.hi, g.n, g.lo0, g.hi0
"""

SPEARMAN_MATRIX_SQL = FEATURES_SQL + """,
long AS (
  SELECT customer_id, col, x FROM (
    UNPIVOT (SELECT customer_id, credit_score, age, tenure, balance, num_of_products, has_cr_card,
                    is_active_member, estimated_salary, CAST(exited AS DOUBLE) AS exited FROM feat)
    ON credit_score, age, tenure, balance, num_of_products, has_cr_card, is_active_member, estimated_salary, exited
    INTO NAME col VALUE x)
), ranked AS (
  SELECT customer_id, col, (rank() OVER (PARTITION BY col ORDER BY x)
          + count(*) OVER (PARTITION BY col, x) - 1 + rank() OVER (PARTITION BY col ORDER BY x)) / 2.0 AS r
  FROM long
), ord AS (
  SELECT * FROM (VALUES ('credit_score', 0), ('age', 1), ('tenure', 2), ('balance', 3), ('num_of_products', 4),
                        ('has_cr_card', 5), ('is_active_member', 6), ('estimated_salary', 7), ('exited', 8)) v(col, i)
)
SELECT a.col AS col_a, b.col AS col_b,
       CASE WHEN stddev_pop(a.r) = 0 OR stddev_pop(b.r) = 0 THEN NULL ELSE corr(a.r, b.r) END AS rho
FROM ranked a JOIN ranked b USING (customer_id)
JOIN ord oa ON oa.col = a.col JOIN ord ob ON ob.col = b.col
WHERE ob.i < oa.i
GROUP BY a.col, b.col
"""
