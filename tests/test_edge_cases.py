"""Tables on which statistics are undefined, and jobs that run on several folders."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from churnkit.operators.churn_rates import volatility_churn_index
from churnkit.operators.customers import customer_quality_report
from churnkit.operators.describe import least_squares
from churnkit.operators.evaluation import delong_test
from churnkit.operators.market import SERIES, regime_stats
from churnkit.plans import customer_reports


def test_constant_columns_have_no_z_score_and_no_p_value(spark):
    monthly = spark.createDataFrame([(k, 20.0) for k in range(6)], "month int, volatility double")
    index = volatility_churn_index(monthly, spark.createDataFrame([(0.1,)], "base double"))
    assert {r.z for r in index.collect()} == {None}
    fit = least_squares(monthly, "month", "volatility").first()
    assert fit.slope == 0 and fit.p_value is None


def test_delong_of_a_run_with_one_class(spark):
    pairs = [(1, k, k % 2, k / 9, k / 7) for k in range(8)] + [(2, k, 1, k / 9, k / 7) for k in range(8)]
    rows = delong_test(spark.createDataFrame(pairs, "run_date int, customer_id long, label int, score_a double, score_b double")).collect()
    assert 1 in {r.run_date for r in rows}


def test_regimes_without_values_keep_their_rows(spark):
    columns = ", ".join(f"{s} double" for s in SERIES)
    empty = spark.createDataFrame([], f"obs_date date, {columns}")
    rows = regime_stats(empty).collect()
    assert len(rows) == 3 * len(SERIES) and {r.n for r in rows} == {0}


def test_quality_report_of_an_empty_table(spark, sf001):
    rows = customer_quality_report(spark.read.parquet(f"{sf001}/bank_customers.parquet").limit(0)).collect()
    assert rows and {r.n for r in rows} == {0}


def test_a_second_run_leaves_the_first_result(spark, sf001):
    small = customer_reports.clean_customers(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    n = small.count()
    assert customer_reports.clean_customers(spark, sf001).count() > n == small.count()
