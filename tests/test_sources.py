"""CSV readers and report sinks: exact round trips through files written here."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from churnkit.sources.csv_files import read_customers_csv, read_macro_csv
from churnkit.sources.sinks import write_report
from churnkit.session import run_path


def test_customer_csv_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="churnkit-csv-")
    rows = [("1", "619", "France", "0"), ("2", "x", " Spain ", "1"), ("3", "NaN", None, "1")]
    df = spark.createDataFrame(rows, "customer_id string, credit_score string, geography string, exited string")
    df.coalesce(1).write.option("header", True).option("sep", ";").csv(f"{folder}/customers")
    back = read_customers_csv(spark, f"{folder}/customers", numeric=("credit_score",)).orderBy("customer_id").collect()
    assert [r["credit_score"] for r in back] == [619.0, None, None]
    assert [r["exited"] for r in back] == [0, 1, 1]


def test_macro_csv_decimal_commas(spark):
    folder = tempfile.mkdtemp(prefix="churnkit-csv-")
    rows = [("1/1/2015", "-0,299", "139,84"), ("2/1/2015", "n/a", "#N/A"), ("5/1/2015", " 1,5 ", "")]
    spark.createDataFrame(rows, "DATES string, A string, B string").coalesce(1).write.option("header", True).option(
        "sep", ";").csv(f"{folder}/macro")
    back = read_macro_csv(spark, f"{folder}/macro", ["obs_date", "eur_rate", "bank_index"]).orderBy("obs_date").collect()
    assert [(r["eur_rate"], r["bank_index"]) for r in back] == [(-0.299, 139.84), (None, None), (1.5, None)]


def test_report_round_trip(spark):
    df = spark.range(5).select(F.col("id").alias("segment"), (F.col("id") * 1.5).alias("gain"))
    back = write_report(df, run_path(spark, "report_test"))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_current_customers_scan_reads_only_used_columns(spark, capsys):
    from churnkit.operators.customers import current_customers
    from churnkit.sources import tables
    from comparison import tables_dir

    current = current_customers(tables.bank_customers(spark, tables_dir("sf0.001")))
    current.select("customer_id", "estimated_salary").explain()
    plan = capsys.readouterr().out
    assert "ReadSchema: struct<customer_id:bigint,estimated_salary:double,updated_at:timestamp>" in plan
    # The newest row per customer is kept on each task before the shuffle.
    assert "WindowGroupLimit" in plan and "Partial" in plan
