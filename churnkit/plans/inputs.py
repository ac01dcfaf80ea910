"""Shared inputs of the jobs: current customers, labelled scores, feature tables.

Each is a lazy DataFrame over a folder of tables; jobs that use one input
several times persist it themselves.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.operators.customers import current_customers, customer_features
from churnkit.operators.evaluation import labelled_scores
from churnkit.operators.sampling import stratified_split
from churnkit.session import output_path, run_path
from churnkit.sources import tables
from churnkit.sources.sinks import write_and_reload


def current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's latest exported row."""
    return current_customers(tables.bank_customers(spark, tables_dir))


def features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model feature table of current customers."""
    return customer_features(current(spark, tables_dir))


def labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged scores with a non-null value, labelled from current customers."""
    return labelled_scores(tables.score_log(spark, tables_dir), current(spark, tables_dir))


def tables_version(spark: SparkSession, tables_dir: str, names=("bank_customers",)) -> str:
    """Changes whenever a file of the named tables does; lists files without reading them."""
    paths = [tables.table_path(tables_dir, name) for name in names]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    state = F.xxhash64("path", "length", "modificationTime").cast("decimal(20,0)")
    return "-".join(str(v) for v in files.agg(F.count(F.lit(1)), F.sum(state)).first())


def record_run(spark: SparkSession, runs: str, path: str, version: str) -> None:
    """Add a finished run, its folder and the state of its tables, to the list at ``runs``."""
    done = spark.createDataFrame([(path, version)], "path string, tables_version string")
    done.withColumn("finished_at", F.current_timestamp()).write.mode("append").parquet(runs)


def last_run(spark: SparkSession, runs: str, version: str | None = None) -> str | None:
    """Folder of the latest run in the list at ``runs``, of any or of one state of the tables; None without one."""
    try:
        found = spark.read.parquet(runs)
    except AnalysisException:
        return None
    last = (found if version is None else found.where(F.col("tables_version") == version)).orderBy(F.desc("finished_at")).first()
    return last["path"] if last else None


def stored_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train, validation and test assignment, written once for each state of the customer export and read by all later jobs."""
    runs = output_path(spark, "splits", hashlib.md5(tables_dir.encode()).hexdigest()[:16])
    version = tables_version(spark, tables_dir)
    path = last_run(spark, runs, version)
    if path:
        return spark.read.parquet(path)
    path = run_path(spark, "customers", "split")
    split = write_and_reload(stratified_split(features(spark, tables_dir)).select("customer_id", "exited", "split"), path)
    record_run(spark, runs, path, version)
    return split
