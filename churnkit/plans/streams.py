"""Streaming and incremental jobs: movement ingest, drift monitor, segment tracking.

Each job keeps its checkpoint and output below the shared folder. The
functions here start a fresh run (new folders) and return the final
table; the underlying jobs in :mod:`churnkit.streaming` take explicit
checkpoint and table paths so a scheduled deployment resumes where it
stopped.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.operators import segments as seg
from churnkit.operators.drift import share_alarms
from churnkit.operators.scores import validate_scores
from churnkit.plans.inputs import current, features
from churnkit.session import run_path
from churnkit.sources import tables
from churnkit.sources.sinks import write_table
from churnkit.streaming.drift_monitor import ALARM_SCHEMA, TEST_SCHEMA, adwin_monitor, drift_monitor
from churnkit.streaming.movement_ingest import ingest_movements, movement_table
from churnkit.streaming.segment_tracking import track_segments

REFIT_MONTH = datetime.date(2020, 3, 1)


def drift_monitor_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page-Hinkley alarms per model from the score log read as a stream."""
    alarms = run_path(spark, "drift_monitor", "alarms")
    checkpoint = alarms.rsplit("/", 1)[0] + "/checkpoint"
    drift_monitor(spark, tables_dir, current(spark, tables_dir), checkpoint, alarms, file_glob="score_log.parquet")
    return spark.read.schema(ALARM_SCHEMA).parquet(alarms)


def adwin_monitor_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every test of the models' adaptive error windows, and whether it raised an alarm, from the score log read as a stream."""
    tests = run_path(spark, "adwin_monitor", "tests")
    checkpoint = tests.rsplit("/", 1)[0] + "/checkpoint"
    adwin_monitor(spark, tables_dir, current(spark, tables_dir), checkpoint, tests, file_glob="score_log.parquet")
    return spark.read.schema(TEST_SCHEMA).parquet(tests)


def ingest_transactions_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The movement table after ingesting the whole feed as a stream."""
    table = run_path(spark, "movements", "table")
    checkpoint = table.rsplit("/", 1)[0] + "/checkpoint"
    ingest_movements(spark, tables_dir, table, checkpoint, file_glob="card_transactions.parquet")
    return movement_table(spark, table)


def tracking_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    """z vectors of customer features (as for assignment) with the opening month."""
    z = seg.zscore_features(features(spark, tables_dir))
    opened = current(spark, tables_dir).select("customer_id", F.trunc("opened_on", "month").alias("month"))
    return z.join(opened, "customer_id").where(F.col("month").isNotNull())


def track_segments_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly segment shares and adapted centroids, month by month from the stored centroids."""
    centers = seg.centroid_matrix(tables.segment_centroids(spark, tables_dir))
    state = run_path(spark, "segment_tracking", "state")
    return track_segments(spark, tracking_input(spark, tables_dir), centers, state).drop("refitted")


def segment_drift_alarms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months in which a segment's share of arriving customers has moved for good."""
    return share_alarms(track_segments_stream(spark, tables_dir))


def segmentation_upkeep_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segment tracking that fits the centroids anew in March 2020, when the customer mix broke with the past."""
    centers = seg.centroid_matrix(tables.segment_centroids(spark, tables_dir))
    state = run_path(spark, "segmentation_upkeep", "state")
    return track_segments(spark, tracking_input(spark, tables_dir), centers, state, refit_when=lambda month, _: month == REFIT_MONTH)


def validate_score_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity and reason for every logged score; writes clean and quarantined rows."""
    checked = validate_scores(tables.score_log(spark, tables_dir), tables.bank_customers(spark, tables_dir))
    base = run_path(spark, "score_validation")
    write_table(checked.where("valid").drop("valid", "reason"), base + "/clean")
    write_table(checked.where(~F.col("valid")).drop("valid"), base + "/quarantine")
    return checked.select("score_id", "valid", "reason")


VALIDATE_SCORE_LOG_SQL = """
SELECT s.score_id,
       CASE WHEN s.score IS NULL OR s.score < 0 OR s.score > 1 OR c.customer_id IS NULL
                 OR lower(trim(s.model_name)) NOT IN ('logistic', 'forest', 'boosted', 'sequence', 'mixture')
            THEN false ELSE true END AS valid,
       CASE WHEN s.score IS NULL THEN 'null_score'
            WHEN s.score < 0 OR s.score > 1 THEN 'out_of_range'
            WHEN c.customer_id IS NULL THEN 'unknown_customer'
            WHEN lower(trim(s.model_name)) NOT IN ('logistic', 'forest', 'boosted', 'sequence', 'mixture') THEN 'unknown_model'
       END AS reason
FROM score_log s LEFT JOIN (SELECT DISTINCT customer_id FROM bank_customers) c USING (customer_id)
"""

INGEST_TRANSACTIONS_STREAM_SQL = """
SELECT txn_id, customer_id, booked_at, kind, amount, upper(trim(currency)) AS currency, merchant_category,
       channel, memo, ingested_at
FROM card_transactions QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY ingested_at) = 1
"""
