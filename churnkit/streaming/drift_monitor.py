"""Streaming drift monitor over the score log.

Scores arrive as files in scoring order. Each micro-batch is labelled by a
stream-static join with the current customers, turned into 0/1 errors,
and fed per model to a Page-Hinkley detector whose state (rows seen and
the four detector scalars) lives in Spark's state store through
``applyInPandasWithState``. Alarms go to a Parquet file sink; the sink's
commit log and the state store share one checkpoint, so a stop and
restart neither repeats nor loses an alarm.

:func:`adwin_monitor` watches the same errors with an adaptive window, whose
runs of neighbouring errors are the state.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from churnkit.operators.drift import ErrorWindow, PageHinkley
from churnkit.streaming.movement_ingest import parquet_stream

ALARM_SCHEMA = T.StructType([
    T.StructField("model_name", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("scored_at", T.TimestampType()),
])
STATE_SCHEMA = T.StructType([
    T.StructField("rows", T.LongType()),
    T.StructField("n", T.LongType()),
    T.StructField("mean", T.DoubleType()),
    T.StructField("cum", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
])


TEST_SCHEMA = T.StructType([
    *ALARM_SCHEMA.fields,
    T.StructField("n", T.LongType()),
    T.StructField("error_rate", T.DoubleType()),
    T.StructField("alarm", T.BooleanType()),
])
WINDOW_SCHEMA = T.StructType([
    T.StructField("rows", T.LongType()),
    T.StructField("runs", T.ArrayType(T.LongType())),
    T.StructField("per_length", T.ArrayType(T.LongType())),
])


def _monitor(threshold: float, delta: float):
    def update(key, batches, state):
        if state.exists:
            rows, n, mean, cum, low = state.get
        else:
            rows, n, mean, cum, low = 0, 0, 0.0, 0.0, 0.0
        pdf = pd.concat(list(batches), ignore_index=True).sort_values(["scored_at", "score_id"], kind="stable")
        detector = PageHinkley(threshold, delta, state=(n, mean, cum, low))
        hits = detector.run(pdf["error"].to_numpy(dtype="float64"))
        out = pd.DataFrame({
            "model_name": [key[0]] * len(hits),
            "seq": [rows + i for i in hits],
            "scored_at": pdf["scored_at"].iloc[hits].to_list(),
        })
        state.update((rows + len(pdf),) + tuple(detector.state()))
        yield out
    return update


def _watch(delta: float):
    def update(key, batches, state):
        rows, runs, per_length = state.get if state.exists else (0, [], [])
        starts = [sum(per_length[:i]) for i in range(len(per_length) + 1)]
        window = ErrorWindow([list(runs)[a:b] for a, b in zip(starts, starts[1:])], delta)
        pdf = pd.concat(list(batches), ignore_index=True).sort_values(["scored_at", "score_id"], kind="stable")
        tests = window.run(pdf["error"].to_numpy())
        state.update((rows + len(pdf), [int(x) for level in window.levels for x in level], [len(level) for level in window.levels]))
        at = [position for position, *_ in tests]
        yield pd.DataFrame({
            "model_name": [key[0]] * len(tests),
            "seq": [rows + position for position in at],
            "scored_at": pdf["scored_at"].iloc[at].to_list(),
            "n": [n for _, n, _, _ in tests],
            "error_rate": [rate for _, _, rate, _ in tests],
            "alarm": [alarm for *_, alarm in tests],
        })
    return update


def error_feed(spark: SparkSession, scores_dir: str, current: DataFrame, file_glob: str, files_per_batch: int | None,
               decision: float) -> DataFrame:
    """The score files as a stream of 0/1 errors of customers whose label is known."""
    scores = parquet_stream(spark, scores_dir, file_glob, files_per_batch)
    labels = current.select("customer_id", F.col("exited").alias("label")).where(F.col("label").isin(0, 1))
    return scores.where(F.col("score").isNotNull()).join(labels, "customer_id").select(
        "model_name", "score_id", "scored_at",
        ((F.col("score") >= F.lit(decision)).cast("int") != F.col("label")).cast("int").alias("error"),
    )


def _write_available(rows: DataFrame, checkpoint: str, path: str) -> None:
    query = (rows.writeStream.format("parquet").option("path", path)
             .option("checkpointLocation", checkpoint).outputMode("append").trigger(availableNow=True).start())
    query.awaitTermination()


def drift_monitor(spark: SparkSession, scores_dir: str, current: DataFrame, checkpoint: str, alarms_path: str,
                  file_glob: str = "*.parquet", threshold: float = 50.0, delta: float = 0.01,
                  files_per_batch: int | None = None, decision: float = 0.5) -> None:
    """Run the monitor over all score files of ``scores_dir`` available now; resumes from ``checkpoint``."""
    errors = error_feed(spark, scores_dir, current, file_glob, files_per_batch, decision)
    alarms = errors.groupBy("model_name").applyInPandasWithState(
        _monitor(threshold, delta), ALARM_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )
    _write_available(alarms, checkpoint, alarms_path)


def adwin_monitor(spark: SparkSession, scores_dir: str, current: DataFrame, checkpoint: str, tests_path: str,
                  file_glob: str = "*.parquet", delta: float = 0.002, files_per_batch: int | None = None, decision: float = 0.5) -> None:
    """Test each model's adaptive window every 32 errors, over all score files available now; resumes from ``checkpoint``."""
    errors = error_feed(spark, scores_dir, current, file_glob, files_per_batch, decision)
    tests = errors.groupBy("model_name").applyInPandasWithState(
        _watch(delta), TEST_SCHEMA, WINDOW_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )
    _write_available(tests, checkpoint, tests_path)
