"""Segment tracking: monthly micro-batches that assign, record shares and adapt.

Customers arrive by opening month. For each month, in order, the batch is
assigned to the nearest current centroid, each segment's share of the
batch is recorded, and every centroid moves ``alpha`` of the way to the
mean of its batch members (a segment without members stays).

The input is first written once to the shared folder, partitioned by
month, so each month's job reads only that month's files (partition
pruning), not the whole input, and a lost executor costs no recomputation
of the input. Each month is then one distributed job over that month's
customers: the centroids (k x d numbers) are compiled into the assignment
expression, and only k rows of counts and sums come back. The state after each month
is written as its own version, ``state/month=YYYY-MM-01``; a restart reads
the newest version and continues with the following month, so a month
that was already applied is never applied twice. Writing a version is the
commit point: a month whose write did not finish is simply redone, its refit
included.

The caller can set a condition on which the moved centroids of a month give
way to k-means centroids of its batch, under the old segment numbers.
"""

from __future__ import annotations

import datetime
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.operators.clustering import refit_centroids
from churnkit.operators.segments import SEGMENT_FEATURES, nearest
from churnkit.session import run_path

STATE_SCHEMA = "segment int, n bigint, share_pct double, center array<double>, refitted boolean"


def _load_state(spark: SparkSession, state_path: str):
    try:
        states = spark.read.parquet(state_path)
    except AnalysisException:
        return None, None
    latest = states.agg(F.max("month").alias("m")).head()["m"]
    if latest is None:
        return None, None
    rows = states.where(F.col("month") == F.lit(latest)).select("segment", "center").collect()
    return latest, {int(r["segment"]): list(r["center"]) for r in rows}


def track_segments(spark: SparkSession, zrows: DataFrame, start_centers: dict[int, list[float]], state_path: str,
                   alpha: float = 0.15, features=SEGMENT_FEATURES,
                   refit_when: Callable[[datetime.date, dict[int, float]], bool] | None = None) -> DataFrame:
    """Process every month of ``zrows`` (``month`` plus ``z_<feature>`` columns) not yet in the state.

    ``refit_when`` gets the month and each segment's share of its batch, and
    says whether to refit. A batch with fewer different rows than segments is
    never refitted. Returns the recorded history: one row per month and segment.
    """
    zcols = [f"z_{f}" for f in features]
    staged = run_path(spark, "segment_tracking", "input")
    # Sorting within tasks lets each task write its months one file at a time.
    (zrows.select("month", *zcols).sortWithinPartitions("month")
     .write.partitionBy("month").parquet(staged))
    rows = spark.read.parquet(staged)
    months = [r["month"] for r in rows.select("month").distinct().orderBy("month").collect()]
    done, centers = _load_state(spark, state_path)
    if centers is None:
        centers = {int(k): list(v) for k, v in start_centers.items()}
    for month in months:
        if done is not None and month <= done:
            continue
        best = nearest(zcols, centers)
        stats = (rows.where(F.col("month") == F.lit(month)).withColumn("_s", best["segment"])
                 .groupBy("_s").agg(F.count(F.lit(1)).alias("n"), *[F.sum(c).alias(c) for c in zcols]).collect())
        total = sum(r["n"] for r in stats)
        by_seg = {int(r["_s"]): r for r in stats}
        shares = {s: 100.0 * by_seg[s]["n"] / total if s in by_seg else 0.0 for s in centers}
        for s, c in centers.items():
            r = by_seg.get(s)
            if r:
                centers[s] = [alpha * (r[z] / r["n"]) + (1.0 - alpha) * v for z, v in zip(zcols, c)]
        refitted = refit_when is not None and refit_when(month, shares)
        if refitted:
            batch = rows.where(F.col("month") == F.lit(month)).select(*zcols)
            refitted = batch.distinct().limit(len(centers)).count() == len(centers)
            if refitted:
                centers = dict(sorted(refit_centroids(batch, centers, features).items()))
        out = [(s, int(by_seg[s]["n"]) if s in by_seg else 0, shares[s], [float(v) for v in c], refitted) for s, c in centers.items()]
        version = spark.createDataFrame(out, STATE_SCHEMA)
        version.coalesce(1).write.mode("overwrite").parquet(f"{state_path.rstrip('/')}/month={month.isoformat()}")
    history = spark.read.parquet(state_path)
    return history.select(F.to_date("month").alias("month"), "segment", "n", "share_pct", "center", "refitted")
