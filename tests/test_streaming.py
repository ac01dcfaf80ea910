"""Streaming jobs: the final tables equal the batch results, also across a stop and restart."""

from __future__ import annotations

import datetime
import math
import os
import shutil
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from churnkit.operators import segments as seg
from churnkit.plans import streams
from churnkit.plans.streams import tracking_input
from churnkit.session import run_path
from churnkit.sources import tables
from churnkit.streaming.movement_ingest import ingest_movements, movement_table, tidy_movements
from churnkit.streaming.segment_tracking import track_segments
from comparison import tables_dir


def _split_files(df, order_col, parts, folder, name):
    """Write ``df`` as several flat Parquet files in ``order_col`` order, the way a feed delivers them."""
    ranked = df.withColumn("_b", F.ntile(parts).over(Window.orderBy(order_col)))
    for b in range(1, parts + 1):
        out = f"{folder}/_write_{b:02d}"
        ranked.where(F.col("_b") == b).drop("_b").coalesce(1).write.parquet(out)
        part = next(p for p in os.listdir(out) if p.endswith(".parquet"))
        shutil.copy(f"{out}/{part}", f"{folder}/{name}_{b:02d}.parquet")


def _deliver(src, dst, name, b):
    shutil.copy(f"{src}/{name}_{b:02d}.parquet", f"{dst}/{name}_{b:02d}.parquet")


def _window_tests(errors):
    """The adaptive window row by row: runs as (length, errors), and (seq, n, rate, alarm) every 32 rows."""
    runs, found = [], []
    for seq, error in enumerate(errors):
        runs.append((1, error))
        merged = True
        while merged:
            merged = False
            for length in {x for x, _ in runs}:
                same = [k for k, (x, _) in enumerate(runs) if x == length]
                if len(same) == 6:
                    a, b = same[:2]
                    runs[a : b + 1] = [(2 * length, runs[a][1] + runs[b][1])]
                    merged = True
                    break
        n, total = sum(x for x, _ in runs), sum(e for _, e in runs)
        if n % 32 == 0:
            rate, alarm, n0, e0 = total / n, False, 0, 0
            for length, e in runs[:-1]:
                n0, e0 = n0 + length, e0 + e
                if min(n0, n - n0) >= 5:
                    m, g = 1 / (n0 - 4) + 1 / (n - n0 - 4), math.log(2 * math.log(n) / 0.002)
                    alarm |= abs(e0 / n0 - (total - e0) / (n - n0)) > math.sqrt(2 * m * rate * (1 - rate) * g) + 2 * m * g / 3
            found.append((seq, n, round(rate, 12), alarm))
            runs = [] if alarm else runs
    return found


def test_movement_ingest_restart_no_loss_no_repeat(spark):
    folder = tables_dir("odd")
    feed = tables.card_transactions(spark, folder)
    files = tempfile.mkdtemp(prefix="churnkit-moves-")
    _split_files(feed, "ingested_at", 3, files, "part")
    staged = tempfile.mkdtemp(prefix="churnkit-moves-stage-")
    _deliver(files, staged, "part", 1)
    base = run_path(spark, "test_ingest")
    ingest_movements(spark, staged, base + "/table", base + "/ckpt")
    for b in (2, 3):
        _deliver(files, staged, "part", b)
    ingest_movements(spark, staged, base + "/table", base + "/ckpt")
    # Running again with nothing new changes nothing.
    ingest_movements(spark, staged, base + "/table", base + "/ckpt")
    got = movement_table(spark, base + "/table")
    assert got.count() == got.select("txn_id").distinct().count() == feed.select("txn_id").distinct().count()
    want = tidy_movements(feed)
    assert got.exceptAll(want.select(*got.columns)).count() == 0


def _in_parts(spark, folder, names):
    """The named tables again, each as a folder of three files."""
    parted = tempfile.mkdtemp(prefix="churnkit-parted-")
    for name in names:
        spark.read.parquet(f"{folder}/{name}.parquet").repartition(3).write.parquet(f"{parted}/{name}.parquet")
    return parted


def _same_rows(a, b):
    return a.count() == b.count() and a.exceptAll(b).count() == 0


def test_adaptive_window_reads_a_log_of_one_file_or_of_parts(spark):
    folder = tables_dir("sf0.01")
    whole = streams.adwin_monitor_stream(spark, folder)
    assert whole.count() > 0
    assert _same_rows(streams.adwin_monitor_stream(spark, _in_parts(spark, folder, ["bank_customers", "score_log"])), whole)


def test_drift_monitor_reads_a_log_of_one_file_or_of_parts(spark):
    folder = tables_dir("sf0.1")
    whole = streams.drift_monitor_stream(spark, folder)
    assert whole.count() > 0
    assert _same_rows(streams.drift_monitor_stream(spark, _in_parts(spark, folder, ["bank_customers", "score_log"])), whole)


def test_movement_ingest_reads_a_feed_of_one_file_or_of_parts(spark):
    folder = tables_dir("sf0.01")
    whole = streams.ingest_transactions_stream(spark, folder)
    assert whole.count() > 0
    assert _same_rows(streams.ingest_transactions_stream(spark, _in_parts(spark, folder, ["card_transactions"])), whole)


def test_segment_tracking_restart_applies_each_month_once(spark):
    folder = tables_dir("sf0.01")
    centers = seg.centroid_matrix(tables.segment_centroids(spark, folder))
    rows = tracking_input(spark, folder).persist()
    months = sorted(r["month"] for r in rows.select("month").distinct().collect())
    cut = months[len(months) // 2]
    state = run_path(spark, "test_tracking")
    track_segments(spark, rows.where(F.col("month") <= cut), centers, state)
    resumed = track_segments(spark, rows, centers, state)
    fresh = track_segments(spark, rows, centers, run_path(spark, "test_tracking_fresh"))
    a = sorted((r["month"], r["segment"], r["n"], tuple(round(v, 12) for v in r["center"])) for r in resumed.collect())
    b = sorted((r["month"], r["segment"], r["n"], tuple(round(v, 12) for v in r["center"])) for r in fresh.collect())
    assert a == b
    shares = resumed.groupBy("month").agg(F.sum("share_pct").alias("s")).collect()
    assert all(abs(r["s"] - 100.0) < 1e-9 for r in shares)


def test_segments_are_refitted_once_when_the_condition_holds(spark):
    """Stopped before and after the refitted month."""
    folder = tables_dir("sf0.1")
    centers = seg.centroid_matrix(tables.segment_centroids(spark, folder))
    rows = tracking_input(spark, folder).where("month BETWEEN '2020-01-01' AND '2020-05-01'").persist()
    state, month = run_path(spark, "test_upkeep"), datetime.date(2020, 3, 1)
    for last in ("2020-02-01", "2020-03-01", "2020-05-01"):
        history = track_segments(spark, rows.where(F.col("month") <= last), centers, state, refit_when=lambda m, shares: m == month and sum(shares.values()) > 99)
    found, plain = ({(r["month"], r["segment"]): r for r in h.collect()} for h in (history, track_segments(spark, rows, centers, run_path(spark, "test_upkeep_plain"))))
    assert {m for (m, _), r in found.items() if r["refitted"]} == {month}
    for key, r in plain.items():
        if key[0] <= month:
            assert (r["n"], r["share_pct"]) == (found[key]["n"], found[key]["share_pct"])
        if key[0] < month:
            assert r["center"] == found[key]["center"]
    new = {s: r["center"] for (m, s), r in found.items() if m == month}
    again = seg.assign_segment(rows.where(F.col("month") == F.lit(month)), new)
    for r in seg.segment_means(again, [f"z_{f}" for f in seg.SEGMENT_FEATURES]).collect():
        assert all(abs(r[f"z_{f}"] - c) < 1e-3 for f, c in zip(seg.SEGMENT_FEATURES, new[r["segment"]]))
