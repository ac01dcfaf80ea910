"""Calibration, snapshots and their shifts on small made-up tables with known answers."""

from __future__ import annotations

import datetime
import math

import numpy as np

from churnkit.operators import calibration


def day(text: str) -> datetime.date:
    return datetime.date.fromisoformat(text)


def test_pools_have_rising_means_in_any_order_of_pooling():
    """Made-up labels: pooling ranges first and the rest afterwards gives the pools of one pass."""
    rng = np.random.default_rng(4)
    points = [(x, x, int(rng.integers(0, 3)), 2) for x in np.sort(rng.random(200))]
    whole = calibration.pool(points)
    parts = [p for start in range(0, 200, 30) for p in calibration.pool(points[start:start + 30])]
    means = [leavers / rows for _, _, leavers, rows in whole]
    assert calibration.pool(parts) == whole and means == sorted(set(means)) and sum(p[3] for p in whole) == 400


def test_scores_follow_the_last_labelled_run(spark):
    """The first run teaches 0 up to 0.2, 1/2 from 0.4 to 0.6 and 1 from 0.8; the second has no labels and is skipped."""
    first = [(1, 0.2, 0), (2, 0.4, 1), (3, 0.6, 0), (4, 0.8, 1)]
    rows = [(i, "m", day("2023-01-01"), i, s) for i, s, _ in first]
    rows += [(5, "m", day("2023-02-01"), 99, 0.3), (6, "m", day("2023-03-01"), 1, 0.1), (7, "m", day("2023-03-01"), 98, 0.7), (8, "m", day("2023-03-01"), 2, 1.5),
             (9, "m", day("2023-03-01"), 2, None), (10, "m", day("2023-03-01"), 2, 0.5), (11, "m", day("2023-03-01"), 3, 0.95), (12, "new", day("2023-03-01"), 3, 0.5)]
    scores = spark.createDataFrame(rows, "score_id long, model_name string, run_date date, customer_id long, score double")
    labels = spark.createDataFrame([(i, y) for i, _, y in first], "customer_id long, label int")
    found = {r["score_id"]: r["calibrated"] for r in calibration.calibrate(scores, labels).collect()}
    assert set(found) == {5, 6, 7, 10, 11}
    assert all(math.isclose(found[k], v) for k, v in {5: 0.25, 6: 0.0, 7: 0.75, 10: 0.5, 11: 1.0}.items())
