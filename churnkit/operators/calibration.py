"""Scores turned into probabilities by isotonic regression on an earlier scoring run.

The curve of a run is the nondecreasing function of score closest to the
0/1 labels in squares. It is found by pooling neighbours whose means fall;
the order of pooling does not matter, so ranges of scores are pooled side by
side, and one task a run pools what is left. Pools have different, rising
shares of leavers, and there are only some n^(2/3) different shares that n
labels can form, so that rest stays small.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnkit.functions.ordering import running_total

RUN = ("model_name", "run_date")


def pool(ranges, pools: list | None = None) -> list:
    """Merge neighbouring (low, high, leavers, rows) in order of score until the share of leavers rises throughout."""
    pools = [] if pools is None else pools
    for low, high, leavers, rows in ranges:
        while pools and pools[-1][2] * rows >= leavers * pools[-1][3]:
            low, _, before, count = pools.pop()
            leavers, rows = leavers + before, rows + count
        pools.append((low, high, leavers, rows))
    return pools


def calibration_curves(labelled: DataFrame) -> DataFrame:
    """The curve of every run in pieces: piece k starts at its k-th turning point, piece 0 lies before the first.

    Columns: model_name, run_date, piece, low, high, at_low and at_high. A
    piece with equal ends is flat.
    """
    points = labelled.groupBy(*RUN, F.col("score").alias("low")).agg(F.sum(F.col("label").cast("long")).alias("leavers"), F.count(F.lit(1)).alias("rows"))
    points = points.select(*RUN, "low", F.col("low").alias("high"), "leavers", "rows")
    columns = points.columns

    def pool_ranges(batches):
        run, pools = None, []
        for pdf in batches:
            for key, part in pdf.groupby(list(RUN), sort=False):
                if key != run:
                    if pools:
                        yield pd.DataFrame([(*run, *p) for p in pools], columns=columns)
                    run, pools = key, []
                pool(part[columns[2:]].itertuples(index=False, name=None), pools)
        if pools:
            yield pd.DataFrame([(*run, *p) for p in pools], columns=columns)

    def curve(key, pdf):
        pools = pool(pdf.sort_values("low")[columns[2:]].itertuples(index=False, name=None))
        turns = [(score, leavers / rows) for low, high, leavers, rows in pools for score in sorted({low, high})]
        pieces = zip([turns[0], *turns], [*turns, turns[-1]])
        return pd.DataFrame([(*key, k, low, high, a, b) for k, ((low, a), (high, b)) in enumerate(pieces)])

    ordered = points.repartitionByRange(*RUN, "low").sortWithinPartitions(*RUN, "low")
    types = {f.name: f.dataType.simpleString() for f in labelled.schema}
    return ordered.mapInPandas(pool_ranges, points.schema).groupBy(*RUN).applyInPandas(
        curve, f"model_name {types['model_name']}, run_date {types['run_date']}, piece long, low double, high double, at_low double, at_high double")


def calibrate(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """``scores`` with ``calibrated``, the curve of the model's latest earlier run that has labels.

    ``labels`` has customer_id and a 0/1 label. Missing scores and those
    outside 0 to 1 are ignored; runs without an earlier labelled one give no rows.
    """
    scores = scores.where(F.col("score").between(0, 1))
    labelled = scores.join(labels, "customer_id")
    known = labelled.select(*RUN).distinct().withColumn("learnt", F.col("run_date"))
    earlier = Window.partitionBy("model_name").orderBy("run_date").rowsBetween(Window.unboundedPreceding, -1)
    runs = scores.select(*RUN).distinct().join(known, list(RUN), "left").withColumn("learnt", F.max("learnt").over(earlier))
    curves = calibration_curves(labelled).withColumnRenamed("run_date", "learnt").join(runs, ["model_name", "learnt"]).drop("learnt")
    # A score lies in the piece numbered by the turning points up to it: a running count over scores and turning points.
    turns = curves.where("piece > 0").select(*RUN, F.col("low").alias("score"), F.lit(0).alias("after"), F.lit(1).cast("long").alias("turn"))
    wanted = scores.select(*RUN, "score", F.lit(1).alias("after"), F.lit(0).cast("long").alias("turn")).distinct()
    placed = running_total(turns.union(wanted), RUN, ["score", "after"], ["turn"]).where("after = 1").select(*RUN, "score", F.col("cum_turn").alias("piece"))
    along = F.col("at_low") + (F.col("at_high") - F.col("at_low")) * (F.col("score") - F.col("low")) / (F.col("high") - F.col("low"))
    value = F.when(F.col("high") > F.col("low"), F.least(along, "at_high")).otherwise(F.col("at_low"))
    values = placed.join(curves, [*RUN, "piece"]).select(*RUN, "score", value.alias("calibrated"))
    return scores.join(values, [*RUN, "score"])
