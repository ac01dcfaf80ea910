"""Exact running totals over an ordering, without one task per group.

A window ``partitionBy(group).orderBy(x)`` sends each whole group to one
task. When the groups are few and large (one group per model, per class),
that is a single-machine sort. ``running_total`` computes the same exact
cumulative sums in three distributed steps:

1. cut the ordering key of each group into ``buckets`` ranges at
   approximate quantiles (one small row of cut points per group), by default
   as many as a shuffle has partitions;
2. total each (group, bucket) and turn the totals into per-bucket offsets
   with a window over the small bucket table;
3. run the cumulative window inside each (group, bucket) and add the
   offset.

Equal keys always land in the same bucket, so the result equals the plain
window for any data; the quantile cuts only balance the work.

The plan is the same at every size. ``buckets=1`` is a plain window, for
callers whose groups are many and small by construction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_total(df: DataFrame, group_cols, order_cols, value_cols, buckets: int | None = None,
                  prefix: str = "cum_") -> DataFrame:
    """Add ``<prefix><v>`` = sum of ``v`` over the group's rows up to and including this row.

    Rows are ordered by ``order_cols`` (ascending); the caller makes the
    ordering unique where ties matter. The first order column drives the
    bucketing and must be numeric.
    """
    group_cols = list(group_cols)
    order_cols = list(order_cols)
    value_cols = list(value_cols)
    if buckets is None:
        buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if buckets <= 1:
        w = Window.partitionBy(*group_cols).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, 0)
        return df.select("*", *[F.sum(v).over(w).alias(f"{prefix}{v}") for v in value_cols])
    key = order_cols[0]
    fractions = [i / buckets for i in range(1, buckets)]
    cuts = df.groupBy(*group_cols).agg(
        F.percentile_approx(F.col(key).cast("double"), fractions, 10000).alias("_cuts")
    )
    if group_cols:
        tagged = df.join(cuts, group_cols, "left")
    else:
        tagged = df.crossJoin(F.broadcast(cuts))
    tagged = tagged.withColumn(
        "_bucket", F.size(F.filter("_cuts", lambda c: c < F.col(key).cast("double")))
    ).drop("_cuts")

    totals = tagged.groupBy(*group_cols, "_bucket").agg(*[F.sum(v).alias(f"_tot_{v}") for v in value_cols])
    before = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *group_cols, "_bucket",
        *[F.coalesce(F.sum(f"_tot_{v}").over(before), F.lit(0)).alias(f"_off_{v}") for v in value_cols],
    )
    inside = Window.partitionBy(*group_cols, "_bucket").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, 0)
    out = tagged.join(offsets, group_cols + ["_bucket"], "left")
    out = out.select(
        *[c for c in tagged.columns if c != "_bucket"],
        *[(F.col(f"_off_{v}") + F.sum(v).over(inside)).alias(f"{prefix}{v}") for v in value_cols],
    )
    return out
