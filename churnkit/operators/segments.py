"""Customer segmentation against a stored set of centroids.

Centroids are model state: k rows of d numbers. They are read once to
the driver and become one constant array in a column expression (squared
distance to each of its entries, then ``array_min`` over ``(distance,
segment)`` structs), so assignment is a projection: no join, no shuffle, and
no pairing of customers with centroids. The expression has one distance
formula however many centroids there are.

Cluster-quality indices need the segments' mean vectors; those are one
aggregation (k rows), attached back as literals in the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnkit.operators.sampling import apply_standardizer, fit_standardizer

SEGMENT_FEATURES = ("credit_score", "age", "tenure", "balance", "num_of_products", "estimated_salary")


def centroid_matrix(centroids: DataFrame, features=SEGMENT_FEATURES) -> dict[int, list[float]]:
    """Read stored centroids ``(segment, feature, center)``; segments missing a feature are left out."""
    features = list(features)
    wanted = centroids.where(F.col("feature").isin(features)).dropDuplicates(["segment", "feature"])
    rows = wanted.groupBy("segment").agg(F.map_from_entries(F.collect_list(F.struct("feature", "center"))).alias("m"))
    out = {}
    for r in rows.collect():
        m = r["m"]
        if r["segment"] is not None and all(f in m and m[f] is not None for f in features):
            out[int(r["segment"])] = [float(m[f]) for f in features]
    return dict(sorted(out.items()))


def _double(v: float) -> str:
    # repr is the shortest text that reads back as the same double.
    return f"{float(v)!r}D"


def nearest(zcols, centers: dict[int, list[float]]) -> Column:
    """Struct ``(distance_sq, segment)`` of the nearest centre; the lowest segment wins ties.

    Built as one SQL expression, which costs one call to the JVM however
    many centres there are; that matters when it is rebuilt per batch.
    """
    entries = ", ".join(f"struct({int(s)} AS segment, array({', '.join(map(_double, c))}) AS at)" for s, c in centers.items())
    squares = " + ".join(f"(`{c}` - p.at[{i}]) * (`{c}` - p.at[{i}])" for i, c in enumerate(zcols))
    return F.expr(f"array_min(transform(array({entries}), p -> struct({squares} AS distance_sq, p.segment AS segment)))")


def zscore_features(features: DataFrame, cols=SEGMENT_FEATURES) -> DataFrame:
    """``z_<col>`` over all rows: population standard deviation, 1 for constants."""
    stats = fit_standardizer(features, list(cols))
    return apply_standardizer(features, stats, list(cols), keep=["customer_id", "exited"])


def assign_segment(zrows: DataFrame, centers: dict[int, list[float]], features=SEGMENT_FEATURES) -> DataFrame:
    """Adds ``segment`` and ``distance_sq`` to rows holding ``z_<feature>`` columns."""
    zcols = [f"z_{f}" for f in features]
    best = nearest(zcols, centers)
    return zrows.withColumn("_best", best).select(
        *zrows.columns, F.col("_best.segment").cast("int").alias("segment"), F.col("_best.distance_sq").alias("distance_sq")
    )


def cluster_inertia(assigned: DataFrame) -> DataFrame:
    return assigned.agg(F.count(F.lit(1)).alias("customers"), F.sum("distance_sq").alias("inertia"))


def segment_means(assigned: DataFrame, zcols) -> DataFrame:
    return assigned.groupBy("segment").agg(F.count(F.lit(1)).alias("size"), *[F.avg(c).alias(c) for c in zcols])


def _with_means(assigned: DataFrame, zcols) -> tuple[DataFrame, DataFrame]:
    means = segment_means(assigned, zcols)
    renamed = means.select("segment", "size", *[F.col(c).alias(f"m_{c}") for c in zcols])
    # One row per non-empty segment: bounded by the number of centroids.
    return assigned.join(F.broadcast(renamed), "segment"), means


def davies_bouldin(assigned: DataFrame, features=SEGMENT_FEATURES) -> DataFrame:
    """Davies-Bouldin index over non-empty segments (null with fewer than two)."""
    zcols = [f"z_{f}" for f in features]
    joined, means = _with_means(assigned, zcols)
    dist = F.sqrt(sum(((F.col(c) - F.col(f"m_{c}")) ** 2 for c in zcols), F.lit(0.0)))
    spread = joined.groupBy("segment").agg(F.avg(dist).alias("s"))
    cent = means.join(spread, "segment")
    a = cent.select(*[F.col(c).alias(f"a_{c}") for c in ["segment", "s"] + zcols])
    b = cent.select(*[F.col(c).alias(f"b_{c}") for c in ["segment", "s"] + zcols])
    d = F.sqrt(sum(((F.col(f"a_{c}") - F.col(f"b_{c}")) ** 2 for c in zcols), F.lit(0.0)))
    ratio = F.when(d > 0, (F.col("a_s") + F.col("b_s")) / d).otherwise(F.lit(0.0))
    # k x k pairs of segment summaries (k is bounded by the centroid table).
    pairs = a.join(F.broadcast(b), F.col("a_segment") != F.col("b_segment"))
    worst = pairs.groupBy("a_segment").agg(F.max(ratio).alias("r"))
    k = means.agg(F.count(F.lit(1)).alias("segments"))
    db = worst.agg(F.avg("r").alias("davies_bouldin"))
    return k.crossJoin(db).select(
        "segments", F.when(F.col("segments") >= 2, F.col("davies_bouldin")).alias("davies_bouldin")
    )


def calinski_harabasz(assigned: DataFrame, features=SEGMENT_FEATURES) -> DataFrame:
    """Calinski-Harabasz index: between over within dispersion, each per degree of freedom."""
    zcols = [f"z_{f}" for f in features]
    joined, means = _with_means(assigned, zcols)
    within = joined.agg(
        F.sum(sum(((F.col(c) - F.col(f"m_{c}")) ** 2 for c in zcols), F.lit(0.0))).alias("W"),
        F.count(F.lit(1)).alias("customers"),
    )
    overall = assigned.agg(*[F.avg(c).alias(f"g_{c}") for c in zcols])
    between = means.crossJoin(F.broadcast(overall)).agg(
        F.sum(F.col("size") * sum(((F.col(c) - F.col(f"g_{c}")) ** 2 for c in zcols), F.lit(0.0))).alias("B"),
        F.count(F.lit(1)).alias("segments"),
    )
    both = between.crossJoin(within)
    k, n = F.col("segments"), F.col("customers")
    ch = (F.when(k < 2, F.lit(None).cast("double"))
          .when(F.col("W") == 0, F.lit(1.0))
          .otherwise((F.col("B") / (k - 1)) / (F.col("W") / (n - k))))
    return both.select("segments", "customers", ch.alias("calinski_harabasz"))


def segment_profiles(assigned: DataFrame, features: DataFrame, label: str = "exited", cols=SEGMENT_FEATURES) -> DataFrame:
    """Size, churn rate and mean raw features per segment, to three places."""
    rows = assigned.select("customer_id", "segment").join(features, "customer_id")
    return rows.groupBy("segment").agg(
        F.count(F.lit(1)).alias("size"),
        F.round(F.avg(F.col(label).cast("double")), 3).alias("churn_rate"),
        *[F.round(F.avg(c), 3).alias(c) for c in cols],
    )


def segment_shares(scores: DataFrame, run_col: str = "run_date") -> DataFrame:
    """Share of scored customers per segment and run, with zero rows for absent segments."""
    once = scores.where(F.col("segment").isNotNull()).groupBy(run_col, "customer_id").agg(F.min("segment").alias("segment"))
    counts = once.groupBy(run_col, "segment").agg(F.count(F.lit(1)).alias("n"))
    runs = counts.select(run_col).distinct()
    segs = counts.select("segment").distinct()
    grid = runs.crossJoin(F.broadcast(segs))
    full = grid.join(counts, [run_col, "segment"], "left").withColumn("n", F.coalesce(F.col("n"), F.lit(0)).cast("long"))
    totals = full.groupBy(run_col).agg(F.sum("n").alias("_t"))
    return full.join(totals, run_col).select(
        run_col, F.col("segment").cast("int").alias("segment"), "n", (F.lit(100.0) * F.col("n") / F.col("_t")).alias("share_pct")
    )


def segment_eligibility(assigned: DataFrame, split: DataFrame, label: str = "exited", tree_min: int = 20,
                        sequence_min: int = 30, local_val_min: int = 5) -> DataFrame:
    """Per segment: training and validation counts and whether experts can be trained."""
    rows = assigned.select("customer_id", "segment", label).join(split.select("customer_id", "split"), "customer_id")
    tr = F.col("split") == "train"
    va = F.col("split") == "validation"
    pos = F.col(label) == 1
    agg = rows.groupBy("segment").agg(
        F.count_if(tr).alias("train_rows"), F.count_if(tr & pos).alias("train_churners"),
        F.count_if(va).alias("val_rows"), F.count_if(va & pos).alias("val_churners"),
    )
    single = (F.col("train_churners") == 0) | (F.col("train_churners") == F.col("train_rows"))
    return agg.select(
        "segment", "train_rows", "train_churners", "val_rows", "val_churners", single.alias("single_class"),
        (~single & (F.col("train_rows") >= tree_min)).alias("tree_ok"),
        (~single & (F.col("train_rows") >= sequence_min)).alias("sequence_ok"),
        ((F.col("val_rows") >= local_val_min) & (F.col("val_churners") > 0) & (F.col("val_churners") < F.col("val_rows"))).alias("local_val_ok"),
    )


def route_experts(eligibility: DataFrame) -> DataFrame:
    """Per segment and kind: own expert, else the eligible segment with most training rows."""
    kinds = eligibility.select(
        "segment", "train_rows",
        F.explode(F.array(
            F.struct(F.lit("tree").alias("kind"), F.col("tree_ok").alias("ok")),
            F.struct(F.lit("sequence").alias("kind"), F.col("sequence_ok").alias("ok")),
        )).alias("_k"),
    ).select("segment", "train_rows", "_k.kind", "_k.ok")
    donors = kinds.where("ok").groupBy("kind").agg(
        F.max_by("segment", F.struct(F.col("train_rows"), F.negative(F.col("segment")))).alias("_donor")
    )
    out = kinds.join(F.broadcast(donors), "kind", "left")
    expert = F.when(F.col("ok"), F.col("segment")).otherwise(F.col("_donor"))
    return out.select(
        F.col("segment").cast("int").alias("segment"), "kind", F.col("ok").alias("own"),
        expert.cast("int").alias("expert_segment"), expert.isNull().alias("fallback"),
    )


def update_centroids(centroids: DataFrame, assigned: DataFrame, alpha: float = 0.15, features=SEGMENT_FEATURES) -> DataFrame:
    """Move each stored centre ``alpha`` of the way to its batch mean; empty segments stay."""
    zcols = [f"z_{f}" for f in features]
    means = segment_means(assigned, zcols)
    stack = ", ".join(f"'{f}', `z_{f}`" for f in features)
    long = means.selectExpr("segment", f"stack({len(features)}, {stack}) AS (feature, batch_mean)")
    out = centroids.join(F.broadcast(long), ["segment", "feature"], "left")
    center = F.when(F.col("batch_mean").isNotNull(), F.lit(alpha) * F.col("batch_mean") + F.lit(1.0 - alpha) * F.col("center")).otherwise(F.col("center"))
    return out.select("segment", "feature", center.alias("center"))
