"""Splitting, scaling and oversampling of the customer feature table.

The split is a pure function of a seed and the customer id: customers are
ordered within their class by a keyed random number, and exact cut counts
come from an exact running count (no ``randomSplit`` size drift, no
dependence on partitioning). Cut sizes use integer arithmetic with halves
rounded up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit.functions.ordering import running_total
from churnkit.functions.random import keyed_uniform


def stratified_split(df: DataFrame, id_col: str = "customer_id", label: str = "exited",
                     fractions=(0.65, 0.15, 0.20), seed: int = 42) -> DataFrame:
    """Assign each row to train, validation or test, keeping each class's ratio.

    Within a class of size m, test gets round(test_share * m) rows,
    validation round(validation_share * m), train the rest.
    """
    _, val_share, test_share = fractions
    val_pct, test_pct = round(val_share * 10000), round(test_share * 10000)
    keyed = df.select(id_col, label, keyed_uniform(seed, "split", F.col(id_col)).alias("_u"), F.lit(1).cast("long").alias("_one"))
    ranked = running_total(keyed, [label], ["_u", id_col], ["_one"])
    sizes = keyed.groupBy(label).agg(F.count(F.lit(1)).alias("_m"))
    ranked = ranked.join(F.broadcast(sizes), label)
    n_test = F.floor((F.col("_m") * test_pct + 5000) / 10000)
    n_val = F.floor((F.col("_m") * val_pct + 5000) / 10000)
    pos = F.col("cum__one") - 1
    split = F.when(pos < n_test, "test").when(pos < n_test + n_val, "validation").otherwise("train")
    return ranked.select(id_col, label, split.alias("split"))


def fit_standardizer(df: DataFrame, cols, fit_on=None) -> DataFrame:
    """One row of means and population standard deviations (scale 1 for constants)."""
    rows = df.where(fit_on) if fit_on is not None else df
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"{c}__mean"), F.stddev_pop(c).alias(f"{c}__sd"),
                 (F.min(c) == F.max(c)).alias(f"{c}__const")]
    stats = rows.agg(*aggs)
    return stats.select(*[
        out for c in cols for out in (
            F.col(f"{c}__mean"),
            F.when(F.col(f"{c}__const") | (F.col(f"{c}__sd") == 0), F.lit(1.0)).otherwise(F.col(f"{c}__sd")).alias(f"{c}__scale"),
        )
    ])


def apply_standardizer(df: DataFrame, stats: DataFrame, cols, prefix: str = "z_", keep=None) -> DataFrame:
    """``(x - mean) / scale`` for every column, using a one-row statistics table."""
    keep = [c for c in df.columns if c not in cols] if keep is None else list(keep)
    joined = df.crossJoin(F.broadcast(stats))
    return joined.select(*keep, *[((F.col(c) - F.col(f"{c}__mean")) / F.col(f"{c}__scale")).alias(f"{prefix}{c}") for c in cols])


def unstandardize(df: DataFrame, stats: DataFrame, cols, prefix: str = "z_") -> DataFrame:
    """Back to raw units: ``z * scale + mean``."""
    joined = df.crossJoin(F.broadcast(stats))
    out = [c for c in df.columns if c not in [prefix + x for x in cols]]
    return joined.select(*out, *[(F.col(prefix + c) * F.col(f"{c}__scale") + F.col(f"{c}__mean")).alias(c) for c in cols])


def smote(train: DataFrame, features, id_col: str = "customer_id", label: str = "exited", k: int = 5,
          seed: int = 42, minority: int = 1) -> DataFrame:
    """Synthetic minority rows until both classes are the same size.

    Synthetic row i picks a parent among the minority rows, one of the
    parent's ``k`` nearest minority neighbours (itself excluded) and a gap
    u, all by keyed random numbers, and lies at ``x + u * (neighbour - x)``
    for every feature (0/1 columns included). Synthetic rows get ids
    ``-(i + 1)`` and ``parent_id`` / ``neighbour_id`` columns; real rows are
    returned unchanged with ``is_synthetic = false``.
    """
    from churnkit.operators.neighbours import knn_join

    features = list(features)
    minor = train.where(F.col(label) == minority).select(id_col, *features)
    counts = train.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()
    sizes = {r[label]: r["n"] for r in counts}
    n_min = sizes.get(minority, 0)
    n_max = max([v for c, v in sizes.items() if c != minority], default=0)
    deficit = n_max - n_min
    real = train.withColumn("is_synthetic", F.lit(False)).withColumn("parent_id", F.lit(None).cast("long")).withColumn(
        "neighbour_id", F.lit(None).cast("long"))
    if deficit <= 0 or n_min < 2:
        return real
    neighbours = knn_join(minor, minor, features, k, left_id=id_col, right_id=id_col, exclude_self=True)
    k_eff = min(k, n_min - 1)
    numbered = running_total(minor.withColumn("_one", F.lit(1).cast("long")), [], [id_col], ["_one"]).select(
        (F.col("cum__one") - 1).alias("_pos"), F.col(id_col).alias("parent_id"), *[F.col(c).alias(f"p_{c}") for c in features])
    draws = train.sparkSession.range(deficit).select(
        F.col("id").alias("_i"),
        F.floor(keyed_uniform(seed, "smote:parent", F.col("id")) * F.lit(n_min)).cast("long").alias("_pos"),
        (F.floor(keyed_uniform(seed, "smote:neighbour", F.col("id")) * F.lit(k_eff)) + 1).cast("int").alias("rank"),
        keyed_uniform(seed, "smote:gap", F.col("id")).alias("_gap"),
    )
    with_parent = draws.join(numbered, "_pos")
    with_nb = with_parent.join(
        neighbours.select(F.col(id_col).alias("parent_id"), "neighbour_id", "rank"), ["parent_id", "rank"]
    ).join(minor.select(F.col(id_col).alias("neighbour_id"), *[F.col(c).alias(f"n_{c}") for c in features]), "neighbour_id")
    synth = with_nb.select(
        (-(F.col("_i") + 1)).cast("long").alias(id_col),
        *[(F.col(f"p_{c}") + F.col("_gap") * (F.col(f"n_{c}") - F.col(f"p_{c}"))).alias(c) for c in features],
        F.lit(minority).cast(train.schema[label].dataType).alias(label),
        F.lit(True).alias("is_synthetic"), "parent_id", "neighbour_id",
    )
    others = [c for c in train.columns if c not in features and c not in (id_col, label)]
    for c in others:
        synth = synth.withColumn(c, F.lit(None).cast(train.schema[c].dataType))
    return real.unionByName(synth.select(*real.columns))
