"""Mixing sources by temperature: small sources are repeated, none loses a document.

A source's weight is its share of all tokens, raised to an exponent and
normalised. Exponent 1 keeps the natural shares; towards 0 all sources
weigh the same. The exponent is found by bisection: the smallest one at
which no source is repeated more often than allowed, or the largest one at
which the mix still has the wanted entropy.

The token budget is the one at which the most plentiful source is read
exactly once. Each source is dealt into a fixed number of blocks by a hash
of the document id. Every pass over a source permutes its blocks; the last
pass takes blocks in that order while they fit the source's budget.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnkit.session import cut_lineage

BLOCKS = 4096
#: Up to this many rows, the table of sources is sent to every executor.
BROADCAST_SOURCES = 50_000
STEPS = 24


def exponent(shares: DataFrame, max_repeats: float | None = None, target_entropy: float | None = None) -> float:
    """Bisect the exponent in [0, 1] over a table with a column ``share``.

    ``max_repeats`` is how often a source may be read at most;
    ``target_entropy`` (in nats) is used if it is None. A limit that no
    exponent meets gives the nearest end of the range.
    """
    low, high = 0.0, 1.0
    for _ in range(STEPS):
        middle = (low + high) / 2
        raised = F.pow("share", F.lit(middle))
        z, log_sum, most, least = shares.agg(
            F.sum(raised), F.sum(raised * F.log("share")), F.max(raised / F.col("share")), F.min(raised / F.col("share"))
        ).first()
        if z is None:
            return 1.0
        if max_repeats is not None:
            natural_enough = most / least <= max_repeats
        else:
            natural_enough = log(z) - middle * log_sum / z < target_entropy
        low, high = (low, middle) if natural_enough else (middle, high)
    return high if max_repeats is not None else low


def source_weights(rows: DataFrame, max_repeats: float | None, target_entropy: float | None) -> DataFrame:
    """Per source: tokens, weight in the mix, and repeats (how often its tokens are read)."""
    totals = cut_lineage(rows.groupBy("source").agg(F.sum("tokens").alias("tokens")))
    overall = totals.agg(F.sum("tokens").alias("all_tokens"))
    shares = cut_lineage(totals.join(F.broadcast(overall)).withColumn("share", F.col("tokens") / F.col("all_tokens")))
    raised = F.pow("share", F.lit(exponent(shares, max_repeats, target_entropy)))
    scale = shares.agg(F.sum(raised).alias("z"), F.min(raised / F.col("share")).alias("least"))
    return shares.join(F.broadcast(scale)).select(
        "source", "tokens", (raised / F.col("z")).alias("weight"), (raised / F.col("share") / F.col("least")).alias("repeats")
    )


def place_of_block(times: Column) -> Column:
    """Where a block of a source stands in the permutation of a pass."""
    return F.xxhash64("source", "block", times.cast("long"))


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
    max_repeats: float | None = 2.0,
    target_entropy: float | None = None,
) -> DataFrame:
    """The rows of ``docs`` as often as the mix reads them, with mix_tokens, mix_pass and mix_position.

    Reading the rows by mix_position (0 to 1) interleaves the sources at
    their weights from start to end. Every row occurs at least once. A
    text's tokens are its words and an end mark, so an empty or null text
    has one. Rows without a source form a source of their own, ids may be
    null, and repeated rows each count. Columns of ``docs`` with the names
    of the added ones are replaced. An empty table gives no rows.
    """
    words = F.regexp_count(F.coalesce(F.col(text_col), F.lit("")), F.lit(r"\S+"))
    kept = [c for c in docs.columns if c not in ("mix_tokens", "mix_pass", "mix_position")]
    rows = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in kept)).alias("row"),
        F.col(source_col).alias("source"),
        F.pmod(F.xxhash64(F.col(id_col)), F.lit(BLOCKS)).alias("block"),
        (words + 1).cast("long").alias("tokens"),
    )
    blocks = cut_lineage(rows.groupBy("source", "block").agg(F.sum("tokens").alias("tokens")))
    weights = cut_lineage(source_weights(blocks, max_repeats, target_entropy).select(F.col("source").alias("of"), F.col("tokens").alias("in_source"), "repeats"))

    # The last, partial pass: blocks in their permuted order while they fit what is left of the budget.
    whole = F.floor("repeats")
    in_order = Window.partitionBy("source").orderBy("place", "block").rowsBetween(Window.unboundedPreceding, 0)
    cuts = (
        blocks.join(weights, F.col("source").eqNullSafe(F.col("of")))
        .withColumn("place", place_of_block(whole))
        .withColumn("fits", F.sum("tokens").over(in_order) <= (F.col("repeats") - whole) * F.col("in_source"))
        .groupBy("of", "repeats")
        .agg(F.max(F.when(F.col("fits"), F.col("place"))).alias("cut"))
    )
    plan = F.broadcast(cuts) if weights.count() <= BROADCAST_SOURCES else cuts

    partial = F.coalesce(place_of_block(whole) <= F.col("cut"), F.lit(False)).cast("long")
    at = F.col("pass") + place_of_block(F.col("pass")) / F.lit(2.0**64) + 0.5
    return (
        rows.join(plan, F.col("source").eqNullSafe(F.col("of")))
        .withColumn("pass", F.explode(F.sequence(F.lit(0).cast("long"), whole - 1 + partial)))
        .select("row.*", F.col("tokens").alias("mix_tokens"), F.col("pass").alias("mix_pass"), (at / F.col("repeats")).alias("mix_position"))
    )
