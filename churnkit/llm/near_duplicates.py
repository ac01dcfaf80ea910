"""Classes of near-duplicate texts: an exact Jaccard join of their word shingles.

Every text is a set of hashed shingles. Shingles are ordered from rare to
frequent; two sets that are similar enough must share some of the first ones.
How many, each text chooses for itself: the longer the part of it that is
compared (its prefix), the more shingles a partner must share with it before
the two sets are compared in full. Texts whose rare shingles are still common
elsewhere take longer prefixes and so avoid many comparisons.

Texts with the same set are one member from the start. Large groups of
near copies would still give a pair for every two members. So each set first
joins the neighbourhood of the most central set that it shares its prefix
with. Inside a neighbourhood, blocks of sets are compared at once and only
the links that connect them are returned. Pairs from different neighbourhoods
are compared one by one, so no link is lost.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnkit.llm.texts import mix, shingle_sets
from churnkit.session import cut_lineage

#: Shingle frequencies are counted in so many cells: enough to tell frequent ones from the rest.
CELLS = 1 << 18
PARTS = 16
#: A prefix grows by at most so many shingles, and asks for as many more in common.
MOST_SHARED = 12
#: What comparing two sets costs, in shared prefix shingles read.
COMPARISON = 50
#: Sets compared in one task hold about twice so many shingles.
BLOCK_SHINGLES = 250_000


def set_key(shingles: np.ndarray) -> int:
    """A 64-bit name of a set; 0 for the empty one."""
    if not len(shingles):
        return 0
    total = mix(shingles + np.uint64(1)).sum(keepdims=True)
    return int(mix(total + np.uint64(len(shingles))).view(np.int64)[0]) or 1


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b); a component is named by its smallest node.

    Every round, each node's neighbours are tied to the smallest of them,
    which at least halves long chains. No node's neighbours are collected.
    """
    edges = cut_lineage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct())
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        # With the larger neighbours tied to the lowest, do the same for the smaller ones and the node itself.
        larger = larger.distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").filter("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = cut_lineage(smaller.union(lowest.select("a", F.col("low").alias("b"))).distinct())
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b")).distinct()


def _describe(width: int):
    """Each row's set key and size; at the end of a task its shingle counts, in parts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["id", "key", "n_shingles", "part", "counts"]
        cells = np.zeros(CELLS, np.int64)
        for batch in batches:
            keys, sizes, waiting, n = [], [], [], 0
            for found in shingle_sets(batch["text"], width):
                keys.append(set_key(found))
                sizes.append(len(found))
                waiting.append(found)
                n += len(found)
                if n > CELLS or len(keys) == len(batch):
                    cells += np.bincount((np.concatenate(waiting) % np.uint64(CELLS)).astype(np.int64), minlength=CELLS)
                    waiting, n = [], 0
            none = pa.nulls(len(keys), pa.int32()), pa.nulls(len(keys), pa.binary())
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(keys, pa.int64()), pa.array(sizes, pa.int64()), *none], names)
        packed = [zlib.compress(x.astype(np.uint32).tobytes(), 1) for x in np.split(cells, PARTS)]
        empty = pa.nulls(PARTS, pa.int64())
        yield pa.RecordBatch.from_arrays([empty, empty, empty, pa.array(range(PARTS), pa.int32()), pa.array(packed, pa.binary())], names)

    return run


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, counts in zip(batch["part"].to_pylist(), batch["counts"].to_pylist()):
            totals[part] = totals.get(part, 0) + np.frombuffer(zlib.decompress(counts), np.uint32).astype(np.uint64)
    yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int32()), pa.array([x.tobytes() for x in totals.values()], pa.binary())], ["part", "counts"])


def prefix(shingles: np.ndarray, frequency: np.ndarray, usual: float, percent: int) -> tuple[np.ndarray, int]:
    """The shingles to compare first, and how many of them a partner must share.

    ``frequency`` estimates how often each shingle occurs, ``usual`` what an
    unrelated shingle's cell holds anyway.
    """
    n = len(shingles)
    needed = -(-percent * n // 100)
    order = np.lexsort((shingles, frequency))
    most = min(MOST_SHARED, needed)
    shared = np.arange(1, most + 1)
    lengths = n - needed + shared
    partners = np.cumsum(np.maximum(frequency[order] - usual, 0) + 1)[lengths - 1]
    best = int(np.argmin(partners * (1 + COMPARISON / shared)))
    return shingles[order[: lengths[best]]], int(shared[best])


def _prefixes(width: int, percent: int, frequencies):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells, seen = frequencies.value, set()
        usual = float(np.median(cells))
        for batch in batches:
            rows = []
            for found in shingle_sets(batch["text"], width):
                key = set_key(found)
                if key and key not in seen:
                    seen.add(key)
                    first, shared = prefix(found, cells[(found % np.uint64(CELLS)).astype(np.int64)], usual, percent)
                    rows.append((key, len(found), shared, first.view(np.int64)))
            sizes = [len(r[3]) for r in rows]
            columns = [pa.array(np.repeat(np.array([r[k] for r in rows], np.int64), sizes)) for k in range(3)]
            tokens = np.concatenate([r[3] for r in rows]) if rows else np.zeros(0, np.int64)
            places = np.concatenate([np.arange(n) for n in sizes]) if rows else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(tokens), *columns, pa.array(places)], ["shingle", "key", "n", "shared", "place"])

    return run


def _sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch["text"], width))
            keys = pa.array([set_key(s) for s in sets], pa.int64())
            bounds = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
            values = np.concatenate(sets).view(np.int64) if sets else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays([keys, pa.ListArray.from_arrays(pa.array(bounds), pa.array(values))], ["key", "shingles"])

    return run


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough."""
    both = pairs.join(sets.select(F.col("key").alias("a"), F.col("shingles").alias("x")), "a")
    both = both.join(sets.select(F.col("key").alias("b"), F.col("shingles").alias("y")), "b")
    common = F.size(F.array_intersect("x", "y"))
    return both.filter(100 * common >= percent * (F.size("x") + F.size("y") - common)).select("a", "b")


def _tied(percent: int):
    """Ties the sets of one pair of blocks: of all links, only as many as connect what is connected."""

    def run(group: pa.Table) -> pa.Table:
        keys, sizes = group["key"].to_numpy(), pa.compute.list_value_length(group["shingles"]).to_numpy()
        values = np.concatenate([c.flatten().to_numpy() for c in group["shingles"].chunks])
        _, column, held_by = np.unique(values, return_inverse=True, return_counts=True)
        common = held_by[column] > 1
        _, column = np.unique(column[common], return_inverse=True)
        row = np.repeat(np.arange(len(keys)), sizes)[common]
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        both = np.zeros((len(keys), len(keys)), np.float32)
        last = int(column[-1]) + 1 if len(column) else 0
        for first in range(0, last, 2048):
            a, b = np.searchsorted(column, [first, first + 2048])
            held = np.zeros((len(keys), 2048), np.float32)
            held[row[a:b], column[a:b] - first] = 1
            both += held @ held.T
        linked = 100 * both >= percent * (sizes[:, None] + sizes[None, :] - both)
        waiting, ties = np.ones(len(keys), bool), []
        for start in range(len(keys)):
            if waiting[start]:
                reached = np.array([start])
                while len(reached):
                    waiting[reached] = False
                    ties += [(keys[start], k) for k in keys[reached] if k != keys[start]]
                    reached = np.flatnonzero(linked[reached].any(0) & waiting)
        return pa.table({"a": pa.array([a for a, _ in ties], pa.int64()), "b": pa.array([b for _, b in ties], pa.int64())})

    return run


def links_within(sets: DataFrame, areas: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect the similar sets of each area (key, area).

    A large area is dealt into blocks of a bounded volume; each task
    compares two blocks as a matrix product and returns few links.
    """
    members = sets.join(areas, "key")
    blocks = members.groupBy("area").agg(F.ceil(F.sum(F.size("shingles")) / BLOCK_SHINGLES).alias("blocks"))
    own = F.pmod(F.xxhash64("key"), F.col("blocks"))
    dealt = members.join(blocks, "area").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    dealt = dealt.select("area", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "key", "shingles")
    return dealt.groupBy("area", "i", "j").applyInArrow(_tied(percent), "a long, b long")


def _similar_size(percent: int):
    return (100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))


def _enough_left(percent: int):
    """Whether two sets that share a prefix shingle can still have enough in common.

    In the common order, they share at most the earlier shingles that are
    not theirs alone (``before``), and at most what follows (``after``).
    """
    most = F.least("before_a", "before_b") + F.least("after_a", "after_b")
    return (100 + percent) * most >= percent * (F.col("n_a") + F.col("n_b"))


def set_links(rows: DataFrame, wanted: DataFrame, frequencies, width: int, percent: int) -> DataFrame:
    """(node, component) of the sets that have a similar one.

    ``rows`` has id and text; ``wanted`` id and key, one row for each set.
    """
    schema = "shingle long, key long, n long, shared long, place long"
    postings = rows.mapInArrow(_prefixes(width, percent, frequencies), schema)
    same = Window.partitionBy("shingle")
    listed = postings.withColumns(
        {"low": F.min("key").over(same), "high": F.max("key").over(same), "members": F.count(F.lit(1)).over(same), "fewest": F.min("shared").over(same)}
    )
    postings = cut_lineage(listed.filter("low <> high").drop("low", "high").distinct())

    # Sets that hold too few common shingles to be similar to any other need not be looked at again.
    able = postings.groupBy("key", "shared").agg(F.min("fewest").alias("fewest"), F.count(F.lit(1)).alias("common"))
    able = cut_lineage(able.filter(F.col("common") >= F.least("shared", "fewest")).select("key"))
    postings = postings.join(able, "key", "left_semi")
    ids = able.join(wanted, "key").select(F.col("id").alias("wanted")).distinct()
    texts = rows.join(ids, F.col("id").eqNullSafe(F.col("wanted"))).select("id", "text")
    sets = cut_lineage(texts.mapInArrow(_sets(width), "key long, shingles array<long>"))

    # Neighbourhoods: each set follows the most central one that it shares most of its prefix with.
    central = postings.groupBy("key").agg(F.sum("members").alias("weight"))
    lists = postings.join(central, "key")
    leaders = lists.groupBy("shingle").agg(F.max(F.struct("weight", "key", "n", "shared")).alias("top"))
    led = lists.join(leaders, "shingle").filter("key <> top.key")
    led = led.groupBy(F.col("key").alias("a"), F.col("top.key").alias("b"), F.col("n").alias("n_a"), F.col("top.n").alias("n_b"), F.least("shared", "top.shared").alias("least")).agg(F.count(F.lit(1)).alias("both"))
    led = led.filter((F.col("both") >= F.col("least")) & _similar_size(percent))
    followed = led.groupBy("a").agg(F.max(F.struct("both", "b")).alias("top")).select("a", F.col("top.b").alias("b"))
    areas = cut_lineage(connected_components(followed).select(F.col("node").alias("key"), F.col("component").alias("area")))
    near = links_within(sets, areas, percent)

    # Pairs from different neighbourhoods, one by one.
    named = postings.join(areas, "key", "left").withColumn("area", F.coalesce("area", "key"))
    mixed = named.groupBy("shingle").agg(F.min("area").alias("low"), F.max("area").alias("high")).filter("low <> high").select("shingle")
    before = F.row_number().over(Window.partitionBy("key").orderBy("place")) - 1
    named = named.withColumns({"before": before, "after": F.col("n") - F.col("place")})
    named = cut_lineage(named.join(mixed, "shingle", "left_semi"))
    x, y = (named.select("shingle", *(F.col(c).alias(f"{c}_{side}") for c in ("key", "n", "shared", "area", "before", "after"))) for side in "ab")
    pairs = x.join(y, "shingle").filter((F.col("key_a") < F.col("key_b")) & (F.col("area_a") != F.col("area_b")) & _similar_size(percent) & _enough_left(percent))
    pairs = pairs.groupBy(F.col("key_a").alias("a"), F.col("key_b").alias("b"), F.least("shared_a", "shared_b").alias("least")).agg(F.count(F.lit(1)).alias("both"))
    far = _links(pairs.filter("both >= least").select("a", "b"), sets, percent)
    return connected_components(near.union(far))


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80, width: int = 5) -> DataFrame:
    """One row per input row: id, n_shingles and component_id, the smallest id that links reach.

    Two texts are linked if their distinct shingles of ``width`` words (A-Z
    as a-z) have a Jaccard similarity of at least ``percent`` / 100. A text
    with fewer words has one shingle of all of them. Null, empty and blank
    texts have none and are linked with nothing. Rows that repeat an id are
    rows of one document. Rows without an id get the class of their text,
    whose name is null if no member has an id. An empty table gives no rows.
    """
    rows = docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].alias("text"))
    described = cut_lineage(rows.mapInArrow(_describe(width), "id long, key long, n_shingles long, part int, counts binary"))
    totals = described.filter("part is not null").select("part", "counts").repartition(PARTS, "part").mapInArrow(_add_up, "part int, counts binary")
    parts = {r["part"]: np.frombuffer(r["counts"], np.uint64) for r in totals.collect()}
    cells = np.concatenate([parts[k] for k in range(PARTS)]) if parts else np.zeros(CELLS, np.uint64)
    frequencies = docs.sparkSession.sparkContext.broadcast(cells.astype(np.float32))

    facts = described.filter("part is null").select("id", "key", "n_shingles")
    wanted = facts.filter("key <> 0").groupBy("key").agg(F.min("id").alias("id"))
    classes = set_links(rows, wanted, frequencies, width, percent)
    members = wanted.join(classes.withColumnRenamed("node", "key"), "key", "left").withColumn("component", F.coalesce("component", "key"))
    names = members.groupBy("component").agg(F.min("id").alias("component_id"))
    named = members.join(names, "component").select("key", "component_id")
    return facts.join(named, "key", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.when(F.col("key") == 0, F.col("id")).otherwise(F.col("component_id")).alias("component_id")
    )
