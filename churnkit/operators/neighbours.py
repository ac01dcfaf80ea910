"""Exact Euclidean k-nearest neighbours between two tables.

The right table is dealt to cells around pivots, a bounded sample of its own
rows; each cell knows its smallest and greatest distance from its pivot.
Every left row first meets the cell of its nearest pivot, which gives it k
neighbours and so a distance that better ones must beat. By the triangle
inequality most other cells then hold nothing near enough and are never
compared; the left row only visits the rest. A final window keeps the k
nearest of all cells.

Large cells, on either side, are cut into blocks of bounded size. Two blocks
meet in one ``cogroup.applyInPandas`` call, which computes their distance
matrix and emits each left row's local top k, so no pair of rows is ever a
row of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnkit.session import cut_lineage

#: Every row is compared with all pivots, and all tasks hold them.
MOST_CELLS = 4096
#: Distances are computed up to this relative error.
ERROR = 1e-6


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = (a * a).sum(1)[:, None] + (b * b).sum(1)[None, :] - 2.0 * a @ b.T
    return np.sqrt(np.maximum(squares, 0.0))


@dataclass
class Cells:
    """Pivots, and how near and how far their cells' rows are and how many."""

    pivots: np.ndarray
    nearest: np.ndarray
    farthest: np.ndarray
    rows: np.ndarray

    def first(self, vectors: np.ndarray, k: int) -> np.ndarray:
        """The cell that each vector visits first: the nearest that holds k rows, if any does."""
        distances = _distances(vectors, self.pivots)
        if (self.rows >= k).any():
            distances[:, self.rows < k] = np.inf
        return distances.argmin(1)

    def within(self, vectors: np.ndarray, limits: np.ndarray) -> np.ndarray:
        """For each vector, which cells can hold a row no farther away than its limit."""
        distances = _distances(vectors, self.pivots)
        least = np.maximum(distances - self.farthest, self.nearest - distances)
        return (self.rows > 0) & (least <= (limits + ERROR * (1.0 + limits + distances.max(1)))[:, None])


def _stack(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype("float64")


def smallest(distances: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Columns and values of the ``k`` smallest entries of each row, of equal ones the first; overwrites ``distances``.

    A few passes over the matrix take a fraction of the time of sorting its rows.
    """
    rows, k = np.arange(len(distances)), min(k, distances.shape[1])
    columns, found = np.empty((len(rows), k), int), np.empty((len(rows), k))
    for i in range(k):
        columns[:, i] = distances.argmin(axis=1)
        found[:, i] = distances[rows, columns[:, i]]
        distances[rows, columns[:, i]] = np.inf
    return columns, found


def _visits(rows: DataFrame, visit) -> DataFrame:
    """(id, v, limit, cell): the cells that ``visit`` names for some vectors and limits, as pairs of row and cell."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for start in range(0, len(pdf), 1000):
                part = pdf.iloc[start : start + 1000]
                row, cell = visit(_stack(part["v"]), part)
                yield part.iloc[row][["id", "v", "limit"]].assign(cell=cell)

    return rows.mapInPandas(run, "id long, v array<double>, limit double, cell int")


def deal_to_cells(right: DataFrame, block_rows: int) -> tuple[DataFrame, Cells] | None:
    """The rows (id, v) of ``right`` with their cell, and the cells; None without rows."""
    size = min(-(-right.count() // block_rows), MOST_CELLS)
    pivots = right.orderBy(F.xxhash64("id"), "id").limit(size).collect()
    if not pivots:
        return None
    pivots = np.array([r["v"] for r in pivots], "float64")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for start in range(0, len(pdf), 1000):
                part = pdf.iloc[start : start + 1000]
                distances = _distances(_stack(part["v"]), pivots)
                yield part.assign(cell=distances.argmin(1), distance=distances.min(1))

    dealt = cut_lineage(right.mapInPandas(run, "id long, v array<double>, cell int, distance double"))
    cells = Cells(pivots, np.zeros(len(pivots)), np.zeros(len(pivots)), np.zeros(len(pivots), int))
    for r in dealt.groupBy("cell").agg(F.min("distance").alias("near"), F.max("distance").alias("far"), F.count(F.lit(1)).alias("n")).collect():
        cells.nearest[r["cell"]], cells.farthest[r["cell"]], cells.rows[r["cell"]] = r["near"], r["far"], r["n"]
    return dealt.select("id", "v", "cell"), cells


def _compare(left: DataFrame, right: DataFrame, k: int, exclude_self: bool, block_rows: int) -> DataFrame:
    """(lid, rid, distance): the k nearest rows of each left row (id, v, limit) within each block of its cell."""
    blocks = [side.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / block_rows).alias(f"{name}_blocks")) for side, name in ((left, "left"), (right, "right"))]
    # One row for each cell: at most MOST_CELLS.
    blocks = F.broadcast(blocks[0].join(blocks[1], "cell"))

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        rows = rows.join(blocks, "cell").withColumn(own, F.pmod(F.xxhash64("id"), F.col(f"{own}_blocks")))
        return rows.withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{other}_blocks") - 1))).drop("left_blocks", "right_blocks")

    def local_top(mine: pd.DataFrame, theirs: pd.DataFrame) -> pd.DataFrame:
        if mine.empty or theirs.empty:
            return pd.DataFrame({"lid": [], "rid": [], "distance": []}).astype({"lid": "int64", "rid": "int64", "distance": "float64"})
        # By distance, then by right id: of equal distances the first is taken.
        theirs = theirs.sort_values("id")
        lid, rid = mine["id"].to_numpy(), theirs["id"].to_numpy()
        distances = _distances(_stack(mine["v"]), _stack(theirs["v"]))
        if exclude_self:
            distances[lid[:, None] == rid[None, :]] = np.inf
        order, found = smallest(distances, k)
        near = np.isfinite(found)
        return pd.DataFrame({"lid": np.repeat(lid, near.sum(1)), "rid": rid[order][near], "distance": found[near]})

    key = ["cell", "left", "right"]
    return dealt(left, "left", "right").groupBy(key).cogroup(dealt(right, "right", "left").groupBy(key)).applyInPandas(local_top, "lid long, rid long, distance double")


def knn_join(left: DataFrame, right: DataFrame, features, k: int, left_id: str = "id", right_id: str = "id",
             exclude_self: bool = False, block_rows: int = 4096) -> DataFrame:
    """``(left_id, neighbour_id, distance, rank)`` for the k nearest right rows of every left row.

    Equal distances are ranked by the right id. With ``exclude_self`` a right
    row with the same id as the left row is skipped (neighbours within one
    table). Left rows get fewer neighbours if the right table has fewer rows.
    """
    vector = F.array(*[F.col(c).cast("double") for c in features]).alias("v")
    found = deal_to_cells(right.select(F.col(right_id).cast("long").alias("id"), vector), block_rows)
    if found is None:
        return left.sparkSession.createDataFrame([], f"`{left_id}` long, neighbour_id long, distance double, rank int")
    rows, cells = found
    mine = left.select(F.col(left_id).cast("long").alias("id"), vector, F.lit(float("inf")).alias("limit"))
    needed = k + exclude_self

    first = cut_lineage(_visits(mine, lambda v, _: (np.arange(len(v)), cells.first(v, needed))))
    near = cut_lineage(_compare(first, rows, k, exclude_self, block_rows))
    by_distance = Window.partitionBy("lid").orderBy("distance", "rid")
    limits = near.withColumn("rank", F.row_number().over(by_distance)).where(F.col("rank") == k).select(F.col("lid").alias("id"), F.col("distance").alias("limit"))
    known = first.drop("limit").join(limits, "id", "left").fillna(float("inf"), ["limit"])

    def others(vectors: np.ndarray, part: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        reachable = cells.within(vectors, part["limit"].to_numpy())
        reachable[np.arange(len(part)), part["cell"].to_numpy()] = False
        return np.nonzero(reachable)

    far = _compare(cut_lineage(_visits(known, others)), rows, k, exclude_self, block_rows)
    best = near.union(far).withColumn("rank", F.row_number().over(by_distance)).where(F.col("rank") <= k)
    return best.select(F.col("lid").alias(left_id), F.col("rid").alias("neighbour_id"), "distance", "rank")
