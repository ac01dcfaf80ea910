"""Copies of a text: which rows hold the same text, and which of them stays.

Rows are grouped by a 128-bit digest and, within it, by the text's own
bytes, so two texts that merely share a digest stay apart. Spark combines
the copies of a text in each task before it moves them, so a text that a
third of all rows hold is sent once by each task. The rows themselves only
carry their digests to the groups; Spark splits a digest that many rows have.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def text_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: str = "smallest",
    digest: Callable[[Column], Column] = F.md5,
) -> DataFrame:
    """One row per input row: id, keep_id, group_size, kept, text_sha256.

    ``keep`` names the id that stays of equal texts, "smallest" or
    "largest". A null text counts as empty. A null id never stays while the
    group has another. If rows repeat both id and text, one of them is kept.
    Other columns of ``docs`` are not read. An empty table gives no rows.
    """
    text = F.coalesce(docs[text_col], F.lit(""))
    rows = docs.select(docs[id_col].alias("id"), text.alias("text"), digest(text).alias("digest"), F.sha2(text, 256).alias("sha"))
    chosen = {"smallest": F.min, "largest": F.max}[keep]("id")
    groups = (
        rows.groupBy("digest", "sha", "text")
        .agg(chosen.alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select("digest", "sha", "keep_id", "group_size")
    )
    same_row = Window.partitionBy("id", "digest", "sha").orderBy("id")
    numbered = rows.select("id", "digest", "sha", F.row_number().over(same_row).alias("repeat"))
    return numbered.join(groups, ["digest", "sha"]).select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        (F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("repeat") == 1)).alias("kept"),
        F.col("sha").alias("text_sha256"),
    )
