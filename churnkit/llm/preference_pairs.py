"""Renders preference pairs: the turns that both conversations share once, then both endings.

The prompt is the longest run of turns, from the start, that the chosen and
the rejected conversation have in common. What follows is rendered for each
side, with the spans that a model is trained on: the assistant's own words
and the mark that ends its turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Turns of a conversation in one result row. Only longer ones take several rows.
BLOCK_TURNS = 64
END = "<|end|>"


def _rendered(turns: Column) -> Column:
    """Text of each turn of an array."""
    return F.transform(turns, lambda t: F.concat(F.lit("<|"), F.coalesce(t["role"], F.lit("")), F.lit("|>\n"), F.coalesce(t["text"], F.lit("")), F.lit(END + "\n")))


def _spans(turns: Column) -> Column:
    """Start and end, in characters, of what the assistant says, end mark included."""
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<struct<start:bigint,end:bigint>>").alias("spans"))

    def step(state: Column, turn: Column) -> Column:
        role, text = F.coalesce(turn["role"], F.lit("")), F.coalesce(turn["text"], F.lit(""))
        begin = state["at"] + F.length(role) + 5
        end = begin + F.length(text) + len(END)
        own = F.array(F.struct(begin.cast("long").alias("start"), end.cast("long").alias("end")))
        spans = F.when(role == "assistant", F.concat(state["spans"], own)).otherwise(state["spans"])
        return F.struct((end + 1).cast("long").alias("at"), spans.alias("spans"))

    return F.aggregate(turns, start, step, lambda state: state["spans"])


def format_preferences(turns: DataFrame) -> DataFrame:
    """Per pair, or per BLOCK_TURNS turns of a longer one: prompt, and chosen and rejected with their trained spans.

    ``turns`` has pair_id, side ("chosen" or "rejected"), turn, role and
    text. Result: pair_id, block, prompt, chosen, chosen_spans, rejected,
    rejected_spans, n_shared (turns of the prompt in this row). A pair's
    rows, put together by block, give its whole prompt and completions.

    Roles and texts are compared as they are; null equals null and is
    rendered as empty. Turns repeated exactly count once, different texts
    with one turn number stay in the order of role and text. Sides that are
    equal, or of which one is missing, give an empty completion for what
    isn't there. Rows without a pair, side or turn number belong to no
    place in a conversation and are left out. Other columns are not read.
    """
    place = F.struct("role", "text")
    at = (
        turns.filter("pair_id is not null and turn is not null and side in ('chosen', 'rejected')")
        .groupBy("pair_id", "turn")
        .agg(*(F.array_sort(F.collect_set(F.when(F.col("side") == side, place))).alias(side) for side in ("chosen", "rejected")))
    )
    parts = at.filter(F.col("chosen") != F.col("rejected")).groupBy("pair_id").agg(F.min("turn").alias("parting"))
    shared = F.col("parting").isNull() | (F.col("turn") < F.col("parting"))
    blocks = (
        at.join(parts, "pair_id", "left")
        .groupBy("pair_id", F.floor(F.col("turn") / BLOCK_TURNS).alias("block"))
        .agg(F.array_sort(F.collect_list(F.struct("turn", shared.alias("shared"), "chosen", "rejected"))).alias("turns"))
    )

    def side(name: str, common: bool) -> Column:
        return F.flatten(F.transform(F.filter("turns", lambda t: t["shared"] == common), lambda t: t[name]))

    blocks = blocks.select("pair_id", "block", side("chosen", True).alias("prompt"), side("chosen", False).alias("chosen"), side("rejected", False).alias("rejected"))
    text = lambda c: F.array_join(_rendered(F.col(c)), "")
    return blocks.select(
        "pair_id",
        "block",
        text("prompt").alias("prompt"),
        text("chosen").alias("chosen"),
        _spans(F.col("chosen")).alias("chosen_spans"),
        text("rejected").alias("rejected"),
        _spans(F.col("rejected")).alias("rejected_spans"),
        F.size("prompt").alias("n_shared"),
    )
