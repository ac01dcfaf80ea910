"""Removes passages that other documents already hold, wherever they stand in a line.

A text is cut into chunks: every line and every sentence starts one, and
inside longer ones so does the word with the smallest hash of any SPREAD
neighbours. Where a passage is cut depends on its own words alone, except
within SPREAD words of its edges. So it is cut the same way whatever stands
before or after it.

Neighbouring chunks form spans, each just long enough to go. Spans that occur
more than once anywhere in the table stay where they occur first, by document
id, and go elsewhere. So at least 27 words go of any repeated passage of over
50 words, and all but up to SPREAD words at each edge of longer ones; edges
where a line or a sentence starts or ends go too. Hashes only tell which
spans may be repeated; the bytes of those decide. Spans with very many copies
are few; every task knows their bytes, so no task has to gather the copies.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from churnkit.llm.texts import Texts, in_blocks, mix
from churnkit.session import cut_lineage

#: A span can go if it has LONG words, or MIN_WORDS in several whole lines or sentences.
MIN_WORDS = 8
LONG = 16
#: No chunk has more words.
SPREAD = 12
#: Hashes of repeated spans are marked in at most 2**MOST_MARKS bits, in so many parts.
MOST_MARKS = 28
PARTS = 16
#: A span is frequent if it has over FEW copies and over 1 / MOST_FREQUENT of all; longer ones in bytes don't count.
FEW = 1000
MOST_FREQUENT = 10_000
FREQUENT_BYTES = 2048

_SENTENCE = np.isin(np.arange(256), [*b".!?"])
_LOW = np.uint64(0xFFFFFFFF)


def _smallest(hashes: np.ndarray) -> np.ndarray:
    """The places with the smallest hash of any SPREAD neighbours; of equal ones the last."""
    least = (hashes & ~_LOW) | (_LOW - np.arange(len(hashes), dtype=np.uint64))
    width = 1
    while width < SPREAD:
        step = min(width, SPREAD - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    return (_LOW - (least & _LOW)).astype(np.int64)


def _shortest(places: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """For every cut the first later one at which a span can end, or their number."""
    ends = np.searchsorted(places, places + LONG)
    units = np.flatnonzero(whole)
    several = np.maximum(np.searchsorted(places[units], places[units] + MIN_WORDS), np.arange(len(units)) + 2)
    ends[units] = np.minimum(ends[units], np.append(units, len(places))[np.minimum(several, len(units))])
    return ends


@dataclass
class Chunks:
    """Where texts are cut, and the spans between cuts that may go.

    ``cuts`` has the word that starts each chunk, ``starts`` its first byte,
    ``ends`` the end of the word before it, ``first_cut`` each text's first
    cut. Spans reach from the cut ``first`` to the cut ``last``; ``first_span``
    has each text's first one. A text with words is also cut where it ends.
    """

    cuts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first_cut: np.ndarray
    first: np.ndarray
    last: np.ndarray
    first_span: np.ndarray
    hashes: np.ndarray | None = None

    def held(self, texts: Texts, span: np.ndarray) -> list[bytes]:
        """The bytes of some spans."""
        data = texts.data.tobytes()
        return [data[a:b] for a, b in zip(self.starts[self.first[span]].tolist(), self.ends[self.last[span]].tolist())]


def chunks(texts: Texts, named: bool = True) -> Chunks:
    """The chunks and spans of some texts, with the spans' hashes if they are to be ``named``."""
    words, word_ends, first_word = texts.words()
    breaks = np.concatenate([[0], np.cumsum(texts.data == 0x0A)])
    line = breaks[words]
    filled = np.flatnonzero(np.diff(first_word))
    new_unit = np.zeros(len(words), bool)
    new_unit[1:] = (line[1:] != line[:-1]) | _SENTENCE[texts.data[word_ends[:-1] - 1]]
    new_unit[first_word[filled]] = True
    hashed = texts.hasher()
    hashes = np.where(new_unit, np.uint64(0), hashed(words, word_ends))
    new_chunk = new_unit.copy()
    if len(words) >= SPREAD:
        new_chunk[_smallest(hashes)] = True

    starts = np.flatnonzero(new_chunk)
    text = np.concatenate([np.searchsorted(first_word, starts, "right") - 1, filled])
    cuts = np.concatenate([starts, first_word[filled + 1]])
    # Texts lie far apart, so that no span reaches into the next one unnoticed.
    places = cuts + (text << 32)
    order = np.argsort(places, kind="stable")
    text, cuts, places = text[order], cuts[order], places[order]
    whole = np.concatenate([new_unit[starts], np.ones(len(filled), bool)])[order]

    n = len(cuts)
    each = np.arange(n)
    first = np.concatenate([each, n - 1 - _shortest(-places[::-1], whole[::-1])[::-1]])
    last = np.concatenate([_shortest(places, whole), each])
    inside = (first >= 0) & (last < n)
    first, last = first[inside], last[inside]
    inside = text[first] == text[last]
    first, last = np.divmod(np.unique(first[inside] * n + last[inside]), max(n, 1))
    texts_from = np.arange(len(texts) + 1)
    found = Chunks(cuts, np.append(words, len(texts.data))[cuts], word_ends[cuts - 1], np.searchsorted(text, texts_from), first, last, np.searchsorted(text[first], texts_from))
    if named:
        found.hashes = hashed(found.starts[first], found.ends[last])
    return found


def _hash_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in in_blocks(batch["__text"]):
            yield pa.RecordBatch.from_arrays([pa.array(chunks(texts).hashes.view(np.int64))], ["hash"])


def _frequent_spans(hashes: np.ndarray):
    """The bytes of the spans with one of some sorted hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in in_blocks(batch["__text"]):
                found = chunks(texts)
                span = np.flatnonzero(hashes[np.minimum(np.searchsorted(hashes, found.hashes), len(hashes) - 1)] == found.hashes)
                rows = pa.array(np.searchsorted(found.first_span, span, "right") - 1 + at)
                yield pa.RecordBatch.from_arrays([batch["__row"].take(rows), pa.array(found.held(texts, span), pa.binary())], ["__row", "held"])
                at += len(texts)

    return run


def _marked_spans(known):
    """The spans whose hash is marked, with their bytes.

    ``known`` has the marks, and the first row of every frequent span by its
    bytes. Of frequent spans only those that go are listed, with their row in
    place of their bytes, which is shorter than any span.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks, keepers = known.value
        for batch in batches:
            ids, at = batch["__row"].to_numpy(), 0
            for texts in in_blocks(batch["__text"]):
                found = chunks(texts)
                bits = (found.hashes & np.uint64(8 * len(marks) - 1)).astype(np.int64)
                span = np.flatnonzero(marks[bits >> 3] >> (7 - (bits & 7)) & 1)
                first, last = found.first[span], found.last[span]
                doc = np.searchsorted(found.first_span, span, "right") - 1
                held = found.held(texts, span)
                # Further occurrences in the same text, apart from the first one, which may stay.
                _, earliest, same = np.unique(found.hashes[span] ^ mix(doc.astype(np.uint64)), return_index=True, return_inverse=True)
                earliest = earliest[same]
                again = first >= last[earliest]
                for k in np.flatnonzero(again).tolist():
                    again[k] = held[k] == held[earliest[k]]
                out = np.ones(len(span), bool)
                for k, keeper in enumerate(map(keepers.get, held) if keepers else ()):
                    if keeper is not None:
                        out[k] = again[k] = again[k] or ids[at + doc[k]] != keeper
                        held[k] = ids[at + doc[k]].tobytes()
                rows = pa.array(doc[out] + at)
                number = (span - found.first_span[doc]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch["__row"].take(rows), batch["__sum"].take(rows), pa.array(number[out]), pa.array(again[out]), pa.array(held, pa.binary()).filter(pa.array(out))],
                    ["__row", "__sum", "span", "goes", "held"],
                )
                at += len(texts)

    return run


def _marks(repeated: DataFrame) -> np.ndarray:
    """A bit for every repeated hash, by its low bits; large tables share bits, so other hashes can be marked too."""
    size = 1 << min(max((32 * repeated.count()).bit_length(), 16), MOST_MARKS)
    step = size // PARTS

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, np.ndarray] = {}
        for batch in batches:
            bits, part = batch["bit"].to_numpy(), batch["part"].to_numpy()
            for k in np.unique(part).tolist():
                found.setdefault(k, np.zeros(step, bool))[bits[part == k] - k * step] = True
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.int64()), pa.array([np.packbits(x).tobytes() for x in found.values()], pa.binary())], ["part", "bits"])

    bits = repeated.select(F.col("hash").bitwiseAND(F.lit(size - 1)).alias("bit")).withColumn("part", F.expr(f"bit div {step}"))
    marks = np.zeros((PARTS, step // 8), np.uint8)
    for r in bits.repartition(PARTS, "part").mapInArrow(mark, "part long, bits binary").collect():
        marks[r["part"]] = np.frombuffer(r["bits"], np.uint8)
    return marks.ravel()


def _frequent_keepers(rows: DataFrame, repeated: DataFrame, few: int) -> dict[bytes, int]:
    """The first row of each frequent span, by its bytes: at most MOST_FREQUENT spans of FREQUENT_BYTES."""
    copies = repeated.agg(F.sum("count")).first()[0] or 0
    frequent = repeated.filter(F.col("count") > max(few, copies / MOST_FREQUENT)).collect()
    if not frequent:
        return {}
    hashes = np.sort(np.array([r["hash"] for r in frequent], np.int64).view(np.uint64))
    spans = rows.mapInArrow(_frequent_spans(hashes), "__row long, held binary").filter(F.length("held") <= FREQUENT_BYTES)
    return {bytes(r["held"]): r["keeper"] for r in spans.groupBy("held").agg(F.min("__row").alias("keeper")).collect()}


def repeated_spans(rows: DataFrame, few: int = FEW) -> DataFrame:
    """Per row key (__row, __sum) the numbers of the spans that go; ``rows`` also has __text."""
    repeated = cut_lineage(rows.mapInArrow(_hash_spans, "hash long").groupBy("hash").count().filter("count > 1"))
    # Most spans occur once: their bytes need not be shuffled.
    known = rows.sparkSession.sparkContext.broadcast((_marks(repeated), _frequent_keepers(rows, repeated, few)))
    places = rows.mapInArrow(_marked_spans(known), "__row long, __sum long, span int, goes boolean, held binary")
    keeper = F.min("__row").over(Window.partitionBy("held"))
    gone = places.withColumn("keeper", keeper).filter(F.col("goes") | (F.col("__row") != F.col("keeper")))
    return gone.groupBy("__row", "__sum").agg(F.collect_list("span").alias("__gone"))


def remove_repeated_chunks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, their texts without chunks that occur earlier, with n_words and removed_words.

    n_words counts the words of the text as it was. A text whose chunks
    are all new stays as it is, byte for byte; null stays null. Rows that
    repeat both id and text keep the same chunks. Rows without an id are
    ordered by a hash of their text. A document can lose all its text:
    such rows stay, with an empty text. Columns of ``docs`` named n_words
    or removed_words are replaced. An empty table gives no rows.
    """
    added = ["n_words", "removed_words"]
    docs = docs.drop(*added)
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    keyed = docs.withColumns({"__sum": F.xxhash64(text), "__row": F.coalesce(F.col(id_col).cast("long"), F.xxhash64(text))})
    # Unless different texts share an id, the id alone names a row.
    if keyed.groupBy("__row").agg(F.min("__sum").alias("a"), F.max("__sum").alias("b")).filter("a != b").isEmpty():
        keyed = keyed.withColumn("__sum", F.lit(0).cast("long"))
    gone = repeated_spans(keyed.select("__row", "__sum", text.alias("__text")))
    joined = keyed.join(gone, ["__row", "__sum"], "left").select(*(F.col(f"`{c}`") for c in docs.columns), "__gone")
    names = docs.columns

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            old = batch[text_col]
            new = old.cast(pa.binary()).to_pylist()
            counts, removed = np.concatenate([np.zeros(0, np.int64), *(np.diff(texts.words()[2]) for texts in in_blocks(old))]), np.zeros(len(batch), np.int64)
            # Only texts that lose something are cut again.
            losing = np.flatnonzero(batch["__gone"].is_valid())
            at = 0
            for texts in in_blocks(old.take(pa.array(losing))):
                found = chunks(texts, named=False)
                data, bounds = texts.data.tobytes(), texts.bounds.tolist()
                for i, row in enumerate(losing[at : at + len(texts)].tolist()):
                    a, b, spans = int(found.first_cut[i]), int(found.first_cut[i + 1]), found.first_span[i] + np.unique(batch["__gone"][row].values.to_numpy())
                    change = np.bincount(found.first[spans] - a, minlength=b - a) - np.bincount(found.last[spans] - a, minlength=b - a)
                    lost = np.cumsum(change)[:-1] > 0
                    removed[row] = np.diff(found.cuts[a:b])[lost].sum()
                    edges = [bounds[i], *found.starts[a + 1 : b - 1].tolist(), bounds[i + 1]]
                    new[row] = b"".join(data[x:y] for x, y, out in zip(edges, edges[1:], lost.tolist()) if not out)
                at += len(texts)
            texts_out = pa.array(new, pa.binary()).cast(old.type)
            columns = [texts_out if c == text_col else batch[c] for c in names]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(counts, pa.int64()), pa.array(removed, pa.int64())], [*names, *added])

    schema = StructType([*docs.schema.fields, *(StructField(c, LongType()) for c in added)])
    return joined.mapInArrow(rebuild, schema)
