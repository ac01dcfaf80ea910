"""Aligns the tokens that two tokenizers give for the same text.

Both tokenizers spell the text, so each gives an ascending list of byte
offsets at which its tokens end. Offsets in both lists cut the tokens into
groups. Merging two long lists is divided as in parallel merging: a binary
search along every WORK-th diagonal finds how many tokens of either list come
before it. So a long text becomes several rows of equal work that are merged
on their own, wherever Spark puts them. Groups that reach over the edge of a
row are stitched when the rows of a text come together in order.

How often two ids end together in the whole table tells which id of the first
tokenizer stands for an id of the second. Of two tokens that end together one
ends like the other, so the two vocabularies bound that table, not the texts.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit.llm.packing import WordTokenizer
from churnkit.llm.piece_encoding import LONGEST_WORD, MARK, Pieces
from churnkit.session import run_path

#: Tokens of both lists that are merged as one row.
WORK = 1 << 16
#: Tokens laid end to end at once.
BLOCK_TOKENS = 1 << 18
CACHE_WORDS = 200_000
#: Texts whose new words are tokenised together.
TEXTS = 200
_word = re.compile(r"(?<=\S) (?=\S)")
_tokenizers: dict = {}


class BothTokenizers:
    """A byte-level tokenizer (first) and a SentencePiece model (second), and the words they have met."""

    def __init__(self, path: str, model: bytes):
        self.tokenizer, self.pieces = WordTokenizer(path), Pieces(model)
        self.tokenizer.tokenizer.encode_special_tokens = True
        self.first: dict[str, bytes] = {}
        self.second: dict[str, bytes] = {}
        self.changed: set[str] = set()
        # A byte-level token has a character for each byte. Pieces that stand for no text spell none.
        vocabulary, second = self.tokenizer.tokenizer.get_vocab(), self.pieces.model
        first_lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, k in vocabulary.items():
            first_lengths[k] = len(token)
        silent = {second.unk_id(), second.bos_id(), second.eos_id(), second.pad_id()}
        second_lengths = [
            -(10**9) if k in silent else 1 if second.is_byte(k) else len(second.id_to_piece(k).replace(MARK, " ").encode()) for k in range(second.get_piece_size())
        ]
        self.lengths = first_lengths, np.array(second_lengths, np.int64)

    def learn(self, words: list[str]) -> None:
        """Both lists of ids of new words, each behind a space."""
        spaced = [w for w in words if w.split() != [w]]
        self.first.update(zip(spaced, self.tokenizer.plain([" " + w for w in spaced])))
        self.first.update(self.tokenizer.after_space([w for w in words if w.split() == [w]]))
        self.second.update(zip(words, self.pieces.ids(words)))
        wanted = np.array([1 + len(w.encode()) for w in words])
        for known, lengths in zip((self.first, self.second), self.lengths):
            ids = [known[w] for w in words]
            bounds = np.cumsum([0, *(len(x) // 4 for x in ids)])
            spelt = np.diff(np.append(0, np.cumsum(lengths[np.frombuffer(b"".join(ids), "<i4")]))[bounds])
            self.changed.update(words[k] for k in np.flatnonzero(spelt != wanted))

    def encode(self, texts: list[str]) -> list[tuple[bytes, bytes]]:
        """For each text the ids of a space and the text by both tokenizers, none if either changes the text."""
        if len(self.first) > CACHE_WORDS:
            self.first, self.second, self.changed = {}, {}, set()
        split = [text.split(" ") if text else [] for text in texts]
        new = set().union(*split).difference(self.first)
        loose = {w for w in new if not w or w[0].isspace() or w[-1].isspace()}
        if loose:
            # Further white space beside a space belongs to one word with what stands around it.
            split = [words if loose.isdisjoint(words) else _word.split(text) for words, text in zip(split, texts)]
            new = set().union(*split).difference(self.first)
        self.learn(list(new))
        first, second = self.first.__getitem__, self.second.__getitem__
        found = [(b"".join(map(first, words)), b"".join(map(second, words))) if self.changed.isdisjoint(words) else (b"", b"") for words in split]
        for word in new:
            if len(word) > LONGEST_WORD or word[0].isspace() or word[-1].isspace():
                del self.first[word], self.second[word]
        return found


def tokenizers(path: str, model: bytes) -> BothTokenizers:
    """The tokenizers of these files, one pair for each Python worker."""
    if (path, model) not in _tokenizers:
        _tokenizers.clear()
        _tokenizers[path, model] = BothTokenizers(path, model)
    return _tokenizers[path, model]


def diagonals(a: np.ndarray, b: np.ndarray, work: int) -> tuple[np.ndarray, np.ndarray]:
    """Where to cut two ascending lists so that every part holds some ``work`` items of both, in merged order.

    Returns the cuts in either list, from 0 to its length. Equal items stay together.
    """
    at = np.arange(0, len(a) + len(b), work)
    low, high = np.maximum(at - len(b), 0), np.minimum(at, len(a))
    while (low < high).any():
        middle = (low + high) // 2
        before = (low < high) & (a[np.minimum(middle, len(a) - 1)] <= b[np.clip(at - 1 - middle, 0, len(b) - 1)])
        low, high = np.where(before, middle + 1, low), np.where(before, high, np.minimum(middle, high))
    in_b = at - low
    split = (low > 0) & (in_b < len(b)) & (a[low - 1] == b[np.minimum(in_b, len(b) - 1)])
    inner = low + in_b + split < len(a) + len(b)
    return np.append(low[inner], len(a)), np.append((in_b + split)[inner], len(b))


def _tokenise(path: str, model: bytes, work: int):
    """Rows of at most some ``work`` tokens, with the bytes that either list has before them."""
    names = ["row", "id", "part", "last", "a", "b", "a_start", "b_start"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = tokenizers(path, model)
        for batch in batches:
            rows, waiting = [], 0
            found = (x for at in range(0, len(batch), TEXTS) for x in both.encode(batch["text"].slice(at, TEXTS).to_pylist()))
            for k, ids in enumerate(found):
                a, b = (np.frombuffer(x, "<i4") for x in ids)
                if len(a) + len(b) <= work:
                    rows.append((k, 0, True, a, b, 0, 0))
                else:
                    ends = [np.cumsum(lengths[x]) for lengths, x in zip(both.lengths, (a, b))]
                    cuts = diagonals(*ends, work)
                    starts = [np.append(0, e)[c] for e, c in zip(ends, cuts)]
                    for part in range(len(cuts[0]) - 1):
                        own = [x[c[part] : c[part + 1]] for x, c in zip((a, b), cuts)]
                        rows.append((k, part, part == len(cuts[0]) - 2, *own, starts[0][part], starts[1][part]))
                waiting += len(a) + len(b)
                if waiting > BLOCK_TOKENS or k == len(batch) - 1:
                    of, part, last, a, b, a_start, b_start = zip(*rows)
                    taken = pa.array(of)
                    lists = [pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, x)]), pa.int32()), pa.array(np.concatenate(x))) for x in (a, b)]
                    numbers = [pa.array(part, pa.int32()), pa.array(last), *lists, pa.array(a_start, pa.int64()), pa.array(b_start, pa.int64())]
                    yield pa.RecordBatch.from_arrays([batch["row"].take(taken), batch["id"].take(taken), *numbers], names)
                    rows, waiting = [], 0

    return run


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Rows some at a time, their ids end to end, and the bounds of each row in both lists."""
    for batch in batches:
        bounds = [np.asarray(batch[c].offsets, np.int64) for c in "ab"]
        total, at = bounds[0] + bounds[1], 0
        while at < len(batch):
            to = max(at + 1, int(np.searchsorted(total, total[at] + BLOCK_TOKENS, "right")) - 1)
            part = batch.slice(at, min(to, len(batch)) - at)
            own = [x[at : at + len(part) + 1] - x[at] for x in bounds]
            yield part, *(part[c].flatten().to_numpy() for c in "ab"), *own
            at += len(part)


def common_ends(part: pa.RecordBatch, a: np.ndarray, b: np.ndarray, a_bounds: np.ndarray, b_bounds: np.ndarray, lengths) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of both lists that end together, merged within each row."""
    ends = []
    for ids, bounds, size, start in ((a, a_bounds, lengths[0], "a_start"), (b, b_bounds, lengths[1], "b_start")):
        total = np.cumsum(size[ids])
        before = np.append(0, total)[bounds[:-1]]
        # Rows lie far apart, so that no offset of one equals another's.
        shift = part[start].to_numpy() - before + (np.arange(len(part)) << 40)
        ends.append(total + np.repeat(shift, np.diff(bounds)))
    places = np.searchsorted(ends[1], ends[0])
    places[places == len(b)] = 0
    found = np.flatnonzero(ends[1][places] == ends[0]) if len(b) else np.zeros(0, np.int64)
    return found, places[found]


def _count(lengths):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, a, b, *bounds in _blocks(batches):
            i, j = common_ends(part, a, b, *bounds, lengths)
            pairs, n = np.unique(a[i].astype(np.int64) << 32 | b[j], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n, pa.int64())], ["pair", "n"])

    return run


def _groups(a: np.ndarray, b: np.ndarray, i: np.ndarray, j: np.ndarray, texts: list[bytes]) -> list[bytes]:
    """The groups that end at tokens i and j, written like ``1,2|3;4|5,6;``, token by token."""
    a, b = a[: i[-1] + 1], b[: j[-1] + 1]
    sizes_a, sizes_b = np.diff(i, prepend=-1), np.diff(j, prepend=-1)
    written = np.empty(len(a) + len(b), np.int64)
    # Before a token of the first list stand the groups before its own; before one of the second also all of the first in its group.
    place_a = np.arange(len(a)) + np.repeat(j + 1 - sizes_b, sizes_a)
    place_b = np.arange(len(b)) + np.repeat(i + 1, sizes_b)
    written[place_a], written[place_b] = 3 * a.astype(np.int64), 3 * b.astype(np.int64)
    written[place_a[i]] += 1
    written[place_b[j]] += 2
    return [texts[k] for k in written.tolist()]


def _describe(lengths, counts, with_groups: bool):
    """One row for each text, whose rows come one after the other."""
    names = ["id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "groups"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, times, best = counts.value
        texts = [f"{k}{mark}".encode() for k in range(max(map(len, lengths))) for mark in ",|;"]
        open_a = open_b = np.zeros(0, np.int32)
        sums, digest, pieces = np.zeros(5, np.int64), hashlib.sha256(), []
        for part, a, b, *bounds in _blocks(batches):
            i, j = common_ends(part, a, b, *bounds, lengths)
            of = np.searchsorted(bounds[0], i, "right") - 1
            own = times[np.searchsorted(pairs, a[i].astype(np.int64) << 32 | b[j])]
            totals = [np.bincount(of, x, len(part)).astype(np.int64) for x in (np.ones(len(i)), own == best[b[j]], own)]
            totals = np.column_stack([*map(np.diff, bounds), *totals])
            written, ends = [], np.zeros(len(part) + 1, np.int64)
            if len(i):
                i, j = i + len(open_a), j + len(open_b)
                a, b = np.append(open_a, a), np.append(open_b, b)
                written = _groups(a, b, i, j, texts)
                last = np.searchsorted(of, np.arange(len(part)), "right")
                ends[1:] = np.append(0, i + j + 2)[last]
                open_a, open_b = a[i[-1] + 1 :], b[j[-1] + 1 :]
            else:
                open_a, open_b = np.append(open_a, a), np.append(open_b, b)
            rows = []
            for k, (key, finished) in enumerate(zip(part["id"].to_pylist(), part["last"].to_pylist())):
                text = b"".join(written[ends[k] : ends[k + 1]])
                sums = sums + totals[k]
                if finished:
                    text = text[:-1]
                digest.update(text)
                if with_groups:
                    pieces.append(text)
                if finished:
                    n_a, n_b, n_links, n_best, count = sums.tolist()
                    rows.append((key, n_a, n_b, n_links, n_links, n_best, count, digest.hexdigest() if n_a else "", b"".join(pieces).decode() if with_groups else None))
                    sums, digest, pieces = np.zeros(5, np.int64), hashlib.sha256(), []
            types = [part["id"].type, *[pa.int64()] * 6, pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(types)], names)

    return run


def align_tokens(docs: DataFrame, path: str, model: bytes, id_col: str = "doc_id", text_col: str = "text", with_groups: bool = True, work: int = WORK) -> DataFrame:
    """One row per input row: id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256 and, if wanted, groups.

    List a holds the ids of a space and the text by the byte-level tokenizer
    file at ``path``, list b those of the text by the SentencePiece model
    with the bytes ``model``. A link is a token of either that end together.
    An id pair counts its links in the whole table; ``n_best`` says how many
    links have the highest count of any with the same id in b, ``count_sum``
    adds the counts up. ``groups`` reads ``a1,a2|b1;a3|b2,b3``.

    Null and empty texts, and texts that the tokens of either list change when
    joined, have no tokens: zeros and empty texts. Repeated rows, and rows
    that repeat an id or have none, each get a row and count. Other columns
    are not read. An empty table gives no rows.
    """
    spark = docs.sparkSession
    lengths = BothTokenizers(path, model).lengths
    rows = docs.select(F.monotonically_increasing_id().alias("row"), docs[id_col].cast("long").alias("id"), docs[text_col].cast("string").alias("text"))
    schema = "row long, id long, part int, last boolean, a array<int>, b array<int>, a_start long, b_start long"
    written = run_path(spark, "token-alignment")
    rows.mapInArrow(_tokenise(path, model, work), schema).write.option("compression", "zstd").parquet(written)
    parts = spark.read.schema(schema).parquet(written)

    found = parts.select("a", "b", "a_start", "b_start").mapInArrow(_count(lengths), "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    pairs, times = found["pair"].to_numpy(), found["n"].to_numpy()
    order = np.argsort(pairs)
    best = np.zeros(len(lengths[1]), np.int64)
    np.maximum.at(best, pairs & 0xFFFFFFFF, times)
    counts = spark.sparkContext.broadcast((pairs[order], times[order], best))

    whole = F.col("last") & (F.col("part") == 0)
    result = "id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string, groups string"
    single = parts.filter(whole).mapInArrow(_describe(lengths, counts, with_groups), result)
    ordered = parts.filter(~whole).repartition("row").sortWithinPartitions("row", "part")
    aligned = single.union(ordered.mapInArrow(_describe(lengths, counts, with_groups), result)).withColumnRenamed("id", id_col)
    return aligned if with_groups else aligned.drop("groups")
