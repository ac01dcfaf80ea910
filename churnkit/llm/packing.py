"""Packs tokenised documents into sequences of a fixed length, as few as possible.

Documents longer than a sequence are cut; everything else stays whole. Only
the number of pieces of each length decides the packing, so it is planned on
a table with one row per length, whatever the number of documents. The plan
follows the linear grouping scheme: the long pieces, sorted, fall into groups
of equal size, each rounded up to its longest piece; a linear program over
the ways to fill a sequence with those few sizes says how often each way is
used; real pieces take the places of the rounded ones; what is left over and
all short pieces go to the sequence they fit best. If putting all pieces where
they fit best takes fewer sequences, that plan is used. Spark then numbers the
pieces of each length and looks up their places.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnkit.session import cut_lineage

GROUPS = 128
#: Pieces longer than this share of a sequence are grouped and rounded.
LARGE = 1 / 3
CACHE_WORDS = 350_000
_tokenizers: dict = {}


class WordTokenizer:
    """A tokenizer that remembers the ids of words it has met.

    Byte-level BPE never joins what stands before a space with the word
    after it, so a text can be cut there, and a word's ids do not depend on
    its neighbours. Texts with a space before other white space, or at their
    end, are given to the tokenizer whole.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer, self.words, self.older = Tokenizer.from_file(path), {}, {}
        self.newline = np.frombuffer(self.plain(["\n"])[0], "<u4")

    def plain(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def after_space(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        """Each word with its ids behind a space.

        Words without white space go to the tokenizer as one text, one on a
        line; its ids are cut at the newlines, which never join a word.
        """
        alone = [x for x in words if x.split()[0] != x]
        yield from zip(alone, self.plain([" " + x for x in alone]))
        lines = [x for x in words if x.split()[0] == x]
        ids = np.frombuffer(self.plain(["".join(f" {x}\n" for x in lines)])[0], "<u4")
        ends, data = (4 * np.flatnonzero(ids == self.newline)).tolist(), ids.tobytes()
        yield from zip(lines, (data[a:b] for a, b in zip([0, *(e + 4 for e in ends)], ends)), strict=True)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        starts, rest = [], []
        for text in texts:
            start, *words = text.split(" ")
            starts.append(start)
            rest.append(words)
        if len(self.words) > CACHE_WORDS:  # words that come again in time are carried over
            self.words, self.older = {}, self.words
        missing = set().union(*rest).difference(self.words)
        known = {x for x in missing if x in self.older}
        self.words.update((x, self.older[x]) for x in known)
        unsafe = {x for x in missing if not x or x[0].isspace()}
        self.words.update(self.after_space(list(missing - known - unsafe)))
        whole = [k for k, words in enumerate(rest) if unsafe and not unsafe.isdisjoint(words)]
        for k in whole:
            starts[k], rest[k] = texts[k], []
        return [start + b"".join(map(self.words.__getitem__, words)) for start, words in zip(self.plain(starts), rest)]


def tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a file, one for each Python worker."""
    if path not in _tokenizers:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _tokenizers[path] = WordTokenizer(path)
    return _tokenizers[path]


def token_pieces(docs: DataFrame, path: str, capacity: int, end_id: int, with_ids: bool) -> DataFrame:
    """Per piece of a document (id, text): piece, start, length, ids_crc32 and, if wanted, ids (32-bit little-endian)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = tokenizer(path), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for at in range(0, len(batch), 200):
                part, rows = batch.slice(at, 200), []
                for key, ids in zip(part["id"].to_pylist(), words.encode([t or "" for t in part["text"].to_pylist()])):
                    ids += end
                    n = len(ids) // 4
                    start, stop = 0, n % capacity or capacity
                    for piece in range(-(-n // capacity)):
                        own = ids[4 * start : 4 * stop]
                        rows.append((key, piece, start, stop - start, zlib.crc32(own), own if with_ids else None))
                        start, stop = stop, stop + capacity
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
                yield pa.RecordBatch.from_arrays(columns, ["id", "piece", "start", "length", "ids_crc32", "ids"])

    return docs.mapInArrow(cut, "id long, piece int, start long, length long, ids_crc32 long, ids binary")


def configurations(sizes: list[int], demand: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """How often to use which way of filling a sequence, for a few sizes with a demand each.

    Solves the cutting-stock linear program by generating ways to fill a
    sequence with a knapsack, then rounds down, so no demand is exceeded.
    """
    m = len(sizes)
    ways = np.diag([capacity // s for s in sizes]).astype(float)
    room = np.arange(capacity + 1)
    before = room - np.array(sizes)[:, None]
    fits = before >= 0
    before[~fits] = 0
    for _ in range(20 * m):
        price = np.linalg.solve(ways.T, np.ones(m))
        best, taken = np.zeros(capacity + 1), []
        for _ in range(capacity // min(sizes)):  # one more piece each time
            values = np.where(fits, best[before] + price[:, None], 0)
            taken.append(values.argmax(0))
            best = np.maximum(values.max(0), 0)
            if len(taken) > 1 and best[-1] <= most[0]:
                taken.pop()
                break
            most = best[-1], len(taken)
        if most[0] <= 1 + 1e-6:
            break
        way, left = np.zeros(m), capacity
        for layer in reversed(taken):
            if fits[layer[left], left] and price[layer[left]] > 0:
                way[layer[left]] += 1
                left -= sizes[layer[left]]
        change, level = np.linalg.solve(ways, way), np.linalg.solve(ways, demand)
        ratio = np.where(change > 1e-9, level / np.where(change > 1e-9, change, 1), np.inf)
        ways[:, int(ratio.argmin())] = way
    times = np.floor(np.linalg.solve(ways, demand) + 1e-6).astype(int)
    return [(ways[:, k].astype(int), int(times[k])) for k in range(m) if times[k] > 0]


class Plan:
    """Sequences that are filled alike are one run: (free room, first sequence, how many)."""

    def __init__(self, capacity: int):
        self.capacity, self.next, self.rows = capacity, 0, []
        self.rooms: list[int] = []
        self.runs: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self.used: dict[int, int] = defaultdict(int)

    def open(self, count: int) -> tuple[int, int, int]:
        self.next += count
        return self.capacity, self.next - count, count

    def put(self, run: tuple[int, int, int], length: int, each: int = 1) -> tuple[int, int, int]:
        """Put ``each`` pieces of a length into every sequence of a run."""
        room, sequence, count = run
        for _ in range(each):
            self.rows.append((length, self.used[length], count, sequence, self.capacity - room))
            self.used[length] += count
            room -= length
        return room, sequence, count

    def close(self, run: tuple[int, int, int]) -> None:
        room, sequence, count = run
        if count and room:
            if room not in self.runs or not self.runs[room]:
                insort(self.rooms, room)
            self.runs[room].append((sequence, count))

    def best_fit(self, length: int, left: int) -> None:
        """Put the pieces one after the other where they leave the least room, or into new sequences."""
        while left:
            k = bisect_left(self.rooms, length)
            if k < len(self.rooms):
                room = self.rooms[k]
                sequence, count = self.runs[room].pop()
                if not self.runs[room]:
                    self.rooms.pop(k)
            else:
                room, sequence, count = self.open(-(-left // (self.capacity // length)))
            each = min(room // length, left)
            full = min(count, left // each)
            self.close(self.put((room, sequence, full), length, each))
            left -= full * each
            if full < count:
                rest = (room, sequence + full, count - full)
                if 0 < left < each:
                    self.close(self.put((room, sequence + full, 1), length, left))
                    rest, left = (room, sequence + full + 1, count - full - 1), 0
                self.close(rest)


def grouped(counts: dict[int, int], groups: int) -> dict[int, int]:
    """Counts of lengths, longest first, rounded up to the longest of their group; all groups hold as many pieces.

    If there are no more lengths than groups, nothing is rounded.
    """
    if len(counts) <= groups:
        return counts
    total, seen, result = sum(counts.values()), 0, Counter()
    bound, number = 0, -1
    for n, count in counts.items():
        while count:
            if seen * groups // total > number:
                bound, number = n, seen * groups // total
            take = min(count, -(-(number + 1) * total // groups) - seen)
            result[bound] += take
            seen, count = seen + take, count - take
    return dict(result)


def plan_packing(counts: dict[int, int], capacity: int, groups: int = GROUPS) -> list[tuple[int, int, int, int, int]]:
    """Rows (length, first number, how many, first sequence, offset) that give every piece of each length a place.

    The pieces numbered from ``first number`` go to one sequence each from
    ``first sequence``, all at ``offset``.
    """
    plan = Plan(capacity)
    left = {n: c for n, c in sorted(counts.items(), reverse=True) if c}
    large = [n for n in left if n > capacity * LARGE]
    demand = grouped({n: left[n] for n in large}, groups)
    stock = large[::-1]

    def longest(limit: int, taken: Counter) -> int | None:
        for k in range(bisect_right(stock, limit) - 1, -1, -1):
            if left[stock[k]] > taken[stock[k]]:
                return stock[k]
        return None

    ways = configurations(list(demand), np.array(list(demand.values()), float), capacity) if demand else []
    for way, times in ways:
        slots = [s for s, n in zip(demand, way) for _ in range(n)]
        while times:
            # Real pieces for the rounded ones; the last one may be as long as the room allows.
            taken, room = Counter(), capacity
            for k, s in enumerate(slots):
                piece = longest(room if k == len(slots) - 1 else min(s, room), taken)
                if piece:
                    taken[piece] += 1
                    room -= piece
            if not taken:
                break
            alike = min(times, *(left[n] // each for n, each in taken.items()))
            run = plan.open(alike)
            for n, each in taken.items():
                run = plan.put(run, n, each)
                left[n] -= each * alike
                if not left[n]:
                    stock.remove(n)
            plan.close(run)
            times -= alike
    for n, count in left.items():
        plan.best_fit(n, count)

    # Where lengths are spread evenly, rounding can cost more than it saves.
    plain = Plan(capacity)
    for n, count in sorted(counts.items(), reverse=True):
        plain.best_fit(n, count)
    return min(plan, plain, key=lambda p: p.next).rows


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = 2048,
    end_id: int = 0,
    with_ids: bool = True,
) -> DataFrame:
    """One row per piece: id, piece, start, length, ids_crc32, sequence_id, offset and, if wanted, ids.

    A document's tokens end with ``end_id``, so a null or empty text is one
    token. Documents of more than ``capacity`` tokens are cut into pieces of
    that size, of which the first may be shorter. Every sequence is filled
    from offset 0 without gaps. Repeated rows and rows without an id are
    packed like any other. An empty table gives no rows.
    """
    pieces = cut_lineage(token_pieces(docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].alias("text")), tokenizer_path, capacity, end_id, with_ids))
    spark = docs.sparkSession
    salts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pieces = pieces.withColumn("salt", F.pmod(F.xxhash64("id", "piece", "start", "ids_crc32"), F.lit(salts)).cast("int"))

    # Numbers within a length: a count before each salt, and a number within the salt.
    per_salt = cut_lineage(pieces.groupBy("length", "salt").agg(F.count(F.lit(1)).alias("n")))
    counts = {r["length"]: r["n"] for r in per_salt.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    rows = plan_packing(counts, capacity)
    before = F.sum("n").over(Window.partitionBy("length").orderBy("salt")) - F.col("n")
    offsets = per_salt.select("length", "salt", before.alias("before"))
    numbered = pieces.withColumn("within", F.row_number().over(Window.partitionBy("length", "salt").orderBy("id", "piece")))
    numbered = numbered.join(offsets, ["length", "salt"]).withColumn("number", F.col("before") + F.col("within") - 1)

    # The plan has a few rows for each of at most ``capacity`` lengths.
    plan = spark.createDataFrame(rows, "at_length long, first long, many long, sequence long, offset long")
    placed = numbered.join(
        F.broadcast(plan),
        (F.col("length") == F.col("at_length")) & (F.col("number") >= F.col("first")) & (F.col("number") < F.col("first") + F.col("many")),
    )
    result = ["piece", "start", "length", "ids_crc32", (F.col("sequence") + F.col("number") - F.col("first")).alias("sequence_id"), "offset"]
    return placed.select(F.col("id").alias(id_col), *result, *(["ids"] if with_ids else []))
