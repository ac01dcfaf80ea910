"""Ranks all documents for each of a set of short texts by the terms they share.

A term adds its impact to the score of a document that holds it. The highest
impact of every term in any document bounds what it can add, so documents that
hold only weak terms of a text need not be scored once enough better ones are
known. Terms rarely reach their highest impact together: a short text that
repeats one has little room for the other. So terms are paired, and the
documents that hold both give the pair a joint maximum. At query time a pair
bounds its two terms by that or by the stronger one alone, which is less than
the sum of both maxima, and more documents are passed over.

The first bound comes from the same search over a small part of the documents.
It only saves work: the result is that of scoring every document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnkit.llm.texts import ALPHANUMERIC, LOWER, in_blocks
from churnkit.session import run_path

#: Texts searched for at once; their terms go to every task.
ITEMS = 1000
#: Documents that give the first bound.
FIRST_DOCUMENTS = 20_000


def term_hashes(column: pa.Array) -> Iterator[np.ndarray]:
    """For each text the hashes of its terms, with repeats: runs of letters and digits, A-Z as a-z."""
    for texts in in_blocks(column):
        starts, ends, first = texts.words(ALPHANUMERIC)
        yield from np.split(texts.hasher(LOWER)(starts, ends), first[1:-1])


def _index(terms: np.ndarray):
    """Each document's number of terms, and which of the wanted ones it holds how often."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, sizes, held, times = [], [], [], []
            for found in term_hashes(batch["text"]):
                places = np.searchsorted(terms, found)
                places[places == len(terms)] = 0
                own, n = np.unique(places[terms[places] == found], return_counts=True)
                lengths.append(len(found))
                sizes.append(len(own))
                held.append(own.astype(np.int32))
                times.append(n.astype(np.int32))
            bounds = pa.array(np.cumsum([0, *sizes]), pa.int32())
            lists = [pa.ListArray.from_arrays(bounds, pa.array(np.concatenate(x) if x else [], pa.int32())) for x in (held, times)]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(lengths, pa.int64()), *lists], ["id", "n", "terms", "times"])

    return run


@dataclass
class Weights:
    """What the whole table says about the wanted terms."""

    documents: int
    total: int
    weight: np.ndarray

    def postings(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The documents and impacts of all terms one after the other, and where each term's begin."""
        length = 50 + 50 * batch["n"].to_numpy() * self.documents // max(self.total, 1)
        sizes = np.diff(np.asarray(batch["terms"].offsets))
        terms, times = (batch[c].flatten().to_numpy().astype(np.int64) for c in ("terms", "times"))
        documents = np.repeat(np.arange(len(batch)), sizes)
        impacts = self.weight[terms] * (1_000_000_000 * times // (1000 * times + 20 * length[documents]))
        order = np.argsort(terms, kind="stable")
        return documents[order], impacts[order], np.searchsorted(terms[order], np.arange(len(self.weight) + 1))


def _maxima(weights: Weights, pairs: np.ndarray):
    """The highest impact of every term, and of every pair in documents that hold both; pairs follow the terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        most = np.zeros(len(weights.weight) + len(pairs), np.int64)
        for batch in batches:
            documents, impacts, first = weights.postings(batch)
            other = np.zeros(len(batch), np.int64)
            filled = np.flatnonzero(np.diff(first))
            if len(filled):
                most[filled] = np.maximum(most[filled], np.maximum.reduceat(impacts, first[filled]))
            for k, (s, t) in enumerate(pairs.tolist(), len(weights.weight)):
                a, b = slice(first[s], first[s + 1]), slice(first[t], first[t + 1])
                other[documents[a]] = impacts[a]
                joint = other[documents[b]]
                both = joint > 0
                if both.any():
                    most[k] = max(most[k], int((joint + impacts[b])[both].max()))
                other[documents[a]] = 0
        found = np.flatnonzero(most)
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), pa.array(most[found])], ["k", "most"])

    return run


@dataclass
class Question:
    """One text's terms, weakest first, what the first so many can add at most, and the score to reach."""

    terms: np.ndarray
    bounds: np.ndarray
    least: int = 0

    def matches(self, documents: np.ndarray, impacts: np.ndarray, first: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Documents that reach ``least``; their whole scores are left in ``scores``, which must be zero before."""
        # Documents that hold none of the stronger terms cannot reach it.
        weak = int(np.searchsorted(self.bounds, self.least)) - 1 if self.least else 0
        for t in self.terms[weak:].tolist():
            scores[documents[first[t] : first[t + 1]]] += impacts[first[t] : first[t + 1]]
        found = np.flatnonzero(scores)
        for k in range(weak, 0, -1):
            found = found[scores[found] + self.bounds[k] >= self.least]
            t = self.terms[k - 1]
            own = documents[first[t] : first[t + 1]]
            if len(own) and len(found):
                places = np.minimum(np.searchsorted(own, found), len(own) - 1)
                held = own[places] == found
                scores[found[held]] += impacts[first[t] + places[held]]
        return found[scores[found] >= max(self.least, 1)]


def _search(weights: Weights, questions, most: int):
    """The best documents of every batch for each question, by its number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists, rows = weights.postings(batch), []
            ids = batch["id"].fill_null(np.iinfo(np.int64).max).to_numpy()
            for number, question in enumerate(questions.value):
                scores = np.zeros(len(batch), np.int64)
                found = question.matches(*lists, scores)
                if len(found) > most:
                    found = found[np.lexsort((ids[found], -scores[found]))[:most]]
                rows.append((np.full(len(found), number), found, scores[found]))
            number, found, scores = (np.concatenate(x) for x in zip(*rows))
            yield pa.RecordBatch.from_arrays([pa.array(number, pa.int32()), batch["id"].take(pa.array(found)), pa.array(scores)], ["question", "id", "score"])

    return run


def _ranked(index: DataFrame, weights: Weights, questions: list[Question], most: int) -> DataFrame:
    shared = index.sparkSession.sparkContext.broadcast(questions)
    best = index.mapInArrow(_search(weights, shared, most), "question int, id long, score long")
    order = Window.partitionBy("question").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    return best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)


def _prefix_bounds(terms: np.ndarray, pairs: dict, most: np.ndarray) -> np.ndarray:
    """What the first 0, 1, 2, ... terms can add to a score at most, two by two."""
    bounds, total = [0], 0
    for k, t in enumerate(terms.tolist()):
        if k % 2 == 0:
            bounds.append(total + int(most[t]))
        else:
            s = int(terms[k - 1])
            total += int(max(most[s], most[t], most[pairs[s, t]]))
            bounds.append(max(total, bounds[-1]))
    return np.array(bounds, np.int64)


def _search_block(rows: DataFrame, items: list[tuple], most: int) -> DataFrame:
    """Ranks for some items (id, text), all of them at once."""
    spark = rows.sparkSession
    hashes: dict = {}
    for (item, _), found in zip(items, term_hashes(pa.array([text for _, text in items], pa.string()))):
        hashes[item] = np.union1d(hashes.get(item, found), found)
    terms = np.unique(np.concatenate(list(hashes.values())))
    path = run_path(spark, "lexical-search")
    rows.mapInArrow(_index(terms), "id long, n long, terms array<int>, times array<int>").filter("n > 0").write.parquet(path)
    index = spark.read.parquet(path)

    documents, total = index.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    holders = np.zeros(len(terms), np.int64)
    for r in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holders[r["term"]] = r["count"]
    weights = Weights(documents, total, np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holders.tolist()], np.int64))

    own = [np.searchsorted(terms, found) for found in hashes.values()]
    own = [found[np.argsort(weights.weight[found], kind="stable")] for found in own]
    pairs = {pair: 0 for found in own for pair in zip(found[0::2].tolist(), found[1::2].tolist())}
    pairs = {pair: len(terms) + k for k, pair in enumerate(pairs)}
    maxima = np.zeros(len(terms) + len(pairs), np.int64)
    for r in index.mapInArrow(_maxima(weights, np.array(list(pairs), np.int64).reshape(-1, 2)), "k long, most long").groupBy("k").agg(F.max("most").alias("most")).collect():
        maxima[r["k"]] = r["most"]
    questions = [Question(found, _prefix_bounds(found, pairs, maxima)) for found in own]

    every = documents // FIRST_DOCUMENTS + 1
    first = _ranked(index.filter(F.pmod(F.xxhash64("id", "n"), F.lit(every)) == 0), weights, questions, most)
    for r in first.filter(F.col("rank") == most).collect():
        questions[r["question"]].least = r["score"]
    names = spark.createDataFrame(list(enumerate(hashes)), "question int, item long")
    return _ranked(index, weights, questions, most).join(F.broadcast(names), "question").select("item", "rank", "id", "score")


def search_documents(
    docs: DataFrame, items: DataFrame, most: int = 50, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """The ``most`` best documents for each item: item, rank (from 1), id and score.

    A document's score adds up, over the distinct terms that it shares with
    the item, the term's weight times a share that grows with its occurrences
    and shrinks with the document's length, in whole numbers. Equal scores are
    ranked by id. Documents without a shared term, or with only terms that
    nearly all documents hold, have no rank; so have null and empty texts.

    Rows that repeat an item's id belong to one item. Repeated documents are
    ranked one by one; those without an id come last among equal scores. Other
    columns are not read. Without items or documents there are no rows.
    """
    rows = docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].cast("string").alias("text"))
    wanted = items.select(items[item_col].cast("long").alias("item"), items[item_text_col].cast("string").alias("text")).distinct()
    blocks = -(-wanted.count() // ITEMS)
    found = docs.sparkSession.createDataFrame([], "item long, rank int, id long, score long")
    for block in range(blocks):
        some = wanted.filter(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).collect()
        if some:
            found = found.union(_search_block(rows, [tuple(r) for r in some], most))
    return found.select(F.col("item").alias(item_col), "rank", F.col("id").alias(id_col), "score")
