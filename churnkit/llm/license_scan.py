"""Finds licence notices in texts: exact phrases, and blocks that contain most of a notice's words.

The second part is an exact set-similarity join between all blocks of text
and a short table of notices. A notice's words are ordered from rare to
frequent over the whole corpus. A block that contains enough of them must
have one of the first few, so only blocks with such a word are looked at, and
of those only the ones that hold enough words of the notice at all and could
still reach the threshold from where their first word stands in the order.

Some notices consist of another one's words and a few more, such as LESSER.
Those few decide which of the two a block is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit.llm.texts import ALPHANUMERIC, LOWER, Texts, in_blocks

#: Phrases that name a licence wherever their words stand in a row.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

#: Notices by the words they consist of, with their licence's label.
NOTICES = [
    ("all rights reserved", "all-rights-reserved"),
    ("licensed under the apache license version 2 0", "apache"),
    ("permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", "mit"),
    ("redistribution and use in source and binary forms with or without modification are permitted", "bsd"),
    ("this program is free software you can redistribute it and or modify it under the terms of the gnu general public license", "gpl"),
    ("this program is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license", "lgpl"),
    ("this program is free software you can redistribute it and or modify it under the terms of the gnu affero general public license", "agpl"),
    ("under the terms of the gnu lesser general public license", "lgpl"),
    ("under the terms of the gnu affero general public license", "agpl"),
    ("subject to the terms of the mozilla public license v 2 0", "mpl"),
    ("licensed under cc by 4 0", "cc-by"),
    ("licensed under cc by sa 4 0", "cc-by-sa"),
    ("licensed under cc by nc 4 0", "cc-by-nc"),
    ("licensed under a creative commons attribution license", "cc-by"),
    ("dedicated the work to the public domain", "public-domain"),
]
CONTAINMENT = 0.9


def word_hashes(text: str) -> np.ndarray:
    for texts in in_blocks(pa.array([text])):
        starts, ends, _ = texts.words(ALPHANUMERIC)
        return texts.hasher(LOWER)(starts, ends)


@dataclass
class Notice:
    """A notice's distinct words from rare to frequent; blocks of twice its length overlap by half.

    ``required`` are the words it has beyond notices of other labels whose
    words it all has. ``barred`` are, for each notice of another label that has
    all of its words, the words beyond them.
    """

    label: str
    words: np.ndarray
    length: int
    needed: int
    required: np.ndarray
    barred: list[np.ndarray]

    def told_apart(self, block: np.ndarray) -> bool:
        """Whether a block of words is this notice, not a shorter or longer form of another label."""
        return bool(np.isin(self.required, block).all()) and not any(np.isin(more, block).all() for more in self.barred)

    @property
    def first(self) -> np.ndarray:
        return self.words[: len(self.words) - self.needed + 1]


def ordered_notices(frequency: dict[int, int], notices: list[tuple[str, str]], containment: float) -> list[Notice]:
    hashed = [(word_hashes(text), label) for text, label in notices]
    sets = [(set(words.tolist()), label) for words, label in hashed]
    as_array = lambda words: np.array(sorted(words), np.uint64)
    result = []
    for (words, label), (own, _) in zip(hashed, sets):
        distinct = sorted(own, key=lambda w: (frequency.get(w, 0), w))
        needed = int(np.ceil(containment * len(distinct) - 1e-9))
        required = set().union(*(own - other for other, name in sets if name != label and other < own))
        barred = [as_array(other - own) for other, name in sets if name != label and own < other]
        result.append(Notice(label, np.array(distinct, np.uint64), len(words), needed, as_array(required), barred))
    return result


def matching_blocks(words: np.ndarray, notice: Notice) -> float:
    """The largest share of the notice's words that a block of one text holds, or 0 if none reaches the threshold."""
    places = np.flatnonzero(np.isin(words, notice.words))
    if len(places) < notice.needed:
        return 0.0
    starts = places[np.isin(words[places], notice.first)] // notice.length
    best = 0
    for block in np.unique(np.concatenate([starts, starts - 1])):
        low, high = np.searchsorted(places, [block * notice.length, (block + 2) * notice.length])
        if high - low < notice.needed:
            continue
        held = np.isin(notice.words, words[places[low:high]])
        if len(held) - int(held.argmax()) < notice.needed or held.sum() <= best:
            continue
        if notice.told_apart(words[max(0, block * notice.length) : (block + 2) * notice.length]):
            best = int(held.sum())
    return best / len(notice.words) if best >= notice.needed else 0.0


def phrase_places(words: np.ndarray, first: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    """Where the phrase's words stand in a row within one text; ``first`` has each text's first word (and the total)."""
    at = np.flatnonzero(words[: max(0, len(words) - len(phrase) + 1)] == phrase[0])
    for k in range(1, len(phrase)):
        at = at[words[at + k] == phrase[k]]
    return at[np.searchsorted(first, at, "right") == np.searchsorted(first, at + len(phrase) - 1, "right")]


def _vocabulary_counts(vocabulary: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            for texts in in_blocks(batch["text"]):
                starts, ends, _ = texts.words(ALPHANUMERIC)
                words = texts.hasher(LOWER)(starts, ends)
                at = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
                counts += np.bincount(at[vocabulary[at] == words], minlength=len(vocabulary))
        yield pa.RecordBatch.from_arrays([pa.array(vocabulary.view(np.int64)), pa.array(counts)], ["word", "n"])

    return run


def scan_licenses(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    phrases: dict[str, str] = PHRASES,
    notices: list[tuple[str, str]] = NOTICES,
    containment: float = CONTAINMENT,
) -> DataFrame:
    """One row per input row: id, n_words, n_base, first_word, last_word, base_labels, labels, score.

    n_base counts the places of all phrases; first_word and last_word are
    the numbers of the first and last word at which one starts. score is 1
    with a phrase, else the largest share of a notice found in a block, else
    0. Words are runs of ASCII letters and digits and of all characters
    beyond ASCII, with A-Z as a-z. Null and empty texts have no words and no
    labels. Every row is scanned by itself, so ids may repeat or be null. An
    empty table gives no rows.
    """
    rows = docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].alias("text"))
    vocabulary = np.unique(np.concatenate([word_hashes(text) for text, _ in notices]))
    counted = rows.mapInArrow(_vocabulary_counts(vocabulary), "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    frequency = {r["word"] % (1 << 64): r["n"] for r in counted.collect()}
    ordered = ordered_notices(frequency, notices, containment)
    base = [(word_hashes(phrase), label) for phrase, label in phrases.items()]

    def label_texts(texts: Texts) -> list[tuple]:
        starts, ends, first = texts.words(ALPHANUMERIC)
        words = texts.hasher(LOWER)(starts, ends)
        n = len(texts)
        found, places, scores = [set() for _ in range(n)], [[] for _ in range(n)], [0.0] * n
        for phrase, label in base:
            at = phrase_places(words, first, phrase)
            for doc, place in zip((np.searchsorted(first, at, "right") - 1).tolist(), at.tolist()):
                found[doc].add(label)
                places[doc].append(place - int(first[doc]))
                scores[doc] = 1.0
        labels = [set(x) for x in found]
        for notice in ordered:
            rare = np.flatnonzero(np.isin(words, notice.first))
            for doc in np.unique(np.searchsorted(first, rare, "right") - 1).tolist():
                share = matching_blocks(words[first[doc] : first[doc + 1]], notice)
                if share:
                    labels[doc].add(notice.label)
                    scores[doc] = max(scores[doc], share)
        joined = lambda x: ",".join(sorted(x))
        return [
            (int(first[i + 1] - first[i]), len(places[i]), min(places[i], default=None), max(places[i], default=None), joined(found[i]), joined(labels[i]), scores[i])
            for i in range(n)
        ]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
        names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
        for batch in batches:
            at = 0
            for texts in in_blocks(batch["text"]):
                columns = [pa.array(c, t) for c, t in zip(zip(*label_texts(texts)), kinds)]
                yield pa.RecordBatch.from_arrays([batch["id"].slice(at, len(texts)), *columns], ["id", *names])
                at += len(texts)

    schema = "id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    return rows.mapInArrow(scan, schema).withColumnRenamed("id", id_col)
