"""Quality rules for documents: fixed thresholds on counts, then a trained verdict.

The trained part is a logistic regression on relative frequencies of hashed
word n-grams (one and two words) and character n-grams (three code points).
It is fitted on a bounded sample of labelled documents; a fifth of the sample
only calibrates its probabilities. Documents are scored in Arrow batches
where they are read, so scoring moves no text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit.llm.labelled import Adam, calibration, label_sample, sigmoid
from churnkit.llm.texts import BYTES, SPACED, Texts, in_blocks, windows

FEATURES = 1 << 18
TRAINING_ROWS = 4000
ROUNDS = 150
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: A document stays if it is good with at least this probability.
MIN_PROBABILITY = 0.5
SYMBOLS = np.isin(BYTES, [*b"#*$%&|<>"])

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(values)])[bounds])


def ngrams(texts: Texts) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each kind of n-gram the feature of every occurrence, and each text's first one (and the total)."""
    starts, ends, first = texts.words()
    hashed = texts.hasher()
    words = hashed(starts, ends)
    at = np.flatnonzero((texts.data & 0xC0) != 0x80)
    chars = np.searchsorted(at, texts.bounds)
    counts = np.maximum(np.diff(chars) - 2, 0)
    bounds = np.concatenate([[0], np.cumsum(counts)])
    begin = np.arange(bounds[-1]) + np.repeat(chars[:-1] - bounds[:-1], counts)
    triples = hashed(at[begin], np.append(at, len(texts.data))[begin + 3])
    third = np.uint64(FEATURES // 4)
    pairs, pair_bounds = windows(words, first, 2)
    return [
        ((words % third).astype(np.int64), first),
        ((pairs % third + third).astype(np.int64), pair_bounds),
        ((triples % (third * np.uint64(2)) + third * np.uint64(2)).astype(np.int64), bounds),
    ]


def rule_counts(texts: Texts) -> dict[str, np.ndarray]:
    """The counts that the fixed rules use, per text."""
    starts, ends, first = texts.words()
    hashed = texts.hasher()
    words = hashed(starts, ends)
    chars = np.concatenate([[0], np.cumsum((texts.data & 0xC0) != 0x80)])
    line_starts, line_ends, first_line = texts.lines()
    worded = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    lines = hashed(line_starts, line_ends)
    triples, first_triple = windows(words, first, 3)
    same_lines, repeated = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
    for i in range(len(texts)):
        own = lines[first_line[i] : first_line[i + 1]][worded[first_line[i] : first_line[i + 1]]]
        if len(own) > 1:
            own.sort()
            same_lines[i] = np.count_nonzero(own[1:] == own[:-1])
        found = triples[first_triple[i] : first_triple[i + 1]]
        if len(found) > 1:
            order = np.argsort(found)
            equal = found[order[1:]] == found[order[:-1]]
            if equal.any():
                covered = np.zeros(len(found) + 2, bool)
                for shift in range(3):
                    covered[order[1:][equal] + shift] = True
                    covered[order[:-1][equal] + shift] = True
                repeated[i] = np.count_nonzero(covered)
    return {
        "n_words": np.diff(first),
        "word_chars": _sums(chars[ends] - chars[starts], first),
        "n_symbols": _sums(SYMBOLS[texts.data], texts.bounds),
        "n_dup_lines": same_lines,
        "n_repeat_words": repeated,
    }


def _featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct features and their relative frequencies, for training rows."""
    for batch in batches:
        features = []
        for texts in in_blocks(batch["text"]):
            kinds = ngrams(texts)
            for i in range(len(texts)):
                found = [np.unique(f[b[i] : b[i + 1]], return_counts=True) for f, b in kinds]
                index = np.concatenate([f for f, _ in found]).astype(np.int32)
                share = np.concatenate([n / max(1, n.sum()) for _, n in found]).astype(np.float32)
                features.append((index.tobytes(), share.tobytes()))
        columns = [batch["id"], batch["label"], pa.array([f for f, _ in features], pa.binary()), pa.array([s for _, s in features], pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["id", "label", "features", "shares"])


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = sorted(r for b in batches for r in zip(*(b[c].to_pylist() for c in ("id", "label", "features", "shares"))))
    labels = np.array([r[1] for r in rows], float)
    index = [np.frombuffer(r[2], np.int32) for r in rows]
    shares = [np.frombuffer(r[3], np.float32) for r in rows]
    weights, slope, offset = np.zeros(FEATURES, np.float32), 0.0, float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    if 0 < labels.sum() < len(labels) and len(labels) >= 10:
        sizes = np.array([len(x) for x in index])
        row, feature, share = np.repeat(np.arange(len(rows), dtype=np.int32), sizes), np.concatenate(index), np.concatenate(shares)
        fits = np.arange(len(rows)) % 5 > 0
        seen = fits[row]
        del index, shares
        importance = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean())) * fits
        steps, bias, own = Adam(FEATURES + 1, 0.3), 0.0, (row[seen], feature[seen], share[seen])
        for _ in range(ROUNDS):
            score = np.bincount(own[0], own[2] * weights[own[1]], len(rows)) + bias
            error = (importance * (sigmoid(score) - labels) / fits.sum()).astype(np.float32)
            slopes = np.bincount(own[1], own[2] * error[own[0]], FEATURES) + 1e-6 * weights
            move = steps.move(np.append(slopes, error.sum()))
            weights, bias = (weights + move[:-1]).astype(np.float32), bias + move[-1]
        score = np.bincount(row, share * weights[feature], len(rows)) + bias
        slope, offset = calibration(score[~fits], labels[~fits])
        offset += slope * bias
    model = (slope * weights).astype(np.float32).tobytes()
    yield pa.RecordBatch.from_arrays([pa.array([model], pa.binary()), pa.array([offset], pa.float64())], ["weights", "offset"])


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> tuple[np.ndarray, float]:
    """Weights and offset whose logit is the probability that a text is good.

    ``docs`` has id and text, ``labels`` id and label (1: good). At most
    ``rows`` labelled documents are used. With labels of one kind only, or
    none, every text gets their smoothed share.
    """
    chosen = F.broadcast(label_sample(labels, "id", "label", rows))
    sample = docs.join(chosen, "id").select("id", "label", "text")
    features = sample.mapInArrow(_featurise, "id long, label int, features binary, shares binary")
    model = features.repartition(1).mapInArrow(_fit, "weights binary, offset double").first()
    if model is None:
        return np.zeros(FEATURES, np.float32), 0.0
    return np.frombuffer(model["weights"], np.float32), model["offset"]


def quality_verdicts(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    min_probability: float = MIN_PROBABILITY,
    key_col: str | None = None,
) -> DataFrame:
    """One row per input row: id, the rules' counts, base_failed, kept, probability.

    With ``key_col``, a column of longs in ``docs``, it comes last: it tells
    rows apart that repeat an id or have none.

    ``labels`` has the columns id_col and label_col. A null text counts as
    empty and fails the rules, as do texts of fewer than MIN_WORDS words and
    texts of which over MAX_REPEATED_PERCENT of the words stand in repeated
    runs of three. Rows that repeat an id, or have none, are judged by their
    own text. Other columns are not read. An empty table gives no rows.
    """
    keys = [key_col] if key_col else []
    rows = docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].alias("text"), *keys)
    weights, offset = fit_quality(rows.drop(*keys), labels.select(labels[id_col].cast("long").alias("id"), labels[label_col].alias("label")))
    model = docs.sparkSession.sparkContext.broadcast(weights)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in in_blocks(batch["text"]):
                counts = rule_counts(texts)
                score = np.full(len(texts), offset)
                for features, bounds in ngrams(texts):
                    score += _sums(model.value[features].astype(float), bounds) / np.maximum(np.diff(bounds), 1)
                n = counts["n_words"]
                failed = (n < MIN_WORDS) | (100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * n)
                probability = sigmoid(score)
                results = [*(counts[c] for c in COUNTS), failed, ~failed & (probability >= min_probability), probability]
                columns = [batch["id"].slice(at, len(texts)), *(pa.array(x) for x in results), *(batch[c].slice(at, len(texts)) for c in keys)]
                yield pa.RecordBatch.from_arrays(columns, ["id", *COUNTS, "base_failed", "kept", "probability", *keys])
                at += len(texts)

    schema = ", ".join(["id long", *(f"{c} long" for c in COUNTS), "base_failed boolean, kept boolean, probability double", *(f"`{c}` long" for c in keys)])
    return rows.mapInArrow(judge, schema).withColumnRenamed("id", id_col)
