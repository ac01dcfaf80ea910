"""Document quality from its lines, by a linear-chain conditional random field.

Each line is good or bad. What a line looks like, what its neighbours look
like and the label of the line before decide it. Forward-backward gives the
probability that a line is good; a document's score is their mean weighted
by line length, calibrated to the labelled documents. Lines have no labels of
their own: in training each carries its document's label.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit.llm.labelled import Adam, calibration, label_sample, sigmoid
from churnkit.llm.texts import BYTES, Texts, in_blocks, mix

TRAINING_ROWS = 6000
ROUNDS = 150

#: Shares of these bytes in a line are features: capitals, digits, sentence marks and four groups of symbols.
BYTE_GROUPS = [np.isin(BYTES, [*group]) for group in (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:?", b"!", b"|", b"#*$%&@^~=_+", b"<>{}[]\\/")]
OWN = len(BYTE_GROUPS) + 7
WIDTH = 3 * OWN + 3


def line_features(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A row of features per line, the line's weight, and each text's first line (and the total)."""
    starts, ends, first = texts.lines()
    length = np.maximum(ends - starts, 1)
    columns = []
    for group in BYTE_GROUPS:
        sums = np.concatenate([[0], np.cumsum(group[texts.data])])
        columns.append((sums[ends] - sums[starts]) / length)
    word_starts, word_ends, _ = texts.words()
    low, high = np.searchsorted(word_starts, starts), np.searchsorted(word_starts, ends)
    n_words = high - low
    hashed = texts.hasher()
    line_of = np.repeat(np.arange(len(starts)), n_words)
    words = hashed(word_starts, word_ends)
    _, at = np.unique(words ^ mix(line_of.astype(np.uint64)), return_index=True)
    distinct = np.bincount(line_of[at], minlength=len(starts))
    doc_of = np.repeat(np.arange(len(texts)), np.diff(first))
    _, which, copies = np.unique(hashed(starts, ends) ^ mix(doc_of.astype(np.uint64)), return_inverse=True, return_counts=True)
    padded = np.append(texts.data, 0)
    last = padded[np.maximum(ends - 1, starts)]
    columns += [
        np.log1p(n_words),
        (ends - starts) / np.maximum(n_words, 1) / 10,
        distinct / np.maximum(n_words, 1),
        np.log1p(distinct),
        (copies[which] > 1) & (n_words > 0),
        np.isin(last, [*b".!?"]) & (ends > starts),
        n_words == 0,
    ]
    own = np.column_stack(columns).astype(np.float32)
    table = np.zeros((len(starts), WIDTH), np.float32)
    table[:, :OWN] = own
    table[1:, OWN : 2 * OWN], table[:-1, 2 * OWN : 3 * OWN] = own[:-1], own[1:]
    table[first[:-1], OWN : 2 * OWN] = 0
    table[first[1:] - 1, 2 * OWN : 3 * OWN] = 0
    table[first[:-1], 3 * OWN] = 1
    table[first[1:] - 1, 3 * OWN + 1] = 1
    table[:, 3 * OWN + 2] = 1
    return table, (ends - starts + 1).astype(float), first


class Chains:
    """Forward-backward over many chains of two states at once, position by position.

    Lines are laid out by position in their text, longest texts first, so
    the lines at one position are neighbours in memory.
    """

    def __init__(self, first: np.ndarray):
        lengths = np.diff(first)
        order = np.argsort(-lengths, kind="stable")
        position = np.arange(first[-1]) - np.repeat(first[:-1], lengths)
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        self.order = np.lexsort((np.repeat(rank, lengths), position))
        self.at = np.concatenate([[0], np.cumsum(np.bincount(position))]).tolist()

    def marginals(self, emission: np.ndarray, transition: np.ndarray, weight: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """P(good) of every line, and expected counts of the four transitions.

        ``emission`` is each line's log odds of being good by itself. A
        transition counts by the ``weight`` of the line it leads to, else once.
        """
        weight = np.ones(len(emission)) if weight is None else weight[self.order]
        good = sigmoid(emission[self.order])
        local = np.column_stack([1 - good, good]) + 1e-12
        weights = np.exp(transition - transition.max())
        ahead, back, pairs, at = np.empty_like(local), np.ones_like(local), np.zeros((2, 2)), self.at
        ahead[: at[1]] = local[: at[1]] / local[: at[1]].sum(1, keepdims=True)
        for a, b, c in zip(at, at[1:], at[2:]):
            step = (ahead[a : a + c - b] @ weights) * local[b:c]
            ahead[b:c] = step / step.sum(1, keepdims=True)
        for a, b, c in zip(at[-3::-1], at[-2:0:-1], at[:1:-1]):
            later = local[b:c] * back[b:c]
            own = later @ weights.T
            joint = ahead[a : a + c - b, :, None] * weights * later[:, None, :]
            pairs += (joint * (weight[b:c] / joint.sum((1, 2)))[:, None, None]).sum(0)
            back[a : a + c - b] = own / own.sum(1, keepdims=True)
        both = ahead * back
        result = np.empty(len(local))
        result[self.order] = both[:, 1] / both.sum(1)
        return result, pairs


def document_scores(marginal: np.ndarray, weight: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The mean of each text's line marginals, weighted by length."""
    return np.add.reduceat(marginal * weight, first[:-1]) / np.add.reduceat(weight, first[:-1])


def _featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tables, weights = [], []
        for texts in in_blocks(batch["text"]):
            table, weight, first = line_features(texts)
            tables += [table[a:b].tobytes() for a, b in zip(first, first[1:])]
            weights += [weight[a:b].tobytes() for a, b in zip(first, first[1:])]
        yield pa.RecordBatch.from_arrays([batch["id"], batch["label"], pa.array(tables, pa.binary()), pa.array(weights, pa.binary())], ["id", "label", "lines", "weights"])


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = sorted(r for b in batches for r in zip(*(b[c].to_pylist() for c in ("id", "label", "lines", "weights"))))
    labels = np.array([r[1] for r in rows], float)
    centre, spread, emit, transition = np.zeros(WIDTH), np.ones(WIDTH), np.zeros(WIDTH), np.zeros((2, 2))
    slope, offset = 0.0, float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    if 0 < labels.sum() < len(labels) and len(labels) >= 10:
        lines = np.concatenate([np.frombuffer(r[2], np.float32).reshape(-1, WIDTH) for r in rows])
        weight = np.concatenate([np.frombuffer(r[3]) for r in rows])
        first = np.concatenate([[0], np.cumsum([len(r[3]) // 8 for r in rows])])
        centre[:-1], spread[:-1] = lines.mean(0)[:-1], lines.std(0)[:-1] + 1e-3
        lines = (lines - centre.astype(np.float32)) / spread.astype(np.float32)
        # Both labels count alike, and so do long and short texts.
        share = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean())) / len(labels)
        truth, sizes = np.repeat(labels, np.diff(first)), np.diff(first)
        importance = np.repeat(share / sizes, sizes)
        stays = np.array([(share * (labels == k) * (sizes - 1) / sizes).sum() for k in (0, 1)])
        chains, steps = Chains(first), Adam(WIDTH + 4, 0.05)
        for _ in range(ROUNDS):
            marginal, pairs = chains.marginals(lines @ emit, transition, importance)
            slopes = lines.T @ (importance * (marginal - truth)) + 1e-4 * emit
            move = steps.move(np.append(slopes, (pairs - np.diag(stays) + 1e-2 * transition).ravel()))
            emit, transition = emit + move[:-4], transition + move[-4:].reshape(2, 2)
        scores = document_scores(chains.marginals(lines @ emit, transition)[0], weight, first)
        slope, offset = calibration(scores, labels)
    model = np.concatenate([centre, spread, emit, transition.ravel(), [slope, offset]])
    yield pa.RecordBatch.from_arrays([pa.array([model.tobytes()], pa.binary())], ["model"])


def fit_line_quality(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> np.ndarray:
    """Fit the field on at most ``rows`` labelled documents; ``docs`` has id and text, ``labels`` id and label."""
    chosen = F.broadcast(label_sample(labels, "id", "label", rows))
    features = docs.join(chosen, "id").select("id", "label", "text").mapInArrow(_featurise, "id long, label int, lines binary, weights binary")
    model = features.repartition(1).mapInArrow(_fit, "model binary").first()
    return np.frombuffer(model["model"]) if model else np.concatenate([np.zeros(WIDTH), np.ones(WIDTH), np.zeros(WIDTH + 6)])


def line_quality_scores(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> DataFrame:
    """One row per input row: id, score (0 to 1, higher is better) and n_lines.

    A text without a newline is one line, and so is an empty or null text.
    Only ``labels`` (id_col, label_col) and the text itself decide a score;
    without labels of both kinds all scores are the same. Repeated rows get
    the same score. An empty table gives no rows.
    """
    rows = docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].alias("text"))
    model = fit_line_quality(rows, labels.select(labels[id_col].cast("long").alias("id"), labels[label_col].alias("label")))
    centre, spread, emit = model[: 3 * WIDTH].reshape(3, WIDTH)
    transition, (slope, offset) = model[3 * WIDTH : -2].reshape(2, 2), model[-2:]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in in_blocks(batch["text"]):
                lines, weight, first = line_features(texts)
                marginal, _ = Chains(first).marginals(((lines - centre) / spread) @ emit, transition)
                scores = sigmoid(slope * document_scores(marginal, weight, first) + offset)
                columns = [batch["id"].slice(at, len(texts)), pa.array(scores), pa.array(np.diff(first))]
                yield pa.RecordBatch.from_arrays(columns, ["id", "score", "n_lines"])
                at += len(texts)

    return rows.mapInArrow(score, "id long, score double, n_lines long").withColumnRenamed("id", id_col)
