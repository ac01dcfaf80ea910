"""A two-layer LSTM churn classifier over monthly indicator sequences.

Training takes one optimiser step at a time over the whole cluster: each
epoch deals the rows into a fixed number of batches by a hash of their id,
every task sums the gradients of its rows of the batch, Spark adds the sums
piece by piece, and one lasting Adam state on the driver moves the
weights. Batches and dropout depend on ids, not on where rows lie, so that
any partitioning gives the same model but for rounding.

The network: LSTM(9 -> 64) -> dropout 0.3 -> LSTM(64 -> 64) -> linear
head on the last step's output. The loss is binary cross-entropy on the
logit with positives weighted ``n0 / max(n1, 1)``. Scoring applies the
sigmoid with dropout off.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnkit.functions.vectors import sum_vectors


def _sigmoid(x):
    return 0.5 * (1.0 + np.tanh(0.5 * x))


class LSTMNet:
    """Parameters and forward/backward passes of the two-layer network."""

    def __init__(self, n_in: int = 9, hidden: int = 64, dropout: float = 0.3, seed: int = 42):
        self.n_in, self.h, self.dropout = n_in, hidden, dropout
        rng = np.random.default_rng(seed)
        s = 1.0 / np.sqrt(hidden)
        self.params = {
            "W1": rng.uniform(-s, s, (4 * hidden, n_in + hidden)), "b1": rng.uniform(-s, s, 4 * hidden),
            "W2": rng.uniform(-s, s, (4 * hidden, 2 * hidden)), "b2": rng.uniform(-s, s, 4 * hidden),
            "Wo": rng.uniform(-s, s, hidden), "bo": np.zeros(1),
        }

    # flat vector view, for broadcasting and averaging
    def get(self) -> np.ndarray:
        return np.concatenate([self.params[k].ravel() for k in sorted(self.params)])

    def set(self, flat: np.ndarray) -> None:
        i = 0
        for k in sorted(self.params):
            n = self.params[k].size
            self.params[k] = flat[i:i + n].reshape(self.params[k].shape).copy()
            i += n

    def _layer(self, x, W, b):
        B, Tn, _ = x.shape
        H = self.h
        h = np.zeros((B, H))
        c = np.zeros((B, H))
        hs, cache = [], []
        for t in range(Tn):
            xh = np.concatenate([x[:, t], h], axis=1)
            z = xh @ W.T + b
            i, f, g, o = _sigmoid(z[:, :H]), _sigmoid(z[:, H:2 * H]), np.tanh(z[:, 2 * H:3 * H]), _sigmoid(z[:, 3 * H:])
            c_prev = c
            c = f * c_prev + i * g
            tc = np.tanh(c)
            h = o * tc
            hs.append(h)
            cache.append((xh, i, f, g, o, c_prev, tc))
        return np.stack(hs, axis=1), cache

    def _layer_back(self, dh_out, cache, W, n_in):
        H = self.h
        dW = np.zeros_like(W)
        db = np.zeros(W.shape[0])
        B, Tn, _ = dh_out.shape
        dx = np.zeros((B, Tn, n_in))
        dh_next = np.zeros((B, H))
        dc_next = np.zeros((B, H))
        for t in range(Tn - 1, -1, -1):
            xh, i, f, g, o, c_prev, tc = cache[t]
            dh = dh_out[:, t] + dh_next
            do = dh * tc
            dc = dh * o * (1.0 - tc * tc) + dc_next
            dz = np.concatenate([dc * g * i * (1 - i), dc * c_prev * f * (1 - f), dc * i * (1 - g * g), do * o * (1 - o)], axis=1)
            dW += dz.T @ xh
            db += dz.sum(0)
            dxh = dz @ W
            dx[:, t] = dxh[:, :n_in]
            dh_next = dxh[:, n_in:]
            dc_next = dc * f
        return dx, dW, db

    def logits(self, x, train: bool = False, rng=None):
        p = self.params
        h1, c1 = self._layer(x, p["W1"], p["b1"])
        mask = None
        if train and self.dropout > 0:
            mask = (rng.random(h1.shape) >= self.dropout) / (1.0 - self.dropout)
            h1 = h1 * mask
        h2, c2 = self._layer(h1, p["W2"], p["b2"])
        last = h2[:, -1]
        return last @ p["Wo"] + p["bo"][0], (h1, c1, mask, h2, c2, last)

    def grads(self, x, y, pos_weight: float, rng):
        s, (h1, c1, mask, h2, c2, last) = self.logits(x, train=True, rng=rng)
        sig = _sigmoid(s)
        B = len(y)
        loss = -np.mean(pos_weight * y * np.log(np.clip(sig, 1e-12, 1)) + (1 - y) * np.log(np.clip(1 - sig, 1e-12, 1)))
        ds = (-pos_weight * y * (1 - sig) + (1 - y) * sig) / B
        p = self.params
        g = {"Wo": last.T @ ds, "bo": np.array([ds.sum()])}
        dh2 = np.zeros_like(h2)
        dh2[:, -1] = np.outer(ds, p["Wo"])
        dh1, g["W2"], g["b2"] = self._layer_back(dh2, c2, p["W2"], self.h)
        if mask is not None:
            dh1 = dh1 * mask
        _, g["W1"], g["b1"] = self._layer_back(dh1, c1, p["W1"], self.n_in)
        return loss, g


class RowDraws:
    """Uniform numbers in [0, 1) that follow from each row's own key (SplitMix64), whatever rows stand beside it."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys.astype("uint64")

    def random(self, shape) -> np.ndarray:
        places = np.arange(1, math.prod(shape[1:]) + 1, dtype="uint64") * np.uint64(0x9E3779B97F4A7C15)
        x = self.keys[:, None] + places
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return ((x ^ (x >> np.uint64(31))) >> np.uint64(11)).reshape(shape) * 2.0 ** -53


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015) on a flat weight vector, with the gradient's norm clipped."""

    def __init__(self, weights: np.ndarray, lr: float, clip: float = 1.0):
        self.weights, self.lr, self.clip = weights, lr, clip
        self.mean, self.square, self.steps = np.zeros_like(weights), np.zeros_like(weights), 0

    def step(self, gradient: np.ndarray) -> None:
        gradient = gradient * min(1.0, self.clip / (np.linalg.norm(gradient) + 1e-6))
        self.steps += 1
        self.mean = 0.9 * self.mean + 0.1 * gradient
        self.square = 0.999 * self.square + 0.001 * gradient ** 2
        mean, square = self.mean / (1 - 0.9 ** self.steps), self.square / (1 - 0.999 ** self.steps)
        self.weights = self.weights - self.lr * mean / (np.sqrt(square) + 1e-8)


def _to_array(seqs) -> np.ndarray:
    return np.stack([np.stack([np.asarray(step, dtype="float64") for step in s]) for s in seqs])


def gradient_sum(rows: DataFrame, weights: np.ndarray, n_in: int, hidden: int, pos_weight: float, chunk: int = 128) -> np.ndarray:
    """Gradient of the loss summed over ``rows`` (s, y, key), followed by their number.

    ``s`` holds the steps of a sequence one after the other. A task holds the
    activations of ``chunk`` rows at a time and sends on one vector.
    """
    sent = rows.sparkSession.sparkContext.broadcast(weights)

    def run(batches):
        net = LSTMNet(n_in, hidden)
        net.set(sent.value)
        total = np.zeros(len(sent.value) + 1)
        for batch in batches:
            for start in range(0, batch.num_rows, chunk):
                s, y, key = batch.slice(start, chunk).columns
                x = s.flatten().to_numpy(zero_copy_only=False).reshape(len(s), -1, n_in)
                _, g = net.grads(x, y.to_numpy(), pos_weight, RowDraws(key.to_numpy()))
                total += len(s) * np.append(np.concatenate([g[k].ravel() for k in sorted(g)]), 1.0)
        yield pa.RecordBatch.from_pydict({"g": pa.array([total.tobytes()], pa.binary())})

    out = sum_vectors(rows.select("s", "y", "key").mapInArrow(run, "g binary"), len(weights) + 1)
    sent.unpersist()
    return out


def fit_sequence_model(train: DataFrame, seq_col: str = "sequence", label: str = "exited", epochs: int = 25,
                       lr: float = 0.01, steps: int = 4, hidden: int = 64, seed: int = 42, id_col: str = "customer_id",
                       rows_per_task: int = 4096) -> np.ndarray:
    """Train with ``steps`` optimiser steps an epoch, each over its share of all rows; returns the flat weights.

    An empty table leaves the weights as they start.
    """
    counts = train.agg(F.count_if(F.col(label) == 0).alias("n0"), F.count_if(F.col(label) == 1).alias("n1")).head()
    pos_weight = float(counts["n0"]) / max(int(counts["n1"]), 1)
    first = train.select(F.size(F.col(seq_col)[0]).alias("d")).head()
    n_in = int(first["d"]) if first else 9
    tasks = max(1, -(-(int(counts["n0"]) + int(counts["n1"])) // rows_per_task))
    rows = train.select(F.flatten(seq_col).alias("s"), F.col(label).cast("double").alias("y"), F.col(id_col).alias("id")).repartition(tasks).persist()
    adam = Adam(LSTMNet(n_in, hidden, seed=seed).get(), lr)
    for epoch in range(epochs):
        keyed = rows.select("s", "y", F.xxhash64("id", F.lit(seed), F.lit(epoch)).alias("key"))
        for step in range(steps):
            total = gradient_sum(keyed.where(F.pmod("key", F.lit(steps)) == step), adam.weights, n_in, hidden, pos_weight)
            if total[-1]:
                adam.step(total[:-1] / total[-1])
    rows.unpersist()
    return adam.weights


def score_sequences(rows: DataFrame, weights: np.ndarray, seq_col: str = "sequence", hidden: int = 64,
                    keep=("customer_id",), name: str = "sequence") -> DataFrame:
    """Churn probability of every row's sequence (dropout off), in Arrow batches."""
    keep = list(keep)
    sc = rows.sparkSession.sparkContext
    w = sc.broadcast(np.asarray(weights))
    first = rows.select(F.size(F.col(seq_col)[0]).alias("d")).head()
    n_in = int(first["d"]) if first else 9
    schema = T.StructType([rows.schema[c] for c in keep] + [T.StructField("score", T.DoubleType())])

    def run(batches):
        net = LSTMNet(n_in, hidden)
        net.set(w.value)
        for pdf in batches:
            if len(pdf) == 0:
                continue
            s, _ = net.logits(_to_array(pdf[seq_col]))
            out = pdf[keep].copy()
            out["score"] = _sigmoid(s)
            yield out

    scored = rows.select(*keep, seq_col).mapInPandas(run, schema)
    return scored.select(F.lit(name).alias("model_name"), *keep, "score")


def normalize_sequences(sequences: DataFrame, fit_on, seq_col: str = "sequence", eps: float = 1e-8) -> DataFrame:
    """Per-feature z-score over every step of the fitting rows (population sd + eps).

    Padding steps and inherited copies count, as they are part of what
    the model trains on. Statistics are one small aggregate; every row is
    then transformed with literal arrays.
    """
    steps = sequences.where(fit_on).select(F.explode(seq_col).alias("_step"))
    feats = steps.select(F.posexplode("_step").alias("_f", "_v"))
    stats = feats.groupBy("_f").agg(F.avg("_v").alias("m"), F.stddev_pop("_v").alias("s")).orderBy("_f").collect()
    means = [float(r["m"]) for r in stats]
    sds = [float(r["s"]) + eps for r in stats]
    m_arr = F.array(*[F.lit(v) for v in means])
    s_arr = F.array(*[F.lit(v) for v in sds])
    normed = F.transform(F.col(seq_col), lambda step: F.zip_with(F.zip_with(step, m_arr, lambda a, b: a - b), s_arr, lambda a, b: a / b))
    return sequences.withColumn(seq_col, normed)
