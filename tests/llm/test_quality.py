"""Rule counts against plain Python; trained verdicts against labels they have not seen."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from churnkit.llm import queries
from churnkit.llm.labelled import sigmoid
from churnkit.llm.line_quality import Chains, line_quality_scores
from churnkit.llm.quality_rules import COUNTS, quality_verdicts, rule_counts
from churnkit.llm.texts import in_blocks

from made_texts import ODD_TEXTS, prose, tables_dir


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    triples = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i, t in enumerate(zip(words, words[1:], words[2:])) if triples[t] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_rule_counts(spark):
    real = [r.text for r in spark.read.parquet(tables_dir("sf0.001") + "/documents.parquet").collect()]
    texts = [*ODD_TEXTS, *real, prose(1, 30) * 3]
    found = [row for block in in_blocks(pa.array(texts), 50_000) for row in zip(*(rule_counts(block)[c].tolist() for c in COUNTS))]
    assert found == [plain_counts(t) for t in texts]


def test_verdicts_follow_unseen_labels(spark):
    folder = tables_dir("sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    seen = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    rows = quality_verdicts(docs, labels.filter(seen)).join(labels.filter(~seen), "doc_id").filter("not base_failed").collect()
    good, bad = ([r.kept for r in rows if r.quality == q] for q in (1, 0))
    assert np.mean(good) > 0.98 and np.mean(bad) < 0.1


def test_line_quality_follows_held_out_labels(spark):
    folder = tables_dir("sf0.1")
    rows = queries.line_quality(spark, folder).join(spark.read.parquet(folder + "/labels.parquet"), "doc_id").filter("held_out").collect()
    good, bad = (np.array([r.score for r in rows if r.quality == q]) for q in (1, 0))
    assert (good[:, None] > bad[None, :]).mean() > 0.97
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.95


@pytest.mark.parametrize("judge", [quality_verdicts, line_quality_scores])
def test_odd_tables(documents, judge):
    docs = documents([(k, t, "x") for k, t in enumerate(ODD_TEXTS)] + [(None, "a", "x"), (1, "", "x")], "doc_id long, text string, label string")
    labels = documents([(1, 1, 0), (1, 0, 0), (2, None, 1), (None, 1, 1), (3, 1, 0)], "doc_id long, quality int, score int")
    assert judge(docs, labels).count() == len(ODD_TEXTS) + 2
    assert judge(docs, labels.limit(0)).count() == len(ODD_TEXTS) + 2
    assert judge(docs.limit(0), labels).count() == 0


def test_marginals_match_enumeration():
    """All labellings of short chains, weighted by hand."""
    rng = np.random.default_rng(4)
    lengths = [1, 4, 2, 5]
    first = np.concatenate([[0], np.cumsum(lengths)])
    emission, transition = rng.normal(size=first[-1]), rng.normal(size=(2, 2))
    marginal, pairs = Chains(first).marginals(emission, transition)
    want_pairs = np.zeros((2, 2))
    for a, b in zip(first, first[1:]):
        total, good = 0.0, np.zeros(b - a)
        moves = np.zeros((2, 2))
        for code in range(2 ** (b - a)):
            y = [code >> k & 1 for k in range(b - a)]
            p = np.prod([sigmoid(e) if s else 1 - sigmoid(e) for e, s in zip(emission[a:b], y)]) * np.exp(sum(transition[s, t] for s, t in zip(y, y[1:])))
            total += p
            good += p * np.array(y)
            for s, t in zip(y, y[1:]):
                moves[s, t] += p
        np.testing.assert_allclose(marginal[a:b], good / total, atol=1e-9)
        want_pairs += moves / total
    np.testing.assert_allclose(pairs, want_pairs, atol=1e-9)
