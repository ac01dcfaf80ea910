"""Mixing, packing and chat formatting."""

import bisect
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from churnkit.llm.packing import WordTokenizer, pack_documents, plan_packing
from churnkit.llm.preference_pairs import BLOCK_TURNS, format_preferences
from churnkit.llm.source_mixing import exponent, mix_sources

from made_texts import ODD_TEXTS, prose, tables_dir


def test_word_cache_gives_the_tokenizers_ids(spark, tokenizer_path):
    texts = [t or "" for t in ODD_TEXTS] + ["a  b", " a", "a \n b", "a\n b", "it's 'll  ", "x\u00a0 y", "<|endoftext|> a", "a <|endoftext|>b", "１２ 3½", "a\u3000 b \u2003c"]
    texts += [r.text for r in spark.read.parquet(tables_dir("sf0.001") + "/documents.parquet").collect()]
    plain = Tokenizer.from_file(tokenizer_path)
    want = [e.ids for e in plain.encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(x, "<u4").tolist() for x in WordTokenizer(tokenizer_path).encode(texts)] == want


@pytest.mark.parametrize("capacity", [7, 128, 2048])
@pytest.mark.parametrize("seed", range(4))
def test_plans_give_every_piece_one_place(capacity, seed):
    rng = np.random.default_rng(seed)
    kinds = [rng.integers(1, capacity + 1, 3000), rng.geometric(5 / capacity, 3000).clip(1, capacity), np.full(1000, capacity // 2 + 1), rng.choice([capacity, 1, max(1, capacity // 3)], 500)]
    lengths = kinds[seed]
    counts = {int(n): int(c) for n, c in zip(*np.unique(lengths, return_counts=True))}
    numbers, filled = defaultdict(list), defaultdict(list)
    for length, first, many, sequence, offset in plan_packing(counts, capacity):
        numbers[length] += range(first, first + many)
        for k in range(many):
            filled[sequence + k].append((offset, length))
    assert {n: sorted(x) for n, x in numbers.items()} == {n: list(range(c)) for n, c in counts.items()}
    for own in filled.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= capacity
    least = max(-(-int(lengths.sum()) // capacity), int((2 * lengths > capacity).sum()))
    assert len(filled) <= 1.04 * least + 1


def test_packed_documents_can_be_read_back(spark, tokenizer_path):
    docs = spark.read.parquet(tables_dir("sf0.001") + "/documents.parquet").select("doc_id", "text", F.lit(1).alias("length"))
    docs = docs.union(spark.createDataFrame([(10**6 + k, t, 1) for k, t in enumerate(ODD_TEXTS)], docs.schema))
    rows = pack_documents(docs, tokenizer_path, capacity=512).collect()
    found, places = defaultdict(list), defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length and r.start == len(found[r.doc_id])
        found[r.doc_id] += ids
        places[r.sequence_id].append((r.offset, r.length))
    plain = Tokenizer.from_file(tokenizer_path)
    assert dict(found) == {r.doc_id: plain.encode(r.text or "", add_special_tokens=False).ids + [0] for r in docs.collect()}
    for own in places.values():
        own.sort()
        assert [o for o, _ in own] == [0, *np.cumsum([n for _, n in own])[:-1]] and sum(n for _, n in own) <= 512
    assert len(places) <= 1.05 * sum(r.length for r in rows) / 512 + 1
    assert pack_documents(docs.limit(0), tokenizer_path).count() == 0


def test_exponent_meets_its_limit(spark):
    shares = spark.createDataFrame([(0.9,), (0.09,), (0.01,)], "share double")
    power = exponent(shares, max_repeats=3.0)
    assert 90 ** (1 - power) == pytest.approx(3, abs=1e-3)
    power = exponent(shares, target_entropy=0.8)
    weights = np.array([0.9, 0.09, 0.01]) ** power
    weights /= weights.sum()
    assert -(weights * np.log(weights)).sum() == pytest.approx(0.8, abs=1e-4)
    assert exponent(shares, max_repeats=1e9) == pytest.approx(0, abs=1e-6)


def test_mix_reads_every_source_at_its_weight(spark):
    """Sources of 6000, 2000 and 400 texts of equal length; the smallest may be read 2.5 times."""
    docs = spark.range(8400).select(F.col("id").alias("doc_id"), F.expr("if(id < 6000, 'a', if(id < 8000, 'b', null))").alias("source"), F.lit("one two three").alias("text"), F.lit(7).alias("mix_pass"), F.lit(0).alias("tokens"))
    rows = mix_sources(docs, max_repeats=2.5).collect()
    read = defaultdict(list)
    for r in rows:
        read[r.source].append(r)
    power = 1 - np.log(2.5) / np.log(15)
    for source, size in (("a", 6000), ("b", 2000), (None, 400)):
        assert {r.doc_id for r in read[source]} == {r.doc_id for r in rows if r.source == source}
        wanted = size * (size / 6000) ** (power - 1)
        assert wanted * 0.995 - 2 <= len(read[source]) <= wanted + 1e-3
        assert np.mean([r.mix_position < 0.5 for r in read[source]]) == pytest.approx(0.5, abs=0.06)
    assert len({(r.doc_id, r.mix_pass) for r in rows}) == len(rows) and {r.tokens for r in rows} == {0}
    assert mix_sources(docs.limit(0)).count() == 0


def test_odd_rows_are_mixed(documents):
    docs = documents([(k, t, None if k % 2 else "s") for k, t in enumerate(ODD_TEXTS)] + [(None, "a", "t"), (None, "a", "t")], "doc_id long, text string, source string")
    rows = mix_sources(docs).collect()
    assert {(r.doc_id, r.text) for r in rows} == {(r.doc_id, r.text) for r in docs.collect()}
    assert sum(r.doc_id is None and r.mix_pass == 0 for r in rows) == 2


def test_preferences_share_their_longest_prefix(spark):
    """Made-up chats: pair 1 parts at the last answer, 2 at once, 3 never, 4 has one side only, 5 is long."""
    turns = []

    def chat(pair, side, *texts):
        turns.extend((pair, side, k, "assistant" if k % 2 else "user", t) for k, t in enumerate(texts))

    chat(1, "chosen", "hi", "hello", "sum?", "four")
    chat(1, "rejected", "hi", "hello", "sum?", "five", "no")
    chat(2, "chosen", "a", None)
    chat(2, "rejected", "b", None)
    for side in ("chosen", "rejected"):
        chat(3, side, "same", "same")
        chat(5, side, *(f"turn {k}" for k in range(200)), side)
    chat(4, "chosen", "only", "one")
    turns += [turns[0], (None, "chosen", 0, "user", "x"), (1, "chosen", None, "user", "x"), (1, None, 0, "user", "x")]
    rows = format_preferences(spark.createDataFrame(turns, "pair_id long, side string, turn long, role string, text string")).collect()
    whole = defaultdict(lambda: ["", "", "", []])
    for r in sorted(rows, key=lambda r: (r.pair_id, r.block)):
        for k, text in enumerate((r.prompt, r.chosen, r.rejected)):
            whole[r.pair_id][k] += text
        whole[r.pair_id][3] += [r.chosen[s.start : s.end] for s in r.chosen_spans] + [r.rejected[s.start : s.end] for s in r.rejected_spans]
    say = lambda role, text: f"<|{role}|>\n{text}<|end|>\n"
    assert whole[1] == [say("user", "hi") + say("assistant", "hello") + say("user", "sum?"), say("assistant", "four"), say("assistant", "five") + say("user", "no"), ["four<|end|>", "five<|end|>"]]
    assert whole[2][:3] == ["", say("user", "a") + say("assistant", ""), say("user", "b") + say("assistant", "")]
    assert whole[3] == [say("user", "same") + say("assistant", "same"), "", "", []]
    assert whole[4] == ["", say("user", "only") + say("assistant", "one"), "", ["one<|end|>"]]
    assert whole[5][0].count("<|end|>") == 200 and whole[5][1:3] == [say("user", "chosen"), say("user", "rejected")]
    assert sum(r.pair_id == 5 for r in rows) == 200 // BLOCK_TURNS + 1


@pytest.mark.parametrize("shortest, longest", [(1, 2048), (600, 1100), (1, 300)])
def test_plans_need_no_more_sequences_than_best_fit(shortest, longest):
    """Against putting one made-up piece after the other, longest first, where it leaves the least room."""
    lengths = sorted(np.random.default_rng(3).integers(shortest, longest + 1, 8000).tolist(), reverse=True)
    rooms, needed = [], 0
    for n in lengths:
        k = bisect.bisect_left(rooms, n)
        needed += k == len(rooms)
        room = rooms.pop(k) if k < len(rooms) else 2048
        bisect.insort(rooms, room - n)
    filled, placed = Counter(), Counter()
    for length, _, many, sequence, offset in plan_packing(Counter(lengths), 2048):
        placed[length] += many
        for s in range(sequence, sequence + many):
            assert filled[s] == offset
            filled[s] += length
    assert placed == Counter(lengths) and max(filled.values()) <= 2048 and len(filled) <= needed
