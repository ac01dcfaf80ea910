"""Search, piece encoding and token alignment against plain Python over the same texts."""

import hashlib
import math
import re
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from churnkit.llm import lexical_search, piece_encoding, queries
from churnkit.llm.token_alignment import align_tokens

from made_texts import ODD_TEXTS, prose, tables_dir

#: Made-up texts with white space, markers and names of special tokens in odd places.
SPACED = ["  a", "a ", "a  b", "▁x", "x▁ y", "a ▁", "▁", "a \n b\t c", "foo\n", "\tbar", "x foo\n \tbar", "it 's", "   ", "a   ", "\x00 a", "<|endoftext|> <s> </s>", "中文没有空格" * 30 + " x", prose(1, 300) + "  " + prose(2, 100)]
TEXTS = [*ODD_TEXTS, *SPACED, *(prose(k, 40 * k) for k in range(12))]


@pytest.fixture(scope="module")
def both():
    """Both tokenizers by their own libraries."""
    first = Tokenizer.from_file(queries.tokenizer_file("byte_bpe_50k.json"))
    first.encode_special_tokens = True
    return first, SentencePieceProcessor(model_proto=queries.piece_model())


@pytest.mark.parametrize("most_words", [0, 40, 1 << 18])
def test_pieces_are_those_of_the_library(documents, both, most_words):
    texts = [*TEXTS, TEXTS[-1]]
    encoded = piece_encoding.encode_texts(documents([*enumerate(texts), (None, "no id")]), queries.piece_model(), most_words=most_words)
    found = {r.doc_id: (r.ids, r.decoded) for r in piece_encoding.decode_texts(encoded, queries.piece_model()).collect()}
    assert len(found) == len(texts) + 1
    for key, text in [*enumerate(texts), (None, "no id")]:
        ids = both[1].encode(text or "", add_eos=True)
        assert found[key] == (ids, both[1].decode(ids))


def test_piece_digests_of_real_documents(spark, both):
    folder = tables_dir("sf0.01")
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(folder + "/documents.parquet").collect()}
    rows = queries.piece_tokens(spark, folder).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = both[1].encode(texts[r.doc_id], add_eos=True)
        digests = [hashlib.sha256(x.encode()).hexdigest() for x in (" ".join(map(str, ids)), both[1].decode(ids))]
        assert [r.n_tokens, r.ids_sha256, r.decoded_sha256] == [len(ids), *digests]


def aligned(rows, both):
    """Token by token: sizes, links and groups of every text, then counts of id pairs."""
    first, second = both
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_of = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(sorted(set(range(256)) - set(shown)))}
    found, counts = {}, Counter()
    for key, text in rows:
        a = [(k, bytes(byte_of[c] for c in first.id_to_token(k))) for k in first.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(k, bytes([int(second.id_to_piece(k)[3:5], 16)]) if second.is_byte(k) else second.id_to_piece(k).replace("▁", " ").encode()) for k in second.encode(text or "")]
        found[key] = None
        if text and b"".join(x for _, x in a) == b"".join(x for _, x in b) == (" " + text).encode():
            ends = [{}, {}]
            for side, tokens in zip(ends, (a, b)):
                at = 0
                for place, (_, x) in enumerate(tokens):
                    at += len(x)
                    side[at] = place
            links, groups, i, j = [], [], 0, 0
            for at in sorted(ends[0].keys() & ends[1].keys()):
                p, q = ends[0][at], ends[1][at]
                links.append((a[p][0], b[q][0]))
                groups.append(",".join(str(k) for k, _ in a[i : p + 1]) + "|" + ",".join(str(k) for k, _ in b[j : q + 1]))
                i, j = p + 1, q + 1
            counts.update(links)
            found[key] = len(a), len(b), links, ";".join(groups)
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    for key, known in found.items():
        if known:
            n_a, n_b, links, groups = known
            known = n_a, n_b, len(links), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links), hashlib.sha256(groups.encode()).hexdigest(), groups
        found[key] = known or (0, 0, 0, 0, 0, 0, "", "")
    return found


@pytest.mark.parametrize("work", [5, 64, 1 << 16])
def test_alignment_matches_plain_merging(documents, both, work):
    """However a text is divided."""
    rows = [*enumerate(TEXTS), (None, "no id")]
    path = queries.tokenizer_file("byte_bpe_50k.json")
    found = align_tokens(documents(rows), path, queries.piece_model(), work=work).collect()
    assert len(found) == len(rows) and {r.doc_id: tuple(r)[1:] for r in found} == aligned(rows, both)


def test_alignment_of_real_documents_and_of_none(spark, documents, both):
    folder = tables_dir("sf0.01")
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(folder + "/documents.parquet").collect()]
    assert {r.doc_id: tuple(r)[1:] for r in queries.token_alignment(spark, folder).collect()} == {k: x[:-1] for k, x in aligned(rows, both).items()}
    none = documents(rows[:1]).limit(0)
    assert align_tokens(none, queries.tokenizer_file("byte_bpe_50k.json"), queries.piece_model()).count() == 0
    assert piece_encoding.encode_texts(none, queries.piece_model()).count() == 0


def ranked(docs, items, most=50):
    """Every document scored for every item."""

    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    held = [(key, Counter(terms(text))) for key, text in docs]
    held = [(key, x, x.total()) for key, x in held if x]
    n, total, holders = len(held), sum(x for *_, x in held), Counter(t for _, x, _ in held for t in x)
    rows = []
    for item, text in items:
        scores = []
        for key, x, length in held:
            m = 50 + 50 * length * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1))) * (10**9 * x[t] // (1000 * x[t] + 20 * m)) for t in set(terms(text)) & x.keys())
            scores += [(-score, key)] * (score > 0)
        rows += [(item, rank, key, -score) for rank, (score, key) in enumerate(sorted(scores)[:most], 1)]
    return set(rows)


def test_search_matches_scoring_every_document(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "FIRST_DOCUMENTS", 200)
    folder = tables_dir("sf0.01")
    docs, items = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark"))
    want = ranked([(r.doc_id, r.text) for r in docs.collect()], [(r.item_id, r.text) for r in items.collect()])
    assert {tuple(r) for r in queries.benchmark_matches(spark, folder).collect()} == want
    monkeypatch.setattr(lexical_search, "ITEMS", 7)
    assert {tuple(r) for r in lexical_search.search_documents(docs, items).collect()} == want


def test_search_of_odd_rows(documents):
    docs = [*enumerate(TEXTS), (100, TEXTS[-1]), (101, TEXTS[-1])]
    items = [(1, prose(11, 30)), (2, None), (3, ""), (4, "a B one"), (5, "absent")]
    search = lexical_search.search_documents
    questions = documents([*items, items[0]], "item_id long, text string")
    for most in (2, 50):
        rows = [tuple(r) for r in search(documents(docs), questions, most).collect()]
        assert len(rows) == len(set(rows)) and set(rows) == ranked(docs, items, most)
    assert search(documents(docs).limit(0), questions).count() == search(documents(docs), questions.limit(0)).count() == 0
