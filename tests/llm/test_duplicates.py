"""Exact copies, near-duplicates and repeated passages."""

import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from churnkit.llm import queries
from churnkit.llm.exact_duplicates import text_copies
from churnkit.llm.near_duplicates import connected_components, near_duplicate_classes
from churnkit.llm.repeated_chunks import remove_repeated_chunks, repeated_spans

from made_texts import ODD_TEXTS, prose, tables_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_exact_copies_match_sql(spark, folder):
    import duckdb

    rows = queries.exact_duplicates(spark, tables_dir(folder)).collect()
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{tables_dir(folder)}/documents.parquet')")
    order = lambda r: tuple(map(str, r))
    assert sorted(map(tuple, rows), key=order) == sorted(con.execute(queries.EXACT_DUPLICATES_SQL).fetchall(), key=order)


def test_texts_that_share_a_digest_stay_apart(documents):
    docs = documents([(1, "ab"), (2, "cd"), (3, "ab"), (4, None), (None, ""), (3, "ab")])
    rows = {(r.doc_id, r.keep_id, r.group_size) for r in text_copies(docs, digest=F.length).collect()}
    assert rows == {(1, 1, 3), (3, 1, 3), (2, 2, 1), (4, 4, 2), (None, 4, 2)}


def test_one_of_repeated_rows_is_kept(documents):
    docs = documents([(3, "ab", "x")] * 3 + [(None, "z", "y")] * 2, "doc_id long, text string, digest string")
    kept = [r.doc_id for r in text_copies(docs).collect() if r.kept]
    assert sorted(kept, key=str) == [3, None]
    assert text_copies(docs.limit(0)).count() == 0


def brute_force_classes(rows):
    """Every pair compared, on real shingles."""
    sets = {}
    for key, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[key] = {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())
    parent = {k: k for k in sets}

    def root(k):
        while parent[k] != k:
            k = parent[k]
        return k

    holders = defaultdict(list)
    for k, s in sets.items():
        for x in s:
            holders[x].append(k)
    for a, b in {(a, b) for h in holders.values() for a in h for b in h if a < b}:
        common = len(sets[a] & sets[b])
        if 100 * common >= 80 * (len(sets[a]) + len(sets[b]) - common):
            a, b = sorted((root(a), root(b)))
            parent[b] = a
    return {(k, len(sets[k]), root(k)) for k in sets}


def edited(text, seed, changes):
    """A made-up near copy: some words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def test_near_duplicates_match_brute_force(documents):
    texts = list(ODD_TEXTS)
    for k, length in enumerate((4, 7, 12, 40, 150, 400)):
        base = prose(100 + k, length)
        texts += [base, base.upper(), base + " tail", *(edited(base, s, 1 + s * length // 300) for s in range(25))]
    shared = prose(999, 90)  # a passage that makes up most of many otherwise different texts
    texts += [shared + " " + prose(2000 + k, 10 + 2 * k) for k in range(25)]
    chain = prose(5, 300).split(" ")
    texts += [" ".join(chain[3 * k : 3 * k + 200]) for k in range(30)]
    random.Random(1).shuffle(texts)
    rows = list(enumerate(texts))
    found = {tuple(r) for r in near_duplicate_classes(documents(rows)).collect()}
    assert found == brute_force_classes(rows)


def test_near_duplicates_of_real_documents(spark):
    docs = spark.read.parquet(tables_dir("sf0.01") + "/documents.parquet")
    assert {tuple(r) for r in near_duplicate_classes(docs).collect()} == brute_force_classes([(r.doc_id, r.text) for r in docs.collect()])


def test_near_duplicates_of_odd_rows(documents):
    base = prose(1, 80)
    docs = documents([(None, base, 1), (4, base + " x", 2), (4, base + " x", 2), (5, None, 3), (None, None, 4)], "doc_id long, text string, key int")
    rows = sorted(map(str, ((r.doc_id, r.component_id) for r in near_duplicate_classes(docs).collect())))
    assert rows == sorted(map(str, [(None, 4), (4, 4), (4, 4), (5, 5), (None, None)]))
    assert near_duplicate_classes(docs.limit(0)).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(1, 60)] + [(500, k) for k in range(100, 180)] + [(7, 7)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {**{k: 1 for k in range(1, 61)}, **{k: 100 for k in [*range(100, 180), 500]}}


def test_passages_stay_where_they_occur_first(documents):
    """A passage of 70 words on lines of its own, and one inside longer lines."""
    passage, inline = prose(50, 70), prose(51, 120)
    clean = [prose(k, 80) + "\n" + prose(k + 500, 30) for k in range(6)]
    rows = [(k, text) for k, text in enumerate(clean)]
    rows += [(10 + k, prose(60 + k, 50) + "\n" + passage + "\n" + prose(70 + k, 50)) for k in range(5)]
    rows += [(20 + k, prose(80 + k, 20 + k) + " " + inline + " " + prose(90 + k, 20)) for k in range(5)]
    found = {r.doc_id: r for r in remove_repeated_chunks(documents(rows)).collect()}
    for key, text in rows:
        if key < 11 or key == 20:
            assert found[key].text == text and found[key].removed_words == 0
    for k in range(11, 15):
        assert passage not in found[k].text and found[k].removed_words == 70
        assert found[k].text == rows[k - 4][1].replace(passage + "\n", "")
    for k in range(21, 25):
        assert found[k].removed_words > 60


def test_passages_inside_long_lines_go_at_any_position(documents):
    """Made-up passages of 51 to 80 words inside a line, with and without sentence marks."""
    rows, lengths = [], {}
    for k in range(600):
        rng = random.Random(k)
        length, sentence = 51 + k % 30, (9, 13, 17, 10**6)[k // 30 % 4]
        passage = prose(10_000 + k, length, sentence)
        for key in (k, 1000 + k):
            around = [prose(20_000 + 3 * key + side, rng.randint(1, 60), sentence) for side in range(2)]
            rows.append((key, f"{around[0]} {passage} {around[1]}"))
        lengths[1000 + k] = length
    texts = dict(rows)
    for r in remove_repeated_chunks(documents(rows)).collect():
        if r.doc_id < 1000:
            assert r.text == texts[r.doc_id] and r.removed_words == 0
        else:
            assert lengths[r.doc_id] - 24 <= r.removed_words <= lengths[r.doc_id]
            assert len(r.text.split()) == r.n_words - r.removed_words


def test_passages_over_short_lines_go(documents):
    """A made-up passage of 52 words on lines of 13, between other lines."""
    rows = []
    for k in range(100):
        passage = prose(30_000 + k, 52, 13).replace(". ", ".\n")
        rows += [(key, f"{prose(40_000 + key, 11)}\n{passage}\n{prose(50_000 + key, 12)}") for key in (k, 1000 + k)]
    assert {r.removed_words for r in remove_repeated_chunks(documents(rows)).collect() if r.doc_id >= 1000} == {52}


def test_passages_on_a_line_of_their_own_go_whatever_follows(documents):
    """Made-up lines of 4 to 8 sentences that two documents share, with different lines after them."""
    rows, rest = [], {}
    for k in range(400):
        passage = prose(60_000 + k, 13 * (4 + k % 5), 13)
        for key in (k, 1000 + k):
            before, after = prose(70_000 + key, 30, 13), prose(80_000 + key, 30, 13)
            rows.append((key, f"{before}\n{passage}\n{after}"))
            rest[key] = f"{before}\n{after}"
    found = {r.doc_id: r.text for r in remove_repeated_chunks(documents(rows)).collect()}
    assert all(found[key] == (text if key < 1000 else rest[key]) for key, text in rows)


def test_repeated_chunks_of_odd_rows(documents):
    text = prose(1, 60)
    rows = [(k, t, 1) for k, t in enumerate(ODD_TEXTS)] + [(50, text + "\n" + text, 1), (None, text, 1), (60, text, 2), (60, text, 2)]
    docs = documents(rows, "doc_id long, text string, n_words int")
    found = remove_repeated_chunks(docs)
    assert found.columns == ["doc_id", "text", "n_words", "removed_words"]
    got = {(r.doc_id, r.text) for r in found.collect()}
    assert {(k, t) for k, t, _ in rows if k is not None and k < 50} <= got
    assert (60, "") in got
    assert sum((r.text or "").count(text) for r in found.collect()) == 1
    assert remove_repeated_chunks(docs.limit(0)).count() == 0


def test_frequent_spans_go_like_rare_ones(documents):
    """Made-up texts with a passage in all, one in some, and one twice in each."""
    rows = [(k, k, f"{prose(1, 60)}\n{prose(k, 30)}\n{prose(2 + k % 3, 40)}\n{prose(100 + k, 40)}\n{prose(100 + k, 40)}") for k in range(30)]
    rows = documents(rows, "__row long, __sum long, __text string")
    found = [{r["__row"]: sorted(r["__gone"]) for r in repeated_spans(rows, few).collect()} for few in (1, 20, 1000)]
    assert len(found[0]) == 30 and found[0] == found[1] == found[2]
