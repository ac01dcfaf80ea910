"""Licence notices and URL rules against plain Python."""

import re

import pytest
from pyspark.sql import functions as F

from churnkit.llm.license_scan import CONTAINMENT, NOTICES, PHRASES, scan_licenses
from churnkit.llm.url_filter import judge_urls

from made_texts import ODD_TEXTS, prose, tables_dir


def plain_scan(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places, base, labels, score = [], set(), set(), 0.0
    for phrase, label in PHRASES.items():
        parts = phrase.split()
        for i in range(len(words)):
            if words[i : i + len(parts)] == parts:
                places.append(i)
                base.add(label)
                score = 1.0
    for notice, label in NOTICES:
        parts = notice.split()
        rivals = [set(other.split()) for other, name in NOTICES if name != label]
        for block in range(-1, len(words) // len(parts) + 1):
            held = set(words[max(0, block * len(parts)) : (block + 2) * len(parts)])
            share = len(set(parts) & held) / len(set(parts))
            longer = any(set(parts) < r and r - set(parts) <= held for r in rivals)
            shorter = any(r < set(parts) and not set(parts) - r <= held for r in rivals)
            if share >= CONTAINMENT - 1e-9 and not longer and not shorter:
                labels.add(label)
                score = max(score, share)
    join = lambda x: ",".join(sorted(x))
    return len(words), len(places), min(places, default=None), max(places, default=None), join(base), join(base | labels), score


def test_licenses_match_brute_force(spark, documents):
    notices = [f"{prose(k, 5 * k)} {text.upper() if k % 2 else text}. {prose(k + 50, 9)}" for k, (text, _) in enumerate(NOTICES)]
    partly = [" ".join(w for i, w in enumerate(text.split()) if i != 3) for text, _ in NOTICES]
    spread = ["(C) All\nRights-Reserved", "Apache\nLicense MIT license mit LICENSE", "apache", "license", "GNU General Public", "CC BY-NC 4.0. Licensed under", "all was right; rights are reserved"]
    texts = [*ODD_TEXTS, *notices, *partly, *spread, " ".join(notices)]
    texts += [r.text for r in spark.read.parquet(tables_dir("sf0.01") + "/documents.parquet").collect()]
    found = {r.doc_id: tuple(r)[1:] for r in scan_licenses(documents(list(enumerate(texts)))).collect()}
    for k, text in enumerate(texts):
        assert found[k][:-1] == plain_scan(text)[:-1] and found[k][-1] == pytest.approx(plain_scan(text)[-1]), text
    assert scan_licenses(documents([])).count() == 0


def test_similar_licenses_are_told_apart(documents):
    notice = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public License"
    texts = [notice.format(x) for x in ("", "Lesser ", "Affero ")] + ["This library" + notice.format("Lesser ")[12:], "licensed under a CC-BY-SA 4.0"]
    found = {r.doc_id: r.labels for r in scan_licenses(documents(list(enumerate(texts)))).collect()}
    assert found == {0: "gpl", 1: "lgpl", 2: "agpl", 3: "lgpl", 4: "cc-by,cc-by-sa"}


URLS = {
    None: ("", "", None, "allow"),
    "example.net/en/": ("", "", None, "allow"),
    "http://a.example.NET/en/1?x=/": ("a.example.net", "/en/1", "example.net/en/", "allow"),
    "http://example.net/fr/1": ("example.net", "/fr/1", "net/", "block"),
    "http://example.net": ("example.net", "", None, "allow"),
    "ftp://myexample.com/de/": ("myexample.com", "/de/", None, "allow"),
    "ftp://w.example.com/de/#a": ("w.example.com", "/de/", "example.com/de/", "block"),
    "https://ÄB.org/fr/?q": ("Äb.org", "/fr/", "org/fr/", "allow"),
    "x://h?a/b": ("h", "", None, "allow"),
    "://#": ("", "", None, "allow"),
}


def test_rules_and_learned_combinations(documents):
    """Made-up labels: pages of pills.com below /buy are bad, each part alone is not."""
    pages = [(k, f"http://{host}.com/{path}/{k}") for k, (host, path) in enumerate([("pills", "buy"), ("pills", "news"), ("shop", "buy"), ("shop", "news")] * 60)]
    labels = documents([(k, "pills" in u and "buy" in u) for k, u in pages if k < 200] + [(None, True), (5, None)], "page_id long, bad boolean")
    rows = documents([*pages, *((1000 + k, u) for k, u in enumerate(URLS))], "page_id long, url string").withColumn("host", F.lit(1))
    found = {r.page_id: r for r in judge_urls(rows, labels).collect()}
    for k, url in pages:
        assert found[k].verdict == ("block" if "pills" in url and "buy" in url else "allow")
    for k, want in enumerate(URLS.values()):
        assert tuple(found[1000 + k])[1:5] == want
    plain = judge_urls(rows, labels.limit(0)).filter("page_id < 1000 and verdict = 'block'")
    assert plain.count() == 0 and judge_urls(rows.limit(0), labels).count() == 0


def test_a_long_url_on_many_pages_is_learned_as_one_item(documents):
    """Made-up labels: 60 bad pages share a URL of 30 words; other URLs with one of them are bad too."""
    words = ["word" + "abcdefghijklmnopqrstuvwxyz"[k % 26] * (1 + k // 26) for k in range(30)]
    pages = [(k, "http://pills.com/" + "/".join(words)) for k in range(60)] + [(100 + k, f"http://shop.com/{prose(k, 2)}") for k in range(60)]
    labels = documents([(k, k < 100) for k, _ in pages], "page_id long, bad boolean")
    new = [(1000, f"http://new.com/{words[7]}"), (1001, "http://new.com/other"), (1002, "http://pills.com"), (1003, "http://shop.com/word")]
    found = {r.page_id: r.verdict for r in judge_urls(documents([*pages, *new], "page_id long, url string"), labels).collect()}
    assert [found[k] for k, _ in new] == ["block", "allow", "block", "allow"]
    assert all(found[k] == ("block" if k < 100 else "allow") for k, _ in pages)
