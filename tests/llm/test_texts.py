"""Words, lines and shingles of Arrow texts against plain Python."""

import re

import numpy as np
import pyarrow as pa
import pytest

from churnkit.llm.texts import ALPHANUMERIC, LOWER, SPACED, in_blocks, shingle_sets

from made_texts import ODD_TEXTS, prose

TEXTS = [*ODD_TEXTS, *(prose(k, 40 * k) for k in range(12)), None, "end"]


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


@pytest.mark.parametrize("size", [1, 300, 1 << 20])
@pytest.mark.parametrize("inside, pattern", [(SPACED, r"[^\x20\x09-\x0D]+"), (ALPHANUMERIC, r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")])
def test_words_and_lines(size, inside, pattern):
    found, lines = [], []
    for texts in in_blocks(pa.array(TEXTS).slice(1), size):
        data = texts.data.tobytes()
        starts, ends, first = texts.words(inside)
        line_starts, line_ends, first_line = texts.lines()
        for i in range(len(texts)):
            found.append([data[a:b].decode() for a, b in zip(starts[first[i] : first[i + 1]], ends[first[i] : first[i + 1]])])
            lines.append([data[a:b].decode() for a, b in zip(line_starts[first_line[i] : first_line[i + 1]], line_ends[first_line[i] : first_line[i + 1]])])
    assert found == [re.findall(pattern, t or "") for t in TEXTS[1:]]
    assert lines == [(t or "").split("\n") for t in TEXTS[1:]]


def test_equal_words_have_equal_hashes_wherever_they_stand():
    seen = {}
    for texts in in_blocks(pa.array([" ".join(t or "" for t in TEXTS), prose(3, 500).upper()])):
        starts, ends, _ = texts.words()
        data = texts.data.tobytes()
        for a, b, h in zip(starts, ends, texts.hasher(LOWER)(starts, ends).tolist()):
            assert seen.setdefault(lower(data[a:b].decode()), h) == h
    assert len(set(seen.values())) == len(seen)


def test_shingle_sets_have_the_sizes_and_overlaps_of_real_sets():
    def expected(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text or ""))
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())

    base = prose(7, 60)
    texts = [*TEXTS, base, base + " More", base.upper(), "one TWO", "one two three"]
    sets, want = list(shingle_sets(pa.array(texts), 5)), [expected(t) for t in texts]
    for a, x in zip(sets, want):
        assert len(a) == len(x)
        for b, y in zip(sets, want):
            assert len(np.intersect1d(a, b)) == len(x & y)


def test_long_regular_words_have_different_hashes():
    """The Thue-Morse word of 1024 letters and its complement, whose sums of powers are equal modulo 2**64."""
    word = "".join("ab"[k.bit_count() % 2] for k in range(1024))
    other = word.translate(str.maketrans("ab", "ba"))
    (texts,) = in_blocks(pa.array([f"{word} {other} {word}"]))
    starts, ends, _ = texts.words()
    first, second, again = texts.hasher()(starts, ends).tolist()
    assert first == again != second
