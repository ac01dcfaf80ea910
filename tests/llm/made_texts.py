"""Made-up texts for the tests, and the folders of the test tables."""

from __future__ import annotations

import os
import random


def tables_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def prose(seed: int, words: int, sentence: int = 9) -> str:
    """Made-up sentences of invented words."""
    rng = random.Random(seed)
    made = ["".join(rng.choice("bdfgklmnprst") + rng.choice("aeiouéü") for _ in range(rng.randint(1, 4))) for _ in range(words)]
    return " ".join(w.capitalize() if i % sentence == 0 else w + "." * (i % sentence == sentence - 1) for i, w in enumerate(made))


ODD_TEXTS = [None, "", " ", "\n\n", "a", "é", "one two", "\t tab\x0bvt\x0cff ", "Und Und Und Und Und Und", "x" * 5000, "no break 🙂 ok", "a b c d e\na b c d e\na b c d e"]
