"""Small tables for the tests of text preparation. All texts here are made up."""

from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def documents(spark):
    def make(rows, columns="doc_id long, text string"):
        return spark.createDataFrame(rows, columns)

    return make


@pytest.fixture(scope="session")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
