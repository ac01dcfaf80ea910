"""The operators of this package, applied to the tables of a folder.

Each function takes a session and the folder that holds ``documents``,
``labels``, ``pages`` and ``benchmark`` and returns a DataFrame over the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.llm.exact_duplicates import text_copies
from churnkit.llm.license_scan import scan_licenses
from churnkit.llm.lexical_search import search_documents
from churnkit.llm.line_quality import line_quality_scores
from churnkit.llm.near_duplicates import near_duplicate_classes
from churnkit.llm.packing import pack_documents
from churnkit.llm.piece_encoding import decode_texts, encode_texts
from churnkit.llm.quality_rules import quality_verdicts
from churnkit.llm.repeated_chunks import remove_repeated_chunks
from churnkit.llm.source_mixing import mix_sources
from churnkit.llm.token_alignment import align_tokens
from churnkit.llm.url_filter import judge_urls
from churnkit.session import prepare

#: Every third document, by a checksum of its id, is never used to fit line quality.
HELD_OUT = "coalesce(crc32(cast(doc_id AS string)) % 3 = 1, false)"

EXACT_DUPLICATES_SQL = """
WITH d AS (SELECT doc_id, coalesce(text, '') AS text FROM documents)
SELECT doc_id, max(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size,
       row_number() OVER (PARTITION BY text ORDER BY doc_id DESC NULLS LAST) = 1 AS kept, sha256(text) AS text_sha256
FROM d WINDOW w AS (PARTITION BY text)
"""


def tokenizer_file(name: str) -> str:
    """The path of a tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def piece_model() -> bytes:
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as file:
        return file.read()


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    prepare(spark)
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copies of documents; of equal texts, the latest id stays."""
    return text_copies(read(spark, tables_dir, "documents"), keep="largest")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often and where a training run reads each document when no source may be repeated more than twice."""
    mixed = mix_sources(read(spark, tables_dir, "documents"), max_repeats=2.0)
    return mixed.select("doc_id", "source", "mix_tokens", "mix_pass", "mix_position")


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents pass the fixed rules and the trained verdict."""
    return quality_verdicts(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"))


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in documents."""
    return scan_licenses(read(spark, tables_dir, "documents"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages to fetch or block by their address; pages count as bad if their document is poor or toxic."""
    labels = read(spark, tables_dir, "labels")
    bad = labels.select(labels.doc_id.alias("page_id"), ((labels.quality == 0) | (labels.toxic == 1)).alias("bad"))
    return judge_urls(read(spark, tables_dir, "pages"), bad)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's tokens stand in training sequences of 2048 tokens."""
    return pack_documents(read(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), with_ids=False)


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the passages that earlier ones hold."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_repeated_chunks(docs)


def line_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Document quality from line labels; a third of the documents is held out from fitting."""
    labels = read(spark, tables_dir, "labels").filter(f"NOT {HELD_OUT}")
    scores = line_quality_scores(read(spark, tables_dir, "documents"), labels)
    return scores.select("doc_id", F.expr(HELD_OUT).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "n_lines")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classes of documents whose five-word shingles are at least 80 % the same."""
    return near_duplicate_classes(read(spark, tables_dir, "documents"))


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents closest to each benchmark item, to find leaked test passages."""
    return search_documents(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def piece_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SentencePiece ids of every document and the text they give back, as digests to compare runs by."""
    model = piece_model()
    decoded = decode_texts(encode_texts(read(spark, tables_dir, "documents"), model), model)
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers match in every document."""
    return align_tokens(read(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), piece_model(), with_groups=False)
