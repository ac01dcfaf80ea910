"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame. Stages
are written as Parquet and read again by the next one, so a failure costs one
stage at most. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.llm.near_duplicates import near_duplicate_classes
from churnkit.llm.packing import pack_documents
from churnkit.llm.quality_rules import quality_verdicts
from churnkit.llm.repeated_chunks import remove_repeated_chunks
from churnkit.llm.source_mixing import mix_sources
from churnkit.session import prepare, run_path

#: Names a row by its id, which may be null or repeated, and its text.
ROW_KEY = "xxhash64(doc_id, doc_id IS NULL, text)"


def drop_poor_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose own text passes the quality rules, with or without an id."""
    prepare(spark)
    keyed = docs.withColumn("row_key", F.expr(ROW_KEY))
    verdicts = quality_verdicts(keyed, spark.read.parquet(f"{tables_dir}/labels.parquet"), key_col="row_key")
    return keyed.join(verdicts.filter("kept").select("row_key").distinct(), "row_key", "left_semi").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages that earlier ones hold; one that loses all its words goes.

    What is left of a copy stays, however short: it may be the only place
    that still has a passage. Texts without words, null ones too, stay as
    they are. An empty table gives no rows.
    """
    prepare(spark)
    names = ["text" if c == "text" else f"c{k}" for k, c in enumerate(docs.columns)]
    cleaned = remove_repeated_chunks(docs.toDF(*names), id_col=names[docs.columns.index("doc_id")])
    cleaned = cleaned.filter((F.col("removed_words") < F.col("n_words")) | (F.col("n_words") == 0))
    changed = F.col("removed_words") > 0
    columns = {c: F.col(name) for c, name in zip(docs.columns, names)}
    if "n_chars" in columns:
        columns["n_chars"] = F.when(changed, F.length("text")).otherwise(columns["n_chars"]).cast("long")
    return cleaned.select(*(column.alias(c) for c, column in columns.items()))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One row of every class of near-duplicates: that with the smallest id, or one without if none has any."""
    prepare(spark)
    keyed = docs.withColumn("row_key", F.expr(ROW_KEY))
    classes = near_duplicate_classes(keyed, "row_key").select("row_key", "component_id").distinct()
    members = classes.join(keyed.select("row_key", "doc_id").distinct(), "row_key")
    first = members.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")).alias("first"))
    return keyed.join(first.select("first.row_key"), "row_key", "left_semi").dropDuplicates(["row_key"]).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix reads them: small sources up to twice, and no document less than once."""
    prepare(spark)
    return mix_sources(docs, max_repeats=2.0).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids in sequences of 2048."""
    prepare(spark)
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", drop_poor_quality),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; their results lie below the shared folder."""
    prepare(spark)
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = run_path(spark, f"corpus-{number}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
