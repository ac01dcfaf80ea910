"""SentencePiece ids of whole texts, and texts of ids.

A text is cut where a word ends and white space begins. No piece reaches
across such a cut, so a word has the same ids wherever it stands. Spark counts
the distinct words of the table and segments each frequent one once; texts
take its ids from a broadcast table of bounded size. Rare words are segmented
together, once for some hundred texts: to look them up elsewhere, every text
would have to be moved.
"""

from __future__ import annotations

import math
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from churnkit.session import run_path

#: Words in the broadcast table, the most frequent ones.
FREQUENT_WORDS = 1 << 18
#: What is longer hardly comes again: it is segmented where it stands.
LONGEST_WORD = 48
#: The marker of a space within pieces.
MARK = "▁"
#: One space after something else starts a new word; the word keeps any further spaces.
BOUNDARY = "(?<=[^ ]) "
_boundary = re.compile(BOUNDARY)
_models: dict = {}


class Pieces:
    """A SentencePiece model whose pieces never hold a space after another character."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_proto=model)
        if self.model.normalize(" A  ﬁ ") != f"{MARK}{MARK}A{MARK}{MARK}ﬁ{MARK}":
            raise ValueError("the model changes characters or white space, so words cannot be segmented one by one")
        if any(MARK in self.model.id_to_piece(k).lstrip(MARK) for k in range(self.model.get_piece_size())):
            raise ValueError("the model has pieces that reach from one word into the next")
        self.space = self.model.piece_to_id(MARK)

    def ids(self, words: list[str]) -> list[bytes]:
        """Ids of each word behind a space, as 32-bit integers."""
        found = self.model.encode(words, num_threads=1)
        return [array("i", x if word else [self.space]).tobytes() for word, x in zip(words, found)]


def pieces(model: bytes) -> Pieces:
    """The model of these bytes, one for each Python worker."""
    if model not in _models:
        _models.clear()
        _models[model] = Pieces(model)
    return _models[model]


def words_of(text: str) -> list[str]:
    """The words of a text without the space before each."""
    if not text:
        return []
    return _boundary.split(text) if text[0] == " " or "  " in text else text.split(" ")


def frequent_words(texts: DataFrame, model: bytes, most: int) -> dict[str, bytes]:
    """Ids of the most frequent words of the column ``text``, at most ``most``, each segmented once.

    Words are not sorted: a few hundred levels of frequency tell from which
    one on they are few enough.
    """
    spark = texts.sparkSession
    words = texts.select(F.explode(F.split("text", BOUNDARY)).alias("word")).filter(F.length("word") <= LONGEST_WORD)
    path = run_path(spark, "words")
    words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").withColumn("level", F.floor(16 * F.log("n"))).write.parquet(path)
    counted = spark.read.parquet(path)
    lowest, taken = math.inf, 0
    for level, n in sorted(map(tuple, counted.groupBy("level").count().collect()), reverse=True):
        taken += n
        if taken > most:
            break
        lowest = level

    def segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["word"], pa.array(pieces(model).ids(batch["word"].to_pylist()), pa.binary())], ["word", "ids"])

    table = counted.filter(F.col("level") >= lowest).select("word").mapInArrow(segment, "word string, ids binary").toArrow()
    return dict(zip(table["word"].to_pylist(), table["ids"].to_pylist()))


def _assemble(model: bytes, frequent, end: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                texts = [words_of(text) for text in part["text"].to_pylist()]
                rare = list(set().union(*texts).difference(frequent.value))
                own = dict(zip(rare, pieces(model).ids(rare)))
                known = frequent.value.get
                found = [b"".join([known(w) or own[w] for w in words]) + end for words in texts]
                bounds = np.cumsum([0, *(len(x) // 4 for x in found)])
                values = pa.array(np.frombuffer(b"".join(found), np.int32))
                yield pa.RecordBatch.from_arrays([part["id"], pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)], ["id", "ids"])

    return run


def encode_texts(
    docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text", end: bool = True, most_words: int = FREQUENT_WORDS
) -> DataFrame:
    """One row per input row: id and ``ids``, exactly those that the SentencePiece library gives for the whole text.

    ``model`` holds the bytes of a model file. With ``end``, an end id follows
    the text. A null or empty text has no ids but that. Repeated rows, and
    rows that repeat an id or have none, each get a row. Other columns are
    not read. An empty table gives no rows. A model whose pieces can reach
    across words raises a ValueError.
    """
    last = np.array([Pieces(model).model.eos_id()] if end else [], np.int32).tobytes()
    text = F.coalesce(docs[text_col].cast("string"), F.lit(""))
    # In pieces, a marker in the text is a space.
    rows = docs.select(docs[id_col].alias("id"), F.translate(text, MARK, " ").alias("text"))
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_words(rows, model, most_words))
    schema = StructType([rows.schema["id"], StructField("ids", ArrayType(IntegerType()))])
    return rows.mapInArrow(_assemble(model, frequent, last), schema).withColumnRenamed("id", id_col)


def decode_texts(encoded: DataFrame, model: bytes, ids_col: str = "ids") -> DataFrame:
    """The rows of ``encoded`` with the column ``decoded``: the text of their ids. Null ids give an empty text."""
    names = encoded.columns

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                texts = pieces(model).model.decode([x or [] for x in part[ids_col].to_pylist()], num_threads=1)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*names, "decoded"])

    return encoded.mapInArrow(decode, StructType([*encoded.schema.fields, StructField("decoded", StringType())]))
