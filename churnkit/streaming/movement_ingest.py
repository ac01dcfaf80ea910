"""Streaming ingest of the movement feed into the movement table.

Files of the feed are read incrementally. Each micro-batch is
de-duplicated by ``txn_id`` (keeping the earliest delivery), its currency
tidied, and then upserted: rows whose ``txn_id`` is already in the table
are skipped, the rest are inserted. Re-deliveries are exact copies, so
insert-if-absent is the whole upsert.

Every micro-batch writes its own folder ``batch=<id>`` of the table with
overwrite semantics, and the existence check only reads folders of
earlier batches. A batch replayed after a failure therefore rewrites the
same rows instead of adding them twice, and the stream checkpoint makes a
restart continue after the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from churnkit.operators.transactions import tidy_currency

COLUMNS = ("txn_id", "customer_id", "booked_at", "kind", "amount", "currency", "merchant_category", "channel", "memo", "ingested_at")


def parquet_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet", files_per_batch: int | None = None) -> DataFrame:
    """A file stream over what matches ``file_glob`` in ``folder``: Parquet files, or tables that are folders of them."""
    # Braces make a plain name a pattern too: Spark streams a single file only through a pattern.
    path = f"{folder.rstrip('/')}/{{{file_glob}}}"
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def tidy_movements(batch: DataFrame) -> DataFrame:
    """Earliest delivery per ``txn_id`` with trimmed, upper-case currency."""
    first = batch.groupBy("txn_id").agg(F.min_by(F.struct(*[c for c in COLUMNS if c != "txn_id"]), F.col("ingested_at")).alias("r"))
    rows = first.select("txn_id", "r.*")
    return rows.select(*[tidy_currency(F.col(c)).alias(c) if c == "currency" else F.col(c) for c in COLUMNS])


def _earlier_ids(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    try:
        table = spark.read.parquet(path)
    except AnalysisException:
        return None
    return table.where(F.col("batch") < batch_id).select("txn_id")


def _upsert(table_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = tidy_movements(batch)
        earlier = _earlier_ids(spark, table_path, batch_id)
        if earlier is not None:
            fresh = fresh.join(earlier, "txn_id", "left_anti")
        target = f"{table_path.rstrip('/')}/batch={batch_id}"
        fresh.write.mode("overwrite").parquet(target)
    return write


def ingest_movements(spark: SparkSession, feed_dir: str, table_path: str, checkpoint: str,
                     file_glob: str = "*.parquet", files_per_batch: int | None = None) -> None:
    """Ingest every feed file of ``feed_dir`` available now; resumes from ``checkpoint``."""
    feed = parquet_stream(spark, feed_dir, file_glob, files_per_batch)
    query = (feed.writeStream.foreachBatch(_upsert(table_path)).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def movement_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The ingested movements, one row per ``txn_id``."""
    return spark.read.parquet(table_path).select(*COLUMNS)
