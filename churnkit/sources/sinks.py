"""Table sinks.

Reports and intermediate tables are written as Parquet (or any format
Spark writes) under a path the caller chooses, normally below the shared
folder of :mod:`churnkit.session`. ``write_and_reload`` writes a table and
reads it back, which both persists it for later jobs and cuts the lineage,
so that a lost executor recomputes from the written files, not from the
raw inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, partition_by=None, mode: str = "overwrite", fmt: str = "parquet") -> None:
    writer = df.write.mode(mode).format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def write_and_reload(df: DataFrame, path: str, partition_by=None, fmt: str = "parquet") -> DataFrame:
    """Write ``df`` to ``path`` and return the written table as a new DataFrame."""
    write_table(df, path, partition_by=partition_by, fmt=fmt)
    reader = df.sparkSession.read.format(fmt)
    if fmt in ("csv", "json"):
        reader = reader.schema(df.schema)
    return reader.load(path)


def write_report(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Save a (small) result table, e.g. a campaign or comparison report, as one file.

    ``repartition(1)`` rather than ``coalesce(1)``: the single partition is
    made by a shuffle of the finished report, so the stages that compute it
    keep all their tasks instead of collapsing into one.
    """
    return write_and_reload(df.repartition(1), path, fmt=fmt)
