"""Readers for the CSV exports that feed the pipeline.

Customer exports are semicolon-separated with a header. The market feed is
semicolon-separated with decimal commas and day-first dates; its columns
are renamed by position because the export's headers are not reliable.
Everything is read as text and converted with ``try_cast`` style
expressions so a bad cell becomes null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.functions.parsing import decimal_comma_number


def read_customers_csv(spark: SparkSession, path: str, sep: str = ";", numeric=None, label: str = "exited") -> DataFrame:
    """Read a customer export; ``numeric`` columns become doubles, ``label`` an int."""
    raw = spark.read.option("header", True).option("sep", sep).csv(path)
    for name in raw.columns:
        raw = raw.withColumnRenamed(name, name.strip())
    cols = []
    for name in raw.columns:
        c = F.trim(F.col(name))
        if numeric and name in numeric:
            cols.append(F.when(c.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"), c.try_cast("double")).alias(name))
        elif name == label:
            cols.append(F.when(c.rlike(r"^[+-]?\d+$"), c.try_cast("int")).alias(name))
        else:
            cols.append(F.col(name))
    return raw.select(*cols)


def read_macro_csv(spark: SparkSession, path: str, names, sep: str = ";") -> DataFrame:
    """Read a decimal-comma market CSV and name its columns by position.

    The first column stays text (the day-first date); the others become
    doubles, with missing markers and unparsable cells as null.
    """
    raw = spark.read.option("header", True).option("sep", sep).csv(path)
    raw = raw.toDF(*names)
    first, *series = names
    return raw.select(F.col(first), *[decimal_comma_number(F.col(s)).alias(s) for s in series])
