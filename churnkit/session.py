"""Spark session settings and the shared working folder.

All timestamps in the bank's tables are UTC instants, and every calendar
month in this library is a UTC month, so the session time zone is pinned
to UTC before any table is read.

Jobs that cut lineage or keep state (checkpoints, written intermediate
tables, streaming checkpoints) use the shared folder that the cluster names
in ``spark.checkpoint.dir``. The library never invents a machine-local
folder: if the setting is absent it raises, and callers (tests, local runs)
set one explicitly.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Checkpoint files of DataFrames that are no longer referenced are removed by Spark's cleaner.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(app_name: str = "churnkit", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the operators assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    prepare(spark)
    return spark


def pin_utc(spark: SparkSession) -> None:
    """Calendar months of UTC instants only come out right in a UTC session."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


_SHIPPED: set = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``churnkit`` importable by the executors' Python workers (like ``--py-files``).

    The package is zipped once per Spark application; Spark itself hands the
    file to the executors, wherever they run. A second call does nothing.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="churnkit-code-"), "churnkit.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for root, _, files in os.walk(package):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package)))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)


#: Rows with long texts or lists reach Python workers in batches of bounded size, not only of bounded number.
ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare(spark: SparkSession) -> None:
    """Session settings every job relies on: UTC months, small Arrow batches and the package on executors."""
    pin_utc(spark)
    if spark.conf.get(ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES, str(16 << 20))
    ship_package(spark)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def output_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder for a written table or state store."""
    return "/".join([shared_dir(spark), "churnkit", *parts])


def run_path(spark: SparkSession, *parts: str) -> str:
    """A fresh, never-reused path under the shared folder for one run."""
    return output_path(spark, "runs", uuid.uuid4().hex, *parts)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a reliable checkpoint in the shared folder.

    For a table that many later stages read: they start from the written
    files instead of recomputing its whole lineage, and a lost executor
    recomputes nothing before it.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
