"""Session settings the library relies on, and the shared work folder.

All times are UTC: stored timestamps are instants, and text forms are read
and written in UTC. Writers that need scratch space use the cluster's shared
checkpoint folder (``spark.checkpoint.dir``), never a machine-local folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from featurekiln.sources.storage import remove_folder


def use_utc(spark: SparkSession) -> None:
    """Make the session render and parse zone-less times as UTC, and read
    JSON objects that repeat a key as other parsers do: the last one counts.
    Times are stored in the Parquet type that has statistics, so that filters
    on them skip files and row groups."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def shared_folder(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    It comes from ``spark.checkpoint.dir`` (or the context's checkpoint
    folder). Work that must survive the loss of an executor is written here.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder and spark.sparkContext.master.startswith("local"):
        # A local session is a single machine, so a local folder is shared
        # by all its tasks; set it once, since the setting was left unset.
        folder = tempfile.mkdtemp(prefix="featurekiln-")
        spark.sparkContext.setCheckpointDir(folder)
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; the feature store needs a shared folder "
            "for its tables and stream checkpoints"
        )
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh, never used folder under the shared folder for one job run."""
    return f"{shared_folder(spark)}/featurekiln/{name}/{uuid.uuid4().hex}"


def stage_table(df, name: str):
    """Write ``df`` as a Parquet table in a fresh shared folder and read it
    back.

    Used where several checks read the same resolved rows: they then share
    one resolution (one shuffle) instead of each repeating it, read only the
    columns they need, and a lost executor costs a re-read, not a recompute.
    """
    spark = df.sparkSession
    path = new_run_folder(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def staged_table(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """``stage_table`` for work that ends with the ``with`` block: the stored
    rows are removed after it."""
    spark = df.sparkSession
    path = new_run_folder(spark, name)
    try:
        df.write.option("compression", "zstd").parquet(path)
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        remove_folder(spark, path)
