"""Where intermediate and final tables are written.

Jobs write their results, and cut long lineages, under the shared folder the
cluster names in ``spark.checkpoint.dir``. Written tables survive the loss of
the executors that computed them, unlike cached blocks. On a local master
with no such folder configured a private temporary folder is used; on a
cluster the setting is required.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs of this session."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root
    current = sc.getCheckpointDir()
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerframe-"))
    return sc.getCheckpointDir()


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared root for one output of one run."""
    return os.path.join(shared_root(spark), "ledgerframe", f"{label}-{uuid.uuid4().hex}")


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as a Parquet table at ``path`` and return it read back."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_nested_table(df: DataFrame, path: str) -> DataFrame:
    """Write a table with array and struct columns; Parquet keeps the nesting."""
    return write_table(df, path)


_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_removed_after_use(spark: SparkSession) -> Iterator[None]:
    """Within the block, Spark removes each query's shuffle files as soon as the query has ended.

    For jobs of many steps that hand on written tables or checkpoints: the
    files of finished steps would otherwise fill the executors' disks until the
    driver happens to collect garbage.
    """
    before = spark.conf.get(_CLEANUP)
    spark.conf.set(_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_CLEANUP, before)
