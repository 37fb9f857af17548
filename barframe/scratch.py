"""Scratch directories on shared cluster storage for intermediate results."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from barframe.sources.filesystem import TemporaryFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def create_scratch_dir(spark: SparkSession) -> str:
    """A new folder under ``spark.checkpoint.dir`` that lasts until the application ends."""
    return TemporaryFolder(spark, _get_scratch_root(spark)).path


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write a DataFrame to shared storage and read it back.

    This truncates the lineage in a way that survives executor loss, and downstream queries still get
    column pruning, filter pushdown and accurate size statistics.
    """
    return _write_and_reread(create_scratch_dir(rows.sparkSession), rows)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like ``materialize`` whose output is deleted when the context exits."""
    temp_dir = TemporaryFolder(spark, _get_scratch_root(spark))
    try:
        yield partial(_write_and_reread, temp_dir.path)
    finally:
        temp_dir.remove()


def _write_and_reread(folder: str, rows: DataFrame) -> DataFrame:
    path = f"{folder}/{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    # Fall back to the system temp directory in local mode only.
    return Path(tempfile.gettempdir()).resolve().as_uri()
