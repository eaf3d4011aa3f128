"""Checkpointing and caching of intermediate results, resilient to executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from outcomelens.session import is_local
from outcomelens.sources import files


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A location under ``spark.checkpoint.dir`` that nothing else uses."""
    return files.join(
        _get_checkpoint_dir(spark), "outcomelens", f"{prefix}-{uuid.uuid4().hex}"
    )


def materialize(table: DataFrame) -> DataFrame:
    """Truncate a DataFrame's lineage by writing it to shared storage. The files are deleted on application exit."""
    spark = table.sparkSession
    scratch_path = new_scratch_path(spark, "intermediate")
    files.create_temporary_folder(spark, scratch_path)
    table.write.mode("append").parquet(scratch_path)
    return spark.read.schema(table.schema).parquet(scratch_path)


@contextmanager
def cached(table: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within a ``with`` block. Lineage is preserved, so lost partitions are recomputed."""
    try:
        yield table.persist()
    finally:
        table.unpersist()


@contextmanager
def kept_on_disk(table: DataFrame) -> Iterator[DataFrame]:
    """Like ``cached``, but persist with ``DISK_ONLY`` to keep executor memory free at any data size."""
    try:
        yield table.persist(StorageLevel.DISK_ONLY)
    finally:
        table.unpersist()


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="outcomelens-"))
    return sc.getCheckpointDir()
