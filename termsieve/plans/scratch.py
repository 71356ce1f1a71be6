"""Intermediate results in the shared folder that ``spark.checkpoint.dir`` names."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession

from termsieve.sources.files import FileSystemClient

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_scratch_dir(spark: SparkSession) -> str:
    """Return the scratch directory shared by all executors. Local mode defaults to one under the warehouse."""
    sc = spark.sparkContext
    scratch_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if scratch_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        scratch_dir = FileSystemClient(spark).make_temporary(
            spark.conf.get("spark.sql.warehouse.dir")
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch directory."""
    return f"{get_scratch_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame so that it is computed once for all consumers and survives executor loss."""
    get_scratch_dir(frame.sparkSession)
    return frame.checkpoint()


def materialize_to_parquet(
    frame: DataFrame, free_shuffles: bool = False, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Like :func:`materialize`, but for large DataFrames: Parquet is more compact and provides size statistics.

    With ``free_shuffles``, Spark deletes upstream shuffle files immediately instead of waiting for garbage collection.
    """
    spark = frame.sparkSession
    with (
        setting(spark, _SHUFFLE_CLEANUP_CONF, "true")
        if free_shuffles
        else nullcontext()
    ):
        path = FileSystemClient(spark).write_temporary(
            get_scratch_dir(spark), frame, partition_by
        )
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame and unpersist it on exit. Lost partitions are recomputed from its lineage."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()
