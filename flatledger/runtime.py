"""Spark runtime utilities: shared scratch space, checkpointing and parallel actions."""

import sys
import tempfile
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_BYTES_PER_SPLIT = 2 * 1024 * 1024
_BYTES_PER_ARROW_BATCH = 8 * 1024 * 1024


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`, which outlives any executor.

    Only a session on a single machine may go without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="flatledger-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/run-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to compute it once and truncate its lineage."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for `df`. For a scan, this is based on file sizes."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores so that expensive work doesn't run in just one or two tasks.

    Larger inputs already have enough splits and are not shuffled.
    """
    if df.isStreaming:
        return df
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if estimate_size_bytes(df) < parallelism * _BYTES_PER_SPLIT
        else df
    )


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Cap Arrow batches of wide rows at a few megabytes, since Python workers hold several copies of each batch.

    The setting is session-wide and read at execution time, so it is not restored. An existing lower limit is kept.
    """
    spark = df.sparkSession
    if spark._jconf.arrowMaxBytesPerBatch() > _BYTES_PER_ARROW_BATCH:
        spark.conf.set(
            "spark.sql.execution.arrow.maxBytesPerBatch", str(_BYTES_PER_ARROW_BATCH)
        )
    return df


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as a list of dates, with a size known to the optimizer."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def pickle_module_by_value(module_name: str) -> None:
    """Serialize a module's functions with the tasks that call them, so executors don't need the library installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
