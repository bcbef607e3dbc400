"""Spark session defaults and shared scratch storage for intermediate results."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from playmart.files import FileSystem

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_SETTING = "spark.checkpoint.dir"

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

_scratch_scope: ContextVar[list[str]] = ContextVar("scratch folders")


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with `DEFAULT_SETTINGS`. If omitted, spark-submit sets `master`."""
    builder = SparkSession.builder.appName("playmart")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(overrides or {})}).getOrCreate()


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a file stream reader that limits micro-batches to about 256 MB per core."""
    batch_bytes = spark.sparkContext.defaultParallelism * 256 * 2**20
    return spark.readStream.option("maxBytesPerTrigger", batch_bytes)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint folder, which must be accessible to all executors.

    If none is configured, a local session falls back to a temporary folder. On a cluster this
    raises instead, because files on a node's local disk would be lost with that node.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = f"{tempfile.gettempdir()}/playmart-{uuid.uuid4().hex}"
        FileSystem(spark, folder).make_temporary(folder)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty scratch folder under the shared folder. It is deleted when Spark exits."""
    folder = f"{get_shared_folder(spark)}/playmart-{label}-{uuid.uuid4().hex}"
    FileSystem(spark, folder).make_temporary(folder)
    _scratch_scope.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch folders that the current thread created inside the block."""
    token = _scratch_scope.set(created_folders := [])
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        for folder in created_folders:
            FileSystem(spark, folder).remove(folder)


def checkpoint_df(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared folder, so that later steps survive executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a scratch folder as Parquet and read them back.

    Prefer this to `checkpoint_df` for wide or join-heavy results: readers can prune columns, and
    Spark plans joins from the actual file size instead of an estimate that grows with every join.
    """
    spark = rows.sparkSession
    folder = create_scratch_folder(spark, "step")
    rows.write.mode("append").parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def materialize_with_updates(
    rows: DataFrame, flag_col: str, update_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Like `materialize`, but replace rows where `flag_col` is true with `update_fn`'s output.

    `rows` is computed once and partitioned by `flag_col`, which must not be null, so `update_fn`
    scans only the flagged rows. `flag_col` is dropped from both its input and the result.
    """
    spark = rows.sparkSession
    folder = create_scratch_folder(spark, "step")
    # Avoid a sort: tasks only fall back to one at this many open writers, and we need just two.
    with settings(spark, {"spark.sql.maxConcurrentOutputFileWriters": "3"}):
        rows.write.mode("append").partitionBy(flag_col).parquet(folder)
    flagged = (
        spark.read.schema(rows.schema).parquet(folder).where(flag_col).drop(flag_col)
    )
    output_path = f"{folder}/{flag_col}=false"
    update_fn(flagged).write.mode("append").parquet(output_path)
    return spark.read.schema(flagged.schema).parquet(output_path)


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether Spark's size estimate for `rows` is within the broadcast threshold."""
    size_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return int(str(size_bytes)) <= threshold


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session config. Streams started in the block keep the overrides."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` within the block for reuse across writes, without truncating lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def side_by_side(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> Iterator[Iterator[Result]]:
    """Run an independent `job` for each item concurrently and yield the results in input order.

    This lets small jobs use the cores that a large one leaves idle. The block waits for all jobs
    on exit, so none is left running after an error.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        yield (future.result() for future in futures)
