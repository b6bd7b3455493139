"""Spark session defaults, the shared checkpoint directory, and helpers for checkpointing and caching."""

import gc
import tempfile
import threading
import time
import uuid
import weakref
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_PLANNING_LOCK = threading.Lock()
_MATERIALISED_FRAMES: weakref.WeakSet[DataFrame] = weakref.WeakSet()


def create_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults. All jobs also accept a user-supplied session."""
    builder = SparkSession.builder.appName("ratecraft").config(
        map=SESSION_DEFAULTS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that the whole cluster shares."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="ratecraft-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def make_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory, for jobs without an output location."""
    return f"{get_checkpoint_dir(spark)}/ratecraft/{prefix}-{uuid.uuid4().hex[:12]}"


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def materialise(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` once to shared storage, truncating its lineage. The result survives executor loss.

    Upstream shuffle files are no longer needed, so Spark is configured to remove them immediately.
    """
    if frame in _MATERIALISED_FRAMES:
        return frame
    get_checkpoint_dir(frame.sparkSession)
    with _PLANNING_LOCK, configured(frame.sparkSession, _SHUFFLE_CLEANUP_CONF):
        planned_df = frame.select("*")
    checkpointed_df = planned_df.checkpoint()
    _MATERIALISED_FRAMES.add(checkpointed_df)
    return checkpointed_df


def materialise_without_stats(frame: DataFrame) -> DataFrame:
    """Materialise ``frame`` and drop its size estimate, so that only runtime statistics can trigger a broadcast.

    A checkpoint inherits its plan's estimate, which ignores exploded rows and multiplies the sizes of join inputs.
    In iterative self-joins its digit count grows exponentially, until the number itself exhausts driver memory.
    """
    spark = frame.sparkSession
    checkpointed_jdf = materialise(frame)._jdf
    jdf = spark._jsparkSession.internalCreateDataFrame(
        checkpointed_jdf.queryExecution().toRdd(), checkpointed_jdf.schema(), False
    )
    no_stats_df = DataFrame(jdf, spark)
    _MATERIALISED_FRAMES.add(no_stats_df)
    return no_stats_df


def release_unused(spark: SparkSession) -> None:
    """Trigger cleanup of unreferenced checkpoints before a step that needs the disk space.

    Spark's ContextCleaner relies on garbage collection, which may otherwise not run for half an hour.
    """
    gc.collect()
    # Python notifies the JVM of dropped references in the background, about once a second.
    finalizer_queue = getattr(
        spark.sparkContext._gateway._gateway_client, "finalizer_deque", None
    )
    deadline = time.monotonic() + 5
    while finalizer_queue and time.monotonic() < deadline:
        time.sleep(0.05)
    spark.sparkContext._jvm.System.gc()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """How many partitions a shuffle starts with."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_num_partitions(frame: DataFrame) -> int:
    """Return the partition count of a scan or materialised DataFrame. Any shuffles in the plan would be executed."""
    return frame.rdd.getNumPartitions()


def spread(frame: DataFrame) -> DataFrame:
    """Repartition a scan or materialised DataFrame before expensive work if it has fewer partitions than cores."""
    parallelism = frame.sparkSession.sparkContext.defaultParallelism
    return (
        frame.repartition(parallelism)
        if get_num_partitions(frame) < parallelism
        else frame
    )


@contextmanager
def held(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a scan or materialised DataFrame for iterative use and unpersist it on exit. Lost blocks are reread."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name. All must have the same columns."""
    return reduce(DataFrame.unionByName, frames)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame backed by a local relation, for model parameters or summary metrics."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
