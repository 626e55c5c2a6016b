"""SparkSession setup and cluster runtime utilities shared by the jobs."""

import gc
import io
import math
import os
import tempfile
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from importlib import resources
from importlib.resources.abc import Traversable

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from plumecast.sources.files import Location

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_COALESCE_CACHE_KEY = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
_MIN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"

# Target on-disk bytes per sort or aggregation task. The data is roughly 30 times larger in memory.
TASK_BYTES = 4 * 2**20
# Target on-disk bytes per scan task, for tables with a similar compression ratio.
SPLIT_BYTES = 8 * 2**20
_UNKNOWN_SIZE = 2**63 - 1

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # A single feature plan generates dozens of classes, so the default of 100 causes repeated recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression triples the time to build a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming state grows unbounded without a watermark, so store it on disk instead of on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Over TCP, a short Python task often waits 40 ms for a delayed ACK. Unix domain sockets are enabled only in local mode
# because they need a short temporary path, which a cluster manager's containers may not have.
_LOCAL_DEFAULTS = {
    "spark.python.unix.domain.socket.enabled": str(os.name == "posix").lower()
}

_setup_lock = threading.RLock()
_contexts_with_package: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession tuned for these jobs. The tuning does not affect results, so any session works."""
    defaults = SESSION_DEFAULTS | (_LOCAL_DEFAULTS if _is_local(master or "") else {})
    builder = SparkSession.builder.appName("plumecast").config(
        map={**defaults, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def _is_local(master: str) -> bool:
    return master.partition("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _setup_lock:
        shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
        if not shared_dir:
            if not _is_local(sc.master):
                raise RuntimeError(
                    f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
                )
            shared_dir = tempfile.mkdtemp(prefix="plumecast-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def resolve_output_dir(spark: SparkSession, requested: str | None) -> str:
    """Return the requested output directory, defaulting to a unique path under the shared directory."""
    return requested or f"{get_shared_dir(spark)}/plumecast-{uuid.uuid4().hex}"


def distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors so that Python tasks can import it without it being installed."""
    sc = spark.sparkContext
    with _setup_lock:
        if sc in _contexts_with_package:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for name, source in _iter_python_sources(
                resources.files(__package__), __package__
            ):
                archive.writestr(name, source)
        zip_location = Location(
            spark, f"{get_shared_dir(spark)}/plumecast-{uuid.uuid4().hex}.zip"
        )
        zip_location.create(buffer.getvalue())
        sc.addPyFile(zip_location.uri)
        _contexts_with_package.add(sc)


def _iter_python_sources(
    folder: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_python_sources(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()


@cache
def expect_short_tasks() -> None:
    """Exclude already imported modules from the Python worker's garbage collection. Call this from within a task.

    Spark runs a full collection after every task, which takes longer than a solver step with pandas and Arrow loaded.
    """
    gc.freeze()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the block. Lineage is preserved, so lost partitions are recomputed."""
    conf = rows.sparkSession.conf
    with _setup_lock:
        # Let AQE coalesce the cached plan. Otherwise a small result keeps all shuffle partitions, each a task per use.
        previous_value = conf.get(_COALESCE_CACHE_KEY)
        conf.set(_COALESCE_CACHE_KEY, "true")
        try:
            rows.persist()
        finally:
            conf.set(_COALESCE_CACHE_KEY, previous_value)
    try:
        yield rows
    finally:
        rows.unpersist()


def checkpoint_dataframe(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so that the data survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def spread(rows: DataFrame) -> DataFrame:
    """Repartition a scan that has too few partitions to use the available cores, before expensive per-row work.

    A large table already has enough partitions and is returned unchanged.
    """
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(n_cores) if 2 * rows.rdd.getNumPartitions() < n_cores else rows
    )


def repartition_by_size(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition a large table by ``keys``, one partition per ``TASK_BYTES``, before windows or aggregations on them.

    Spark sizes tasks by compressed bytes and caps the partition count, while chained sorts hold several copies of a
    task's rows in memory. This shuffle replaces the one Spark would add. A small table is returned unchanged.
    """
    if not is_large(rows):
        return rows
    spark = rows.sparkSession
    n_partitions = math.ceil(_get_input_bytes(rows) / TASK_BYTES)
    # With fewer than the configured shuffle partitions, a later join on the same keys would reshuffle these rows.
    return rows.repartition(
        max(n_partitions, int(spark.conf.get("spark.sql.shuffle.partitions"))), *keys
    )


def is_large(rows: DataFrame) -> bool:
    """Return whether the DataFrame's input files exceed ``TASK_BYTES`` per core."""
    return (
        _get_input_bytes(rows)
        > TASK_BYTES * rows.sparkSession.sparkContext.defaultParallelism
    )


def create_scan_session(rows: DataFrame) -> SparkSession:
    """Return a session that inherits the DataFrame's config and scans its files with one task per ``SPLIT_BYTES``.

    A task that shuffles into more than 200 partitions buffers its entire input split, by default up to 128 MiB on
    disk. Split size can only be set per session, so changes go to a new session and the caller's is not modified.
    """
    spark = rows.sparkSession
    n_splits = math.ceil(_get_input_bytes(rows) / SPLIT_BYTES)
    if n_splits <= int(
        spark.conf.get(_MIN_PARTITIONS_KEY, None)
        or spark.sparkContext.defaultParallelism
    ):
        return spark
    scan_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - scan_session.conf.getAll.items():
        scan_session.conf.set(key, value)
    scan_session.conf.set(_MIN_PARTITIONS_KEY, n_splits)
    return scan_session


def _get_input_bytes(rows: DataFrame) -> int:
    """Return the total input file size. The plan-level estimate is unusable because it multiplies at every join."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    scans = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName() == "LogicalRelation"
    ]
    return sum(
        size
        for scan in scans
        if (size := scan.relation().sizeInBytes()) < _UNKNOWN_SIZE
    )


def run_concurrently[T](
    spark: SparkSession, steps: Iterable[Callable[[], T]], limit: int = 4
) -> list[T]:
    """Submit the Spark jobs of independent steps concurrently and return their results in input order."""
    with ThreadPoolExecutor(limit) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
