"""Spark session setup, shuffle tuning and concurrent job submission."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_PARTITIONS = "spark.sql.shuffle.partitions"
_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_ADAPTIVE_SPLITTING = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.skewJoin.enabled",
)

# Above 2,000 shuffle partitions, Spark records only the average size of a task's output blocks,
# which prevents AQE from detecting skew. This factor preserves accurate sizes for skewed blocks.
# It cannot be set on a running session.
_SKEWED_BLOCK_FACTOR = "spark.shuffle.accurateBlockSkewedFactor"
_HIGHLY_COMPRESS_THRESHOLD = "spark.shuffle.minNumPartitionsToHighlyCompress"

# Below this partition count, a straggler task costs less than the extra scan to detect hot keys.
_SALTING_PARTITION_THRESHOLD = 100

_INPUT_BYTES_PER_PARTITION = 128 * 2**20
_MAX_PARTITIONS = 200_000

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_cleanup_lock = Lock()
_cleanup_users: list[SparkSession] = []

STARTUP_SETTINGS = {"spark.ui.enabled": "false", _SKEWED_BLOCK_FACTOR: "5"}

# Applied unless overridden by spark-submit. RocksDB keeps streaming state off the heap.
DEFAULT_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str | None = None) -> SparkSession:
    """Return the active session, or create one if there is none.

    New sessions use :data:`STARTUP_SETTINGS` and :data:`DEFAULT_SETTINGS`. Only the CLI needs
    this; library functions work with any caller-provided session.
    """
    if active_session := SparkSession.getActiveSession():
        return active_session
    builder = SparkSession.builder.appName("orderloom").config(map=STARTUP_SETTINGS)
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in DEFAULT_SETTINGS.items():
        _set_conf_default(spark, key, value)
    return spark


def configure_shuffle_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Set the shuffle partition count from the input size, unless set by spark-submit."""
    size_based_partitions = min(
        input_bytes // _INPUT_BYTES_PER_PARTITION, _MAX_PARTITIONS
    )
    num_partitions = max(size_based_partitions, spark.sparkContext.defaultParallelism)
    _set_conf_default(spark, _PARTITIONS, str(num_partitions))


def _set_conf_default(spark: SparkSession, key: str, value: str) -> None:
    if not spark.sparkContext.getConf().contains(key):
        spark.conf.set(key, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(spark.conf.get(_INITIAL_PARTITIONS, None) or spark.conf.get(_PARTITIONS))


def needs_salting(spark: SparkSession) -> bool:
    """Return whether this is a large job in which AQE would not split skewed join partitions."""
    num_partitions = get_shuffle_partitions(spark)
    if num_partitions < _SALTING_PARTITION_THRESHOLD:
        return False
    skew_join_enabled = all(
        spark.conf.get(key).lower() == "true" for key in _ADAPTIVE_SPLITTING
    )
    has_exact_sizes = num_partitions <= int(
        spark.conf.get(_HIGHLY_COMPRESS_THRESHOLD, "2000")
    )
    tracks_skewed_sizes = float(spark.conf.get(_SKEWED_BLOCK_FACTOR, "-1")) > 0
    return not (skew_join_enabled and (has_exact_sizes or tracks_skewed_sizes))


@contextmanager
def dropping_shuffle_files(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup on query completion for the duration of a ``with`` block.

    Otherwise shuffle files accumulate on executor disks until garbage collection triggers their
    removal. An explicit value for this setting on the session is left unchanged.
    """
    with _cleanup_lock:
        manages_setting = (
            spark in _cleanup_users or spark.conf.get(_SHUFFLE_CLEANUP, None) is None
        )
        if manages_setting:
            _cleanup_users.append(spark)
            spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        with _cleanup_lock:
            if manages_setting:
                _cleanup_users.remove(spark)
                if spark not in _cleanup_users:
                    spark.conf.unset(_SHUFFLE_CLEANUP)


def run_in_parallel[T](spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark jobs concurrently and return their results in input order.

    This avoids idling the cluster while one table's last tasks finish. All jobs have ended before
    the first failure is raised, so no writes are still in progress when the caller retries.
    """
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
