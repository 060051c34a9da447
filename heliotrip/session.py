"""Starting a Spark session, and running independent Spark actions side by side in one."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, ExitStack, contextmanager
from functools import wraps
from threading import Lock
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

# These only affect speed. No result depends on a session's options, its time zone included.
_DEFAULT_SPARK_OPTIONS = {
    "spark.ui.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Quiet periods leave tiny files. Were each charged Spark's 4 MB, the busy periods' files would share a task.
    "spark.sql.files.openCostInBytes": "128k",
    # Readings shuffle at a few bytes each, so Spark's floor of 1 MB would give all windows of an event to two tasks.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
}
_MAX_PARALLEL_ACTIONS = 8

# Session option: the most bytes of files or of a shuffle that one task of a write takes on. Readings take ten to
# twenty times that room while they are sorted or grouped, so tasks of Spark's usual size would spill.
TASK_BYTES_KEY = "spark.heliotrip.taskBytes"
_DEFAULT_TASK_BYTES = 16 << 20
_MAX_PARTITIONS = 20_000
_TASK_SIZE_OPTIONS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize",
)

_options_lock = Lock()
_active_overrides: dict[tuple[SparkSession, str], list[str | int]] = {}
_original_option_values: dict[tuple[SparkSession, str], str | None] = {}


def start_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """A session tuned for this library. Leave `master` out under spark-submit."""
    builder = SparkSession.builder.appName("heliotrip").config(
        map={**_DEFAULT_SPARK_OPTIONS, **(options or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def _override_option(
    spark: SparkSession, name: str, value: str | int
) -> Iterator[None]:
    """Hold a session option that writers cannot take directly.

    Of the values that threads hold at once the highest counts, and the last thread to leave restores the option.
    """
    key = (spark, name)
    with _options_lock:
        if key not in _active_overrides:
            _original_option_values[key] = spark.conf.get(name, None)
        _active_overrides.setdefault(key, []).append(value)
        spark.conf.set(name, max(_active_overrides[key]))
    try:
        yield
    finally:
        with _options_lock:
            _active_overrides[key].remove(value)
            if _active_overrides[key]:
                spark.conf.set(name, max(_active_overrides[key]))
            else:
                del _active_overrides[key]
                if (before := _original_option_values.pop(key)) is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, before)


@contextmanager
def bounded_tasks(rows: DataFrame) -> Iterator[None]:
    """While `rows` are computed from meter data, let more of that make more tasks instead of larger ones.

    A session that already cuts its work finer than `TASK_BYTES` keeps its own sizes.
    """
    spark = rows.sparkSession
    most = _get_task_bytes(spark)
    partitions = _estimate_partition_count(rows)
    with ExitStack() as held:
        if partitions:
            as_bytes = (
                spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
            )
            options = {
                name: min(as_bytes(spark.conf.get(name)), most)
                for name in _TASK_SIZE_OPTIONS
            }
            options["spark.sql.shuffle.partitions"] = max(
                spark._jconf.defaultNumShufflePartitions(), partitions
            )
            for name, value in options.items():
                held.enter_context(_override_option(spark, name, value))
        yield


def dealt_by(rows: DataFrame, *key: str) -> DataFrame:
    """Meter data shuffled by a key into tasks of bounded size, for joins, groups and windows on that key to reuse.

    The number of tasks is part of the plan. So unlike `bounded_tasks`, it also holds for a result that the caller
    computes later. Rows that would not fill one task are left as they are.
    """
    partitions = _estimate_partition_count(rows)
    if not partitions:
        return rows
    return rows.repartition(
        max(partitions, rows.sparkSession.sparkContext.defaultParallelism), *key
    )


def needs_multiple_tasks(rows: DataFrame) -> bool:
    """Whether the meter data behind a plan is more than one task of bounded size takes on."""
    return _estimate_partition_count(rows) > 1


def _get_task_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(TASK_BYTES_KEY, str(_DEFAULT_TASK_BYTES)))


def _estimate_partition_count(rows: DataFrame) -> int:
    # Rows take two to three times the room in a shuffle that they take in Parquet.
    return min(
        3 * _estimate_meter_bytes(rows) // _get_task_bytes(rows.sparkSession),
        _MAX_PARTITIONS,
    )


def _estimate_meter_bytes(rows: DataFrame) -> int:
    """The known size of the tables with a `c_id` behind a plan. One that is read twice counts once."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    tables = map(leaves.apply, range(leaves.size()))
    sizes = {
        table.stats().sizeInBytes()
        for table in tables
        if table.schema().getFieldIndex("c_id").isDefined()
    }
    unknown = rows.sparkSession._jconf.defaultSizeInBytes()
    return sum(size for size in sizes if size < unknown)


def use_microsecond_timestamps(spark: SparkSession) -> AbstractContextManager[None]:
    """Write Parquet timestamps as microseconds. Spark's default, INT96, defeats filter pushdown."""
    return _override_option(
        spark, "spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS"
    )


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Have Spark free a write's shuffle files when the write ends, not at some later garbage collection."""
    return _override_option(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


@contextmanager
def as_delivered(spark: SparkSession) -> Iterator[None]:
    """Read Parquet files that Spark would refuse: those with names that differ only in case, or with nanoseconds."""
    with _override_option(spark, "spark.sql.caseSensitive", "true"):
        with _override_option(spark, "spark.sql.legacy.parquet.nanosAsLong", "true"):
            yield


def run_in_parallel(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions at once, so that small ones do not leave the cluster idle."""
    with ThreadPoolExecutor(_MAX_PARALLEL_ACTIONS) as pool:
        started = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [action.result() for action in started]


def computed_once(method: Callable[[Any], T]) -> property:
    """Like `functools.cached_property`, but of actions that run side by side only one does the work."""

    @wraps(method)
    def get(owner: Any) -> T:
        lock, result = vars(owner).setdefault(f"_{method.__name__}", (Lock(), []))
        with lock:
            if not result:
                result.append(method(owner))
        return result[0]

    return property(get)
