"""SparkSession setup and utilities."""

import threading
import time
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

# Performance tuning only; these settings do not affect job results.
RECOMMENDED_SETTINGS = {
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, the launcher's setting is used."""
    builder = SparkSession.builder.appName("comeback")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def create_local_df(
    spark: SparkSession, rows: Sequence[tuple], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so reading it requires no Python workers."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]], max_threads: int = 6
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order.

    The threads inherit the caller's job group and tags, so cancelling those stops them too.
    """
    with ThreadPoolExecutor(max_threads) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def run_with_deadline(
    spark: SparkSession, deadline: float, action: Callable[[], T]
) -> T | None:
    """Run an action; at the `time.monotonic` deadline, cancel its Spark jobs and return None."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    finished = threading.Event()

    def cancel_after_deadline() -> None:
        # An action can submit several jobs, so a single cancellation could fall between two.
        while not finished.wait(max(deadline - time.monotonic(), 0.05)):
            sc.cancelJobsWithTag(tag)

    sc.addJobTag(tag)
    threading.Thread(target=cancel_after_deadline, daemon=True).start()
    try:
        return action() if time.monotonic() < deadline else None
    except (Py4JJavaError, PySparkException) as error:
        # Spark includes the job tag in cancellation errors. Anything else is a real failure.
        if tag not in str(error):
            raise
        return None
    finally:
        finished.set()
        sc.removeJobTag(tag)
