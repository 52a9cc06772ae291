"""The directory shared by all executors, used for checkpoints and default job output."""

import tempfile
import threading
import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from comeback.sources.files import escape_glob

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_shared_dir_lock = threading.Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`. Only a local session may do without one."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None)
    with _shared_dir_lock:
        if sc.getCheckpointDir() is None:
            if not configured_dir and not sc.master.startswith("local"):
                raise RuntimeError(
                    f"Set {_CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
                )
            sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="comeback-"))
    return configured_dir or sc.getCheckpointDir()


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def stage_as_parquet(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize like `checkpoint`, but as Parquet so readers can prune columns and partitions."""
    spark = df.sparkSession
    path = resolve_output_dir(spark, "staging", None)
    df.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(escape_glob(path))


def generate_unique_name() -> str:
    """Generate a unique directory name that sorts chronologically."""
    return f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:8]}"


def resolve_output_dir(
    spark: SparkSession, job_name: str, output_dir: str | None
) -> str:
    """Return `output_dir` if set, otherwise a new path for the job under the shared directory."""
    return (
        output_dir
        or f"{get_shared_dir(spark)}/comeback/{job_name}/{generate_unique_name()}"
    )
