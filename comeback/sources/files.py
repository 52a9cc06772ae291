"""Small-file utilities for any Hadoop-compatible file system. None of them delete files."""

import hashlib
import re
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so the path is matched literally."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified absolute path, including the file system scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists and is a file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def list_names_descending(
    spark: SparkSession, folder: str, pattern: str = "*"
) -> Iterator[str]:
    """Yield matching entry names in descending order, or nothing if `folder` does not exist."""
    fs, glob_path = _resolve_hadoop_path(spark, f"{escape_glob(folder)}/{pattern}")
    matches = fs.globStatus(glob_path) or []
    for i in reversed(range(len(matches))):
        yield matches[i].getPath().getName()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a text file, creating parent directories as needed. Fails if the file exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def digest(*values: object) -> str:
    """Return a short, deterministic hash of values that have a stable `repr`."""
    return hashlib.sha256(repr(values).encode()).hexdigest()[:16]


def list_data_files(spark: SparkSession, path: str) -> DataFrame:
    """List data files with columns `state` (a hash of path, size and mtime) and `file`."""
    files_df = spark.read.load(
        escape_glob(path), "binaryFile", recursiveFileLookup=True
    )
    hash_expr = "left(sha2(concat_ws(' ', path, length, unix_millis(modificationTime)), 256), 16)"
    return files_df.selectExpr(f"{hash_expr} AS state", "_metadata.file_path AS file")


def fingerprint(spark: SparkSession, path: str) -> str:
    """Fingerprint a file or directory from each file's path, size and modification time."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    if status.isFile():
        return digest(
            status.getPath().toString(), status.getLen(), status.getModificationTime()
        )
    return digest(
        *list_data_files(spark, path)
        .selectExpr("count(*)", "bit_xor(xxhash64(state))")
        .first()
    )
