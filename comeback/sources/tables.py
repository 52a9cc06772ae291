"""Versioned tables that support atomic overwrites and appends with concurrent readers.

Each write goes to a new subdirectory and becomes visible only once an empty commit marker
references it. A job that fails mid-write therefore leaves the previous version intact, and a retry
can identify a committed write by its tag and skip it. This module never deletes old versions.
"""

import json
import re
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from comeback.functions import quote_identifier
from comeback.sources import files
from comeback.sources.workspace import generate_unique_name

UNTAGGED = "untagged"


class Version(NamedTuple):
    """A committed write: a full snapshot that supersedes all earlier versions, or an append."""

    number: int
    is_full: bool
    tag: str
    path: str


class VersionedDirectory:
    """A directory of committed versions. Supports only one writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    @contextmanager
    def new_version(self, is_full: bool = True, tag: str = UNTAGGED) -> Iterator[str]:
        """Yield a subdirectory to write to, and commit it if the block exits without an error."""
        if not re.fullmatch(r"[\w-]+", tag):
            raise ValueError(
                f"A tag may hold letters, digits, '_' and '-', not {tag!r}"
            )
        dir_name = generate_unique_name()
        yield f"{self.path}/{dir_name}"
        marker = f"{self.next_number():010d}.{'full' if is_full else 'part'}.{tag}.{dir_name}"
        files.write_text(self.spark, f"{self.path}/_commits/{marker}", "")

    def next_number(self) -> int:
        """Return the next version number."""
        return next((version.number for version in self._newest_first()), 0) + 1

    def current(self) -> list[Version]:
        """Return the versions that make up the current snapshot, newest first."""
        versions = []
        for version in self._newest_first():
            versions.append(version)
            if version.is_full:
                break
        return versions

    def superseded(self) -> list[Version]:
        """Return the versions that new readers no longer use, for a retention job to expire."""
        return list(self._newest_first())[len(self.current()) :]

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return any(self._newest_first())

    def has_written(self, tag: str) -> bool:
        """Return whether a version with this tag was ever committed."""
        return any(self._newest_first(tag))

    def latest_tag(self) -> str | None:
        """Return the tag of the latest committed version, if any."""
        return next((version.tag for version in self._newest_first()), None)

    def _newest_first(self, tag: str = "*") -> Iterator[Version]:
        for marker in files.list_names_descending(
            self.spark, f"{self.path}/_commits", f"*.*.{tag}.*"
        ):
            number, kind, version_tag, dir_name = marker.split(".")
            yield Version(
                int(number), kind == "full", version_tag, f"{self.path}/{dir_name}"
            )


class Table(VersionedDirectory):
    """A Parquet table with atomic writes.

    A write can record its sources, such as files or deliveries, to avoid ingesting them twice.
    """

    def replace(
        self, df: DataFrame, tag: str = UNTAGGED, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the table and return the written rows, read back from storage."""
        return self._write(df, True, tag, partition_by, ())

    def append(
        self, df: DataFrame, tag: str = UNTAGGED, sources: Collection[str] = ()
    ) -> DataFrame:
        """Append rows to an unpartitioned table and return them, read back from storage."""
        return self._write(df, False, tag, (), sources)

    def compact(self, df: DataFrame) -> None:
        """Overwrite the table with compacted rows, preserving its recorded sources."""
        self._write(df, True, UNTAGGED, (), self.sources())

    def keep_up(
        self,
        sources: Collection[str],
        read_sources: Callable[[Collection[str]], DataFrame],
    ) -> None:
        """Sync the table with `sources`: append new ones, or rebuild if any were removed."""
        ingested_sources = self.sources()
        if not self.exists() or not ingested_sources.issubset(sources):
            self._write(read_sources(sources), True, UNTAGGED, (), sources)
        elif new_sources := sorted(set(sources) - ingested_sources):
            self.append(read_sources(new_sources), sources=new_sources)

    def sources(self) -> set[str]:
        """Return the sources recorded for the current snapshot."""
        paths = (f"{version.path}/_sources.json" for version in self.current())
        manifests = (
            files.read_text(self.spark, p) for p in paths if files.exists(self.spark, p)
        )
        return {source for manifest in manifests for source in json.loads(manifest)}

    def pattern(self, versions: Sequence[Version]) -> str:
        """Return a glob pattern matching the directories of the given versions."""
        dir_names = ",".join(version.path.rpartition("/")[2] for version in versions)
        return f"{files.escape_glob(self.path)}/{{{dir_names}}}"

    def read(self, versions: Sequence[Version] = ()) -> DataFrame:
        """Read the current snapshot or given versions. Later writes do not affect the result."""
        paths = [version.path for version in versions or self.current()]
        if not paths:
            raise FileNotFoundError(f"No table has been written to {self.path}")
        schema_json = json.loads(
            files.read_text(self.spark, f"{paths[0]}/_schema.json")
        )
        return self._scan(paths, StructType.fromJson(schema_json))

    def _write(
        self,
        df: DataFrame,
        is_full: bool,
        tag: str,
        partition_by: Sequence[str],
        sources: Collection[str],
    ) -> DataFrame:
        with self.new_version(is_full, tag) as path:
            df.write.partitionBy(*partition_by).parquet(path)
            files.write_text(self.spark, f"{path}/_schema.json", df.schema.json())
            if sources:
                files.write_text(
                    self.spark, f"{path}/_sources.json", json.dumps(sorted(sources))
                )
        return self._scan([path], df.schema)

    def _scan(self, paths: Sequence[str], schema: StructType) -> DataFrame:
        df = self.spark.read.schema(schema).parquet(*map(files.escape_glob, paths))
        return df.selectExpr(*map(quote_identifier, schema.names))


class UpsertTable:
    """A merge-on-read table whose write cost scales with the changes, not the table size.

    Changes are appended, and `merge` reconciles them with existing rows at read time. It must
    preserve the columns and give the same result regardless of how rows were batched. The table
    is compacted once it has `max_parts` active versions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merge: Callable[[DataFrame], DataFrame],
        max_parts: int = 32,
    ):
        self.parts = Table(spark, path)
        self.merge = merge
        self.max_parts = max_parts

    def has_written(self, tag: str) -> bool:
        """Return whether a version with this tag was ever committed."""
        return self.parts.has_written(tag)

    def replace(self, df: DataFrame, tag: str = UNTAGGED) -> None:
        """Overwrite the table. The rows must already be merged."""
        self.parts.replace(self._as_stored(df), tag)

    def upsert(
        self, changes_df: DataFrame, tag: str = UNTAGGED, sources: Collection[str] = ()
    ) -> DataFrame:
        """Upsert changes and return them as stored. The batch itself must already be merged."""
        written_df = self.parts.append(self._as_stored(changes_df), tag, sources)
        if len(self.parts.current()) >= self.max_parts:
            self.parts.compact(self._as_stored(self.read()))
        return written_df

    def read(self, *columns: str) -> DataFrame:
        """Read the merged rows. Any SQL expressions in `columns` are projected before merging."""
        versions = self.parts.current()
        df = self.parts.read(versions).selectExpr(*(columns or ["*"]))
        return self.merge(df) if len(versions) > 1 else df

    def _as_stored(self, df: DataFrame) -> DataFrame:
        return df


class KeyedTable(UpsertTable):
    """A table with one row per key and last-write-wins semantics."""

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str], max_parts: int = 32
    ):
        super().__init__(spark, path, self._latest, max_parts)
        self.keys = keys

    def read(self, *columns: str) -> DataFrame:
        return super().read().drop("_written").selectExpr(*(columns or ["*"]))

    def _as_stored(self, df: DataFrame) -> DataFrame:
        return df.selectExpr("*", f"{self.parts.next_number()}L AS _written")

    def _latest(self, df: DataFrame) -> DataFrame:
        latest_row = expr("max_by(struct(*), _written) AS latest")
        return df.groupBy(*self.keys).agg(latest_row).selectExpr("latest.*")
