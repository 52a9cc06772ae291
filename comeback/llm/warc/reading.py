"""Parallel reader for plain and per-record gzip WARC files, with multiple splits per file."""

from collections.abc import Iterable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from comeback.llm import shards
from comeback.llm.arrays import SLICE_BYTES, Batches
from comeback.llm.staging import materialize
from comeback.llm.warc.boundaries import find_split_boundaries
from comeback.llm.warc.records import ArchiveSplit
from comeback.operators.joins import lookup_join

_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)


class CorruptArchiveError(ValueError):
    """Raised when an archive contains a truncated or malformed record."""


def list_archives(spark: SparkSession, pattern: str) -> DataFrame:
    """Return the `path` and `size` of files matching a glob pattern, for external archives."""
    return (
        spark.read.format("binaryFile")
        .load(pattern)
        .selectExpr("path", "length AS size")
    )


def read_records(
    archives_df: DataFrame, split_bytes: int = 4 * 2**20, allow_damage: bool = False
) -> DataFrame:
    """Read one row per record: `path`, `offset`, `fields` (keyed by lowercase name) and `payload`.

    Payload bytes that resemble a record are not parsed as one. A record may span multiple splits.
    Empty files and empty input produce no rows. A truncated or corrupt file fails the job unless
    `allow_damage` is set, in which case the records before the corruption are returned.
    """

    def read_split(path: str, offset: int) -> Iterator[dict]:
        with shards.open_for_reading(path) as file:
            end = min(offset - offset % split_bytes + split_bytes, file.size())
            split = ArchiveSplit(file, offset, end)
            while offset < end and (parsed := split.record(offset)):
                record, next_offset = parsed
                yield dict(
                    path=path,
                    offset=offset,
                    fields=record.fields,
                    payload=record.payload,
                )
                offset = next_offset
        if offset < end and not allow_damage:
            raise CorruptArchiveError(f"No record begins at byte {offset} of {path}")

    def read_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        splits = chain.from_iterable(batch.to_pylist() for batch in batches)
        return _batch_records(
            chain.from_iterable(read_split(**split) for split in splits)
        )

    splits_df = find_split_boundaries(
        archives_df.select("path", "size").where("size > 0"), split_bytes
    )
    return shards.distribute_splits(splits_df).mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def index_pages(records_df: DataFrame) -> DataFrame:
    """Return one row per response or revisit, with its payload's size, SHA-256 and location.

    A revisit takes these values from the response it references, and `refers_to` holds that
    response's page ID. All of them are null if the response is missing from the input.
    """
    pages_df = materialize(
        records_df.where("fields['warc-type'] IN ('response', 'revisit')").selectExpr(
            "try_cast(fields['page-id'] AS BIGINT) AS page_id",
            "fields['warc-type'] AS record_type",
            "fields['warc-target-uri'] AS url",
            "fields[if(record_type = 'revisit', 'warc-refers-to', 'warc-record-id')] response_id",
            "CAST(octet_length(payload) AS BIGINT) AS payload_bytes",
            "sha2(payload, 256) AS payload_digest",
            "path AS payload_path",
            "offset AS payload_offset",
        )
    )
    responses_df = pages_df.where("record_type = 'response'")
    page_cols = ["page_id", "record_type", "url"]
    targets_df = responses_df.withColumnRenamed("page_id", "refers_to").drop(*page_cols)
    revisits_df = pages_df.where("record_type = 'revisit'").select(
        *page_cols, "response_id"
    )
    resolved_df = lookup_join(
        revisits_df, targets_df.dropDuplicates(["response_id"]), ["response_id"]
    )
    return responses_df.unionByName(resolved_df, allowMissingColumns=True).drop(
        "response_id"
    )


def _batch_records(records: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for record in records:
        buffer.append(record)
        buffered_bytes += len(record["payload"]) + sum(
            map(len, record["fields"].values())
        )
        if buffered_bytes >= SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)
