"""Write web pages to WARC files, deduplicating identical payloads."""

import re
import time
import uuid
from collections.abc import Iterator
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit, octet_length, sha2

from comeback.functions import exprs
from comeback.llm import shards
from comeback.llm.arrays import Batches, slice_batches
from comeback.llm.inputs import repartition_if_small
from comeback.llm.warc.records import serialize
from comeback.operators.joins import broadcast_if_small, lookup_join
from comeback.sources.files import qualify_path

_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_INVALID_URI_CHARS = re.compile(r"[\x00-\x20\x7f]")


def write_archives(
    pages_df: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 100,
    gzip_level: int | None = 3,
    file_bytes: int = 10**9,
) -> DataFrame:
    """Write one record per (`page_id`, `url`, `html`) row and return each file's `path` and `size`.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the lowest ID
    is written as a response and the rest as revisits of it. Records are compressed individually
    unless `gzip_level` is None. Each task rolls over to a new file after `file_bytes`. `output_dir`
    must not have been used before.

    A null `html` becomes an empty payload and a null `url` becomes `about:blank`. There is no limit
    on page size. Rows with a null ID are always written as responses, and duplicate rows produce
    identical records. Empty input produces no files. Extra columns are ignored.
    """
    output_dir = qualify_path(pages_df.sparkSession, output_dir)
    suffix = ".warc" if gzip_level is None else ".warc.gz"
    date = time.strftime("%Y-%m-%dT%H:%M:%SZ", time.gmtime())

    def write_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            batch.to_pylist() for batch in slice_batches(batches, "payload")
        )
        records = (
            serialize(
                _build_header_fields(row, date), _build_content_block(row), gzip_level
            )
            for row in rows
        )
        for first_record in records:
            file_name = shards.new_shard_name(suffix)
            with shards.create(f"{output_dir}/{file_name}") as file:
                bytes_written = file.write(first_record)
                while bytes_written < file_bytes and (record := next(records, None)):
                    bytes_written += file.write(record)
            yield pa.record_batch({"file": [file_name], "size": [bytes_written]})

    records_df = _with_revisit_refs(pages_df, min_revisit_bytes)
    shards.write_manifest(
        records_df.mapInArrow(write_partition, "file STRING, size BIGINT"), output_dir
    )
    return list_committed_archives(pages_df.sparkSession, output_dir)


def list_committed_archives(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the `path` and `size` of each file `write_archives` committed to `archive_dir`."""
    path = concat(lit(f"{qualify_path(spark, archive_dir)}/"), "file")
    return shards.read_manifest(spark, archive_dir).select(path.alias("path"), "size")


def _with_revisit_refs(pages_df: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add the `refers_to` column. The lookup side of the join holds only duplicated payloads."""
    payloads_df = pages_df.selectExpr(
        "CAST(page_id AS BIGINT) AS page_id",
        "url",
        "CAST(coalesce(html, '') AS BINARY) AS payload",
    )
    digest = sha2("payload", 256).alias("digest")
    originals_df = (
        payloads_df.filter(octet_length("payload") >= min_revisit_bytes)
        .groupBy(digest)
        .agg(*exprs("min(page_id) AS original", "max(page_id) AS last"))
        .filter("original < last")
        .drop("last")
    )
    joined_df = lookup_join(
        repartition_if_small(payloads_df).select("*", digest),
        broadcast_if_small(originals_df),
        ["digest"],
    )
    refers_to_expr = "if(page_id > original, original, NULL) AS refers_to"
    return joined_df.selectExpr("* EXCEPT (original)", refers_to_expr)


def _build_header_fields(page: dict, date: str) -> dict[str, str | None]:
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["digest"]),
        "WARC-Date": date,
        "WARC-Target-URI": _INVALID_URI_CHARS.sub(
            lambda m: quote(m[0]), page["url"] or "about:blank"
        ),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Page-ID": None if page["page_id"] is None else str(page["page_id"]),
        "Content-Type": "application/http; msgtype=response",
    }
    if page["refers_to"] is not None:
        fields["WARC-Type"] = "revisit"
        fields["WARC-Refers-To"] = _record_id(page["refers_to"], page["digest"])
        # Profile URI defined by the WARC standard for revisits with an identical payload.
        fields["WARC-Profile"] = (
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        )
    return fields


def _build_content_block(page: dict) -> bytes:
    header = _HTTP_HEADER % len(page["payload"])
    return header + page["payload"] if page["refers_to"] is None else header


def _record_id(page_id: int | None, digest: str) -> str:
    """Return a deterministic ID, so a revisit can reference its response without reading it."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}:{digest}').urn}>"
