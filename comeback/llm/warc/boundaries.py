"""Find record boundaries within an archive without reading it sequentially from the start.

A task starting at an arbitrary offset can only search for a record's magic bytes, but payloads may
contain those bytes or even entire records. Each candidate record is therefore linked to its
successor, the offset at which it ends. The true records are exactly those on the successor chain
from offset 0. Pointer jumping follows that chain in a logarithmic number of steps: within each
split in the task that scans it, and across splits with joins.
"""

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comeback.llm import shards
from comeback.llm.arrays import Batches
from comeback.llm.warc.records import ArchiveSplit
from comeback.sources.workspace import checkpoint, stage_as_parquet

_RECORD_KEY = ["path", "offset"]


def find_split_boundaries(archives_df: DataFrame, split_bytes: int) -> DataFrame:
    """Return each `path` and `offset` at which the true record chain enters a split or ends."""
    candidates_df = stage_as_parquet(_find_candidate_records(archives_df, split_bytes))
    reachable_df = archives_df.selectExpr("path", "0L AS offset")
    # The chain can enter a split only where some candidate's chain leaves an earlier one.
    entry_points_df = (
        candidates_df.selectExpr("path", "target AS offset")
        .union(reachable_df)
        .distinct()
    )
    pointers_df = candidates_df.join(entry_points_df, _RECORD_KEY, "semi").select(
        *_RECORD_KEY, "target"
    )
    max_splits = -(-(archives_df.agg(F.max("size")).first()[0] or 0) // split_bytes)
    for iteration in range(max(max_splits - 1, 1).bit_length()):
        pointers_df = checkpoint(
            _double_pointers(pointers_df) if iteration else pointers_df
        )
        targets_df = pointers_df.join(reachable_df, _RECORD_KEY, "semi").selectExpr(
            "path", "target AS offset"
        )
        reachable_df = checkpoint(reachable_df.union(targets_df))
    return reachable_df


def _double_pointers(pointers_df: DataFrame) -> DataFrame:
    next_hop_df = pointers_df.selectExpr("path", "offset AS target", "target AS beyond")
    return pointers_df.join(next_hop_df, ["path", "target"]).selectExpr(
        *_RECORD_KEY, "beyond AS target"
    )


def _find_candidate_records(archives_df: DataFrame, split_bytes: int) -> DataFrame:
    """Return each candidate record with its `successor` and `target`.

    `target` is the offset at which the candidate's chain leaves the split or ends.
    """

    def scan_splits(batches: Batches) -> Iterator[pa.RecordBatch]:
        for split in chain.from_iterable(batch.to_pylist() for batch in batches):
            with shards.open_for_reading(split["path"]) as file:
                archive_split = ArchiveSplit(file, split["begin"], split["end"])
                links = [
                    (offset, archive_split.successor(offset))
                    for offset in archive_split.magic_offsets()
                ]
            valid_links = np.array(
                [link for link in links if link[1] is not None], np.int64
            )
            offsets, successors = valid_links.reshape(-1, 2).T
            columns = [pa.repeat(split["path"], len(offsets)), offsets, successors]
            columns.append(find_chain_ends(offsets, successors))
            yield pa.record_batch(columns, ["path", "offset", "successor", "target"])

    splits_df = archives_df.selectExpr(
        "path", "size", f"explode(sequence(0L, size - 1, {split_bytes}L)) AS begin"
    ).selectExpr("path", "begin", f"least(begin + {split_bytes}, size) AS end")
    schema = "path STRING, offset BIGINT, successor BIGINT, target BIGINT"
    return shards.distribute_splits(splits_df).mapInArrow(scan_splits, schema)


def find_chain_ends(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """For each of the sorted `offsets`, return the first successor on its chain not in `offsets`."""
    successor_indices = np.minimum(
        np.searchsorted(offsets, successors), len(offsets) - 1
    )
    pointers = np.where(
        offsets[successor_indices] == successors,
        successor_indices,
        np.arange(len(offsets)),
    )
    for _ in range(len(offsets).bit_length()):
        pointers = pointers[pointers]
    return successors[pointers]
