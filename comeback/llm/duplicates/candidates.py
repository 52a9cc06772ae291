"""Candidate generation for the Jaccard join, based on the pigeonhole filter in `partition`.

Produces small candidate groups that together cover every similar pair:

1. Filtering. A document with enough unique segments cannot match any other. A single count of
   signatures prunes most of a corpus; the remaining documents are the candidates.
2. Indexing. Build an inverted index of the candidates' segments, both whole and with each single
   element deleted.
3. Allocation. Each candidate allocates its allowance (probe budget) to the shortest posting lists.
4. Grouping. Each posting list has a leader, the document with the lowest uniqueness score. Lists
   that share a leader form a candidate group, along with the documents that probe them. Posting
   lists are never expanded into pairs.

Hash collisions can only add false positives.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import from_arrow_schema

from comeback.functions import exprs
from comeback.llm.arrays import Batches, slice_batches
from comeback.llm.duplicates.partition import PartitionScheme
from comeback.llm.duplicates.shingles import hash_shingles
from comeback.llm.inputs import repartition_if_small
from comeback.llm.staging import broadcast_if_small, materialize
from comeback.operators.joins import lookup_join

_LONG, _LONGS = pa.int64(), pa.list_(pa.int64())
_SKETCH_SCHEMA = pa.schema(
    dict(doc_id=_LONG, size=_LONG, band=_LONG, allowance=_LONG, whole=_LONGS)
)
_SIGNATURE_SCHEMA = pa.schema(
    dict(
        doc_id=_LONG,
        oddity=_LONG,
        surplus=_LONG,
        whole=_LONGS,
        deleted=_LONGS,
        segments=_LONGS,
    )
)


def build_sketches(
    texts_df: DataFrame, scheme: PartitionScheme, width: int
) -> DataFrame:
    """Compute the shingle set `size`, `allowance` and `whole` signatures per document and band."""

    def compute_sketches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            records = []
            shingle_sets = hash_shingles(batch["text"], width)
            for doc_id, shingles in zip(
                batch["doc_id"].to_pylist(), shingle_sets, strict=True
            ):
                for band in scheme.bands(size := len(shingles)):
                    segment_hashes = scheme.signatures(shingles, band)[0].view(np.int64)
                    records.append(
                        (
                            doc_id,
                            size,
                            band,
                            scheme.allowance(size, band),
                            segment_hashes,
                        )
                    )
            yield pa.record_batch(
                list(zip(*records, strict=True)), schema=_SKETCH_SCHEMA
            )

    return materialize(
        texts_df.mapInArrow(compute_sketches, from_arrow_schema(_SKETCH_SCHEMA))
    )


def filter_candidates(sketches_df: DataFrame) -> DataFrame:
    """Return the documents that may have a match, with the `bands` in which it could occur.

    `oddity` is a uniqueness score: the number of segments no other document has, in thousandths of
    the allowance, taking the minimum over those bands.
    """
    unique_counts_df = (
        sketches_df.selectExpr("doc_id", "band", "explode(whole) AS signature")
        .groupBy("signature")
        .agg(*exprs("count(*) AS n", "min(doc_id) AS doc_id", "min(band) AS band"))
        .where("n = 1")
        .groupBy("doc_id", "band")
        .agg(expr("count(*) AS n_unique"))
    )
    return materialize(
        sketches_df.where("size > 0")
        .select("doc_id", "band", "allowance")
        .join(unique_counts_df, ["doc_id", "band"], "left")
        .fillna(0, "n_unique")
        .where("n_unique < allowance")
        .groupBy("doc_id")
        .agg(
            *exprs(
                "collect_list(band) AS bands",
                "min(1000 * n_unique DIV allowance) AS oddity",
            )
        )
    )


def build_candidate_groups(
    candidates_df: DataFrame, scheme: PartitionScheme, width: int
) -> DataFrame:
    """Assign candidates to groups, returning `leader`, `doc_id` and `probes`.

    Every similar pair shares a leader under which at least one of the two has `probes` set.
    """
    postings_df = _build_postings(_build_signatures(candidates_df, scheme, width))
    probes_df = materialize(_allocate_probes(postings_df))
    probe_keys_df = broadcast_if_small(
        probes_df.select("signature", "is_whole").distinct()
    )
    probed_postings_df = lookup_join(
        postings_df, probe_keys_df, ["signature", "is_whole"], "semi"
    )
    return (
        probed_postings_df.selectExpr("leader", "doc_id", "FALSE AS probes")
        .union(probes_df.selectExpr("leader", "doc_id", "TRUE AS probes"))
        .groupBy("leader", "doc_id")
        .agg(F.max("probes").alias("probes"))
    )


def _build_signatures(
    candidates_df: DataFrame, scheme: PartitionScheme, width: int
) -> DataFrame:
    """Compute whole-segment and single-deletion signatures for each candidate and band.

    A document only probes in its own band. There, `surplus` is twice the number of segments minus
    the document's allowance; in other bands it is null.
    """

    def compute_signatures(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            records = []
            shingle_sets = hash_shingles(batch["text"], width)
            for row, shingles in zip(
                batch.drop_columns("text").to_pylist(), shingle_sets, strict=True
            ):
                for band in row["bands"]:
                    segment_hashes, segment_ids = scheme.signatures(shingles, band)
                    surplus = 2 * len(segment_hashes) - scheme.allowance(
                        len(shingles), band
                    )
                    surplus = (
                        surplus if band == scheme.bands(len(shingles))[-1] else None
                    )
                    signatures = (
                        segment_hashes.view(np.int64),
                        (segment_hashes[segment_ids] - shingles).view(np.int64),
                    )
                    records.append(
                        (
                            row["doc_id"],
                            row["oddity"],
                            surplus,
                            *signatures,
                            segment_ids,
                        )
                    )
            yield pa.record_batch(
                list(zip(*records, strict=True)), schema=_SIGNATURE_SCHEMA
            )

    return repartition_if_small(candidates_df).mapInArrow(
        compute_signatures, from_arrow_schema(_SIGNATURE_SCHEMA)
    )


def _build_postings(signatures_df: DataFrame) -> DataFrame:
    """Return postings, with counts, for signatures that match a whole segment and are not unique.

    Deletion signatures never need to match each other, so any that do not match a whole segment
    are dropped early.
    """
    leader_expr = "min_by(doc_id, shiftleft(oddity, 52) + shiftrightunsigned(xxhash64(doc_id), 12))"
    whole_counts_df = materialize(
        signatures_df.selectExpr("doc_id", "oddity", "explode(whole) AS signature")
        .groupBy("signature")
        .agg(*exprs("count(*) AS n_whole", f"{leader_expr} AS leader"))
    )
    exploded_df = signatures_df.selectExpr(
        "*", "posexplode(concat(whole, deleted)) AS (place, signature)"
    )
    postings_df = exploded_df.selectExpr(
        "signature",
        "doc_id",
        "surplus",
        "place < size(whole) AS is_whole",
        "if(is_whole, place, segments[place - size(whole)]) AS segment",
    )
    matched_df = materialize(postings_df.join(whole_counts_df, "signature"))
    deletion_counts_df = (
        matched_df.where("NOT is_whole")
        .groupBy("signature")
        .agg(expr("count(*) n_deleted"))
    )
    deletion_counts_df = broadcast_if_small(materialize(deletion_counts_df))
    with_counts_df = matched_df.join(deletion_counts_df, "signature", "left").fillna(
        0, "n_deleted"
    )
    return materialize(with_counts_df.where("n_whole + n_deleted > 1"))


def _allocate_probes(postings_df: DataFrame) -> DataFrame:
    """Select the posting lists (`signature`, `is_whole`) that each document probes.

    Level 1 of a segment's allowance probes the whole-segment index with its signature. Level 2 also
    probes the deletion index with that signature, and the whole-segment index with the segment's
    deletion signatures. A level costs the total length of its posting lists, and each document
    skips its `surplus` most expensive levels. Segments without postings are free and need no row.

    Lists that share a leader end up in the same candidate group, so their cost is divided by the
    square of their count. This steers a near-duplicate to the centre of its own cluster rather than
    to many groups it only overlaps with by chance.
    """
    probe_levels_expr = (
        "if(is_whole, array((1, TRUE, n_whole - 1), (2, FALSE, n_deleted + 0)),"
        " array((2, TRUE, n_whole + 0)))"
    )
    passthrough_cols = ("doc_id", "surplus", "segment", "signature", "leader")
    probe_options_df = postings_df.where("surplus IS NOT NULL").selectExpr(
        *passthrough_cols, f"inline({probe_levels_expr}) AS (level, is_whole, length)"
    )
    lists_per_leader_expr = "count_if(length > 0) OVER (PARTITION BY doc_id, leader)"
    segment_window = "PARTITION BY doc_id, segment ORDER BY level"
    cost_desc_window = "PARTITION BY doc_id ORDER BY cost DESC, level DESC, segment"
    return (
        probe_options_df.repartition("doc_id")
        .selectExpr(
            "*", f"length / pow(greatest({lists_per_leader_expr}, 1), 2) AS discounted"
        )
        # The cost is cumulative, so a segment's level 2 is always skipped before its level 1.
        .selectExpr("*", f"sum(discounted) OVER ({segment_window}) AS cost")
        .selectExpr("*", f"dense_rank() OVER ({cost_desc_window}) AS place")
        .where("place > surplus AND length > 0")
        .select("doc_id", "signature", "is_whole", "leader")
    )
