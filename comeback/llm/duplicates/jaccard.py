"""Near-duplicate text detection by exact Jaccard join on word shingles, with no false negatives."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import sha2, unhex

from comeback.functions import exprs
from comeback.llm.duplicates import candidates
from comeback.llm.duplicates.components import connected_components
from comeback.llm.duplicates.partition import PartitionScheme
from comeback.llm.duplicates.row_keys import cluster_rows, content_digest
from comeback.llm.duplicates.verification import verify_candidates
from comeback.llm.inputs import select_id_and_text, repartition_if_small
from comeback.llm.selection import deduplicate_rows, anti_join
from comeback.llm.staging import broadcast_if_small, materialize
from comeback.operators.joins import lookup_join


def cluster_texts(
    docs_df: DataFrame, width: int = 5, threshold: float = 0.8, chunk_bytes: int = 2**20
) -> DataFrame:
    """Cluster near-duplicate texts, returning `doc_id`, `n_shingles` and `component_id`.

    `component_id` is the smallest id in the document's connected component. Two texts match if
    their sets of `width`-word shingles (see `shingles`) have a Jaccard similarity of at least
    `threshold`, using exact arithmetic. Exact duplicates are collapsed before comparison.
    `candidates` then finds possible matches, and `verification` compares them in tiles holding
    about twice `chunk_bytes` of text.

    Null texts and texts without words have no shingles and match nothing. Long texts are not
    truncated. Rows with a null id are dropped. Rows with the same id and text are deduplicated;
    different texts that share an id each get a row. Empty input gives empty output, and other
    columns are ignored.
    """
    return _grouped(docs_df, width, threshold, chunk_bytes).drop("kept", "variant")


def drop_near_duplicates(
    docs_df: DataFrame, width: int = 5, threshold: float = 0.8, chunk_bytes: int = 2**20
) -> DataFrame:
    """Keep one row with the smallest id per `cluster_texts` cluster, plus all rows with a null id."""
    clustered_df = _grouped(docs_df, width, threshold, chunk_bytes)
    duplicates_df = clustered_df.filter("NOT kept").drop(
        "n_shingles", "component_id", "kept"
    )
    nested_df = docs_df.selectExpr(
        "BIGINT(doc_id) AS doc_id",
        "coalesce(text, '') AS text",
        "struct(*) AS document",
    )
    keyed_df = deduplicate_rows(nested_df, "doc_id", "text").select(
        "*", content_digest("text")
    )
    deduplicated_df = (
        anti_join(keyed_df, materialize(duplicates_df))
        .drop("variant")
        .union(nested_df.filter("doc_id IS NULL"))
    )
    return deduplicated_df.select("document.*")


def _grouped(docs_df: DataFrame, *options) -> DataFrame:
    return cluster_rows(
        select_id_and_text(docs_df),
        "doc_id",
        "text",
        lambda df: _cluster_unique_texts(df, *options),
    )


def _cluster_unique_texts(
    texts_df: DataFrame, width: int, threshold: float, chunk_bytes: int
) -> DataFrame:
    """Implement `cluster_texts` for rows with unique ids."""
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "Shingles need at least one word, and a threshold above 0 and up to 1"
        )
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    scheme = PartitionScheme(exact_threshold)
    texts_df = repartition_if_small(texts_df)
    exact_duplicates_df = _find_exact_duplicates(texts_df)

    sketches_df = candidates.build_sketches(
        anti_join(texts_df, exact_duplicates_df.select("doc_id")), scheme, width
    )
    candidates_df = materialize(
        texts_df.join(
            broadcast_if_small(candidates.filter_candidates(sketches_df)), "doc_id"
        )
    )
    group_members_df = candidates.build_candidate_groups(candidates_df, scheme, width)
    edges_df = verify_candidates(
        group_members_df, candidates_df, exact_threshold, width, chunk_bytes
    )

    shingle_counts_df = sketches_df.selectExpr(
        "doc_id AS node", "size AS n_shingles"
    ).distinct()
    canonical_df = lookup_join(
        shingle_counts_df, broadcast_if_small(connected_components(edges_df)), ["node"]
    )
    all_docs_df = canonical_df.selectExpr("*", "node AS doc_id").unionByName(
        lookup_join(exact_duplicates_df, canonical_df, ["node"], "inner")
    )
    component_expr = (
        "if(n_shingles = 0, doc_id, coalesce(component, node)) AS component_id"
    )
    return all_docs_df.selectExpr("doc_id", "n_shingles", component_expr)


def _find_exact_duplicates(texts_df: DataFrame) -> DataFrame:
    """Map the `doc_id` of each exact duplicate to `node`, the smallest id with the same text."""
    digests_df = materialize(
        texts_df.select("doc_id", unhex(sha2("text", 256)).alias("digest"))
    )
    digest_counts_df = digests_df.groupBy("digest").agg(
        *exprs("min(doc_id) AS node", "count(*) AS n")
    )
    duplicate_digests_df = broadcast_if_small(
        digest_counts_df.filter("n > 1").drop("n")
    )
    matched_df = lookup_join(digests_df, duplicate_digests_df, ["digest"], "inner")
    return materialize(matched_df.filter("doc_id != node").drop("digest"))
