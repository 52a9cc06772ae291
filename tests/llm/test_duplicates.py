"""Tests comparing both similarity joins and their connected components with brute-force results."""

import random
import re
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from comeback.llm.duplicates import candidates
from comeback.llm.duplicates.cells import assign_cells
from comeback.llm.duplicates.components import connected_components
from comeback.llm.duplicates.jaccard import drop_near_duplicates, cluster_texts
from comeback.llm.duplicates.partition import PartitionScheme
from comeback.llm.duplicates.shingles import hash_shingles, encode_shingles
from comeback.llm.duplicates.vectors import mark_duplicate_vectors, cluster_vectors
from comeback.session import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_edge_case_rows,
    make_words,
)
from tests.support import assert_same_rows

VECTOR_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def reference_connected_components(nodes, edges):
    components = {n: {n} for n in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {n: min(component) for n, component in components.items()}


def shingle_set(text, width):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width, 0) + bool(words))
    }


def reference_similar_pairs(texts, width, threshold):
    sets = {n: shingle_set(text, width) for n, text in texts.items()}
    pairs = combinations([n for n in sets if sets[n]], 2)
    overlaps = ((a, b, len(sets[a] & sets[b])) for a, b in pairs)
    similarities = (
        (a, b, Fraction(n, len(sets[a]) + len(sets[b]) - n))
        for a, b, n in overlaps
        if n
    )
    return [(a, b) for a, b, similarity in similarities if similarity >= threshold]


def make_near_duplicate_texts(seed):
    """Generate varied-length texts straddling the thresholds, a chain, and a shared prefix."""
    rng, texts = random.Random(seed), []
    for group_id, length in enumerate(
        [1, 2, 4, 7, 11, 12, 14, 22, 35, 56, 90, 140, 230, 370]
    ):
        for _ in range(90 if length == 90 else 12):
            words = make_words(group_id, length)[
                rng.choice([0, 0, 1, length // 10, length // 5]) :
            ]
            for _ in range(rng.randint(0, length // 30)):
                words[rng.randrange(len(words))] = rng.choice(["x", "Y", "y"])
            texts.append(rng.choice([" ", "\n "]).join(words))
    texts += [" ".join(make_words(100, 400)[n : n + 100]) for n in range(0, 150, 5)]
    texts += [" ".join(make_words(101, 80) + make_words(200 + n, n)) for n in range(40)]
    return dict(zip(rng.sample(range(100, 10_000), len(texts)), texts, strict=True))


@pytest.mark.parametrize("make_sets", [hash_shingles, encode_shingles])
@pytest.mark.parametrize("width", [1, 3, 5])
def test_shingle_overlaps_match_python_reference(make_sets, width):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b",
        "A\tb ",
        "b a",
        "a b c",
        "a b a b a b a b",
        "Ä b",
        "ä b",
        "ab",
    ]
    actual = [set(shingles.tolist()) for shingles in make_sets(pa.array(texts), width)]
    expected = [shingle_set(text, width) for text in texts]
    overlaps = [[len(a & b) for a in sets for b in sets] for sets in (actual, expected)]
    assert overlaps[0] == overlaps[1]


@pytest.mark.parametrize(
    ("width", "threshold"), [(1, Fraction(1, 2)), (3, Fraction(9, 10))]
)
def test_every_similar_pair_shares_a_candidate_group(spark, width, threshold):
    texts = make_near_duplicate_texts(width) | {
        -n: " ".join(f"{n}.{i}" for i in range(300)) for n in range(20)
    }
    docs = make_documents_df(spark, texts.items()).select("doc_id", "text")
    scheme = PartitionScheme(threshold)
    candidate_docs = candidates.filter_candidates(
        candidates.build_sketches(docs, scheme, width)
    )
    members = candidates.build_candidate_groups(
        docs.join(candidate_docs, "doc_id"), scheme, width
    ).collect()
    leaders = {
        n: {row.leader: row.probes for row in members if row.doc_id == n} for n in texts
    }
    for a, b in reference_similar_pairs(texts, width, threshold):
        assert any(
            leaders[a][n] or leaders[b][n]
            for n in leaders[a].keys() & leaders[b].keys()
        )
    assert width == 1 or candidate_docs.filter("doc_id <= 0").isEmpty()


def test_text_clusters_match_brute_force_with_small_chunks(spark):
    rows = [
        *make_near_duplicate_texts(5).items(),
        *make_edge_case_rows(),
        (98, " "),
        (99, " "),
    ]
    texts = {n: text for n, text in rows if n is not None}
    components = reference_connected_components(
        texts, reference_similar_pairs(texts, 5, Fraction(4, 5))
    )
    docs = make_documents_df(spark, rows, ["size", "leader", "node", "digest", "count"])
    expected = [
        (n, len(shingle_set(text, 5)), components[n]) for n, text in texts.items()
    ]
    assert_same_rows(cluster_texts(docs, chunk_bytes=12_000), expected)


def test_compares_all_distinct_texts_with_same_id(spark):
    a, b, c = (" ".join(make_words(n, 100)) for n in range(3))
    rows = [
        (1, a),
        (1, a),
        (1, b),
        (2, f"{a} x"),
        (3, f"{b} x"),
        (3, c),
        (3, f"{c} x"),
        (None, a),
    ]
    deduplicated = drop_near_duplicates(
        make_documents_df(spark, rows, ["variant", "row_key"])
    ).collect()
    actual = [(row.doc_id, row.text.removesuffix(" x")) for row in deduplicated]
    assert len(actual) == 4 and set(actual) == {(1, a), (1, b), (3, c), (None, a)}


def test_compares_all_distinct_vectors_with_same_id(spark):
    east = [1.0, 0.0]
    north = [0.0, 1.0]
    west = [-1.0, 0.0]
    rows = [
        (1, east),
        (1, east),
        (1, north),
        (2, east),
        (3, north),
        (4, west),
        (4, [-1.0, 0.1]),
    ]
    expected = [*[(1, 1, 1, True)] * 2, (2, 1, 1, False), (3, 1, 1, False)]
    expected += [(4, 1, 4, True), (4, 1, 4, False)]
    assert_same_rows(
        mark_duplicate_vectors(create_local_df(spark, rows, VECTOR_SCHEMA)), expected
    )


def test_connected_components_of_path_and_star_graphs(spark):
    random_nodes = random.Random(1).sample(range(1000, 2000), 40)
    star_edges = [(n, 999) for n in range(100, 900)]
    edges = [*pairwise(range(30)), *pairwise(random_nodes), *star_edges, (-1, -1)]
    actual = connected_components(
        create_local_df(spark, edges * 2, "node BIGINT, root BIGINT")
    )
    nodes = {node for edge in edges[:-1] for node in edge}
    assert_same_rows(actual, reference_connected_components(nodes, edges[:-1]).items())


def test_vector_clusters_match_brute_force(spark):
    rng = np.random.default_rng(1)
    dense_cluster = rng.normal([3, 0, 0, 0, 1], 0.35, (250, 5))
    threshold_pair = [[-1, 0, 0, 0, 0], [-19, 5, 3, 2, 1]]
    duplicates = [*[dense_cluster[0]] * 30, dense_cluster[1] * 4]
    matrix = np.r_[rng.normal(size=(300, 5)), dense_cluster, duplicates, threshold_pair]
    norms = np.linalg.norm(matrix, axis=1)
    adjacency = matrix @ matrix.T / np.outer(norms, norms) >= 0.95
    components = reference_connected_components(
        range(len(matrix)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (n, int(is_similar.sum()) - 1, components[n])
        for n, is_similar in enumerate(adjacency)
    ]
    assert adjacency[-1, -2]

    invalid_vectors = [
        None,
        [],
        [0] * 5,
        [1, None, 0, 0, 0],
        [np.nan] * 5,
        [np.inf, 0, 0, 0, 0],
    ] * 2
    edge_case_rows = [
        (-3, [1e300, 0]),
        (-2, [1e-300, 0]),
        (-1, [3, 0, 0, 0, 1, 0]),
        (None, [1, 0]),
    ]
    valid_rows = list(enumerate(matrix.tolist()))
    rows = [
        *valid_rows,
        valid_rows[7],
        *enumerate(invalid_vectors, 1000),
        *edge_case_rows,
    ]
    expected += [
        (-3, 1, -3),
        (-2, 1, -3),
        (-1, 0, -1),
        *((n, 0, n) for n in range(1000, 1012)),
    ]
    vectors = create_local_df(spark, rows, VECTOR_SCHEMA).selectExpr(
        "*", "1 AS cell", "2 AS digest"
    )
    assert_same_rows(cluster_vectors(vectors, chunk_rows=16, max_pivots=12), expected)


def test_vectors_do_not_probe_cells_of_distant_clusters(spark):
    rng = np.random.default_rng(2)
    matrix = np.repeat(np.eye(16)[:4], 100, axis=0) + rng.normal(0, 0.05, (400, 16))
    points = create_local_df(spark, list(enumerate(matrix.tolist())), VECTOR_SCHEMA)
    assignments = assign_cells(
        points.withColumnRenamed("vec_id", "node"), 0.95, 32
    ).collect()
    cluster_by_cell = {row.cell: row.node // 100 for row in assignments}
    assert all(
        cluster_by_cell[cell] == row.node // 100
        for row in assignments
        for cell in row.hosts
    )


def test_cluster_vectors_handles_empty_input(spark):
    assert cluster_vectors(create_local_df(spark, [], VECTOR_SCHEMA)).isEmpty()
