"""Match passages to licence templates by TF-IDF cosine similarity, using joins on shared terms."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, broadcast, expr, lit, posexplode, struct

from comeback.functions import exprs
from comeback.llm.staging import materialize
from comeback.operators.joins import broadcast_if_small

# Cosine similarities are rounded, so bounds on them allow this tolerance.
_EPSILON = 1e-9


class TfidfWeights(NamedTuple):
    """Template TF-IDF vectors, the IDF of each template term, and the out-of-vocabulary IDF."""

    template_vectors: DataFrame
    rarities: DataFrame
    unknown_rarity: float


def compute_template_weights(
    corpus: DataFrame, templates: Sequence[tuple[str, str]]
) -> TfidfWeights:
    """Compute TF-IDF weights for the template terms against the corpus's `text` column.

    A term's weight is 1 + ln(count), times its IDF across the corpus, times its IDF across
    licences. The corpus IDF keeps common prose from matching; the licence IDF weights a licence's
    name above boilerplate such as "licensed under". Out-of-vocabulary terms add to a passage's norm
    like an average term that appears in every licence.
    """
    entries = (
        struct(lit(spdx).alias("license"), lit(text).alias("text"))
        for spdx, text in templates
    )
    entry_array = array(*entries)
    templates_df = corpus.sparkSession.range(1).select(
        posexplode(entry_array).alias("template", "entry")
    )
    template_terms = _term_frequencies(
        templates_df.select("template", "entry.*"), "template", "license"
    )
    idf = materialize(_compute_idf(template_terms, corpus))
    oov_idf = idf.agg(avg("in_corpus")).first()[0]
    idf = broadcast_if_small(idf.select("term", "rarity"))

    template_vectors = materialize(
        template_terms.join(idf, "term").selectExpr(
            "term",
            "template",
            "license",
            "frequency * rarity AS template_weight",
            "sqrt(sum(pow(frequency * rarity, 2)) OVER (PARTITION BY template)) AS template_norm",
        )
    )
    return TfidfWeights(template_vectors, idf, oov_idf)


def select_key_terms(weights: TfidfWeights, min_cosine: float) -> list[str]:
    """Return the key terms; a passage needs at least one to reach `min_cosine` with any template.

    Takes each template's highest-weighted terms until the rest make up less than `min_cosine` of
    its norm. By the Cauchy-Schwarz inequality, that fraction is an upper bound on the cosine
    similarity of a passage that contains no key term.
    """
    window_spec = "PARTITION BY template ORDER BY template_weight, term"
    share_expr = f"sqrt(sum(pow(template_weight, 2)) OVER ({window_spec})) / template_norm AS share"
    norm_shares = weights.template_vectors.selectExpr("term", share_expr)
    key_terms = norm_shares.filter(f"share >= {min_cosine - _EPSILON}D")
    return sorted({row.term for row in key_terms.collect()})


def contains_any_term(text_expr: str, terms: Sequence[str]) -> str:
    """Build a SQL predicate that tests whether a text contains any of the terms."""
    return f"exists({_tokenize(text_expr)}, term -> {_term_in(terms)})"


def build_cosine_prefilter(weights: TfidfWeights, min_cosine: float) -> str:
    """Build a SQL predicate that keeps every `text` that can reach `min_cosine` with a template.

    Cosine similarity is at most the fraction of the passage's norm that comes from template terms.
    The predicate overestimates that fraction: IDFs are rounded up, (1 + ln(count))^2 is bounded by
    4 / e times the count, and each out-of-vocabulary term is counted only once.
    """
    idf_by_term = dict(weights.rarities.collect())
    idf_buckets = {}
    for term, idf in idf_by_term.items():
        idf_buckets.setdefault(math.ceil(idf), []).append(term)
    if not idf_buckets:
        return "FALSE"
    squared_idf_cases = " ".join(
        f"WHEN {_term_in(idf_buckets[bucket])} THEN {bucket**2}"
        for bucket in sorted(idf_buckets)
    )
    known_norm_sq = f"{4 / math.e}D * aggregate(known, 0L, (total, term) -> total + CASE {squared_idf_cases} END)"
    n_oov_terms = "(size(array_distinct(terms)) - size(array_distinct(known)))"
    min_cosine_sq = max(min_cosine - _EPSILON, 0) ** 2
    meets_bound = f"{1 - min_cosine_sq}D * {known_norm_sq} >= {min_cosine_sq * weights.unknown_rarity**2}D * {n_oov_terms}"
    known_terms = f"filter(terms, term -> {_term_in(list(idf_by_term))})"
    return f"exists(array({_tokenize('text')}), terms -> exists(array({known_terms}), known -> {meets_bound}))"


def match_templates(passages: DataFrame, weights: TfidfWeights) -> DataFrame:
    """Return the best template's `license`, `cosine` and `overlap` for each `passage` and `text`.

    `overlap` is the unnormalised dot product of the two vectors, and `n_shared` is the number of
    terms they have in common.
    """
    template_vectors, idf, oov_idf = weights
    weight_expr = f"frequency * coalesce(rarity, {oov_idf}D)"
    passage_vectors = (
        _term_frequencies(passages, "passage")
        .join(idf, "term", "left")
        .selectExpr(
            "passage",
            "term",
            f"{weight_expr} AS weight",
            f"sqrt(sum(pow({weight_expr}, 2)) OVER (PARTITION BY passage)) AS norm",
        )
    )
    # Round so that equal similarities tie regardless of floating-point summation order.
    scores = "round(overlap / (norm * template_norm), 9) AS cosine, round(overlap, 6) AS overlap"
    return (
        passage_vectors.join(broadcast_if_small(template_vectors), "term")
        .groupBy("passage", "norm", "template", "template_norm", "license")
        .agg(*exprs("sum(weight * template_weight) AS overlap", "count(*) AS n_shared"))
        .groupBy("passage")
        .agg(expr(f"max(struct({scores}, license, n_shared)) AS best"))
        .select("passage", "best.*")
    )


def _term_in(terms: Sequence[str]) -> str:
    return f"term IN ({', '.join(map(repr, terms))})" if terms else "FALSE"


def _tokenize(text_expr: str) -> str:
    """Build SQL that extracts words and decimal numbers, normalising "licence" to "license"."""
    pattern = r"r'\p{L}+|\d+(?:\.\d+)?'"
    return f"regexp_extract_all(replace(lower({text_expr}), 'licenc', 'licens'), {pattern}, 0)"


def _term_frequencies(texts: DataFrame, *keys: str) -> DataFrame:
    terms = texts.selectExpr(*keys, f"explode({_tokenize('text')}) AS term")
    return terms.groupBy(*keys, "term").agg(expr("1 + ln(count(*)) AS frequency"))


def _compute_idf(template_terms: DataFrame, corpus: DataFrame) -> DataFrame:
    """Compute smoothed IDFs for the template terms only, which bounds the broadcast size."""
    n_texts = corpus.count()
    n_licenses = template_terms.select("license").distinct().count()
    vocabulary = template_terms.groupBy("term").agg(
        *exprs("count(DISTINCT license) AS n_licenses")
    )
    doc_frequencies = (
        corpus.selectExpr(f"explode(array_distinct({_tokenize('text')})) AS term")
        .join(broadcast(vocabulary), "term", "semi")
        .groupBy("term")
        .agg(expr("count(*) AS n_texts"))
    )
    return vocabulary.join(doc_frequencies, "term", "left").selectExpr(
        "term",
        f"1 + ln({1 + n_texts} / (1 + coalesce(n_texts, 0))) AS in_corpus",
        f"in_corpus * (1 + ln({1 + n_licenses} / (1 + n_licenses))) AS rarity",
    )
