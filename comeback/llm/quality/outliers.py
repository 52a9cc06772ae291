"""Quality filtering without hand-tuned thresholds: drop documents that are outliers for their source."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from comeback.llm.inputs import repartition_if_small
from comeback.llm.quality import mcd
from comeback.llm.quality.statistics import with_text_counts
from comeback.llm.selection import anti_join
from comeback.llm.staging import materialize
from comeback.operators.joins import broadcast_if_small, lookup_join

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# Feature expressions, transformed to be roughly normal on typical text, and their minimum spread.
# Prose often has no symbols or repeats at all, so the floor keeps a few from marking it an outlier.
STATISTICS = {
    "ln(word_chars / n_words)": 0.08,
    "sqrt(n_symbols / word_chars)": 0.04,
    "sqrt(n_capitals / word_chars)": 0.06,
    # Odds are unbounded, unlike proportions. Neither denominator is 0 once the base rules pass.
    "sqrt(n_dup_lines / (n_lines - n_dup_lines))": 0.2,
    "sqrt(n_repeat_words / (n_words - n_repeat_words))": 0.2,
    # Word repetition. On a log scale, the type-token ratio is largely independent of text length.
    "ln(n_words) / ln(1 + n_distinct_words)": 0.04,
}

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_OWN_SCOPE = "array(lang, source)"
_SCOPES = f"explode(array({_OWN_SCOPE}, array(lang), array())) AS scope"
_ROW_KEY = "struct(doc_id, xxhash64(text, lang, source) AS content) AS row_key"


def flag_outliers(
    docs_df: DataFrame, support: float = 0.75, tail: float = 1e-5, min_peers: int = 50
) -> DataFrame:
    """Return one row per document with its counts, `base_failed`, `kept` and Mahalanobis `distance`.

    The base rules reject texts with fewer than 20 words, or with over 30% of their words in
    repeated n-grams. The remaining documents are scored against a robust estimate (`mcd`) for their
    language and source, fitted on the `support` fraction of that group's deduplicated feature
    vectors. A document is rejected if the chi-square tail probability of its squared distance is
    below `tail`. A source with fewer than `min_peers` documents falls back to the language-level
    estimate, then to the corpus-level one. If no estimate is available, the document is kept.

    Null and empty texts fail the base rules. Long texts are not truncated. A null language or
    source forms its own group. Rows with a null or duplicate id are scored like any other. Empty
    input gives empty output, and other columns are ignored.
    """
    if not 0.5 <= support < 1:
        raise ValueError("The support must be at least 0.5 and below 1")
    base_failed_sql = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    keyed_df = docs_df.selectExpr(
        "doc_id", _ROW_KEY, "STRING(lang) AS lang", "STRING(source) AS source", "text"
    )
    count_columns = ("n_capitals", "n_lines", "n_distinct_words", *_COUNT_COLUMNS)
    staged_columns = ("doc_id", "row_key", "lang", "source", *count_columns)
    features_df = materialize(
        with_text_counts(repartition_if_small(keyed_df)).select(*staged_columns)
    ).selectExpr(
        "*",
        f"{base_failed_sql} AS base_failed",
        f"if({base_failed_sql}, NULL, array({', '.join(STATISTICS)})) AS x",
    )
    points_df = materialize(
        features_df.filter("NOT base_failed").select("lang", "source", "x").distinct()
    )
    estimates_df = mcd.fit(
        points_df.selectExpr(_SCOPES, "x"), list(STATISTICS.values()), support
    )

    eligible_estimates_df = broadcast_if_small(estimates_df.filter(f"n >= {min_peers}"))
    source_scopes_df = (
        points_df.select("lang", "source")
        .distinct()
        .selectExpr(f"{_OWN_SCOPE} AS own", _SCOPES)
    )
    source_estimates_df = (
        lookup_join(source_scopes_df, eligible_estimates_df, ["scope"], "inner")
        .groupBy("own")
        .agg(expr("max_by(struct(center, precision), size(scope)) AS estimate"))
        .select("own", "estimate.*")
    )
    scoped_df = features_df.selectExpr("*", f"{_OWN_SCOPE} AS own")
    cutoff = mcd.chi_square_quantile(1 - tail, len(STATISTICS))
    return (
        lookup_join(
            scoped_df, broadcast_if_small(materialize(source_estimates_df)), ["own"]
        )
        .selectExpr("*", f"{mcd.squared_mahalanobis(len(STATISTICS))} AS squared")
        .selectExpr(
            "doc_id",
            *_COUNT_COLUMNS,
            "base_failed",
            f"NOT base_failed AND coalesce(squared <= {cutoff}D, TRUE) AS kept",
            "sqrt(abs(squared)) AS distance",
            "row_key",
        )
    )


def drop_outliers(docs_df: DataFrame, **options) -> DataFrame:
    """Return the rows that `flag_outliers` marks as kept, with all their original columns."""
    rejected_keys_df = (
        flag_outliers(docs_df, **options)
        .filter("NOT kept")
        .select("row_key")
        .distinct()
    )
    keyed_df = docs_df.selectExpr("struct(*) AS document", _ROW_KEY)
    return anti_join(keyed_df, rejected_keys_df).select("document.*")
