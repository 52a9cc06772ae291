"""Rule-based document quality scoring that uses only text statistics as features."""

from pyspark.sql import DataFrame

from comeback.llm.inputs import select_id_and_text, repartition_if_small
from comeback.llm.labels import MAX_TRAINING_ROWS, sample_training_data
from comeback.llm.quality.rules import RuleEnsemble, fit_rules
from comeback.llm.quality.statistics import with_text_counts

# Each feature is a (numerator, denominator) ratio of counts, and is 0 for a text with no words.
RATIOS = {
    "length": ("n_words", "1"),
    "word_length": ("word_chars", "n_words"),
    "line_length": ("n_words", "n_lines"),
    "distinct_share": ("n_distinct_words", "n_words"),
    "vocabulary_growth": ("ln(1 + n_distinct_words)", "ln(1 + n_words)"),
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "stop_rate": ("n_stops", "n_words"),
    "exclamation_rate": ("n_exclamations", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
}


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS, **options
) -> RuleEnsemble:
    """Fit rules to `labels.quality` on at most `max_rows` labelled documents; see `fit_rules`."""
    sample = sample_training_data(docs, labels, "quality", max_rows).select(
        "label", "text"
    )
    return fit_rules(_with_statistics(sample, "label"), **options)


def score_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Return `doc_id` and `score`, the probability of good quality, for every row.

    Scoring itself needs no shuffle. Null text is scored as empty text, whose features are all 0.
    Long texts are not truncated. Null and duplicate IDs pass through, empty input gives empty
    output, and extra columns are ignored.
    """
    features = _with_statistics(
        repartition_if_small(select_id_and_text(docs)), "doc_id"
    )
    return features.select("doc_id", model.probability().alias("score"))


def drop_low_quality(
    docs: DataFrame, model: RuleEnsemble, min_score: float
) -> DataFrame:
    """Return the rows that score at least `min_score`, preserving all columns."""
    nested = repartition_if_small(docs).selectExpr("struct(*) AS document", "text")
    features = _with_statistics(nested, "document")
    scored = features.select("document", model.probability().alias("score"))
    # Avoid a filter: predicate pushdown would recompute the features once per condition.
    return scored.selectExpr(
        f"inline(if(score >= {min_score}D, array(document), array()))"
    )


def _with_statistics(df: DataFrame, passthrough_column: str) -> DataFrame:
    ratios = (
        f"coalesce(try_divide({num}, {denom}), 0D) AS {name}"
        for name, (num, denom) in RATIOS.items()
    )
    return with_text_counts(df).selectExpr(passthrough_column, *ratios)
