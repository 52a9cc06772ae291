"""Detect toxic passages and estimate the probability that a document is toxic.

Averaging over a long text would dilute a single abusive paragraph. Instead, each text is scored
only on the segments with the highest toxic-versus-clean log-odds.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import min_by, struct, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from comeback.llm.arrays import Batches, slice_batches
from comeback.llm.inputs import select_id_and_text, repartition_if_small
from comeback.llm.labels import MAX_TRAINING_ROWS, sample_training_data
from comeback.llm.staging import materialize
from comeback.llm.toxicity.lexicon import (
    Lexicon,
    TokenizedBatch,
    learn_lexicons,
    tokenize,
)
from comeback.llm.toxicity.segments import GumbelDistribution, Segment, maximal_segments

_N_FOLDS = 5
_PASSAGE_FIELDS = {
    "start": pa.int64(),
    "end": pa.int64(),
    "log_odds": pa.float64(),
    "p": pa.float64(),
}
_SCAN_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "score": pa.float64(),
        "passages": pa.list_(pa.struct(_PASSAGE_FIELDS)),
    }
)


@dataclass(frozen=True)
class ToxicityModel:
    """Word log-odds, the null distribution of segment scores, and Platt scaling coefficients."""

    lexicon: Lexicon
    law: GumbelDistribution
    curve: tuple[float, float]

    def probability(self, surprisals: np.ndarray) -> np.ndarray:
        """Convert each text's surprisal to a calibrated probability of being toxic (label 1)."""
        return _sigmoid(_calibration_features(surprisals) @ self.curve)


def train_toxicity_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    max_terms: int = 50_000,
) -> ToxicityModel:
    """Train on `labels_df.toxic`, using at most `max_rows` documents and `max_terms` terms.

    The null distribution and calibration are fitted to out-of-fold scores, to match inference on
    unseen documents. A model trained without toxic examples never detects a passage.
    """
    sample_df = _deduplicate_by_minhash(
        sample_training_data(docs_df, labels_df, "toxic", max_rows)
    )
    sample_df = repartition_if_small(
        materialize(
            sample_df.selectExpr("*", f"pmod(hash(doc_id), {_N_FOLDS}) AS fold")
        )
    )
    *fold_lexicons, lexicon = learn_lexicons(sample_df, _N_FOLDS, max_terms)
    oof_scores = (
        _out_of_fold_scores(sample_df, fold_lexicons).toArrow().sort_by("doc_id")
    )
    clean_docs = oof_scores.filter(pc.field("label") == 0)
    null_dist = GumbelDistribution.fit(
        np.array(pc.list_flatten(clean_docs["scores"]).to_pylist()),
        sum(clean_docs["n_words"].to_pylist()),
    )
    rows = oof_scores.to_pylist()
    surprisals = np.array(
        [null_dist.surprise(row["scores"], row["n_words"]) for row in rows]
    )
    return ToxicityModel(
        lexicon,
        null_dist,
        _fit_platt_scaling(surprisals, oof_scores["label"].to_numpy()),
    )


def scan_for_toxicity(
    docs_df: DataFrame, model: ToxicityModel, max_p_value: float = 0.05
) -> DataFrame:
    """Return `doc_id`, `score` and `passages` for every row. Scoring requires no shuffle.

    Passages are all segments whose p-value `p`, relative to clean text of the same length, is at
    most `max_p_value`. Each has its `log_odds` and zero-based `start` and `end` code point offsets
    for slicing the text.

    Null and empty texts get no passages and the lowest score. Long texts are not truncated. Null
    and duplicate ids pass through, empty input gives empty output, and other columns are ignored.
    """

    def scan_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            tokens = tokenize(batch["text"])
            n_words = np.diff(tokens.text_offsets).tolist()
            surprisals = np.zeros(len(batch))
            passages = [[] for _ in n_words]
            for i, segments in _find_segments(tokens, model.lexicon):
                surprisals[i] = model.law.surprise(
                    [segment.score for segment in segments], n_words[i]
                )
                data = np.frombuffer(batch["text"][i].as_buffer(), np.uint8)
                char_offsets = np.flatnonzero(data & 0xC0 != 0x80)
                for first, last, score in segments:
                    if (p_value := model.law.p_value(score, n_words[i])) <= max_p_value:
                        span = tokens.byte_spans[first, 0], tokens.byte_spans[last, 1]
                        passages[i].append(
                            (*np.searchsorted(char_offsets, span), score, p_value)
                        )
            columns = [batch["doc_id"], model.probability(surprisals), passages]
            yield pa.record_batch(columns, schema=_SCAN_SCHEMA)

    return repartition_if_small(select_id_and_text(docs_df)).mapInArrow(
        scan_batches, from_arrow_schema(_SCAN_SCHEMA)
    )


def _find_segments(
    tokens: TokenizedBatch, lexicon: Lexicon
) -> Iterator[tuple[int, list[Segment]]]:
    """Yield `(doc_index, segments)` for each text with segments. Word positions are batch-wide."""
    scores = lexicon.log_odds(tokens.forms)[tokens.form_of_word]
    hit_positions = np.flatnonzero(scores > 0)
    doc_indices = np.searchsorted(tokens.text_offsets, hit_positions, side="right") - 1
    hits = zip(
        doc_indices.tolist(),
        hit_positions.tolist(),
        scores[hit_positions].tolist(),
        strict=True,
    )
    for doc_index, doc_hits in groupby(hits, key=lambda hit: hit[0]):
        positives, total, prev_pos = [], 0.0, None
        for _, pos, score in doc_hits:
            total += (
                0 if prev_pos is None else (pos - prev_pos - 1) * lexicon.other_words
            )
            positives.append((pos, total, total + score))
            total, prev_pos = total + score, pos
        yield doc_index, maximal_segments(positives)


def _deduplicate_by_minhash(sample_df: DataFrame) -> DataFrame:
    """Keep one document per label and MinHash, so that near-duplicates do not bias the lexicon."""
    minhash_sql = (
        "array_min(transform(words, (word, i) -> xxhash64(slice(words, i + 1, 5))))"
    )
    sketch_sql = (
        rf"transform(array(split(text, r'\s+')), words -> {minhash_sql})[0] AS sketch"
    )
    representative = min_by(struct("doc_id", "text"), xxhash64("doc_id", "text")).alias(
        "first"
    )
    hashed_df = sample_df.selectExpr("*", sketch_sql)
    return (
        hashed_df.groupBy("label", "sketch")
        .agg(representative)
        .select("label", "first.*")
    )


def _out_of_fold_scores(sample_df: DataFrame, lexicons: list[Lexicon]) -> DataFrame:
    def score_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            for fold, lexicon in enumerate(lexicons):
                fold_batch = batch.filter(pc.equal(batch["fold"], fold))
                tokens = tokenize(fold_batch["text"])
                segments_by_doc = dict(_find_segments(tokens, lexicon))
                scores = [
                    [segment.score for segment in segments_by_doc.get(i, ())]
                    for i in range(len(fold_batch))
                ]
                fold_batch = fold_batch.select(["doc_id", "label"])
                fold_batch = fold_batch.append_column(
                    "n_words", pa.array(np.diff(tokens.text_offsets))
                )
                yield fold_batch.append_column(
                    "scores", pa.array(scores, pa.list_(pa.float64()))
                )

    schema = "doc_id BIGINT, label INT, n_words BIGINT, scores ARRAY<DOUBLE>"
    return sample_df.mapInArrow(score_batches, schema)


def _fit_platt_scaling(
    surprisals: np.ndarray, labels: np.ndarray
) -> tuple[float, float]:
    """Fit Platt scaling. Smoothed targets keep the coefficients finite for separable classes."""
    n_toxic = labels.sum()
    n_clean = len(labels) - labels.sum()
    targets = np.where(labels == 1, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))
    # Add one pseudo-observation with no segments so the fit is defined even without any labels.
    features = _calibration_features(np.append(surprisals, 0))
    targets = np.append(targets, 0.1)
    coefficients = np.zeros(2)
    for _ in range(100):
        predictions = _sigmoid(features @ coefficients)
        hessian = features.T * (predictions * (1 - predictions)) @ features + np.eye(2)
        coefficients -= np.linalg.solve(hessian, features.T @ (predictions - targets))
    return tuple(coefficients.tolist())


def _calibration_features(surprisals: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(surprisals)), np.log1p(surprisals)])


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
