"""Learn toxic-versus-clean log-odds for words and word stems from labelled documents.

A term is either a whole word, marked by a trailing space, or a word prefix, which generalizes to
word forms not seen in training.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from comeback.llm.arrays import Batches, RaggedArray, slice_batches
from comeback.llm.staging import materialize

STEM_LENGTHS = range(3, 11)
# Minimum log-likelihood ratio (against chance) and log-odds for a term to enter the lexicon.
MIN_EVIDENCE = 12.0
MIN_LOG_ODDS = 2.0
# Dirichlet prior: pseudocounts added to each term, split in proportion to class size.
PRIOR_COUNT = 2.0

_IS_WORD_BYTE = np.array([byte >= 128 or chr(byte).isalnum() for byte in range(256)])


class TokenizedBatch(NamedTuple):
    """A batch's word forms, each word's form index and byte span, and each text's word offsets."""

    forms: pa.Array
    form_of_word: np.ndarray
    byte_spans: np.ndarray
    text_offsets: np.ndarray


def tokenize(texts: pa.Array) -> TokenizedBatch:
    """Split on non-alphanumeric ASCII, then lowercase each word form and strip its punctuation."""
    data, offsets = RaggedArray.of_binary(pc.binary_join_element_wise(texts, "", " "))
    in_word = _IS_WORD_BYTE[data]
    spans = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2)
    lengths = spans[:, 1] - spans[:, 0]
    words = (
        RaggedArray.of_lengths(data[in_word], lengths).to_binary().dictionary_encode()
    )
    forms = pc.utf8_lower(words.dictionary.cast(pa.string()))
    has_non_alnum = pc.invert(pc.utf8_is_alnum(forms))
    stripped = pc.replace_substring_regex(
        forms.filter(has_non_alnum), r"[^\pL\pM\pN]", ""
    )
    text_offsets = np.searchsorted(spans[:, 0], offsets)
    spans -= np.repeat(offsets[:-1], np.diff(text_offsets))[:, np.newaxis]
    forms = pc.replace_with_mask(forms, has_non_alnum, stripped)
    return TokenizedBatch(forms, words.indices.to_numpy(), spans, text_offsets)


@dataclass(frozen=True)
class Lexicon:
    """Positive log-odds for each term, and a negative default for all other words."""

    terms: dict[str, float]
    other_words: float

    def log_odds(self, forms: pa.Array) -> np.ndarray:
        """Return the log-odds of each word form, using a longest-prefix match against the terms."""
        scores = np.full(len(forms), self.other_words)
        min_length = STEM_LENGTHS[0]
        terminated = pc.binary_join_element_wise(forms, "", " ")
        term_prefixes = pa.array(
            {term[:min_length] for term in self.terms}, pa.string()
        )
        may_match = pc.is_in(
            pc.utf8_slice_codeunits(terminated, 0, min_length), term_prefixes
        )
        form_indices, terminated = np.flatnonzero(may_match), terminated.filter(
            may_match
        )
        terms = pa.array(list(self.terms), pa.string())
        values = np.array(list(self.terms.values()))
        for prefixes in (
            *(pc.utf8_slice_codeunits(terminated, 0, n) for n in STEM_LENGTHS),
            terminated,
        ):
            term_indices = pc.index_in(prefixes, terms).fill_null(-1).to_numpy()
            scores[form_indices[term_indices >= 0]] = values[
                term_indices[term_indices >= 0]
            ]
        return scores


def learn_lexicons(sample_df: DataFrame, n_folds: int, max_terms: int) -> list[Lexicon]:
    """Return one lexicon per held-out fold, followed by one trained on all folds.

    Expects `text`, `label` and `fold` columns. Counts are document frequencies, so a page that
    repeats a phrase cannot make it toxic. Spark counts all terms, and at most `max_terms` of those
    associated with toxic text are collected to the driver.
    """
    count_cols = [f"n{label}_{fold}" for label in (0, 1) for fold in range(n_folds)]
    sum_exprs = [F.sum(name).alias(name) for name in count_cols]
    pivot_exprs = [
        expr(f"sum(if(cell = {i}, n, 0)) AS {name}")
        for i, name in enumerate(count_cols)
    ]
    word_counts_df = materialize(
        _word_counts(sample_df, n_folds).groupBy("word").agg(*pivot_exprs)
    )
    totals = np.array([n or 0 for n in word_counts_df.agg(*sum_exprs).first()]).reshape(
        2, n_folds
    )

    stems_sql = f"transform(sequence({STEM_LENGTHS[0]}, {STEM_LENGTHS[-1]}), n -> left(word || ' ', n))"
    clean_sql, toxic_sql = (
        " + ".join(count_cols[label * n_folds :][:n_folds]) for label in (0, 1)
    )
    toxic_prior = (totals[1].sum() + 1) / (totals.sum() + 2)
    lift_sql = f"({toxic_sql}) / ({toxic_prior}D * ({clean_sql} + {toxic_sql}))"
    candidates = (
        word_counts_df.selectExpr(
            f"explode(array_union({stems_sql}, array(word || ' '))) AS term",
            *count_cols,
        )
        .groupBy("term")
        .agg(*sum_exprs)
        .selectExpr("*", f"({toxic_sql}) * ln({lift_sql}) AS most_evidence")
        .filter(f"most_evidence >= {MIN_EVIDENCE}D")
        .orderBy(desc("most_evidence"), "term")
        .limit(max_terms)
        .toArrow()
    )
    terms = candidates["term"].to_pylist()
    counts = np.array([candidates[name].to_numpy() for name in count_cols]).T.reshape(
        -1, 2, n_folds
    )
    train_masks = 1 - np.eye(n_folds + 1, n_folds, dtype=np.int64)
    return [_select_terms(terms, counts @ mask, totals @ mask) for mask in train_masks]


def _word_counts(sample_df: DataFrame, n_folds: int) -> DataFrame:
    """Count documents (`n`) per `word` and label-fold `cell`, pre-aggregated within each slice."""

    def count_words(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            tokens = tokenize(batch["text"])
            forms = tokens.forms.dictionary_encode()
            doc_indices = np.repeat(np.arange(len(batch)), np.diff(tokens.text_offsets))
            form_ids = forms.indices.to_numpy()[tokens.form_of_word]
            doc_form_keys = pc.unique(doc_indices << 32 | form_ids).to_numpy()
            cell_form_keys = (
                batch["cell"].to_numpy()[doc_form_keys >> 32] << 32
                | doc_form_keys & 0xFFFFFFFF
            )
            keys, counts = np.unique(cell_form_keys, return_counts=True)
            words = forms.dictionary.take(keys & 0xFFFFFFFF)
            yield pa.record_batch({"word": words, "cell": keys >> 32, "n": counts})

    texts_df = sample_df.selectExpr("text", f"BIGINT(label * {n_folds} + fold) AS cell")
    return texts_df.mapInArrow(count_words, "word STRING, cell BIGINT, n BIGINT")


def _select_terms(terms: list[str], counts: np.ndarray, totals: np.ndarray) -> Lexicon:
    """Greedily select terms by descending log-likelihood ratio.

    A stem's counts exclude the longer, already selected terms that start with it.
    """
    totals = totals + 1.0
    class_priors = totals / totals.sum()
    selected, residual_counts = [], {}
    llr = _log_likelihood_ratio(counts, class_priors)
    for i in sorted(range(len(terms)), key=lambda i: (-llr[i], -len(terms[i]))):
        term = terms[i]
        if any(term[:length] in residual_counts for length in STEM_LENGTHS):
            continue
        longer_terms = selected[
            bisect_left(selected, term) : bisect_left(selected, term + chr(0x10FFFF))
        ]
        residual = counts[i] - sum(residual_counts[other] for other in longer_terms)
        if (
            _log_likelihood_ratio(residual, class_priors) >= MIN_EVIDENCE
            and _log_odds(residual, totals) >= MIN_LOG_ODDS
        ):
            insort(selected, term)
            residual_counts[term] = residual
    log_odds = {term: _log_odds(residual_counts[term], totals) for term in selected}
    return Lexicon(log_odds, _log_odds(totals - sum(residual_counts.values()), totals))


def _log_likelihood_ratio(counts: np.ndarray, class_priors: np.ndarray) -> np.ndarray:
    """Return the log-likelihood ratio of the clean and toxic counts against the class priors."""
    expected = np.maximum(counts.sum(axis=-1, keepdims=True), 1) * class_priors
    return (counts * np.log(np.maximum(counts, 1) / expected)).sum(axis=-1)


def _log_odds(counts: np.ndarray, totals: np.ndarray) -> float:
    clean_rate, toxic_rate = (counts + PRIOR_COUNT * totals / totals.sum()) / totals
    return float(np.log(toxic_rate / clean_rate))
