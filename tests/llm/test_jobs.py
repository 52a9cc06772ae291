"""Tests that check jobs on sample data against reference SQL or held-out labels."""

import zlib

import pytest

from comeback.llm import jobs
from comeback.llm.inputs import read_table
from tests.support import assert_matches_reference_sql


@pytest.mark.parametrize(
    ("job", "definition"),
    [
        (jobs.archive_pages, "archived_pages"),
        (jobs.group_similar_texts, "similar_text_groups"),
    ],
)
def test_job_matches_reference_sql(spark, medium_shop, job, definition):
    assert_matches_reference_sql(job(spark, medium_shop), definition, medium_shop)


@pytest.mark.parametrize(
    ("job", "label", "rare_class", "n_folds", "fold"),
    [
        (jobs.classify_quality, "quality", 0, 5, 0),
        (jobs.classify_toxicity, "toxic", 1, 4, 2),
    ],
)
def test_classifier_meets_minority_class_f1_on_held_out_rows(
    spark, medium_shop, job, label, rare_class, n_folds, fold
):
    labels = read_table(spark, medium_shop, "labels")
    results = job(spark, medium_shop).join(labels, "doc_id", "left").toPandas()
    assert len(results) == read_table(spark, medium_shop, "documents").count()
    assert list(results.held_out) == [
        zlib.crc32(b"%d" % n) % n_folds == fold for n in results.doc_id
    ]
    assert (
        results.score.between(0, 1).all()
        and (results.predicted == (results.score >= 0.3)).all()
    )
    held_out = results[results.held_out & results[label].notna()]
    predicted_rare = held_out.predicted == rare_class
    is_rare = held_out[label] == rare_class
    assert (
        2 * (predicted_rare & is_rare).sum() / (predicted_rare.sum() + is_rare.sum())
        >= 0.75
    )
