"""End-to-end pipeline tests on a synthetic corpus that exercises every stage."""

import numpy as np

import corpus_pipeline
from comeback.llm.tokens.memo import TOKEN_ID_DTYPE
from comeback.session import create_local_df
from comeback.sources.workspace import stage_as_parquet
from tests.llm.corpora import make_documents_df, make_junk_text, make_prose, make_words
from tests.support import assert_same_rows


def write_corpus(spark, data_dir, rows, labels):
    docs_df = make_documents_df(
        spark, rows, ["score", "kept", "document", "component_id", "row_key", "ids"]
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    labels = create_local_df(spark, labels, "doc_id BIGINT, quality INT")
    labels.write.parquet(f"{data_dir}/labels.parquet")
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def test_stages_drop_expected_documents_and_pack_the_rest(spark, tmp_path, ids_of):
    clean = [
        *((n, make_prose(n, 100 + n)) for n in range(120)),
        (None, make_prose(500, 5000), None, None),
    ]
    junk = [
        *((n, make_junk_text(n)) for n in range(200, 209)),
        (209, None),
        (210, ""),
        (None, "short"),
    ]
    # Word lists pass the rule-based filter, but are labelled as low quality.
    word_lists = [(n, " ".join(make_words(n, 150))) for n in range(300, 320)]
    duplicates = [clean[0], (400, clean[1][1]), (401, f"{clean[2][1]} One more.")]
    labels = [(row[0], 1) for row in clean] + [(row[0], 0) for row in junk + word_lists]
    docs_df = raw_df = write_corpus(
        spark, tmp_path, clean + junk + word_lists + duplicates, labels
    )

    *filters, (_, pack) = corpus_pipeline.STAGES
    expected_by_stage = [clean + word_lists + duplicates, clean + duplicates, clean]
    for (_, apply_filter), expected in zip(filters, expected_by_stage, strict=True):
        docs_df = stage_as_parquet(apply_filter(spark, docs_df, str(tmp_path)))
        assert docs_df.dtypes == raw_df.dtypes
        assert_same_rows(
            docs_df.select("doc_id", "text"), [row[:2] for row in expected]
        )

    token_ids_by_doc = {}
    for piece in pack(spark, docs_df, str(tmp_path)).orderBy("start").collect():
        token_ids_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, TOKEN_ID_DTYPE).tolist()
        )
    assert token_ids_by_doc == {row[0]: [*ids_of(row[1]), 1] for row in clean}


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
