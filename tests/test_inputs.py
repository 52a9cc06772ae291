"""Test schema enforcement on read and shared directory resolution."""

import os
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, transform

from comeback.plans.exploration.reports import top_products
from comeback.plans.ingestion.loads import validate_sessions
from comeback.sources.inputs import input_path
from comeback.sources.schemas import SESSION_SCHEMA, SchemaError
from comeback.sources.sessions import read_sessions, sessions_fingerprint
from comeback.sources.workspace import get_shared_dir
from tests.shops import session, write
from tests.support import assert_matches_reference_sql


@pytest.fixture
def sessions(spark, small_shop):
    return read_sessions(spark, small_shop)


def test_field_names_are_case_insensitive_and_extra_fields_are_ignored(
    spark, sessions, small_shop, tmp_path
):
    uppercase_schema = SESSION_SCHEMA.simpleString().upper()
    renamed_df = sessions.selectExpr(
        f"CAST(struct(*) AS {uppercase_schema}) AS s"
    ).selectExpr("s.*", "1 AS x")
    renamed_df.write.parquet(input_path(tmp_path, "web_sessions"))
    assert read_sessions(spark, str(tmp_path)).schema == SESSION_SCHEMA
    assert_matches_reference_sql(
        top_products(spark, str(tmp_path)), "top_products", small_shop
    )
    violations_df = validate_sessions(spark, str(tmp_path))
    assert_matches_reference_sql(violations_df, "validate_sessions", small_shop)


def test_schema_error_lists_all_missing_or_mistyped_fields(spark, sessions, tmp_path):
    invalid_df = sessions.withColumns(
        {
            "visitid": col("visitid").cast("string"),
            "totals": col("totals").dropFields("bounces"),
            "hits": transform("hits", lambda hit: hit.dropFields("product")),
        }
    )
    invalid_df.write.parquet(input_path(tmp_path, "web_sessions"))
    error_pattern = r"visitid is string, expected bigint; totals.bounces is missing; hits\[\].product is"
    with pytest.raises(SchemaError, match=error_pattern):
        validate_sessions(spark, str(tmp_path))


def test_date_partition_column_is_read_as_string(spark, sessions, tmp_path):
    week_df = sessions.filter("date BETWEEN '20170101' AND '20170107'")
    week_df.write.partitionBy("date").parquet(input_path(tmp_path, "web_sessions"))
    stored_df = read_sessions(spark, str(tmp_path))
    assert sorted(stored_df.select("date").collect()) == sorted(
        week_df.select("date").collect()
    )


def test_path_is_not_treated_as_glob(spark, sessions, tmp_path):
    data_dir = str(tmp_path / "shop [eu] {1}")
    sessions.write.parquet(input_path(data_dir, "web_sessions"))
    assert read_sessions(spark, data_dir).count() == sessions.count()


def test_same_size_file_rewrite_changes_fingerprint(spark, tmp_path):
    data_dir = write(tmp_path / "a", web_sessions=[session("a", transactions=1)])
    write(tmp_path / "b", web_sessions=[session("a", transactions=2)])
    old_file, new_file = (
        tmp_path / name / "web_sessions.parquet/part-0.parquet" for name in "ab"
    )
    os.utime(old_file, (1000, 1000))
    original_fingerprint = sessions_fingerprint(spark, data_dir)
    assert sessions_fingerprint(spark, data_dir) == original_fingerprint
    assert old_file.stat().st_size == old_file.write_bytes(new_file.read_bytes())
    assert sessions_fingerprint(spark, data_dir) != original_fingerprint


def test_shared_dir_uses_configured_checkpoint_dir(spark):
    assert get_shared_dir(spark) == spark.conf.get("spark.checkpoint.dir")


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
