"""End-to-end tests for the propensity workflow, the CLI and the SQL views."""

import inspect

import pytest

from comeback import cli
from comeback.jobs import JOBS
from comeback.operators.features import Periods
from comeback.plans.workflow import run_propensity_workflow
from comeback.sources.tables import Table
from comeback.views import register_views
from tests.support import (
    assert_matches_reference_sql,
    run_reference_sql,
    crash_before_commit,
    to_tuples,
)


def count_commits(output_dir):
    """Return the number of commits for each table and model under a directory."""
    return {
        str(commits_dir.parent.relative_to(output_dir)): len(
            list(commits_dir.glob("0*"))
        )
        for commits_dir in output_dir.rglob("_commits")
    }


def test_workflow_resumes_after_crash_and_commits_each_output_once(
    spark, medium_shop, tmp_path
):
    with crash_before_commit("predictions/boosted_forest"):
        run_propensity_workflow(spark, medium_shop, str(tmp_path))
    assert "models/boosted_forest" in count_commits(tmp_path)
    basic, rich, forest = run_propensity_workflow(
        spark, medium_shop, str(tmp_path)
    ).collect()
    assert list(count_commits(tmp_path).values()) == [1] * 14

    basic_counts = (
        run_reference_sql("basic_features", medium_shop)
        .to_pandas()
        .split.value_counts()
    )
    rich_counts = (
        run_reference_sql("session_features", medium_shop)
        .to_pandas()
        .split.value_counts()
    )
    assert basic[:4] == (
        "logistic_basic",
        basic_counts["train"],
        basic_counts["eval"],
        0,
    )
    assert rich[:4] == (
        "logistic_rich",
        rich_counts["train"],
        rich_counts["eval"],
        rich_counts["score"],
    )
    assert forest[:4] == ("boosted_forest", *rich[1:4])
    assert basic.auc_gain is None and rich.auc_gain == rich.roc_auc - basic.roc_auc
    assert min(rich.roc_auc, forest.roc_auc) > basic.roc_auc
    for name in (
        "conversion_rate",
        "top_products",
        "return_buyer_counts",
        "session_features",
    ):
        assert_matches_reference_sql(
            Table(spark, f"{tmp_path}/{name}").read(), name, medium_shop
        )


def test_rerun_with_different_periods_overwrites_results(spark, messy_shop, tmp_path):
    initial_result = run_propensity_workflow(spark, messy_shop, str(tmp_path)).first()
    shorter_periods = Periods(train=("20170101", "20170430"))
    rerun_result = run_propensity_workflow(
        spark, messy_shop, str(tmp_path), shorter_periods
    ).first()
    assert rerun_result.n_train < initial_result.n_train
    assert set(count_commits(tmp_path).values()) == {2}


@pytest.mark.parametrize("name", JOBS)
def test_every_job_has_documented_cli_command(name, capsys):
    assert list(inspect.signature(JOBS[name]).parameters)[:2] == ["spark", "data_dir"]
    with pytest.raises(SystemExit, match="0"):
        cli.main([name, "--help"])
    assert JOBS[name].__doc__.split()[0] in capsys.readouterr().out


def test_cli_passes_options_and_saves_result(spark, small_shop, tmp_path, capsys):
    cli.main(["top_products", small_shop, "--count", "2", "--save", str(tmp_path)])
    expected_rows = to_tuples(run_reference_sql("top_products", small_shop))[:2]
    assert to_tuples(Table(spark, str(tmp_path)).read()) == expected_rows
    assert expected_rows[0][0] in capsys.readouterr().out


def test_cli_accepts_period_options(spark, messy_shop, tmp_path):
    period_args = ["--train", "20170101", "20170101"]
    cli.main(["first_visit_split", messy_shop, *period_args, "--save", str(tmp_path)])
    train_df = Table(spark, str(tmp_path)).read().where("split = 'train'")
    assert to_tuples(train_df.select("date").distinct()) == [("20170101",)]


def test_cli_exits_with_error_message_on_invalid_input(spark, empty_shop):
    with pytest.raises(
        SystemExit, match="train_logistic_basic: Training needs both classes"
    ):
        cli.main(["train_logistic_basic", empty_shop])


def test_registered_views_match_reference_sql(spark, messy_shop):
    assert "session_features" in register_views(spark, messy_shop)
    assert_matches_reference_sql(
        spark.sql("FROM session_features"), "session_features", messy_shop
    )
    assert_matches_reference_sql(
        spark.sql("FROM visitor_labels"), "return_buyer_label", messy_shop
    )
