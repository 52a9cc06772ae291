"""Every job that has a SQL definition returns the same result as that definition."""

from functools import partial

import pytest

from comeback.definitions import list_definition_files
from comeback.jobs import JOBS
from comeback.session import run_concurrently
from tests.support import assert_matches_reference_sql


@pytest.mark.parametrize(
    "name", [name for name in JOBS if name in list_definition_files()]
)
def test_job_matches_sql_definition(spark, name, small_shop, messy_shop, empty_shop):
    def check_job(data_dir):
        assert_matches_reference_sql(JOBS[name](spark, data_dir), name, data_dir)

    run_concurrently(
        spark,
        [partial(check_job, shop) for shop in (small_shop, messy_shop, empty_shop)],
    )
