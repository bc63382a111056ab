"""Tests that results stay correct when shuffle output is repeatedly dropped to simulate executor loss."""

import pytest

from rinkledger.plans.catalog import JOBS
from tests.support import assert_matches_sql


@pytest.mark.parametrize(
    "job",
    ["standings_progression", "games_incremental_refresh", "stream_shot_rate_windows"],
)
def test_job_recovers_from_executor_loss(
    spark, sample_dir, as_if_large, losing_the_executor, job
):
    assert_matches_sql(JOBS[job](spark, sample_dir), job, sample_dir)
