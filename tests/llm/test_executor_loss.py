"""Test that corpus jobs return the same rows when executor shuffle output is repeatedly lost."""

import pytest

from rinkledger.llm import jobs
from tests.support import collect_sorted_rows


@pytest.mark.parametrize(
    "job",
    [jobs.repeated_passages, jobs.token_export, jobs.near_duplicates, jobs.page_texts],
)
def test_job_recovers_from_executor_loss(spark, sample_dir, request, job):
    baseline = collect_sorted_rows(job(spark, sample_dir))
    request.getfixturevalue("losing_the_executor")
    assert collect_sorted_rows(job(spark, sample_dir)) == baseline
