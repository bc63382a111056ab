import pytest

from rinkledger.cli import main
from rinkledger.llm import jobs
from rinkledger.llm.inputs import TABLES
from rinkledger.llm.token_files import read_token_files
from rinkledger.plans.catalog import discover_jobs
from rinkledger.sources.schemas import to_ddl

JOBS = discover_jobs(jobs)


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("empty_corpus")
    for name, columns in TABLES.items():
        spark.createDataFrame([], to_ddl(columns)).write.parquet(
            f"{corpus_dir}/{name}.parquet"
        )
    return str(corpus_dir)


@pytest.mark.parametrize("name", JOBS)
def test_every_job_accepts_empty_tables(spark, empty_corpus, name):
    assert JOBS[name](spark, empty_corpus).collect() == []


def test_cli_writes_tokens_to_output_dir(spark, sample_dir, tmp_path):
    main(
        [
            "token_export",
            sample_dir,
            "--output-dir",
            str(tmp_path),
            "--save",
            f"{tmp_path}/report",
        ],
        JOBS,
    )
    assert (
        read_token_files(spark, f"{tmp_path}/tokens").count()
        == spark.read.parquet(f"{tmp_path}/report").count()
        > 0
    )
