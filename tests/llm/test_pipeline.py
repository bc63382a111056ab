"""End-to-end corpus pipeline tests. The toxic text and the credential are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from rinkledger.storage.workspace import materialize_as_parquet
from tests.llm.corpus import collect_by_id, documents, generate_text
from tests.support import collect_sorted_rows

BENCHMARK_ITEM = generate_text(25, "item")
CLEAN_DOCS = {i: generate_text(60, i) for i in range(80)}
TOXIC_DOCS = {i: f"{generate_text(60, i)} you idiot" for i in range(100, 120)}
SECRET = "log in with password=madeUp4Test now"
INJECTED_DOCS = [
    (200, f"{generate_text(60, 200)} 1d10t"),
    (201, CLEAN_DOCS[1].upper()),
    (202, f"{CLEAN_DOCS[2]} and more"),
    (203, f"{generate_text(60, 203)} {BENCHMARK_ITEM}"),
    (204, SECRET),
    # Retained because its only near duplicate is removed by the toxicity filter before deduplication.
    (205, generate_text(60, 100)),
]
EDGE_CASE_DOCS = [
    (300, None),
    (301, ""),
    (None, "no id"),
    (302, "twice"),
    (302, "twice"),
    (303, generate_text(60_000, "long")),
]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    documents(
        spark,
        [*CLEAN_DOCS.items(), *TOXIC_DOCS.items(), *INJECTED_DOCS, *EDGE_CASE_DOCS],
    ).write.parquet(f"{corpus_dir}/documents.parquet")
    toxicity_labels = pa.array(
        [0] * len(CLEAN_DOCS) + [1] * len(TOXIC_DOCS), pa.int32()
    )
    pq.write_table(
        pa.table({"doc_id": [*CLEAN_DOCS, *TOXIC_DOCS], "toxic": toxicity_labels}),
        corpus_dir / "labels.parquet",
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}),
        corpus_dir / "benchmark.parquet",
    )
    return str(corpus_dir)


def test_each_stage_drops_expected_rows_and_preserves_schema(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    dropped_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = materialize_as_parquet(stage(spark, docs, data_dir))
        assert result.dtypes == docs.dtypes
        dropped_ids[name], docs = (
            collect_by_id(docs, "text").keys() - collect_by_id(result, "text").keys(),
            result,
        )
    assert dropped_ids == {
        "toxicity": {*TOXIC_DOCS, 200},
        "near_duplicates": {201, 202},
        "decontamination": {203},
        "secrets": set(),
    }
    assert collect_sorted_rows(
        docs.filter("doc_id IN (204, 300)"), "text", "n_chars"
    ) == [
        (None, None),
        ("log in with password=<SECRET> now", 33),
    ]


def test_output_decodes_to_retained_texts(spark, data_dir):
    expected = {
        **CLEAN_DOCS,
        204: "log in with password=<SECRET> now",
        205: generate_text(60, 100),
        **dict(EDGE_CASE_DOCS),
        300: "",
    }
    result = corpus_pipeline.run(spark, data_dir)
    assert (collect_by_id(result, "text"), result.count()) == (expected, len(expected))


def test_every_stage_accepts_empty_input(spark, data_dir):
    docs = documents(spark, [])
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize_as_parquet(stage(spark, docs, data_dir))
    assert docs.count() == 0
