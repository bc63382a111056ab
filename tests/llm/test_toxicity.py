"""Tests for toxicity scoring and deobfuscation. The insults and their obfuscated forms are synthetic."""

import random
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rinkledger.llm import deobfuscation, jobs
from rinkledger.llm.batches import to_padded_bytes
from rinkledger.llm.deobfuscation import fit_character_model, deobfuscate
from rinkledger.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.corpus import (
    collect_by_id,
    documents,
    records,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

BENIGN_WORDS = "you are such a good and kind friend we will meet in the garden after school to see little green trees".split()
INSULTS = ["idiot", "stupid", "loser", "worthless"]


def labels(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, toxic int")
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(7)
    word_lists = [
        rng.choices(BENIGN_WORDS, k=30) + rng.choices(INSULTS, k=int(i % 4 == 0))
        for i in range(400)
    ]
    docs = documents(
        spark,
        [" ".join(rng.sample(words, len(words))) + " in 2024." for words in word_lists],
    )
    dirty_labels = [(None, 1), (1, None), (2, 7), (9999, 1), (0, 0)]
    return fit_toxicity(
        docs, labels(spark, [(i, int(i % 4 == 0)) for i in range(400)] + dirty_labels)
    )


@pytest.mark.parametrize(
    ("written", "meant"),
    [
        ("you 1D10T", "you idiot"),
        ("$tup!d and w0rth1e$$", "stupid and worthless"),
        ("you l o s e r and friend", "you loser and friend"),
        ("s.t.u.p.i.d fr-iend", "stupid friend"),
        ("stuuuuupid goooood", "stupid good"),
        ("the 1 d 1 0 t", "the idiot"),
        ("l000ser!!", "loser!!"),
        (
            "we will meet in 2024, 10 little trees!",
            "we will meet in 2024, 10 little trees!",
        ),
        ("", ""),
        ("né 😀\n", "né 😀\n"),
    ],
)
def test_deobfuscate_restores_obfuscated_text_and_preserves_plain_text(
    model, written, meant
):
    assert deobfuscate(
        pa.array(["a", written, "b c"]), model.characters.value
    ).to_pylist() == ["a", meant, "b c"]


@pytest.mark.parametrize("written", ["1d10t", "a 1 l 7", "g00d5", "see-e1"])
def test_viterbi_finds_minimum_cost_path(model, written):
    costs = model.characters.value
    data = to_padded_bytes(pa.array([written]))[0]
    lattice = deobfuscation.Lattice(data)
    arcs = [
        dict(zip(*(column.tolist() for column in lattice.arcs(np.array([i]))[1:])))
        for i in range(len(data))
    ]

    def compute_path_cost(path):
        total = sum(arc_costs[byte] for arc_costs, byte in zip(arcs, path))
        ngram = 0
        for i, byte in enumerate(
            byte for byte in path if byte != deobfuscation.SKIP_BYTE
        ):
            ngram = (
                ngram * deobfuscation.N_SYMBOLS + deobfuscation.symbol_of(byte)
            ) % deobfuscation.N_GRAMS
            total += float(costs[ngram]) * (i >= 3)
        return total

    assert compute_path_cost(lattice.decode(costs).tolist()) == pytest.approx(
        min(map(compute_path_cost, product(*arcs))), abs=1e-4
    )


def test_character_model_is_normalized_and_independent_of_partitioning(spark):
    docs = documents(spark, ["one two", None, "three", "é!"] * 5)
    costs = fit_character_model(docs.repartition(7))
    assert np.allclose(
        np.exp(-costs).reshape(-1, deobfuscation.N_SYMBOLS).sum(axis=1), 1, atol=1e-4
    )
    assert np.array_equal(costs, fit_character_model(docs.coalesce(1)))


def test_obfuscated_and_plain_insults_have_equal_scores(spark, model):
    docs = documents(
        spark,
        ["you idiot", "you 1d10t", "you i d i o t", "you idiooooot", "you g00d friend"],
    )
    scores = collect_by_id(score_toxicity(docs, model), "score")
    assert scores[0] == scores[1] == scores[2] == scores[3] > 0.9
    assert scores[4] < 0.1
    assert (
        collect_by_id(docs.withColumn("text", model.restored("text")), "text")[4]
        == "you good friend"
    )


def test_detects_insult_with_few_labelled_examples(spark):
    rng = random.Random(3)
    texts = [
        " ".join(rng.sample(BENIGN_WORDS, len(BENIGN_WORDS)) + ["idiot"] * (i < 3))
        for i in range(40)
    ]
    model = fit_toxicity(
        documents(spark, texts), labels(spark, [(i, int(i < 3)) for i in range(40)])
    )
    scores = collect_by_id(
        score_toxicity(documents(spark, ["you idiot", "you good friend"]), model),
        "score",
    )
    assert scores[0] > 0.5
    assert scores[1] < 0.1


def test_scores_and_filters_edge_case_rows(spark, model):
    long_text = " ".join(BENIGN_WORDS * 20_000)
    rows = [
        (None, "loser"),
        (1, None),
        (2, ""),
        (3, "idiot"),
        (3, "idiot"),
        (4, f"{long_text} 1d10t"),
        (5, long_text),
    ]
    docs = documents(spark, [*rows, (6, "z" * 300_000)])
    flagged = [
        (doc_id, score >= 0.5)
        for doc_id, score in collect_sorted_rows(score_toxicity(docs, model))
    ]
    assert flagged == [
        (None, True),
        (1, False),
        (2, False),
        (3, True),
        (3, True),
        (4, True),
        (5, False),
        (6, False),
    ]
    assert collect_sorted_rows(drop_toxic(docs, model)) == collect_sorted_rows(
        docs.filter("doc_id IN (1, 2, 5, 6)")
    )


@pytest.mark.parametrize("texts", [[], ["idiot", None]])
def test_model_trained_without_labels_drops_no_documents(spark, texts):
    docs = documents(spark, texts)
    assert drop_toxic(docs, fit_toxicity(docs, labels(spark, []))).count() == len(texts)


def test_held_out_recall_and_precision_exceed_thresholds(spark, large_sample_dir):
    rows = {
        row["doc_id"]: row
        for row in records(jobs.toxicity_scores(spark, large_sample_dir))
    }
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in rows.items()
    )
    held_out_labels = [
        label
        for label in read_sample_rows(large_sample_dir, "labels")
        if rows[label["doc_id"]]["held_out"]
    ]
    confusion_matrix = Counter(
        (label["toxic"], rows[label["doc_id"]]["predicted"])
        for label in held_out_labels
    )
    assert confusion_matrix[1, 1] > 0.8 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[1, 1] > 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[0, 1]
    )


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    table = pq.read_table(f"{sample_dir}/labels.parquet")
    flipped_labels = table.to_pylist()
    for row in flipped_labels:
        row["toxic"] ^= zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0
    pq.write_table(
        pa.Table.from_pylist(flipped_labels, table.schema), tmp_path / "labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    scores = [
        collect_by_id(jobs.toxicity_scores(spark, data_dir), "score")
        for data_dir in (sample_dir, str(tmp_path))
    ]
    assert scores[0] == scores[1]
