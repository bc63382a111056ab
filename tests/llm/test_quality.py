import random
from collections import Counter

import pytest

from rinkledger.llm import jobs
from rinkledger.llm.quality import ABSTAIN, BAD, GOOD, fit_label_model, score_quality
from tests.llm.corpus import (
    collect_by_id,
    documents,
    generate_words,
    records,
    read_sample_rows,
    read_sample_texts,
    generate_text,
    split_words,
)
from tests.support import executed_plan, collect_sorted_rows

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def base_by_brute_force(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + k
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(5)
        }
    )
    n_symbols, base_failed = sum(map((text or "").count, "#*$%&|<>")), len(
        words
    ) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_counts_match_brute_force_on_random_texts(spark):
    rng, fragments = random.Random(2), [
        "a ",
        "a ",
        "a\n",
        "😀\t",
        "#| ",
        "\n",
        " \r\n",
        "\xa0 ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(90))) for _ in range(200)]
    assert collect_sorted_rows(
        score_quality(documents(spark, texts)), *BASE_COLUMNS
    ) == list(map(base_by_brute_force, range(200), texts))


def test_label_model_recovers_accuracies_from_simulated_votes():
    rng = random.Random(1)
    good_accuracies = (0.99, 0.95, 0.9, 0.7, 0.97)
    bad_accuracies = (0.6, 0.9, 0.8, 0.75, 0.5)

    def simulate_votes():
        true_label, accuracies = (
            (GOOD, good_accuracies) if rng.random() < 0.7 else (BAD, bad_accuracies)
        )
        return tuple(
            (
                ABSTAIN
                if rng.random() < 0.2
                else true_label if rng.random() < accuracy else -true_label
            )
            for accuracy in accuracies
        )

    model = fit_label_model(Counter(simulate_votes() for _ in range(40_000)), 5)
    assert (model.good_share, *model.on_good, *model.on_bad) == pytest.approx(
        (0.7, *good_accuracies, *bad_accuracies), abs=0.03
    )


def test_document_is_kept_with_one_negative_vote_but_rejected_with_several(spark):
    clean_texts = [generate_text(120, seed) for seed in range(60)]
    low_quality_texts = [
        " ".join(f"{word.upper()}ING ###" for word in generate_words(120, -seed))
        for seed in range(1, 15)
    ]
    rows = {
        row["doc_id"]: row
        for row in records(
            score_quality(
                documents(
                    spark, [clean_texts[0].upper(), *low_quality_texts, *clean_texts]
                )
            )
        )
    }
    assert (rows[0]["objections"], rows[0]["kept"]) == (["capitals"], True)
    assert [rows[i]["kept"] for i in range(1, 75)] == [False] * 14 + [True] * 60
    assert not any(row["base_failed"] for row in rows.values())


def test_edge_case_rows(spark):
    long_doc_words = generate_words(100_000, "long")
    clean_text = generate_text(80, "fine")
    rows = [
        (None, clean_text),
        (1, None),
        (2, ""),
        (3, clean_text),
        (3, clean_text),
        (4, " ".join(long_doc_words + long_doc_words[:7])),
        (5, "la " * 50_000),
    ]
    scored = score_quality(documents(spark, rows))
    assert collect_sorted_rows(scored, *BASE_COLUMNS) == [
        base_by_brute_force(*row) for row in rows
    ]
    assert [
        is_kept for _, is_kept in collect_sorted_rows(scored, "doc_id", "kept")
    ] == [True, False, False, True, True, True, False]


def test_empty_input(spark):
    assert score_quality(documents(spark, [])).count() == 0


def test_job_matches_brute_force_without_python_udfs(spark, sample_dir):
    result = jobs.quality_verdicts(spark, sample_dir)
    assert collect_sorted_rows(result, *BASE_COLUMNS) == sorted(
        base_by_brute_force(*row) for row in read_sample_texts(sample_dir).items()
    )
    assert "Python" not in executed_plan(result)


def test_predictions_agree_with_held_out_labels(spark, large_sample_dir):
    predictions = collect_by_id(jobs.quality_verdicts(spark, large_sample_dir), "kept")
    confusion_matrix = Counter(
        (row["quality"], predictions[row["doc_id"]])
        for row in read_sample_rows(large_sample_dir, "labels")
    )
    assert confusion_matrix[1, True] > 0.9 * (
        confusion_matrix[1, True] + confusion_matrix[1, False]
    )
    assert confusion_matrix[0, False] > 0.9 * (
        confusion_matrix[0, True] + confusion_matrix[0, False]
    )
