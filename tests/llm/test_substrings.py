import random
from collections import Counter
from unittest import mock

import pytest

from rinkledger.llm import jobs, jobs_sql, substrings
from rinkledger.llm.substrings import build_doubling_levels, remove_repeated_passages
from tests.llm.corpus import (
    collect_by_id,
    documents,
    generate_words,
    generate_text,
    split_words,
)
from tests.support import assert_same_table, executed_plan, collect_sorted_rows, run_sql


def deduplicate_by_brute_force(texts, window):
    words_by_doc = [split_words(text) for text in texts]
    ngrams_by_doc = [
        [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        for words in words_by_doc
    ]
    ngram_counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    for words, ngrams in zip(words_by_doc, ngrams_by_doc):
        removed_positions = {
            i + k
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(window)
        }
        yield " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        ), len(words), len(removed_positions)


def test_level_lengths_double_up_to_window_size():
    assert [level.length for level in build_doubling_levels(9, 35)] == [9, 18, 35]
    assert [level.length for level in build_doubling_levels(1, 8)] == [1, 2, 4, 8]
    assert [level.length for level in build_doubling_levels(9, 4)] == [4]


@pytest.mark.parametrize(("window", "first_length"), [(7, 1), (6, 3), (1, 1)])
def test_random_texts_match_brute_force(spark, as_if_large, window, first_length):
    rng = random.Random(window)
    fragments = ["a ", "A\t", "é\n", "b \r\n"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(80)]
    result = remove_repeated_passages(
        documents(spark, texts), window, first_length, chunk_bytes=200
    )
    expected = [
        (i, *row) for i, row in enumerate(deduplicate_by_brute_force(texts, window))
    ]
    assert (
        collect_sorted_rows(result, "doc_id", "text", "n_words", "n_removed")
        == expected
    )


def test_ignores_partial_windows_and_windows_spanning_documents(spark):
    full_window = generate_words(35, "exact")
    partial_window = generate_words(34, "short")
    split_passage = generate_words(40, "split")
    texts = [
        generate_words(5, 0) + full_window + generate_words(3, 1) + full_window,
        partial_window,
        partial_window + ["x"],
        split_passage,
        split_passage[:20],
        split_passage[20:],
    ]
    removed = collect_by_id(
        remove_repeated_passages(documents(spark, map(" ".join, texts))), "removed"
    )
    assert removed == {
        0: [{"start": 5, "end": 40}, {"start": 43, "end": 78}],
        1: [],
        2: [],
        3: [],
        4: [],
        5: [],
    }


def test_edge_case_rows(spark):
    duplicate_text = generate_text(40, "twice")
    long_doc_words = generate_words(150_000, "long")
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (None, "no id"),
        (4, duplicate_text),
        (4, duplicate_text),
        (5, "la " * 36),
        (6, "lo " * 35),
    ]
    rows.append((7, " ".join(long_doc_words + long_doc_words[-50:])))
    result = remove_repeated_passages(documents(spark, rows), chunk_bytes=100_000)
    assert collect_sorted_rows(result, "doc_id", "n_words", "n_removed") == [
        (None, 2, 0),
        (1, 0, 0),
        (2, 0, 0),
        (3, 0, 0),
        (4, 40, 40),
        (4, 40, 40),
        (5, 36, 36),
        (6, 35, 0),
        (7, 150_050, 100),
    ]


def test_heavily_duplicated_rows_produce_correct_results_without_chunk_skew(
    spark, as_if_large
):
    duplicate_text = generate_text(50, "crowd")
    rows = [(None, duplicate_text)] * 900 + [(1, "too short")] * 900 + [(2, None)] * 900
    rows += [
        (1, generate_text(40, "same id")),
        (None, "no id"),
        (3, f"{generate_text(9, 3)} {duplicate_text}"),
    ]
    with mock.patch.object(
        substrings, "_doubled", wraps=substrings._doubled
    ) as doubling_spy:
        result = remove_repeated_passages(documents(spark, rows), chunk_bytes=10_000)
    expected = [
        (doc_id, *deduplicated)
        for (doc_id, _), deduplicated in zip(
            rows, deduplicate_by_brute_force([row[1] for row in rows], 35)
        )
    ]
    assert Counter(collect_sorted_rows(result.drop("removed"))) == Counter(expected)
    assert doubling_spy.call_args.args[0].count() == 3 * 2 + 3


def test_empty_input(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0


def test_job_matches_reference_sql(spark, sample_dir):
    result = jobs.repeated_passages(spark, sample_dir).toArrow()
    assert_same_table(result, run_sql(jobs_sql.REPEATED_PASSAGES, sample_dir))


def test_text_shuffle_is_reused_across_levels(spark, sample_dir):
    plan = executed_plan(
        remove_repeated_passages(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    )
    assert (plan.count("FileScan"), plan.count("ReusedExchange")) == (1, 3)
