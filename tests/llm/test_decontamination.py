import re
from collections import Counter

import numpy as np
import pytest

from rinkledger.llm import jobs
from rinkledger.llm.decontamination import (
    OverlapConfig,
    find_benchmark_matches,
    drop_contaminated,
)
from rinkledger.llm.simhash import HammingIndex, SlidingSimHash
from tests.llm.corpus import (
    documents,
    generate_words,
    read_sample_rows,
    read_sample_texts,
    generate_text,
    with_conflicting_columns,
)
from tests.support import executed_plan, collect_sorted_rows


def benchmark(spark, items):
    return with_conflicting_columns(
        spark.createDataFrame(list(items), "item_id long, text string")
    )


def test_sliding_fingerprints_match_per_window_simhash():
    rng = np.random.default_rng(1)
    hashes = rng.integers(0, 2**64, 12_000, np.uint64)
    weights = rng.integers(1, 9, 12_000)
    votes = (np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64) * 2.0 - 1) * weights[
        :, None
    ]
    for length in (1, 14, 2048):
        fingerprints = SlidingSimHash(hashes, weights).fingerprints(length)
        for start in (0, 4321, 12_000 - length):
            assert (
                fingerprints[start]
                == np.packbits(votes[start : start + length].sum(axis=0) > 0).view(
                    np.uint64
                )[0]
            )


@pytest.mark.parametrize("radius", [0, 5, 8, 9])
def test_hamming_index_radius_search_matches_brute_force(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(0, 2**64, 40, np.uint64)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.permutation(64)[: i % 12]) for i in range(4000)
    ]
    queries = rng.choice(fingerprints, 4000) ^ np.array(flip_masks, np.uint64)
    expected = set(
        zip(*np.nonzero(np.bitwise_count(queries[:, None] ^ fingerprints) <= radius))
    )
    assert set(zip(*HammingIndex(fingerprints, radius).search(queries)[:2])) == expected


@pytest.mark.parametrize("block_bytes", [1 << 20, 20_000])
def test_matches_items_of_varying_length_at_correct_offsets(spark, block_bytes):
    lengths = [*range(3, 70), 5000]
    texts = [
        " ".join(
            generate_words(n % 7, "before")
            + generate_words(n, n)
            + generate_words(n % 5, "after")
        )
        for n in lengths
    ]
    items = benchmark(spark, [(n, generate_text(n, n)) for n in lengths])
    docs = documents(spark, [*texts, "clean"]).coalesce(1)
    config = OverlapConfig(block_bytes=block_bytes)
    assert collect_sorted_rows(drop_contaminated(docs, items, config), "text") == [
        ("clean",)
    ]
    matches = find_benchmark_matches(docs, items, config)
    assert collect_sorted_rows(matches) == [
        (i, n, n % 7, n % 7 + n, 1.0) for i, n in enumerate(lengths)
    ]


def test_matches_reformatted_and_lightly_edited_items_but_not_shuffled_or_partial(
    spark,
):
    item = generate_words(56, "item")
    edited = [*item[:30], "a", *item[31:]]
    texts = [
        ", ".join(item).upper(),
        " ".join(edited),
        " ".join(sorted(item)),
        " ".join(item[:25] + generate_words(40, 2)),
    ]
    matches = find_benchmark_matches(
        documents(spark, texts), benchmark(spark, [(1, " ".join(item))])
    )
    weights = [len("".join(item[i : i + 5])) for i in range(52)]
    expected_similarity = 1 - sum(weights[26:31]) / sum(weights)
    assert collect_sorted_rows(matches, "doc_id", "similarity") == [
        (0, 1.0),
        (1, pytest.approx(expected_similarity)),
    ]


@pytest.mark.parametrize("end", ["first", "last"])
def test_truncated_item_matches_iff_overlap_meets_threshold(spark, end):
    items = {n: [f"w{n:03}x{i:03}" for i in range(n)] for n in range(9, 70)}
    cases = [(n, n_retained) for n in items for n_retained in range(n // 2, n)]
    fragments = [
        items[n][:n_retained] if end == "first" else items[n][-n_retained:]
        for n, n_retained in cases
    ]
    docs = documents(
        spark,
        [
            " ".join(generate_words(20, i) + fragment + generate_words(20, -i))
            for i, fragment in enumerate(fragments)
        ],
    )
    matches = find_benchmark_matches(
        docs, benchmark(spark, [(n, " ".join(words)) for n, words in items.items()])
    )
    expected = [
        (i, n)
        for i, (n, n_retained) in enumerate(cases)
        if n_retained - 4 >= 0.75 * (n - 4)
    ]
    assert collect_sorted_rows(matches, "doc_id", "item_id") == expected


def best_similarity(item, words):
    def shingle_weights(tokens):
        return Counter(
            tuple(tokens[i : i + 5])
            for i in range(len(tokens) - 4)
            for _ in "".join(tokens[i : i + 5])
        )

    item_weights = shingle_weights(item)
    window_weights = (
        shingle_weights(words[max(end - len(item), 0) : end])
        for end in range(len(words) + len(item))
    )
    return max(
        (item_weights & weights).total() / max(item_weights.total(), weights.total())
        for weights in window_weights
    )


def test_edited_item_matches_iff_any_window_meets_similarity_threshold(spark):
    items = {n: generate_words(n, f"item{n}") for n in range(24, 70)}
    cases = [
        (
            n,
            generate_words(n % 3, "before")
            + item[: n // 2]
            + generate_words(n_edits, n)
            + item[n // 2 + n_edits :]
            + generate_words(n % 4, "after"),
        )
        for n, item in items.items()
        for n_edits in (1, 3, 5, 7, 9)
    ]
    docs = documents(spark, [" ".join(words) for _, words in cases])
    matches = find_benchmark_matches(
        docs, benchmark(spark, [(n, " ".join(item)) for n, item in items.items()])
    )
    best_matches = [
        (i, n, best_similarity(items[n], words)) for i, (n, words) in enumerate(cases)
    ]
    assert collect_sorted_rows(matches, "doc_id", "item_id", "similarity") == [
        match for match in best_matches if match[-1] >= 0.75
    ]


def test_item_split_across_documents_does_not_match(spark):
    item = generate_words(32, "item")
    docs = documents(spark, [" ".join(item[:16]), " ".join(item[16:])]).coalesce(1)
    assert (
        find_benchmark_matches(docs, benchmark(spark, [(1, " ".join(item))])).count()
        == 0
    )


def test_edge_case_rows(spark):
    item = generate_text(20, "item")
    null_id_item = generate_text(20, "unnamed")
    items = benchmark(
        spark,
        [(1, item), (1, item), (2, None), (3, ""), (4, "?!"), (None, null_id_item)],
    )
    rows = [
        (1, None),
        (2, ""),
        (None, item),
        (3, f"{item} {item}"),
        (3, f"{item} {item}"),
        (4, null_id_item),
    ]
    docs = documents(spark, [*rows, (5, f"{generate_text(200_000, 'long')} {item}")])
    assert collect_sorted_rows(
        find_benchmark_matches(docs, items), "doc_id", "item_id", "start"
    ) == [
        (None, 1, 0),
        (3, 1, 0),
        (3, 1, 0),
        (4, None, 0),
        (5, 1, 200_000),
    ]
    assert collect_sorted_rows(drop_contaminated(docs, items)) == collect_sorted_rows(
        docs.filter("doc_id IN (1, 2)")
    )


def test_empty_tables(spark):
    assert (
        find_benchmark_matches(
            documents(spark, []), benchmark(spark, [(1, "some item")])
        ).count()
        == 0
    )
    assert (
        drop_contaminated(documents(spark, ["some text"]), benchmark(spark, [])).count()
        == 1
    )
    assert (
        drop_contaminated(
            documents(spark, ["some text"]), benchmark(spark, [(1, "?")])
        ).count()
        == 1
    )


def test_job_matches_substring_search(spark, sample_dir):
    def normalize(text):
        return f" {' '.join(re.findall(r'[^\W_]+', text.lower()))} "

    items = [
        (row["item_id"], normalize(row["text"]))
        for row in read_sample_rows(sample_dir, "benchmark")
    ]
    texts = {
        doc_id: normalize(text)
        for doc_id, text in read_sample_texts(sample_dir).items()
    }
    expected = sorted(
        (doc_id, item_id)
        for doc_id, text in texts.items()
        for item_id, item in items
        if item in text
    )
    assert len(expected) > 10
    assert (
        collect_sorted_rows(
            jobs.benchmark_leaks(spark, sample_dir), "doc_id", "item_id"
        )
        == expected
    )


def test_plan_has_single_udf_pass_and_no_shuffle(spark, sample_dir):
    tables = (
        spark.read.parquet(f"{sample_dir}/{name}.parquet")
        for name in ("documents", "benchmark")
    )
    plan = executed_plan(find_benchmark_matches(*tables))
    assert (plan.count("ArrowEvalPython"), plan.count("Exchange")) == (1, 0)
