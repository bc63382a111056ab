import random
import re
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from rinkledger.llm import jobs, setsketch
from rinkledger.llm.batches import counts_to_offsets
from rinkledger.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from tests.llm.corpus import (
    collect_by_id,
    documents,
    generate_words,
    read_sample_texts,
    generate_text,
    split_words,
)
from tests.support import collect_sorted_rows


def make_shingles(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return {
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))
    }


def groups_by_brute_force(texts):
    shingle_sets = {doc_id: make_shingles(text) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    for doc_id, shingles in shingle_sets.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    components = {doc_id: {doc_id} for doc_id in shingle_sets}
    for a, b in {
        pair
        for ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(ids, 2)
    }:
        if 100 * len(shingle_sets[a] & shingle_sets[b]) >= 75 * len(
            shingle_sets[a] | shingle_sets[b]
        ):
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return sorted(
        (
            doc_id,
            len(shingle_sets[doc_id]),
            min(components[doc_id]),
            doc_id == min(components[doc_id]),
        )
        for doc_id in shingle_sets
    )


def sketches(*sets):
    return setsketch.build_sketches(
        np.concatenate(sets),
        counts_to_offsets([len(elements) for elements in sets]),
        560,
    )


def random_elements(count):
    return np.random.default_rng(count).integers(0, 2**64, count, np.uint64)


def test_merged_sketches_equal_sketch_of_union():
    elements = random_elements(900)
    *partial_sketches, union_sketch = sketches(
        elements[:500], elements[:0], elements[300:], elements
    )
    assert np.array_equal(setsketch.merge(np.array(partial_sketches)), union_sketch)


@pytest.mark.parametrize(
    ("size", "other_size", "common"),
    [(7, 7, 6), (700, 700, 600), (900, 300, 300), (5000, 4000, 0)],
)
def test_jaccard_estimate_is_close_to_exact_similarity(size, other_size, common):
    union = random_elements(size + other_size - common)
    sketch, other_sketch = sketches(union[:size], union[-other_size:])
    estimate = setsketch.estimate_jaccard(
        sketch, size, other_sketch[None], np.array([other_size])
    )
    assert estimate[0] == pytest.approx(common / len(union), abs=0.06)


def test_threshold_is_exact_and_grouping_is_transitive(spark):
    at_threshold = generate_words(104, "edge")
    below_threshold = generate_words(104, "under")
    chain = generate_words(140, "chain")
    texts = [
        at_threshold,
        at_threshold[:79],
        below_threshold,
        below_threshold[:78],
        chain[20:120],
        chain[:100],
        chain[10:110],
    ]
    groups = collect_by_id(
        group_near_duplicates(documents(spark, map(" ".join, texts))), "component_id"
    )
    assert groups == {0: 0, 1: 0, 2: 2, 3: 3, 4: 4, 5: 4, 6: 4}


def test_tiling_large_candidate_group_preserves_connected_components(
    spark, as_if_large
):
    rng = random.Random(5)
    variants = [generate_words(120, "ancestor")]
    for i in range(250):
        variant = list(rng.choice(variants[: rng.choice([1, len(variants)])]))
        for position in rng.sample(range(120), rng.randint(1, 6)):
            variant[position] = f"edit{i}"
        variants.append(variant)
    texts = dict(enumerate(map(" ".join, rng.sample(variants, len(variants)))))
    expected = groups_by_brute_force(texts)
    assert 20 < sum(is_kept for *_, is_kept in expected) < 200
    assert (
        collect_sorted_rows(
            group_near_duplicates(
                documents(spark, texts.items()), SimilarityConfig(block_shingles=8_000)
            )
        )
        == expected
    )


def test_common_passage_groups_only_documents_meeting_threshold(spark):
    passage = generate_text(90, "passage")
    texts = {
        i: f"{passage} {generate_text(10 + i % 40, i % 130)}" + " end" * (i >= 130)
        for i in range(160)
    }
    expected = groups_by_brute_force(texts)
    assert 50 < sum(is_kept for *_, is_kept in expected) < 130
    assert (
        collect_sorted_rows(
            group_near_duplicates(
                documents(spark, texts.items()), SimilarityConfig(block_shingles=8_000)
            )
        )
        == expected
    )


def test_edge_case_rows(spark):
    long_doc_words = generate_words(120_000, "long")
    rows = [
        (1, None),
        (2, ""),
        (3, " \t"),
        (4, "One Two"),
        (5, "one\ntwo"),
        (6, "two one"),
        (7, "É"),
        (8, "é"),
    ]
    rows += [
        (9, "again"),
        (9, "again"),
        (None, "one two"),
        (None, "alone"),
        (10, " ".join(long_doc_words)),
    ]
    rows.append((11, " ".join(["changed", *long_doc_words[20_000:]])))
    assert collect_sorted_rows(group_near_duplicates(documents(spark, rows))) == [
        (None, 1, None, True),
        (None, 1, 4, False),
        (1, 0, 1, True),
        (2, 0, 2, True),
        (3, 0, 3, True),
        (4, 1, 4, True),
        (5, 1, 4, False),
        (6, 1, 6, True),
        (7, 1, 7, True),
        (8, 1, 8, True),
        (9, 1, 9, True),
        (9, 1, 9, True),
        (10, 119_996, 10, True),
        (11, 99_997, 10, False),
    ]


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    text = generate_text(60, 1)
    docs = documents(
        spark,
        [(3, text), *[(2, f"{text} more")] * 2, (None, "no id"), (5, None), (6, None)],
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_sorted_rows(deduplicated, "doc_id", "kept") == [
        (None, "extra"),
        (2, "extra"),
        (5, "extra"),
        (6, "extra"),
    ]


def test_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_job_matches_brute_force(spark, sample_dir):
    assert collect_sorted_rows(
        jobs.near_duplicates(spark, sample_dir)
    ) == groups_by_brute_force(read_sample_texts(sample_dir))
