from rinkledger.text.words import word_frequencies, word_length_profile
from tests.support import make_df, collect_sorted_rows


def documents(spark, *texts):
    return make_df(
        spark,
        "documents",
        [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)],
    )


def test_tokenization_splits_on_non_letters(spark):
    counts = word_frequencies(
        documents(spark, "Ice, ICE\n\nice2été_x", "été", None, "42")
    )
    assert collect_sorted_rows(counts) == [
        ("ice", 3, 1, 1),
        ("x", 1, 1, 3),
        ("été", 2, 2, 2),
    ]


def test_words_are_lowercased_individually_with_full_unicode_case_mapping(spark):
    raw_words = ["İZ", "ΟΔΟΣ", "ΣΑ"]
    documents_df = documents(spark, "'".join(raw_words))
    assert collect_sorted_rows(word_frequencies(documents_df), "word") == sorted(
        (word.lower(),) for word in raw_words
    )
    assert collect_sorted_rows(word_length_profile(documents_df), "word_length") == [
        (2,),
        (3,),
        (4,),
    ]


def test_long_document_is_not_truncated(spark):
    counts = word_frequencies(documents(spark, "puck " * 200_000 + "net"))
    assert collect_sorted_rows(counts, "word", "occurrences") == [
        ("net", 1),
        ("puck", 200_000),
    ]
