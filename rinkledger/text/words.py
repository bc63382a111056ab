"""Word counts. A word is a maximal sequence of Unicode letters, lowercased with accents preserved."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    array_size,
    col,
    concat,
    count,
    count_if,
    explode,
    length,
    lit,
    lower,
    min_by,
    posexplode_outer,
    regexp_replace,
    split,
    struct,
)

from rinkledger.operators.ranking import with_rank
from rinkledger.storage.workspace import materialize, materialize_measured


def words(text: Column) -> Column:
    """Tokenize `text` into an ordered array of lowercase words."""
    # Replace separators first: lowercasing can add combining marks, which must not split a word.
    normalized = lower(regexp_replace(text, r"\P{L}+", " "))
    return array_remove(split(normalized, " "), "")


def vocabulary(documents: DataFrame) -> DataFrame:
    """Return each word's total `occurrences` and document frequency.

    Each document emits its words followed by its distinct words. Both counts are therefore plain sums
    that are partially aggregated before a single shuffle, and (word, document) pairs are never shuffled.
    """
    # The explode tokenizes each text once; a plain column expression would be re-evaluated for every reference.
    tokens = documents.select(explode(array(words(col("text")))).alias("words")).select(
        array_size("words").alias("n_words"),
        concat("words", array_distinct("words")).alias("entries"),
    )
    is_occurrence = col("index") < col("n_words")
    return (
        tokens.select("n_words", posexplode_outer("entries").alias("index", "word"))
        .filter("word IS NOT NULL")
        .groupBy("word")
        .agg(
            count_if(is_occurrence).alias("occurrences"),
            count_if(~is_occurrence).alias("n_documents"),
        )
    )


def word_frequencies(documents: DataFrame) -> DataFrame:
    """Return the vocabulary ranked by occurrences. Tied words share the same `position`."""
    return with_rank(materialize(vocabulary(documents)), [], "occurrences")


def word_length_profile(documents: DataFrame) -> DataFrame:
    """Return the occurrences, distinct word count, share of all words and most frequent word for each word length."""
    counts = (
        documents.select(explode(words(col("text"))).alias("word"))
        .groupBy("word")
        .count()
    )
    length_stats = counts.groupBy(length("word").alias("word_length")).agg(
        F.sum("count").alias("occurrences"),
        count("*").alias("distinct_words"),
        min_by("word", struct(-col("count"), "word")).alias("commonest_word"),
    )
    length_stats, metrics = materialize_measured(
        length_stats, total=F.sum("occurrences")
    )
    share = (col("occurrences") / lit(metrics["total"])).alias("share")
    return length_stats.select(
        "word_length", "occurrences", "distinct_words", share, "commonest_word"
    )
