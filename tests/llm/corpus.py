"""Helpers for building small test corpora."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "bucket chunk component digest encoded found host ids kept lines n_words node notices owner pattern registers "
    "score secrets set shard slots spans start text_hash ticket toxic votes words"
).split()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(n_words, seed):
    """Generate synthetic words. Different seeds produce non-overlapping word sequences."""
    rng = random.Random(seed)
    syllables = [consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeiou"]
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def generate_text(n_words, seed):
    return " ".join(generate_words(n_words, seed))


def documents(spark, rows):
    """Build a documents DataFrame from strings (numbered from 0), (doc_id, text) or (doc_id, text, source) tuples."""
    rows = [
        (*row, "web")[:3] if isinstance(row, tuple) else (i, row, "web")
        for i, row in enumerate(rows)
    ]
    ids, texts, sources = zip(*rows) if rows else ([], [], [])
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        "lang": pa.nulls(len(rows), pa.string()),
        "source": pa.array(sources, pa.string()),
        "n_chars": pa.array(
            [None if text is None else len(text) for text in texts], pa.int64()
        ),
    }
    return with_conflicting_columns(spark.createDataFrame(pa.table(columns)))


def with_conflicting_columns(df):
    return df.withColumns(
        {
            name: lit("extra")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def records(df):
    return df.toArrow().to_pylist()


def collect_by_id(df, column, key="doc_id"):
    return {row[key]: row[column] for row in records(df.select(key, column))}


def read_sample_rows(folder, table):
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def read_sample_texts(folder):
    return {row["doc_id"]: row["text"] for row in read_sample_rows(folder, "documents")}
