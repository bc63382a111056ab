"""Toxicity scoring of deobfuscated text.

The character model used for deobfuscation is fitted on the whole corpus. The classifier is a logistic regression on
binary features ("cues"): words and word prefixes associated with toxic documents in the labelled data. Using presence
instead of frequency keeps a long text from diluting a toxic term. Scoring is a single scan with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    desc,
    greatest,
    lit,
    log,
    xxhash64,
)

from rinkledger.llm.batches import (
    SLICE_ROWS,
    Words,
    isin_sorted,
    is_run_start,
    hash_bytes,
    to_padded_bytes,
    make_text_udf,
    iter_text_slices,
    to_lists,
)
from rinkledger.llm.deobfuscation import fit_character_model, deobfuscate
from rinkledger.storage.workspace import materialize_as_parquet

STEM_BYTES = (4, 5, 6, 7, 8)

# A feature's minimum toxic-to-clean frequency ratio, and the log-likelihood ratio (in nats) that makes it significant.
_LEAST_ODDS_RATIO, _SURE_SURPRISE = 6.0, 9.0
_PENALTY, _STEPS, _STEP_SIZE = 0.1, 400, 0.2
_COUNTING_SLICE_BYTES = 3 << 20
_FILTER_BITS = 20


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier: the character model, the sorted feature hashes (`cues`), their weights and the bias."""

    characters: Broadcast
    cues: np.ndarray
    weights: np.ndarray
    bias: float

    def restored(self, text: Column | str) -> Column:
        """Return the lowercased, deobfuscated text used as classifier input. Null is treated as empty."""
        return _deobfuscate_column(text, self.characters)

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full, untruncated text is toxic. Null or empty text has no features."""

        def score_slice(texts: pa.Array) -> pa.Array:
            rows, feature_idx = _match_features(
                deobfuscate(texts, self.characters.value), self.cues
            )
            return pa.array(
                _sigmoid(
                    self.bias + np.bincount(rows, self.weights[feature_idx], len(texts))
                )
            )

        return make_text_udf(lambda: score_slice, "double")(text)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 100_000,
    max_features: int = 20_000,
) -> ToxicityModel:
    """Fit the character model on all texts and the toxicity classifier on `labels` (`doc_id`, `toxic`).

    Up to `max_training_rows` labels are sampled by id hash and broadcast. Weights for up to `max_features` features are
    fitted on the driver. Labels with a null or unknown id, or a value other than 0 or 1, are ignored; conflicting
    labels resolve to toxic. Training examples are deduplicated. Without labels, no text scores as toxic.
    """
    char_model = docs.sparkSession.sparkContext.broadcast(fit_character_model(docs))
    labels_by_doc = labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy(
        "doc_id"
    )
    sample = (
        labels_by_doc.agg((F.max("toxic") == 1).alias("toxic"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_training_rows)
    )
    labelled = (
        docs.select("doc_id", "text")
        .join(broadcast(sample), "doc_id")
        .select("text", "toxic")
        .distinct()
    )
    examples = materialize_as_parquet(
        labelled.withColumn("text", _deobfuscate_column("text", char_model))
    )

    selected_features, penalties = _select_features(examples, max_features)

    def featurize(texts: pa.Array) -> pa.Array:
        rows, feature_idx = _match_features(texts, selected_features)
        return to_lists(
            feature_idx.astype(np.int32),
            np.searchsorted(rows, np.arange(len(texts) + 1)),
        )

    featurized = examples.select(
        make_text_udf(lambda: featurize, "array<int>")("text").alias("cues"), "toxic"
    )
    label_counts = featurized.groupBy("cues").agg(
        count_if("toxic").alias("toxic"), count("*").alias("total")
    )
    return ToxicityModel(
        char_model,
        selected_features,
        *_fit_weights(sorted(map(tuple, label_counts.collect())), penalties),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id` and `score` for every row, including null ids and duplicates. Empty input gives empty output."""
    return docs.select("doc_id", model.score("text").alias("score"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep rows that score below `threshold`, preserving all columns."""
    return docs.filter(model.score("text") < threshold)


def _deobfuscate_column(text: Column | str, char_model: Broadcast) -> Column:
    return make_text_udf(
        lambda: lambda texts: deobfuscate(texts, char_model.value), "string"
    )(text)


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of every word and word prefix. Low hash bits are cleared to fit a row index."""
    words = Words.without_punctuation(*to_padded_bytes(texts))
    word_rows = np.repeat(np.arange(len(texts)), words.counts)
    rows = [word_rows]
    hashes = [words.hashes()]
    word_idx = np.arange(len(word_rows))
    for length in STEM_BYTES:
        word_idx = word_idx[words.lengths[word_idx] >= length]
        rows.append(word_rows[word_idx])
        hashes.append(
            ~hash_bytes(
                words.data, words.starts[word_idx], np.full(len(word_idx), length)
            )
        )
    return np.concatenate(rows), np.concatenate(hashes).view(np.int64) & -SLICE_ROWS


def _match_features(
    texts: pa.Array, selected_features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (row index, feature index) pairs of the selected features found in `texts`."""
    rows, features = _extract_features(texts)
    prefilter = np.zeros(1 << _FILTER_BITS, bool)
    prefilter[selected_features >> (64 - _FILTER_BITS)] = True
    match_idx = np.flatnonzero(prefilter[features >> (64 - _FILTER_BITS)])
    match_idx = match_idx[isin_sorted(features[match_idx], selected_features)]
    pairs = np.sort(
        rows[match_idx] * len(selected_features)
        + np.searchsorted(selected_features, features[match_idx])
    )
    return np.divmod(pairs[is_run_start(pairs)], len(selected_features))


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each feature's toxic and clean document counts per slice."""
    for batch in batches:
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)
        for label in (True, False):
            for texts in iter_text_slices(
                batch["text"].filter(is_toxic == label), _COUNTING_SLICE_BYTES
            ):
                pairs = np.sort(np.add(*_extract_features(texts)))
                features = pairs[is_run_start(pairs)] & -SLICE_ROWS
                run_starts = np.flatnonzero(is_run_start(features))
                counts = np.diff(run_starts, append=len(features))
                yield pa.record_batch(
                    {
                        "cue": features[run_starts],
                        "toxic": counts * label,
                        "clean": counts * (not label),
                    }
                )


def _select_features(
    examples: DataFrame, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features most significantly overrepresented in toxic documents, and their L2 penalties.

    Features are ranked by log-likelihood ratio (LLR). The penalty grows exponentially as the LLR falls below the
    significance threshold, so words that occur in toxic documents by chance get little weight, while a rare toxic term
    is weighted according to its evidence.
    """
    n_toxic, n_clean = examples.agg(count_if("toxic"), count_if(~col("toxic"))).first()
    if not n_toxic or not n_clean:
        return np.zeros(0, np.int64), np.zeros(0)
    partial_counts = examples.mapInArrow(
        _count_features, "cue bigint, toxic bigint, clean bigint"
    )
    counts = partial_counts.groupBy("cue").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    toxic, clean = col("toxic"), col("clean")
    doc_freq = (toxic + clean) / (n_toxic + n_clean)
    llr = toxic * log(toxic / (doc_freq * n_toxic)) + clean * log(
        greatest(clean, lit(1)) / (doc_freq * n_clean)
    )
    candidates = counts.filter(
        toxic / n_toxic >= _LEAST_ODDS_RATIO * clean / n_clean
    ).withColumn("surprise", llr)
    selected = (
        candidates.orderBy(desc("surprise"), "cue")
        .limit(max_features)
        .toArrow()
        .sort_by("cue")
    )
    return selected["cue"].to_numpy(), _PENALTY * np.exp(
        np.maximum(_SURE_SURPRISE - selected["surprise"].to_numpy(), 0)
    )


def _fit_weights(
    label_counts: list[tuple[list[int], int, int]], penalties: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit L2-regularized logistic regression on (feature indices, toxic count, total count) with Adam-style updates.

    Weights are constrained to be non-negative, so adding words to a text can never lower its score. One synthetic clean
    document with no features keeps the bias defined when there are no examples.
    """
    feature_lists, toxic, total = zip(*label_counts, ([], 0, 1))
    toxic = np.array(toxic)
    total = np.array(total)
    n_features = len(penalties)
    # Model the bias as the weight of an extra feature present in every row.
    rows = np.repeat(
        np.arange(len(feature_lists)), [len(features) + 1 for features in feature_lists]
    )
    columns = np.concatenate([[*features, n_features] for features in feature_lists])
    weights, momentum, second_moment = np.zeros((3, n_features + 1))
    for step in range(1, _STEPS + 1):
        errors = total * _sigmoid(np.bincount(rows, weights[columns])) - toxic
        gradient = np.bincount(columns, errors[rows]) + np.append(
            penalties * weights[:-1], 0
        )
        momentum = 0.9 * momentum + 0.1 * gradient
        second_moment = 0.9 * second_moment + 0.1 * gradient**2
        weights -= (
            _STEP_SIZE
            * (1 - step / _STEPS)
            * momentum
            / (np.sqrt(second_moment) + 1e-9)
        )
        weights[:-1] = np.maximum(weights[:-1], 0)
    return weights[:-1], float(weights[-1])


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))
