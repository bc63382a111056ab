"""Text quality scoring with weak supervision, using only Spark expressions.

Each rule votes good or bad on a document, or abstains. No labels are needed: expectation-maximisation estimates each
rule's accuracy from the agreement between rules, and the votes are combined into a probability that the document is
good. A single noisy rule therefore does not reject a document, as it would if all rules had to pass.

The texts are scanned once. The model is fitted on all documents, aggregated into counts per vote pattern. There are at
most `3 ** n_rules` patterns.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    btrim,
    col,
    concat_ws,
    exp,
    expr,
    get,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from rinkledger.llm.expressions import let, coalesce_empty
from rinkledger.storage.workspace import materialize_as_parquet

GOOD, ABSTAIN, BAD = 1, 0, -1
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
REPEAT_WINDOW = 5

# Priors for the label model, and their weight as a pseudo-count of documents.
_ASSUMED_GOOD_SHARE = 0.8
_ASSUMED_ON_GOOD = 0.98
_ASSUMED_ON_BAD = 0.5
_ASSUMED_DOCUMENTS = 10
_MAX_STEPS, _TOLERANCE = 500, 1e-8


@dataclass(frozen=True)
class Rule:
    """A labelling function with two SQL conditions on `compute_text_metrics` columns. Abstains if neither is true."""

    name: str
    good_if: str
    bad_if: str

    def vote(self) -> Column:
        return (
            when(expr(self.bad_if), BAD)
            .when(expr(self.good_if), GOOD)
            .otherwise(ABSTAIN)
        )


RULES = (
    Rule("length", "n_words >= 50", "n_words < 15"),
    Rule("symbols", "n_symbols < 0.03 * n_words", "n_symbols > 0.15 * n_words"),
    Rule(
        "letters",
        "n_non_letters < 0.09 * word_chars",
        "n_non_letters > 0.25 * word_chars",
    ),
    Rule(
        "wordless_tokens", "n_wordless < 0.05 * n_words", "n_wordless > 0.25 * n_words"
    ),
    Rule("capitals", "n_capitals < 0.12 * word_chars", "n_capitals > 0.4 * word_chars"),
    Rule(
        "short_words",
        "n_short_words > 0.12 * n_words",
        "n_words >= 20 AND n_short_words < 0.03 * n_words",
    ),
    Rule(
        "word_length",
        "try_divide(word_chars, n_words) BETWEEN 3 AND 10",
        "word_chars > 14 * n_words",
    ),
    Rule(
        "vocabulary",
        "n_distinct_words > 4 * sqrt(n_words)",
        "n_distinct_words < 2 * sqrt(n_words)",
    ),
    Rule(
        "repeated_lines", "n_dup_lines < 0.1 * n_lines", "n_dup_lines > 0.3 * n_lines"
    ),
    Rule(
        "repeated_phrases",
        "n_repeat_words < 0.05 * n_words",
        "n_repeat_words > 0.2 * n_words",
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good documents and each rule's accuracy on good and bad documents, excluding abstentions."""

    good_share: float
    on_good: tuple[float, ...]
    on_bad: tuple[float, ...]

    @property
    def prior_log_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    def evidence(self) -> list[dict[int, float]]:
        """Return each rule's log-odds weight per vote. A rule that is no better than chance gets zero weight."""
        return [
            {
                BAD: min(math.log((1 - good) / bad), 0.0),
                ABSTAIN: 0.0,
                GOOD: max(math.log(good / (1 - bad)), 0.0),
            }
            for good, bad in zip(self.on_good, self.on_bad)
        ]

    def posterior(self, votes: Column) -> Column:
        """Return the probability that a document is good, given its array of votes."""
        terms = (
            when(votes[i] == GOOD, weights[GOOD])
            .when(votes[i] == BAD, weights[BAD])
            .otherwise(0.0)
            for i, weights in enumerate(self.evidence())
        )
        return 1 / (1 + exp(-sum(terms, lit(self.prior_log_odds))))


def score_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Score each row, returning the `compute_text_metrics` columns, `base_failed`, `kept`, `quality` and `objections`.

    `quality` is the posterior probability, and `objections` lists the rules that voted bad. `base_failed` flags texts
    with fewer than 10 words or more than 20 percent of their words in repeated phrases. Other texts are kept if their
    probability is at least `min_probability`.

    Null text is treated as empty and fails. Ids are passed through; rows with null ids and duplicate rows each count
    towards the fit and appear in the output. Texts are never truncated. Empty input produces empty output.
    """
    metrics = materialize_as_parquet(compute_text_metrics(docs))
    with_votes = metrics.withColumn("votes", array(*(rule.vote() for rule in rules)))
    pattern_counts = {
        tuple(votes): count
        for votes, count in with_votes.groupBy("votes").count().collect()
    }
    quality = fit_label_model(pattern_counts, len(rules)).posterior(col("votes"))
    base_failed = expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words")
    failed_rules = F.filter(
        lit([rule.name for rule in rules]), lambda _, i: col("votes")[i] == BAD
    )
    return with_votes.select(
        *metrics.columns,
        base_failed.alias("base_failed"),
        (~base_failed & (quality >= min_probability)).alias("kept"),
        quality.alias("quality"),
        failed_rules.alias("objections"),
    )


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and the counts used by the quality rules. Words are split on ASCII whitespace."""

    def count_matches(pattern: str) -> Column:
        return regexp_count("text", lit(pattern))

    tokenized = docs.select("doc_id", coalesce_empty("text")).select(
        "*",
        regexp_extract_all("text", lit(WORD_PATTERN), 0).alias("words"),
        F.filter(
            split("text", "\n"), lambda line: btrim(line, lit(" \t\v\f\r")) != ""
        ).alias("lines"),
    )
    metrics = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": count_matches("[#*$%&|<>]"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_words_in_repeated_windows(col("words")),
        "n_lines": size("lines"),
        "n_distinct_words": size(array_distinct("words")),
        "n_capitals": count_matches(r"\p{Lu}"),
        "n_non_letters": count_matches(r"[^\p{L}\s\p{M}]"),
        "n_wordless": count_matches(r"(?<!\S)[^\p{L}\s]++(?!\S)"),
        "n_short_words": count_matches(r" \p{L}{1,3}+(?= )"),
    }
    return tokenized.select(
        "doc_id",
        *(metric.cast("bigint").alias(name) for name, metric in metrics.items()),
    )


def _count_words_in_repeated_windows(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs at least twice in the text."""
    last_start = size(words) - REPEAT_WINDOW
    starts = sequence(lit(0), last_start)

    def find_repeat_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                get(sorted_ngrams, i - 1)["window"], get(sorted_ngrams, i + 1)["window"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(repeats: Column) -> Column:
        increments = transform(
            repeats,
            lambda start, i: least(start - get(repeats, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    def count_repeated_words(ngrams: Column) -> Column:
        sorted_ngrams = sort_array(
            transform(ngrams, lambda x, i: struct(x.alias("window"), i.alias("start")))
        )
        all_distinct = size(array_distinct(ngrams)) == size(ngrams)
        return when(all_distinct, 0).otherwise(
            let(let(sorted_ngrams, find_repeat_starts), count_covered_words)
        )

    ngrams = transform(
        starts, lambda i: concat_ws(" ", *(words[i + k] for k in range(REPEAT_WINDOW)))
    )
    return when(last_start > 0, let(ngrams, count_repeated_words)).otherwise(0)


def fit_label_model(
    pattern_counts: Mapping[tuple[int, ...], int], n_rules: int
) -> LabelModel:
    """Fit the label model by expectation-maximisation on document counts per vote pattern."""
    model = LabelModel(
        _ASSUMED_GOOD_SHARE, (_ASSUMED_ON_GOOD,) * n_rules, (_ASSUMED_ON_BAD,) * n_rules
    )
    sorted_patterns = sorted(pattern_counts.items())
    for _ in range(_MAX_STEPS):
        rule_weights, good_counts, bad_counts = model.evidence(), {}, {}
        for votes, count in sorted_patterns:
            log_odds = model.prior_log_odds + sum(
                weights[vote] for weights, vote in zip(rule_weights, votes)
            )
            good_counts[votes] = count / (1 + math.exp(-log_odds))
            bad_counts[votes] = count - good_counts[votes]
        previous_model, model = model, LabelModel(
            _smooth_rate(
                sum(good_counts.values()), sum(bad_counts.values()), _ASSUMED_GOOD_SHARE
            ),
            tuple(
                _estimate_accuracy(good_counts, i, GOOD, _ASSUMED_ON_GOOD)
                for i in range(n_rules)
            ),
            tuple(
                _estimate_accuracy(bad_counts, i, BAD, _ASSUMED_ON_BAD)
                for i in range(n_rules)
            ),
        )
        if (
            math.dist(
                *(
                    (m.good_share, *m.on_good, *m.on_bad)
                    for m in (previous_model, model)
                )
            )
            < _TOLERANCE
        ):
            break
    return model


def _estimate_accuracy(
    counts: Mapping[tuple[int, ...], float], rule_idx: int, label: int, prior: float
) -> float:
    hits, misses = (
        sum(n for votes, n in counts.items() if votes[rule_idx] == vote)
        for vote in (label, -label)
    )
    return _smooth_rate(hits, misses, prior)


def _smooth_rate(hits: float, misses: float, prior: float) -> float:
    return (hits + prior * _ASSUMED_DOCUMENTS) / (hits + misses + _ASSUMED_DOCUMENTS)
