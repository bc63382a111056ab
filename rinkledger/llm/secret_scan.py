"""Secret detection that uses ownership to distinguish live credentials from examples. Uses only Spark expressions.

Regex patterns find candidates, and distinct repositories and owners are counted per candidate hash across the corpus.
A value used by many owners comes from documentation or a template. A value with a single owner, in any number of
repositories, is probably a real credential. Only hashes are stored and shuffled, never the raw values.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    expr,
    inline,
    length,
    lit,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from rinkledger.llm.expressions import (
    let,
    coalesce_empty,
    prefix_sums,
    make_temp_column_name,
)
from rinkledger.operators.joins import null_safe_join
from rinkledger.storage.workspace import materialize_as_parquet


@dataclass(frozen=True)
class Detector:
    """Detects leftmost, non-overlapping matches of `pattern`. `group` captures the value and must end the match.

    Values that do not match `requires` are dropped. Matches from a `certain` detector are reported regardless of
    ownership; other matches are reported only if classified as live.
    """

    kind: str
    pattern: str
    group: int = 0
    requires: str = ""
    certain: bool = False


DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        requires=".{6}",
        certain=True,
    ),
    Detector("access", r"AKIA[A-Z0-9]{16,}", certain=True),
    Detector("hex", r"[0-9a-f]{24,}", certain=True),
    Detector("url_password", r"://[^\s:/@]++:([^\s/@]{6,}+)(?=@)", group=1),
    Detector(
        "opaque",
        r"(?<![\w+-])[\w+-]{24,}+={0,2}",
        requires=r"^(?=.*[a-z])(?=.*[A-Z])(?:\D*+\d){2}",
    ),
)
HIGH_CONFIDENCE_KINDS = tuple(
    detector.kind for detector in DETECTORS if detector.certain
)

# Matches common placeholders and runs of one repeated character. Java's case-insensitive backreferences read past the
# end of the text on characters such as emoji, so only the backreference for letters ignores case.
_PLACEHOLDER = r"(?i:example|sample|dummy|placeholder|change_?me|your[_-]|password|redacted|123456|([a-z])\1{5})|(.)\2{5}"
_SPAN_SCHEMA = "struct<start:int,rank:int,end:int,match_start:int,kind:string,value_hash:string,plausible:boolean>"


@dataclass(frozen=True)
class OwnershipConfig:
    """SQL expressions for a document's owner and repository, and thresholds for classifying a value as an example.

    An example has at least `example_owners` owners, or multiple owners and at least `example_repositories` repositories.
    """

    owner: str = "source"
    repository: str = "doc_id"
    example_owners: int = 3
    example_repositories: int = 10


def scan_secrets(
    docs: DataFrame, config: OwnershipConfig = OwnershipConfig()
) -> DataFrame:
    """Return `doc_id` and `secrets` for each input row, with secrets sorted by start and then by `DETECTORS` order.

    Each secret has `start` and `end` (code points, end exclusive), `kind`, `n_repositories`, `n_owners` and a `verdict`:
    `example` if widely copied, else `placeholder` for a dummy value, else `live` with one owner and `shared` with more.
    `start` is the offset of the value. `match_start` is the offset of the full match, including an assignment's key.

    Null text has no secrets. Null owners count as one owner, and null repositories as one repository per owner.
    Duplicate rows get the same result and are counted once; null ids are preserved. Texts are never truncated. Empty
    input produces empty output.
    """
    candidates = _candidates(docs, config)
    secrets = _classify_candidates(candidates, config)
    joined = null_safe_join(
        candidates.select("doc_id", "text_hash"),
        secrets,
        ["doc_id", "text_hash"],
        "left",
    )
    return joined.select("doc_id", coalesce("secrets", array()).alias("secrets"))


def redact_secrets(
    docs: DataFrame, config: OwnershipConfig = OwnershipConfig(), mask: str = "<SECRET>"
) -> DataFrame:
    """Replace each `scan_secrets` finding with `mask`, keeping all rows and columns. Overlaps share one mask."""
    temp_names = {
        name: make_temp_column_name() for name in ("doc_id", "text_hash", "secrets")
    }
    doc_id, text_hash, secrets = map(col, temp_names.values())
    classified = _classify_candidates(
        _candidates(docs, config), config
    ).withColumnsRenamed(temp_names)
    joined = docs.join(
        classified,
        doc_id.eqNullSafe(col("doc_id")) & (text_hash == xxhash64("text")),
        "left",
    )
    text = when(secrets.isNull(), col("text")).otherwise(
        _mask_spans(col("text"), secrets, mask)
    )
    return joined.withColumn("text", text).drop(*temp_names.values())


def _candidates(docs: DataFrame, config: OwnershipConfig) -> DataFrame:
    """Run all detectors in a single pass and materialize the candidate spans without the text."""
    ownership_cols = expr(config.owner).alias("owner"), expr(config.repository).alias(
        "repository"
    )
    texts = docs.select(
        "doc_id",
        *ownership_cols,
        xxhash64("text").alias("text_hash"),
        coalesce_empty("text"),
    )
    spans = concat(
        *(
            _spans(col("text"), detector, rank)
            for rank, detector in enumerate(DETECTORS)
        )
    )
    return materialize_as_parquet(texts.withColumn("spans", spans).drop("text"))


def _spans(text: Column, detector: Detector, rank: int) -> Column:
    """Return the spans a detector finds in a text. End offsets are prefix sums of the gap and match lengths."""
    pattern = lit(detector.pattern)

    def build_span(value: Column, match: Column, end: Column) -> Column:
        start = end - length(value)
        match_start = end - length(match)
        is_plausible = ~value.rlike(_PLACEHOLDER)
        fields = struct(
            start,
            lit(rank),
            end,
            match_start,
            lit(detector.kind),
            sha2(value, 256),
            is_plausible,
        )
        return when(value.rlike(detector.requires), fields.cast(_SPAN_SCHEMA))

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, detector.pattern), 1, size(matches))
        ends = prefix_sums(
            zip_with(gaps, matches, lambda gap, match: length(gap) + length(match))
        )
        values = (
            regexp_extract_all(text, pattern, detector.group)
            if detector.group
            else matches
        )
        pairs = zip_with(values, matches, lambda value, match: array(value, match))
        spans = zip_with(
            pairs, ends, lambda pair, end: build_span(pair[0], pair[1], end)
        )
        return when(
            size(matches) > 0, F.filter(spans, lambda span: span.isNotNull())
        ).otherwise(array())

    return let(regexp_extract_all(text, pattern, 0), locate_matches)


def _classify_candidates(candidates: DataFrame, config: OwnershipConfig) -> DataFrame:
    """Classify candidates and return (`doc_id`, `text_hash`, `secrets`) for documents with secrets to report."""
    spans = candidates.select(
        "doc_id", "text_hash", "owner", "repository", inline("spans")
    )
    # Aggregate in three stages, each with a map-side combine, to avoid skew from a hot value or owner.
    occurrences = spans.select("value_hash", "owner", "repository").distinct()
    per_owner = occurrences.groupBy("value_hash", "owner").count()
    counts = per_owner.groupBy("value_hash").agg(
        F.sum("count").alias("n_repositories"), count("*").alias("n_owners")
    )

    n_owners = col("n_owners")
    n_repos = col("n_repositories")
    is_example = (n_owners >= config.example_owners) | (
        (n_owners > 1) & (n_repos >= config.example_repositories)
    )
    verdict = (
        when(is_example, "example")
        .when(~col("plausible"), "placeholder")
        .when(n_owners == 1, "live")
    )
    classified = null_safe_join(spans, counts, ["value_hash"]).withColumn(
        "verdict", verdict.otherwise("shared")
    )
    findings = classified.filter(
        col("kind").isin(*HIGH_CONFIDENCE_KINDS) | (col("verdict") == "live")
    )
    secret = struct(
        "start",
        "rank",
        "end",
        "match_start",
        "kind",
        "n_repositories",
        "n_owners",
        "verdict",
    )
    secrets = transform(
        sort_array(collect_set(secret)), lambda finding: finding.dropFields("rank")
    )
    return findings.groupBy("doc_id", "text_hash").agg(secrets.alias("secrets"))


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Redact spans by joining the text outside them with `mask`.

    With starts and ends sorted independently, there is a gap wherever an end precedes the next start.
    """
    gap_starts = array_prepend(sort_array(spans["end"]), 0)
    gap_ends = array_append(sort_array(spans["start"]), length(text))

    def extract_gaps(characters: Column) -> Column:
        def extract_gap(start: Column, end: Column) -> Column:
            gap_text = array_join(
                transform(sequence(start, end - 1), lambda i: characters[i]), ""
            )
            return when(start < end, gap_text).when(start == end, "")

        return zip_with(gap_starts, gap_ends, extract_gap)

    # Index into a character array, since substring would rescan the text from the start for each span.
    return array_join(let(split(text, ""), extract_gaps), mask)
