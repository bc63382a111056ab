"""Tests for secret scanning and redaction. All credentials in this module are fake."""

import hashlib
import random
import re

from rinkledger.llm import jobs
from rinkledger.llm.secret_scan import OwnershipConfig, redact_secrets, scan_secrets
from tests.llm.corpus import collect_by_id, documents, records, read_sample_texts
from tests.support import collect_sorted_rows

FAKE_ACCESS_KEY = "AKIA" + "MADEUP4TESTS7QZX"
FAKE_HEX_SECRET = "0a1b2c3d4e5f6a7b8c9d0e1f"
FAKE_OPAQUE_TOKEN = "madeUp_7Gq2Lx9ZpR4vN8kT1wYs"
PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def spans_by_brute_force(text, whole_matches=False):
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, pattern, group, min_length in PATTERNS
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_secrets(docs, *fields, ownership=OwnershipConfig()):
    secrets_by_id = collect_by_id(scan_secrets(docs, ownership), "secrets")
    return {
        doc_id: [tuple(secret[field] for field in fields) for secret in secrets]
        for doc_id, secrets in secrets_by_id.items()
    }


def test_pattern_spans_match_brute_force_on_random_texts(spark, as_if_large):
    rng = random.Random(4)
    fragments = [
        "token",
        "PassWord=",
        "api_key: '",
        "toKen=",
        "secret",
        ":",
        " = ",
        '"',
        " ",
        "😀",
        "\n",
        "abc",
    ]
    fragments += [
        FAKE_HEX_SECRET,
        FAKE_HEX_SECRET[:-1],
        FAKE_ACCESS_KEY,
        FAKE_ACCESS_KEY[:-1],
    ]
    texts = [
        "token:token:abcdefg",
        *("".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(300)),
    ]
    findings = collect_secrets(documents(spark, texts), "kind", "start", "end")
    for doc_id, text in enumerate(texts):
        assert [
            span for span in findings[doc_id] if span[0] != "opaque"
        ] == spans_by_brute_force(text)


def test_ownership_separates_copied_examples_from_live_credentials(spark):
    rows = [(i, FAKE_ACCESS_KEY, f"owner{i}") for i in range(3)] + [
        (10 + i, f"{FAKE_HEX_SECRET} {FAKE_HEX_SECRET}", "one") for i in range(20)
    ]
    rows += [
        (30, "token=k9Xw2qLm", "a"),
        (31, "token=k9Xw2qLm", "b"),
        (32, "password=changeme", "a"),
    ]
    findings = collect_secrets(
        documents(spark, rows), "verdict", "n_owners", "n_repositories"
    )
    assert findings[0] == [("example", 3, 3)]
    assert findings[10] == [("live", 1, 20)] * 2
    assert (findings[30], findings[32]) == ([("shared", 2, 2)], [("placeholder", 1, 1)])


def test_low_confidence_candidates_are_reported_only_with_single_owner(spark):
    rows = [(i, f"see {FAKE_OPAQUE_TOKEN}x", f"owner{i}") for i in range(3)]
    rows += [
        (3, f"see {FAKE_OPAQUE_TOKEN}", "a"),
        (4, "db://app:made-up-9x@db.example", "a"),
    ]
    assert collect_secrets(documents(spark, rows), "kind", "start", "end") == {
        0: [],
        1: [],
        2: [],
        3: [("opaque", 4, 31)],
        4: [("url_password", 9, 19)],
    }


def test_owner_and_repository_accept_sql_expressions(spark):
    docs = documents(
        spark,
        [
            (1, FAKE_HEX_SECRET, "ann/app"),
            (2, FAKE_HEX_SECRET, "ann/app"),
            (3, FAKE_HEX_SECRET, "ann/lib"),
        ],
    )
    ownership = OwnershipConfig(owner="split_part(source, '/', 1)", repository="source")
    assert collect_secrets(docs, "n_owners", "n_repositories", ownership=ownership)[
        1
    ] == [(1, 2)]


def test_edge_case_rows(spark):
    long_text = "\n".join(
        hashlib.sha256(str(i).encode()).hexdigest() for i in range(20_000)
    )
    docs = documents(
        spark,
        [
            (1, None),
            (2, ""),
            (None, FAKE_HEX_SECRET, None),
            (3, FAKE_HEX_SECRET, None),
            (3, FAKE_HEX_SECRET, None),
            (4, long_text),
        ],
    )
    rows = sorted(records(scan_secrets(docs)), key=lambda row: row["doc_id"] or 0)
    assert [(row["doc_id"], len(row["secrets"])) for row in rows] == [
        (None, 1),
        (1, 0),
        (2, 0),
        (3, 1),
        (3, 1),
        (4, 20_000),
    ]
    assert (
        rows[0]["secrets"][0]["n_owners"],
        rows[0]["secrets"][0]["n_repositories"],
    ) == (1, 2)
    assert rows[-1]["secrets"][-1]["end"] == len(long_text)
    assert collect_sorted_rows(redact_secrets(docs, mask="#"), "doc_id", "text") == [
        (None, "#"),
        (1, None),
        (2, ""),
        (3, "#"),
        (3, "#"),
        (4, "\n".join("#" * 20_000)),
    ]


def test_redaction_merges_overlapping_spans_and_preserves_other_data(spark):
    docs = documents(
        spark, [f'😀 token = "{FAKE_HEX_SECRET}-x", {FAKE_ACCESS_KEY}.', "nothing here"]
    )
    redacted = redact_secrets(docs)
    assert collect_by_id(redacted, "text") == {
        0: '😀 token = "<SECRET>", <SECRET>.',
        1: "nothing here",
    }
    assert collect_sorted_rows(redacted.drop("text")) == collect_sorted_rows(
        docs.drop("text")
    )


def test_empty_input(spark):
    assert (
        scan_secrets(documents(spark, [])).count()
        == redact_secrets(documents(spark, [])).count()
        == 0
    )


def test_job_matches_brute_force(spark, sample_dir):
    def build_expected_row(doc_id, text):
        spans = spans_by_brute_force(text, whole_matches=True)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind, *_ in PATTERNS)
        return doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest()

    result = collect_sorted_rows(
        jobs.secret_spans(spark, sample_dir),
        "doc_id",
        "n_assign",
        "n_access",
        "n_hex",
        "base_sha256",
    )
    assert result == sorted(
        build_expected_row(*row) for row in read_sample_texts(sample_dir).items()
    )


def test_job_lists_full_matches_sorted_by_start_offset(spark, tmp_path):
    texts = [
        f'😀 Token = "{FAKE_HEX_SECRET}"',
        f"{FAKE_ACCESS_KEY}SECRET:abcdef",
        "token=short",
        None,
    ]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    expected = ["assign:2:35,hex:11:35", "access:0:26,assign:20:33", "", ""]
    assert collect_sorted_rows(
        jobs.secret_spans(spark, str(tmp_path)), "doc_id", "spans", "base_sha256"
    ) == [
        (doc_id, spans, hashlib.sha256(spans.encode()).hexdigest())
        for doc_id, spans in enumerate(expected)
    ]


def test_scans_password_ending_in_repeated_emoji(spark):
    docs = documents(spark, ["db://app:madeup😀😀@db.example", "token=xXxXxX9"])
    assert collect_secrets(docs, "kind", "start", "end", "verdict") == {
        0: [("url_password", 9, 17, "live")],
        1: [("assign", 6, 13, "placeholder")],
    }
