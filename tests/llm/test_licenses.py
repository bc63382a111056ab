import textwrap

import pytest

from rinkledger.llm import jobs
from rinkledger.llm.license_templates import TEMPLATES, Template
from rinkledger.llm.licenses import LICENSE_KEYWORD_PATTERN, NoticeFinder, scan_licenses
from tests.llm.corpus import collect_by_id, documents, read_sample_texts, generate_text
from tests.support import collect_sorted_rows

MIT_TEXT = max(
    (template.wording for template in TEMPLATES if template.license == "MIT"), key=len
)
SAMPLE_NOTICES = {
    "Apache-2.0": "Apache License, Version 2.0",
    "CC-BY-NC-4.0": "CC BY-NC 4.0",
    "GPL-3.0": "GNU General Public License, version 3",
    "LicenseRef-All-Rights-Reserved": "All rights reserved",
    "MIT": "MIT License",
}


@pytest.fixture(scope="module")
def finder():
    return NoticeFinder(TEMPLATES, LICENSE_KEYWORD_PATTERN, 0.9)


def test_detects_every_template_in_embedded_line_wrapped_comment(finder):
    for seed, template in enumerate(TEMPLATES):
        comment = "\n".join(
            f" * {line}" for line in textwrap.wrap(template.wording.upper(), 50)
        )
        notices = finder.find(
            f"{generate_text(300, seed)}\n{comment}\n{generate_text(300, -seed)}"
        )
        assert [(n.license, n.similarity, n.missing, n.added) for n in notices] == [
            (template.license, 1.0, [], [])
        ]


def test_modified_notice_reports_missing_and_added_words(finder):
    text = "😀 " + MIT_TEXT.replace("sublicense, ", "").replace(
        "any person", "any natural person"
    )
    [notice] = finder.find(text)
    assert (notice.license, notice.missing, notice.added) == (
        "MIT",
        ["sublicense"],
        ["natural"],
    )
    assert (notice.start, notice.end) == (2, len(text) - 1)
    assert notice.saved_bytes > 150


def test_short_notice_matches_with_extra_words(finder):
    [notice] = finder.find(
        "Distributed under the terms of the GNU General Public Licence v3.0"
    )
    assert (notice.license, notice.missing, sorted(notice.added)) == (
        "GPL-3.0",
        [],
        ["of", "terms", "the"],
    )


@pytest.mark.parametrize(
    "text",
    [
        "Under the GNU General Public License, version 7.",
        "Licensed under the Apache License, Version 1.1, section 2.",
        "This is not released under the MIT License.",
        "Their driving license was issued at MIT, and a table was reserved for all.",
        MIT_TEXT.replace("is hereby granted", "is hereby not granted"),
    ],
)
def test_rejects_near_misses(finder, text):
    assert finder.find(text) == []


def test_consecutive_notices_are_each_detected_once(finder):
    text = (
        "Released under the MIT License. Licensed under CC BY-NC-SA 4.0. All rights reserved.\n"
        * 60
    )
    assert [n.license for n in finder.find(text)] == [
        "MIT",
        "CC-BY-NC-SA-4.0",
        "LicenseRef-All-Rights-Reserved",
    ] * 60


def test_selects_correct_version_among_many_similar_templates():
    # The templates are synthetic. The similar ones compress the text better but have the wrong version numbers.
    prefix = "house license version"
    terms = generate_text(30, "terms").split()
    similar_templates = [
        Template(f"House-{n}", f"{prefix} {n} {' '.join(terms)}") for n in range(10, 40)
    ]
    reworded = " ".join(
        "other" if position in (10, 20) else word for position, word in enumerate(terms)
    )
    finder = NoticeFinder(
        [*similar_templates, Template("House-77", f"{prefix} 77 {reworded}")],
        LICENSE_KEYWORD_PATTERN,
        0.9,
    )
    assert [
        notice.license for notice in finder.find(f"{prefix} 77 {' '.join(terms)}")
    ] == ["House-77"]


def test_custom_templates_must_match_keyword_pattern(spark):
    docs = documents(spark, ["Shared on house terms, for staff only."])
    custom_templates = [Template("House", "on house terms, for staff")]
    assert collect_by_id(
        scan_licenses(docs, custom_templates, cues="terms"), "licenses"
    ) == {0: ["House"]}
    with pytest.raises(ValueError, match="House"):
        scan_licenses(docs, custom_templates)


def test_edge_case_rows(spark):
    notice = "Released under the MIT licence."
    rows = [
        (None, notice),
        (1, None),
        (2, ""),
        (3, notice),
        (3, notice),
        (4, f"{generate_text(200_000, 1)} {notice}"),
    ]
    assert collect_sorted_rows(
        scan_licenses(documents(spark, rows)), "doc_id", "licenses"
    ) == [
        (None, ["MIT"]),
        (1, []),
        (2, []),
        (3, ["MIT"]),
        (3, ["MIT"]),
        (4, ["MIT"]),
    ]


def test_empty_input(spark):
    assert scan_licenses(documents(spark, [])).collect() == []


def test_job_matches_substring_search(spark, sample_dir):
    texts = read_sample_texts(sample_dir)
    expected = {
        i: [name for name, phrase in SAMPLE_NOTICES.items() if phrase in text]
        for i, text in texts.items()
    }
    assert sum(map(len, expected.values())) > 20
    assert (
        collect_by_id(jobs.license_notices(spark, sample_dir), "licenses") == expected
    )
