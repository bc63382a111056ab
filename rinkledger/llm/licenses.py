"""Detect license notices using conditional compression.

A text block containing a notice compresses better when the compressor is primed with that notice. Each candidate block
is compressed with every template as a raw zstandard dictionary, and the templates are ranked by the bytes they save.
Compression cannot distinguish version 2 from version 3, so the top candidates are then verified with a word-level diff.

Spark prefilters texts with a license keyword regex, so only matching texts reach Python. No shuffle is required.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from difflib import SequenceMatcher
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, col, sort_array, when
from pyspark.sql.pandas.types import from_arrow_type

from rinkledger.llm.batches import make_text_udf
from rinkledger.llm.license_templates import TEMPLATES, Template

# Every notice contains one of these keywords (case-insensitive). The regex must work in both Java and Python.
LICENSE_KEYWORD_PATTERN = r"licen[sc]e|copyright|permission|redistribut|reserved|public\s+domain|commons|cc[\s-]by|cc0"

# Words that change a notice's meaning. A match is rejected if any of them is missing or added.
_DISTINGUISHING_TERMS = re.compile(
    r"not?|non\w*|never|lesser|affero|nc|nd|sa|sharealike|noderivatives"
)
_WORD = re.compile(r"\d+(?:\.\d+)*|[^\W\d_]+")
_CANONICAL_SPELLINGS = {"licence": "license", "licenced": "licensed", "v": "version"}
_MIN_COMPRESSION_GAIN = 0.3
# Characters of block padding around a notice, and the number of preceding words checked for a negation that cancels it.
_MARGIN, _WORDS_BEFORE = 40, 3
# These settings make zstandard store literals uncompressed, so only matches can save bytes.
_COMPRESSION_PARAMS = {
    "strategy": zstandard.STRATEGY_FAST,
    "target_length": 1,
    "min_match": 4,
    "hash_log": 12,
}


class Notice(NamedTuple):
    start: int
    end: int
    license: str
    saved_bytes: int
    similarity: float
    missing: list[str]
    added: list[str]


_WORDS_ARROW_TYPE = pa.list_(pa.string())
_NOTICES_ARROW_TYPE = pa.list_(
    pa.struct(
        zip(
            Notice._fields,
            (
                pa.int64(),
                pa.int64(),
                pa.string(),
                pa.int64(),
                pa.float64(),
                _WORDS_ARROW_TYPE,
                _WORDS_ARROW_TYPE,
            ),
        )
    )
)


def scan_licenses(
    df: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    cues: str = LICENSE_KEYWORD_PATTERN,
    min_similarity: float = 0.9,
) -> DataFrame:
    """Return one row per input row with `doc_id`, its sorted distinct `licenses`, and its `notices` in text order.

    Each notice has `start` and `end` offsets (code points, end exclusive), `license`, `saved_bytes`, `similarity` (the
    fraction of template words matched in order), and the words `missing` or `added` relative to the template. Case,
    punctuation and line breaks are ignored. Among overlapping notices, the one with the highest word match score is
    kept, with ties broken by position and then license name.

    Null or empty texts have no notices. Null ids and duplicate rows are preserved. Texts of any length are scanned in
    full, using overlapping blocks. Empty input produces empty output.
    """
    if invalid := [
        template.license
        for template in templates
        if not re.search(cues, template.wording, re.IGNORECASE)
    ]:
        raise ValueError(
            f"These templates hold no cue and could never be found: {invalid}"
        )
    scan = make_text_udf(
        lambda: NoticeFinder(templates, cues, min_similarity).find_all,
        from_arrow_type(_NOTICES_ARROW_TYPE),
    )
    notices_df = df.select(
        "doc_id",
        scan(when(col("text").rlike(f"(?i){cues}"), col("text"))).alias("notices"),
    )
    return notices_df.select(
        "doc_id",
        sort_array(array_distinct("notices.license")).alias("licenses"),
        "notices",
    )


class NoticeFinder:
    """Finds license notices in text by matching against a set of templates."""

    def __init__(self, templates: Sequence[Template], cues: str, min_similarity: float):
        self._cues = re.compile(cues, re.IGNORECASE | re.ASCII)
        self._least_similarity = min_similarity
        self._plain = _build_compressor(b"")
        # Scale the block size to the template length. Chance matches in a long block would mask a short template.
        self._by_reach = defaultdict(list)
        for template in templates:
            radius = 1 << (len(template.wording) + _MARGIN).bit_length()
            self._by_reach[radius].append(_CompiledTemplate(template, self._plain))

    def find_all(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [self.find(text) for text in texts.to_pylist()], _NOTICES_ARROW_TYPE
        )

    def find(self, text: str) -> list[Notice]:
        keyword_matches = list(self._cues.finditer(text))
        candidates = []
        for radius, templates in self._by_reach.items():
            for start, end in _iter_candidate_spans(keyword_matches, radius):
                candidates += self._in_block(text, start, end, templates)
        covered, notices = bytearray(len(text)), []
        for _, notice in sorted(candidates, key=lambda scored: (-scored[0], scored[1])):
            if not any(covered[notice.start : notice.end]):
                covered[notice.start : notice.end] = b"\1" * (notice.end - notice.start)
                notices.append(notice)
        return sorted(notices)

    def _rank(
        self, words: Sequence[str], templates: Sequence[_CompiledTemplate]
    ) -> list[tuple[int, _CompiledTemplate]]:
        """Return (bytes saved, template) pairs that meet `_MIN_COMPRESSION_GAIN`, highest gain first.

        Gain is the bytes a template saves on `words` divided by the bytes it saves on its own text.
        """
        block = " ".join(words).encode()
        baseline_size = len(self._plain.compress(block))
        savings = [
            (baseline_size - len(template.compressor.compress(block)), template)
            for template in templates
        ]
        savings.sort(key=lambda saving: -saving[0] / saving[1].own_saving)
        return [
            (saved, tmpl)
            for saved, tmpl in savings
            if saved >= _MIN_COMPRESSION_GAIN * tmpl.own_saving
        ]

    def _in_block(
        self, text: str, start: int, end: int, templates: Sequence[_CompiledTemplate]
    ) -> Iterator[tuple[int, Notice]]:
        """Yield (score, notice) for the best verified match unless negated, then repeat on the text on either side."""
        segments = [list(_WORD.finditer(text, start, end))]
        while segments:
            tokens = segments.pop()
            if not tokens or not self._cues.search(
                text, tokens[0].start(), tokens[-1].end()
            ):
                continue
            words = _normalize_words(token[0] for token in tokens)
            results = (
                self._confirm(tmpl, saved, tokens, words)
                for saved, tmpl in self._rank(words, templates)
            )
            if verified := [scored for scored in results if scored]:
                score, notice = min(
                    verified, key=lambda scored: (-scored[0], scored[1])
                )
                preceding_tokens = [
                    token for token in tokens if token.end() <= notice.start
                ]
                if not {"not", "never"} & set(
                    words[: len(preceding_tokens)][-_WORDS_BEFORE:]
                ):
                    yield score, notice
                segments += [
                    preceding_tokens,
                    [token for token in tokens if token.start() >= notice.end],
                ]

    def _confirm(
        self,
        template: _CompiledTemplate,
        saved_bytes: int,
        tokens: list[re.Match],
        words: list[str],
    ) -> tuple[int, Notice] | None:
        """Verify a candidate template with a word-level diff. Return (score, notice), or None if it is rejected."""
        expected = template.words
        anchor = SequenceMatcher(
            None, expected, words, autojunk=False
        ).find_longest_match()
        padding = 4 + len(expected) // 4
        window_start = max(anchor.b - anchor.a - padding, 0)
        window = words[window_start : anchor.b - anchor.a + len(expected) + padding]
        runs = SequenceMatcher(
            None, expected, window, autojunk=False
        ).get_matching_blocks()[:-1]
        alignment = {
            run.a + i: window_start + run.b + i for run in runs for i in range(run.size)
        }
        if len(alignment) < self._least_similarity * len(expected):
            return None
        matched_positions = set(alignment.values())
        first = min(matched_positions)
        last = max(matched_positions)
        missing = [word for i, word in enumerate(expected) if i not in alignment]
        added = [words[i] for i in range(first, last) if i not in matched_positions]
        # A number only matches if it directly follows the same word as in the template.
        numbers = [i for i, word in enumerate(expected) if word[0].isdigit()]
        is_aligned = all(
            i in alignment
            and alignment.get(i - 1, alignment[i] - 1) == alignment[i] - 1
            for i in numbers
        )
        if not is_aligned or any(map(_DISTINGUISHING_TERMS.fullmatch, missing + added)):
            return None
        span = tokens[first].start(), tokens[last].end()
        notice = Notice(
            *span,
            template.license,
            saved_bytes,
            len(alignment) / len(expected),
            missing,
            added,
        )
        return len(alignment) - len(missing) - len(added), notice


class _CompiledTemplate:
    """A template's normalized words and a compressor that uses them as its dictionary."""

    def __init__(
        self, template: Template, baseline_compressor: zstandard.ZstdCompressor
    ):
        self.license = template.license
        self.words = _normalize_words(_WORD.findall(template.wording))
        content = f" {' '.join(self.words)} ".encode()
        self.compressor = _build_compressor(content)
        self.own_saving = max(
            len(baseline_compressor.compress(content))
            - len(self.compressor.compress(content)),
            1,
        )


def _iter_candidate_spans(
    keyword_matches: Sequence[re.Match], radius: int
) -> Iterator[tuple[int, int]]:
    """Yield merged spans around keyword matches, splitting long spans into blocks that overlap by `2 * radius`."""
    spans, stride = [], 2 * radius
    for match in keyword_matches:
        start = max(match.start() - radius, 0)
        end = match.end() + radius
        spans.append(
            (spans.pop()[0] if spans and start <= spans[-1][1] else start, end)
        )
    for start, end in spans:
        for block_start in range(start, max(end - stride, start + 1), stride):
            yield block_start, min(block_start + 2 * stride, end)


def _normalize_words(words: Iterable[str]) -> list[str]:
    return [
        _CANONICAL_SPELLINGS.get(word, word).removesuffix(".0")
        for word in map(str.lower, words)
    ]


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters(**_COMPRESSION_PARAMS)
    dictionary = (
        zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        if content
        else None
    )
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)
