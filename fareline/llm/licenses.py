"""Detect license texts and notices in documents using patience alignment against templates.

Each template is aligned against sliding windows slightly longer than itself, so words scattered across a long document
cannot form a match. The word overlap between a window and the template is an upper bound on the alignment length.
This bound prunes nearly all documents and windows before alignment, with no false negatives.
"""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from fareline.llm.columns import make_text_udf, text_bytes
from fareline.llm.license_templates import TEMPLATES
from fareline.llm.patience import align

MIN_COVERAGE = 0.9

_WORD = re.compile(r"[^\W_]+")
# Window length relative to the template. The extra length allows for names, list numbers and inserted words.
_WINDOW_LENGTH_FACTOR = 1.25


class _Template(NamedTuple):
    license: str
    words: list[str]
    counts: Counter
    needed: int


class _Match(NamedTuple):
    """A template match. Sorts best first: by `deficit` (missing minus matched words), then by license name."""

    deficit: int
    license: str
    coverage: float
    first: int
    last: int


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Add a `licenses` array of the matches found anywhere in `text`, best first. Each has `license`, `coverage`, and
    `start` and `end` offsets in code points.

    `templates` contains (license, template text) pairs. Coverage is the fraction of template words that align, ignoring
    case and punctuation. When matches overlap, as with related licenses, only the best is kept, with ties broken by
    name. Each license is listed at most once. Null and empty texts yield an empty array.
    """
    if not 0 < min_coverage <= 1:
        raise ValueError("min_coverage must be above 0 and at most 1")
    tokenized_templates = [
        _Template(
            name, words, Counter(words), math.ceil(round(min_coverage * len(words), 9))
        )
        for name, template_text in templates
        if (words := _WORD.findall(_lower(template_text)))
    ]
    inverted_index = defaultdict(list)
    for template_idx, template in enumerate(tokenized_templates):
        for word, count in template.counts.items():
            inverted_index[word].append((template_idx, count))

    def detect_licenses(raw_text: bytes) -> list[tuple[str, float, int, int]]:
        text = _lower(raw_text.decode(errors="replace"))
        words = _WORD.findall(text)
        overlap_bounds = [0] * len(tokenized_templates)
        for word in inverted_index.keys() & words:
            for template_idx, count in inverted_index[word]:
                overlap_bounds[template_idx] += count
        candidates = (
            template
            for template, count in zip(tokenized_templates, overlap_bounds)
            if count >= template.needed
        )
        matches = _resolve_competing_matches(
            [
                match
                for template in candidates
                if (match := _best_match(words, template))
            ]
        )
        spans = [word.span() for word in _WORD.finditer(text)] if matches else []
        return [
            (match.license, match.coverage, spans[match.first][0], spans[match.last][1])
            for match in matches
        ]

    licenses_udf = make_text_udf(
        detect_licenses,
        "array<struct<license: string, coverage: double, start: bigint, end: bigint>>",
    )
    return docs.withColumn("licenses", licenses_udf(text_bytes()))


def _lower(text: str) -> str:
    """Lowercase `text`, preserving offsets. Only the dotted capital I would otherwise expand to two code points."""
    return text.replace("İ", "i").lower()


def _find_candidate_windows(
    words: Sequence[str], template: _Template, length: int
) -> Iterator[tuple[int, int]]:
    """Yield (overlap, start) for each window that starts on a template word and contains enough template words."""
    positions = [pos for pos, word in enumerate(words) if word in template.counts]
    missing = template.counts.copy()
    overlap = 0
    next_idx = 0
    for start in positions:
        while next_idx < len(positions) and positions[next_idx] < start + length:
            word = words[positions[next_idx]]
            overlap += missing[word] > 0
            missing[word] -= 1
            next_idx += 1
        if overlap >= template.needed:
            yield overlap, start
        missing[words[start]] += 1
        overlap -= missing[words[start]] > 0


def _best_match(words: Sequence[str], template: _Template) -> _Match | None:
    length = int(_WINDOW_LENGTH_FACTOR * len(template.words))
    best: list[int] = []
    for overlap, start in sorted(
        _find_candidate_windows(words, template, length), key=lambda window: -window[0]
    ):
        if overlap <= len(best):
            break
        best = max(
            best,
            [
                start + pos
                for pos, _ in align(words[start : start + length], template.words)
            ],
            key=len,
        )
    if len(best) < template.needed:
        return None
    template_length = len(template.words)
    return _Match(
        template_length - 2 * len(best),
        template.license,
        len(best) / template_length,
        best[0],
        best[-1],
    )


def _resolve_competing_matches(matches: Sequence[_Match]) -> list[_Match]:
    selected: list[_Match] = []
    for match in sorted(matches):
        if all(
            match.license != other.license
            and (match.last < other.first or other.last < match.first)
            for other in selected
        ):
            selected.append(match)
    return selected
