"""Tests for patience diff alignment and license scanning on synthetic documents."""

from itertools import combinations, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fareline.llm.license_templates import TEMPLATES
from fareline.llm.licenses import scan_licenses
from fareline.llm.patience import align, longest_increasing_subsequence
from fareline.llm.queries import license_findings
from fareline.llm.tables import read_corpus_table
from tests.llm.corpus import (
    assert_other_columns_preserved,
    make_documents,
    edge_case_documents,
    random_text,
)

MIT = TEMPLATES[0][1]
WORDS = st.lists(st.sampled_from("abcdefgh"), max_size=20)


def scan_texts(spark, texts, **options):
    return [
        row.licenses
        for row in scan_licenses(
            make_documents(spark, enumerate(texts)), **options
        ).collect()
    ]


@settings(deadline=None, database=None)
@given(st.permutations(range(7)))
def test_longest_increasing_subsequence_matches_brute_force(values):
    increasing_subsequences = [
        c
        for size in range(8)
        for c in combinations(values, size)
        if list(c) == sorted(c)
    ]
    actual = tuple(
        value for _, value in longest_increasing_subsequence(list(enumerate(values)))
    )
    assert actual in increasing_subsequences and len(actual) == len(
        increasing_subsequences[-1]
    )


@settings(deadline=None, database=None)
@given(WORDS, WORDS)
def test_alignment_pairs_equal_words_in_order(text, template):
    pairs = align(text, template)
    assert all(
        text[text_index] == template[template_index]
        for text_index, template_index in pairs
    )
    assert all(a < c and b < d for (a, b), (c, d) in pairwise(pairs))
    assert len(align(text, text)) == len(text)


def test_aligns_words_unique_within_gap_and_skips_moved_word():
    text = "moved 1 of 2 A 3 of 4 B 5".split()
    template = "6 of 7 A 8 of 9 B moved".split()
    assert align(text, template) == [(2, 1), (4, 3), (6, 5), (8, 7)]


def test_distinguishes_similar_license_templates(spark):
    results = scan_texts(
        spark,
        [
            f"{random_text(1)}\n{license_text.upper()}\n{random_text(2)}"
            for _, license_text in TEMPLATES
        ],
    )
    assert [[match[:2] for match in matches] for matches in results] == [
        [(name, 1.0)] for name, _ in TEMPLATES
    ]


def test_reports_coverage_of_edited_license_and_ignores_truncated_license(spark):
    edited_text = MIT.replace("free of charge", "at no cost").replace(
        "any person", "any person or robot"
    )
    (match,), truncated_matches = scan_texts(
        spark, [edited_text.replace("\n", "\n * "), MIT[: len(MIT) // 2]]
    )
    assert (match.license, match.coverage, truncated_matches) == (
        "MIT",
        pytest.approx(1 - 3 / 88, abs=0.002),
        [],
    )


def test_locates_and_deduplicates_notices_at_end_of_long_text(spark):
    text = f"İ {random_text(1, 50_000)} All rights reserved. All rights reserved. Released under the MIT License."
    (matches,) = scan_texts(spark, [text])
    assert [text[match.start : match.end] for match in matches] == [
        "under the MIT License",
        "All rights reserved",
    ]


def test_ignores_scattered_or_shuffled_license_words(spark):
    texts = [
        f"all {random_text(1)} rights {random_text(2)} reserved",
        "reserved rights all",
        " ".join(sorted(MIT.split())),
    ]
    assert scan_texts(spark, texts) == [[], [], []]


def test_window_pruning_does_not_miss_matches(spark):
    template = "a b c a d e b f".split()
    texts = [
        [letter for letter in random_text(n, 30) if letter in "abcdefg"]
        for n in range(200)
    ]
    max_coverages = [
        max(
            len(align(words[start : start + 10], template))
            for start in range(len(words))
            if words[start] in template
        )
        / 8
        for words in texts
    ]
    results = scan_texts(
        spark,
        map(" ".join, texts),
        templates=[("made-up", " ".join(template))],
        min_coverage=0.6,
    )
    assert [[match.coverage for match in matches] for matches in results] == [
        [coverage] * (coverage >= 0.6) for coverage in max_coverages
    ]
    assert 0 < sum(map(len, results)) < len(texts)


def test_handles_edge_case_rows_and_empty_input(spark):
    scanned_df = scan_licenses(make_documents(spark, edge_case_documents()))
    assert [row.licenses for row in scanned_df.collect()] == [[]] * len(
        edge_case_documents()
    )
    assert_other_columns_preserved(scanned_df, "licenses")
    assert scan_texts(spark, []) == []


def test_finds_all_license_notices_in_corpus(spark, region_dir):
    license_by_phrase = {
        "MIT License": "MIT",
        "Apache License, Version 2.0": "Apache-2.0",
        "General Public License, version 3": "GPL-3.0",
        "CC BY-NC 4.0": "CC-BY-NC-4.0",
        "All rights reserved": "LicenseRef-All-Rights-Reserved",
    }
    docs = read_corpus_table(spark, region_dir, "documents")
    rows = license_findings(spark, region_dir).join(docs, "doc_id").collect()
    assert {row.license for row in rows} == {None, *license_by_phrase.values()}
    for row in rows:
        assert set(row.all_licenses.split(",")) - {""} == {
            name for phrase, name in license_by_phrase.items() if phrase in row.text
        }
