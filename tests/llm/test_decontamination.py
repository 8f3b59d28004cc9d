"""Tests for benchmark decontamination, checked against a brute-force lookup of every window."""

import random

import numpy as np
import pytest

from fareline.llm import decontamination
from fareline.llm.decontamination import (
    BENCHMARK_BYTES,
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from tests.llm import brute_force
from tests.llm.corpus import (
    assert_other_columns_preserved,
    multiset,
    make_documents,
    edge_case_documents,
    random_text,
    table,
)

# Synthetic benchmark with long and short items, a duplicate ID, a duplicate text, and null and empty fields.
QUESTION = "Which tram runs from the harbour to the old town on Sundays?"
ITEMS = [
    (10, QUESTION),
    (9, QUESTION),
    (2, "blue-green"),
    (2, "É 42"),
    (None, "secret word"),
    (3, None),
    (4, "?!"),
]
ROWS = [
    (1, f"Quiz: {QUESTION.upper().replace(' ', ' - ')} Answer."),
    (2, "which tram runs from the harbour to the old city"),
    (3, f"{random_text(3, 30_000)} runs from the harbour to the old town on sundays"),
    (4, "Blue green, blue_green; É 42 and é 42"),
    (5, "the secret word"),
    *edge_case_documents(),
]
RESULT_COLUMNS = ("doc_id", "n_words", "spans", "item_ids")


def make_benchmark(spark, items=ITEMS):
    return table(spark, "item_id bigint, text string", items)


def test_finds_known_matches_among_edge_case_rows(spark):
    contamination_df = find_contamination(
        make_documents(spark, ROWS), make_benchmark(spark)
    )
    assert multiset(contamination_df.select(*RESULT_COLUMNS)) == multiset(
        brute_force.contamination(ROWS, ITEMS)
    )
    assert contamination_df.filter("contaminated").select(
        "doc_id", "n_hit", "item_ids"
    ).collect() == [
        (1, 12, ["10", "9"]),
        (3, 10, ["10", "9"]),
        (4, 6, ["2"]),
        (5, 2, []),
    ]
    assert_other_columns_preserved(
        contamination_df, "n_words", "spans", "item_ids", "n_hit", "contaminated"
    )


@pytest.mark.parametrize("obstacle", ["none", "small broadcasts", "colliding hashes"])
def test_overlapping_windows_match_brute_force_on_small_vocabulary(
    spark, configure, monkeypatch, obstacle
):
    if obstacle == "small broadcasts":
        configure({BENCHMARK_BYTES.key: 120})
    if obstacle == "colliding hashes":
        monkeypatch.setattr(decontamination, "_MULTIPLIER", np.uint64(1))
    rng = random.Random(4)
    items = [(n % 17, " ".join(rng.choices("abcd", k=3 + n % 7))) for n in range(20)]
    rows = [(n, " ".join(rng.choices("abcde", k=n))) for n in range(80)]
    contamination_df = find_contamination(
        make_documents(spark, rows), make_benchmark(spark, items), window_words=5
    )
    assert multiset(contamination_df.select(*RESULT_COLUMNS)) == multiset(
        brute_force.contamination(rows, items, 5)
    )


def test_removes_contaminated_documents_or_spans(spark):
    docs = make_documents(spark, ROWS)
    filtered_df = drop_contaminated(docs, make_benchmark(spark))
    redacted_df = remove_contaminated_spans(docs, make_benchmark(spark))
    clean_rows = [ROWS[1], *edge_case_documents()]
    assert multiset(filtered_df.select("doc_id", "text")) == multiset(clean_rows)
    redacted_rows = [
        (1, "Quiz: ? Answer."),
        (3, f"{random_text(3, 30_000)} "),
        (4, " and é 42"),
        (5, "the "),
    ]
    assert multiset(redacted_df.select("doc_id", "text")) == multiset(
        clean_rows + redacted_rows
    )
    assert_other_columns_preserved(filtered_df)
    assert_other_columns_preserved(redacted_df)


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        find_contamination(make_documents(spark, []), make_benchmark(spark)).collect()
        == []
    )
    contamination_df = find_contamination(
        make_documents(spark, ROWS[:1]), make_benchmark(spark, [])
    )
    assert contamination_df.select(*RESULT_COLUMNS).collect() == [(1, 14, [], [])]
