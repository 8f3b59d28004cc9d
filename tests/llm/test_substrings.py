"""Test suffix arrays against naive sorting, and substring deduplication against a brute-force index of all windows."""

import random
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fareline.llm import winnowing
from fareline.llm.substrings import (
    MAX_EXCERPTS_PER_ANCHOR,
    BLOCK_BYTES,
    SHARD_BYTES,
    remove_repeated_substrings,
)
from fareline.llm.suffix_array import lcp_array, find_min_owners, suffix_array
from tests.llm import brute_force
from tests.llm.corpus import (
    NO_BROADCASTS,
    assert_other_columns_preserved,
    multiset,
    make_documents,
    edge_case_documents,
    random_text,
)

REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"\0", b"\0" * 7, b"a", b"ab" * 9, b"\xff"]), min_size=1
).map(b"".join)
SMALL_SHARD_CONF = {
    BLOCK_BYTES.key: 2_000,
    SHARD_BYTES.key: 400,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 50,
    **NO_BROADCASTS,
}


def assert_matches_brute_force(spark, rows, length=50):
    result = remove_repeated_substrings(make_documents(spark, rows), length)
    assert multiset(result.select("doc_id", "spans", "kept")) == multiset(
        brute_force.repeated_spans(rows, length)
    )
    return result


def make_overlapping_documents() -> list[tuple]:
    """Build documents from excerpts of a few passages; all share one phrase and a third share a full passage."""
    rng = random.Random(5)
    passages = [random_text(seed, 40) for seed in range(6)] + ["ab" * 80, "\0" * 120]

    def pick_excerpt():
        start = rng.randrange(60)
        return rng.choice(passages)[start : start + rng.randint(30, 150)]

    def make_text(n):
        return f"{pick_excerpt()}{pick_excerpt()} a phrase that is too short to be removed {random_text(100 + n, 3)}"

    return [
        (rng.randrange(-99, 99), make_text(n) + passages[0] * (n % 3 == 0))
        for n in range(90)
    ]


@settings(deadline=None, database=None)
@given(REPETITIVE_BYTES | st.binary(min_size=1))
def test_suffix_and_lcp_arrays_match_naive_sort(text):
    data = np.frombuffer(text, np.uint8)
    order, rank = suffix_array(data)
    suffixes = [text[start:] for start in order]
    assert suffixes == sorted(text[start:] for start in range(len(text)))
    assert list(rank[order]) == list(range(len(text)))
    assert list(lcp_array(data, order)) == [
        len(commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(-3, 3), REPETITIVE_BYTES), min_size=1, max_size=8),
    st.sampled_from([1, 30, 10_000]),
)
def test_finds_min_owner_of_each_substring_across_shards(documents, shard_bytes):
    owners = [owner for owner, _ in documents]
    texts = [text + b"\0\0" for _, text in documents]
    windows = [
        (text[pos : pos + 3], owner)
        for owner, text in zip(owners, texts)
        for pos in range(len(text) - 2)
    ]
    min_owners = dict(sorted(windows, reverse=True))
    data = np.frombuffer(b"".join(texts), np.uint8)
    offsets = np.cumsum([0, *map(len, texts)])
    actual = find_min_owners(
        data, offsets, np.array(owners), np.zeros(len(texts)), 3, shard_bytes
    )
    assert list(actual) == [min_owners[window] for window, _ in windows]


def test_removes_expected_spans_in_known_cases(spark):
    passage = "".join(f"{n:02d}" for n in range(25))
    other_passage = "".join(f"{n}" for n in range(50, 80))
    texts = {
        1: f"<{passage}>",
        2: f"({passage[:49]})",
        3: f"[{passage}{passage}|{passage}]",
        4: f"{other_passage}+{other_passage}-{'q' * 30}",
        5: f"{'r' * 30} begins where the last one ended",
        6: f"{'q' * 30}{'r' * 30}",
        7: f"{passage[25:]}{passage[:25]}",
        8: f"{other_passage[:49]}é",
        9: f"{other_passage[:49]}è",
    }
    result = assert_matches_brute_force(spark, list(texts.items()))
    shortened = result.filter("n_removed > 0").select(
        "doc_id", "n_bytes", "n_removed", "spans", "kept"
    )
    assert sorted(shortened.collect()) == [
        (3, 153, 150, [(1, 101), (102, 152)], b"[|]"),
        (7, 50, 50, [(0, 50)], b""),
        (9, 51, 50, [(0, 50)], b"\xa8"),
    ]


def test_handles_edge_case_documents(spark):
    extra_rows = [
        (950, f"new {random_text(906, 70_000)[-3_000:]}"),
        (951, "x" * 5_000),
        (952, random_text(909) + random_text(910)),
    ]
    assert_other_columns_preserved(
        assert_matches_brute_force(spark, edge_case_documents() + extra_rows),
        "n_bytes",
        "spans",
        "n_removed",
        "kept",
    )


@pytest.mark.parametrize(
    ("limits", "length"),
    [
        ({}, 50),
        (SMALL_SHARD_CONF, 50),
        ({**SMALL_SHARD_CONF, MAX_EXCERPTS_PER_ANCHOR.key: 8}, 50),
        ({MAX_EXCERPTS_PER_ANCHOR.key: 60}, 3),
    ],
)
def test_result_is_independent_of_size_limits(spark, configure, limits, length):
    configure(limits)
    assert_matches_brute_force(spark, make_overlapping_documents(), length)


def test_hash_collisions_cause_no_false_positives(spark, configure, monkeypatch):
    configure({SHARD_BYTES.key: 5_000})
    monkeypatch.setattr(winnowing, "_MIXERS", np.array([1, 1 << 62], np.uint64))
    assert_matches_brute_force(spark, make_overlapping_documents())


@pytest.mark.parametrize(
    "rows",
    [[], [(1, "short"), (2, "short")], [(1, random_text(1)), (2, random_text(2))]],
)
def test_handles_input_with_nothing_to_remove(spark, rows):
    assert_matches_brute_force(spark, rows)
