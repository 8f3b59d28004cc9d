"""Tests for SimHash fingerprints, BK-trees and near-duplicate groups, checked against all-pairs comparison."""

import random
import re
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fareline.llm import bk_tree
from fareline.llm.simhash import (
    BROADCAST_NODES,
    TREE_NODES,
    drop_near_duplicates,
    find_near_duplicates,
    link_fingerprints,
    pigeonhole_masks,
    simhash,
)
from fareline.operators.components import connected_components
from fareline.sources.scratch import Materialized
from tests.llm import brute_force
from tests.llm.corpus import (
    NO_BROADCASTS,
    assert_other_columns_preserved,
    multiset,
    make_documents,
    edge_case_documents,
    random_text,
    table,
)


def to_signed_int64(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def flipped(value: int, bits) -> int:
    return to_signed_int64(value ^ sum(1 << bit for bit in set(bits)))


def make_corpus() -> list[tuple]:
    """Return edge-case rows, a chain of texts each shifted by one word, and exact duplicates (a third of all rows)."""
    words = random_text(1, 640).split()
    shifted_rows = [
        (100 + offset, " ".join(words[offset : offset + 600])) for offset in range(40)
    ]
    return (
        edge_case_documents()
        + shifted_rows
        + [(doc_id, random_text(2).upper()) for doc_id in range(30, 0, -1)]
    )


SIMILAR_FINGERPRINTS = st.lists(
    st.builds(
        flipped,
        st.sampled_from([0, -1, 0x0F0F0F0F0F0F0F0F]),
        st.lists(st.integers(55, 63)),
    ),
    min_size=1,
)


@settings(deadline=None, database=None)
@given(st.text(st.sampled_from("aAbZÉé \t\n\x0b\x1c\x85 \0")))
def test_simhash_matches_brute_force(text):
    assert simhash(text.encode()) % 2**64 == brute_force.fingerprint(text)


@settings(deadline=None, database=None)
@given(SIMILAR_FINGERPRINTS, SIMILAR_FINGERPRINTS, st.sampled_from([0, 1, 3, 63]))
def test_bk_tree_returns_exactly_the_neighbors_within_radius(members, probes, radius):
    nodes, edges = bk_tree.build_tree(np.array(members))
    probe_indices, node_indices = bk_tree.search_tree(
        nodes, edges, np.array(probes), radius
    )
    expected = [
        (index, p_match)
        for index, p in enumerate(probes)
        for p_match in members
        if ((p ^ p_match) % 2**64).bit_count() <= radius
    ]
    assert sorted(zip(probe_indices, nodes[node_indices])) == sorted(expected)


def test_bk_tree_search_prunes_most_nodes(monkeypatch):
    nodes, edges = bk_tree.build_tree(
        np.random.default_rng(0).integers(-(2**63), 2**63, 1_000)
    )
    comparison_counts = []
    original_distance = bk_tree._distance
    monkeypatch.setattr(
        bk_tree,
        "_distance",
        lambda left, right: comparison_counts.append(len(left))
        or original_distance(left, right),
    )
    bk_tree.search_tree(nodes, edges, nodes, 3)
    assert sum(comparison_counts) < 0.25 * 1_000**2


@settings(deadline=None, database=None)
@given(st.sets(st.integers(0, 63), max_size=6), st.sampled_from([1, 1e6, 1e9, 1e30]))
def test_some_mask_excludes_all_differing_bits_at_any_corpus_size(
    bits, target_key_count
):
    assert any(
        mask & flipped(0, bits) == 0
        for mask in pigeonhole_masks(len(bits), target_key_count)
    )


@pytest.mark.parametrize(
    "limits", [{}, {TREE_NODES.key: 16}, {TREE_NODES.key: 16, BROADCAST_NODES.key: 0}]
)
def test_connected_components_match_brute_force_for_any_tree_size(
    spark, configure, limits
):
    configure(limits)
    rng = random.Random(3)
    dense_cluster = {
        flipped(-7, rng.sample(range(0, 64, 4), rng.randint(0, 7))) for _ in range(300)
    }
    centres = [to_signed_int64(rng.getrandbits(64)) for _ in range(100)]
    boundary_cases = {
        flipped(centre, rng.sample(range(64), num_bits))
        for centre in centres
        for num_bits in (0, 3, 4)
    }
    fingerprints = [*dense_cluster, *boundary_cases]

    links = link_fingerprints(
        Materialized(table(spark, "fingerprint bigint", zip(fingerprints))), 3
    )
    groups = defaultdict(list)
    for node, component in connected_components(links).collect():
        groups[component].append(node)
    expected = [
        sorted(group)
        for group in brute_force.fingerprint_groups(fingerprints, 3)
        if len(group) > 1
    ]
    assert sorted(map(sorted, groups.values())) == sorted(expected)


def test_dense_cluster_yields_sparse_links_instead_of_all_pairs(spark):
    assert (
        link_fingerprints(Materialized(spark.range(512).toDF("fingerprint")), 3).count
        < 4 * 512
    )


def test_groups_edge_case_rows_exact_duplicates_and_transitive_matches(
    spark, configure
):
    configure(NO_BROADCASTS)
    expected = brute_force.near_duplicates(make_corpus())
    assert multiset(
        find_near_duplicates(make_documents(spark, make_corpus()))
    ) == multiset(expected)
    chain = [
        int(fingerprint, 16)
        for _, fingerprint, component in expected
        if component == 100
    ]
    assert max((chain[0] ^ fingerprint).bit_count() for fingerprint in chain) > 3


def test_deduplication_keeps_one_row_per_group(spark):
    deduplicated_df = drop_near_duplicates(make_documents(spark, make_corpus()))
    assert multiset(deduplicated_df.select("doc_id")) == multiset(
        {row[2:] for row in brute_force.near_duplicates(make_corpus())}
    ) + multiset([(909,)])
    assert_other_columns_preserved(deduplicated_df)


def test_handles_empty_input(spark):
    assert find_near_duplicates(make_documents(spark, [])).collect() == []


def test_deduplicates_before_shuffle_and_is_independent_of_input_order(
    spark, configure, capsys
):
    configure(NO_BROADCASTS)
    rows = [
        *((None, random_text(1), f"s{n}") for n in range(40)),
        (2, random_text(2), "s0"),
    ]
    forward_df, reversed_df = (
        drop_near_duplicates(make_documents(spark, input_rows))
        for input_rows in (rows, rows[::-1])
    )
    forward_df.explain()
    assert re.search("WindowGroupLimit .* Partial", capsys.readouterr().out)
    retained_rows = multiset(forward_df)
    assert retained_rows == multiset(reversed_df) and multiset(
        row[:2] for row in retained_rows.elements()
    ) == multiset([(None, random_text(1)), (2, random_text(2))])
