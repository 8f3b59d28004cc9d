"""Tests for source mixing: per-source targets, block packing and even interleaving."""

from collections import Counter, defaultdict
from itertools import accumulate

import pytest

from fareline.llm.mixing import golden_stride, mix_sources
from fareline.llm.queries import cyclic_weights
from fareline.settings import SLICE_ROWS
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

BLOCK_WORDS = 16
WEIGHTS = {
    "web": 1,
    "books": 2.5,
    "rare": 3,
    "scarce": 2,
    None: 1,
    "unwanted": 0,
    "absent": 9,
}
DOCUMENTS_PER_SOURCE = {
    "web": 120,
    "books": 40,
    "rare": 2,
    "scarce": 16,
    None: 30,
    "unwanted": 5,
    "unlisted": 5,
}
ROWS = [
    (
        1_000 * source_index + doc_index,
        random_text(doc_index, 5 + doc_index * 7 % 40),
        source,
    )
    for source_index, (source, num_docs) in enumerate(DOCUMENTS_PER_SOURCE.items())
    for doc_index in range(num_docs)
]


def run_mix_sources(spark, rows=ROWS, **options):
    weights_df = table(spark, "source string, weight double", WEIGHTS.items())
    return mix_sources(
        make_documents(spark, rows),
        weights_df,
        **{"block_words": BLOCK_WORDS, **options},
    )


def source_sizes(rows) -> Counter:
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(brute_force.words(text))
    return sizes


@pytest.fixture(scope="module")
def mix(spark):
    return run_mix_sources(spark)


@pytest.fixture(scope="module")
def pieces(mix):
    return mix.pieces.orderBy("slot", "offset").collect()


def test_sources_meet_targets_and_capped_shortfall_is_redistributed(mix):
    sizes = source_sizes(ROWS)
    usage = mix.usage().collect()
    targets = brute_force.source_targets(sizes, WEIGHTS)
    assert [source for source in sizes if targets[source] == 3 * sizes[source]] == [
        "rare",
        "scarce",
    ]
    assert {row.source: row.target for row in usage} == pytest.approx(targets)
    assert {row.source: row.source_size for row in usage} == sizes
    for source, target in targets.items():
        assert sum(row.taken for row in usage if row.source == source) == pytest.approx(
            target, abs=0.5
        )
    epoch_counts = [
        (row.target // row.source_size, row.taken / row.size) for row in usage
    ]
    assert len(usage) == len(ROWS) and all(
        full_epochs <= doc_epochs <= min(full_epochs + 1, 3)
        for full_epochs, doc_epochs in epoch_counts
    )


def test_slots_are_contiguous_and_hold_full_single_source_blocks(pieces):
    blocks = defaultdict(list)
    for piece in pieces:
        blocks[piece.slot, piece.source].append(piece)
    assert [slot for slot, _ in blocks] == list(range(len(blocks)))
    last_slots = {source: slot for slot, source in blocks}
    for (slot, source), block in blocks.items():
        *offsets, length = accumulate((piece.n_words for piece in block), initial=0)
        assert [piece.offset for piece in block] == offsets
        assert length == BLOCK_WORDS or slot == last_slots[source]


def test_preserves_word_order_and_reshuffles_documents_each_epoch(pieces):
    words_read = Counter()
    doc_ids_by_epoch = defaultdict(list)
    for piece in pieces:
        assert piece.first_word == words_read[piece.doc_id, piece.epoch]
        words_read[piece.doc_id, piece.epoch] += piece.n_words
        if piece.source == "scarce" and piece.first_word == 0:
            doc_ids_by_epoch[piece.epoch].append(piece.doc_id)
    assert (
        sorted(doc_ids_by_epoch[0])
        == sorted(doc_ids_by_epoch[1])
        != doc_ids_by_epoch[0]
        != doc_ids_by_epoch[1]
    )


def test_every_schedule_prefix_approximates_overall_source_proportions(pieces):
    schedule = [piece.source for piece in pieces if piece.offset == 0]
    for source, num_slots in Counter(schedule).items():
        running_counts = accumulate(slot_source == source for slot_source in schedule)
        assert (
            max(
                abs(count - num_slots * length / len(schedule))
                for length, count in enumerate(running_counts, 1)
            )
            < 3
        )


def test_blocks_contain_scheduled_words_in_order(spark, configure, mix, pieces):
    configure(NO_BROADCASTS)
    words_by_doc = {doc_id: text.split() for doc_id, text, _ in ROWS}
    expected = defaultdict(list)
    for piece in pieces:
        passage = words_by_doc[piece.doc_id][piece.first_word :][: piece.n_words]
        expected[piece.slot, piece.source].append((piece.doc_id, passage))
    blocks = mix.blocks(make_documents(spark, ROWS)).collect()
    assert {
        (b.slot, b.source): [(doc_id, text.split()) for doc_id, text in b.passages]
        for b in blocks
    } == expected
    assert all(
        block.n_words == sum(len(text.split()) for _, text in block.passages)
        for block in blocks
    )


def test_samples_whole_documents_as_planned_without_shuffle(spark, capsys, mix):
    mixed_df = mix.apply_to(make_documents(spark, ROWS))
    mixed_df.explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
    expected_counts = Counter(
        {row.doc_id: int(row.taken / row.size + 0.5) for row in mix.usage().collect()}
    )
    assert Counter(row.doc_id for row in mixed_df.collect()) == expected_counts


def test_samples_only_enough_duplicate_rows_to_meet_target(spark, configure):
    rows = [(7, random_text(7, 10), "web", f"lang{n}") for n in range(20)]

    def count_sampled_languages(input_rows):
        return multiset(
            run_mix_sources(spark, input_rows, share=1.25)
            .apply_to(make_documents(spark, input_rows))
            .select("lang")
        )

    language_counts = count_sampled_languages(rows)
    assert sorted(language_counts.values()) == [1] * 15 + [2] * 5
    configure({SLICE_ROWS.key: 5, **NO_BROADCASTS})
    assert count_sampled_languages(rows[::-1]) == language_counts


@pytest.mark.parametrize("slots", [1, 2, 6, 210, 1_024, 30_030])
def test_golden_stride_visits_every_slot_once(slots):
    stride = golden_stride(slots)
    assert {slot * stride % slots for slot in range(slots)} == set(range(slots))


def test_mix_depends_on_seed_but_not_row_order_or_slice_size(spark, configure, mix):
    columns = ("slot", "offset", "doc_id", "first_word")
    expected = multiset(mix.pieces.select(*columns))
    assert multiset(run_mix_sources(spark, seed=1).pieces.select(*columns)) != expected
    configure({SLICE_ROWS.key: 2, **NO_BROADCASTS})
    assert (
        multiset(run_mix_sources(spark, ROWS[::-1]).pieces.select(*columns)) == expected
    )


def test_upsamples_edge_case_rows_intact_and_drops_blank_rows(spark):
    rows = [
        (*row, None)
        for row in [*edge_case_documents(), (1, "\n two  lines,\r\n\tspaced oddly ")]
    ]
    upsampled_mix = run_mix_sources(spark, rows, share=2.0, block_words=2_048)
    assert multiset(upsampled_mix.usage().select("doc_id", "taken")) == multiset(
        (i, 2 * len(brute_force.words(t))) for i, t, _ in rows
    )
    mixed_df = upsampled_mix.apply_to(make_documents(spark, rows))
    assert multiset(mixed_df.select("doc_id", "text", "source")) == multiset(
        row for row in 2 * rows if brute_force.words(row[1])
    )
    assert_other_columns_preserved(mixed_df)

    reconstructed = defaultdict(str)
    for block in sorted(upsampled_mix.blocks(make_documents(spark, rows)).collect()):
        for doc_id, text in block.passages:
            reconstructed[doc_id] += text
    texts = {doc_id: text for doc_id, text, _ in rows}
    assert [reconstructed[doc_id] for doc_id in (1, 905, 906, 907)] == [
        2 * texts[doc_id] for doc_id in (1, 905, 906, 907)
    ]
    assert reconstructed[908] == 4 * texts[908] and reconstructed.keys().isdisjoint(
        [901, 902, 903]
    )


@pytest.mark.parametrize("rows", [[], [(1, " ", "web")]])
def test_handles_empty_or_blank_input(spark, rows):
    empty_mix = run_mix_sources(spark, rows)
    assert multiset(empty_mix.usage()) == multiset(
        (doc_id, 0, 0, 0.0, 0, source) for doc_id, _, source in rows
    )
    assert empty_mix.blocks(make_documents(spark, rows)).collect() == []


def test_cyclic_weights_follow_code_point_order_with_nulls_last(spark):
    sources = ["B", "a", "s10", "s2", "￿", "🚋", None]
    weights_df = cyclic_weights(
        make_documents(spark, [(1, "", source) for source in 2 * sources[::-1]])
    )
    assert dict(weights_df.collect()) == dict(zip(sources, [1, 2, 3, 1, 2, 3, 1]))
