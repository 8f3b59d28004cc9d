"""Tests that shards are balanced, clustered by metadata, and contain every row exactly once."""

import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fareline.llm.sharding import (
    assign_shards,
    corpus_dimensions,
    plan_shards,
    write_shards,
)
from fareline.settings import SLICE_ROWS
from tests.builders import busiest_task_share
from tests.llm.corpus import (
    NO_BROADCASTS,
    assert_other_columns_preserved,
    multiset,
    make_documents,
    edge_case_documents,
    random_text,
)


def assert_contiguous_slots(rows):
    row_counts = Counter(row.shard for row in rows)
    assert multiset((row.shard, row.slot) for row in rows) == multiset(
        (shard, n) for shard in row_counts for n in range(row_counts[shard])
    )


def test_splits_grid_on_widest_dimension_until_leaves_reach_target_size(spark):
    grid_df = make_documents(spark, [(cell, f"{cell:02d}") for cell in range(64)])
    x = F.col("doc_id") % 8
    y = F.floor(F.col("doc_id") / 8) * 1_000
    manifest = plan_shards(grid_df, [x, y, F.lit(None)], target_bytes=160).collect()
    assert {r.doc_id: r.shard for r in manifest} == {
        cell: 2 * (cell % 8 > 3) + (cell > 31) for cell in range(64)
    }


def test_splits_at_byte_weighted_median(spark):
    docs = make_documents(spark, [(1, "a" * 22), (2, "bb"), (3, "cc"), (4, "dd")])
    manifest = plan_shards(docs, [F.col("doc_id")], shards=2).select(
        "doc_id", "size", "shard", "slot"
    )
    assert sorted(manifest.collect()) == [
        (1, 30, 0, 0),
        (2, 10, 1, 0),
        (3, 10, 1, 1),
        (4, 10, 1, 2),
    ]


def test_shards_stay_balanced_with_skewed_source_and_duplicate_texts(spark, configure):
    texts = [
        random_text(0, 20) if n % 3 == 0 else random_text(n // 4 + 1, 10 + n // 4 % 20)
        for n in range(900)
    ]
    rows = [
        (n, text, "hot" if n % 2 else f"s{n % 7}", "en") for n, text in enumerate(texts)
    ]
    manifest = plan_shards(
        make_documents(spark, rows), corpus_dimensions(), shards=6
    ).collect()
    shard_bytes = Counter()
    shards_by_text = defaultdict(set)
    for row in manifest:
        shard_bytes[row.shard] += row.size
        shards_by_text[texts[row.doc_id]].add(row.shard)
    assert shard_bytes == pytest.approx(
        dict.fromkeys(range(6), shard_bytes.total() / 6), rel=0.03
    )
    assert [text for text, shards in shards_by_text.items() if len(shards) > 1] == [
        texts[0]
    ]
    assert_contiguous_slots(manifest)

    configure({SLICE_ROWS.key: 50, **NO_BROADCASTS})
    assert multiset(
        plan_shards(make_documents(spark, rows[::-1]), corpus_dimensions(), shards=6)
    ) == multiset(manifest)


def test_assigns_slots_to_edge_case_rows_and_writes_in_slot_order(spark, tmp_path):
    docs = make_documents(spark, edge_case_documents() + [edge_case_documents()[5]])
    manifest = plan_shards(docs, [*corpus_dimensions(), F.lit(float("nan"))], shards=3)
    assert multiset(manifest.select("doc_id", "size", "text_crc32")) == multiset(
        (
            (doc_id, 8, None)
            if text is None
            else (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()))
        )
        for doc_id, text in docs.select("doc_id", "text").collect()
    )
    sharded_df = assign_shards(docs, manifest)
    assert multiset(sharded_df.select("doc_id", "shard", "slot")) == multiset(
        manifest.select("doc_id", "shard", "slot")
    )
    assert_other_columns_preserved(sharded_df, "shard", "slot")

    write_shards(sharded_df, str(tmp_path / "out"))
    for shard_dir in (tmp_path / "out").glob("shard=*"):
        slots = [
            slot
            for file in sorted(shard_dir.glob("*.parquet"))
            for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(len(slots)))
    assert spark.read.parquet(str(tmp_path / "out")).count() == docs.count()


@pytest.mark.parametrize(("doc_id", "shards"), [(7, 1), (None, 6)])
def test_heavily_duplicated_row_does_not_skew_shards_or_tasks(
    spark, configure, doc_id, shards
):
    configure(
        {SLICE_ROWS.key: 20, "spark.sql.adaptive.enabled": "false", **NO_BROADCASTS}
    )
    docs = make_documents(
        spark,
        [
            (1_000 + n, random_text(n, 20)) if n % 3 else (doc_id, random_text(0, 20))
            for n in range(1_200)
        ],
    )
    manifest = plan_shards(docs, corpus_dimensions(), shards)
    shard_bytes = dict(manifest.groupBy("shard").sum("size").collect())
    assert shard_bytes == pytest.approx(
        dict.fromkeys(range(shards), sum(shard_bytes.values()) / shards), rel=0.02
    )

    sharded_df = assign_shards(docs, manifest)
    assignments_df = sharded_df.select(
        "doc_id", F.crc32(F.col("text").cast("binary")), "shard", "slot"
    )
    assert multiset(assignments_df) == multiset(
        manifest.select("doc_id", "text_crc32", "shard", "slot")
    )
    assert busiest_task_share(sharded_df) < 0.25


def test_slots_for_rows_with_same_id_and_text_are_independent_of_input_order(spark):
    def get_slots_by_source(rows):
        docs = make_documents(spark, rows)
        return dict(
            assign_shards(docs, plan_shards(docs, corpus_dimensions(), 1))
            .select("source", "slot")
            .collect()
        )

    rows = [(1, "one text", f"s{n}") for n in range(6)]
    assert get_slots_by_source(rows) == get_slots_by_source(rows[::-1])


def test_handles_empty_input(spark):
    docs = make_documents(spark, [])
    manifest = plan_shards(docs, corpus_dimensions(), shards=2)
    assert manifest.collect() == assign_shards(docs, manifest).collect() == []


@pytest.mark.parametrize("size", [{}, {"shards": 0}, {"shards": 2, "target_bytes": 9}])
def test_requires_exactly_one_positive_size_option(spark, size):
    with pytest.raises(ValueError):
        plan_shards(make_documents(spark, []), corpus_dimensions(), **size)
