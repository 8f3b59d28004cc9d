"""Per-stage and end-to-end pipeline tests on a synthetic corpus seeded with known bad documents."""

from collections import Counter

import pytest

import corpus_pipeline
from fareline.sources.scratch import Materialized
from tests.llm import brute_force
from tests.llm.corpus import (
    assert_other_columns_preserved,
    multiset,
    make_documents,
    edge_case_documents,
    random_text,
    table,
)

BENCHMARK_TEXT = random_text(-1, 30)
CLEAN = [(n, random_text(2_000 + n, 400), f"s{n % 3}", "en") for n in range(90)]
TOXIC = [
    (n, f"{random_text(2_000 + n, 100)} you worthless idiot, idiot", "s0", "en")
    for n in range(100, 130)
]
DUPLICATES = [
    (200, CLEAN[0][1], "s1", "en"),
    (201, CLEAN[1][1].replace(" ", "\n"), "s1", "en"),
]
CONTAMINATED = [(300, f"{random_text(300)} {BENCHMARK_TEXT}", "s2", "en")]


def write_corpus(spark, output_dir, rows):
    tables = {
        "documents": make_documents(spark, rows),
        "labels": table(
            spark,
            "doc_id bigint, toxic int",
            [(row[0], int(row in TOXIC)) for row in rows],
        ),
        "benchmark": table(
            spark, "item_id bigint, text string", [(1, BENCHMARK_TEXT)] if rows else []
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    return write_corpus(
        spark,
        tmp_path_factory.mktemp("corpus"),
        CLEAN + TOXIC + DUPLICATES + CONTAMINATED,
    )


def test_pipeline_filters_mixes_and_shards_documents(spark, corpus_dir):
    result_df = corpus_pipeline.run(spark, corpus_dir)
    assert_other_columns_preserved(result_df, "shard", "slot")
    rows = result_df.collect()
    assert {row[:4] for row in rows} <= set(CLEAN)
    assert Counter(row.source for row in rows) == {"s0": 15, "s1": 30, "s2": 45}
    assert len({(row.shard, row.slot) for row in rows}) == 90
    assert {row.shard for row in rows} == set(range(24))


def test_each_stage_handles_edge_case_rows_and_clashing_columns(spark, corpus_dir):
    docs = make_documents(spark, edge_case_documents())
    expected = multiset(edge_case_documents())
    removed_by_stage = {
        "near_duplicates": [
            edge_case_documents()[index] for index in (1, 2, 8, 11, 13)
        ],
        "mixing": [
            row for row in edge_case_documents() if not brute_force.words(row[1])
        ],
    }
    for name, stage in corpus_pipeline.STAGES:
        docs = Materialized(stage(spark, docs, corpus_dir)).rows
        expected -= multiset(removed_by_stage.get(name, []))
        assert multiset(docs.select("doc_id", "text")) == expected, name


def test_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).collect() == []
