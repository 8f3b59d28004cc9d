"""Tests for queries with exact expected results, checked against brute force on a full corpus directory."""

from collections import Counter
from hashlib import sha256

import pyarrow.parquet as pq
import pytest

from fareline.llm import queries
from tests.llm import brute_force
from tests.llm.corpus import multiset


def read_parquet_rows(corpus_dir, table_name, *columns):
    return list(
        zip(
            *pq.read_table(f"{corpus_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def total_span_length(spans):
    return sum(end - start for start, end in spans)


@pytest.fixture(scope="module")
def docs(town_dir):
    return read_parquet_rows(town_dir, "documents", "doc_id", "text")


def test_near_duplicate_groups(spark, town_dir, docs):
    assert multiset(queries.near_duplicate_groups(spark, town_dir)) == multiset(
        brute_force.near_duplicates(docs)
    )


def test_quality_verdicts(spark, town_dir, docs):
    results = queries.quality_verdicts(spark, town_dir).collect()
    assert multiset(row[:7] for row in results) == multiset(
        (doc_id, *brute_force.text_metrics(text)) for doc_id, text in docs
    )
    assert {(row.base_failed, row.kept) for row in results} == {
        (False, False),
        (False, True),
        (True, False),
    }


def test_benchmark_overlap(spark, town_dir, docs):
    expected = brute_force.contamination(
        docs, read_parquet_rows(town_dir, "benchmark", "item_id", "text")
    )
    assert multiset(queries.benchmark_overlap(spark, town_dir)) == multiset(
        (
            doc_id,
            num_words,
            total_span_length(spans),
            len(item_ids),
            sha256(",".join(item_ids).encode()).hexdigest(),
            bool(spans),
        )
        for doc_id, num_words, spans, item_ids in expected
    )


def test_repeated_passages(spark, town_dir, docs):
    assert multiset(queries.repeated_passages(spark, town_dir)) == multiset(
        (
            doc_id,
            len(retained_bytes) + total_span_length(spans),
            total_span_length(spans),
            len(spans),
            sha256(retained_bytes).hexdigest(),
        )
        for doc_id, spans, retained_bytes in brute_force.repeated_spans(docs)
    )


def test_shard_manifest(spark, town_dir, docs):
    manifest = queries.shard_manifest(spark, town_dir).collect()
    shard_bytes = Counter()
    for row in manifest:
        shard_bytes[row.shard] += row.size
    assert multiset(row[:2] for row in manifest) == multiset(
        (doc_id, len(text.encode()) + 8) for doc_id, text in docs
    )
    max_doc_bytes = max(row.size for row in manifest)
    assert shard_bytes == pytest.approx(
        dict.fromkeys(range(24), shard_bytes.total() / 24), abs=max_doc_bytes
    )
