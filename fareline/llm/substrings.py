"""Exact substring deduplication across documents using suffix arrays (based on Lee et al., 2022).

Sharding by document would require merging every pair of shards, so this module shards by content instead:

1. Deduplicate whole texts and pack the distinct texts into compressed blocks.
2. Assign each window of `min_bytes` bytes an anchor hash that depends only on its content. A window whose anchor occurs
   in no other text cannot be a duplicate, so most of the corpus is pruned by shuffling only integers.
3. Shuffle the remaining windows as excerpts, partitioned by anchor. Each task splits its excerpts into shards, builds
   their suffix and LCP arrays, and merges shards by binary search to find the first document containing each string.
   Removal is always based on an exact byte comparison; hashes only determine where that comparison runs.
4. Join the spans to remove back to their blocks, and then to the documents.

To limit skew, a frequent passage is shuffled once per block, and a hot anchor is replaced by the hash of each full
window. A task therefore receives about one row per block for a passage, however often it is repeated.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareline.llm.arrays import merge_spans, concat_ranges, run_start_mask
from fareline.llm.columns import (
    document_key,
    make_text_udf,
    text_bytes,
    text_or_empty,
    unique_column_name,
)
from fareline.llm.suffix_array import MAX_SHARD_BYTES, find_min_owners
from fareline.llm.winnowing import Runs, anchored_runs, gram_hashes
from fareline.settings import StrategyThreshold
from fareline.sources.scratch import Materialized, shuffle_cleanup

MIN_BYTES = 50

# Bytes of text per block and per suffix array. A shard of this size can be sorted within the CPU cache.
BLOCK_BYTES = StrategyThreshold("spark.fareline.llm.blockBytes", 2 << 20)
SHARD_BYTES = StrategyThreshold("spark.fareline.llm.shardBytes", 256 << 10)
# Maximum number of excerpts shuffled under one anchor (about two shards' worth).
MAX_EXCERPTS_PER_ANCHOR = StrategyThreshold("spark.fareline.llm.anchorExcerpts", 8_192)

_SHARD_BATCH_SIZE = 8
_WINDOW_BATCH_SIZE = 32_768
_BLOCK_SCHEMA = (
    "doc_ids array<bigint>, text_hashes array<bigint>, sizes array<bigint>, data binary"
)
_ANCHOR_COUNT_SCHEMA = "anchor bigint, block bigint, runs int, in_two_texts boolean"
_SPAN_SCHEMA = "block bigint, start int, size int"
_EXCERPT_SCHEMA = f"{_SPAN_SCHEMA}, anchor bigint, doc_id bigint, text binary"
_SPAN_LIST_SCHEMA = "array<struct<start: bigint, end: bigint>>"


class _Block(NamedTuple):
    """Layout of a block of concatenated texts. A separator byte keeps spans of adjacent texts from merging."""

    number: int
    doc_ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = MIN_BYTES
) -> DataFrame:
    """Remove every substring of at least `min_bytes` bytes that also occurs in a document with a lower `doc_id`.

    Adds `n_bytes`; `spans`, the maximal duplicate byte ranges (zero-based, end-exclusive); `n_removed`, their total
    size; and `kept`, the remaining bytes, which may be invalid UTF-8 if a span splits a character. Matches are computed
    on the original input and never cross document boundaries.

    Null text is treated as empty. Repeats within a document, or between rows with the same id, are retained. Rows with
    a null id are excluded from matching, so they neither lose bytes nor cause removals. Empty input returns no rows.
    """
    if not 1 <= min_bytes <= MAX_SHARD_BYTES // 4:
        raise ValueError(f"min_bytes must be from 1 to {MAX_SHARD_BYTES // 4}")
    is_eligible = F.isnotnull("doc_id") & (F.octet_length(text_bytes()) >= min_bytes)
    spans_df = _find_spans_in_distinct_texts(docs.filter(is_eligible), min_bytes)

    join_key = unique_column_name(docs, "document")
    spans_col = unique_column_name(docs, "found")
    joined_df = docs.withColumn(join_key, document_key().dropFields("unnamed")).join(
        spans_df.toDF(join_key, spans_col), join_key, "left"
    )
    n_bytes = F.octet_length(text_bytes()).cast("bigint")
    fallback_spans = (
        F.when(is_eligible, F.array(F.struct(F.lit(0), n_bytes)))
        .otherwise(F.array())
        .cast(_SPAN_LIST_SCHEMA)
    )
    annotated_df = joined_df.withColumns(
        {"n_bytes": n_bytes, "spans": F.coalesce(spans_col, fallback_spans)}
    ).drop(join_key, spans_col)
    n_removed = F.aggregate(
        "spans",
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return annotated_df.withColumns(
        {
            "n_removed": n_removed,
            "kept": make_text_udf(_remove_spans, "binary")(text_bytes(), "spans"),
        }
    )


def _find_spans_in_distinct_texts(docs: DataFrame, length: int) -> DataFrame:
    """Return the document key and any duplicate spans for the first document with each distinct text."""
    spark = docs.sparkSession
    distinct_df = docs.groupBy(text_or_empty().alias("text")).agg(
        F.min("doc_id").alias("doc_id")
    )
    keyed_df = distinct_df.select(
        *(document_key()[name].alias(name) for name in ("doc_id", "text_hash")),
        text_bytes(),
    )
    packed_df = keyed_df.mapInArrow(
        partial(_pack_blocks, block_bytes=BLOCK_BYTES.of(spark)), _BLOCK_SCHEMA
    )
    with (
        shuffle_cleanup(spark),
        Materialized(
            packed_df.withColumn("block", F.monotonically_increasing_id())
        ) as blocks,
        Materialized(_find_shared_anchors(blocks.rows, length)) as anchors,
    ):
        block_spans_df = (
            blocks.rows.join(anchors.rows.hint("merge"), "block")
            .mapInArrow(
                partial(_extract_candidate_excerpts, length=length), _EXCERPT_SCHEMA
            )
            .repartition("anchor")
            .sortWithinPartitions("anchor")
            .mapInArrow(
                partial(
                    _search_excerpts, length=length, shard_bytes=SHARD_BYTES.of(spark)
                ),
                _SPAN_SCHEMA,
            )
            .groupBy("block")
            .agg(
                F.collect_list("start").alias("span_starts"),
                F.collect_list("size").alias("span_sizes"),
            )
        )
        joined_df = blocks.rows.drop("data").join(
            block_spans_df.hint("merge"), "block", "left"
        )
        text_spans_df = joined_df.mapInArrow(
            _collect_spans_by_text,
            f"doc_id bigint, text_hash bigint, spans {_SPAN_LIST_SCHEMA}",
        )
        return Materialized(text_spans_df).rows.select(
            F.struct("doc_id", "text_hash"), "spans"
        )


def _find_shared_anchors(blocks: DataFrame, length: int) -> DataFrame:
    """Return each block's anchors that occur in multiple texts corpus-wide (`shared`) and the hot ones (`crowded`)."""
    hot_anchor = F.when(
        F.col("all_runs") > MAX_EXCERPTS_PER_ANCHOR.of(blocks.sparkSession),
        F.col("anchor"),
    )
    return (
        blocks.mapInArrow(partial(_count_anchors, length=length), _ANCHOR_COUNT_SCHEMA)
        .withColumn("all_runs", F.sum("runs").over(Window.partitionBy("anchor")))
        .filter(F.col("in_two_texts") | (F.col("all_runs") > F.col("runs")))
        .groupBy("block")
        .agg(
            F.collect_list("anchor").alias("shared"),
            F.collect_list(hot_anchor).alias("crowded"),
        )
    )


def _pack_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        doc_ids, text_hashes, texts = batch.columns
        sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
        for chunk in _slice_by_size(sizes, block_bytes):
            data = pa.compress(
                b"\0".join(texts[chunk].to_pylist()), "zstd", asbytes=True
            )
            list_columns = [
                [values[chunk]]
                for values in (doc_ids.to_numpy(), text_hashes.to_numpy(), sizes)
            ]
            yield pa.record_batch(
                [*list_columns, [data]],
                names=["doc_ids", "text_hashes", "sizes", "data"],
            )


def _slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split items into consecutive slices whose total size, excluding the last item, is less than `limit`."""
    boundaries = np.flatnonzero(
        run_start_mask((sizes.cumsum() - sizes) // limit)
    ).tolist()
    return [slice(*bounds) for bounds in pairwise([*boundaries, len(sizes)])]


def _iter_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[_Block, pa.StructScalar]]:
    for batch in batches:
        for row in batch.to_struct_array():
            sizes = row["sizes"].values.to_numpy()
            ends = (sizes + 1).cumsum() - 1
            yield _Block(
                row["block"].as_py(),
                row["doc_ids"].values.to_numpy(),
                ends - sizes,
                ends,
            ), row


def _unpack_block(
    block: _Block, row: pa.StructScalar, length: int
) -> tuple[np.ndarray, Runs]:
    data = np.frombuffer(
        pa.decompress(row["data"].as_buffer(), int(block.ends[-1]), "zstd"), np.uint8
    )
    runs = anchored_runs(data, block.starts, block.ends, length)
    return data, runs.pick(np.argsort(runs.anchors))


def _count_anchors(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for block, row in _iter_blocks(batches):
        _, runs = _unpack_block(block, row, length)
        group_starts = np.flatnonzero(run_start_mask(runs.anchors))
        counts = {
            "anchor": runs.anchors[group_starts],
            "block": np.full(len(group_starts), block.number),
            "runs": np.diff(group_starts, append=len(runs.anchors)).astype(np.int32),
            "in_two_texts": np.minimum.reduceat(runs.texts, group_starts)
            < np.maximum.reduceat(runs.texts, group_starts),
        }
        yield pa.record_batch(counts)


def _extract_candidate_excerpts(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield candidate duplicate excerpts. Duplicates already confirmed within a block are emitted with null text."""
    for block, row in _iter_blocks(batches):
        data, runs = _unpack_block(block, row, length)
        shared_anchors, hot_anchors = (
            np.sort(row[name].values.to_numpy()) for name in ("shared", "crowded")
        )
        runs = runs.pick(_isin_sorted(runs.anchors, shared_anchors))
        resolved_spans = []
        for chunk in _slice_by_size(runs.windows, _WINDOW_BATCH_SIZE):
            excerpts = _deduplicate_excerpts(
                _build_excerpt_batch(block, data, runs.pick(chunk), length),
                resolved_spans,
            )
            is_hot = _isin_sorted(excerpts["anchor"].to_numpy(), hot_anchors)
            yield excerpts.filter(~is_hot)
            if is_hot.any():
                single_window_runs = _split_into_windows(
                    block, excerpts.filter(is_hot), length
                )
                yield _deduplicate_excerpts(
                    _build_excerpt_batch(block, data, single_window_runs, length),
                    resolved_spans,
                )
        yield _build_resolved_excerpts(block, pa.concat_batches(resolved_spans))


def _isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    return sorted_values.searchsorted(values) < sorted_values.searchsorted(
        values, "right"
    )


def _build_excerpt_batch(
    block: _Block, data: np.ndarray | None, runs: Runs, length: int
) -> pa.RecordBatch:
    sizes = runs.windows + length - 1
    texts = pa.nulls(len(sizes), pa.binary())
    if data is not None:
        buffers = (
            np.append(0, sizes.cumsum()).astype(np.int32),
            data[concat_ranges(runs.starts, sizes)],
        )
        texts = pa.Array.from_buffers(
            pa.binary(), len(sizes), [None, *map(pa.py_buffer, buffers)]
        )
    spans = {
        "block": np.full(len(sizes), block.number),
        "start": np.int32(runs.starts),
        "size": np.int32(sizes),
    }
    return pa.record_batch(
        {
            **spans,
            "anchor": runs.anchors,
            "doc_id": block.doc_ids[runs.texts],
            "text": texts,
        }
    )


def _split_into_windows(block: _Block, excerpts: pa.RecordBatch, length: int) -> Runs:
    """Split excerpts into single-window runs, each anchored by the hash of the full window."""
    data, offsets = _get_binary_buffers(excerpts["text"])
    window_counts = np.diff(offsets) - length + 1
    starts = concat_ranges(excerpts["start"].to_numpy(), window_counts)
    anchors = gram_hashes(data, length)[concat_ranges(offsets[:-1], window_counts)]
    return Runs(starts, np.ones_like(starts), anchors, block.ends.searchsorted(starts))


def _build_resolved_excerpts(block: _Block, spans: pa.RecordBatch) -> pa.RecordBatch:
    """Merge confirmed duplicate spans into null-text excerpts, whose anchors only spread them across partitions."""
    starts = spans["start"].to_numpy().astype(np.int64)
    starts, ends = merge_spans(starts, starts + spans["size"].to_numpy())
    runs = Runs(
        starts, ends - starts, starts + block.number, block.ends.searchsorted(starts)
    )
    return _build_excerpt_batch(block, None, runs, length=1)


def _get_binary_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data and offset buffers of an Arrow binary array."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[: offsets[-1]], offsets


def _distinct_texts(
    excerpts: pa.RecordBatch,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct texts in first-seen order, the minimum `doc_id` of each, and each excerpt's text index."""
    encoded = excerpts["text"].dictionary_encode()
    text_indices = encoded.indices.to_numpy()
    min_doc_ids = np.full(len(encoded.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, text_indices, excerpts["doc_id"].to_numpy())
    return encoded.dictionary, min_doc_ids, text_indices


def _deduplicate_excerpts(
    excerpts: pa.RecordBatch, resolved_spans: list[pa.RecordBatch]
) -> pa.RecordBatch:
    """Drop excerpts that duplicate one from an earlier document, appending their spans to `resolved_spans`."""
    _, min_doc_ids, text_indices = _distinct_texts(excerpts)
    is_duplicate = min_doc_ids[text_indices] < excerpts["doc_id"].to_numpy()
    resolved_spans.append(_select_spans(excerpts).filter(is_duplicate))
    return excerpts.filter(~is_duplicate)


def _select_spans(excerpts: pa.RecordBatch) -> pa.RecordBatch:
    return excerpts.select(["block", "start", "size"])


def _search_excerpts(
    batches: Iterator[pa.RecordBatch], length: int, shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield duplicate spans from anchor-sorted excerpts, buffering a few shards of complete anchor groups at a time."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        resolved_spans = [_select_spans(batch).filter(batch["text"].is_null())]
        buffered.append(_deduplicate_excerpts(batch.drop_null(), resolved_spans))
        yield from resolved_spans
        if (
            sum(chunk["text"].nbytes for chunk in buffered if len(chunk))
            > _SHARD_BATCH_SIZE * shard_bytes
        ):
            excerpts = pa.concat_batches(buffered)
            anchors = excerpts["anchor"].to_numpy()
            last_group_start = int(anchors.searchsorted(anchors[-1]))
            buffered = [excerpts[last_group_start:]]
            yield _find_repeated_spans(excerpts[:last_group_start], length, shard_bytes)
    if buffered:
        yield _find_repeated_spans(pa.concat_batches(buffered), length, shard_bytes)


def _find_repeated_spans(
    excerpts: pa.RecordBatch, length: int, shard_bytes: int
) -> pa.RecordBatch:
    """Return one span for each run of consecutive windows in an excerpt that also occur in an earlier document."""
    if not len(excerpts):
        return _select_spans(excerpts)
    texts, min_doc_ids, text_indices = _distinct_texts(excerpts)
    data, offsets = _get_binary_buffers(texts)
    anchors = np.empty(len(texts), np.int64)
    anchors[text_indices] = excerpts["anchor"].to_numpy()
    text_window_owners = find_min_owners(
        data, offsets, min_doc_ids, anchors, length, shard_bytes
    )

    windows_per_text = np.diff(offsets) - length + 1
    windows_per_excerpt = windows_per_text[text_indices]
    excerpt_indices = np.repeat(np.arange(len(excerpts)), windows_per_excerpt)
    excerpt_window_owners = text_window_owners[
        concat_ranges(
            (windows_per_text.cumsum() - windows_per_text)[text_indices],
            windows_per_excerpt,
        )
    ]
    duplicates = np.flatnonzero(
        excerpt_window_owners < excerpts["doc_id"].to_numpy()[excerpt_indices]
    )
    run_starts = np.flatnonzero(
        run_start_mask(excerpt_indices[duplicates])
        | run_start_mask(duplicates - np.arange(len(duplicates)))
    )
    spans = [
        excerpts["block"].to_numpy()[excerpt_indices[duplicates[run_starts]]],
        np.int32(
            concat_ranges(excerpts["start"].to_numpy(), windows_per_excerpt)[
                duplicates[run_starts]
            ]
        ),
        np.int32(np.diff(run_starts, append=len(duplicates)) + length - 1),
    ]
    return pa.record_batch(spans, schema=_select_spans(excerpts).schema)


def _collect_spans_by_text(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Merge each block's spans and group them by text, with offsets relative to the start of that text."""
    for block, row in _iter_blocks(batches):
        starts, sizes = (
            np.array(row[name].values or [], np.int64)
            for name in ("span_starts", "span_sizes")
        )
        starts, ends = merge_spans(starts, starts + sizes)
        text_starts = block.starts[block.ends.searchsorted(starts)]
        spans = pa.StructArray.from_arrays(
            [starts - text_starts, ends - text_starts], names=["start", "end"]
        )
        spans_by_text = pa.ListArray.from_arrays(
            np.append(starts.searchsorted(block.starts), len(starts)), spans
        )
        yield pa.record_batch(
            {
                "doc_id": block.doc_ids,
                "text_hash": row["text_hashes"].values,
                "spans": spans_by_text,
            }
        )


def _remove_spans(text: bytes, spans: list[dict]) -> bytes:
    segment_starts = [0, *(span["end"] for span in spans)]
    segment_ends = [*(span["start"] for span in spans), len(text)]
    return b"".join(text[start:end] for start, end in zip(segment_starts, segment_ends))
