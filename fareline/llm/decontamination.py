"""Detect and remove benchmark contamination in training documents.

The benchmark's word windows (n-grams) are indexed by hash and broadcast. Each document window is hashed and looked up
map-side, and each hit is verified word by word, so results are exact and no text is shuffled. A benchmark too large
for a single broadcast is split into blocks, with one pass over the documents per block.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import repeat

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from fareline.llm.arrays import merge_spans, concat_ranges, run_start_mask
from fareline.llm.columns import (
    make_text_udf,
    text_bytes,
    unique_column_name,
    expand_struct,
)
from fareline.operators.ordering import Ordering
from fareline.settings import StrategyThreshold
from fareline.sources.scratch import Materialized

WINDOW_WORDS = 10

# Maximum bytes of benchmark items per broadcast, excluding the block's last item. The index is about 12 times as large.
BENCHMARK_BYTES = StrategyThreshold("spark.fareline.llm.benchmarkBytes", 16 << 20)

# A word is a sequence of ASCII letters, digits and non-ASCII bytes.
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_NORMALISATION_TABLE = bytes(
    byte if _WORD.match(bytes([byte])) else ord(" ") for byte in range(256)
).lower()
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_FINDINGS_SCHEMA = "struct<n_words: bigint, spans: array<struct<start: bigint, end: bigint>>, item_ids: array<string>>"


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Annotate `docs` with their overlap with `benchmark`, which has `item_id` and `text` columns.

    A window is `window_words` consecutive words of an item, or the whole item if it is shorter. Matching ignores ASCII
    case and punctuation. Adds the columns `n_words`, `spans` (maximal zero-based, end-exclusive word ranges covered by
    matching windows), `n_hit` (total words in those spans), `item_ids` (sorted) and `contaminated`.

    Null and empty texts have no words in either input. Items with a null id still match but are omitted from
    `item_ids`, and duplicate ids are listed once. Duplicate documents are kept. An empty benchmark matches nothing.
    """
    scanned_df, findings_col = _scan(docs, benchmark, window_words)
    n_hit = F.aggregate(
        "spans",
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    annotated_df = (
        expand_struct(scanned_df, F.col(findings_col))
        .drop(findings_col)
        .withColumn("n_hit", n_hit)
    )
    return annotated_df.withColumn("contaminated", F.col("n_hit") > 0)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop the rows that `find_contamination` would flag, leaving the rest unchanged."""
    scanned_df, findings_col = _scan(docs, benchmark, window_words)
    return scanned_df.filter(F.size(F.col(findings_col)["spans"]) == 0).drop(
        findings_col
    )


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove each `find_contamination` span from `text`, from its first word through its last. All rows are kept."""
    scanned_df, findings_col = _scan(docs, benchmark, window_words)
    cleaned_text = make_text_udf(_remove_spans, "binary")(
        F.col("text").cast("binary"), F.col(findings_col)["spans"]
    )
    return scanned_df.withColumn("text", cleaned_text.cast("string")).drop(findings_col)


def _scan(
    docs: DataFrame, benchmark: DataFrame, window_words: int
) -> tuple[DataFrame, str]:
    """Add a findings column to `docs` and return the DataFrame and the column's name."""
    if window_words < 1:
        raise ValueError("window_words must be positive")
    findings_col = unique_column_name(docs, "findings")
    scanned_df = docs.withColumn(findings_col, F.lit(None).cast(_FINDINGS_SCHEMA))
    checkpoint = None
    for block_idx, items in enumerate(_iter_benchmark_blocks(benchmark)):
        if block_idx:
            # Materialize the previous pass so that executors hold only one index in memory at a time.
            previous_checkpoint = checkpoint
            checkpoint = Materialized(scanned_df)
            scanned_df = checkpoint.rows
            if previous_checkpoint:
                previous_checkpoint.discard()
        index = docs.sparkSession.sparkContext.broadcast(
            _build_index(items, window_words)
        )
        scanned_df = scanned_df.withColumn(
            findings_col,
            make_text_udf(partial(_search_index, index), _FINDINGS_SCHEMA)(
                text_bytes(), findings_col
            ),
        )
    return scanned_df, findings_col


def _iter_benchmark_blocks(benchmark: DataFrame) -> Iterator[list[Row]]:
    """Yield the benchmark items in one or more blocks of bounded size."""
    max_bytes = BENCHMARK_BYTES.of(benchmark.sparkSession)
    items_df = benchmark.select(
        F.col("item_id").cast("string"), text_bytes().alias("text")
    )
    item_bytes = (
        F.octet_length("text").cast("bigint")
        + F.coalesce(F.octet_length("item_id"), F.lit(0))
        + 1
    )
    total_bytes = items_df.agg(F.sum(item_bytes)).first()[0] or 0
    if total_bytes <= max_bytes:
        yield items_df.collect()
        return
    sized_df = items_df.withColumns(
        {"lot": F.xxhash64("item_id", "text"), "end": item_bytes}
    )
    cumulative_df = Ordering(sized_df, by=["lot"]).running_totals(sized_df, "end")
    with Materialized(
        cumulative_df.withColumn("start", F.col("end") - item_bytes)
    ) as items_with_offsets:
        for start in range(0, total_bytes, max_bytes):
            yield items_with_offsets.rows.filter(
                F.col("start").between(start, start + max_bytes - 1)
            ).select(items_df.columns).collect()


def _tokenize(text: bytes) -> list[bytes]:
    return text.translate(_NORMALISATION_TABLE).split()


def _hash_windows(token_ids: np.ndarray, width: int) -> np.ndarray:
    """Compute a polynomial hash of each sliding window of `width` token ids."""
    n_windows = len(token_ids) - width + 1
    hashes = np.zeros(n_windows, np.uint64)
    for offset in range(width):
        hashes += token_ids[offset : offset + n_windows]
        hashes *= _MULTIPLIER
    return hashes


def _build_index(
    items: Sequence[Row], window_words: int
) -> tuple[dict[bytes, int], list[str | None], dict[int, tuple]]:
    """Build the vocabulary (word to 1-based token id), the list of item ids, and a window set per window width."""
    vocabulary: dict[bytes, int] = {}
    windows_by_width = defaultdict(list)
    for item_idx, (_, text) in enumerate(items):
        token_ids = np.array(
            [
                vocabulary.setdefault(word, len(vocabulary) + 1)
                for word in _tokenize(text)
            ],
            np.uint32,
        )
        if width := min(window_words, len(token_ids)):
            hashes = _hash_windows(token_ids, width)
            windows_by_width[width].append(
                (
                    hashes,
                    sliding_window_view(token_ids, width),
                    np.full(len(hashes), item_idx, np.int32),
                )
            )
    window_sets = {
        width: _build_window_set(*map(np.concatenate, zip(*parts)))
        for width, parts in windows_by_width.items()
    }
    return vocabulary, [item_id for item_id, _ in items], window_sets


def _build_window_set(
    hashes: np.ndarray, windows: np.ndarray, items: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return sorted hashes, windows, offsets and items. Window w occurs in `items[offsets[w] : offsets[w + 1]]`."""
    order = np.argsort(hashes, kind="stable")
    hashes = hashes[order]
    windows = windows[order]
    items = items[order]
    is_new = run_start_mask(hashes)
    is_new[1:] |= (windows[1:] != windows[:-1]).any(axis=1)
    return (
        hashes[is_new],
        windows[is_new],
        np.append(np.flatnonzero(is_new), len(items)),
        items,
    )


def _search_index(
    index: Broadcast, text: bytes, earlier: dict | None
) -> tuple[int, list[tuple[int, int]], list[str]]:
    """Match `text` against one benchmark block and merge the findings with those from `earlier` blocks."""
    vocabulary, item_ids, window_sets = index.value
    token_ids = np.fromiter(map(vocabulary.get, _tokenize(text), repeat(0)), np.uint64)
    spans = (
        [(span["start"], span["end"]) for span in earlier["spans"]] if earlier else []
    )
    matched_ids = set(earlier["item_ids"] if earlier else ())
    for width, (hashes, windows, offsets, items) in window_sets.items():
        if len(token_ids) < width:
            continue
        text_hashes = _hash_windows(token_ids, width)
        lower_bounds = hashes.searchsorted(text_hashes)
        starts = np.flatnonzero(hashes.take(lower_bounds, mode="clip") == text_hashes)
        if not len(starts):
            continue
        candidate_counts = (
            hashes.searchsorted(text_hashes[starts], "right") - lower_bounds[starts]
        )
        starts, window_ids = np.repeat(starts, candidate_counts), concat_ranges(
            lower_bounds[starts], candidate_counts
        )
        is_exact_match = (
            sliding_window_view(token_ids, width)[starts] == windows[window_ids]
        ).all(axis=1)
        starts = starts[is_exact_match]
        window_ids = np.unique(window_ids[is_exact_match])
        spans += zip(*merge_spans(starts, starts + width))
        matched_items = items[
            concat_ranges(
                offsets[window_ids], offsets[window_ids + 1] - offsets[window_ids]
            )
        ]
        matched_ids.update(item_ids[item_idx] for item_idx in np.unique(matched_items))
    merged_spans = list(zip(*merge_spans(*np.array(spans).T))) if spans else []
    return len(token_ids), merged_spans, sorted(matched_ids - {None})


def _remove_spans(text: bytes | None, spans: list[dict]) -> bytes | None:
    if not spans:
        return text
    word_offsets = [word.span() for word in _WORD.finditer(text)]
    keep_starts = [0, *(word_offsets[span["end"] - 1][1] for span in spans)]
    keep_ends = [*(word_offsets[span["start"]][0] for span in spans), len(text)]
    return b"".join(text[start:end] for start, end in zip(keep_starts, keep_ends))
