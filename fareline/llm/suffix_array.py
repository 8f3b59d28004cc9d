"""Suffix and LCP arrays for matching fixed-length substrings across size-bounded text shards."""

from itertools import combinations, pairwise
from typing import NamedTuple

import numpy as np

from fareline.llm.arrays import concat_ranges, run_start_mask

# Two ranks and a position are packed into one 64-bit sort key, which limits the shard size.
_BITS = 21
_MASK = (1 << _BITS) - 1
_INITIAL_PREFIX_BYTES = 5
MAX_SHARD_BYTES = _MASK - _INITIAL_PREFIX_BYTES
_LANE_LENGTH = 32


def pack_eight_byte_windows(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Pack the eight bytes at each offset, including `len(data)`, into a uint64, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, f"{byte_order}u8", padded, strides=(1,)).astype(
        np.uint64
    )


def suffix_array(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and the rank of each suffix, using prefix doubling (Larsson and Sadakane, 2007).

    Suffixes are grouped by their first `depth` bytes. Each pass sorts only the groups with ties, keyed by the rank of
    the suffix `depth` bytes ahead, which doubles the depth.
    """
    size = len(data)
    if size > MAX_SHARD_BYTES:
        raise ValueError(f"a shard may hold {MAX_SHARD_BYTES} bytes at most")
    order = np.empty(size, np.int64)
    unsorted = np.arange(size)
    # A group's rank is its first index in sorted order, plus an offset. Sentinel ranks past the end decrease, so that
    # a suffix sorts before a longer one that continues with zero bytes.
    ranks = np.concatenate(
        [
            np.empty(size, np.int32),
            np.arange(_INITIAL_PREFIX_BYTES, dtype=np.int32)[::-1],
        ]
    )
    keys = (
        pack_eight_byte_windows(data, ">")[:size] >> 64 - 8 * _INITIAL_PREFIX_BYTES
    ).view(np.int64) << _BITS | unsorted
    depth = _INITIAL_PREFIX_BYTES
    while len(unsorted):
        keys.sort()
        suffixes = keys & _MASK
        is_group_start = run_start_mask(keys >> _BITS)
        group_starts = np.maximum.accumulate(unsorted * is_group_start)
        order[unsorted], ranks[suffixes] = (
            suffixes,
            group_starts + _INITIAL_PREFIX_BYTES,
        )

        tied = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
        unsorted = unsorted[tied]
        suffixes = suffixes[tied]
        keys = (
            group_starts[tied] << _BITS | ranks.take(suffixes + depth, mode="clip")
        ) << _BITS | suffixes
        depth *= 2
    return order, ranks[:size] - _INITIAL_PREFIX_BYTES


def lcp_array(data: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return each sorted suffix's longest common prefix (LCP) length with its predecessor (Kasai et al., 2001).

    In text order, the LCP drops by at most one from one suffix to the next, so comparison resumes from there. The text
    is split into lanes that are scanned together with vectorized operations, comparing eight bytes at a time.
    """
    size = len(data)
    words = pack_eight_byte_windows(data)
    predecessors = np.full(size, size)
    lcp = np.empty(size, np.int64)
    predecessors[order[1:]] = order[:-1]
    lane_lcp = np.zeros(size, np.int64)
    for step in range(_LANE_LENGTH):
        starts = np.arange(step, size, _LANE_LENGTH)
        prev_starts = predecessors[step::_LANE_LENGTH].copy()
        lane_lcp = lane_lcp[: len(starts)]
        max_lcp = size - np.maximum(starts, prev_starts)
        lanes = np.arange(len(starts))
        while len(lanes):
            length, limit = lane_lcp[lanes], max_lcp[lanes]
            diff_bits = (
                words[starts[lanes] + length] ^ words[prev_starts[lanes] + length]
            )
            length += np.bitwise_count(~diff_bits & diff_bits - 1) >> 3
            lane_lcp[lanes] = np.minimum(length, limit)
            lanes = lanes[(diff_bits == 0) & (length < limit)]
        lcp[step::_LANE_LENGTH] = lane_lcp
        lane_lcp = np.maximum(lane_lcp - 1, 0)
    return lcp[order]


class _Shard(NamedTuple):
    """A shard's sorted distinct substrings: their offsets and minimum owner ids, plus each window's substring index."""

    data: np.ndarray
    starts: np.ndarray
    owners: np.ndarray
    string_of_window: np.ndarray

    def strings(self, length: int) -> np.ndarray:
        return np.ndarray(
            len(self.data) - length + 1, f"S{length}", self.data, strides=(1,)
        )[self.starts]


def find_min_owners(
    data: np.ndarray,
    offsets: np.ndarray,
    owners: np.ndarray,
    keys: np.ndarray,
    length: int,
    shard_bytes: int,
) -> np.ndarray:
    """Return, for each `length`-byte window of the texts in order, the minimum owner id of any text containing it.

    Text i is `data[offsets[i] : offsets[i + 1]]`. Texts must be sorted by `keys` and may share substrings only with
    texts that have the same key, so only shards with a key in common are merged.
    """
    shard_bounds = list(
        pairwise(
            [*np.flatnonzero(run_start_mask(offsets[:-1] // shard_bytes)), len(owners)]
        )
    )
    shards = [
        _index_shard(data, offsets[start : end + 1], owners[start:end], length)
        for start, end in shard_bounds
    ]
    for (left, (_, end)), (right, (start, _)) in combinations(
        zip(shards, shard_bounds), 2
    ):
        if keys[end - 1] == keys[start]:
            _merge_shard_owners(left, right, length)
    return np.concatenate([shard.owners[shard.string_of_window] for shard in shards])


def _index_shard(
    data: np.ndarray, offsets: np.ndarray, owners: np.ndarray, length: int
) -> _Shard:
    data = data[offsets[0] : offsets[-1]]
    window_counts = np.diff(offsets) - length + 1
    order, ranks = suffix_array(data)
    # Suffixes with the same prefix are adjacent in sorted order. Windows that cross a text boundary are never queried.
    window_starts = concat_ranges(offsets[:-1] - offsets[0], window_counts)
    group_ids = np.cumsum(lcp_array(data, order) < length)[ranks[window_starts]]
    string_ids = np.cumsum(np.bincount(group_ids) > 0)[group_ids] - 1

    starts = np.empty(string_ids.max() + 1, np.int64)
    min_owners = np.full(string_ids.max() + 1, np.iinfo(np.int64).max)
    starts[string_ids] = window_starts
    np.minimum.at(min_owners, string_ids, np.repeat(owners, window_counts))
    return _Shard(data, starts, min_owners, string_ids)


def _merge_shard_owners(left: _Shard, right: _Shard, length: int) -> None:
    """Find substrings common to both shards by binary search and update both in place with the lower owner id."""
    left_strings = left.strings(length)
    right_strings = right.strings(length)
    positions = right_strings.searchsorted(left_strings).clip(
        max=len(right_strings) - 1
    )
    matches = np.flatnonzero(right_strings[positions] == left_strings)
    left.owners[matches] = right.owners[positions[matches]] = np.minimum(
        left.owners[matches], right.owners[positions[matches]]
    )
