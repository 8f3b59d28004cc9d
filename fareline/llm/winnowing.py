"""Winnowing fingerprints that co-locate equal substrings without a row per byte (Schleimer, Wilkerson and Aiken, 2003).

A window's anchor (its fingerprint) is the minimum hash of its n-grams. It depends only on the window's bytes, so equal
windows have equal anchors. It changes only about every dozen bytes, so one excerpt covers many windows.
"""

from typing import NamedTuple

import numpy as np

from fareline.llm.arrays import run_start_mask
from fareline.llm.suffix_array import pack_eight_byte_windows

# Odd multipliers for mixing hash bits.
_MIXERS = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9], np.uint64)
_MAX_GRAM = 24
# Runs are also split at multiples of this, which bounds excerpt size when a text keeps repeating one n-gram.
_MAX_RUN = 1_024
_WINDOW_BATCH_SIZE = 32 * _MAX_RUN


class Runs(NamedTuple):
    """Runs of consecutive windows sharing an anchor: each run's start offset, window count, anchor and text index."""

    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray
    texts: np.ndarray

    def pick(self, indexer: np.ndarray | slice) -> "Runs":
        return Runs(*(values[indexer] for values in self))


def gram_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Return a signed 64-bit hash for each n-gram of `width` bytes."""
    words = pack_eight_byte_windows(data)
    num_grams = len(data) - width + 1
    hashes = np.zeros(num_grams, np.uint64)
    for offset in range(0, width, 8):
        word = words[offset : offset + num_grams]
        hashes += word if offset + 8 <= width else word << 8 * (offset + 8 - width)
        hashes *= _MIXERS[0]
        hashes ^= hashes >> 32
    return (hashes * _MIXERS[1]).view(np.int64)


def anchored_runs(
    data: np.ndarray, text_starts: np.ndarray, text_ends: np.ndarray, length: int
) -> Runs:
    """Group consecutive `length`-byte windows into runs by anchor, excluding windows that cross a text boundary."""
    gram_size = min(_MAX_GRAM, (length + 1) // 2)
    num_windows = len(data) - length + 1
    is_boundary = np.zeros(num_windows + 1, bool)
    is_boundary[::_MAX_RUN] = is_boundary[text_starts] = is_boundary[
        text_ends - length + 1
    ] = True

    run_batches = []
    for offset in range(0, num_windows, _WINDOW_BATCH_SIZE):
        hashes = gram_hashes(
            data[offset : offset + _WINDOW_BATCH_SIZE + length - 1], gram_size
        )
        anchors = _sliding_minimum(hashes, length - gram_size + 1)
        run_starts = np.flatnonzero(
            run_start_mask(anchors) | is_boundary[offset : offset + len(anchors)]
        )
        run_batches.append((offset + run_starts, anchors[run_starts]))
    starts, anchors = map(np.concatenate, zip(*run_batches))
    text_indices = text_starts.searchsorted(starts, "right") - 1
    return Runs(
        starts, np.diff(starts, append=num_windows), anchors, text_indices
    ).pick(starts + length <= text_ends[text_indices])


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
