"""Language identification using rank-order profiles of character n-grams (Cavnar and Trenkle, 1994).

A profile lists n-grams by descending frequency. Each text is assigned the language whose profile has the smallest
out-of-place distance to its own: the sum of absolute rank differences over the text's n-grams.
"""

from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareline.llm.arrays import concat_ranges, run_start_mask
from fareline.llm.columns import make_text_udf, text_bytes, expand_struct

UNDETERMINED = "und"
LANGUAGE_NGRAMS = 1_000
TEXT_NGRAMS = 400
# Limits how much data is collected and broadcast. Exceeding it suggests that the wrong column was used.
MAX_LANGUAGES = 1_000

# An n-gram of one to three code points is packed into an integer that preserves lexicographic order.
_CODE_POINT_BITS = 21
_SHIFTS = (2 * _CODE_POINT_BITS, _CODE_POINT_BITS, 0)
_SPACE = ord(" ")
# Number of characters per chunk when counting n-grams.
_CHUNK_SIZE = 1 << 18

Profiles = Mapping[str, Sequence[str]]


def learn_profiles(
    docs: DataFrame, size: int = LANGUAGE_NGRAMS
) -> dict[str, list[str]]:
    """Return the `size` most frequent n-grams across all texts of each `lang`, breaking ties by code point.

    Rows with a null language or no letters are ignored. Duplicate rows are counted each time.
    """
    labelled_df = docs.filter(F.isnotnull("lang")).select(
        F.col("lang").cast("string"), text_bytes().alias("text")
    )
    counts_df = labelled_df.mapInArrow(
        _count_by_language, "lang string, ngram bigint, count bigint"
    )
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("count"), "ngram")
    )
    ranked_df = (
        counts_df.groupBy("lang", "ngram")
        .agg(F.sum("count").alias("count"))
        .withColumn("rank", rank)
    )
    sorted_ngrams = F.sort_array(F.collect_list(F.struct("rank", "ngram")))["ngram"]
    profiles = (
        ranked_df.filter(F.col("rank") <= size)
        .groupBy("lang")
        .agg(sorted_ngrams)
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(profiles) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    return {
        lang: [_unpack_ngram(ngram) for ngram in ngrams]
        for lang, ngrams in sorted(profiles)
    }


def identify_languages(
    docs: DataFrame, profiles: Profiles, text_ngrams: int = TEXT_NGRAMS
) -> DataFrame:
    """Add `lang_pred` (the nearest language) and `score` (1 for an identical profile, 0 for no shared n-grams).

    Only `text` is read, without truncation. Ties are broken by language name. Texts that are null or contain no
    letters get 'und' with score 0, as do all texts when `profiles` is empty.
    """
    languages = sorted(profiles)
    entries = [
        (_pack_ngram(ngram), lang_id, rank)
        for lang_id, lang in enumerate(languages)
        for rank, ngram in enumerate(profiles[lang])
    ]
    penalty = max([text_ngrams, *map(len, profiles.values())])
    rank_table = docs.sparkSession.sparkContext.broadcast(
        np.array(sorted(entries), np.int64).reshape(-1, 3).T.copy()
    )

    def predict_language(text: bytes) -> tuple[str, float]:
        ngrams, counts = _count_ngrams(text)
        if not (len(ngrams) and languages):
            return UNDETERMINED, 0.0
        text_profile = ngrams[np.argsort(-counts, kind="stable")[:text_ngrams]]
        distances = _out_of_place_distances(
            text_profile, rank_table.value, len(languages), penalty
        )
        nearest = int(distances.argmin())
        return languages[nearest], 1 - float(distances[nearest]) / (
            penalty * len(text_profile)
        )

    return expand_struct(
        docs,
        make_text_udf(predict_language, "lang_pred string, score double")(text_bytes()),
    )


def _out_of_place_distances(
    text_profile: np.ndarray, rank_table: np.ndarray, n_languages: int, penalty: int
) -> np.ndarray:
    """Compute the distance from `text_profile` to each language profile. Each missing n-gram costs `penalty`."""
    ngrams, lang_ids, ranks = rank_table
    lower_bounds = ngrams.searchsorted(text_profile)
    match_counts = ngrams.searchsorted(text_profile, "right") - lower_bounds
    match_indices = concat_ranges(lower_bounds, match_counts)
    rank_diffs = np.abs(
        ranks[match_indices] - np.repeat(np.arange(len(text_profile)), match_counts)
    )
    return penalty * len(text_profile) - np.bincount(
        lang_ids[match_indices], penalty - rank_diffs, n_languages
    )


def _count_ngrams(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct character 1- to 3-grams of the lowercased, space-padded words, and their counts."""
    characters = np.frombuffer(
        f" {text.decode(errors='replace').lower()} ".encode("utf-32-le"), "<U1"
    )
    is_letter = np.strings.isalpha(characters)
    code_points = np.where(is_letter, characters.view("<u4"), _SPACE)[
        is_letter | run_start_mask(is_letter)
    ]
    partial_counts = []
    for start in range(0, len(code_points), _CHUNK_SIZE):
        chunk = code_points[start : start + _CHUNK_SIZE + 2].astype(np.int64)
        unigrams = chunk[:_CHUNK_SIZE] << 2 * _CODE_POINT_BITS
        bigrams = (
            unigrams[: len(chunk) - 1] | chunk[1 : _CHUNK_SIZE + 1] << _CODE_POINT_BITS
        )
        trigrams = (bigrams[: max(len(chunk) - 2, 0)] | chunk[2:])[
            chunk[1:-1] != _SPACE
        ]
        partial_counts.append(
            np.unique(
                np.concatenate(
                    [
                        unigrams[unigrams != _SPACE << 2 * _CODE_POINT_BITS],
                        bigrams,
                        trigrams,
                    ]
                ),
                return_counts=True,
            )
        )
    return (
        partial_counts[0] if len(partial_counts) == 1 else _merge_counts(partial_counts)
    )


def _merge_counts(
    partial_counts: Sequence[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    ngrams, counts = map(np.concatenate, zip(*partial_counts))
    unique_ngrams, inverse = np.unique(ngrams, return_inverse=True)
    return unique_ngrams, np.bincount(inverse, counts).astype(np.int64)


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            # N-grams never cross word boundaries, so texts can be concatenated before counting.
            chunk_starts = np.flatnonzero(
                run_start_mask(
                    pc.binary_length(texts).to_numpy().cumsum() // _CHUNK_SIZE
                )
            )
            chunks = (
                b" ".join(texts[start:end].to_pylist())
                for start, end in pairwise([*chunk_starts, len(texts)])
            )
            ngrams, counts = _merge_counts([_count_ngrams(text) for text in chunks])
            yield pa.record_batch(
                {"lang": pa.repeat(lang, len(ngrams)), "ngram": ngrams, "count": counts}
            )


def _pack_ngram(ngram: str) -> int:
    return sum(ord(character) << shift for character, shift in zip(ngram, _SHIFTS))


def _unpack_ngram(packed: int) -> str:
    return "".join(
        chr(packed >> shift & (1 << _CODE_POINT_BITS) - 1) for shift in _SHIFTS
    ).rstrip("\0")
