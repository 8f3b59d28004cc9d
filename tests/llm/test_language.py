"""Tests for language identification: n-gram profiles and distances against brute force, and held-out accuracy."""

from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from fareline.llm.language import identify_languages, learn_profiles
from fareline.llm.queries import document_languages
from fareline.llm.tables import read_corpus_table
from tests.llm.corpus import (
    assert_other_columns_preserved,
    make_documents,
    edge_case_documents,
)

# Synthetic sentences.
TRAINING_SAMPLES = [
    (
        "en",
        "The weather is nice and the children are playing with their friends in the street.",
    ),
    (
        "de",
        "Das Wetter ist schön und die Kinder spielen mit ihren Freunden auf der Straße.",
    ),
    ("ru", "Погода хорошая, и дети играют с друзьями на улице."),
]


def build_ngram_profile(texts, size):
    counts = Counter()
    for text in texts:
        for word in (
            f" {''.join(chars)} "
            for is_letter, chars in groupby((text or "").lower(), str.isalpha)
            if is_letter
        ):
            counts.update(
                word[start : start + n]
                for n in (1, 2, 3)
                for start in range(len(word) - n + 1)
            )
    return sorted(counts.keys() - {" "}, key=lambda ngram: (-counts[ngram], ngram))[
        :size
    ]


def test_profiles_rank_ngrams_over_full_text_of_all_documents(spark):
    rows = [(0, text, None, lang) for lang, text in TRAINING_SAMPLES] + [
        (*row, None, "odd") for row in edge_case_documents()
    ]
    invalid_rows = [(1, "no language", None, None), (2, "123", None, "digits")]
    expected = {
        lang: build_ngram_profile(
            [text for _, text, _, row_lang in rows if row_lang == lang], 500
        )
        for *_, lang in rows[:4]
    }
    assert (
        learn_profiles(make_documents(spark, rows + invalid_rows), size=500) == expected
    )


def test_predicts_language_with_smallest_out_of_place_distance(spark):
    profiles = {
        lang: build_ngram_profile([text], 100) for lang, text in TRAINING_SAMPLES
    }
    rows = [
        (1, "die Freunde sind schön"),
        (2, "THEIR street"),
        (3, "дети"),
        (4, "漢字"),
        (5, "42 !"),
        *edge_case_documents(),
    ]
    predictions_df = identify_languages(
        make_documents(spark, rows), profiles, text_ngrams=60
    )
    results = predictions_df.select("text", "lang_pred", "score").collect()
    assert [row.lang_pred for row in results[:8]] == [
        "de",
        "en",
        "ru",
        "de",
        "und",
        "und",
        "und",
        "und",
    ]
    for text, predicted_lang, score in results:
        doc_profile = build_ngram_profile([text], 60)
        distance, nearest_lang = min(
            (
                sum(
                    (
                        abs(lang_profile.index(ngram) - rank)
                        if ngram in lang_profile
                        else 100
                    )
                    for rank, ngram in enumerate(doc_profile)
                ),
                lang,
            )
            for lang, lang_profile in profiles.items()
        )
        assert (predicted_lang, score) == (
            (nearest_lang, pytest.approx(1 - distance / 100 / len(doc_profile)))
            if doc_profile
            else ("und", 0)
        )
    assert_other_columns_preserved(predictions_df, "lang_pred", "score")


def test_handles_empty_training_set_or_input(spark):
    empty_profiles = learn_profiles(make_documents(spark, []))
    assert identify_languages(
        make_documents(spark, [(1, "words")]), empty_profiles
    ).select("lang_pred").collect() == [("und",)]
    assert identify_languages(make_documents(spark, []), {"en": ["e"]}).collect() == []


def test_accuracy_on_held_out_documents(spark, region_dir):
    predictions_df = document_languages(spark, region_dir).join(
        read_corpus_table(spark, region_dir, "documents"), "doc_id"
    )
    is_correct = (F.col("lang") == F.col("lang_pred")).cast("int")
    count, accuracy = (
        predictions_df.filter("held_out").agg(F.count("*"), F.avg(is_correct)).first()
    )
    assert 300 < count < 370 and accuracy >= 0.98
