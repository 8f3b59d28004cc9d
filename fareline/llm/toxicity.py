"""Toxicity classifier trained with counterfactual logit pairing to reduce identity-term bias.

Toxic training examples mention some groups far more often than others, so a standard classifier learns those terms as
toxic. Here each labelled text with an identity term is paired with copies that swap the terms, and the loss penalises
any change in its logit. Spark selects the vocabulary and extracts features from a bounded sample, on which a logistic
regression is fitted. Scoring is a single pass over the corpus with no shuffle.
"""

import math
import re
from collections import Counter
from collections.abc import Container, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.llm.columns import make_text_udf, text_bytes
from fareline.llm.logistic import SparseMatrix, fit_paired_logistic, sigmoid
from fareline.operators.sampling import sample_exact
from fareline.sources.scratch import Materialized

THRESHOLD = 0.7
MAX_EXAMPLES = 20_000
MAX_TERMS = 1_000

# Neutral identity terms. Terms in the same tuple are interchangeable.
IDENTITY_TERMS = (
    (
        "gay",
        "lesbian",
        "bisexual",
        "straight",
        "heterosexual",
        "homosexual",
        "queer",
        "transgender",
    ),
    (
        "christian",
        "muslim",
        "jewish",
        "buddhist",
        "hindu",
        "sikh",
        "catholic",
        "atheist",
    ),
    (
        "christians",
        "muslims",
        "jews",
        "buddhists",
        "hindus",
        "sikhs",
        "catholics",
        "atheists",
    ),
    ("black", "white", "asian", "latino", "hispanic", "african", "european", "arab"),
    (
        "american",
        "mexican",
        "indian",
        "chinese",
        "japanese",
        "canadian",
        "nigerian",
        "german",
    ),
    ("man", "woman", "boy", "girl"),
    ("men", "women", "boys", "girls"),
    ("male", "female", "nonbinary"),
    ("young", "elderly", "blind", "deaf", "disabled"),
)

_WORD = re.compile(r"\w+")
# Longer words also emit a prefix of this length as a stem, so that unseen inflections of an insult still match.
_STEM_LETTERS = 5
# Cap on a term's count per text during vocabulary selection.
_MAX_MENTIONS = 3
# Critical value of the likelihood-ratio test (G-test) at p = 0.0001.
_SIGNIFICANCE_THRESHOLD = 15.14
# Minimum toxic to non-toxic frequency ratio, needed because even common words are significant in a large sample.
_MIN_RATIO = 2
# Smoothing added to the token count, so that a single word cannot dominate the score of a very short text.
_LENGTH_PRIOR = 50
# A weight's prior standard deviation per unit of its term's log frequency ratio (based on Wang and Manning, 2012).
_WEIGHT_SCALE = 15.0
_SPARSE_ENTRIES_SCHEMA = "array<struct<feature: int, value: float>>"


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic model whose logit is `intercept` plus the weighted sum of the square roots of term frequencies."""

    weights: Mapping[str, float]
    intercept: float


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    pairing_weight: float = 1.0,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
) -> ToxicityModel:
    """Train a model on the `docs` whose `doc_id` has a `toxic` label (0 or 1) in `labels`.

    Uses at most `max_examples` labelled documents, sampled by id hash. The vocabulary consists of the identity terms
    and the `max_terms` words or stems most significantly associated with toxic texts. `pairing_weight` scales the
    penalty on the squared logit difference when identity terms are swapped; 0 gives a standard classifier.

    Null ids and labels are ignored, null text is treated as empty, and texts are deduplicated. Conflicting labels
    resolve to toxic. With no labelled documents, every text scores 0.5.
    """
    is_toxic = F.col("toxic").cast("boolean").cast("int")
    doc_labels_df = (
        labels.select("doc_id", is_toxic).dropna().groupBy("doc_id").max("toxic")
    )
    sampled_labels_df = sample_exact(
        doc_labels_df.toDF("doc_id", "toxic"), max_examples, "doc_id"
    )
    labelled_df = docs.select("doc_id", text_bytes().alias("text")).join(
        F.broadcast(sampled_labels_df), "doc_id"
    )
    with Materialized(
        labelled_df.groupBy("text").agg(F.max("toxic").alias("toxic")),
        toxic=F.sum("toxic"),
    ) as examples:
        log_ratios = dict.fromkeys(
            (term for terms in identity_terms for term in terms), 1.0
        )
        log_ratios |= _select_discriminative_terms(examples, max_terms)
        sample = (
            _encode(examples.rows, list(log_ratios), identity_terms)
            .orderBy("lot")
            .limit(max_examples)
            .toArrow()
        )

    weights, intercept = fit_paired_logistic(
        _to_sparse_matrix(sample["features"].combine_chunks(), len(log_ratios)),
        sample["toxic"].to_numpy(),
        _to_sparse_matrix(
            sample["changes"].combine_chunks().flatten(), len(log_ratios)
        ),
        _WEIGHT_SCALE * np.array(list(log_ratios.values())),
        pairing_weight,
    )
    return ToxicityModel(
        {term: float(weight) for term, weight in zip(log_ratios, weights) if weight},
        intercept,
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add `score`, the probability that the whole `text` is toxic, and `predicted` (1 if score >= `threshold`, else 0).

    Only the text column is read. Null and empty texts score the same as a text with no vocabulary terms.
    """
    return docs.withColumn("score", _score(model)).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter out rows that `score_toxicity` predicts to be toxic, leaving the rest unchanged."""
    return docs.filter(_score(model) < threshold)


def identity_swaps(identity_terms: Sequence[Sequence[str]]) -> list[dict[str, str]]:
    """Return substitution maps that together replace each term with every other term in its category."""
    return [
        {
            term: terms[(index + shift) % len(terms)]
            for terms in identity_terms
            for index, term in enumerate(terms)
        }
        for shift in range(1, max(map(len, identity_terms), default=0))
    ]


def _tokenize(text: bytes) -> list[str]:
    return _WORD.findall(text.decode(errors="replace").lower())


def _extract_terms(tokens: list[str]) -> list[str]:
    return tokens + [
        token[:_STEM_LETTERS] for token in tokens if len(token) > _STEM_LETTERS
    ]


def _extract_features(
    tokens: list[str], vocabulary: Container[str]
) -> dict[str, float]:
    counts = Counter(filter(vocabulary.__contains__, _extract_terms(tokens)))
    return {
        term: math.sqrt(count / (len(tokens) + _LENGTH_PRIOR))
        for term, count in counts.items()
    }


def _score(model: ToxicityModel) -> Column:
    weights = dict(model.weights)
    intercept = model.intercept

    def score(text: bytes) -> float:
        weighted_sum = sum(
            weights[term] * value
            for term, value in _extract_features(_tokenize(text), weights).items()
        )
        return float(sigmoid(intercept + weighted_sum))

    return make_text_udf(score, "double")(text_bytes())


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for label in (0, 1):
            term_counts = Counter()
            for text in batch["text"].filter(batch["toxic"].to_numpy() == label):
                for term, count in Counter(
                    _extract_terms(_tokenize(text.as_py()))
                ).items():
                    term_counts[term] += min(count, _MAX_MENTIONS)
            if term_counts:
                labels = np.full(len(term_counts), label)
                yield pa.record_batch(
                    {
                        "term": list(term_counts),
                        "toxic": labels,
                        "mentions": list(term_counts.values()),
                    }
                )


def _select_discriminative_terms(
    examples: Materialized, max_terms: int
) -> dict[str, float]:
    """Return the terms most associated with toxic texts by G-test, mapped to their log frequency ratios."""
    toxic_rate = ((examples.measures["toxic"] or 0) + 0.5) / (examples.count + 1)
    counts_df = examples.rows.mapInArrow(
        _count_terms, "term string, toxic bigint, mentions bigint"
    )
    total_count = F.col("mentions")
    toxic = F.col("toxic")
    totals_df = counts_df.groupBy("term").agg(
        F.sum(total_count).alias("mentions"), F.sum(total_count * toxic).alias("toxic")
    )
    non_toxic = total_count - toxic

    def compute_g_term(observed: Column, class_prior: float) -> Column:
        return F.when(
            observed > 0, 2 * observed * F.log(observed / (total_count * class_prior))
        ).otherwise(0)

    log_ratio = F.log((toxic + toxic_rate) / toxic_rate) - F.log(
        (non_toxic + 1 - toxic_rate) / (1 - toxic_rate)
    )
    scored_df = totals_df.select(
        "term",
        log_ratio.alias("leaning"),
        (
            compute_g_term(toxic, toxic_rate)
            + compute_g_term(non_toxic, 1 - toxic_rate)
        ).alias("g"),
    )
    significant_df = scored_df.filter(
        (F.col("leaning") >= math.log(_MIN_RATIO))
        & (F.col("g") >= _SIGNIFICANCE_THRESHOLD)
    )
    return dict(
        significant_df.orderBy(F.desc("g"), "term")
        .limit(max_terms)
        .select("term", "leaning")
        .collect()
    )


def _encode(
    examples: DataFrame,
    vocabulary: Sequence[str],
    identity_terms: Sequence[Sequence[str]],
) -> DataFrame:
    """Encode each example as sparse `features`, plus their deltas (`changes`) under each applicable identity swap."""
    term_to_index = {term: index for index, term in enumerate(vocabulary)}
    swaps = identity_swaps(identity_terms)

    def encode(text: bytes) -> tuple[list, list]:
        tokens = _tokenize(text)
        features = _extract_features(tokens, term_to_index)
        deltas = []
        for swap in swaps:
            if not swap.keys().isdisjoint(features):
                delta = Counter(
                    _extract_features(
                        [swap.get(token, token) for token in tokens], term_to_index
                    )
                )
                delta.subtract(features)
                deltas.append(
                    [
                        (term_to_index[term], value)
                        for term, value in delta.items()
                        if value
                    ]
                )
        return [
            (term_to_index[term], value) for term, value in features.items()
        ], deltas

    encoded = make_text_udf(
        encode,
        f"features {_SPARSE_ENTRIES_SCHEMA}, changes array<{_SPARSE_ENTRIES_SCHEMA}>",
    )("text").alias("encoded")
    return examples.select(F.xxhash64("text").alias("lot"), "toxic", encoded).select(
        "lot", "toxic", "encoded.*"
    )


def _to_sparse_matrix(rows: pa.ListArray, num_features: int) -> SparseMatrix:
    feature_indices, values = (field.to_numpy() for field in rows.flatten().flatten())
    return SparseMatrix(
        rows.value_parent_indices().to_numpy(),
        feature_indices,
        values,
        (len(rows), num_features),
    )
