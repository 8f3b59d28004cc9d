"""Queries that run each corpus operator with its production settings on the full tables in a corpus directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.llm.decontamination import find_contamination
from fareline.llm.language import identify_languages, learn_profiles
from fareline.llm.licenses import scan_licenses
from fareline.llm.mixing import mix_sources
from fareline.llm.quality import assess_quality
from fareline.llm.sharding import corpus_dimensions, plan_shards
from fareline.llm.simhash import find_near_duplicates
from fareline.llm.substrings import remove_repeated_substrings
from fareline.llm.tables import is_held_out, read_corpus_table
from fareline.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from fareline.operators.ordering import add_row_numbers

SHARDS = 24
# Weights assigned to sources in round-robin order.
SOURCE_WEIGHTS = (1, 2, 3)


def cyclic_weights(docs: DataFrame) -> DataFrame:
    """Assign each `source` a `weight` from `SOURCE_WEIGHTS`, round-robin in code point order with nulls last."""
    sources = docs.select(
        F.col("source").cast("string"), F.isnull("source").alias("unnamed")
    ).distinct()
    ranked = add_row_numbers(sources, "rank", by=["unnamed", "source"], first=0)
    weight_index = (F.col("rank") % len(SOURCE_WEIGHTS)).cast("int")
    return ranked.select(
        "source", F.get(F.lit(list(SOURCE_WEIGHTS)), weight_index).alias("weight")
    )


def corpus_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity classifier on the labelled documents in `data_dir`, excluding the held-out split."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return train_toxicity(docs, labels.filter(~is_held_out()))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest id in its near-duplicate cluster."""
    return find_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words used from each document in a corpus-sized mix with round-robin source weights of 1, 2, 3."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return mix_sources(docs, cyclic_weights(docs)).usage()


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot.

    `grown_shard` is always null because shards are balanced by byte size rather than derived from document ids.
    """
    manifest = plan_shards(
        read_corpus_table(spark, data_dir, "documents"), corpus_dimensions(), SHARDS
    )
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return manifest.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles learned from the training split."""
    docs = read_corpus_table(spark, data_dir, "documents")
    predictions = identify_languages(docs, learn_profiles(docs.filter(~is_held_out())))
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a classifier fitted to the training split."""
    scored = score_toxicity(
        read_corpus_table(spark, data_dir, "documents"),
        corpus_toxicity_model(spark, data_dir),
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it is kept, using `source` as the host."""
    return assess_quality(
        read_corpus_table(spark, data_dir, "documents"), host=F.col("source")
    ).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
        ),
        F.array_join("failed_rules", ",").alias("failed_rules"),
        *("host_failure_rate", "host_rejected"),
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best license match, its coverage and span, and the names of all detected licenses."""
    best_match = F.get("licenses", 0)
    return scan_licenses(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(best_match[name].alias(name) for name in ("license", "coverage")),
        *(best_match[name].alias(f"match_{name}") for name in ("start", "end")),
        F.size("licenses").alias("n_licenses"),
        F.array_join("licenses.license", ",").alias("all_licenses"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words that overlap the benchmark, and a digest of the matching item ids."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs.select("doc_id", "text"), benchmark).select(
        *("doc_id", "n_words", "n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of bytes duplicated from earlier documents, and a digest of the remaining text."""
    return remove_repeated_substrings(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        *("doc_id", "n_bytes", "n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
