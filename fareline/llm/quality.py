"""Document-level quality rules and host-level quality filtering.

If most of a host's documents fail the rules, it is probably a spam site and its other documents are low quality too.
Raw failure rates could reject a host based on a single page, so each rate is shrunk towards a beta prior fitted to
all hosts (empirical Bayes). Only DataFrame operations are used: text metrics are computed during the scan, and only
the metrics are aggregated and joined.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.llm.columns import WORD, evaluate_once, text_or_empty, words
from fareline.operators.joins import Lookup, look_up
from fareline.sources.scratch import Materialized

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_HOST_FAILURE_RATE = 0.5

# Bounds on the prior strength, as a document pseudo-count. The upper bound applies when hosts do not differ at all.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 1e6


@dataclass(frozen=True)
class BetaPrior:
    """Beta prior on a host's failure rate, with expected rate `mean` and a pseudo-count of `strength` documents."""

    mean: float
    strength: float


def extract_host(url: Column) -> Column:
    """Return the URL's lowercase host name without a leading 'www.', or null if it has no host."""
    return F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")


def default_quality_rules() -> dict[str, Column]:
    """Return named predicates on the text metrics that flag symbol spam, menus and pages of duplicate lines."""
    return {
        "symbols": 10 * F.col("n_symbols") > F.col("n_words"),
        "duplicate_lines": 2 * F.col("n_dup_lines") > F.col("n_lines"),
        "word_length": ~F.col("word_chars").between(
            2 * F.col("n_words"), 15 * F.col("n_words")
        ),
    }


def text_metrics() -> Column:
    """Return a struct of metrics computed over the full `text`. All are 0 for null or blank text.

    The fields count words (`n_words`), code points in words (`word_chars`), characters in `#*$%&|<>` (`n_symbols`),
    lines containing a word (`n_lines`), those that duplicate an earlier line (`n_dup_lines`), and words covered by a
    trigram that occurs more than once (`n_repeat_words`).
    """
    text = text_or_empty()

    def build_metrics(tokens: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(tokens),
            "word_chars": F.length(F.array_join(tokens, "")),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": evaluate_once(
                _word_trigrams(tokens), _count_repeated_words
            ),
            "n_lines": F.size(lines),
        }
        return F.struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    nonblank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return evaluate_once(
        words(),
        lambda tokens: evaluate_once(
            nonblank_lines, lambda lines: build_metrics(tokens, lines)
        ),
    )


def _word_trigrams(tokens: Column) -> Column:
    start_tokens = F.slice(tokens, 1, F.greatest(F.size(tokens) - 2, F.lit(0)))
    return F.transform(
        start_tokens,
        lambda token, i: F.concat_ws(" ", token, tokens[i + 1], tokens[i + 2]),
    )


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by repeated trigrams.

    Sorting makes duplicate trigrams adjacent. Most texts have no duplicates and skip the sort.
    """

    def count_covered_words(ranked: Column) -> Column:
        def is_duplicate(entry: Column, rank: Column) -> Column:
            prev_window = F.get(ranked, rank - 1)["window"]
            next_window = F.get(ranked, rank + 1)["window"]
            return (entry["window"] == prev_window) | (entry["window"] == next_window)

        positions = F.transform(
            F.filter(ranked, is_duplicate),
            lambda entry: F.sequence(entry["at"], entry["at"] + 2),
        )
        return F.size(F.array_distinct(F.flatten(positions)))

    indexed_windows = F.transform(
        windows, lambda window, i: F.struct(window.alias("window"), i.alias("at"))
    )
    all_distinct = F.size(F.array_distinct(windows)) == F.size(windows)
    return F.when(all_distinct, 0).otherwise(
        evaluate_once(F.sort_array(indexed_windows), count_covered_words)
    )


def fit_prior(host_counts: DataFrame) -> BetaPrior:
    """Fit a beta prior to per-host `documents` and `failures` counts by the method of moments (Kleinman, 1973).

    The overdispersion of the failure rates gives the within-host correlation, which determines the prior strength.
    """
    documents = F.col("documents").cast("double")
    failures = F.col("failures").cast("double")
    num_hosts, num_docs, num_failures, weighted_sum_sq, size_sum_sq = host_counts.agg(
        F.count("*"),
        F.sum(documents),
        F.sum(failures),
        F.sum(failures**2 / documents),
        F.sum(documents**2),
    ).first()
    mean = num_failures / num_docs if num_hosts else 0.0
    if num_hosts < 2 or num_hosts == num_docs or mean in (0, 1):
        return BetaPrior(mean, _WEAKEST_PRIOR)
    chi_squared = (weighted_sum_sq - num_docs * mean**2) / (mean * (1 - mean))
    correlation = (chi_squared - (num_hosts - 1)) / (
        num_docs - size_sum_sq / num_docs - (num_hosts - 1)
    )
    strength = 1 / correlation - 1 if correlation > 0 else _STRONGEST_PRIOR
    return BetaPrior(mean, min(max(strength, _WEAKEST_PRIOR), _STRONGEST_PRIOR))


def assess_hosts(
    rule_results: DataFrame, max_failure_rate: float = MAX_HOST_FAILURE_RATE
) -> DataFrame:
    """Aggregate `failed_rules` by non-null `host` into counts, a smoothed `host_failure_rate` and `host_rejected`."""
    failures = F.count_if(F.size("failed_rules") > 0).alias("failures")
    counts = (
        rule_results.filter(F.isnotnull("host"))
        .groupBy("host")
        .agg(F.count("*").alias("documents"), failures)
    )
    host_counts = Materialized(counts).rows
    prior = fit_prior(host_counts)
    smoothed_rate = (F.col("failures") + prior.mean * prior.strength) / (
        F.col("documents") + prior.strength
    )
    # Round to remove floating-point noise caused by the order in which the moments were summed.
    host_rates = host_counts.withColumn("host_failure_rate", F.round(smoothed_rate, 9))
    return host_rates.withColumn(
        "host_rejected", F.col("host_failure_rate") > max_failure_rate
    )


def assess_quality(
    docs: DataFrame,
    host: Column,
    rules: Mapping[str, Column] | None = None,
    max_host_failure_rate: float = MAX_HOST_FAILURE_RATE,
) -> DataFrame:
    """Return `doc_id`, the `text_metrics` fields, `failed_rules`, the host assessment and `kept` for each input row.

    `base_failed` flags texts with fewer than 50 words, or with over half of their words in repeated trigrams. `rules`
    are additional failure predicates on the metrics and default to `default_quality_rules`. A document is kept if it
    passes every rule and its host is not rejected.

    Null and blank texts fail as too short. Documents with a null host skip the host check. Duplicate rows are preserved
    and each counts towards its host's rate. A rate equal to the threshold passes. Empty input returns no rows.
    """
    metrics = Materialized(
        docs.select(
            "doc_id",
            host.cast("string").alias("host"),
            text_metrics().alias("measures"),
        )
    )
    rule_results = _apply_rules(
        metrics.rows.select("doc_id", "host", "measures.*"), rules
    )
    host_results = assess_hosts(rule_results, max_host_failure_rate).drop(
        "documents", "failures"
    )
    joined = look_up(
        rule_results,
        Lookup(host_results, "host", "left"),
        spread_by=["doc_id", "word_chars"],
    )
    is_kept = (F.size("failed_rules") == 0) & ~F.col("host_rejected")
    return joined.fillna(False, subset="host_rejected").withColumn("kept", is_kept)


def drop_low_quality(
    docs: DataFrame,
    host: Column,
    rules: Mapping[str, Column] | None = None,
    max_host_failure_rate: float = MAX_HOST_FAILURE_RATE,
) -> DataFrame:
    """Return the input rows that pass `assess_quality`, unchanged.

    Metrics are computed once per text, and documents are joined only against the rejected hosts.
    """
    metrics = docs.select(
        F.struct("*").alias("given"),
        host.cast("string").alias("host"),
        text_metrics().alias("measures"),
    )
    passes_rules = F.size("failed_rules") == 0
    rule_results = _apply_rules(
        metrics.select("given", "host", "measures.*"), rules
    ).select(
        "host", "failed_rules", F.when(passes_rules, F.col("given")).alias("given")
    )
    indexed = Materialized(
        rule_results.withColumn("row", F.monotonically_increasing_id())
    ).rows
    rejected = Materialized(
        assess_hosts(indexed, max_host_failure_rate)
        .filter("host_rejected")
        .select("host")
    ).rows
    return look_up(
        indexed.filter(passes_rules),
        Lookup(rejected, "host", "left_anti"),
        spread_by=["row"],
    ).select("given.*")


def _apply_rules(metrics: DataFrame, rules: Mapping[str, Column] | None) -> DataFrame:
    """Add `base_failed` and `failed_rules` to a DataFrame with the `text_metrics` columns."""
    base_rules = {
        "too_short": F.col("n_words") < MIN_WORDS,
        "repetitive": 100 * F.col("n_repeat_words")
        > MAX_REPEAT_PERCENT * F.col("n_words"),
    }
    all_rules = [
        *base_rules.items(),
        *(default_quality_rules() if rules is None else rules).items(),
    ]
    return metrics.withColumns(
        {
            "base_failed": base_rules["too_short"] | base_rules["repetitive"],
            "failed_rules": F.array_compact(
                F.array(*(F.when(predicate, name) for name, predicate in all_rules))
            ),
        }
    )
