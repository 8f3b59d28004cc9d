"""Tests for text quality metrics, checked against brute force, and for host-level filtering."""

import random

import pytest
from pyspark.sql import functions as F

from fareline.llm.quality import (
    assess_quality,
    drop_low_quality,
    fit_prior,
    extract_host,
)
from tests.builders import busiest_task_share
from tests.llm import brute_force
from tests.llm.corpus import (
    NO_BROADCASTS,
    assert_other_columns_preserved,
    multiset,
    make_documents,
    edge_case_documents,
    random_text,
    table,
)

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def run_assess_quality(spark, rows):
    return assess_quality(make_documents(spark, rows), F.col("source"))


def test_metrics_match_brute_force_on_edge_cases_and_repetitive_text(spark):
    rng = random.Random(1)
    tokens = [
        "a",
        "b",
        "A",
        "🚋",
        "#",
        "<|>",
        " ",
        " ",
        " ",
        "\n",
        "\n",
        "\r\n",
        "\t",
        " ",
    ]
    rows = edge_case_documents() + [
        (n, "".join(rng.choices(tokens, k=n))) for n in range(300)
    ]
    expected = [(doc_id, *brute_force.text_metrics(text)) for doc_id, text in rows]
    assert multiset(
        run_assess_quality(spark, rows).select("doc_id", *METRIC_COLUMNS)
    ) == multiset(expected)


def test_each_rule_at_its_threshold(spark):
    repeated_text = f"{random_text(1, 25)} {random_text(1, 25)}"
    cases = {
        random_text(2, 50): [],
        random_text(2, 49): ["too_short"],
        f"{repeated_text} {random_text(3, 50)}": [],
        f"{repeated_text} {random_text(3, 49)}": ["repetitive"],
        random_text(4, 50) + "#" * 5: [],
        random_text(4, 50) + "#" * 6: ["symbols"],
        random_text(5, 50) + "\nmenu" * 3: [],
        random_text(5, 50) + "\nmenu" * 4: ["duplicate_lines"],
        random_text(6, 50) + "x" * 800: ["word_length"],
    }
    results = (
        run_assess_quality(spark, enumerate(cases))
        .orderBy("doc_id")
        .select("failed_rules", "kept")
        .collect()
    )
    assert results == [
        (failed_rules, not failed_rules) for failed_rules in cases.values()
    ]


def test_rejects_entire_spam_host_but_not_host_with_one_bad_page(spark):
    page_counts = {
        "spam": (36, 4),
        "tiny": (1, 0),
        None: (30, 1),
        **{f"site{n}": (n % 5, 20) for n in range(12)},
    }
    rows = [
        (0, text, host)
        for host, (num_bad, num_good) in page_counts.items()
        for text in ["short"] * num_bad + [random_text(1)] * num_good
    ]
    results = run_assess_quality(spark, rows).collect()
    assert {row.host for row in results if row.host_rejected} == {"spam"}
    assert multiset(
        (row.host,) for row in results if not row.kept and not row.base_failed
    ) == {("spam",): 4}
    rates = {row.host: row.host_failure_rate for row in results}
    assert (
        rates[None] is None
        and 0 < rates["site0"] < rates["tiny"] < 0.5 < rates["spam"] < 0.9
    )


def test_filter_preserves_valid_pages_from_accepted_or_unknown_hosts(spark, configure):
    configure(NO_BROADCASTS)
    spam_rows = [(n, "short" if n else random_text(n), "spam") for n in range(40)]
    valid_rows = [(n, random_text(n), f"site{n % 3}") for n in range(40, 70)]
    edge_case_rows = [(*row, None) for row in edge_case_documents()]
    filtered_df = drop_low_quality(
        make_documents(spark, spam_rows + valid_rows + edge_case_rows), F.col("source")
    )
    assert multiset(filtered_df.select("doc_id", "text", "source")) == multiset(
        valid_rows + [edge_case_rows[5]] + edge_case_rows[7:]
    )
    assert_other_columns_preserved(filtered_df)


def test_fit_prior_recovers_parameters_of_simulated_hosts(spark):
    rng = random.Random(2)
    sizes = [rng.randint(1, 60) for _ in range(4_000)]
    rates = [rng.betavariate(2, 8) for _ in sizes]
    hosts = [
        (size, sum(rng.random() < rate for _ in range(size)))
        for size, rate in zip(sizes, rates)
    ]
    prior = fit_prior(table(spark, "documents bigint, failures bigint", hosts))
    assert (prior.mean, prior.strength) == pytest.approx((0.2, 10), rel=0.1)


@pytest.mark.parametrize(
    "hosts",
    [[], [(5, 2)], [(1, 0), (1, 1)], [(4, 0), (3, 0)], [(4, 4), (2, 2)], [(4, 2)] * 3],
)
def test_fit_prior_handles_degenerate_host_counts(spark, hosts):
    prior = fit_prior(table(spark, "documents bigint, failures bigint", hosts))
    assert 0 <= prior.mean <= 1 and prior.strength >= 2


def test_hot_host_does_not_skew_tasks_without_broadcast_join(spark, configure):
    configure({**NO_BROADCASTS, "spark.sql.adaptive.enabled": "false"})
    assert (
        busiest_task_share(
            run_assess_quality(spark, [(n, "", str(n % 3 and n)) for n in range(6_000)])
        )
        < 0.25
    )


def test_extracts_host_from_url(spark):
    urls_df = table(
        spark,
        "url string",
        zip(["https://WWW.Example.org:80/a?b", "http://m.example.org", "no url", None]),
    )
    assert urls_df.select(extract_host(F.col("url"))).collect() == [
        ("example.org",),
        ("m.example.org",),
        (None,),
        (None,),
    ]


def test_handles_empty_input(spark):
    assert run_assess_quality(spark, []).collect() == []
    assert drop_low_quality(make_documents(spark, []), F.col("source")).collect() == []
