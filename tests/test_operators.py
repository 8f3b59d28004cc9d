"""Test the skew-resistant operators against their naive, single-task equivalents."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fareline.operators.claims import find_existing_keys, find_rejected_claims
from fareline.operators.joins import Lookup, look_up, tiled_join
from fareline.operators.ordering import POSITION, Ordering, add_row_numbers
from fareline.operators.quantiles import percentiles
from fareline.operators.sampling import sample_exact
from fareline.settings import SLICE_ROWS, TASK_LINKS, TILE_ROWS
from tests.builders import busiest_task_share, sorted_values

NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows share the key 'hot' and one time, and a third have a null key."""
    return spark.range(0, 3000, numPartitions=5).selectExpr(
        "id",
        "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN NULL ELSE concat('key ', id % 40) END AS key",
        "IF(id % 3 = 0, 7, NULLIF(pmod(hash(id), 50), 0)) AS time",
        "pmod(hash(id, 1), 9) - 4 AS amount",
    )


@pytest.mark.parametrize("group", [["key"], []])
@pytest.mark.parametrize("slice_rows", [20, 1000, 10_000])
def test_sliced_windows_match_native_windows(configure, skewed, group, slice_rows):
    configure({SLICE_ROWS.key: slice_rows})
    ordering = Ordering(skewed, ["time", "id"], group)
    window = Window.partitionBy(*group).orderBy("time", "id")
    for sliced, native in (
        (ordering.numbered(skewed, "x", first=10), F.row_number().over(window) + 9),
        (ordering.running_totals(skewed, "amount"), F.sum("amount").over(window)),
        (ordering.with_previous(skewed, "amount"), F.lag("amount").over(window)),
        (ordering.with_next(skewed, "amount"), F.lead("amount").over(window)),
    ):
        assert sorted(sliced.select("id", sliced.columns[-1]).collect()) == sorted(
            skewed.select("id", native).collect()
        )


def test_ordering_distributes_hot_key_across_tasks(configure, skewed):
    configure({SLICE_ROWS.key: 20, **NO_COALESCING})
    native = skewed.withColumn(
        "x", F.lag("id").over(Window.partitionBy("key").orderBy("time", "id"))
    )
    assert busiest_task_share(native) > 1 / 3
    assert (
        busiest_task_share(
            Ordering(skewed, ["time", "id"], ["key"]).with_previous(skewed, "id")
        )
        < 0.25
    )


def test_row_numbers_are_independent_of_input_order(configure, skewed):
    configure({SLICE_ROWS.key: 50})
    shuffled = skewed.orderBy(F.hash("id"))
    assert sorted_values(
        add_row_numbers(shuffled, "n", ["id"], first=0), "id", "n"
    ) == [(i, i) for i in range(3000)]


@pytest.mark.parametrize("run_length", [1, 7, 900])
def test_sessions_are_not_split_at_slice_boundaries(spark, configure, run_length):
    configure({SLICE_ROWS.key: 20})
    df = spark.range(2000).selectExpr(
        "id", "1 AS key", f"id + id div {run_length} AS time"
    )
    sessions = Ordering(df, ["time"], ["key"]).sessions(
        df,
        ["time"],
        F.col("time") == F.col("previous_time") + 1,
        F.min_by("id", POSITION).alias("first"),
        F.max_by("id", POSITION).alias("last"),
    )
    session_starts = range(0, 2000, run_length)
    assert sorted_values(sessions) == [
        (1, start, min(start + run_length, 2000) - 1) for start in session_starts
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_lookup_matches_native_join_and_distributes_hot_and_null_keys(
    spark, configure, how
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": "false",
        }
    )
    df = spark.range(9000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 500 END AS key"
    )
    lookup_df = spark.range(400).selectExpr("id AS key", "id * 2 AS label")
    salted = look_up(df, Lookup(lookup_df, "key", how), spread_by=["id"])
    assert sorted_values(salted) == sorted_values(df.join(lookup_df, "key", how))
    assert busiest_task_share(salted) < 0.25


def test_salted_lookup_handles_composite_key_with_mismatched_types(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": "false",
        }
    )
    df = spark.range(9000).selectExpr(
        "id", "int(IF(id % 3 = 0, 7, id % 50)) AS a", "IF(id % 3 = 0, 1, id % 7) AS b"
    )
    lookup_df = spark.range(400).selectExpr(
        "id div 8 AS a", "int(id % 8) AS b", "id AS label"
    )
    salted = look_up(df, Lookup(lookup_df, ["a", "b"]), spread_by=["id"])
    assert sorted_values(salted) == sorted_values(df.join(lookup_df, ["a", "b"]))
    assert busiest_task_share(salted) < 0.25


def test_tiled_join_matches_native_join_and_distributes_hot_key(spark, configure):
    configure({TILE_ROWS.key: 10})
    left = spark.range(300).selectExpr("IF(id < 100, 0, id % 70) AS key", "id AS a")
    right = spark.range(250).selectExpr(
        "IF(id < 120, 0, id % 90) AS key", "id div 2 AS b"
    )
    tiled = tiled_join(left, right, ["key"])
    assert sorted(tiled.collect()) == sorted(left.join(right, "key").collect())
    assert busiest_task_share(tiled) < 0.25


def test_percentiles_are_observed_values(spark):
    observed = {
        "one": [5],
        "even": [1, 2, 3, 4],
        "ten": list(range(1, 11)),
        "repeats": [7] * 9 + [100] * 2,
    }
    df = spark.createDataFrame(
        [(k, v) for k, vs in observed.items() for v in vs], "name string, value int"
    )
    assert sorted_values(
        percentiles(
            df, ["name"], "value", {"low": 0, "p50": 50, "p90": 90, "high": 100}
        )
    ) == [
        ("even", 4, 1, 2, 4, 4),
        ("one", 1, 5, 5, 5, 5),
        ("repeats", 11, 7, 7, 100, 100),
        ("ten", 10, 1, 5, 9, 10),
    ]


def test_sample_has_exact_size_and_is_deterministic_per_seed(spark):
    df = spark.range(5000)
    sample = sorted_values(sample_exact(df, 300, "id", seed=4))
    assert [rank for rank, _ in sample] == list(range(1, 301))
    assert len({sampled_id for _, sampled_id in sample}) == 300
    assert sorted_values(sample_exact(df.repartition(7), 300, "id", seed=4)) == sample
    assert sorted_values(sample_exact(df, 300, "id", seed=5)) != sample
    assert sorted_values(sample_exact(df, 9000, "id", seed=4))[:300] == sample


@pytest.mark.parametrize("task_links", [0, 30])
@pytest.mark.parametrize(
    "offered",
    [
        [],
        [None],
        [49],
        [60, 61],
        [None, -3, 5, 5, 60, 61],
        [5, 5, 5, 5, 5, 49, 60],
        [5, 6, 7, 49],
        [*range(60)],
    ],
)
def test_find_existing_keys_matches_semi_join_for_increasing_keys(
    spark, configure, task_links, offered
):
    configure({TASK_LINKS.key: task_links})
    stored = [None, -3, 5, *range(50)]
    input_dfs = (
        spark.createDataFrame([(key,) for key in keys], "id bigint")
        for keys in (offered, stored)
    )
    expected = sorted((key,) for key in stored if key is not None and key in offered)
    assert (
        sorted_values(find_existing_keys(*input_dfs, ["id"], rising=True)) == expected
    )


@pytest.mark.parametrize("task_links", [0, 20, 1000])
def test_rejected_claims_match_sequential_processing(spark, configure, task_links):
    configure({TASK_LINKS.key: task_links})
    rng = random.Random(3)
    items_by_claimant = {
        claimant: set(rng.sample(range(90), rng.randint(1, 3)))
        for claimant in range(-5, 60)
    }
    items_by_claimant |= {100 + i: {1000 + i, 1001 + i} for i in range(7)}
    allocated, rejected = set(), []
    for claimant, items in sorted(items_by_claimant.items()):
        rejected += [(claimant, item) for item in sorted(items & allocated)]
        if not items & allocated:
            allocated |= items
    claims = [
        (claimant, item)
        for claimant, items in items_by_claimant.items()
        for item in items
    ]
    assert (
        sorted_values(
            find_rejected_claims(
                spark.createDataFrame(claims, "claimant bigint, item bigint")
            ).rows
        )
        == rejected
    )
