"""Find the edge groups whose individual removal would disconnect given node pairs.

Testing each group separately would process the whole graph once per group. Instead, groups are numbered and split on
one digit at a time. For each digit value, edges with a different value cannot be removed, so they are contracted. If
a pair's endpoints merge into one node, no group in that branch can disconnect it. Each edge continues into only one
branch, so the cost of a level is linear in the graph size, and the number of levels is logarithmic.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.operators.components import connected_components
from fareline.operators.joins import Lookup, look_up
from fareline.operators.ordering import add_row_numbers
from fareline.session import run_concurrently
from fareline.sources.scratch import Materialized

_MAX_BASE = 12
_ENDPOINT_COLUMNS = ("src", "dst")


def find_separating_groups(edges: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return each pair's `src` and `dst` with every `group` whose removal disconnects the two nodes.

    `edges` is an undirected edge list with `group`, `src` and `dst` columns. `pairs` contains distinct (`src`, `dst`)
    rows. Pairs that are already disconnected produce no output.
    """
    spark = edges.sparkSession
    id_dfs = (
        edges.select(F.col("group").alias("id")),
        edges.select(F.explode(F.array(*_ENDPOINT_COLUMNS)).alias("id")),
    )
    groups, nodes = (
        Materialized(add_row_numbers(ids.distinct(), "number", by=["id"], first=0))
        for ids in id_dfs
    )

    numbered_edges = look_up(
        edges,
        Lookup(groups.rows.toDF("group", "number"), "group"),
        spread_by=_ENDPOINT_COLUMNS,
    )
    graph = Materialized(
        _relabel_endpoints(
            numbered_edges.select("number", *_ENDPOINT_COLUMNS), nodes.rows
        )
    )
    query_pairs = _relabel_endpoints(
        pairs.select(F.struct(*_ENDPOINT_COLUMNS).alias("pair"), *_ENDPOINT_COLUMNS),
        nodes.rows,
        "inner",
    )
    with Materialized(
        query_pairs.withColumn("number", F.lit(0).cast("bigint"))
    ) as numbered_pairs:
        components = connected_components(graph)
        lookups = (
            Lookup(components.toDF(endpoint, f"{endpoint}_home"), endpoint)
            for endpoint in _ENDPOINT_COLUMNS
        )
        connected = look_up(
            numbered_pairs.rows, *lookups, spread_by=_ENDPOINT_COLUMNS
        ).filter(F.col("src_home") == F.col("dst_home"))
        candidates = Materialized(connected.select(numbered_pairs.rows.columns))

    num_levels = next(
        count for count in range(1, 64) if _MAX_BASE**count >= groups.count
    )
    base = next(
        radix for radix in range(2, _MAX_BASE + 1) if radix**num_levels >= groups.count
    )
    for level in range(num_levels):
        with graph, candidates:
            split_dfs = _split_by_digit(
                graph.rows, candidates.rows, base, place=base**level
            )
            graph, candidates = run_concurrently(
                spark, (partial(Materialized, df) for df in split_dfs)
            )
    graph.discard()
    with_group = look_up(
        candidates.rows,
        Lookup(groups.rows.toDF("group", "number"), "number"),
        spread_by=["pair"],
    )
    return with_group.select("pair.*", "group")


def _split_by_digit(
    graph: DataFrame, candidates: DataFrame, base: int, place: int
) -> tuple[DataFrame, DataFrame]:
    """Replicate the nodes for each value of one digit, and contract the edges with other values in each replica.

    A candidate pair's `number` accumulates the digits of the groups that could still disconnect it.
    """
    group_digit = F.expr(f"number div {place} % {base}")
    all_digits = F.explode(F.lit(list(range(base))))
    replica_ids = {
        endpoint: F.col(endpoint) * base + F.col("digit")
        for endpoint in _ENDPOINT_COLUMNS
    }
    contractible = (
        graph.withColumn("digit", all_digits)
        .filter(F.col("digit") != group_digit)
        .withColumns(replica_ids)
    )
    with Materialized(contractible.select(*_ENDPOINT_COLUMNS)) as edges_to_contract:
        components = connected_components(edges_to_contract)

    edges = graph.withColumn("digit", group_digit).withColumns(replica_ids)
    updated_number = {"number": F.col("number") + F.col("digit").cast("bigint") * place}
    pairs = candidates.withColumn("digit", all_digits).withColumns(
        replica_ids | updated_number
    )
    return _relabel_endpoints(
        edges.drop("digit"), components
    ).distinct(), _relabel_endpoints(pairs.drop("digit"), components)


def _relabel_endpoints(
    df: DataFrame, id_mapping: DataFrame, how: str = "left"
) -> DataFrame:
    """Replace both endpoints with their mapped ids, where available, and drop self-loops."""
    lookups = (
        Lookup(id_mapping.toDF(endpoint, f"new_{endpoint}"), endpoint, how)
        for endpoint in _ENDPOINT_COLUMNS
    )
    joined = look_up(df, *lookups, spread_by=df.columns)
    relabelled = joined.withColumns(
        {
            endpoint: F.coalesce(f"new_{endpoint}", endpoint)
            for endpoint in _ENDPOINT_COLUMNS
        }
    )
    return relabelled.filter(F.col("src") != F.col("dst")).select(df.columns)
