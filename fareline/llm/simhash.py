"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and BK-tree search.

Only distinct fingerprints are searched, so exact duplicates add no search cost. Fingerprints are sharded using the
pigeonhole principle, so every close pair shares at least one shard (Manku, Jain and Das Sarma, 2007). Each shard is
indexed by BK-trees of bounded size, and each tree is joined to the blocks of fingerprints that must probe it. A search
returns a spanning forest of its matches rather than all pairs, and the clusters are the connected components.
"""

import math
from collections.abc import Iterator
from contextlib import ExitStack
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareline.llm.bk_tree import build_tree, search_tree
from fareline.llm.columns import (
    document_key,
    join_on_struct,
    make_text_udf,
    text_bytes,
    tie_breaker,
    unique_column_name,
)
from fareline.operators.components import connected_components
from fareline.operators.joins import Lookup, look_up
from fareline.operators.kernels import label_components
from fareline.settings import StrategyThreshold, shuffle_partitions
from fareline.sources.scratch import Materialized

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

# Fingerprints per tree in an oversized shard. A typical shard has a quarter as many.
TREE_NODES = StrategyThreshold("spark.fareline.llm.treeNodes", 1_024)
# Maximum number of tree nodes (16 bytes each) to broadcast. Above this, trees and probes use a shuffle join.
BROADCAST_NODES = StrategyThreshold("spark.fareline.llm.broadcastNodes", 500_000)

_SEED = 42
_SHINGLE_BATCH_SIZE = 65_536
_MAX_MASKS = 64


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the signed 64-bit SimHash of UTF-8 text by a strict bitwise majority of its shingles' XXH64 hashes.

    A-Z are lowercased, words are split on ASCII whitespace, and every occurrence of a shingle counts. Text shorter
    than a shingle is treated as a single shingle, and text with no words has fingerprint 0.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[offset:] for offset in range(width))))
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(batch)
    return int(np.packbits(2 * bit_counts > num_shingles).view(np.int64)[0])


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, the hex `fingerprint` and `component_id` (the cluster's lowest id) for each row of `docs`.

    Clusters are the connected components formed by linking fingerprints within Hamming distance `max_distance`. Null
    and blank texts have fingerprint 0 and are matched normally. Duplicate rows are preserved. Rows with a null id are
    clustered too, but `component_id` is null only if the cluster has no other id. Empty input returns no rows.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words).rows
    clusters = _cluster_fingerprints(fingerprints, max_distance).rows
    min_ids = clusters.groupBy("component").agg(
        F.min("document.doc_id").alias("component_id")
    )
    labels = look_up(
        clusters, Lookup(min_ids, "component"), spread_by=["fingerprint"]
    ).select("fingerprint", "component_id")
    return look_up(
        fingerprints, Lookup(labels, "fingerprint"), spread_by=["document"]
    ).select(
        "document.doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate `docs` to exactly one row per `find_near_duplicates` cluster, preserving all columns.

    The row with the lowest id is kept (nulls last). Ties are broken by text hash, then by a hash of the other columns.
    Exact duplicates are reduced to one row, with map-side deduplication before any text is shuffled.
    """
    key_col = unique_column_name(docs, "document")
    rank_col = unique_column_name(docs, "rank")
    with _compute_fingerprints(docs, shingle_words) as fingerprints:
        canonical = (
            _cluster_fingerprints(fingerprints.rows, max_distance)
            .rows.groupBy("component")
            .agg(F.min("document").alias(key_col))
        )
        has_duplicates = (
            not fingerprints.rows.groupBy("document")
            .count()
            .filter(F.col("count") > 1)
            .isEmpty()
        )
    keyed = docs.withColumn(
        key_col, document_key().cast(canonical.schema.toNullable()[key_col].dataType)
    )
    if has_duplicates:
        dedup_window = Window.partitionBy(key_col).orderBy(tie_breaker(docs))
        keyed = (
            keyed.withColumn(rank_col, F.row_number().over(dedup_window))
            .filter(F.col(rank_col) == 1)
            .drop(rank_col)
        )
    return join_on_struct(keyed, F.col(key_col), canonical.select(key_col)).drop(
        key_col
    )


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> Materialized:
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")
    simhash_udf = make_text_udf(partial(simhash, shingle_words=shingle_words), "bigint")
    return Materialized(
        docs.select(
            document_key().alias("document"),
            simhash_udf(text_bytes()).alias("fingerprint"),
        )
    )


def _cluster_fingerprints(fingerprints: DataFrame, max_distance: int) -> Materialized:
    """Return each distinct `fingerprint` with its minimum `document` key and its connected `component`."""
    with (
        Materialized(
            fingerprints.groupBy("fingerprint").agg(F.min("document").alias("document"))
        ) as distinct,
        link_fingerprints(distinct, max_distance) as edges,
    ):
        components = connected_components(edges).toDF("fingerprint", "component")
        labelled = distinct.rows.join(components, "fingerprint", "left")
        return Materialized(
            labelled.withColumn("component", F.coalesce("component", "fingerprint"))
        )


def link_fingerprints(fingerprints: Materialized, max_distance: int) -> Materialized:
    """Build a (`src`, `dst`) edge list from distinct `fingerprint` values.

    The edges yield the same connected components as linking all pairs within `max_distance`.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63")
    spark = fingerprints.rows.sparkSession
    nodes_per_tree = TREE_NODES.of(spark)
    masks = pigeonhole_masks(max_distance, fingerprints.count / nodes_per_tree * 16)
    num_shards = 1 + 4 * fingerprints.count * len(masks) // nodes_per_tree

    def compute_shard(mask: int) -> Column:
        return F.pmod(
            F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(mask)),
            F.lit(num_shards),
        )

    with ExitStack() as stack:
        sharded = fingerprints.rows.select(
            "fingerprint", F.explode(F.array(*map(compute_shard, masks))).alias("shard")
        )
        tree_counts = sharded.groupBy("shard").agg(
            F.ceil(F.count("*") / nodes_per_tree).alias("trees")
        )
        oversized_shards = stack.enter_context(
            Materialized(tree_counts.filter(F.col("trees") > 1))
        ).rows
        blocks = (
            look_up(
                sharded,
                Lookup(oversized_shards, "shard", "left"),
                spread_by=["fingerprint"],
            )
            .fillna(1, subset="trees")
            .groupBy(
                "shard",
                "trees",
                F.pmod(F.xxhash64("fingerprint"), "trees").alias("tree"),
            )
            .agg(F.sort_array(F.collect_set("fingerprint")).alias("nodes"))
        )
        trees = blocks.mapInArrow(
            _build_trees, f"{blocks.schema.toNullable().toDDL()}, edges array<bigint>"
        )
        forest = stack.enter_context(Materialized(trees))
        tree_probes = _join_probes(
            forest.rows,
            broadcast=fingerprints.count * len(masks) <= BROADCAST_NODES.of(spark),
        )
        return Materialized(
            tree_probes.mapInArrow(
                partial(_probe_trees, radius=max_distance), "src bigint, dst bigint"
            )
        )


def pigeonhole_masks(max_distance: int, target_key_count: float) -> list[int]:
    """Return signed bit masks such that any two fingerprints within `max_distance` match under at least one mask.

    The bits are partitioned into blocks, and each mask excludes `max_distance` blocks. More blocks give more and wider
    masks, which reduces collisions between unrelated fingerprints in a larger corpus without changing the results.
    """
    for num_blocks in range(max_distance + 1, 65):
        is_selective = (
            2 ** (64 * (num_blocks - max_distance) // num_blocks) >= target_key_count
        )
        if is_selective or math.comb(num_blocks + 1, max_distance) > _MAX_MASKS:
            break
    blocks = [
        sum(1 << bit for bit in range(offset, 64, num_blocks))
        for offset in range(num_blocks)
    ]
    return [
        (sum(subset) + 2**63) % 2**64 - 2**63
        for subset in combinations(blocks, num_blocks - max_distance)
    ]


def _join_probes(forest: DataFrame, broadcast: bool) -> DataFrame:
    """Join each tree to its probe fingerprints: its own and those of every earlier tree in the same shard."""
    key_cols = ["shard", "tree", "block"]
    probes = forest.select(
        "shard",
        F.explode(F.sequence("tree", F.col("trees") - 1)).alias("probed"),
        F.col("tree").alias("block"),
        "nodes",
    ).toDF(*key_cols, "probes")
    probes = probes.repartition(shuffle_partitions(forest.sparkSession), *key_cols)
    if broadcast:
        joined = probes.join(F.broadcast(forest), ["shard", "tree"])
    else:
        replicated_trees = forest.withColumn(
            "block", F.explode(F.sequence(F.lit(0), "tree"))
        )
        joined = probes.join(replicated_trees.hint("merge"), key_cols)
    return joined.select("nodes", "edges", "probes")


def _build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes, edges = map(
            pa.array,
            zip(*(build_tree(block.values.to_numpy()) for block in batch["nodes"])),
        )
        yield batch.drop_columns("nodes").append_column("nodes", nodes).append_column(
            "edges", edges
        )


def _probe_trees(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spanning_edges = []
        for row in zip(*batch.columns):
            nodes, edges, probes = (field.values.to_numpy() for field in row)
            probe_idx, node_idx = search_tree(nodes, edges, probes, radius)
            vertices, inverse = np.unique(
                np.concatenate([probes, nodes]), return_inverse=True
            )
            roots = vertices[
                label_components(
                    len(vertices), inverse[probe_idx], inverse[len(probes) + node_idx]
                )
            ]
            spanning_edges.append(np.stack([vertices, roots])[:, vertices != roots])
        yield pa.record_batch(
            list(np.concatenate(spanning_edges, axis=1)), names=["src", "dst"]
        )
