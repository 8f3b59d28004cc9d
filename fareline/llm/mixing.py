"""Mix sources by target weight, maintaining the intended proportions throughout the training order.

Each source's documents are shuffled, oversampled if the source is too small, and packed into blocks with a fixed word
count. The training order is a sequence of slots, one per block. A golden-ratio low-discrepancy sequence, mapped through
the cumulative weights, assigns each slot a source, and a source's n-th slot gets its n-th block. All steps use
DataFrame operations. Ranks and running totals are range-partitioned so that large sources spread across many tasks.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.llm.columns import (
    WORD,
    evaluate_once,
    document_key,
    text_or_empty,
    tie_breaker,
    words,
)
from fareline.operators.joins import Lookup, look_up
from fareline.operators.ordering import Ordering, add_row_numbers
from fareline.settings import shuffle_partitions
from fareline.sources.scratch import Materialized

BLOCK_WORDS = 2_048
MAX_REPEATS = 3

_GOLDEN_RATIO = (1 + math.sqrt(5)) / 2
_STRIDE_CANDIDATES = 64
# Decimal sums are exact, so the targets do not depend on row order.
_WEIGHT_TYPE = "decimal(27,12)"
# Matches a word and its surrounding whitespace, so concatenating the matches reproduces the text.
_SPACED_WORD = rf"[\x20\x09-\x0D]*{WORD}[\x20\x09-\x0D]*"


@dataclass(frozen=True)
class MixPlan:
    """A sampling and ordering plan for a mix of sources.

    `members` has one row per input row, keyed by `row`, with its `size`, `source_size` and its source's `target`.
    `pieces` defines the training order: starting at `offset`, the block in `slot` contains `n_words` words of document
    `doc_id`, beginning at word `first_word`. `epoch` is the number of previous passes over the source.
    """

    members: DataFrame
    pieces: DataFrame
    seed: int

    def usage(self) -> DataFrame:
        """Return each input row's `doc_id`, `size`, `source_size`, `target`, words `taken` with repeats, and `source`."""
        sampled_words_df = self.pieces.groupBy("row").agg(
            F.sum("n_words").alias("taken")
        )
        usage_df = self.members.join(sampled_words_df, "row", "left").fillna(
            0, subset="taken"
        )
        return usage_df.select(
            "document.doc_id", "size", "source_size", "target", "taken", "origin.source"
        )

    def blocks(self, docs: DataFrame) -> DataFrame:
        """Build training blocks (`slot`, `source`, `n_words`, `passages`) from the `docs` used to create this plan.

        Each passage has a `doc_id` and a slice of its `text`, with whitespace preserved. An empty mix has no blocks.
        """
        piece = F.struct("slot", "offset", "first_word", "n_words")
        doc_pieces_df = self.pieces.groupBy("row", "document", "source").agg(
            F.collect_list(piece).alias("pieces")
        )
        texts_df = docs.select(document_key().alias("document"), "text").distinct()

        def extract_passages(tokens: Column) -> Column:
            def with_text(piece: Column) -> Column:
                piece_tokens = F.slice(
                    tokens,
                    piece["first_word"].cast("int") + 1,
                    piece["n_words"].cast("int"),
                )
                return piece.withField("text", F.array_join(piece_tokens, ""))

            return F.transform("pieces", with_text)

        spaced_words = F.regexp_extract_all("text", F.lit(_SPACED_WORD), 0)
        passages_df = look_up(
            doc_pieces_df,
            Lookup(texts_df, "document"),
            spread_by=["row"],
            like=self.members,
        ).select(
            "document.doc_id",
            "source",
            F.inline(evaluate_once(spaced_words, extract_passages)),
        )
        sorted_passages = F.sort_array(
            F.collect_list(
                F.struct("offset", F.struct("doc_id", "text").alias("passage"))
            )
        )
        return passages_df.groupBy("slot", "source").agg(
            F.sum("n_words").alias("n_words"),
            sorted_passages["passage"].alias("passages"),
        )

    def apply_to(self, docs: DataFrame) -> DataFrame:
        """Resample the `docs` used to create this plan, emitting each row as many times as the plan selects it.

        Texts are never truncated: the document at each source's cutoff is included if at least half of it is selected.
        If the cutoff falls among rows with the same id and text, a hash of their other columns breaks the tie.

        A row's shuffle key determines whether it precedes the cutoff, so texts are joined to only one row per source.
        """
        cutoffs = self._ends()
        keyed_df = docs.filter(text_or_empty().rlike(WORD)).select(
            F.struct("*").alias("given"),
            document_key().alias("document"),
            _source_join_key(),
            tie_breaker(docs).alias("tie"),
        )
        joined_df = look_up(
            keyed_df,
            Lookup(cutoffs.rows, "origin"),
            spread_by=["document"],
            like=self.members,
        )
        is_at_cutoff = _shuffle_key(self.seed) == F.col("last_lot")
        all_selected = F.col("last_taken") == F.col("last_rows")
        in_last_epoch = (_shuffle_key(self.seed) < F.col("last_lot")) | (
            is_at_cutoff & all_selected
        )
        n_copies = F.col("epoch").cast("int") + in_last_epoch.cast("int")
        mixed_df = joined_df.select(
            "given", F.explode(F.array_repeat(F.lit(0), n_copies))
        ).select("given.*")
        if not cutoffs.measures["divided"]:
            return mixed_df

        tied_df = joined_df.filter(is_at_cutoff & ~all_selected).select(
            "given", "origin.source", "tie", "last_taken"
        )
        duplicates_df = Materialized(
            tied_df.withColumn("row", F.monotonically_increasing_id())
        ).rows
        ranked_df = add_row_numbers(
            duplicates_df, "rank", by=["tie", "row"], group=["source"]
        )
        return mixed_df.union(
            ranked_df.filter(F.col("rank") <= F.col("last_taken")).select("given.*")
        )

    def _ends(self) -> Materialized:
        """Compute each source's cutoff: its final `epoch` and shuffle key (`last_lot`).

        `last_rows` is the number of rows with that key, and `last_taken` is how many of them are selected.
        """
        n_selected = (
            F.round(F.sum("n_words") / F.max("size")).cast("bigint").alias("last_taken")
        )
        samples_df = self.pieces.groupBy(
            "origin", "epoch", _shuffle_key(self.seed).alias("last_lot")
        ).agg(n_selected)
        last_sample_df = samples_df.groupBy("origin").agg(
            F.max(F.struct("epoch", "last_lot", "last_taken")).alias("draw")
        )
        with Materialized(last_sample_df.select("origin", "draw.*")) as cutoffs:
            joined_df = look_up(
                self.members, Lookup(cutoffs.rows, "origin"), spread_by=["row"]
            )
            cutoff_groups = joined_df.filter(
                _shuffle_key(self.seed) == F.col("last_lot")
            ).groupBy(cutoffs.rows.columns)
            is_partial = F.col("last_taken").between(1, F.col("last_rows") - 1)
            return Materialized(
                cutoff_groups.agg(F.count("*").alias("last_rows")),
                divided=F.count_if(is_partial),
            )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_repeats: int = MAX_REPEATS,
    block_words: int = BLOCK_WORDS,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `share` times the word count of `docs`, allocated by the `source` and `weight` rows of `weights`.

    Each source is capped at `max_repeats` times its size, and any shortfall is redistributed to the others by weight.
    Each source contributes its target rounded to a whole word, so only its last block may be partial. The result is
    deterministic for the same rows and seed, regardless of partitioning.

    Null is treated as a regular source. Sources without a positive weight contribute nothing, and duplicate weight
    entries are summed. Null and blank texts have size 0 and are never sampled. Duplicate rows and rows with a null id
    count as separate documents. Empty input produces an empty mix.
    """
    if share < 0 or max_repeats < 1 or block_words < 1:
        raise ValueError(
            "share must not be negative, and max_repeats and block_words must be positive"
        )
    doc_sizes_df = docs.select(
        F.monotonically_increasing_id().alias("row"),
        document_key().alias("document"),
        _source_join_key(),
        F.size(words()).cast("bigint").alias("size"),
    )
    doc_sizes = Materialized(doc_sizes_df, words=F.sum("size"))
    quotas = _compute_quotas(
        doc_sizes.rows,
        weights,
        share * (doc_sizes.measures["words"] or 0),
        max_repeats,
        block_words,
    )
    members_df = look_up(
        doc_sizes.rows, Lookup(quotas.rows, "origin"), spread_by=["row"]
    )
    pieces_df = _split_into_blocks(members_df, block_words, seed).join(
        _schedule_blocks(quotas), ["origin", "block"]
    )
    return MixPlan(members_df, pieces_df, seed)


def _source_join_key() -> Column:
    """Wrap `source` in a struct to form a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("source")).alias("origin")


def _shuffle_key(seed: int) -> Column:
    """Return a seeded pseudorandom sort key for a `document` within an `epoch`."""
    return F.xxhash64(F.lit(seed), "epoch", "document")


def _compute_quotas(
    doc_sizes_df: DataFrame,
    weights: DataFrame,
    budget: float,
    max_repeats: int,
    block_words: int,
) -> Materialized:
    """Compute each source's `target`, rounded word `quota`, number of `blocks` and running block total `blocks_end`."""
    grouped_weights = weights.filter(F.col("weight") > 0).groupBy(_source_join_key())
    source_weights_df = grouped_weights.agg(
        F.sum(F.col("weight").cast(_WEIGHT_TYPE)).cast(_WEIGHT_TYPE).alias("weight")
    )
    source_sizes_df = doc_sizes_df.groupBy("origin").agg(
        F.sum("size").alias("source_size")
    )
    source_caps_df = source_sizes_df.join(
        source_weights_df, "origin", "left"
    ).withColumns(
        {
            "source": F.col("origin.source"),
            "weight": F.coalesce("weight", F.lit(0)),
            "cap": F.col("source_size") * max_repeats,
        }
    )
    with Materialized(source_caps_df, weight=F.sum("weight")) as sources:
        scale = _words_per_weight(sources, budget)
        targets_df = (
            sources.rows.withColumn(
                "target", F.least(F.col("cap").cast("double"), F.col("weight") * scale)
            )
            .withColumn("quota", F.round("target").cast("bigint"))
            .withColumns(
                dict.fromkeys(
                    ("blocks", "blocks_end"), F.ceil(F.col("quota") / block_words)
                )
            )
        )
        cumulative_df = Ordering(targets_df, by=["source"]).running_totals(
            targets_df, "blocks_end"
        )
        return Materialized(cumulative_df.drop("weight", "cap"), slots=F.sum("blocks"))


def _words_per_weight(sources: Materialized, budget: float) -> float:
    """Find the scale at which `min(cap, scale * weight)` sums to the budget across sources (water-filling).

    Sources reach their caps in order of cap / weight. Assuming that the first k are capped never overestimates the
    scale and is exact for the correct k, so the result is the maximum of these estimates.
    """
    weighted_df = sources.rows.filter(F.col("weight") > 0).withColumns(
        {
            "full_at": F.col("cap") / F.col("weight").cast("double"),
            "caps": F.col("cap"),
            "weights": F.col("weight"),
        }
    )
    cumulative_df = Ordering(weighted_df, by=["full_at", "source"]).running_totals(
        weighted_df, "caps", "weights"
    )
    remaining_words = F.lit(float(budget)) - (F.col("caps") - F.col("cap"))
    remaining_weight = F.lit(sources.measures["weight"] or 0) - (
        F.col("weights") - F.col("weight")
    ).cast(_WEIGHT_TYPE)
    return (
        cumulative_df.agg(F.max(remaining_words / remaining_weight)).first()[0] or 0.0
    )


def golden_stride(n_slots: int) -> int:
    """Choose a stride near `n_slots` / golden ratio whose multiples visit every value modulo `n_slots` once.

    This lattice gives each source its exact block count, whereas unrounded points could be off by a few blocks.
    Among nearby strides, the one with the smallest sum of continued-fraction terms has the lowest discrepancy bound.
    """

    def sum_partial_quotients(stride: int) -> int:
        total, dividend = 0, n_slots
        while stride:
            total, dividend, stride = (
                total + dividend // stride,
                stride,
                dividend % stride,
            )
        return total

    ideal = round(n_slots / _GOLDEN_RATIO)
    candidates = range(max(1, ideal - _STRIDE_CANDIDATES), ideal + _STRIDE_CANDIDATES)
    return min(
        (stride for stride in candidates if math.gcd(stride, n_slots) == 1),
        key=lambda s: (sum_partial_quotients(s), abs(s - ideal)),
    )


def _schedule_blocks(quotas: Materialized) -> DataFrame:
    """Assign each `slot` a source and a `block` index, which is its rank among that source's slots."""
    spark = quotas.rows.sparkSession
    n_slots = quotas.measures["slots"] or 0
    point = (
        F.col("id").cast("decimal(19,0)")
        * golden_stride(max(n_slots, 1))
        % max(n_slots, 1)
    ).cast("bigint")

    # Bin points and source intervals into equal-width cells to turn the range join into an equi-join without skew.
    bin_width = 1 + n_slots // max(quotas.count, 16 * shuffle_partitions(spark))
    bins = F.expr(
        f"sequence((blocks_end - blocks) div {bin_width}, (blocks_end - 1) div {bin_width})"
    )
    intervals_df = quotas.rows.filter(F.col("blocks") > 0).withColumn(
        "cell", F.explode(bins)
    )
    assigned_df = (
        spark.range(n_slots)
        .select(F.col("id").alias("slot"), point.alias("point"))
        .withColumn("cell", F.expr(f"point div {bin_width}"))
        .join(intervals_df, "cell")
        .filter(
            F.col("point").between(
                F.col("blocks_end") - F.col("blocks"), F.col("blocks_end") - 1
            )
        )
        .select("source", "slot")
    )
    return add_row_numbers(
        assigned_df, "block", by=["slot"], group=["source"], first=0
    ).select(_source_join_key(), "block", "slot")


def _split_into_blocks(members_df: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Concatenate each source's documents, reshuffled every epoch, then truncate at the quota and split into blocks."""
    epoch_docs_df = (
        members_df.filter((F.col("size") > 0) & (F.col("quota") > 0))
        .withColumn(
            "epoch",
            F.explode(F.expr("sequence(0, (quota - 1) div greatest(source_size, 1))")),
        )
        .select(
            "row",
            "document",
            "document.doc_id",
            "source",
            "size",
            "quota",
            "epoch",
            F.col("size").alias("end"),
        )
        .withColumn("lot", _shuffle_key(seed))
    )
    cumulative_df = Ordering(
        epoch_docs_df, by=["epoch", "lot", "doc_id", "row"], group=["source"]
    ).running_totals(epoch_docs_df, "end")
    block_start = F.col("block") * block_words
    piece_start = F.greatest("start", block_start)
    return (
        cumulative_df.withColumns(
            {"start": F.col("end") - F.col("size"), "end": F.least("end", "quota")}
        )
        .filter(F.col("start") < F.col("end"))
        .withColumn(
            "block",
            F.explode(
                F.expr(
                    f"sequence(start div {block_words}, (end - 1) div {block_words})"
                )
            ),
        )
        .select(
            *("row", "document", "doc_id", "source", "size", "epoch", "block"),
            _source_join_key(),
            (piece_start - block_start).alias("offset"),
            (piece_start - F.col("start")).alias("first_word"),
            (F.least("end", block_start + block_words) - piece_start).alias("n_words"),
        )
    )
