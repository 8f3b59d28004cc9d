"""Run file streams against a store with exactly-once micro-batch processing."""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fareline.settings import REPLAY_ROWS
from fareline.sources.files import Location
from fareline.sources.schemas import Field, Schema
from fareline.sources.scratch import create_scratch_dir
from fareline.sources.store import NULL_PARTITION, Snapshot, Store, Transaction
from fareline.sources.tables import read_table

REPLAY_BATCHES = 3


class CheckpointMismatch(RuntimeError):
    """A stream's checkpoint does not match its committed batches, so resuming would lose or double-count trips."""


def read_file_stream(
    spark: SparkSession, path: str, schema: Schema, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from a directory and its subdirectories, oldest first, using the declared schema.

    Partition values are parsed from `column=value` directories, including those created after the stream starts.
    """
    # With the default `maxFileAge`, Spark would skip a file moved in more than a week after it was written.
    reader = spark.readStream.schema(schema.ddl).options(
        recursiveFileLookup=True, maxFileAge="36500d"
    )
    stream_df = (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(path)

    # Partition values are escaped twice: as part of the URI, which is decoded here, and as a directory name.
    file_path = F.col("_metadata.file_path")
    decoded_path = F.url_decode(
        F.replace(
            F.replace(file_path, F.lit(f"={NULL_PARTITION}")),
            F.lit("+"),
            F.lit("%252B"),
        )
    )
    with_path_df = stream_df.withColumn(
        "_path", F.when(file_path.contains("="), decoded_path)
    )
    return with_path_df.selectExpr(*map(_coalesce_partition_value, schema.fields))


def _coalesce_partition_value(field: Field) -> str:
    if field.type.startswith("array"):
        return field.name
    value_expr = f"url_decode(substring_index(substring_index(_path, '/{field.name}=', -1), '/', 1))"
    partition_expr = f"CASE WHEN contains(_path, '/{field.name}=') THEN CAST({value_expr} AS {field.type}) END"
    return f"coalesce({field.name}, {partition_expr}) AS {field.name}"


def start_stream(
    stream_df: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[Transaction, DataFrame], object],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that applies each micro-batch to the store in its own transaction.

    With a trigger `interval` such as '1 minute' the query runs until stopped; otherwise it processes the available
    data and terminates. Its checkpoint is kept in the store under `name`, so a restart resumes the query. Spark may
    then redeliver the last batch, which is skipped because its batch ID was committed with its data.
    Batch IDs are only valid for that checkpoint: if it is missing, stale or from another query, this raises
    `CheckpointMismatch`.
    """
    checkpoint = store.root / f"_checkpoints/{name}"
    _check_resumable(store.snapshot(), name, checkpoint)

    def process_batch_idempotently(batch_df: DataFrame, batch_id: int) -> None:
        with store.transaction() as transaction:
            if not transaction.has_batch(
                writer_id := _get_writer_id(name, checkpoint), batch_id
            ):
                process_batch(transaction, batch_df)
                transaction.record_batch(writer_id, batch_id)

    return (
        stream_df.writeStream.foreachBatch(process_batch_idempotently)
        .option("checkpointLocation", checkpoint.uri)
        .trigger(
            **({"processingTime": interval} if interval else {"availableNow": True})
        )
        .start()
    )


def _get_writer_id(name: str, checkpoint: Location) -> str:
    """Build a writer ID from the stream name and the query ID that Spark stored in the checkpoint metadata."""
    return f"stream/{name}/{json.loads((checkpoint / 'metadata').read_text())['id']}"


def _check_resumable(snapshot: Snapshot, name: str, checkpoint: Location) -> None:
    for writer_id, batch_id in snapshot.last_batches.items():
        if f"{writer_id}/".startswith(f"stream/{name}/"):
            is_complete = (checkpoint / "metadata").exists() and (
                checkpoint / f"offsets/{batch_id}"
            ).exists()
            if not is_complete or writer_id != _get_writer_id(name, checkpoint):
                raise CheckpointMismatch(
                    f"{checkpoint.uri} does not hold batch {batch_id} of {writer_id}; restore it"
                )


def replay(
    spark: SparkSession,
    data_dir: str,
    schema: Schema,
    start_fn: Callable[[DataFrame], StreamingQuery],
) -> None:
    """Replay a full source table through a streaming job, for a backfill or a test run.

    Regardless of its layout, the table is copied into batches of ascending key ranges: three, or more if `REPLAY_ROWS`
    requires it. The job is restarted for each batch, as it would be by a scheduler. To stream files in place, pass the
    job the result of `read_file_stream` instead.
    """
    df = read_table(spark, data_dir, schema)
    num_batches = max(REPLAY_BATCHES, 1 + df.count() // REPLAY_ROWS.of(spark))
    scratch_dir = create_scratch_dir(spark, "replay")
    landing_dir = scratch_dir / "landing"
    for i, batch_dir in enumerate(
        _write_key_ranges(df, schema.key[0], scratch_dir / "waiting", num_batches)
    ):
        batch_dir.move_to(landing_dir / str(i))
        start_fn(read_file_stream(spark, landing_dir.uri, schema)).awaitTermination()
    scratch_dir.discard()


def _write_key_ranges(
    df: DataFrame, key: str, output_dir: Location, num_ranges: int
) -> list[Location]:
    """Range-partition `df` by `key` into up to `num_ranges` similarly sized directories, returned in key order."""
    bounds = df.approxQuantile(
        key, [i / num_ranges for i in range(1, num_ranges)], 0.03 / num_ranges
    )
    if not bounds:
        df.write.parquet(output_dir.uri)
        return [output_dir]
    range_id = F.coalesce(
        *(F.when(F.col(key) <= bound, i) for i, bound in enumerate(bounds)),
        F.lit(num_ranges - 1),
    )
    df.withColumn("part", range_id).write.partitionBy("part").parquet(output_dir.uri)
    entry_names = output_dir.children()
    return [
        output_dir / name
        for i in range(num_ranges)
        if (name := f"part={i}") in entry_names
    ]
