"""From raw documents to training shards: filter, deduplicate, decontaminate, mix and shard.

Every stage takes the Spark session, the previous stage's output, and the corpus directory. Each preserves its input
columns, treats null text as empty, and returns an empty DataFrame for empty input.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py CORPUS_DIR OUTPUT_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from fareline.llm.decontamination import drop_contaminated
from fareline.llm.mixing import mix_sources
from fareline.llm.queries import SHARDS, corpus_toxicity_model, cyclic_weights
from fareline.llm.sharding import (
    assign_shards,
    corpus_dimensions,
    plan_shards,
    write_shards,
)
from fareline.llm.simhash import drop_near_duplicates
from fareline.llm.tables import read_corpus_table
from fareline.llm.toxicity import drop_toxic
from fareline.session import build_session
from fareline.sources.scratch import Materialized


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows predicted toxic by a classifier trained on the corpus labels. Duplicates get the same prediction."""
    return drop_toxic(docs, corpus_toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest id, per near-duplicate cluster. Documents with no words form one cluster."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a passage from the benchmark table. Documents with no words are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents to match the weight of each source, including null. Drop documents with no words."""
    return mix_sources(docs, cyclic_weights(docs)).apply_to(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every row, including duplicates, a unique (`shard`, `slot`) pair, overwriting those columns if present."""
    return assign_shards(docs, plan_shards(docs, corpus_dimensions(), SHARDS))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the folder's documents. Each result is written under `spark.checkpoint.dir` and reread."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    checkpoint = None
    for _, stage in STAGES:
        previous_checkpoint = checkpoint
        checkpoint = Materialized(stage(spark, docs, sf_dir))
        docs = checkpoint.rows
        if previous_checkpoint:
            previous_checkpoint.discard()
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus_dir",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output_dir", help="new folder for the shards")
    arguments = parser.parse_args()
    write_shards(run(build_session(), arguments.corpus_dir), arguments.output_dir)
