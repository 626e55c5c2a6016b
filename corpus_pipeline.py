"""From raw documents to training shards: filter, deduplicate, decontaminate, mix and shard.

Every stage takes the session, the previous stage's output, and the data directory. All but the last preserve the input
columns, regardless of their names. Texts are never truncated, and empty input produces empty output.

    spark-submit corpus_pipeline.py DATA_DIR SHARDS_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from plumecast.llm.decontamination import drop_contaminated
from plumecast.llm.jobs import N_SHARDS, read_corpus_table, plan_default_mix
from plumecast.llm.near_duplicates import drop_near_duplicates
from plumecast.llm.quality import drop_low_quality_documents, learn_quality_rules
from plumecast.llm.sharding import assign_shards, write_shards
from plumecast.runtime import create_session, resolve_output_dir


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that fail the base checks or the rules learned from ``labels``.

    Null and empty texts fail. Rows are evaluated independently, so duplicates and null ids need no special handling.
    """
    return drop_low_quality_documents(
        docs, learn_quality_rules(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster, using five-word shingles and a similarity of at least 0.8.

    The smallest id is kept, once even if its row is duplicated. Texts without words and rows with a null id never match.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain an item from ``benchmark``.

    Null and empty texts are kept. Rows that share an id, including null, are kept or dropped together.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times according to the default source mix.

    Texts without words are never sampled, and null is treated as a regular source. Duplicate rows are sampled together.
    """
    return plan_default_mix(docs).documents(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``shard`` and ``slot`` columns, overwriting any existing columns with those names.

    The shard depends only on the id. Rows that share an id, including null, get distinct slots.
    """
    return assign_shards(docs, [1] * N_SHARDS)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet in the shared directory."""
    output_dir = resolve_output_dir(spark, None)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("shards_dir", help="a new folder for the shards")
    arguments = parser.parse_args()
    write_shards(run(create_session(), arguments.data_dir), arguments.shards_dir)
