"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Run it as ``python corpus_pipeline.py <folder with documents and benchmark> <output>``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from outcomelens.llm import stages
from outcomelens.llm.sharding import write_shards
from outcomelens.queries.folder import DataFolder
from outcomelens.session import build_session
from outcomelens.sources.scratch import materialize

STAGES = [
    ("quality_rules", stages.drop_poor_documents),
    ("near_duplicates", stages.drop_near_duplicates),
    ("decontamination", stages.drop_benchmark_leaks),
    ("mixing", stages.mix_sources),
    ("sharding", stages.assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages and return the remaining documents with their size, shard and slot.

    Each stage's output is materialized as Parquet under ``spark.checkpoint.dir`` and read back by the
    next, so losing an executor only reruns tasks of the current stage.
    """
    docs = DataFolder(spark, sf_dir).table("documents", spread=True)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Write the shards of a data folder and print the size of each."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training shards."
    )
    parser.add_argument("folder", help="holds documents.parquet and benchmark.parquet")
    parser.add_argument("output", help="gets one subfolder of Parquet files per shard")
    args = parser.parse_args()
    spark = SparkSession.getActiveSession() or build_session()
    for shard, n_rows, n_bytes in sorted(
        write_shards(run(spark, args.folder), args.output).collect()
    ):
        print(f"shard {shard}: {n_rows} documents, {n_bytes} bytes")


if __name__ == "__main__":
    main()
