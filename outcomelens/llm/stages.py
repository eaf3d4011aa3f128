"""Pipeline stages from raw documents to training shards, each with the signature (spark, docs, sf_dir).

Every stage except the last filters ``docs`` and preserves its columns, including extra columns of any
name. Empty input yields empty output, and texts are evaluated in full, without truncation.
"""

from pyspark.sql import DataFrame, SparkSession

from outcomelens.llm import recipe
from outcomelens.llm.decontamination import with_benchmark_spans
from outcomelens.llm.frames import pack_row, unpack_row
from outcomelens.llm.jaccard_join import JaccardJoin
from outcomelens.llm.quality_rules import fit_language_references, with_quality_verdict
from outcomelens.llm.sharding import with_shards
from outcomelens.queries.folder import DataFolder


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by the quality rules. Null and empty texts are dropped; other nulls and duplicate rows have no effect."""
    evaluated = with_quality_verdict(
        pack_row(docs, text="text", lang="lang"), fit_language_references(docs)
    )
    return unpack_row(evaluated.filter("kept"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest doc_id of each near-duplicate cluster (five-word shingles, Jaccard threshold 0.8).

    Duplicate rows are reduced to one. Rows with a null doc_id or no words belong to no cluster and are kept.
    """
    return JaccardJoin(width=5, threshold=0.8).deduplicated(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that share ten consecutive words with the benchmark in ``sf_dir``. Null and empty texts are kept."""
    benchmark = DataFolder(spark, sf_dir).table("benchmark")
    annotated = with_benchmark_spans(
        pack_row(docs, doc_id="doc_id", text="text"), benchmark
    )
    return unpack_row(annotated.filter("n_hit = 0"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample the corpus toward the target weights, without replacement.

    A null language or source is its own node in the mix, and duplicate rows are kept or dropped together.
    """
    packed = pack_row(docs, doc_id="doc_id", text="text", lang="lang", source="source")
    return unpack_row(recipe.SINGLE_PASS_MIX.select(packed))


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or overwrite ``size``, ``shard`` and ``slot`` for every row, including null and duplicate rows."""
    return with_shards(docs, recipe.SHARDS)
