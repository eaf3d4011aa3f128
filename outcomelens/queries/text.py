"""Queries for company text fields and their embeddings."""

from pyspark.sql import DataFrame, SparkSession

from outcomelens.modeling.stages import TextConcatenator
from outcomelens.operators.vectors import expand_vector_to_columns
from outcomelens.plans import encoding
from outcomelens.queries.folder import DataFolder
from outcomelens.schema import NAME, VECTOR_COLUMN
from outcomelens.sources.scratch import new_scratch_path


def combine_profile_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Concatenate each company's three text fields into serving, whitespace-collapsed and null-skipping variants."""
    stages = (
        TextConcatenator(outputCol="serving_text", collapse=False),
        TextConcatenator(outputCol="collapsed_text"),
        TextConcatenator(outputCol="skip_null_text", collapse=False, skipNulls=True),
    )
    profiles_df = DataFolder(spark, sf_dir).profiles(spread=True)
    for stage in stages:
        profiles_df = stage.transform(profiles_df)
    return profiles_df.select("profile_id", *(stage.getOutputCol() for stage in stages))


def encode_profiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each company's combined text and its L2-normalised embedding from the saved encoder."""
    data = DataFolder(spark, sf_dir)
    result = encoding.encode_companies(
        spark,
        data.path("startup_profiles"),
        new_scratch_path(spark, "encode"),
        data.encoder(),
    )
    return result.table.select(
        "profile_id", "combined_text", "known_tokens", VECTOR_COLUMN
    )


def vectors_to_wide_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Expand precomputed embeddings into one column per dimension, for tools without array support."""
    return expand_vector_to_columns(DataFolder(spark, sf_dir).table("profile_vectors"))


def attach_profile_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join precomputed embeddings to companies and flag missing, invalid or orphaned vectors."""
    data = DataFolder(spark, sf_dir)
    result = encoding.attach_vectors(
        spark,
        data.path("startup_profiles"),
        data.path("profile_vectors"),
        new_scratch_path(spark, "vectors"),
    )
    return result.table.select(
        "profile_id", NAME, "vector_state", VECTOR_COLUMN, "vector_length"
    )
