"""Queries for train/test splitting, preprocessing and model training."""

from pyspark.sql import DataFrame, SparkSession

from outcomelens.modeling import preprocessing
from outcomelens.modeling.feature_sets import BASELINE, EMBEDDING
from outcomelens.operators.labels import labelled
from outcomelens.operators.splits import SEED, TEST_FRACTION, with_stable_holdout
from outcomelens.operators.vectors import with_vectors
from outcomelens.plans import runs, training
from outcomelens.queries.folder import DataFolder
from outcomelens.schema import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS
from outcomelens.sources import files
from outcomelens.sources.scratch import new_scratch_path

# Optional file in the data folder with metrics from a previous baseline run, used for model comparison.
BASELINE_METRICS_FILE = "baseline_metrics.json"


def stratified_holdout_split(
    spark: SparkSession,
    sf_dir: str,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Split labelled companies into stratified train and test sets with exact class proportions."""
    profiles_path = DataFolder(spark, sf_dir).path("startup_profiles")
    result = training.split_companies(
        spark,
        profiles_path,
        new_scratch_path(spark, "split"),
        test_share=test_share,
        seed=seed,
    )
    return result.table.select("profile_id", "true_label", "is_test")


def stable_holdout_split(
    spark: SparkSession,
    sf_dir: str,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Split labelled companies so that train/test assignments stay stable as the table grows."""
    split_df = with_stable_holdout(
        labelled(DataFolder(spark, sf_dir).profiles()), test_share, seed
    )
    return split_df.select("profile_id", "true_label", "is_test")


def fit_numeric_preprocessing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the exact median, mean and standard deviation of each numeric column over labelled companies."""
    return preprocessing.numeric_scaling_table(
        labelled(DataFolder(spark, sf_dir).profiles(spread=True)), NUMERIC_COLUMNS
    )


def fit_category_encoding(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the one-hot features and imputation value for each categorical column."""
    return preprocessing.category_encoding(
        labelled(DataFolder(spark, sf_dir).profiles()), CATEGORICAL_COLUMNS
    )


def fit_vector_scaling(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of each embedding dimension over labelled companies."""
    data = DataFolder(spark, sf_dir)
    return preprocessing.vector_scaling(
        with_vectors(labelled(data.profiles()), data.table("profile_vectors"))
    )


def build_training_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Impute, standardise and encode the features of labelled companies, and add balanced class weights."""
    labelled_df = labelled(DataFolder(spark, sf_dir).profiles())
    return preprocessing.training_matrix(
        labelled_df, BASELINE.numbers, BASELINE.categories
    ).select(
        "profile_id",
        "true_label",
        "class_weight",
        "numeric_features",
        "active_categories",
    )


def train_baseline_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a baseline model and return each labelled company's split assignment and predicted probability."""
    profiles_path = DataFolder(spark, sf_dir).path("startup_profiles")
    return training.train_model(
        spark, profiles_path, new_scratch_path(spark, "baseline")
    ).table


def train_embedding_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train an embedding model and return each labelled company's split assignment and predicted probability."""
    data = DataFolder(spark, sf_dir)
    return training.train_model(
        spark,
        data.path("startup_profiles"),
        new_scratch_path(spark, "embedding"),
        EMBEDDING,
        vectors=data.path("profile_vectors"),
        baseline_metrics=files.join(sf_dir, BASELINE_METRICS_FILE),
    ).table


def fit_baseline_coefficients(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit the baseline model on all labelled companies and return its coefficients ranked by magnitude."""
    profiles_path = DataFolder(spark, sf_dir).path("startup_profiles")
    return training.fit_final_model(
        spark, profiles_path, new_scratch_path(spark, "final")
    ).table


def cross_validate_baseline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each labelled company's out-of-fold baseline probability from stratified 5-fold cross-validation."""
    profiles_path = DataFolder(spark, sf_dir).path("startup_profiles")
    return training.cross_validate(
        spark, profiles_path, new_scratch_path(spark, "folds")
    ).table


def compare_feature_sets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return holdout metrics for the baseline, enriched and embedding models trained on the same split."""
    data = DataFolder(spark, sf_dir)
    return training.compare_feature_sets(
        spark,
        data.path("startup_profiles"),
        data.path("external_companies"),
        new_scratch_path(spark, "feature-sets"),
        vectors=data.path("profile_vectors"),
    ).table


def run_raw_to_enriched_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run preparation, merging, enrichment and training, and return predictions for every prepared company."""
    data = DataFolder(spark, sf_dir)
    input_paths = data.path("raw_companies"), data.path("external_companies")
    return runs.run_enriched(
        spark, *input_paths, new_scratch_path(spark, "enriched-run"), **data.lookups()
    ).table


def run_raw_to_embedding_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run preparation, text encoding and training, and return predictions for every prepared company."""
    data = DataFolder(spark, sf_dir)
    return runs.run_embedding(
        spark,
        data.path("raw_companies"),
        data.encoder(),
        new_scratch_path(spark, "embedding-run"),
        baseline_metrics=files.join(sf_dir, BASELINE_METRICS_FILE),
        **data.lookups(),
    ).table
