"""Feature columns for each model type. Names, raw text, statuses and previous scores are always excluded."""

from dataclasses import dataclass

from outcomelens.schema import (
    BASELINE_NUMERIC_COLUMNS,
    CATEGORICAL_COLUMNS,
    EXTERNAL_CATEGORICAL_COLUMNS,
    EXTERNAL_NUMERIC_COLUMNS,
    OPERATING_NUMERIC_COLUMNS,
    VECTOR_DIMENSIONS,
)


@dataclass(frozen=True)
class FeatureSet:
    """A model's numeric and categorical columns, and its embedding dimension if it uses text embeddings.

    Categorical values with fewer than ``min_category_rows`` training rows share one weight with unseen
    values. This is intended for columns with millions of distinct values; by default each has its own weight.
    """

    mode: str
    numbers: tuple[str, ...]
    categories: tuple[str, ...] = CATEGORICAL_COLUMNS
    vector_dimensions: int = 0
    max_iterations: int = 2_000
    min_category_rows: int = 1

    @property
    def columns(self) -> tuple[str, ...]:
        """All numeric and categorical column names."""
        return (*self.numbers, *self.categories)


BASELINE = FeatureSet("baseline", BASELINE_NUMERIC_COLUMNS)
ENRICHED = FeatureSet(
    "enriched",
    (*BASELINE_NUMERIC_COLUMNS, *EXTERNAL_NUMERIC_COLUMNS, "has_external_match"),
    (*CATEGORICAL_COLUMNS, *EXTERNAL_CATEGORICAL_COLUMNS),
)
EMBEDDING = FeatureSet(
    "embedding",
    OPERATING_NUMERIC_COLUMNS,
    vector_dimensions=VECTOR_DIMENSIONS,
    max_iterations=3_000,
)

FEATURE_SETS = {
    feature_set.mode: feature_set for feature_set in (BASELINE, ENRICHED, EMBEDDING)
}
