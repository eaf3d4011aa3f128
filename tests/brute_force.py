"""In-memory reference implementations used to verify the distributed modelling steps."""

import numpy as np
import pandas as pd

from outcomelens.modeling.feature_sets import FeatureSet


def build_feature_matrix(
    df: pd.DataFrame, is_train: pd.Series, features: FeatureSet
) -> pd.DataFrame:
    """Build the feature matrix for all rows, fitting imputation, scaling and encoding on the training rows."""
    columns = {"intercept": pd.Series(1.0, df.index)}

    def standardize(values: pd.Series) -> pd.Series:
        train_values = values[is_train]
        return (values - train_values.mean()) / (
            train_values.std(ddof=0) if train_values.nunique() > 1 else 1
        )

    for name in features.numbers:
        values = df[name].astype(float).where(lambda column: np.isfinite(column))
        if values[is_train].notna().any():
            columns[f"num__{name}"] = standardize(
                values.fillna(values[is_train].median())
            )
    for name in features.categories:
        train_categories = df[name][is_train].dropna()
        for value in sorted(set(train_categories)):
            columns[f"cat__{name}_{value}"] = (
                df[name].fillna(min(train_categories.mode())) == value
            ).astype(float)
    if features.vector_dimensions:
        vectors = np.zeros((len(df), features.vector_dimensions))
        for row, vector in zip(vectors, df["embedding"]):
            if vector is not None:
                row[: len(vector)] = np.nan_to_num(
                    np.array(vector[: len(row)], float), nan=0, posinf=0, neginf=0
                )
        for dimension, values in enumerate(vectors.T):
            columns[f"emb__emb_{dimension}"] = standardize(pd.Series(values, df.index))
    return pd.DataFrame(columns)


def fit_optimal_weights(feature_matrix: pd.DataFrame, labels: pd.Series) -> pd.Series:
    """Fit the weights that minimize class-balanced, L2-regularized log loss using Newton's method."""
    x = feature_matrix.to_numpy()
    y = labels.to_numpy()
    sample_weights = len(y) / (2 * np.bincount(y)[y])
    penalty_mask = (feature_matrix.columns != "intercept").astype(float)
    weights = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ weights))
        gradient = x.T @ (sample_weights * (p - y)) + penalty_mask * weights
        if np.abs(gradient).max() < 1e-9:
            return pd.Series(weights, feature_matrix.columns)
        weights -= np.linalg.solve(
            (x.T * sample_weights * p * (1 - p)) @ x + np.diag(penalty_mask), gradient
        )
    raise AssertionError("no convergence")


def predict_optimal_probabilities(
    df: pd.DataFrame, is_train: pd.Series, features: FeatureSet
) -> pd.Series:
    """Fit the optimal weights on the training rows and predict the failure probability of every row."""
    feature_matrix = build_feature_matrix(df, is_train, features)
    return 1 / (
        1
        + np.exp(
            -feature_matrix
            @ fit_optimal_weights(feature_matrix[is_train], df["true_label"][is_train])
        )
    )


def compute_pairwise_auc(labels, scores) -> float | None:
    """Return the fraction of (positive, negative) pairs where the positive scores higher, counting ties as half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores, float)
    differences = scores[labels == 1][:, None] - scores[labels == 0]
    return float((np.sign(differences).mean() + 1) / 2) if differences.size else None


def compute_rank_error(values, estimate: float, quantile: float) -> float:
    """Return the absolute rank error of a quantile estimate, which must be one of ``values``."""
    sorted_values = np.sort(values)
    min_rank = np.searchsorted(sorted_values, estimate - 1e-12) + 1
    max_rank = np.searchsorted(sorted_values, estimate + 1e-12, "right")
    assert min_rank <= max_rank, f"{estimate} is not among the values"
    return max(
        min_rank - quantile * len(sorted_values),
        quantile * len(sorted_values) - max_rank,
        0,
    )
