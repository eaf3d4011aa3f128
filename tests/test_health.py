"""Tests for data profiling and health checks on the model-ready table."""

import math

import numpy as np
import pytest

from outcomelens.errors import MissingColumnsError
from outcomelens.operators.profiling import (
    compute_approximate_profile,
    audit_target_leakage,
)
from outcomelens.plans.health import check_health
from outcomelens.queries.health import approx_numeric_profile
from outcomelens.schema import NAME, NUMERIC_COLUMNS, TARGET
from outcomelens.sources.tables import create_small_dataframe
from tests.brute_force import compute_rank_error
from tests.support import collect_by_key


def test_health_check_profiles_available_columns(spark, stored, output):
    rows = [
        (1, None, None, math.nan, None, 1.0),
        (2, None, None, math.inf, None, None),
        (3, "A", None, 2.0, None, math.nan),
    ]
    schema = f"profile_id bigint, {NAME} string, stage string, team_size double, latitude double, {TARGET} double"
    result = check_health(
        spark, stored(create_small_dataframe(spark, rows, schema)), output
    )

    assert collect_by_key(
        result.table, "column_name", "non_null_count", "sparsity_rank", "duplicate_rows"
    ) == {
        NAME: (1, None, 1),
        "stage": (0, None, None),
        "latitude": (0, 1, None),
        "team_size": (2, 2, None),
        TARGET: (1, None, None),
    }
    assert result.report["all_null_numeric_columns"] == ["latitude"]
    assert result.report["all_null_categorical_columns"] == ["stage"]
    assert result.report["operating_non_null_counts"] == {"team_size": 2}
    assert collect_by_key(
        spark.read.parquet(f"{output}/target_distribution"), TARGET, "row_count"
    ) == {1.0: 1, None: 2}
    assert spark.read.parquet(f"{output}/preview").columns == [
        "profile_id",
        NAME,
        "stage",
        "team_size",
        "latitude",
    ]


def test_health_check_requires_target_column(spark, stored, output):
    with pytest.raises(MissingColumnsError, match=TARGET):
        check_health(spark, stored(spark.range(1).toDF("profile_id")), output)


def test_leakage_audit_supports_custom_and_overlapping_keywords(spark):
    notes_df = create_small_dataframe(
        spark, [("SOLDOUT",), ("fine",), (None,)], "note string"
    )
    assert tuple(
        audit_target_leakage(notes_df, ["note"], ["sold", "Dout", "gone"]).first()
    ) == ("note", 2, 1, True, ["dout", "sold"])


def test_approximate_profile_counts_only_finite_values(spark):
    values = [3.0, 0.0, -0.0, 1.0, 2.0, None, math.nan, math.inf, -math.inf]
    df = create_small_dataframe(
        spark, [(value, math.nan) for value in values], "mixed double, empty double"
    )
    assert sorted(
        map(tuple, compute_approximate_profile(df, df.columns).collect())
    ) == [
        ("empty", 0, None, None, None, None, None, 0),
        ("mixed", 5, 0.0, 3.0, 0.0, 1.0, 2.0, 4),
    ]


def test_approximate_profile_is_within_error_bounds(spark, rough):
    profiles = rough.profiles().toPandas()
    rows = approx_numeric_profile(spark, rough.location).collect()
    assert sorted(row.column_name for row in rows) == sorted(NUMERIC_COLUMNS)
    for row in rows:
        values = profiles[row.column_name][lambda column: np.isfinite(column)]
        if values.empty:
            assert tuple(row)[1:] == (0, None, None, None, None, None, 0)
            continue
        assert (row.value_count, row.min_value, row.max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        for estimate, quantile in (
            (row.lower_quartile, 0.25),
            (row.median_value, 0.5),
            (row.upper_quartile, 0.75),
        ):
            assert (
                compute_rank_error(values, estimate, quantile)
                <= 0.002 * len(values) + 1
            )
        assert row.distinct_estimate == pytest.approx(values.nunique(), rel=0.03)
