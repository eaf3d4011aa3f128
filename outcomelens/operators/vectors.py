"""Join and validate company text embeddings, and convert them between array and wide formats."""

import re

from pyspark.sql import DataFrame

from outcomelens.errors import MissingColumnsError
from outcomelens.functions.sql import identifier, with_columns
from outcomelens.functions.vectors import (
    all_finite,
    l2_norm,
    count_missing_elements,
    fill_missing_elements,
)
from outcomelens.schema import (
    VECTOR_COLUMN,
    VECTOR_DIMENSIONS,
    VECTOR_PREFIX,
    get_row_key,
)


def with_vectors(companies: DataFrame, vectors: DataFrame | None = None) -> DataFrame:
    """Join ``embedding`` from ``vectors`` if given; otherwise keep it or assemble it from numbered columns."""
    if vectors is None:
        return (
            companies
            if VECTOR_COLUMN in companies.columns
            else assemble_vector(companies).drop("filled_count")
        )
    join_keys = get_row_key(companies)
    return companies.drop(VECTOR_COLUMN).join(
        vectors.select(*join_keys, VECTOR_COLUMN), join_keys, "left"
    )


def vector_states(
    companies: DataFrame, vectors: DataFrame, dimensions: int = VECTOR_DIMENSIONS
) -> DataFrame:
    """Full outer join companies to vectors and repair each vector; ``vector_state`` is its status before repair."""
    join_keys = get_row_key(companies)
    joined = with_columns(companies.drop(VECTOR_COLUMN), _is_company="true").join(
        vectors.select(*join_keys, VECTOR_COLUMN), join_keys, "full"
    )
    state_sql = f"""CASE
        WHEN _is_company IS NULL THEN 'orphan'
        WHEN {VECTOR_COLUMN} IS NULL THEN 'absent'
        WHEN size({VECTOR_COLUMN}) != {dimensions} THEN 'wrong_length'
        WHEN NOT {all_finite(VECTOR_COLUMN)} THEN 'damaged'
        WHEN array_max({VECTOR_COLUMN}) = 0 AND array_min({VECTOR_COLUMN}) = 0 THEN 'zero'
        ELSE 'ok'
    END"""
    repaired = with_columns(
        joined,
        vector_state=state_sql,
        **{VECTOR_COLUMN: fill_missing_elements(VECTOR_COLUMN, dimensions)},
    )
    return with_columns(repaired, vector_length=l2_norm(VECTOR_COLUMN)).drop(
        "_is_company"
    )


def assemble_vector(df: DataFrame, prefix: str = VECTOR_PREFIX) -> DataFrame:
    """Replace the ``<prefix><number>`` columns with one array column, ordered by numeric suffix.

    Null, NaN and infinite values are replaced with 0 and counted in ``filled_count``.
    """
    element_columns = [
        column
        for column in df.columns
        if re.fullmatch(re.escape(prefix) + "[0-9]+", column)
    ]
    if not element_columns:
        raise MissingColumnsError([f"{VECTOR_COLUMN} or {prefix}<number>"])
    element_columns.sort(key=lambda column: int(column.removeprefix(prefix)))
    passthrough_columns = [
        identifier(column)
        for column in df.columns
        if column not in {*element_columns, VECTOR_COLUMN}
    ]
    elements = ", ".join(
        f"try_cast({identifier(column)} AS FLOAT)" for column in element_columns
    )
    return df.selectExpr(
        *passthrough_columns, f"array({elements}) AS {VECTOR_COLUMN}"
    ).selectExpr(
        *passthrough_columns,
        f"{fill_missing_elements(VECTOR_COLUMN, len(element_columns))} AS {VECTOR_COLUMN}",
        f"{count_missing_elements(VECTOR_COLUMN)} AS filled_count",
    )


def expand_vector_to_columns(
    df: DataFrame, dimensions: int = VECTOR_DIMENSIONS, prefix: str = VECTOR_PREFIX
) -> DataFrame:
    """Replace the vector with one column per element, for tools without array support. Missing elements are null."""
    elements = (
        f"get({VECTOR_COLUMN}, {index}) AS {identifier(f'{prefix}{index}')}"
        for index in range(dimensions)
    )
    return df.selectExpr(f"* EXCEPT ({VECTOR_COLUMN})", *elements)
