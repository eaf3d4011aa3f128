"""Apply vectorized NumPy text functions to a DataFrame without a shuffle."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, inline
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from outcomelens.llm.frames import pack_row, unpack_row
from outcomelens.llm.words import text_slices

TextFunction = Callable[..., Sequence[pa.Array | np.ndarray | list]]


def with_text_columns(
    documents: DataFrame, func: TextFunction, schema: str
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``func`` to the ``text`` column one slice at a time."""
    return apply_to_packed(pack_row(documents, text="string(text)"), func, schema)


def apply_to_packed(
    packed_df: DataFrame, func: TextFunction, schema: str, *extra_cols: str
) -> DataFrame:
    """Like ``with_text_columns``, for ``pack_row`` output. ``extra_cols`` are passed to ``func`` after the text."""
    struct_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(struct_type))

    def to_struct_array(results: Sequence) -> pa.StructArray:
        columns = [
            pa.array(values, field.type)
            for values, field in zip(results, fields, strict=True)
        ]
        return pa.StructArray.from_arrays(columns, fields=fields)

    @arrow_udf(struct_type)
    def apply(*inputs: pa.Array) -> pa.Array:
        chunks = text_slices(inputs[0])
        return pa.concat_arrays(
            [
                to_struct_array(func(*(column[chunk] for column in inputs)))
                for chunk in chunks
            ]
        )

    # The generator blocks filter pushdown, so a downstream filter on the results cannot evaluate the UDF twice.
    return unpack_row(
        packed_df.select("row", inline(array(apply("text", *extra_cols)))),
        *struct_type.names
    )
