"""Map arbitrary source headers to canonical column names."""

import re

from pyspark.sql import DataFrame

from outcomelens.functions.sql import identifier
from outcomelens.functions.text import NOT_ASCII_WORD
from outcomelens.schema import RAW_FIELDS, TARGET
from outcomelens.vocabulary import COLUMN_ALIASES, LABEL_COLUMNS


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Rename columns to lowercase slugs, keeping the first on a name collision and dropping empty names."""
    positions: dict[str, int] = {}
    for position, header in enumerate(df.columns):
        positions.setdefault(
            re.sub(NOT_ASCII_WORD, "_", header.lower()).strip("_"), position
        )
    if list(positions) == df.columns:
        return df
    by_position = df.toDF(*(f"c{position}" for position in range(len(df.columns))))
    return by_position.selectExpr(
        *(
            f"c{position} AS {identifier(name)}"
            for name, position in positions.items()
            if name
        )
    )


def canonicalize_columns(raw: DataFrame) -> DataFrame:
    """Normalise column names, resolve aliases and ensure every raw field exists as a string column.

    Lower-priority aliases are dropped. Label columns are also cast to string, and the casts convert NaN to null.
    All other columns pass through.
    """
    normalized = normalize_column_names(raw)
    dtypes = dict(normalized.dtypes)

    def cast_to_string(column: str | None) -> str:
        if column is None:
            return "string(NULL)"
        if dtypes[column] in ("double", "float"):
            return f"string(nanvl({column}, NULL))"
        intermediate_type = {
            "timestamp": "date",
            "timestamp_ntz": "date",
            "boolean": "int",
        }.get(dtypes[column], "string")
        return f"string({intermediate_type}({column}))"

    fields = [
        *RAW_FIELDS,
        *(column for column in (TARGET, *LABEL_COLUMNS) if column in dtypes),
    ]
    aliases = {field: COLUMN_ALIASES.get(field, (field,)) for field in fields}
    source_columns = {
        field: next((name for name in names if name in dtypes), None)
        for field, names in aliases.items()
    }
    alias_names = {name for names in aliases.values() for name in names}
    return normalized.selectExpr(
        *(identifier(column) for column in dtypes if column not in alias_names),
        *(
            f"{cast_to_string(source)} AS {field}"
            for field, source in source_columns.items()
        ),
    )
