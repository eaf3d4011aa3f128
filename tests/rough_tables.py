"""Generate dirty copies of the test tables with nulls, duplicates, skewed keys, edge cases and random row order.

All injected values are synthetic.
"""

import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_EDGE_CASE_TEXTS = [
    None,
    "",
    " \t",
    "unknown",
    "NA",
    'it\'s \\ "q", ${x}\r\n',
    "ÉCOLE ж 🚀",
    "-0",
    "-0.7",
    "1e19",
    "2/29/2023",
]
_EDGE_CASE_DOUBLES = [None, math.nan, math.inf, -math.inf, -0.0, -3.0, 0.5, 1.0]
_EDGE_CASE_VALUES = {
    "embedding": [None, [], [0.25] * 400, [None, math.nan, -math.inf, 0.5] * 96],
    "true_label": [None, 2, -1],
    "updated_at": [None],
    "line_text": [
        "",
        " ",
        ",",
        '"',
        '""',
        'a"b',
        '"a""b",closed',
        "name,Name,,is_closed,closed",
        "x,y,z,1,0",
    ],
    "payload": [
        None,
        "{}",
        "{} {}",
        "[{}]",
        '{"startup_name": 5, "sector": "", "has_vc": "true", "has_angel": true, "milestones": 1e999}',
        '{"startup_name": "a", "startup_name": " Stealth Startup ", "relationships": 1e300, "stage": ["seed"]}',
    ],
    "source_column": [None],
    "category": [None],
}

# Columns of each table that are excluded from edge-case injection.
_PRESERVED_COLUMNS = {
    "raw_companies": ("row_id", "ingested_at"),
    "export_lines": ("file_id", "line_no"),
    "external_companies": ("record_id", "source_name"),
    "startup_profiles": ("profile_id",),
    "profile_vectors": ("profile_id",),
    "score_requests": ("request_id", "requested_at"),
    "test_predictions": ("profile_id", "run_name", "model_mode", "scored_at"),
    "model_terms": (
        "model_mode",
        "term_no",
        "feature",
        "kind",
        "fill_value",
        "center",
        "spread",
        "weight",
    ),
    "token_vectors": ("token", "embedding"),
    "state_regions": ("state_code", "region"),
    "status_labels": ("status_word", "failure_label"),
}
_TABLES_ALLOWING_DUPLICATES = (
    "external_companies",
    "score_requests",
    "test_predictions",
)
_EDGE_CASE_FRACTION = 0.04


def write_dirty_tables(source: str, destination: Path) -> str:
    """Write dirty copies of the source tables to the destination directory and return its path."""
    rng = random.Random(7)
    for name, preserved_columns in _PRESERVED_COLUMNS.items():
        table = pq.read_table(f"{source}/{name}.parquet")
        # Rows sharing an ID must stay identical, so deduplicate first and add duplicates after injecting values.
        rows = list({repr(row): row for row in table.to_pylist()}.values())
        for field in (
            field for field in table.schema if field.name not in preserved_columns
        ):
            edge_cases = _EDGE_CASE_VALUES.get(
                field.name,
                (
                    _EDGE_CASE_DOUBLES
                    if pa.types.is_floating(field.type)
                    else _EDGE_CASE_TEXTS
                ),
            )
            for row in rows:
                if rng.random() < _EDGE_CASE_FRACTION:
                    row[field.name] = rng.choice(edge_cases)
                elif (
                    field.name in ("company_name", "startup_name")
                    and rng.random() < 1 / 3
                ):
                    row[field.name] = "Stealth Startup"
        if name in _TABLES_ALLOWING_DUPLICATES:
            rows += rng.sample(rows, len(rows) // 10) + [rows[0]] * (len(rows) // 2)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), destination / f"{name}.parquet"
        )
    return str(destination)
