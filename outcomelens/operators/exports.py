"""Parse CSV exports with per-file headers from rows of ``file_id``, ``line_no``, ``line_text``.

Each file's column positions are stored in one small layout row that is joined to its lines,
rather than encoded in a schema. A single query plan therefore handles any number of files, and
the lines of a large file stay distributed across their input partitions.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from outcomelens.functions.csv_fields import normalize_null, split_fields
from outcomelens.functions.numbers import parse_number
from outcomelens.functions.sql import (
    aggregate,
    string,
    string_literals,
    with_columns,
    with_column_evaluated_once,
)
from outcomelens.functions.text import normalize_text, normalize_header, is_blank
from outcomelens.operators.joins import Lookup, join_broadcast_or_salted, with_lookup
from outcomelens.operators.labels import binary_label_sql, is_outcome_stage
from outcomelens.schema import (
    BASELINE_NUMERIC_COLUMNS,
    CATEGORICAL_COLUMNS,
    RAW_FIELDS,
    TARGET,
)
from outcomelens.sources.scratch import materialize
from outcomelens.vocabulary import (
    COLUMN_ALIASES,
    LABEL_COLUMNS,
    STATUS_COLUMNS,
    STATUS_LABELS,
)

TRAINING_COLUMNS = (*BASELINE_NUMERIC_COLUMNS, *CATEGORICAL_COLUMNS, TARGET)
IS_RECORD = "line_state IN ('ok', 'short')"


def read_headers(lines: DataFrame) -> DataFrame:
    """Return ``raw_headers`` and ``clean_names`` for each file with a well-formed header (line 0)."""
    headers = with_column_evaluated_once(
        lines.filter("line_no = 0"), "raw_headers", split_fields("line_text")
    )
    return headers.filter("raw_headers IS NOT NULL").selectExpr(
        "file_id",
        "raw_headers",
        f"transform(raw_headers, header -> {normalize_header('header')}) AS clean_names",
    )


def build_header_mapping(lines: DataFrame) -> DataFrame:
    """Map each header field to its normalized name and its canonical column, if any."""
    alias_cases = " ".join(
        f"WHEN clean_name = {_first_present_sql(aliases)} THEN {string(column)} "
        f"WHEN clean_name IN ({string_literals(aliases)}) THEN NULL"
        for column, aliases in COLUMN_ALIASES.items()
    )
    fields = read_headers(lines).selectExpr(
        "*", "posexplode(clean_names) AS (position, clean_name)"
    )
    return with_columns(
        fields, is_collision="array_position(clean_names, clean_name) <= position"
    ).selectExpr(
        "file_id",
        "position + 1 AS column_no",
        "raw_headers[position] AS raw_header",
        "clean_name",
        "is_collision",
        f"CASE WHEN is_collision OR clean_name = '' THEN NULL {alias_cases} ELSE clean_name END AS canonical_name",
    )


@dataclass(frozen=True)
class Exports:
    """CSV export lines and their per-file headers, which are parsed once and materialized."""

    lines: DataFrame
    headers: DataFrame

    @classmethod
    def of(cls, lines: DataFrame) -> "Exports":
        """Create an instance by parsing and materializing the headers in ``lines``."""
        return cls(
            lines, materialize(read_headers(lines).select("file_id", "clean_names"))
        )

    def cells(self) -> DataFrame:
        """Return each non-header line with its ``line_state`` and, for records, one cell per header field."""
        padded_fields = (
            "concat(fields, array_repeat(string(NULL), width - size(fields)))"
        )
        cells_expr = f"IF({IS_RECORD}, transform({padded_fields}, field -> {normalize_null('field')}), NULL) AS cells"
        lines = self._split(self._layouts()).filter("line_no != 0")
        return lines.selectExpr(
            "file_id", "line_no", "line_state", cells_expr, "line_text"
        )

    def missing_columns(self, required: Sequence[str] = TRAINING_COLUMNS) -> DataFrame:
        """Report each file's record count and the required columns with no matching alias in its header."""
        counts = aggregate(
            self._split(self._layouts()),
            ["file_id"],
            record_count=f"count_if({IS_RECORD})",
        )
        missing = ", ".join(
            f"IF({_first_present_sql(_get_aliases(name))} IS NULL, {string(name)}, NULL)"
            for name in required
        )
        files = with_columns(
            counts.join(self.headers, "file_id", "left"),
            missing_columns=f"array_compact(array({missing}))",
        )
        return files.selectExpr(
            "file_id",
            "missing_columns",
            "size(missing_columns) = 0 AS is_complete",
            "record_count",
        )

    def label_report(self, status_labels: Lookup = STATUS_LABELS) -> DataFrame:
        """Report each file's label source column, label counts and columns to drop for target leakage.

        Whether the target column is all null is known only after a full scan, so a single pass
        counts labels for both candidate sources and the source is chosen per file afterwards.
        """
        layouts = self._layouts(
            source_name=_first_present_sql(LABEL_COLUMNS),
            source_at=_header_index_sql(_first_present_sql(LABEL_COLUMNS)),
            target_at=_header_index_sql(string(TARGET)),
            stage_at=_header_index_sql(_first_present_sql(_get_aliases("stage"))),
        )
        cells = self._split(layouts).selectExpr(
            "file_id",
            "line_no",
            "source_name",
            f"{IS_RECORD} AS is_record",
            *(
                f"IF({IS_RECORD}, {_cell(f'{name}_at')}, NULL) AS {name}_cell"
                for name in ("source", "target", "stage")
            ),
        )
        labels = with_columns(
            _with_source_label(cells, status_labels),
            target_label=binary_label_sql(parse_number("target_cell")),
            stage_leaks=is_outcome_stage("stage_cell"),
        )
        label_aggs = {
            source: f"""named_struct(
                'failed', count_if({source}_label = 1),
                'survived', count_if({source}_label = 0),
                'stage_leaks', bool_or(stage_leaks AND {source}_label IS NOT NULL))"""
            for source in ("target", "source")
        }
        files = aggregate(
            labels,
            ["file_id"],
            records="count_if(is_record)",
            has_target="count(target_cell) > 0",
            **label_aggs,
        )
        leaky_columns = f"filter(array({string_literals(sorted(LABEL_COLUMNS))}), name -> array_contains(clean_names, name))"
        report = with_columns(
            files.join(self.headers, "file_id", "left"),
            tally="IF(has_target, target, source)",
        )
        return report.selectExpr(
            "file_id",
            f"IF(has_target, {string(TARGET)}, {_first_present_sql(LABEL_COLUMNS)}) AS label_source",
            "tally.failed AS failed_count",
            "tally.survived AS survived_count",
            "records - tally.failed - tally.survived AS unlabelled_count",
            f"{leaky_columns} AS leaky_columns",
            "tally.stage_leaks AS stage_dropped",
        )

    def labelled_records(
        self, label_report: DataFrame, status_labels: Lookup = STATUS_LABELS
    ) -> DataFrame:
        """Return records labelled 0 or 1 as canonical raw fields, with their file's ``stage_dropped`` flag."""
        positions = ", ".join(
            _header_index_sql(_first_present_sql(_get_aliases(field)))
            for field in RAW_FIELDS
        )
        layouts = self.headers.join(
            label_report.filter("failed_count + survived_count > 0"), "file_id"
        ).selectExpr(
            "file_id",
            "size(clean_names) AS width",
            "stage_dropped",
            "label_source AS source_name",
            f"{_header_index_sql('label_source')} AS source_at",
            f"array({positions}) AS positions",
        )
        records = with_columns(
            self._split(layouts).filter(IS_RECORD), source_cell=_cell("source_at")
        )
        labelled = _with_source_label(records, status_labels).filter(
            "source_label IS NOT NULL"
        )
        projected = with_column_evaluated_once(
            labelled, "cells", f"transform(positions, position -> {_cell('position')})"
        )
        fields = (
            f"get(cells, {index}) AS {field}" for index, field in enumerate(RAW_FIELDS)
        )
        return projected.selectExpr(
            "file_id", "line_no", *fields, f"source_label AS {TARGET}", "stage_dropped"
        )

    def _layouts(self, **columns: str) -> DataFrame:
        return with_columns(self.headers, width="size(clean_names)", **columns).drop(
            "clean_names"
        )

    def _split(self, layouts: DataFrame) -> DataFrame:
        """Join each line to its file's layout, split it into ``fields`` and classify its ``line_state``."""
        lines = with_column_evaluated_once(
            join_broadcast_or_salted(self.lines, layouts, "file_id"),
            "fields",
            split_fields("line_text"),
        )
        state_expr = f"""CASE
            WHEN line_no = 0 THEN 'header'
            WHEN array_size(fields) = 1 AND {is_blank("line_text")} THEN 'blank'
            WHEN array_size(fields) = width THEN 'ok'
            WHEN array_size(fields) < width THEN 'short'
            ELSE 'malformed'
        END"""
        return with_columns(lines, line_state=state_expr)


def _with_source_label(records: DataFrame, status_labels: Lookup) -> DataFrame:
    """Add ``source_label`` by parsing ``source_cell`` as a status or a number, depending on ``source_name``."""
    mapped = with_lookup(
        records, "source_label", normalize_text("source_cell"), status_labels, "int"
    )
    label_expr = f"IF(source_name IN ({string_literals(STATUS_COLUMNS)}), source_label, {parse_number('source_cell')})"
    return with_columns(mapped, source_label=binary_label_sql(label_expr))


def _get_aliases(column: str) -> Sequence[str]:
    return COLUMN_ALIASES.get(column, (column,))


def _first_present_sql(names: Iterable[str]) -> str:
    branches = " ".join(
        f"WHEN array_contains(clean_names, {string(name)}) THEN {string(name)}"
        for name in names
    )
    return f"CASE {branches} END"


def _header_index_sql(name_expr: str) -> str:
    """Build SQL for the zero-based index of the first matching header field; negative or null if absent."""
    return f"int(array_position(clean_names, {name_expr})) - 1"


def _cell(position: str) -> str:
    return normalize_null(f"get(fields, {position})")
