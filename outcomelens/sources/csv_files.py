"""Parser for CSV files with a shared header that behaves the same at any file size or task count.

Line endings may be LF, CRLF or mixed. Files are split across tasks as plain text lines, and multiline
quoted values are reassembled afterwards. Every line is classified as header, record, blank or
quarantined; a malformed record never affects adjacent records.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from outcomelens.errors import UnusableDataError
from outcomelens.functions.csv_fields import multiline_quote_flags, split_fields
from outcomelens.functions.sql import aggregate, with_columns
from outcomelens.functions.text import is_blank
from outcomelens.sources import files
from outcomelens.sources.scratch import materialize
from outcomelens.sources.source_order import with_source_order

_LINE_STATES = ("header", "record", "blank", "quarantined")
_LINE_TEXT = "IF(endswith(value, '\\r'), left(value, length(value) - 1), value)"
_PIECE_LINES = 16_384
_CHUNK_WINDOW = "PARTITION BY file_path, piece ORDER BY row_id"
_OPENING_ID = "IF(is_open AND NOT (was_open AND reopens), row_id, NULL)"


@dataclass(frozen=True)
class CsvFiles:
    """Parsed CSV ``header`` and ``entries`` (row_id, file_path, line_no, n_lines, state, fields, quarantined text)."""

    header: list[str]
    entries: DataFrame

    @classmethod
    def read(
        cls, spark: SparkSession, location: str, *, multiline: bool = True
    ) -> "CsvFiles":
        """Parse the files and materialize the result. Quoted values may span lines only if ``multiline`` is set.

        Records with malformed quoting or more fields than the header are quarantined. Records with
        fewer fields are kept, with the remaining values missing.
        """
        files.require_exists(spark, location, "CSV files")
        lines = with_source_order(spark.read.text(str(location), lineSep="\n"))
        lines = lines.selectExpr(
            "row_id", "file_path", "line_no", "1L AS n_lines", "value"
        )
        text_df = with_columns(
            _merge_multiline_records(lines) if multiline else lines, text=_LINE_TEXT
        ).drop("value")
        fields_expr = (
            f"IF({is_blank('text')}, array(), {split_fields('text', strict=False)})"
        )
        parsed_df = with_columns(text_df, fields=fields_expr)

        headers = parsed_df.filter("line_no = 0").select("fields").distinct().take(2)
        if len(headers) != 1 or not headers[0].fields:
            raise UnusableDataError(
                f"The CSV files at {location} do not share one header; prepare them as exports"
            )
        header = headers[0].fields
        is_malformed = f"fields IS NULL OR size(fields) > {len(header)}"
        state_expr = f"""CASE
            WHEN line_no = 0 THEN 'header'
            WHEN {is_malformed} THEN 'quarantined'
            WHEN size(fields) = 0 THEN 'blank'
            ELSE 'record'
        END"""
        return cls(
            header,
            materialize(
                with_columns(
                    parsed_df, state=state_expr, text=f"IF({is_malformed}, text, NULL)"
                )
            ),
        )

    def records(self) -> DataFrame:
        """Return the ``row_id`` and ``fields`` of each valid record."""
        return self.entries.filter("state = 'record'").select("row_id", "fields")

    def quarantined(self) -> DataFrame:
        """Return the source position and raw text of each malformed record."""
        return self.entries.filter("state = 'quarantined'").select(
            "file_path", "line_no", "n_lines", "text"
        )

    def line_counts(self) -> dict[str, int]:
        """Count the input lines in each state."""
        count_exprs = {
            state: f"coalesce(sum(IF(state = '{state}', n_lines, 0)), 0)"
            for state in _LINE_STATES
        }
        return aggregate(self.entries, [], **count_exprs).first().asDict()

    def require_intact(self) -> None:
        """Raise an error locating the first malformed record, if any, for readers without a quarantine output."""
        if (
            first_malformed := self.quarantined()
            .orderBy("file_path", "line_no")
            .first()
        ):
            raise UnusableDataError(
                f"Line {first_malformed.line_no + 1} of {first_malformed.file_path} is no well-formed CSV record"
            )


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge the lines of each well-formed multiline record into one row, leaving other lines unchanged."""
    spans_df = materialize(_find_quoted_spans(lines))
    if spans_df.isEmpty():
        return lines
    span_lines_df = spans_df.selectExpr(
        "first_id", "explode(sequence(first_id, last_id)) AS row_id"
    ).join(lines, "row_id")
    merged_df = aggregate(
        span_lines_df,
        ["first_id", "file_path"],
        line_no="min(line_no)",
        n_lines="count(*)",
        value="array_join(sort_array(collect_list(struct(row_id, value))).value, '\\n')",
    )
    valid_df = materialize(
        merged_df.filter(f"{split_fields(_LINE_TEXT, strict=False)} IS NOT NULL")
    )
    merged_ids_df = valid_df.selectExpr(
        "explode(sequence(first_id, first_id + n_lines - 1)) AS row_id"
    )
    return lines.join(merged_ids_df, "row_id", "left_anti").union(valid_df)


def _find_quoted_spans(lines: DataFrame) -> DataFrame:
    """Return the ``first_id`` and ``last_id`` of each span of lines from an opening quote to its closing quote.

    Only the three quote flags of lines that open or close a quote are sorted, and only within each
    file chunk (``piece``). A chunk's initial state is derived from one summary row per preceding chunk.
    """
    quote_lines_df = with_columns(
        lines.filter("""contains(value, '"')"""), **multiline_quote_flags("value")
    ).filter("opens OR closes")
    chunk_expr = f"row_id div {_PIECE_LINES} AS piece"
    flags_df = materialize(
        quote_lines_df.selectExpr(
            "file_path", chunk_expr, "row_id", "opens", "closes", "reopens"
        )
    )
    states_df = _with_quote_state(
        flags_df.join(_compute_chunk_start_states(flags_df), ["file_path", "piece"]),
        _CHUNK_WINDOW,
        "starts_open",
    )
    first_id_expr = f"coalesce(max({_OPENING_ID}) OVER ({_CHUNK_WINDOW}), open_id)"
    span_ends_df = with_columns(states_df, first_id=first_id_expr).filter(
        "was_open AND closes"
    )
    return span_ends_df.selectExpr("first_id", "row_id AS last_id")


def _compute_chunk_start_states(flags_df: DataFrame) -> DataFrame:
    """Compute whether each chunk starts inside quotes (``starts_open``) and where that record began (``open_id``).

    Each chunk is evaluated for both initial states, outside and inside quotes. This reduces it to
    ``opens`` and ``closes`` flags, so it can be treated like a single line.
    """
    unquoted_start_df = with_columns(
        _with_quote_state(flags_df, _CHUNK_WINDOW, "false"),
        left_open="is_open",
        outside_id=_OPENING_ID,
    )
    chunks_df = aggregate(
        _with_quote_state(unquoted_start_df, _CHUNK_WINDOW, "true"),
        ["file_path", "piece"],
        opens="max_by(left_open, row_id)",
        closes="NOT max_by(is_open, row_id)",
        outside_id="max(outside_id)",
        inside_id=f"max({_OPENING_ID})",
    )
    file_window = "PARTITION BY file_path ORDER BY piece"
    preceding_window = f"{file_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    open_id_expr = f"max(IF(was_open, inside_id, outside_id)) OVER ({preceding_window})"
    states_df = _with_quote_state(chunks_df, file_window, "false")
    return states_df.selectExpr(
        "file_path", "piece", "was_open AS starts_open", f"{open_id_expr} AS open_id"
    )


def _with_quote_state(flags_df: DataFrame, window: str, starts_open: str) -> DataFrame:
    """Add the quote state before (``was_open``) and after (``is_open``) each row in the window.

    A row that only opens or only closes sets the state; a row that could do both toggles the previous state.
    """
    counted_df = with_columns(flags_df, n=f"count_if(opens OR closes) OVER ({window})")
    last_known_state = f"coalesce(max(IF(opens = closes, NULL, 2L * n + int(opens))) OVER ({window}), int({starts_open}))"
    states_df = with_columns(
        counted_df,
        is_open=f"({last_known_state} + n - {last_known_state} div 2) % 2 = 1",
    )
    return with_columns(
        states_df, was_open=f"coalesce(lag(is_open) OVER ({window}), {starts_open})"
    )
