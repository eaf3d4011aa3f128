"""Sequential row numbering in source file order."""

from pyspark.sql import DataFrame

from outcomelens.functions.sql import aggregate, with_columns
from outcomelens.operators.ordering import running_sum_sql, with_running_totals
from outcomelens.sources.scratch import materialize


def with_source_order(df: DataFrame) -> DataFrame:
    """Add ``file_path``, 1-based ``file_id`` and ``row_id`` in path order, and a 0-based ``line_no`` per file.

    Each task reads its file block sequentially, so a row's number is its position in the block plus
    the row count of all preceding blocks. Only one summary row per block is sorted.
    """
    block_expr = "struct(_metadata.file_path, _metadata.file_block_start) AS _block"
    rows_df = materialize(
        df.selectExpr("*", block_expr, "monotonically_increasing_id() AS row_id")
    )
    block_stats_df = materialize(
        aggregate(rows_df, ["_block"], _rows="count(*)", _first_id="min(row_id)")
    )
    line_offsets_df = with_columns(
        block_stats_df,
        _lines_before=f"{running_sum_sql('_rows', ['_block.file_path'], '_block')} - _rows",
    )
    file_start_flags_df = with_columns(
        line_offsets_df, _source="0", _files="int(_lines_before = 0)"
    )
    totals_df = with_running_totals(
        file_start_flags_df,
        ["_source"],
        "_block",
        ["_rows", "_files"],
        max_group_rows=block_stats_df.count(),
    )
    offsets_df = totals_df.selectExpr(
        "_block",
        "_files_so_far AS file_id",
        "_lines_before - _first_id AS _line_shift",
        "_rows_so_far - _rows + 1 - _first_id AS _row_shift",
    )
    # Each block is a single task's input split, so this join has no hot key.
    numbered_df = with_columns(
        rows_df.join(materialize(offsets_df), "_block"),
        file_path="_block.file_path",
        line_no="row_id + _line_shift",
        row_id="row_id + _row_shift",
    )
    return numbered_df.drop("_block", "_line_shift", "_row_shift")
