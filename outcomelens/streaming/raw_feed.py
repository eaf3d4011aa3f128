"""Streaming jobs that prepare and monitor the raw company feed."""

from pyspark.sql import DataFrame, SparkSession

from outcomelens.functions.numbers import parse_number
from outcomelens.functions.sql import aggregate, with_columns
from outcomelens.functions.text import is_blank, contains_any
from outcomelens.operators.columns import canonicalize_columns
from outcomelens.operators.companies import deduplicate_by_name, build_model_input
from outcomelens.operators.joins import Lookup
from outcomelens.operators.labels import (
    IS_LABELLED,
    LABEL_COUNTS,
    is_outcome_stage,
    with_label,
)
from outcomelens.schema import (
    AS_OF_YEAR,
    NAME,
    RAW_COMPANIES_SCHEMA,
    RAW_FIELDS,
    TARGET,
)
from outcomelens.sources import files
from outcomelens.sources.scratch import cached
from outcomelens.sources.versioned import VersionedTable
from outcomelens.streaming.runner import FileStreamSource, Sink
from outcomelens.vocabulary import LEAKAGE_WORDS, STATE_REGIONS, STATUS_LABELS


def prepare_arrivals(
    spark: SparkSession,
    arrivals: FileStreamSource,
    output: str,
    *,
    status_labels: Lookup = STATUS_LABELS,
    state_regions: Lookup = STATE_REGIONS,
    as_of_year: int = AS_OF_YEAR,
) -> VersionedTable:
    """Upsert one model-ready row per name into ``companies`` and append unlabelled rows to ``unlabelled``.

    Deduplication keeps the first labelled row in source order, regardless of arrival order. Once a labelled
    row has an outcome as its stage (target leakage), every company's stage is null from that batch on.
    """
    companies = VersionedTable(spark, files.join(output, "companies"), [NAME])
    unlabelled = VersionedTable(spark, files.join(output, "unlabelled"))
    leak_marker_path = files.join(output, "stage_leak.json")
    count_columns = ["labelled_rows"]
    stream = _read_labelled_stream(spark, arrivals, status_labels)
    deduplicated_df = deduplicate_by_name(
        stream.filter(IS_LABELLED).selectExpr("row_id", *RAW_FIELDS, TARGET),
        labelled_rows="count(*)",
        stage_leaks=f"bool_or({is_outcome_stage('stage')})",
    )

    def upsert_batch(batch_id: int, batch: DataFrame) -> None:
        existing_df = companies.read(before=batch_id) if batch_id else None
        first_leak = files.read_document(spark, leak_marker_path)
        with cached(batch):
            if first_leak is None and not batch.filter("stage_leaks").isEmpty():
                first_leak = {"batch_no": batch_id}
                files.write_document(spark, leak_marker_path, first_leak)
            drop_stage = str(first_leak is not None)
            updates_df = build_model_input(
                batch,
                state_regions,
                drop_stage=drop_stage,
                as_of_year=as_of_year,
                keep=count_columns,
            )
            if existing_df is not None and first_leak == {"batch_no": batch_id}:
                companies.replace(
                    batch_id,
                    companies.overlay(
                        with_columns(existing_df, stage="string(NULL)"), updates_df
                    ),
                )
            else:
                companies.upsert(batch_id, updates_df)

    arrivals.run(
        output,
        companies=Sink(deduplicated_df, upsert_batch, "update"),
        unlabelled=Sink(
            stream.filter(f"{TARGET} IS NULL").drop(TARGET), unlabelled.append
        ),
    )
    return companies


def monitor_feed(
    spark: SparkSession,
    arrivals: FileStreamSource,
    output: str,
    *,
    status_labels: Lookup = STATUS_LABELS,
) -> VersionedTable:
    """Maintain data quality metrics per ingestion day in ``feed_health``.

    Counts rows, labels, missing names, unparseable funding values and descriptions with target leakage.
    """
    table = VersionedTable(spark, files.join(output, "feed_health"))
    is_invalid_funding = f"NOT {is_blank('funding_total_usd')} AND {parse_number('funding_total_usd')} IS NULL"
    daily_metrics = aggregate(
        with_columns(
            _read_labelled_stream(spark, arrivals, status_labels),
            ingest_day="date(ingested_at)",
        ),
        ["ingest_day"],
        row_count="count(*)",
        **LABEL_COUNTS,
        missing_name_count=f"count_if({is_blank(NAME)})",
        unreadable_funding_count=f"count_if({is_invalid_funding})",
        leaky_text_count=f"count_if({contains_any('description', LEAKAGE_WORDS)})",
    )
    arrivals.run(output, feed_health=Sink.summary(daily_metrics, table))
    return table


def _read_labelled_stream(
    spark: SparkSession, arrivals: FileStreamSource, status_labels: Lookup
) -> DataFrame:
    return with_label(
        canonicalize_columns(arrivals.read(spark, RAW_COMPANIES_SCHEMA)), status_labels
    )
