"""Jobs that merge external company datasets and enrich the labelled table with their features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from outcomelens.errors import UnusableDataError
from outcomelens.functions.sql import aggregate, with_columns
from outcomelens.operators import external
from outcomelens.operators.joins import filter_by_increment_keys
from outcomelens.plans.result import COMPANIES_TABLE, JobResult, publish_report
from outcomelens.schema import AS_OF_YEAR, NAME
from outcomelens.session import run_concurrently
from outcomelens.sources import files
from outcomelens.sources.inputs import read_companies, read_external_records
from outcomelens.sources.tables import read_table, write_table
from outcomelens.sources.versioned import VersionedTable


def merge_external_sources(
    spark: SparkSession,
    sources: str | Sequence[str],
    output: str,
    *,
    as_of_year: int = AS_OF_YEAR,
) -> JobResult:
    """Merge the datasets into ``companies``, one row per company. Records without a valid name go to ``nameless``."""
    records = read_external_records(spark, sources)
    nameless_records = records.filter(f"NOT {external.HAS_NAME}").distinct()
    merged, nameless_count = run_concurrently(
        spark,
        lambda: write_table(
            external.merge_company_records(records, as_of_year),
            files.join(output, COMPANIES_TABLE),
        ),
        lambda: write_table(nameless_records, files.join(output, "nameless")).count(),
    )
    totals = aggregate(
        merged,
        [],
        companies="count(*)",
        merged_records="coalesce(sum(record_count), 0)",
    ).first()
    return publish_report(
        merged, {**totals.asDict(), "nameless_records": nameless_count}, output
    )


def read_external_companies(
    spark: SparkSession, location: str, as_of_year: int = AS_OF_YEAR
) -> DataFrame:
    """Read one row per external company from a versioned table, a merged table or raw records."""
    versioned_table = VersionedTable(spark, location, ["name_key"])
    if versioned_table.next_version():
        return versioned_table.read()
    table = read_table(spark, location)
    if "name_key" in table.columns:
        return table
    return external.select_best_records(
        external.prepare_keyed_records(read_external_records(spark, location)),
        as_of_year,
    )


def enrich_companies(
    spark: SparkSession, table: str, external_companies: str, output: str
) -> JobResult:
    """Add external features, write the result as ``companies`` and report the match rate."""
    companies = read_companies(spark, table, [NAME])
    external_records, input_count = run_concurrently(
        spark,
        lambda: read_external_companies(spark, external_companies),
        companies.count,
    )
    enriched = external.with_external_features(
        companies, external.prefilter_external(external_records, companies, input_count)
    )
    written = write_table(enriched, files.join(output, COMPANIES_TABLE))
    totals = aggregate(
        written,
        [],
        rows="count(*)",
        matched="count_if(has_external_match = 1)",
        match_rate="avg(has_external_match)",
    ).first()
    if totals.rows != input_count:
        raise UnusableDataError(
            f"Enrichment made {totals.rows} rows of {input_count}: {external_companies} repeats a name key"
        )
    return publish_report(written, totals.asDict(), output)


def refresh_external_companies(
    spark: SparkSession,
    delivery: DataFrame,
    store: str,
    *,
    as_of_year: int = AS_OF_YEAR,
) -> JobResult:
    """Upsert a batch of external records into the versioned ``companies`` table, creating it if needed.

    The ``records`` table tracks every processed record, so a batch may repeat or overlap earlier
    ones. Only companies in the batch are rewritten. The ``companies`` version is written last and
    commits the upsert: if the job fails before then, the previous version stays current and the
    batch can be retried. The result contains every company with its change type for this batch.
    """
    companies = VersionedTable(spark, files.join(store, COMPANIES_TABLE), ["name_key"])
    processed_records = VersionedTable(spark, files.join(store, "records"))
    version = companies.next_version()

    records = external.prepare_keyed_records(delivery).distinct()
    if version:
        duplicate_ids = filter_by_increment_keys(
            processed_records.read(before=version).select("record_id"),
            delivery,
            "record_id",
        )
        records = records.join(duplicate_ids, "record_id", "left_anti")
    new_records = processed_records.append(version, records)
    existing_companies = (
        filter_by_increment_keys(companies.read(), new_records, "name_key")
        if version
        else None
    )
    upserts = external.compute_company_upserts(
        existing_companies, new_records, as_of_year
    )
    written = companies.upsert(version, with_columns(upserts, delivery_no=str(version)))

    count_exprs = {
        change_type: f"count_if(change_type = '{change_type}')"
        for change_type in ("inserted", "updated")
    }
    report = {
        "delivery_no": version,
        **aggregate(_classify_delivery_changes(written, version), [], **count_exprs)
        .first()
        .asDict(),
    }
    return publish_report(
        _classify_delivery_changes(companies.read(), version), report, store
    )


def _classify_delivery_changes(companies: DataFrame, delivery_no: int) -> DataFrame:
    """Classify each company's best record as inserted, updated or unchanged by the given batch."""
    previous_id_sql = f"IF(delivery_no = {delivery_no}, previous_record_id, record_id)"
    change_type_sql = f"""CASE
        WHEN {previous_id_sql} IS NULL THEN 'inserted'
        WHEN {previous_id_sql} != record_id THEN 'updated'
        ELSE 'unchanged'
    END"""
    return with_columns(
        companies, previous_record_id=previous_id_sql, change_type=change_type_sql
    )
