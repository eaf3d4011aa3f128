"""Deduplicate external company datasets to one best record per company and match them by name.

Placeholder names can heavily skew the join key. Records are always aggregated before
they are joined, and the join salts hot keys to distribute them across tasks.
"""

from pyspark.sql import DataFrame

from outcomelens.functions.numbers import parse_number
from outcomelens.functions.sql import aggregate, with_columns
from outcomelens.functions.text import (
    is_usable_name,
    name_key,
    first_non_blank_or_unknown,
)
from outcomelens.operators.joins import join_salted, apply_bloom_filter
from outcomelens.operators.labels import IS_LABELLED
from outcomelens.operators.ordering import keep_first_per_key
from outcomelens.operators.profiling import SKETCH_BITS
from outcomelens.schema import (
    AS_OF_YEAR,
    EXTERNAL_CATEGORICAL_COLUMNS,
    EXTERNAL_NUMERIC_COLUMNS,
    NAME,
    TARGET,
    get_row_key,
)

HAS_NAME = is_usable_name("company_name")
BEST_RECORD_COLUMNS = (
    "record_id",
    *EXTERNAL_NUMERIC_COLUMNS,
    *EXTERNAL_CATEGORICAL_COLUMNS,
)

_UNPARSED_COLUMNS = (
    "record_id",
    "source_name",
    "founded_year",
    "funding_rounds",
    "market",
    "state_code",
)


def prepare_keyed_records(records: DataFrame) -> DataFrame:
    """Filter to records with a usable name, and add ``name_key`` and the funding total used for ranking."""
    return records.filter(HAS_NAME).selectExpr(
        f"{name_key('company_name')} AS name_key",
        f"{parse_number('funding_total_usd')} AS external_funding_total_usd",
        *_UNPARSED_COLUMNS,
    )


def select_best_records(
    keyed_records: DataFrame, as_of_year: int = AS_OF_YEAR, **company_aggregates: str
) -> DataFrame:
    """Select each company's record with the highest funding total, then lowest id, and parse only that record."""
    return keep_first_per_key(
        keyed_records, "name_key", _precedence_sort_keys(), **company_aggregates
    ).selectExpr(
        "name_key",
        "record_id",
        f"{parse_number('founded_year')} AS external_founded_year",
        "external_funding_total_usd",
        f"{parse_number('funding_rounds')} AS external_funding_rounds",
        f"{int(as_of_year)} - {parse_number('founded_year')} AS external_startup_age_years",
        f"{first_non_blank_or_unknown('market')} AS external_sector",
        f"{first_non_blank_or_unknown('state_code')} AS external_region",
        *company_aggregates,
    )


def merge_company_records(
    records: DataFrame, as_of_year: int = AS_OF_YEAR
) -> DataFrame:
    """Return each company's best record with its distinct record and source counts."""
    distinct_records = prepare_keyed_records(records).distinct()
    # There are few sources, so collect_set is cheap and avoids the extra shuffle of a distinct count.
    source_count = "bigint(size(collect_set(source_name)))"
    return select_best_records(
        distinct_records, as_of_year, record_count="count(*)", source_count=source_count
    )


def compute_company_upserts(
    existing: DataFrame | None, new_records: DataFrame, as_of_year: int = AS_OF_YEAR
) -> DataFrame:
    """Compute the upsert row for each company in ``new_records``, which must be keyed, new and distinct.

    ``previous_record_id`` is the id of the best record in ``existing``, or null for a new company.
    """
    incoming = select_best_records(new_records, as_of_year, record_count="count(*)")
    if existing is None:
        return with_columns(incoming, previous_record_id="bigint(NULL)")
    record_struct = f"struct({', '.join(BEST_RECORD_COLUMNS)})"
    joined = incoming.selectExpr(
        "name_key", f"{record_struct} AS new", "record_count AS new_count"
    ).join(
        existing.selectExpr(
            "name_key", f"{record_struct} AS old", "record_count AS old_count"
        ),
        "name_key",
        "left",
    )
    old_rank, new_rank = (
        f"struct({', '.join(_precedence_sort_keys(f'{side}.'))})"
        for side in ("old", "new")
    )
    return with_columns(
        joined, best=f"IF(old IS NULL OR {new_rank} < {old_rank}, new, old)"
    ).selectExpr(
        "name_key",
        "best.*",
        "new_count + coalesce(old_count, 0) AS record_count",
        "old.record_id AS previous_record_id",
    )


def prefilter_external(
    external: DataFrame, companies: DataFrame, company_count: int
) -> DataFrame:
    """Use a Bloom filter to drop most external rows that match no company.

    The predicate references only ``name_key``, so Spark pushes it below the deduplication and its shuffle.
    """
    keys = companies.selectExpr(f"{name_key(NAME)} AS name_key")
    return apply_bloom_filter(external, keys, "name_key", company_count)


def with_external_features(companies: DataFrame, external: DataFrame) -> DataFrame:
    """Add ``has_external_match`` and the best-record columns from a table with one row per ``name_key``."""
    keyed = with_columns(
        companies.drop("has_external_match", *BEST_RECORD_COLUMNS),
        name_key=name_key(NAME),
    )
    best_records = external.selectExpr(
        "name_key", "1 AS has_external_match", *BEST_RECORD_COLUMNS
    )
    joined = join_salted(keyed, best_records, "name_key").drop("name_key")
    return with_columns(joined, has_external_match="coalesce(has_external_match, 0)")


def compute_match_coverage(companies: DataFrame, records: DataFrame) -> DataFrame:
    """Compute each sector's match rate for labelled companies, and its matched and unmatched failure rates."""
    external_keys = (
        records.filter(HAS_NAME)
        .selectExpr(f"{name_key('company_name')} AS name_key")
        .distinct()
    )
    keyed = companies.filter(IS_LABELLED).selectExpr(
        *get_row_key(companies), "sector", TARGET, f"{name_key(NAME)} AS name_key"
    )
    return aggregate(
        join_salted(keyed, with_columns(external_keys, matched="true"), "name_key"),
        ["sector"],
        company_count="count(*)",
        matched_count="count(matched)",
        match_rate="count(matched) / count(*)",
        matched_failure_rate=f"avg(IF(matched, {TARGET}, NULL))",
        unmatched_failure_rate=f"avg(IF(matched, NULL, {TARGET}))",
    )


def estimate_duplicates(records: DataFrame) -> DataFrame:
    """Estimate distinct companies and duplicates per source, plus a grand total row with a null source."""
    source_sketches = aggregate(
        records.filter(HAS_NAME),
        ["source_name"],
        row_count="count(*)",
        companies=f"hll_sketch_agg({name_key('company_name')}, {SKETCH_BITS})",
    )
    # An empty seed row guarantees a grand total row even when no record has a name.
    seed = records.sparkSession.range(0, 1, 1, 1).selectExpr(
        "string(NULL)", "0L", "binary(NULL)"
    )
    rollup_input = with_columns(
        source_sketches, source_name="explode(array(source_name, NULL))"
    ).union(seed)
    estimates = aggregate(
        rollup_input,
        ["source_name"],
        row_count="sum(row_count)",
        company_estimate="least(hll_sketch_estimate(hll_union_agg(companies, true)), sum(row_count))",
    )
    return with_columns(estimates, duplicate_estimate="row_count - company_estimate")


def _precedence_sort_keys(prefix: str = "") -> list[str]:
    """Return sort keys for funding total descending (nulls last), then record id ascending."""
    funding = f"{prefix}external_funding_total_usd"
    return [f"coalesce(0D - {funding}, double('inf'))", f"{prefix}record_id"]
