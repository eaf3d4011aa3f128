"""Transform raw string columns with canonical names into model-ready company rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from outcomelens.functions.numbers import (
    ratio_or_null,
    parse_number,
    parse_year,
    format_integer,
)
from outcomelens.functions.sql import template, with_columns
from outcomelens.functions.text import (
    normalize_text,
    last_word,
    first_non_blank_or_unknown,
    trim_whitespace,
)
from outcomelens.operators.joins import Lookup, with_lookup
from outcomelens.operators.ordering import keep_first_per_key
from outcomelens.schema import (
    AS_OF_YEAR,
    MODEL_COLUMNS,
    NAME,
    SOURCE_NUMERIC_COLUMNS,
    get_row_key,
)
from outcomelens.vocabulary import STATE_REGIONS

# Templates that replace a company's free text. They use only outcome-neutral fields to prevent target leakage.
NEUTRAL_TEXT_TEMPLATES = {
    "description": "Startup {name} operates in {sector} and is based in {place}.",
    "founder_bios": (
        "The company has {relationships} relationships, {milestones} milestones, and {funding_rounds} funding rounds."
    ),
    "recent_update": (
        "Founded in {founded_year}, with total funding of {funding_total_usd} USD and company age of {age} years."
    ),
}


def deduplicate_by_name(
    raw: DataFrame, *, keep_unknown: bool = False, **name_aggregates: str
) -> DataFrame:
    """Deduplicate by trimmed company name, keeping the first row in source order.

    Blank names become 'unknown' and are treated as one company. Set ``keep_unknown`` to keep all such rows.
    """
    row_key = get_row_key(raw)
    cleaned = with_columns(raw, **{NAME: first_non_blank_or_unknown(NAME)})
    if not keep_unknown:
        return keep_first_per_key(cleaned, NAME, row_key, **name_aggregates)
    dedup_key = f"struct({NAME}, IF({NAME} = 'unknown', struct({', '.join(row_key)}), NULL) AS source_row)"
    return keep_first_per_key(
        with_columns(cleaned, identity=dedup_key),
        "identity",
        row_key,
        **name_aggregates,
    ).drop("identity")


def summarize_duplicates(raw: DataFrame) -> DataFrame:
    """Return the first row per name, with counts of dropped duplicates and distinct statuses."""
    return deduplicate_by_name(
        raw.select(NAME, "row_id", "status", "funding_total_usd"),
        dropped_rows="count(*) - 1",
        distinct_statuses=f"count(DISTINCT nullif({normalize_text('status')}, ''))",
    )


def with_numeric_features(raw: DataFrame, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """Parse numeric columns, then derive age, funding per round, milestones per year and years to funding."""
    typed = with_columns(
        raw, **{column: parse_number(column) for column in SOURCE_NUMERIC_COLUMNS}
    )
    age = f"{int(as_of_year)} - founded_year"
    return with_columns(
        typed,
        company_age_years=age,
        funding_per_round_usd=ratio_or_null("funding_total_usd", "funding_rounds"),
        milestones_per_year=ratio_or_null("milestones", age),
        years_to_first_funding=f"{parse_year('first_funding_at')} - founded_year",
        years_to_last_funding=f"{parse_year('last_funding_at')} - founded_year",
    )


def with_neutral_texts(
    companies: DataFrame, templates: dict[str, str] = NEUTRAL_TEXT_TEMPLATES
) -> DataFrame:
    """Populate the text columns from templates. Expects the output of ``with_numeric_features``."""
    template_values = {
        "name": first_non_blank_or_unknown(NAME),
        "sector": first_non_blank_or_unknown("sector"),
        "place": first_non_blank_or_unknown("location", "region"),
        "age": format_integer("company_age_years"),
        **{column: format_integer(column) for column in SOURCE_NUMERIC_COLUMNS},
    }
    return with_columns(
        companies,
        **{
            column: template(text, template_values)
            for column, text in templates.items()
        },
    )


def with_region(raw: DataFrame, state_regions: Lookup = STATE_REGIONS) -> DataFrame:
    """Infer missing regions from the free-text location, recording each value's origin in ``region_source``."""
    normalized = with_columns(
        raw,
        region=first_non_blank_or_unknown("region"),
        _place=f"lower({first_non_blank_or_unknown('location')})",
    )
    last_segment = trim_whitespace("substring_index(_place, ',', -1)")
    state_key = f"""CASE
        WHEN region != 'unknown' THEN NULL
        WHEN contains(_place, ',') THEN {last_segment}
        ELSE {last_word("_place")}
    END"""
    resolved = with_columns(
        with_lookup(normalized, "_state_region", state_key, state_regions, "string"),
        region="IF(region != 'unknown', region, coalesce(_state_region, _place))",
        region_source="""CASE
            WHEN region != 'unknown' THEN 'state'
            WHEN _place = 'unknown' THEN 'none'
            WHEN _state_region IS NOT NULL THEN 'location_state'
            ELSE 'location_text'
        END""",
    )
    return resolved.drop("_place", "_state_region")


def build_model_input(
    raw: DataFrame,
    state_regions: Lookup = STATE_REGIONS,
    *,
    drop_stage: str = "false",
    as_of_year: int = AS_OF_YEAR,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build model input from labelled raw rows: the row key, the 40 model columns and the ``keep`` columns.

    All other columns are dropped so that label-defining columns and raw text cannot leak into a model.
    ``stage`` is set to null where the SQL condition ``drop_stage`` is true.
    """
    derived = with_region(
        with_neutral_texts(with_numeric_features(raw, as_of_year)), state_regions
    )
    cleaned = with_columns(
        derived,
        stage=f"IF({drop_stage}, NULL, {first_non_blank_or_unknown('stage')})",
        **{
            column: first_non_blank_or_unknown(column)
            for column in (NAME, "sector", "business_model")
        },
    )
    return cleaned.selectExpr(*get_row_key(raw), *MODEL_COLUMNS, *keep)
