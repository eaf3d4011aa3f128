"""Rule-based reason codes for a score: risk factors, positive signals and recommendations."""

from collections.abc import Sequence
from string import Formatter
from typing import NamedTuple

from pyspark.sql import DataFrame

from outcomelens.functions.numbers import finite_or
from outcomelens.functions.sql import constant, string, with_columns
from outcomelens.operators.labels import IS_LABELLED
from outcomelens.schema import (
    CATEGORICAL_COLUMNS,
    FLAG_COLUMNS,
    NUMERIC_COLUMNS,
    TARGET,
)

MAX_REASONS = 4


class Rule(NamedTuple):
    """A reason code with its SQL condition and message.

    ``{field}`` expands to a number (0 if missing), a boolean flag or a lowercase category.
    """

    code: str
    condition: str
    sentence: str


# Rules are listed in the order in which they are reported.
RISK_RULES = (
    Rule("no_funding", "{funding_total_usd} <= 0", "No money raised is on file."),
    Rule(
        "low_funding",
        "{funding_total_usd} > 0 AND {funding_total_usd} < 500000",
        "Less than USD 500,000 was raised.",
    ),
    Rule("no_rounds", "{funding_rounds} <= 0", "No financing has been completed."),
    Rule("no_milestones", "{milestones} <= 0", "There is no milestone to point to."),
    Rule(
        "slow_milestones",
        "{milestones_per_year} < 0.5D AND {company_age_years} >= 3",
        "Milestones come less often than every second year.",
    ),
    Rule(
        "few_relationships",
        "{relationships} < 3",
        "Fewer than three relationships are known.",
    ),
    Rule(
        "few_participants",
        "{avg_participants} < 1.5D AND {funding_rounds} > 0",
        "Financing has mostly rested on a single investor.",
    ),
    Rule(
        "late_first_funding",
        "{years_to_first_funding} > 3",
        "The first money came more than three years in.",
    ),
    Rule(
        "old_stalled",
        "{company_age_years} >= 8 AND {milestones} <= 1",
        "Eight or more years have brought one milestone at most.",
    ),
    Rule("no_vc", "NOT {has_vc}", "No venture fund has invested."),
    Rule(
        "early_thin",
        "{stage} = 'pre_seed' AND {funding_total_usd} < 250000",
        "It is still pre-seed, with less than USD 250,000.",
    ),
    Rule(
        "stage_ahead",
        "{stage} IN ('series_a', 'series_b') AND {milestones} < 2",
        "Its stage has run ahead of what it has delivered.",
    ),
    Rule(
        "biotech_thin",
        "{sector} = 'biotech' AND {funding_total_usd} < 1000000",
        "Less than USD 1 million does not go far in biotech.",
    ),
    Rule(
        "fast_sector_idle",
        "{sector} IN ('software', 'web', 'mobile') AND {milestones} = 0",
        "It has delivered nothing in a sector where rivals ship quickly.",
    ),
)
SIGNAL_RULES = (
    Rule(
        "large_funding",
        "{funding_total_usd} >= 10000000",
        "USD 10 million or more was raised.",
    ),
    Rule(
        "many_rounds",
        "{funding_rounds} >= 3",
        "Investors have put money in three times or more.",
    ),
    Rule(
        "many_milestones", "{milestones} >= 4", "Four or more milestones were reached."
    ),
    Rule(
        "fast_milestones",
        "{milestones_per_year} >= 1",
        "It reaches at least one milestone a year.",
    ),
    Rule(
        "strong_network",
        "{relationships} >= 10",
        "Ten or more relationships are known.",
    ),
    Rule(
        "broad_participation",
        "{avg_participants} >= 3",
        "Three or more investors usually join a financing.",
    ),
    Rule(
        "quick_first_funding",
        "{funding_rounds} > 0 AND {years_to_first_funding} <= 1",
        "The first money came within a year.",
    ),
    Rule("vc_backed", "{has_vc}", "A venture fund has invested."),
    Rule("angel_backed", "{has_angel}", "Business angels have invested."),
    Rule("round_a", "{has_rounda}", "A series A was completed."),
    Rule("round_b", "{has_roundb}", "A series B was completed."),
    Rule(
        "late_rounds", "{has_roundc} OR {has_roundd}", "A series C or D was completed."
    ),
    Rule("top500", "{is_top500}", "It is ranked among the top 500."),
)
RECOMMENDATION_RULES = (
    Rule(
        "raise_funds",
        "{funding_total_usd} <= 0",
        "Sound out investors and prepare a first raise.",
    ),
    Rule(
        "reach_milestones",
        "{milestones} <= 0",
        "Set a first measurable milestone and reach it.",
    ),
    Rule(
        "rethink_strategy",
        "{company_age_years} >= 8 AND {milestones} <= 1",
        "Find out why progress stalled, and change course.",
    ),
)
DEFAULT_RISK_RULE = Rule("balanced", "true", "None of the warning signs applies.")
DEFAULT_RECOMMENDATION_RULE = Rule(
    "keep_improving",
    "true",
    "Stay the course and keep adding customers, backers and milestones.",
)

_ALL_RULES = (
    *RISK_RULES,
    *SIGNAL_RULES,
    *RECOMMENDATION_RULES,
    DEFAULT_RISK_RULE,
    DEFAULT_RECOMMENDATION_RULE,
)
_USED_FIELDS = {
    field for rule in _ALL_RULES for _, field, _, _ in Formatter().parse(rule.condition)
}
REASON_MESSAGES = {rule.code: rule.sentence for rule in _ALL_RULES}
RULE_NUMERIC_COLUMNS = tuple(
    field for field in NUMERIC_COLUMNS if field in _USED_FIELDS
)
RULE_CATEGORICAL_COLUMNS = tuple(
    field for field in CATEGORICAL_COLUMNS if field in _USED_FIELDS
)

_FIELD_EXPRESSIONS = {
    **{field: finite_or(field, "0D") for field in RULE_NUMERIC_COLUMNS},
    **{
        field: f"coalesce({field} >= 1 AND {field} < 2, false)"
        for field in FLAG_COLUMNS
    },
    **{field: f"lower({field})" for field in RULE_CATEGORICAL_COLUMNS},
}


def with_reasons(companies: DataFrame, limit: int = MAX_REASONS) -> DataFrame:
    """Add the first ``limit`` matching codes per reason type, plus the total risk and signal counts."""
    matched = with_columns(
        companies,
        _risks=_matching_codes_sql(RISK_RULES),
        _signals=_matching_codes_sql(SIGNAL_RULES),
        _advice=_matching_codes_sql(RECOMMENDATION_RULES),
    )
    return with_columns(
        matched,
        top_risk_factors=f"IF(size(_risks) = 0, array({string(DEFAULT_RISK_RULE.code)}), slice(_risks, 1, {limit}))",
        risk_count="size(_risks)",
        positive_signals=f"slice(_signals, 1, {limit})",
        signal_count="size(_signals)",
        recommendations=f"IF(size(_advice) = 0, array({string(DEFAULT_RECOMMENDATION_RULE.code)}), slice(_advice, 1, {limit}))",
    ).drop("_risks", "_signals", "_advice")


def reason_messages_sql(codes: str) -> str:
    """Return SQL that maps an array of reason codes to their messages."""
    return f"transform({codes}, code -> {constant(REASON_MESSAGES, 'map<string, string>')}[code])"


def compute_rule_outcomes(
    companies: DataFrame, rules: Sequence[Rule] = RISK_RULES
) -> DataFrame:
    """Return the number of labelled companies matching each rule and their failure rate."""
    outcomes = ", ".join(
        f"""named_struct(
            'rule_code', {string(rule.code)},
            'hit_count', count_if({_rule_condition_sql(rule)}),
            'failure_rate', avg(IF({_rule_condition_sql(rule)}, {TARGET}, NULL)))"""
        for rule in rules
    )
    return (
        companies.filter(IS_LABELLED)
        .selectExpr(f"array({outcomes}) AS outcomes")
        .selectExpr("inline(outcomes)")
    )


def _rule_condition_sql(rule: Rule) -> str:
    return rule.condition.format_map(_FIELD_EXPRESSIONS)


def _matching_codes_sql(rules: Sequence[Rule]) -> str:
    codes = ", ".join(
        f"IF({_rule_condition_sql(rule)}, {string(rule.code)}, '')" for rule in rules
    )
    return f"array_remove(array({codes}), '')"
