"""Convert log-odds to probabilities, labels and risk bands."""

from outcomelens.functions.sql import double, string_literals

DECISION_THRESHOLD = 0.5
MEDIUM_RISK_THRESHOLD = 0.40
HIGH_RISK_THRESHOLD = 0.70
RISK_BANDS = ("low", "medium", "high")


def probability(log_odds: str) -> str:
    """Apply the logistic function. Extreme log-odds saturate to exactly 0 or 1."""
    return f"(1D / (1D + exp(-({log_odds}))))"


def predicted_label(score: str, cutoff: float = DECISION_THRESHOLD) -> str:
    """Return 1 if the score exceeds the cutoff, otherwise 0."""
    return f"int({score} > {double(cutoff)})"


def predicted_outcome(label: str) -> str:
    """Map a predicted label to its outcome name."""
    return f"IF({label} = 1, 'fail_within_24_months', 'survive_24_months')"


def risk_band(failure_probability: str) -> str:
    """Bucket a probability into 'low', 'medium' or 'high' using inclusive lower bounds; null stays null."""
    return f"""CASE
        WHEN {failure_probability} >= {double(HIGH_RISK_THRESHOLD)} THEN 'high'
        WHEN {failure_probability} >= {double(MEDIUM_RISK_THRESHOLD)} THEN 'medium'
        WHEN {failure_probability} IS NOT NULL THEN 'low'
    END"""


def risk_band_ordinal(band: str) -> str:
    """Return the band's 1-based ordinal, in order of increasing risk."""
    return f"array_position(array({string_literals(RISK_BANDS)}), {band})"
