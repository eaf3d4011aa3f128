"""Column aliases, keywords and lookups for normalizing raw company data. Jobs can override the lookups."""

# Accepted raw names for each canonical column, in priority order.
# Status is deliberately not an alias for stage because it defines the label.
COLUMN_ALIASES = {
    "startup_name": ("startup_name", "name", "company_name"),
    "sector": ("sector", "category_code", "market"),
    "region": ("region", "state", "state_code"),
    "stage": ("stage", "funding_round_code"),
}

# Source columns for the label, in priority order: status strings, then 0/1 flags.
STATUS_COLUMNS = ("status", "outcome", "company_status", "operating_status")
LABEL_COLUMNS = (*STATUS_COLUMNS, "is_closed", "closed")

# Label for each status: 1 for failed companies, 0 for those that are active or have exited.
STATUS_LABELS = {
    **dict.fromkeys(
        ("closed", "failed", "shutdown", "shut down", "dead", "inactive", "bankrupt"), 1
    ),
    **dict.fromkeys(
        ("operating", "active", "acquired", "ipo", "public", "running", "live"), 0
    ),
}

# Stage values that describe an outcome rather than a funding stage.
OUTCOME_STAGES = ("acquired", "closed", "failed", "ipo", "operating")

# Keywords that indicate target leakage in free text.
LEAKAGE_WORDS = ("acquired", "closed", "failed", "bankrupt", "ipo", "shutdown")

# US state abbreviations by region.
_REGION_STATES = {
    "northeast": "ny ma nj pa ct ri vt nh me",
    "southeast": "fl ga nc sc va wv md de dc al ms tn ky la ar",
    "midwest": "il in oh mi wi mn ia mo nd sd ne ks",
    "southwest": "tx az nm ok",
    "west": "ca wa or co ut nv id mt wy ak hi",
}
STATE_REGIONS = {
    state: region
    for region, states in _REGION_STATES.items()
    for state in states.split()
}

# Strings treated as null in raw CSV files.
NULL_MARKERS = ("", "NA", "N/A", "n/a", "NaN", "nan", "null", "NULL", "None")
