"""DataFrame transformations for preparing, profiling, enriching and evaluating company data."""
