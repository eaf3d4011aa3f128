"""DuckDB SQL for the expected results of the text and embedding queries."""

from outcomelens.queries.shared_sql import WHITESPACE_PATTERN, finite_or_null, trim
from outcomelens.schema import NAME, TEXT_COLUMNS

_CONCATENATED_TEXT = "concat(description, ' ', founder_bios, ' ', recent_update)"

COMBINED_TEXTS = f"""
SELECT profile_id, {trim(_CONCATENATED_TEXT)} AS serving_text,
    regexp_replace(serving_text, '{WHITESPACE_PATTERN}+', ' ', 'g') AS collapsed_text,
    {trim(f"concat_ws(' ', {', '.join(TEXT_COLUMNS)})")} AS skip_null_text
FROM startup_profiles"""


def with_token_vectors(source_table: str, key_column: str) -> str:
    """Return SQL that adds ``known_tokens`` and the double-precision text embedding ``unit_vector`` to each row."""
    return f"""
        WITH words AS (SELECT {key_column}, unnest(regexp_split_to_array(lower({_CONCATENATED_TEXT}), '[^a-z0-9]+')) AS token
            FROM {source_table}),
        elements AS (SELECT token, unnest(range(1, 385)) AS i, embedding FROM token_vectors WHERE token <> ''),
        sums AS (
            SELECT {key_column}, i, count(*) AS uses, sum(e) AS total
            FROM words JOIN (SELECT token, i, coalesce({finite_or_null("embedding[i]")}, 0)::DOUBLE AS e
                FROM elements) USING (token)
            GROUP BY {key_column}, i),
        vectors AS (
            SELECT {key_column}, max(uses) AS uses, list(total ORDER BY i) AS totals, sqrt(sum(total * total)) AS norm
            FROM sums GROUP BY {key_column})
        SELECT s.*, coalesce(uses, 0)::INT AS known_tokens,
            if(norm > 0, [t / norm FOR t IN totals], repeat([0::DOUBLE], 384)) AS unit_vector
        FROM {source_table} s LEFT JOIN vectors USING ({key_column})"""


ENCODED_PROFILES = f"""
SELECT profile_id, collapsed_text AS combined_text, known_tokens, unit_vector::FLOAT[] AS embedding
FROM ({with_token_vectors("startup_profiles", "profile_id")}) JOIN ({COMBINED_TEXTS}) USING (profile_id)"""

WIDE_VECTORS = f"""
SELECT profile_id, {", ".join(f"embedding[{i + 1}] AS emb_{i}" for i in range(384))} FROM profile_vectors"""

VECTOR_STATES = f"""
SELECT profile_id, {NAME}, vector_state, repaired AS embedding,
    sqrt(list_sum([e::DOUBLE * e FOR e IN repaired])) AS vector_length
FROM (
    SELECT profile_id, {NAME},
        CASE WHEN p.profile_id IS NULL THEN 'orphan' WHEN embedding IS NULL THEN 'absent'
             WHEN len(embedding) <> 384 THEN 'wrong_length'
                 WHEN len([e FOR e IN embedding IF isfinite(e)]) < 384 THEN 'damaged'
             WHEN len([e FOR e IN embedding IF e <> 0]) = 0 THEN 'zero' ELSE 'ok' END AS vector_state,
        [coalesce({finite_or_null("e")}, 0)::FLOAT FOR e IN list_resize(coalesce(embedding, []), 384)] AS repaired
    FROM startup_profiles p FULL JOIN profile_vectors USING (profile_id))"""
