"""DuckDB SQL equivalents of corpus queries that do not depend on a fitted model."""

from string import ascii_lowercase, ascii_uppercase

_LOWERCASE_TEXT = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)
_NON_SPACE_WORDS = rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x20\x09-\x0D]+')"
_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)


def _windows(length: str) -> str:
    """Build SQL for all n-grams of ``words`` with the given length, as space-separated strings."""
    return f"[array_to_string(words[i:i + {length} - 1], ' ') FOR i IN range(1, len(words) - {length} + 2)]"


SIMILARITY_COMPONENTS = f"""
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id, unnest({_windows("least(3, len(words))")}) AS shingle
    FROM (SELECT doc_id, {_NON_SPACE_WORDS} AS words FROM documents) WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
links AS (
    SELECT one, other
    FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
          FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL)
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 90 * (a.n_shingles + b.n_shingles - shared)),
reached AS (
    SELECT doc_id, doc_id AS one FROM documents UNION SELECT doc_id, other FROM reached JOIN links USING (one))
SELECT doc_id, n_shingles, min(one) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL"""

BENCHMARK_OVERLAP = f"""
WITH texts AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents),
items AS (
    SELECT item_id::VARCHAR AS item, words, least(10, len(words)) AS width
    FROM (SELECT item_id, {_ALPHANUMERIC_WORDS} AS words FROM benchmark) WHERE len(words) > 0),
hits AS (
    SELECT doc_id, item, unnest(range(place, place + width)) AS word_no
    FROM (SELECT doc_id, unnest({_windows("width")}) AS passage, unnest(range(len(words) - width + 1)) AS place
          FROM texts, (SELECT DISTINCT width FROM items))
    JOIN (SELECT item, width, unnest({_windows("width")}) AS passage FROM items) USING (passage))
SELECT doc_id, len(words) AS n_words, count(DISTINCT word_no) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id) GROUP BY doc_id, n_words"""
