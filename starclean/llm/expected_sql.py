"""DuckDB reference implementations of the corpus queries, for tests on small tables."""

_LOWERCASE_TEXT = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_WORD = r"[^\x20\x09-\x0D]+"
_TERM = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_DOCUMENT_WINDOW = "WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)"


def _words_sql(text_expr: str, pattern: str) -> str:
    """Build SQL for one row per ``word``, with its 0-based ``place`` and the text's ``n_words``."""
    return f"""
        SELECT doc_id, unnest(found) AS word, unnest(range(len(found))) AS place,
               len(found) AS n_words
        FROM (SELECT doc_id, regexp_extract_all({text_expr}, '{pattern}') AS found FROM documents)
    """


def _ngram_sql(n: int) -> str:
    """Build SQL for the n-gram starting at each word, truncated at the end of the document."""
    lead_exprs = ", ".join(f"lead(word, {offset}) OVER in_text" for offset in range(n))
    return f"concat_ws(' ', {lead_exprs})"


JACCARD_GROUPS = f"""
    WITH RECURSIVE shingles AS (
        SELECT DISTINCT doc_id, {_ngram_sql(5)} AS shingle
        FROM ({_words_sql(_LOWERCASE_TEXT, _WORD)}) {_DOCUMENT_WINDOW}
        QUALIFY place <= greatest(n_words - 5, 0)
    ), sized AS MATERIALIZED (
        SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
    ), links AS MATERIALIZED (
        SELECT one.doc_id AS source, other.doc_id AS target
        FROM sized one JOIN sized other USING (shingle)
        GROUP BY one.doc_id, other.doc_id, one.size, other.size
        HAVING 100 * count(*) >= 80 * (one.size + other.size - count(*))
    ), reached(doc_id, origin) AS (
        SELECT doc_id, doc_id FROM documents
        UNION
        SELECT target, origin FROM reached JOIN links ON source = doc_id
    )
    SELECT doc_id, coalesce(size, 0) AS n_shingles, min(origin) AS component_id
    FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id)
    GROUP BY ALL
"""

# The license report columns that cover the three most common license names.
LICENSE_NAME_POSITIONS = f"""
    WITH named AS (
        SELECT doc_id, place, CASE
            WHEN {_ngram_sql(2)} IN ('mit license', 'apache license') THEN word
            WHEN {_ngram_sql(3)} = 'general public license' THEN 'gpl'
        END AS name
        FROM ({_words_sql(_LOWERCASE_TEXT, _TERM)}) {_DOCUMENT_WINDOW}
    )
    SELECT doc_id, count(place) AS n_words, count(name) AS n_base,
           min(place) FILTER (name IS NOT NULL) AS first_word,
           max(place) FILTER (name IS NOT NULL) AS last_word,
           coalesce(string_agg(DISTINCT name, ',' ORDER BY name), '') AS base_labels
    FROM documents LEFT JOIN named USING (doc_id)
    GROUP BY doc_id
"""
