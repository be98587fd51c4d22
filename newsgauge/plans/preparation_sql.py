"""DuckDB reference queries for the ``preparation`` jobs."""

from newsgauge.functions.csv_text import MISSING_MARKERS
from newsgauge.plans.shared_sql import (
    ARTICLE_TEXTS_CTES,
    CLEANED_CTES,
    CORPUS_CTES,
    TOKENIZED_CTES,
    build_query,
)

# Only valid for well-formed CSV quoting: every quote is assumed to open or close a quoted section.
DELIVERED_CTES = rf"""
lines AS (
    SELECT file_id, unnest(found) AS line, generate_subscripts(found, 1) AS line_no
    FROM (SELECT file_id, regexp_extract_all(
                     regexp_replace(csv_text, '^\x{{FEFF}}', ''), '("[^"]*"|[^"\n])+\n?') AS found
          FROM article_files)),
parsed AS (
    SELECT file_id, line_no = min(line_no) OVER (PARTITION BY file_id) AS is_header,
           [if(cell LIKE '"%', replace(cell[2:-3], '""', '"'), left(cell, -1))
            FOR cell IN regexp_extract_all(
                regexp_replace(line, '\r?\n$', '') || ',', '("[^"]*"|[^",])*,')] AS cells
    FROM lines WHERE line <> chr(13) || chr(10)),
files AS (
    SELECT file_id, (file_name = 'True.csv')::INT AS label, cells AS header,
           CASE WHEN file_name NOT IN ('Fake.csv', 'True.csv') THEN 'unknown_name'
                WHEN cells IS NULL THEN 'empty'
                WHEN NOT list_has_all(cells, ['title', 'text']) THEN 'missing_column'
                ELSE 'ok' END AS status
    FROM article_files LEFT JOIN (FROM parsed WHERE is_header) USING (file_id)),
records AS (
    SELECT files.*, len(cells) - len(header) AS surplus,
           [if(list_contains({list(MISSING_MARKERS)}, cell), NULL, cell) FOR cell IN cells] AS cell
    FROM files LEFT JOIN (FROM parsed WHERE NOT is_header) USING (file_id)),
delivered AS (
    SELECT file_id, label, cell[list_position(header, 'title')] AS title,
           cell[list_position(header, 'text')] AS text,
           cell[list_position(header, 'subject')] AS subject,
           cell[list_position(header, 'published')] AS published
    FROM records WHERE status = 'ok' AND surplus <= 0)"""

DELIVERED_ARTICLES = build_query(DELIVERED_CTES, "FROM delivered")

FILE_REPORT = build_query(
    DELIVERED_CTES,
    """
SELECT file_id, status, count(surplus) AS records, count(*) FILTER (surplus < 0) AS short_records,
       count(*) FILTER (surplus > 0) AS long_records,
       count(*) FILTER (status = 'ok' AND surplus <= 0) AS accepted
FROM records GROUP BY ALL""",
)

NORMALIZED_TEXT = build_query(
    ARTICLE_TEXTS_CTES,
    TOKENIZED_CTES,
    """
SELECT label, doc_id, coalesce(array_to_string(runs, ' '), '') AS normalized,
       len(runs)::INT AS words
FROM stripped""",
)

CLEANING_TRACE = build_query(
    CORPUS_CTES,
    """
SELECT label, doc_id, lowered, without_urls, without_tags,
       coalesce(array_to_string(runs, ' '), '') AS letters, clean_text
FROM stripped JOIN cleaned USING (label, doc_id)""",
)

TOKEN_LEMMAS = build_query(CORPUS_CTES, "FROM lemmas")

CLEANING_LOSSES = build_query(
    CORPUS_CTES,
    """
SELECT label, count(DISTINCT doc_id) AS articles,
       count(DISTINCT doc_id) FILTER (is_empty) AS emptied, count(token) AS tokens,
       count(*) FILTER (length(token) < 3) AS short_tokens,
       count(*) FILTER (length(token) >= 3 AND lemma IS NULL) AS stop_tokens,
       count(lemma) AS kept_tokens, count(*) FILTER (lemma <> token) AS changed_tokens
FROM (SELECT label, doc_id, clean_text = '' AS is_empty FROM cleaned)
LEFT JOIN tokens USING (label, doc_id) LEFT JOIN lemmas USING (token)
GROUP BY label""",
)

CLEANED_PAGES = build_query(
    "texts AS (SELECT 0 AS label, page_id AS doc_id, html AS raw FROM pages)",
    CLEANED_CTES,
    """
SELECT doc_id AS page_id, clean_text, len(regexp_extract_all(clean_text, '[^ ]+'))::INT AS tokens
FROM cleaned""",
)

CLEANED_CORPUS = build_query(CORPUS_CTES, "FROM corpus")
