"""DuckDB reference queries for the ``features`` jobs."""

from newsgauge.plans.shared_sql import (
    CORPUS_CTES,
    CORPUS_TERMS_CTES,
    FITTED_WEIGHTS_CTES,
    build_vocabulary_cte,
    build_query,
    build_term_counts_cte,
)

TERM_COUNTS = build_query(CORPUS_TERMS_CTES, "FROM counts")

VOCABULARY = build_query(CORPUS_TERMS_CTES, build_vocabulary_cte(), "FROM vocabulary")

TRIGRAM_VOCABULARY = build_query(
    CORPUS_CTES,
    build_term_counts_cte(max_words=3),
    build_vocabulary_cte(max_terms=100_000),
    "FROM vocabulary",
)

# DuckDB has no NFKD normalization, so this is only valid for texts without compatibility
# characters such as ligatures.
RAW_TEXT_VOCABULARY = build_query(
    """
cleaned AS (SELECT 0 AS label, doc_id, strip_accents(lower(text)) AS clean_text FROM documents)""",
    build_term_counts_cte(),
    build_vocabulary_cte("cleaned"),
    "FROM vocabulary",
)

VOCABULARY_DRIFT = build_query(
    CORPUS_TERMS_CTES,
    build_vocabulary_cte(),
    """
SELECT term,
       CASE WHEN saved.idf IS NULL THEN 'added' WHEN fitted.idf IS NULL THEN 'dropped'
            ELSE 'kept' END AS status,
       saved.idf AS old_idf, fitted.idf AS new_idf, count(tf) AS df
FROM saved_vocabulary saved FULL JOIN vocabulary fitted USING (term) LEFT JOIN counts USING (term)
GROUP BY ALL""",
)

TFIDF_WEIGHTS = build_query(FITTED_WEIGHTS_CTES, "FROM weights")

SPARSE_ROWS = build_query(
    FITTED_WEIGHTS_CTES,
    """
SELECT label, doc_id, (SELECT count(*)::INT FROM vocabulary) AS width,
       coalesce(list(term_id ORDER BY term_id) FILTER (term_id IS NOT NULL), []) AS term_ids,
       count(term_id)::INT AS nonzeros, coalesce(sum(weight), 0) AS weight_sum
FROM corpus LEFT JOIN (weights JOIN vocabulary USING (term)) USING (label, doc_id)
GROUP BY label, doc_id""",
)
