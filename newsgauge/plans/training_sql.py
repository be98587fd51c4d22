"""DuckDB reference queries for ``training`` results that need no optimizer or random sampling."""

from newsgauge.plans.shared_sql import (
    CLEANED_CTES,
    FITTED_WEIGHTS_CTES,
    WEIGHTS_CTE,
    build_vocabulary_cte,
    build_naive_bayes_cte,
    build_query,
    build_term_counts_cte,
)

NAIVE_BAYES_MODEL = build_query(
    FITTED_WEIGHTS_CTES, build_naive_bayes_cte(), "FROM bayes"
)

DOCUMENT_SCORES = build_query(
    """
texts AS (
    SELECT coalesce(toxic, -1) AS label, doc_id, text AS raw
    FROM documents LEFT JOIN labels USING (doc_id))""",
    CLEANED_CTES,
    build_term_counts_cte(),
    "training AS (FROM corpus WHERE label IN (0, 1))",
    build_vocabulary_cte("training"),
    WEIGHTS_CTE,
    build_naive_bayes_cte("training"),
    """
margins AS (
    SELECT doc_id, label IN (0, 1) AND clean_text <> '' AS trained,
           (FROM prior) + coalesce(product, 0) AS margin
    FROM cleaned LEFT JOIN (SELECT doc_id, sum(weight * coef) AS product
                            FROM weights JOIN bayes USING (term) GROUP BY ALL) USING (doc_id))""",
    "SELECT *, 1 / (1 + exp(-margin)) AS probability, (margin > 0)::INT AS predicted FROM margins",
)

# ``unseen`` is the log probability of a term absent from a subject; observed terms add ``lift``.
PREDICTED_SUBJECTS = build_query(
    FITTED_WEIGHTS_CTES,
    """
members AS (
    SELECT label, doc_id, trim(lower(subject), ' ') AS section
    FROM corpus JOIN articles USING (label, doc_id) WHERE section <> ''),
sums AS (
    SELECT section, term, sum(weight) AS total
    FROM members JOIN weights USING (label, doc_id) GROUP BY ALL),
sections AS (
    SELECT section, ln(n / sum(n) OVER ()) AS prior,
           -ln(coalesce(mass, 0) / 0.1 + (SELECT greatest(count(*), 1) FROM vocabulary)) AS unseen
    FROM (SELECT section, count(*) AS n FROM members GROUP BY ALL)
    LEFT JOIN (SELECT section, sum(total) AS mass FROM sums GROUP BY ALL) USING (section)),
lifts AS (
    SELECT label, doc_id, section, sum(weight * ln(1 + total / 0.1)) AS lift
    FROM weights JOIN sums USING (term) GROUP BY ALL),
choices AS (
    SELECT *, unnest((SELECT list(section) FROM sections)) AS section
    FROM (SELECT label, doc_id, coalesce(sum(weight), 0) AS weight_sum
          FROM corpus LEFT JOIN weights USING (label, doc_id) GROUP BY ALL)),
gaps AS (
    SELECT *, score - max(score) OVER (PARTITION BY label, doc_id) AS gap
    FROM (SELECT label, doc_id, section, prior + weight_sum * unseen + coalesce(lift, 0) AS score
          FROM choices JOIN sections USING (section)
          LEFT JOIN lifts USING (label, doc_id, section)))""",
    """
SELECT label, doc_id, min(section) FILTER (gap >= -1e-9) AS predicted_subject,
       arg_min(exp(gap), section) FILTER (gap >= -1e-9) / sum(exp(gap)) AS probability
FROM corpus LEFT JOIN gaps USING (label, doc_id) GROUP BY ALL""",
)
