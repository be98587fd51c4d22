"""DuckDB reference queries for the ``evaluation`` jobs."""

from newsgauge.plans.shared_sql import (
    ARTICLE_TEXTS_CTES,
    ARTICLES_CTE,
    RELEASE_CTES,
    SUMMARY_CTES,
    build_query,
)

_SCORED_CTES = f"""{ARTICLE_TEXTS_CTES},{RELEASE_CTES},
usable AS (FROM scores WHERE clean_text <> '')"""

_ERROR_COUNTS = """count(*) AS articles, count(*) FILTER (label > predicted) AS real_as_fake,
       count(*) FILTER (label < predicted) AS fake_as_real, real_as_fake + fake_as_real AS errors,
       errors / count(*) AS error_rate"""

DECISION_SCORES = build_query(
    _SCORED_CTES,
    """
SELECT model, label, doc_id, margin,
       if(model = 'Naive Bayes', 1 / (1 + exp(-margin)), margin) AS score, predicted
FROM usable""",
)

SAVED_MODEL_SUMMARY = build_query(
    _SCORED_CTES,
    "models AS (SELECT model FROM saved_models)",
    SUMMARY_CTES,
    "FROM summary",
)

ERROR_LIST = build_query(
    _SCORED_CTES,
    """
SELECT label, doc_id, clean_text, predicted, label AS actual, verdict AS pred_label,
       if(label = 1, 'REAL', 'FAKE') AS true_label
FROM usable WHERE model = 'Linear SVM' AND predicted <> label""",
)

ERRORS_BY_MODEL = build_query(
    _SCORED_CTES, f"SELECT model, {_ERROR_COUNTS} FROM usable GROUP BY model"
)

ERRORS_BY_SUBJECT = build_query(
    _SCORED_CTES,
    f"""
SELECT subject, {_ERROR_COUNTS}
FROM usable JOIN articles USING (label, doc_id) WHERE model = 'Linear SVM' GROUP BY subject""",
)

CONFIDENT_ERRORS = build_query(
    _SCORED_CTES,
    """
SELECT model, label, (row_number() OVER surest)::INT AS rank, doc_id, margin, title,
       left(clean_text, 140) AS snippet
FROM usable JOIN articles USING (label, doc_id) WHERE predicted <> label
WINDOW surest AS (PARTITION BY model, label ORDER BY round(abs(margin), 9) DESC, doc_id)
QUALIFY rank <= 5""",
)

# Texts with the dateline removed are scored under labels 2 and 3 (the original label + 2).
DATELINE_EFFECT = build_query(
    ARTICLES_CTE,
    r"""
bodies AS (
    SELECT *, regexp_replace(text, '^[^()\n]{0,60}\([^()\n]{1,30}\) - ', '') AS body FROM articles),
texts AS (
    SELECT label, doc_id, text_full AS raw FROM bodies
    UNION ALL SELECT label + 2, doc_id, concat(title, ' ', body) FROM bodies)""",
    RELEASE_CTES,
    """
SELECT model, label, count(*) AS articles, count(*) FILTER (body <> text) AS with_dateline,
       count(*) FILTER (predicted = label) AS correct_before,
       count(*) FILTER (later = label) AS correct_after,
       count(*) FILTER (later <> predicted) AS flipped
FROM scores JOIN bodies USING (label, doc_id)
JOIN (SELECT model, label - 2 AS label, doc_id, predicted AS later FROM scores)
    USING (model, label, doc_id)
WHERE clean_text <> '' GROUP BY ALL""",
)

TERM_IMPORTANCE = build_query(
    _SCORED_CTES,
    """
means AS (
    SELECT term, (SELECT count(*) FROM corpus) AS n, count(weight) AS holders,
           coalesce(sum(weight), 0) / (SELECT count(*) FROM corpus) AS mean_weight
    FROM vocabulary LEFT JOIN weights USING (term) GROUP BY term),
deviations AS (
    SELECT term, mean_weight, unnest((SELECT list(model) FROM saved_models)) AS model,
           (coalesce(present, 0) + (n - holders) * mean_weight) / n AS deviation
    FROM (SELECT means.*, sum(abs(weight - mean_weight)) AS present
          FROM means LEFT JOIN weights USING (term) GROUP BY ALL)),
bases AS (SELECT model, avg(margin) AS base_margin FROM usable GROUP BY model)""",
    """
SELECT model, term, mean_weight, abs(coalesce(coef, 0)) * deviation AS importance, base_margin,
       (row_number() OVER (PARTITION BY model ORDER BY round(importance, 9) DESC, term))::INT
           AS rank
FROM deviations JOIN bases USING (model) LEFT JOIN saved_coefficients USING (model, term)""",
)
