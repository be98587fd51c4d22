"""DuckDB reference queries for ``serving``, evaluated against the saved release."""

from newsgauge.plans.shared_sql import RELEASE_CTES, SUBMISSION_TEXTS_CTES, build_query

SCORED_SUBMISSIONS_CTES = f"""{SUBMISSION_TEXTS_CTES},{RELEASE_CTES},
judged AS (FROM sent JOIN scores ON doc_id = submission_id WHERE model = 'Linear SVM')"""

VERDICTS = build_query(
    SCORED_SUBMISSIONS_CTES,
    "SELECT submission_id, margin, predicted, verdict, confidence FROM judged",
)

SUBMISSION_WEIGHTS = build_query(
    SCORED_SUBMISSIONS_CTES, "SELECT doc_id AS submission_id, term, weight FROM weights"
)

TOP_CONTRIBUTIONS = build_query(
    SCORED_SUBMISSIONS_CTES,
    """
SELECT doc_id AS submission_id, (row_number() OVER largest)::INT AS rank, term,
       weight * coef AS contribution
FROM weights JOIN saved_coefficients USING (term) WHERE model = 'Linear SVM' AND coef <> 0
WINDOW largest AS (PARTITION BY doc_id ORDER BY round(abs(weight * coef), 9) DESC, term)
QUALIFY rank <= 5""",
)

MODEL_AGREEMENT = build_query(
    SCORED_SUBMISSIONS_CTES,
    """
SELECT a.model AS model_a, b.model AS model_b,
       count(*) FILTER (a.predicted + b.predicted = 0) AS both_fake,
       count(*) FILTER (a.predicted + b.predicted = 2) AS both_real,
       count(*) FILTER (a.predicted > b.predicted) AS only_a_real,
       count(*) FILTER (a.predicted < b.predicted) AS only_b_real,
       (both_fake + both_real) / count(*) AS agreement
FROM scores a JOIN scores b ON a.doc_id = b.doc_id AND a.model < b.model
GROUP BY model_a, model_b""",
)

OUTLET_VERDICTS = build_query(
    SCORED_SUBMISSIONS_CTES,
    """
SELECT lower(outlet) AS outlet, count(*) AS submitted,
       count(*) FILTER (verdict = 'FAKE') AS judged_fake, judged_fake / submitted AS fake_share,
       avg(confidence) AS mean_confidence
FROM judged GROUP BY 1""",
)

DAILY_COVERAGE = build_query(
    SCORED_SUBMISSIONS_CTES,
    """
SELECT sent_day, count(DISTINCT submission_id) AS submitted,
       submitted - count(DISTINCT submission_id) FILTER (idf IS NOT NULL) AS without_known_term,
       coalesce(sum(tf), 0)::BIGINT AS occurrences,
       coalesce(sum(tf) FILTER (idf IS NOT NULL), 0)::BIGINT AS known_occurrences,
       known_occurrences / nullif(occurrences, 0) AS coverage
FROM sent LEFT JOIN counts ON doc_id = submission_id LEFT JOIN vocabulary USING (term)
GROUP BY sent_day""",
)
