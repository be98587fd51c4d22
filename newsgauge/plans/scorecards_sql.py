"""DuckDB reference queries that give the exact expected results for ``scorecards``."""

from newsgauge.plans.shared_sql import (
    SUMMARY_CTES,
    build_roc_auc_cte,
    build_outcomes_cte,
    build_query,
)

_VALID_SCORES_CTE = """
usable AS (FROM holdout_scores WHERE label IN (0, 1) AND isfinite(margin))"""

_ROC_POINTS_CTE = """
points AS (
    SELECT model, margin AS threshold, (sum(sum(1 - label)) OVER falling)::BIGINT AS fp,
           (sum(sum(label)) OVER falling)::BIGINT AS tp
    FROM usable GROUP BY model, margin
    WINDOW falling AS (PARTITION BY model ORDER BY margin DESC))"""

BINARY_METRICS = build_query(
    _VALID_SCORES_CTE,
    build_outcomes_cte("model"),
    """
SELECT model, coalesce(outcomes.scored, 0) AS scored, n - coalesce(outcomes.scored, 0) AS skipped,
       coalesce(COLUMNS('^(accuracy|precision|recall|f1)$'), 0)
FROM (SELECT model, count(*) AS n FROM holdout_scores GROUP BY model)
LEFT JOIN outcomes USING (model)""",
)

CLASSIFICATION_REPORT = build_query(
    _VALID_SCORES_CTE,
    build_outcomes_cte("model"),
    """
classes AS (
    SELECT model, 'Real' AS entry, precision, recall, f1, tp + fn AS support FROM outcomes
    UNION ALL
    SELECT model, 'Fake', tn / greatest(tn + fn, 1), tn / greatest(tn + fp, 1),
           2 * tn / greatest(2 * tn + fp + fn, 1), tn + fp
    FROM outcomes)""",
    """
FROM classes
UNION ALL SELECT model, 'accuracy', NULL, NULL, accuracy, scored FROM outcomes
UNION ALL SELECT model, 'macro avg', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT
          FROM classes GROUP BY model
UNION ALL SELECT model, 'weighted avg', weighted_avg(precision, support),
                 weighted_avg(recall, support), weighted_avg(f1, support), sum(support)::BIGINT
          FROM classes GROUP BY model""",
)

CONFUSION_MATRIX = build_query(
    _VALID_SCORES_CTE,
    build_outcomes_cte("model"),
    """
SELECT model, unnest([0, 0, 1, 1]) AS actual, unnest([0, 1, 0, 1]) AS predicted,
       unnest([tn, fp, fn, tp]) AS articles
FROM outcomes""",
)

FOLD_SUMMARY = build_query(
    _VALID_SCORES_CTE,
    build_outcomes_cte("model, fold"),
    """
SELECT model, count(*)::INT AS folds, avg(f1) AS mean_f1, stddev_pop(f1) AS std_f1,
       min(f1) AS min_f1, max(f1) AS max_f1
FROM outcomes WHERE fold IS NOT NULL GROUP BY model""",
)

CONFIDENCE_BANDS = build_query(
    _VALID_SCORES_CTE,
    """
SELECT model, len([x FOR x IN [0.75, 1.5, 2.25, 3] IF x <= abs(margin)])::INT AS band,
       count(*) AS scored, count(*) FILTER ((margin > 0)::INT = label) AS correct,
       correct / scored AS accuracy, avg(least(abs(margin) / 3, 1)) AS mean_confidence
FROM usable GROUP BY model, band""",
)

ROC_CURVE = build_query(
    _VALID_SCORES_CTE,
    _ROC_POINTS_CTE,
    """
corners AS (
    (FROM points WINDOW falling AS (PARTITION BY model ORDER BY threshold DESC)
     QUALIFY coalesce(lag(fp) OVER falling + lead(fp) OVER falling <> 2 * fp
                      OR lag(tp) OVER falling + lead(tp) OVER falling <> 2 * tp, true))
    UNION ALL SELECT DISTINCT model, NULL, 0, 0 FROM points)""",
    """
SELECT model, row_number() OVER (PARTITION BY model ORDER BY fp + tp) - 1 AS point_no, threshold,
       fp, tp, fp / nullif(max(fp) OVER (PARTITION BY model), 0) AS fpr,
       tp / nullif(max(tp) OVER (PARTITION BY model), 0) AS tpr
FROM corners""",
)

ROC_AREAS = build_query(_VALID_SCORES_CTE, build_roc_auc_cte(), "FROM areas")

BEST_THRESHOLD = build_query(
    _VALID_SCORES_CTE,
    _ROC_POINTS_CTE,
    build_outcomes_cte("model"),
    """
cuts AS (
    SELECT model, threshold, tp, fp, positives - tp AS fn, 2 * tp / (tp + fp + positives) AS f1,
           default_f1
    FROM points
    JOIN (SELECT model, tp + fn AS positives, f1 AS default_f1 FROM outcomes) USING (model))""",
    "FROM cuts QUALIFY row_number() OVER (PARTITION BY model ORDER BY f1 DESC, threshold DESC) = 1",
)

MODEL_SUMMARY = build_query(
    _VALID_SCORES_CTE,
    "models AS (SELECT DISTINCT model FROM holdout_scores)",
    SUMMARY_CTES,
    """
SELECT *, row_number() OVER (ORDER BY f1 DESC, roc_auc DESC NULLS LAST, model)::INT AS rank
FROM summary""",
)

PAIRED_TESTS = build_query(
    _VALID_SCORES_CTE,
    """
judged AS (
    SELECT sample_id, model, bool_and((margin > 0)::INT = label) AS is_right
    FROM usable GROUP BY ALL),
pairs AS (
    SELECT a.model AS model_a, b.model AS model_b, count(*) AS shared,
           count(*) FILTER (a.is_right > b.is_right) AS only_a_right,
           count(*) FILTER (a.is_right < b.is_right) AS only_b_right,
           only_a_right + only_b_right AS n, least(only_a_right, only_b_right) AS k
    FROM judged a JOIN judged b USING (sample_id) WHERE a.model < b.model GROUP BY 1, 2),
chances AS (
    SELECT *, exp(lgamma(n + 1) - lgamma(heads + 1) - lgamma(n - heads + 1) - n * ln(2)) AS chance
    FROM (SELECT *, unnest(range(k + 1)) AS heads FROM pairs))""",
    """
SELECT model_a, model_b, shared, only_a_right, only_b_right,
       (only_a_right - only_b_right) / shared AS accuracy_gap,
       greatest(least(2 * sum(chance), 1), 1e-300) AS p_value
FROM chances GROUP BY ALL""",
)
