"""Shared CTEs for the DuckDB reference queries: text cleaning, term counts, TF-IDF and scoring.

They implement each rule directly and share no code with the Spark jobs they validate. Each fragment
is a list of common table expressions. Documents are keyed by ``label`` and ``doc_id`` throughout.
"""

from __future__ import annotations

NON_SPACE = r"[^\t-\r\x1c-\x20\x85\p{Z}]"


def build_query(*parts: str) -> str:
    """Combine common table expressions and a final SELECT into one query."""
    *ctes, select = parts
    return f"WITH {','.join(ctes)}\n{select}"


ARTICLES_CTE = """
articles AS (
    SELECT *, coalesce(title, '') || ' ' || coalesce(text, '') AS text_full
    FROM (SELECT 0 AS label, * FROM fake_articles
          UNION ALL BY NAME SELECT 1 AS label, * FROM real_articles))"""

ARTICLE_TEXTS_CTES = f"""{ARTICLES_CTE},
texts AS (SELECT label, doc_id, text_full AS raw FROM articles)"""

SUBMISSION_TEXTS_CTES = """
sent AS (SELECT DISTINCT *, timezone('UTC', sent_at)::DATE AS sent_day FROM submissions),
texts AS (SELECT 0 AS label, submission_id AS doc_id, text AS raw FROM sent)"""

TOKENIZED_CTES = rf"""
stripped AS (
    SELECT label, doc_id,
           lower(replace(coalesce(raw, ''), chr(304), 'i' || chr(775))) AS lowered,
           regexp_replace(lowered, '(http|www\.){NON_SPACE}+', ' ', 'g') AS without_urls,
           regexp_replace(without_urls, '<.*?>', ' ', 'g') AS without_tags,
           regexp_extract_all(without_tags, '[a-z]+') AS runs
    FROM texts)"""

CLEANED_CTES = f"""{TOKENIZED_CTES},
tokens AS (
    SELECT label, doc_id, unnest(runs) AS token, generate_subscripts(runs, 1) AS pos FROM stripped),
kept AS (SELECT * FROM tokens WHERE length(token) > 2 AND token NOT IN (FROM stop_words)),
seen AS (SELECT token, count(*) AS occurrences FROM kept GROUP BY token),
endings(ending, base) AS (
    VALUES ('s', ''), ('ses', 's'), ('ves', 'f'), ('xes', 'x'), ('zes', 'z'), ('ches', 'ch'),
           ('shes', 'sh'), ('men', 'man'), ('ies', 'y')),
candidates AS (
    SELECT token, token AS lemma FROM seen
    UNION SELECT token, lemma FROM seen JOIN lemma_exceptions ON form = token
    UNION SELECT token, left(token, -length(ending)) || base
          FROM seen JOIN endings ON ends_with(token, ending)
          WHERE token NOT IN (SELECT form FROM lemma_exceptions)),
chosen AS (
    SELECT token, first(lemma ORDER BY length(lemma), lemma <> token, lemma) AS lemma
    FROM candidates SEMI JOIN noun_lemmas USING (lemma) GROUP BY token),
lemmas AS (
    SELECT token, coalesce(lemma, token) AS lemma, occurrences
    FROM seen LEFT JOIN chosen USING (token)),
cleaned AS (
    SELECT label, doc_id, coalesce(string_agg(lemma, ' ' ORDER BY pos), '') AS clean_text
    FROM texts LEFT JOIN (kept JOIN lemmas USING (token)) USING (label, doc_id) GROUP BY ALL),
corpus AS (FROM cleaned WHERE clean_text <> '')"""


def build_term_counts_cte(max_words: int = 2) -> str:
    """Build the ``counts`` CTE: the term frequency of each n-gram in each row of ``cleaned``."""
    return rf"""
words AS (
    SELECT label, doc_id, unnest(found) AS word, generate_subscripts(found, 1) AS pos
    FROM (SELECT *, regexp_extract_all(clean_text, '[\pL\pN_]{{2,}}') AS found FROM cleaned)),
grams AS (
    SELECT label, doc_id, word, word || ' ' || lead(word) OVER text AS pair,
           word || ' ' || lead(word) OVER text || ' ' || lead(word, 2) OVER text AS triple
    FROM words WINDOW text AS (PARTITION BY label, doc_id ORDER BY pos)),
counts AS (
    SELECT label, doc_id, term, count(*) AS tf
    FROM (SELECT label, doc_id, unnest([word, pair, triple][:{max_words}]) AS term FROM grams)
    WHERE term IS NOT NULL GROUP BY ALL)"""


def build_vocabulary_cte(train_table: str = "corpus", max_terms: int = 50_000) -> str:
    """Build the ``vocabulary`` CTE, fitted on the documents in ``train_table``."""
    return f"""
vocabulary AS (
    SELECT term, (row_number() OVER (ORDER BY term) - 1)::INT AS term_id, df, cf,
           ln((1 + (SELECT count(*) FROM {train_table})) / (1 + df)) + 1 AS idf
    FROM (SELECT term, count(*) AS df, sum(tf)::BIGINT AS cf
          FROM counts SEMI JOIN {train_table} USING (label, doc_id)
          GROUP BY term HAVING df >= 3 ORDER BY cf DESC, term LIMIT {max_terms}))"""


SAVED_VOCABULARY_CTE = """
vocabulary AS (FROM saved_vocabulary)"""

WEIGHTS_CTE = """
weights AS (
    SELECT label, doc_id, term,
           raw / sqrt(sum(raw * raw) OVER (PARTITION BY label, doc_id)) AS weight
    FROM (SELECT *, (1 + ln(tf)) * idf AS raw FROM counts JOIN vocabulary USING (term)))"""

SAVED_SCORES_CTES = """
products AS (
    SELECT model, label, doc_id, sum(weight * coef ORDER BY term) AS product
    FROM weights JOIN saved_coefficients USING (term) GROUP BY ALL),
scores AS (
    SELECT model, label, doc_id, clean_text, intercept + coalesce(product, 0) AS margin,
           (margin > 0)::INT AS predicted, if(margin > 0, 'REAL', 'FAKE') AS verdict,
           least(abs(margin) / 3, 1) AS confidence
    FROM (SELECT *, unnest((SELECT list(model) FROM saved_models)) AS model FROM cleaned)
    JOIN saved_models USING (model) LEFT JOIN products USING (model, label, doc_id))"""


def build_naive_bayes_cte(train_table: str = "corpus") -> str:
    """Build the ``bayes`` CTE: naive Bayes fitted on ``train_table``, one row per term."""
    return f"""
prior AS (SELECT ln(count_if(label = 1) / count_if(label = 0)) AS intercept FROM {train_table}),
smoothed AS (
    SELECT term, 0.1 + sum(if(label = 0, weight, 0)) AS fake,
           0.1 + sum(if(label = 1, weight, 0)) AS real
    FROM vocabulary LEFT JOIN (FROM weights SEMI JOIN {train_table} USING (label, doc_id)) USING (term)
    GROUP BY term),
bayes AS (
    SELECT term, ln(fake / sum(fake) OVER ()) AS log_prob_fake,
           ln(real / sum(real) OVER ()) AS log_prob_real, log_prob_real - log_prob_fake AS coef,
           (FROM prior) AS intercept
    FROM smoothed)"""


CORPUS_CTES = f"{ARTICLE_TEXTS_CTES},{CLEANED_CTES}"
CORPUS_TERMS_CTES = f"{CORPUS_CTES},{build_term_counts_cte()}"
FITTED_WEIGHTS_CTES = f"{CORPUS_TERMS_CTES},{build_vocabulary_cte()},{WEIGHTS_CTE}"
RELEASE_CTES = f"{CLEANED_CTES},{build_term_counts_cte()},{SAVED_VOCABULARY_CTE},{WEIGHTS_CTE},{SAVED_SCORES_CTES}"


def build_outcomes_cte(group_by: str) -> str:
    """Build the ``outcomes`` CTE: confusion counts and class 1 metrics per group of ``usable``."""
    return f"""
outcomes AS (
    SELECT {group_by}, count(*) AS scored,
           count(*) FILTER (label = 0 AND margin <= 0) AS tn,
           count(*) FILTER (label = 0 AND margin > 0) AS fp,
           count(*) FILTER (label = 1 AND margin <= 0) AS fn,
           count(*) FILTER (label = 1 AND margin > 0) AS tp,
           (tn + tp) / scored AS accuracy, tp / greatest(tp + fp, 1) AS precision,
           tp / greatest(tp + fn, 1) AS recall, 2 * tp / greatest(2 * tp + fp + fn, 1) AS f1
    FROM usable GROUP BY {group_by})"""


def build_roc_auc_cte(margin_expr: str = "margin") -> str:
    """Build the ``areas`` CTE: ROC AUC per model in ``usable``, from the sum of mid-ranks."""
    return f"""
areas AS (
    SELECT model, count(*) FILTER (label = 1) AS positives,
           count(*) FILTER (label = 0) AS negatives,
           (sum(mid_rank * label) - positives * (positives + 1) / 2)
               / nullif(positives * negatives, 0) AS auc
    FROM (SELECT model, label, (rank() OVER ranked + count(*) OVER ranked) / 2 AS mid_rank
          FROM usable WINDOW ranked AS (PARTITION BY model ORDER BY {margin_expr}))
    GROUP BY model)"""


SUMMARY_CTES = f"""{build_outcomes_cte("model")},{build_roc_auc_cte("round(margin, 9)")},
summary AS (
    SELECT model, coalesce(COLUMNS('^(tn|fp|fn|tp)$'), 0),
           round_even(
               coalesce(COLUMNS('^(accuracy|precision|recall|f1)$'), 0)::DECIMAL(18, 14), 4
           )::DOUBLE,
           round_even(auc::DECIMAL(18, 14), 4)::DOUBLE AS roc_auc
    FROM models LEFT JOIN outcomes USING (model) LEFT JOIN areas USING (model))"""
