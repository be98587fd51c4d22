"""DuckDB reference queries for the ``exploration`` jobs."""

from newsgauge.functions.csv_text import MISSING_MARKERS
from newsgauge.plans.shared_sql import ARTICLES_CTE, CORPUS_CTES, NON_SPACE, build_query

_LENGTHS_CTES = f"""{ARTICLES_CTE},
lengths AS (SELECT label, len(regexp_extract_all(text_full, '{NON_SPACE}+')) AS n FROM articles)"""

CLASS_COUNTS = build_query(
    CORPUS_CTES,
    """
sizes AS (
    SELECT count(*) FILTER (label = 0) AS fake, count(*) FILTER (label = 1) AS real,
           greatest(fake + real, 1) AS n, fake + real - (fake + real + 4) // 5 AS places,
           fake * places // n + (fake * places % n >= greatest(real * places % n, 1))::INT
               AS fake_places
    FROM corpus),
stages(stage, fake_rows, real_rows) AS (
    SELECT 'loaded', (SELECT count(*) FROM fake_articles), (SELECT count(*) FROM real_articles)
    UNION ALL SELECT 'cleaned', fake, real FROM sizes
    UNION ALL SELECT 'train', fake_places, places - fake_places FROM sizes
    UNION ALL SELECT 'test', fake - fake_places, real - places + fake_places FROM sizes)""",
    "SELECT *, fake_rows + real_rows AS total_rows FROM stages",
)

NULL_PROFILE = build_query(
    ARTICLES_CTE,
    f"""
SELECT column_name, count(*) AS total_rows, count(*) - count(cell) AS nulls,
       count(*) FILTER (cell IN {MISSING_MARKERS}) AS markers
FROM (SELECT COLUMNS(*)::VARCHAR FROM articles)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
GROUP BY column_name""",
)

LENGTH_STATS = build_query(
    _LENGTHS_CTES,
    """
SELECT label, count(*) AS articles, round_even(10 * sum(n) / count(*), 0) / 10 AS mean_len,
       round_even(stddev_samp(n), 1) AS std_len, min(n)::INT AS min_len,
       round_even(quantile_cont(n, 0.25), 1) AS q1_len,
       round_even(quantile_cont(n, 0.5), 1) AS median_len,
       round_even(quantile_cont(n, 0.75), 1) AS q3_len, max(n)::INT AS max_len
FROM lengths GROUP BY label""",
)

LENGTH_HISTOGRAM = build_query(
    _LENGTHS_CTES,
    """
bins AS (
    SELECT label, unnest(range(60))::INT AS bin, low, high
    FROM (SELECT label, if(min(n) = max(n), 0.5, 0) AS padding, min(n) - padding AS low,
                 max(n) + padding AS high
          FROM lengths GROUP BY label)),
edges AS (SELECT *, 60 * low + bin * (high - low) AS lo, lo + high - low AS hi FROM bins)""",
    """
SELECT edges.label, bin, lo::DOUBLE / 60 AS lower_edge, hi::DOUBLE / 60 AS upper_edge,
       count(n) AS articles
FROM edges LEFT JOIN lengths
    ON lengths.label = edges.label AND 60 * n >= lo AND 60 * n < hi + (bin = 59)::INT
GROUP BY ALL""",
)
