"""DuckDB reference queries for the profiling jobs."""

from foldwise.plans.logged_sql import (
    FORM_CTES,
    IS_UNLABELLED,
    MISSING_CELLS,
    format_ratio_sql,
)
from foldwise.schema import ANSWERS, TARGETS

_CONTENT_KEY = f"(respondent_id, [if(isnan(answer), NULL, answer) FOR answer IN answers], {', '.join(TARGETS)})"

STUDY_DATA_QUALITY = f"""
WITH {FORM_CTES}
SELECT *, null_ids + repeated_ids + missing_cells + invalid_cells + unlabelled_rows + duplicate_rows = 0 AS is_clean
FROM (
    SELECT study_id, count(*) AS n_rows, count(*) - count(respondent_id) AS null_ids,
           count(respondent_id) - count(DISTINCT respondent_id) AS repeated_ids,
           sum({MISSING_CELLS})::BIGINT AS missing_cells,
           sum(len(list_filter(answers, lambda a: NOT isnan(a) AND a NOT IN (0, 1))))::BIGINT AS invalid_cells,
           count(*) FILTER ({IS_UNLABELLED}) AS unlabelled_rows,
           count(*) - count(DISTINCT {_CONTENT_KEY}) AS duplicate_rows
    FROM forms GROUP BY study_id
)"""

CLASS_SUPPORTS = f"""
WITH {FORM_CTES}
SELECT study_id, target, label, count(*) AS support,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY study_id, target) AS percentage
FROM form_targets WHERE label IS NOT NULL GROUP BY study_id, target, label"""

ANSWER_CORRELATIONS = f"""
WITH {FORM_CTES},
given AS (
    SELECT row_id, unnest({list(ANSWERS)}) AS name, generate_subscripts(answers, 1) AS place,
           unnest([if(answer IN (0, 1), answer, NULL) FOR answer IN answers]) AS answer
    FROM forms
)
SELECT a.name AS answer_a, b.name AS answer_b, count(a.answer + b.answer) AS n_rows,
       round(regr_sxy(a.answer, b.answer)
             / nullif(sqrt(regr_sxx(a.answer, b.answer) * regr_syy(a.answer, b.answer)), 0), 10) AS correlation
FROM given a JOIN given b ON a.row_id = b.row_id AND a.place >= b.place GROUP BY a.name, b.name"""

STAGE_CROSSTAB = f"""
WITH {FORM_CTES},
staged AS (
    SELECT target, gds, label, row_id FROM form_targets JOIN screenings USING (row_id)
    WHERE target <> 'gds' AND gds IS NOT NULL AND label IS NOT NULL
)
SELECT target, gds, label, count(row_id) AS n_rows
FROM (SELECT DISTINCT target, gds FROM staged) JOIN (SELECT DISTINCT target, label FROM staged) USING (target)
LEFT JOIN staged USING (target, gds, label) GROUP BY ALL"""

TARGET_OVERVIEW = f"""
WITH {FORM_CTES}
SELECT target, count(*)::INT AS n_classes, min(n) AS n_min, least(5, min(n))::INT AS k_outer,
       {format_ratio_sql("max(n)", "min(n)", 1)} AS imbalance,
       string_agg(label || ':' || n, ', ' ORDER BY label) AS distribution
FROM (SELECT target, label, count(*) AS n FROM form_targets WHERE label IS NOT NULL GROUP BY ALL) GROUP BY target
UNION ALL
SELECT '[GENERAL]', NULL, NULL, NULL, NULL,
       'n_muestras=' || count(*) || ', n_features=15, missing=' || coalesce(sum({MISSING_CELLS}), 0)
       || ', duplicated=' || (count(*) - count(DISTINCT {_CONTENT_KEY}))
FROM forms"""
