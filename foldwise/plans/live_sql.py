"""DuckDB reference queries for the final state of each streaming job."""

from foldwise.plans.logged_sql import (
    FORM_CTES,
    IS_UNLABELLED,
    MISSING_CELLS,
    SCORE_CTES,
)
from foldwise.plans.saved_sql import ESTIMATOR_CTES, LINEAR_PREDICTION_CTES

CLASS_SUPPORTS = f"""
WITH {FORM_CTES}
SELECT *, 100 * support / sum(support) OVER own AS percentage, least(5, min(support) OVER own)::INT AS k_outer
FROM (SELECT target, label, count(*) AS support FROM examples GROUP BY ALL) WINDOW own AS (PARTITION BY target)"""

DAILY_QUALITY = f"""
WITH {FORM_CTES}
SELECT coalesce(tested_at, received_at)::DATE AS test_day, count(*) AS n_rows,
       sum({MISSING_CELLS})::BIGINT AS missing_cells, count(*) FILTER (NOT complete) AS incomplete_rows,
       count(*) FILTER ({IS_UNLABELLED}) AS unlabelled_rows
FROM forms GROUP BY ALL"""

STAGE_PREDICTIONS = f"""
WITH {ESTIMATOR_CTES},
matched AS (
    SELECT entry_id, fold, row_id, target, study_id, answers, complete
    FROM forms JOIN (
        SELECT entry_id, study_id, target, min(fold) AS fold FROM usable WHERE model = 'logistic' GROUP BY ALL
    ) USING (study_id)
),
asked AS (SELECT * FROM matched WHERE complete),
{LINEAR_PREDICTION_CTES}
SELECT row_id, target, study_id, prediction FROM matched LEFT JOIN linear_predictions USING (entry_id, row_id)"""

FOLD_SCORES = f"WITH {SCORE_CTES} SELECT * EXCLUDE (precision_macro, recall_macro) FROM fold_scores"

LEAD_OVER_BASELINE = f"""
WITH {SCORE_CTES}
SELECT study_id, target, m.model, count(*) AS n_shared,
       count(*) FILTER (m.prediction = m.label AND d.prediction <> d.label) AS only_model,
       count(*) FILTER (m.prediction <> m.label AND d.prediction = d.label) AS only_dummy
FROM predictions m JOIN predictions d USING (study_id, target, row_id)
WHERE m.model <> 'dummy' AND d.model = 'dummy' GROUP BY ALL"""
