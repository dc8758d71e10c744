"""DuckDB reference queries for the scoring jobs."""

from foldwise.plans.logged_sql import BIAS_CTE, SCORE_CTES, SEARCH_CTES
from foldwise.schema import MODELS

FOLD_SCORES = f"WITH {SCORE_CTES} SELECT * FROM fold_scores"

FOLD_SUMMARY = f"WITH {SCORE_CTES} SELECT * FROM summary"

COMPOSITE_INDEX = f"WITH {SCORE_CTES} SELECT study_id, target, model, icn_raw, stability, icn FROM indexed"

TUNING_BIAS = f"WITH {SCORE_CTES}, {SEARCH_CTES}, {BIAS_CTE} SELECT * FROM bias"

CONFUSION_CELLS = f"WITH {SCORE_CTES} SELECT * FROM cells"

CONFUSION_RATES = f"""
WITH {SCORE_CTES}
SELECT *, n_rows / (sum(n_rows) OVER (PARTITION BY study_id, target, label) + 1e-12) AS rate
FROM cells SEMI JOIN best USING (study_id, target, model)"""

CLASS_REPORT = f"""
WITH {SCORE_CTES}
SELECT study_id, target, model, label::VARCHAR AS class_name, precision_score, recall_score, f1_score, n_true AS support
FROM classes
UNION ALL
SELECT study_id, target, model, 'macro avg', avg(precision_score), avg(recall_score), avg(f1_score), sum(n_true)::BIGINT
FROM classes GROUP BY ALL
UNION ALL
SELECT study_id, target, model, 'weighted avg', weighted_avg(precision_score, n_true),
       weighted_avg(recall_score, n_true), weighted_avg(f1_score, n_true), sum(n_true)::BIGINT
FROM classes GROUP BY ALL
UNION ALL
SELECT study_id, target, model, 'accuracy', avg(hit), avg(hit), avg(hit), count(*)
FROM (SELECT *, (label = prediction)::INT AS hit FROM predictions) GROUP BY ALL"""

ZERO_RECALL_CLASSES = f"""
WITH {SCORE_CTES}
SELECT study_id, target, model, label, precision_score, recall_score, f1_score, n_true AS support
FROM classes WHERE n_true > 0 AND hits = 0"""

ZERO_RECALL_BY_MODEL = f"""
SELECT study_id, target, label, {", ".join(f"max(support) FILTER (model = '{name}') AS {name}" for name in MODELS)},
       coalesce(string_agg(model, ' ' ORDER BY model) FILTER (model NOT IN {MODELS}), '') AS other_models
FROM ({ZERO_RECALL_CLASSES}) GROUP BY study_id, target, label"""

LOW_SUPPORT_CLASSES = f"""
WITH {SCORE_CTES}
SELECT study_id, target, label, model, support, precision_score, recall_score, f1_score,
       coalesce(recall_score = 0, false) AS zero_recall
FROM supports JOIN roster USING (study_id, target) LEFT JOIN classes USING (study_id, target, model, label)
WHERE support < 10"""

FOLD_BOX_PLOTS = f"""
WITH {SCORE_CTES},
boxed AS (
    SELECT *, f1_macro BETWEEN f1_q1 - 1.5 * (f1_q3 - f1_q1) - 1e-9 AND f1_q3 + 1.5 * (f1_q3 - f1_q1) + 1e-9 AS inside
    FROM fold_scores JOIN (
        SELECT study_id, target, model, quantile_cont(f1_macro, 0.25) AS f1_q1,
               quantile_cont(f1_macro, 0.5) AS f1_median, quantile_cont(f1_macro, 0.75) AS f1_q3
        FROM fold_scores GROUP BY ALL
    ) USING (study_id, target, model)
)
SELECT study_id, target, model, count(*)::INT AS n_folds, f1_q1, f1_median, f1_q3,
       least(f1_q1, min(f1_macro) FILTER (inside)) AS whisker_low,
       greatest(f1_q3, max(f1_macro) FILTER (inside)) AS whisker_high,
       coalesce(list(fold ORDER BY fold) FILTER (NOT inside), []) AS outlier_folds
FROM boxed GROUP BY study_id, target, model, f1_q1, f1_median, f1_q3"""
