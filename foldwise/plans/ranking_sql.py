"""DuckDB reference queries for the ranking jobs."""

from foldwise.plans.logged_sql import SCORE_CTES
from foldwise.schema import TARGETS

BEST_MODELS = f"""
WITH {SCORE_CTES}
SELECT study_id, target, model, icn, icn_raw, f1_macro_mean, round(f1_macro_mean - chance, 10) AS f1_over_dummy
FROM best
LEFT JOIN (SELECT study_id, target, f1_macro_mean AS chance FROM summary WHERE model = 'dummy')
USING (study_id, target)"""

WIN_COUNTS = f"""
WITH {SCORE_CTES}
SELECT model, count(*) AS n_contests, count(*) FILTER (by_f1 = 1) AS f1_wins, count(*) FILTER (by_icn = 1) AS icn_wins
FROM (
    SELECT model, row_number() OVER (run ORDER BY round(f1_macro_mean, 10) DESC, place) AS by_f1,
           row_number() OVER (run ORDER BY icn DESC, place) AS by_icn
    FROM indexed WINDOW run AS (PARTITION BY study_id, target)
) GROUP BY model"""

METRICS_BY_TARGET = f"""
WITH {SCORE_CTES}
SELECT study_id, metric, model, {", ".join(f"avg(score) FILTER (target = '{name}') AS {name}" for name in TARGETS)}
FROM (
    SELECT *, unnest(['f1_macro', 'balanced_accuracy']) AS metric, unnest([f1_macro, balanced_accuracy]) AS score
    FROM fold_scores WHERE target IN {TARGETS}
) GROUP BY ALL"""

INDEX_VS_MEAN = f"""
WITH {SCORE_CTES}
SELECT study_id, target, model, icn_raw, avg(icn_raw) OVER (PARTITION BY study_id) AS study_mean,
       round(icn_raw - study_mean, 10) AS difference
FROM indexed"""

TARGETS_BY_DIFFICULTY = f"""
WITH {SCORE_CTES}
SELECT study_id, target, (rank() OVER (PARTITION BY study_id ORDER BY icn_raw DESC))::INT AS rank_no,
       model, icn_raw, f1_macro_mean, n_classes, n_min, k_outer
FROM (SELECT * FROM indexed QUALIFY row_number() OVER (PARTITION BY study_id, target ORDER BY icn_raw DESC, place) = 1)
JOIN shapes USING (study_id, target)"""

TOP_MISCLASSIFICATIONS = f"""
WITH {SCORE_CTES},
extremes AS (
    SELECT study_id, target, model,
           first(label ORDER BY n_true DESC, label) AS majority_label,
           first(recall_score ORDER BY n_true DESC, label) AS majority_recall,
           first(label ORDER BY n_true, label) AS minority_label,
           first(recall_score ORDER BY n_true, label) AS minority_recall
    FROM classes SEMI JOIN best USING (study_id, target, model) WHERE n_true > 0 GROUP BY ALL
),
wrong AS (
    SELECT study_id, target, model,
           list(label || '>' || prediction || ':' || n ORDER BY n DESC, label, prediction)[:2] AS mistakes
    FROM (SELECT study_id, target, model, label, prediction, count(*) AS n FROM predictions GROUP BY ALL)
    WHERE label <> prediction GROUP BY ALL
)
SELECT extremes.*, coalesce(mistakes, []) AS mistakes FROM extremes LEFT JOIN wrong USING (study_id, target, model)"""
