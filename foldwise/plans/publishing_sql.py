"""DuckDB reference queries for the output that the report writers read back."""

from foldwise.operators.reports import SUMMARY_SCORES
from foldwise.plans.logged_sql import (
    BIAS_CTE,
    SCORE_CTES,
    SEARCH_CTES,
    format_ratio_sql,
    format_score_sql,
)

_RESULT_CTES = f"""{SCORE_CTES}, {SEARCH_CTES}, {BIAS_CTE},
results AS (
    SELECT *, coalesce(display_name, model) AS model_name, icn IS NOT NULL AS ran
    FROM roster JOIN shapes USING (study_id, target) LEFT JOIN model_specs USING (model)
    LEFT JOIN indexed USING (study_id, target, model)
    LEFT JOIN (SELECT study_id, target, model, selection_bias FROM bias) USING (study_id, target, model)
    LEFT JOIN (SELECT study_id, target, model, best_params_mode FROM modes) USING (study_id, target, model)
)"""

_RETAINED_WARNINGS_CTE = """
kept AS (
    SELECT * FROM fit_warnings WHERE message IS NOT NULL
    QUALIFY NOT from_fit OR (NOT contains(message, 'fork()')
        AND row_number() OVER (PARTITION BY study_id, target, model, message ORDER BY warning_id) = 1)
)"""

SUMMARY = f"""
WITH {_RESULT_CTES}
SELECT study_id, target, model, nullif(model_name, '') AS model_name,
       if(ran, 'Implementado', 'No implementado') AS status, n_min, k_outer,
       {", ".join(f"{format_score_sql(name, 6)}::DOUBLE AS {name}" for name in SUMMARY_SCORES)},
       if(ran, best_params_mode, 'No implementado') AS best_params_mode, if(ran, NULL, nullif(note, '')) AS message
FROM results"""

_DISPLAY_EXPRS = {
    "balanced_accuracy": format_score_sql("balanced_accuracy_mean", 3),
    "recall_macro": format_score_sql("recall_macro_mean", 3),
    "precision_macro": format_score_sql("precision_macro_mean", 3),
    "stability_raw": format_score_sql("stability_raw", 3),
    "icn_raw": format_score_sql("icn_raw", 3),
    "icn": format_score_sql("icn", 3),
    "selection_bias": f"coalesce({format_score_sql('selection_bias', 3)}, 'No implementado')",
    "best_params_mode": "coalesce(best_params_mode, '')",
}
DISPLAY_RESULTS = f"""
WITH {_RESULT_CTES}
SELECT study_id, target, model, model_name, caption,
       if(ran, {format_score_sql("f1_macro_mean", 3)} || ' +/- ' || {format_score_sql("f1_macro_std", 3)}, 'No implementado')
           AS f1_macro,
       {", ".join(f"if(ran, {expr}, '') AS {name}" for name, expr in _DISPLAY_EXPRS.items())}
FROM results"""

DETAILS = f"""
WITH {SCORE_CTES}, {SEARCH_CTES}, {_RETAINED_WARNINGS_CTE}
SELECT study_id, target, model, labels, supports, confusion, fold_f1, f1_macro_mean, inner_scores,
       coalesce(warnings, []) AS warnings
FROM (
    SELECT study_id, target, model, list(label ORDER BY label) AS labels, list(n_true ORDER BY label) AS supports,
           list(line ORDER BY label) AS confusion
    FROM classes NATURAL JOIN (
        SELECT study_id, target, model, label, list(n_rows ORDER BY prediction) AS line FROM cells GROUP BY ALL
    ) GROUP BY ALL
)
NATURAL JOIN (
    SELECT study_id, target, model, list(f1_macro ORDER BY fold) AS fold_f1, avg(f1_macro) AS f1_macro_mean
    FROM fold_scores GROUP BY ALL
)
NATURAL LEFT JOIN (
    SELECT study_id, target, model, list(inner_score ORDER BY fold) AS inner_scores FROM winners GROUP BY ALL
)
NATURAL LEFT JOIN (
    SELECT study_id, target, model, list(message ORDER BY warning_id) AS warnings FROM kept GROUP BY ALL
)"""

CLASS_TABLE_LINES = f"""
WITH {SCORE_CTES}
SELECT study_id, target, model, label, confusion_header, confusion_line,
       concat_ws(',', label, {format_ratio_sql("hits", "n_predicted", 3)}, {format_ratio_sql("hits", "n_true", 3)},
                 {format_ratio_sql("2 * hits", "n_true + n_predicted", 3)}, n_true) AS report_line
FROM classes NATURAL JOIN (
    SELECT study_id, target, model, label,
           'real/predicho,' || string_agg(prediction, ',' ORDER BY prediction) AS confusion_header,
           label || ',' || string_agg(n_rows, ',' ORDER BY prediction) AS confusion_line
    FROM cells GROUP BY study_id, target, model, label
)"""

WARNING_LINES = f"""
WITH {_RETAINED_WARNINGS_CTE}
SELECT study_id, row_number() OVER (PARTITION BY study_id ORDER BY warning_id) AS line_no,
       '[' || target || ' | ' || coalesce(display_name, model) || '] ' || message AS log_line
FROM kept LEFT JOIN model_specs USING (model)
UNION ALL
SELECT study_id, 1, 'No se registraron advertencias.' FROM studies ANTI JOIN kept USING (study_id)"""

METRIC_PROFILES = f"""
WITH {SCORE_CTES}
SELECT *, metric <> 'icn_raw' AS on_radar
FROM (
    SELECT study_id, target, model,
           unnest(['f1_macro', 'balanced_accuracy', 'recall_macro', 'precision_macro', 'stability_raw', 'icn_raw'])
               AS metric,
           unnest([f1_macro_mean, balanced_accuracy_mean, recall_macro_mean, precision_macro_mean,
                   stability_raw, icn_raw]) AS score
    FROM indexed
)"""
