"""Shared DuckDB CTEs and expressions for the other ``*_sql`` modules.

Each ``*_sql`` module holds reference queries for the output of the corresponding jobs. The queries are
written for clarity, not scale, and exist so that tests can check the jobs against a second engine.
"""

from foldwise.schema import ANSWERS, TARGETS

ANSWER_LIST = f"[{', '.join(ANSWERS)}]"
IS_COMPLETE = (
    f"coalesce({' AND '.join(f'{name} IN (0, 1)' for name in ANSWERS)}, false)"
)
# Use a list so that DuckDB does not evaluate isnan from Parquet statistics, which exclude NaN.
MISSING_CELLS = (
    f"len([answer FOR answer IN {ANSWER_LIST} IF answer IS NULL OR isnan(answer)])"
)
IS_UNLABELLED = " OR ".join(f"{name} IS NULL" for name in TARGETS)

FORM_CTES = f"""
forms AS (SELECT *, {ANSWER_LIST} AS answers, {IS_COMPLETE} AS complete FROM screenings),
form_targets AS (
    SELECT row_id, study_id, answers, complete,
           unnest({list(TARGETS)}) AS target, unnest([{", ".join(TARGETS)}]) AS label
    FROM forms
),
examples AS (SELECT * FROM form_targets WHERE complete AND label IS NOT NULL),
chosen AS (
    SELECT DISTINCT * FROM (
        SELECT study_id, max_outer_folds, max_inner_folds, keep_estimators,
               unnest(CASE WHEN len(targets) > 0 THEN targets ELSE {list(TARGETS)} END) AS target
        FROM studies
    ) WHERE target IS NOT NULL
)"""

SEARCH_CTES = """
axes AS (
    SELECT model, axis.param, coalesce(list_filter(axis.choices, lambda c: c IS NOT NULL), []) AS choices
    FROM (SELECT model, unnest(grid) AS axis FROM model_specs WHERE implemented)
    WHERE axis.param IS NOT NULL
),
strides AS (
    SELECT *, product(len(choices)) OVER (PARTITION BY model)::INT AS n_candidates,
           coalesce(product(len(choices)) OVER (
               PARTITION BY model ORDER BY param ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 1)::INT AS stride
    FROM axes
),
candidate_choices AS (
    SELECT model, (n + 1)::INT AS candidate_no, param, choices[(n // stride) % len(choices) + 1] AS choice
    FROM (SELECT *, unnest(range(n_candidates)) AS n FROM strides)
),
candidates AS (
    SELECT model, candidate_no, string_agg(param || '=' || choice, ', ' ORDER BY param) AS params_text
    FROM candidate_choices GROUP BY ALL
    UNION ALL
    SELECT model, 1, 'default' FROM model_specs WHERE implemented AND model NOT IN (SELECT model FROM axes)
),
tried AS (
    SELECT *, coalesce(len(split_scores), 0) = 0
              OR len(list_filter(split_scores, lambda s: s IS NULL OR NOT isfinite(s))) > 0 AS failed
    FROM (SELECT DISTINCT * FROM search_scores) JOIN candidates USING (model, candidate_no)
),
winners AS (
    SELECT study_id, target, model, fold, candidate_no, params_text, list_avg(split_scores) AS inner_score
    FROM tried
    WINDOW search AS (PARTITION BY study_id, target, model, fold)
    QUALIFY NOT bool_or(failed) OVER search
        AND row_number() OVER (search ORDER BY round(inner_score, 10) DESC, candidate_no) = 1
),
modes AS (
    SELECT study_id, target, model, params_text, n_wins, n_folds,
           params_text || ' (' || n_wins || '/' || n_folds || ')' AS best_params_mode
    FROM (
        SELECT study_id, target, model, params_text, count(*)::INT AS n_wins, min(fold) AS first_fold,
               (sum(count(*)) OVER (PARTITION BY study_id, target, model))::INT AS n_folds
        FROM winners GROUP BY study_id, target, model, params_text
    )
    QUALIFY row_number() OVER (PARTITION BY study_id, target, model ORDER BY n_wins DESC, first_fold) = 1
)"""


def _min_max_scale_sql(name: str) -> str:
    return f"({name} - min({name}) OVER run) / (max({name}) OVER run - min({name}) OVER run + 1e-12)"


_METRIC_AGGREGATES = ", ".join(
    f"avg({name}) AS {name}_mean, round(coalesce(stddev_samp({name}), 0), 10) AS {name}_std"
    for name in (
        "accuracy",
        "balanced_accuracy",
        "precision_macro",
        "recall_macro",
        "f1_macro",
    )
)

SCORE_CTES = f"""
predictions AS (
    SELECT DISTINCT study_id, target, model, row_id, fold, label, prediction
    FROM heldout_predictions WHERE prediction IS NOT NULL
),
entrants AS (
    SELECT study_id, target, model,
           row_number() OVER (PARTITION BY study_id, target ORDER BY model_order NULLS LAST, model) AS place
    FROM (SELECT DISTINCT study_id, target, model FROM predictions) LEFT JOIN model_specs USING (model)
),
roster AS (
    SELECT study_id, target, model FROM entrants
    UNION
    SELECT study_id, target, unnest((SELECT list(model) FROM model_specs WHERE NOT implemented)) FROM entrants
),
supports AS (SELECT study_id, target, label, count(DISTINCT row_id) AS support FROM predictions GROUP BY ALL),
shapes AS (
    SELECT * FROM (
        SELECT study_id, target, count(*)::INT AS n_classes, min(support) AS n_min,
               string_agg(label || ': ' || support, ', ' ORDER BY label) AS caption
        FROM supports GROUP BY ALL
    ) NATURAL JOIN (SELECT study_id, target, count(DISTINCT fold)::INT AS k_outer FROM predictions GROUP BY ALL)
),
fold_classes AS (
    SELECT study_id, target, model, fold, label,
           coalesce(n_true, 0) AS n_true, coalesce(n_predicted, 0) AS n_predicted, coalesce(hits, 0) AS hits
    FROM (
        SELECT study_id, target, model, fold, label, count(*) AS n_true, count(*) FILTER (label = prediction) AS hits
        FROM predictions GROUP BY ALL
    ) FULL JOIN (
        SELECT study_id, target, model, fold, prediction AS label, count(*) AS n_predicted FROM predictions GROUP BY ALL
    ) USING (study_id, target, model, fold, label)
),
fold_scores AS (
    SELECT study_id, target, model, fold, sum(n_true)::BIGINT AS n_rows, sum(hits) / sum(n_true) AS accuracy,
           avg(hits / nullif(n_true, 0)) AS balanced_accuracy,
           avg(hits / greatest(n_predicted, 1)) AS precision_macro,
           avg(hits / greatest(n_true, 1)) AS recall_macro,
           avg(2 * hits / (n_true + n_predicted)) AS f1_macro
    FROM fold_classes GROUP BY ALL
),
summary AS (
    SELECT *, greatest(0, least(1, 1 - f1_macro_std)) AS stability_raw
    FROM (SELECT study_id, target, model, count(*)::INT AS n_folds, {_METRIC_AGGREGATES} FROM fold_scores GROUP BY ALL)
),
indexed AS (
    SELECT *, round(0.40 * f + 0.25 * b + 0.20 * r + 0.10 * p + 0.05 * (1 - f1_macro_std), 10) AS icn_raw,
           round(1 - if(count(*) OVER run = 1, f1_macro_std, {_min_max_scale_sql("f1_macro_std")}), 10) AS stability,
           if(count(*) OVER run = 1, icn_raw, round(
               0.40 * {_min_max_scale_sql("f")} + 0.25 * {_min_max_scale_sql("b")} + 0.20 * {_min_max_scale_sql("r")}
               + 0.10 * {_min_max_scale_sql("p")} + 0.05 * (1 - {_min_max_scale_sql("f1_macro_std")}), 10)) AS icn
    FROM (
        SELECT *, round(f1_macro_mean, 10) AS f, round(balanced_accuracy_mean, 10) AS b,
               round(recall_macro_mean, 10) AS r, round(precision_macro_mean, 10) AS p
        FROM summary JOIN entrants USING (study_id, target, model)
    )
    WINDOW run AS (PARTITION BY study_id, target)
),
best AS (SELECT * FROM indexed QUALIFY row_number() OVER (PARTITION BY study_id, target ORDER BY icn DESC, place) = 1),
classes AS (
    SELECT *, hits / greatest(n_predicted, 1) AS precision_score, hits / greatest(n_true, 1) AS recall_score,
           2 * hits / greatest(n_true + n_predicted, 1) AS f1_score
    FROM (
        SELECT study_id, target, model, label, coalesce(sum(n_true), 0)::BIGINT AS n_true,
               coalesce(sum(n_predicted), 0)::BIGINT AS n_predicted, coalesce(sum(hits), 0)::BIGINT AS hits
        FROM entrants JOIN supports USING (study_id, target)
        LEFT JOIN fold_classes USING (study_id, target, model, label)
        GROUP BY ALL
    )
),
cells AS (
    SELECT study_id, target, model, label, prediction, count(row_id) AS n_rows
    FROM entrants JOIN supports USING (study_id, target)
    JOIN (SELECT study_id, target, label AS prediction FROM supports) USING (study_id, target)
    LEFT JOIN predictions USING (study_id, target, model, label, prediction)
    GROUP BY ALL
)"""

BIAS_CTE = """
bias AS (
    SELECT study_id, target, model, count(*)::INT AS n_folds, round(avg(inner_score), 10) AS inner_mean,
           round(coalesce(stddev_samp(inner_score), 0), 10) AS inner_std, round(avg(f1_macro), 10) AS outer_mean,
           list(round(inner_score - f1_macro, 10) ORDER BY fold) AS fold_bias,
           round(avg(inner_score) - avg(f1_macro), 10) AS selection_bias
    FROM fold_scores JOIN winners USING (study_id, target, model, fold) GROUP BY ALL
)"""


def format_ratio_sql(numerator: str, denominator: str, decimals: int) -> str:
    """Return SQL that formats a ratio of two integers as text, rounding half to even in integer arithmetic."""
    scale = 10**decimals
    dividend = f"(abs({numerator})::HUGEINT * {scale})"
    divisor = f"greatest({denominator}, 1)"
    rounded = f"({dividend} // {divisor} + (2 * ({dividend} % {divisor}) + ({dividend} // {divisor}) % 2 > {divisor})::INT)"
    sign = f"if({numerator} < 0 AND {rounded} > 0, '-', '')"
    return f"({sign} || ({rounded} // {scale}) || '.' || lpad(({rounded} % {scale})::VARCHAR, {decimals}, '0'))"


def format_score_sql(score: str, decimals: int) -> str:
    """Return SQL that formats a score as text, rounding first to ten decimals, then half to even to ``decimals``."""
    return format_ratio_sql(f"round({score} * 1e10)::BIGINT", "10000000000", decimals)
