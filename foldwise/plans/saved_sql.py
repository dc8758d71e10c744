"""DuckDB reference queries for the saved-model jobs."""

from foldwise.plans.inference_sql import PAIRED_TEST_CTES
from foldwise.plans.logged_sql import FORM_CTES, SCORE_CTES
from foldwise.schema import ANSWERS, TARGETS


def _is_valid_array_sql(values: str, size: str, condition: str = "true") -> str:
    return f"(len({values}) = {size} AND len([v FOR v IN {values} IF isfinite(v) AND {condition}]) = {size})"


ESTIMATOR_CTES = f"""{FORM_CTES},
latest AS (
    SELECT * FROM estimator_cache
    QUALIFY row_number() OVER (PARTITION BY study_id, target, model ORDER BY saved_at DESC, entry_id DESC) = 1
),
saved AS (
    SELECT *, len(classes) AS k, model = 'logistic' AND k > 2 AS per_class,
           if(per_class, k, k * (k - 1) // 2) AS n_lines
    FROM (SELECT entry_id, study_id, target, model, unnest(e) FROM (SELECT *, unnest(estimators) AS e FROM latest))
),
inspected AS (
    SELECT entry_id, fold, coalesce(
        model IN ('logistic', 'svm_linear', 'tree') AND k > 1 AND list_sort(list_distinct(classes)) = classes
        AND CASE WHEN model = 'tree' THEN
            len(nodes) > 0
            AND len(nodes) = len(list_filter(nodes, lambda n, i:
                n.n_rows IS NOT NULL AND {_is_valid_array_sql("n.weights", "k", "v >= 0")} AND list_sum(n.weights) > 0
                AND (n.answer_no IS NULL OR (n.answer_no BETWEEN 1 AND 15 AND n.if_zero > i AND n.if_one > i))))
            AND list_sort(flatten([[n.if_zero, n.if_one] FOR n IN nodes IF n.answer_no IS NOT NULL]))
                = range(2, len(nodes) + 1)
        ELSE
            {_is_valid_array_sql("means", "15")} AND {_is_valid_array_sql("scales", "15", "v > 0")} AND {_is_valid_array_sql("intercepts", "n_lines")}
            AND len(coefs) = n_lines AND len([line FOR line IN coefs IF {_is_valid_array_sql("line", "15")}]) = n_lines
        END, false) AS intact
    FROM saved
),
readable AS (SELECT entry_id FROM inspected GROUP BY ALL HAVING bool_and(intact) AND count(DISTINCT fold) = count(*)),
usable AS (SELECT * FROM saved SEMI JOIN readable USING (entry_id)),
coef_lines AS (
    SELECT entry_id, study_id, target, model, fold, per_class, means, scales, coefs[i] AS line,
           intercepts[i] AS intercept, classes[i] AS own_class,
           flatten([[[a, b] FOR b IN classes IF b > a] FOR a IN classes])[i] AS pair
    FROM (SELECT *, generate_subscripts(coefs, 1) AS i FROM usable WHERE model <> 'tree')
),
tree_nodes AS (
    SELECT *, 1 - list_sum([(w / list_sum(weights)) ** 2 FOR w IN weights]) AS impurity,
           list_sum(weights) * impurity AS mass, classes[list_position(weights, list_max(weights))] AS prediction
    FROM (
        SELECT entry_id, study_id, target, model, fold, classes, node_no::INT AS node_no, unnest(nodes[node_no])
        FROM (SELECT *, generate_subscripts(nodes, 1) AS node_no FROM usable WHERE model = 'tree')
    )
)"""

# Requires an ``asked`` CTE with the entry_id, fold, row_id and answers of the rows to predict.
LINEAR_PREDICTION_CTES = """
scored AS (
    SELECT entry_id, row_id, per_class, own_class, pair, round(intercept + list_sum(
               list_transform(line, lambda c, i: c * (answers[i] - means[i]) / scales[i])), 10) AS score
    FROM asked JOIN coef_lines USING (entry_id, fold)
),
linear_predictions AS (
    SELECT entry_id, row_id, first(class ORDER BY merit DESC, class) AS prediction
    FROM (
        SELECT entry_id, row_id, if(per_class, own_class, if(score > 0, pair[2], pair[1])) AS class,
               sum(if(per_class, score, 1)) AS merit
        FROM scored GROUP BY ALL
    ) GROUP BY ALL
)"""

_REBUILT_PREDICTION_CTES = f"""{ESTIMATOR_CTES},
asked AS (
    SELECT entry_id, m.study_id, m.target, model, m.row_id, fold, label, forms.answers
    FROM (SELECT DISTINCT * FROM fold_members) m JOIN usable USING (study_id, target, fold)
    JOIN forms ON forms.row_id = m.row_id AND forms.complete
    LEFT JOIN form_targets t ON t.row_id = m.row_id AND t.target = m.target
),
{LINEAR_PREDICTION_CTES},
walk AS (
    SELECT entry_id, fold, row_id, answers, 1 AS node_no FROM asked WHERE model = 'tree'
    UNION ALL
    SELECT entry_id, fold, row_id, answers, if(answers[answer_no] = 1, if_one, if_zero)
    FROM walk JOIN tree_nodes USING (entry_id, fold, node_no) WHERE answer_no IS NOT NULL
),
rebuilt AS (
    SELECT study_id, target, model, row_id, fold, label, prediction
    FROM asked JOIN (
        SELECT * FROM linear_predictions
        UNION ALL
        SELECT entry_id, row_id, prediction FROM walk JOIN tree_nodes USING (entry_id, fold, node_no)
        WHERE answer_no IS NULL
    ) USING (entry_id, row_id)
)"""

_IMPORTANCE_CTES = f"""{ESTIMATOR_CTES},
gains AS (
    SELECT n.entry_id, n.fold, n.answer_no, n.mass - l.mass - r.mass AS gain
    FROM tree_nodes n
    JOIN tree_nodes l ON (l.entry_id, l.fold, l.node_no) = (n.entry_id, n.fold, n.if_zero)
    JOIN tree_nodes r ON (r.entry_id, r.fold, r.node_no) = (n.entry_id, n.fold, n.if_one)
),
reliance AS (
    SELECT entry_id, fold, answer_no, avg(abs(line[answer_no])) AS share
    FROM (SELECT *, generate_subscripts(line, 1) AS answer_no FROM coef_lines) GROUP BY ALL
    UNION ALL
    SELECT entry_id, fold, answer_no, sum(if(all_gains < 1e-9, 0, gain / all_gains))
    FROM (SELECT *, sum(gain) OVER (PARTITION BY entry_id, fold) AS all_gains FROM gains) GROUP BY ALL
),
importances AS (
    SELECT *, raw / (sum(raw) OVER (PARTITION BY study_id, target, model) + 1e-12) AS importance
    FROM (
        SELECT study_id, target, model, answer_no, avg(coalesce(share, 0)) AS raw
        FROM (SELECT entry_id, study_id, target, model, fold, unnest(range(1, 16)) AS answer_no FROM usable)
        LEFT JOIN reliance USING (entry_id, fold, answer_no) GROUP BY ALL
    )
)"""

CACHED_ENTRIES = f"""
WITH {ESTIMATOR_CTES}
SELECT study_id, target, model, entry_id, coalesce(len(estimators), 0)::INT AS n_estimators FROM latest"""

REUSE_STATUS = f"""
WITH {ESTIMATOR_CTES}
SELECT study_id, target, model,
       CASE WHEN entry_id IS NULL THEN 'missing'
            WHEN entry_id IN (FROM readable) THEN 'ok' ELSE 'unreadable' END AS status,
       entry_id, if(entry_id IN (FROM readable), len(estimators)::INT, NULL) AS n_folds
FROM (
    SELECT study_id, target, unnest(['logistic', 'svm_linear', 'tree']) AS model
    FROM chosen WHERE keep_estimators AND target IN {TARGETS}
) LEFT JOIN latest USING (study_id, target, model)"""

REBUILT_PREDICTIONS = f"WITH RECURSIVE {_REBUILT_PREDICTION_CTES} SELECT * FROM rebuilt"

SAVED_MODEL_SIGNIFICANCE = f"""
WITH heldout_predictions AS ({REBUILT_PREDICTIONS} WHERE label IS NOT NULL), {SCORE_CTES}, {PAIRED_TEST_CTES}
SELECT * FROM tests"""

ANSWER_IMPORTANCE = f"""
WITH {_IMPORTANCE_CTES}
SELECT study_id, target, model, answer, round(importance, 10) AS importance
FROM importances JOIN answer_groups USING (answer_no)"""

GROUP_IMPORTANCE = f"""
WITH {_IMPORTANCE_CTES}
SELECT study_id, target, group_name, sum(importance) AS importance, top_answer
FROM (
    SELECT *, first(answer) OVER (PARTITION BY study_id, target ORDER BY round(importance, 10) DESC, answer_no)
           AS top_answer
    FROM importances JOIN answer_groups USING (answer_no) WHERE model = 'logistic'
) GROUP BY ALL"""

TREE_RULES = f"""
WITH RECURSIVE {ESTIMATOR_CTES},
paths AS (
    SELECT entry_id, min(fold) AS fold, 1 AS node_no, []::VARCHAR[] AS tests
    FROM usable WHERE model = 'tree' GROUP BY entry_id
    UNION ALL
    SELECT entry_id, fold, unnest([if_zero, if_one]),
           list_append(tests, {list(ANSWERS)}[answer_no] || unnest(['=0', '=1']))
    FROM paths JOIN tree_nodes USING (entry_id, fold, node_no) WHERE answer_no IS NOT NULL
)
SELECT study_id, target, node_no, len(tests)::INT AS depth, max(depth) OVER (PARTITION BY entry_id) AS tree_depth,
       {list(ANSWERS)}[answer_no] AS answer, coalesce(array_to_string(tests, ' and '), '') AS conditions,
       n_rows, prediction, list_max(weights) / list_sum(weights) AS confidence, impurity
FROM paths JOIN tree_nodes USING (entry_id, fold, node_no)"""
