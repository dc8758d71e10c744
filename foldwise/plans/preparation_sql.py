"""DuckDB reference queries for the preparation jobs. Fold assignment has no SQL; tests check its invariants."""

from itertools import combinations

from foldwise.plans.logged_sql import FORM_CTES, IS_COMPLETE
from foldwise.schema import ANSWER_GROUPS, ANSWERS, TARGETS

_TRAINING_CTES = f"""{FORM_CTES},
members AS (
    SELECT m.*, label, answers FROM (SELECT DISTINCT * FROM fold_members) m JOIN examples USING (row_id, target)
),
training AS (
    SELECT f.*, label, answers
    FROM (SELECT DISTINCT study_id, target, fold FROM members) f
    JOIN members m ON m.study_id = f.study_id AND m.target = f.target AND m.fold <> f.fold
)"""

EXAMPLES = (
    f"WITH {FORM_CTES} SELECT row_id, target, label, answers AS features FROM examples"
)

_INTERACTION_EXPRS = [
    f"{a} * {b} AS {a[:3]}_x_{b[:3]}"
    for group in ANSWER_GROUPS.values()
    for a, b in combinations(group, 2)
]
INTERACTIONS = f"SELECT row_id, {', '.join([*ANSWERS, *_INTERACTION_EXPRS])} FROM screenings WHERE {IS_COMPLETE}"

MERGED_STAGES = """
SELECT row_id, study_id, gds,
       CASE WHEN gds IS NOT NULL AND count(*) OVER (PARTITION BY study_id, gds) < 50
            THEN max(gds) OVER (PARTITION BY study_id) + 1 ELSE gds END AS grouped_gds
FROM screenings"""

_MEAN_EXPRS = ", ".join(f"avg(answers[{i + 1}])" for i in range(len(ANSWERS)))
_SCALE_EXPRS = ", ".join(
    f"coalesce(nullif(stddev_pop(answers[{i + 1}]), 0), 1)" for i in range(len(ANSWERS))
)
SCALED_MEMBERS = f"""
WITH {_TRAINING_CTES}
SELECT study_id, target, row_id, fold, list_transform(answers, lambda a, i: (a - means[i]) / scales[i]) AS scaled
FROM members
JOIN (SELECT study_id, target, fold, [{_MEAN_EXPRS}] AS means, [{_SCALE_EXPRS}] AS scales FROM training GROUP BY ALL)
USING (study_id, target, fold)"""

CLASS_WEIGHTS = f"""
WITH {_TRAINING_CTES}
SELECT *, sum(n_class) OVER split / (count(*) OVER split * n_class) AS weight
FROM (SELECT study_id, target, fold, label, count(*) AS n_class FROM training GROUP BY ALL)
WINDOW split AS (PARTITION BY study_id, target, fold)"""

FOLD_PLANS = f"""
WITH {FORM_CTES},
sized AS (
    SELECT *, least(coalesce(max_outer_folds, 5), n_min)::INT AS k,
           CASE WHEN target NOT IN {TARGETS} THEN 'unknown_target' WHEN n_min IS NULL THEN 'no_examples'
                WHEN k < 2 THEN 'too_small' ELSE 'ok' END AS status
    FROM chosen LEFT JOIN (
        SELECT study_id, target, min(n) AS n_min
        FROM (SELECT study_id, target, label, count(*) AS n FROM examples GROUP BY ALL) GROUP BY ALL
    ) USING (study_id, target)
)
SELECT study_id, target, status, n_min, if(status = 'ok', k, NULL) AS k_outer,
       if(status = 'ok', greatest(2, least(coalesce(max_inner_folds, 3), k)), NULL) AS k_inner
FROM sized"""

FOLD_ROLES = """
SELECT f.*, row_id, if(m.fold = f.fold, 'test', 'train') AS split_role
FROM (SELECT DISTINCT study_id, target, fold FROM fold_members) f
JOIN (SELECT DISTINCT * FROM fold_members) m USING (study_id, target)"""

RESPONDENT_LEAKAGE = """
SELECT study_id, target, count(*) AS n_rows, count(DISTINCT respondent_id) FILTER (leaked) AS n_leaking_respondents,
       count(*) FILTER (leaked) AS n_leaked, avg(leaked::INT) AS leaked_share
FROM (
    SELECT m.*, respondent_id, respondent_id IS NOT NULL
           AND count(DISTINCT fold) OVER (PARTITION BY m.study_id, target, respondent_id) > 1 AS leaked
    FROM (SELECT DISTINCT * FROM fold_members) m LEFT JOIN screenings USING (row_id)
) GROUP BY study_id, target"""
