"""What the paired tests return, in DuckDB SQL.

The methods differ from the jobs' on purpose: signs are enumerated outright, and the chi-square
tail is integrated by Simpson's rule.
"""

from foldwise.plans.logged_sql import SCORE_CTES, format_score_sql
from foldwise.schema import MODELS

_CHI_SQUARE_TAIL = """list_sum([if(i = 0, 1, 2 + 2 * (i % 2)) * exp(-((sqrt(statistic / 2) + i / 1000) ** 2))
                                FOR i IN range(6000)]) / 3000 * 2 / sqrt(pi())"""

PAIRED_TEST_CTES = f"""
pairs AS (
    SELECT study_id, target, a.model AS model_a, b.model AS model_b
    FROM entrants a JOIN entrants b USING (study_id, target) WHERE a.place < b.place
),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY study_id, target, model_a, model_b ORDER BY abs(d))
              + (count(*) OVER (PARTITION BY study_id, target, model_a, model_b, abs(d)) - 1) / 2 AS mid_rank
    FROM (
        SELECT p.*, round(a.f1_macro - b.f1_macro, 10) AS d
        FROM pairs p
        JOIN fold_scores a ON (a.study_id, a.target, a.model) = (p.study_id, p.target, model_a)
        JOIN fold_scores b ON (b.study_id, b.target, b.model, b.fold) = (p.study_id, p.target, model_b, a.fold)
    )
),
signed AS (
    SELECT *, [coalesce(list_sum(list_filter(ranks, lambda r, i: (signs >> (i - 1)) & 1 = 1)), 0)
               FOR signs IN range(1 << len(ranks))] AS sums
    FROM (
        SELECT study_id, target, model_a, model_b, count(d)::INT AS n_folds,
               coalesce(list(mid_rank) FILTER (d <> 0), []) AS ranks,
               sum(if(d > 0, mid_rank, 0)) AS positive, sum(if(d = 0, mid_rank, 0)) AS zeros
        FROM pairs LEFT JOIN ranked USING (study_id, target, model_a, model_b) GROUP BY ALL
    )
),
wilcoxon AS (
    SELECT study_id, target, model_a, model_b, n_folds, if(n_folds > 1, positive + zeros / 2, NULL) AS w_plus,
           if(n_folds > 1, least(1, 2 * least(len([s FOR s IN sums IF s <= positive]),
                                              len([s FOR s IN sums IF s >= positive])) / len(sums)), NULL) AS p_value
    FROM signed
),
discordant AS (
    SELECT *, (abs(only_a - only_b) - 1) ** 2 / nullif(only_a + only_b, 0) AS statistic
    FROM (
        SELECT study_id, target, model_a, model_b, count(a_right) AS n_shared,
               count(*) FILTER (a_right AND NOT b_right) AS only_a, count(*) FILTER (b_right AND NOT a_right) AS only_b
        FROM pairs LEFT JOIN (
            SELECT study_id, target, a.model AS model_a, b.model AS model_b,
                   a.label = a.prediction AS a_right, b.label = b.prediction AS b_right
            FROM predictions a JOIN predictions b USING (study_id, target, row_id)
        ) USING (study_id, target, model_a, model_b) GROUP BY ALL
    )
),
tails AS (
    SELECT statistic, {_CHI_SQUARE_TAIL} AS tail
    FROM (SELECT DISTINCT statistic FROM discordant)
),
mcnemar AS (
    SELECT discordant.*, CASE WHEN statistic IS NULL THEN 1 WHEN tail < 1e-12 THEN 0 ELSE tail END AS p_value
    FROM discordant LEFT JOIN tails USING (statistic)
),
tests AS (
    SELECT w.study_id, w.target, model_a, model_b, w.p_value AS p_wilcoxon,
           if(a.n_folds = b.n_folds, m.p_value, NULL) AS p_mcnemar,
           coalesce(p_wilcoxon < 0.05, false) AS wilcoxon_significant,
           coalesce(p_mcnemar < 0.05, false) AS mcnemar_significant,
           round(a.f1_macro_mean - b.f1_macro_mean, 10) AS f1_difference
    FROM wilcoxon w JOIN mcnemar m USING (study_id, target, model_a, model_b)
    JOIN summary a ON (a.study_id, a.target, a.model) = (w.study_id, w.target, model_a)
    JOIN summary b ON (b.study_id, b.target, b.model) = (w.study_id, w.target, model_b)
),
by_test AS (
    SELECT study_id, target, model_a, model_b, unnest(['wilcoxon', 'mcnemar']) AS test_name,
           unnest([p_wilcoxon, p_mcnemar]) AS p
    FROM tests
)"""

SIGNED_RANK_TESTS = f"WITH {SCORE_CTES}, {PAIRED_TEST_CTES} SELECT * FROM wilcoxon"

MCNEMAR_TESTS = f"WITH {SCORE_CTES}, {PAIRED_TEST_CTES} SELECT * FROM mcnemar"

SIGNIFICANCE = f"WITH {SCORE_CTES}, {PAIRED_TEST_CTES} SELECT * FROM tests"

P_VALUE_MATRIX = f"""
WITH {SCORE_CTES}, {PAIRED_TEST_CTES}
SELECT study_id, target, test_name, model,
       {", ".join(f"coalesce(max(cell) FILTER (other = '{name}'), '') AS {name}" for name in MODELS)}
FROM (
    SELECT *, unnest([model_a, model_b]) AS model, unnest([model_b, model_a]) AS other,
           {format_score_sql("p", 3)} || if(p < 0.05, '*', '') AS cell
    FROM by_test WHERE model_a IN {MODELS} AND model_b IN {MODELS}
) GROUP BY ALL"""

SIGNIFICANT_SHARES = f"""
WITH {SCORE_CTES}, {PAIRED_TEST_CTES}
SELECT study_id, target, test_name, count(*)::INT AS n_pairs, (count(*) FILTER (p < 0.05))::INT AS n_significant,
       n_significant / n_pairs AS significant_share
FROM by_test GROUP BY study_id, target, test_name"""

SVM_KERNEL_COMPARISON = f"""
WITH {SCORE_CTES},
disputed AS (
    SELECT study_id, target,
           (abs(count(*) FILTER (l.prediction = l.label) * 2 - count(*)) - 1) ** 2 / count(*) AS statistic
    FROM predictions l JOIN predictions r USING (study_id, target, row_id)
    WHERE l.model = 'svm_linear' AND r.model = 'svm_rbf' AND (l.prediction = l.label) != (r.prediction = r.label)
    GROUP BY study_id, target
),
tails AS MATERIALIZED (SELECT study_id, target, {_CHI_SQUARE_TAIL} AS tail FROM disputed)
SELECT study_id, target, l.f1_macro_mean AS linear_f1, r.f1_macro_mean AS rbf_f1,
       round(rbf_f1 - linear_f1, 10) AS f1_gain, f1_gain > 0 AS rbf_wins,
       CASE WHEN l.n_folds != r.n_folds THEN NULL WHEN tail < 1e-12 THEN 0 ELSE coalesce(tail, 1) END AS p_mcnemar,
       coalesce(p_mcnemar < 0.05, false) AS significant
FROM summary l JOIN summary r USING (study_id, target) LEFT JOIN tails USING (study_id, target)
WHERE l.model = 'svm_linear' AND r.model = 'svm_rbf'
"""
