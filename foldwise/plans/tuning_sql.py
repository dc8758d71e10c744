"""DuckDB reference queries for the hyperparameter grid and search log jobs."""

from foldwise.plans.logged_sql import SEARCH_CTES

CANDIDATES = f"WITH {SEARCH_CTES} SELECT * FROM candidates"

WINNERS = f"WITH {SEARCH_CTES} SELECT * FROM winners"

MOST_FREQUENT_SETTINGS = f"WITH {SEARCH_CTES} SELECT * FROM modes"

SETTING_WINS = f"""
WITH {SEARCH_CTES}
SELECT study_id, target, model, params_text, count(fold)::INT AS n_wins
FROM (SELECT DISTINCT study_id, target, model FROM winners)
JOIN (SELECT DISTINCT study_id, target, params_text FROM winners) USING (study_id, target)
LEFT JOIN winners USING (study_id, target, model, params_text) GROUP BY ALL"""

PARAM_VALUE_WINS = f"""
WITH {SEARCH_CTES}
SELECT target, model, param, choice, count(fold) AS n_wins, count(fold) / any_value(n) AS win_share
FROM (SELECT target, model, count(*) AS n FROM winners GROUP BY ALL)
JOIN (SELECT DISTINCT model, param, choice FROM candidate_choices) USING (model)
LEFT JOIN (SELECT * FROM winners JOIN candidate_choices USING (model, candidate_no))
USING (target, model, param, choice) GROUP BY ALL"""
