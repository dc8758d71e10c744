"""DuckDB reference queries for the ablation comparison jobs."""

from foldwise.operators.variants import VARIANTS
from foldwise.schema import TARGETS

_VARIANT_SCORE_CTES = f"""
lines AS (SELECT DISTINCT * FROM variant_scores WHERE target IN {TARGETS} AND variant_name IN {tuple(VARIANTS)}),
firsts AS (
    SELECT report_id, target, variant_name, model, if(isnan(f1_macro_mean), NULL, f1_macro_mean) AS f1 FROM lines
    QUALIFY row_number() OVER (PARTITION BY report_id, target, variant_name, model ORDER BY line_no) = 1
)"""

BEST_PER_VARIANT = f"""
WITH {_VARIANT_SCORE_CTES}
SELECT report_id, target, variant_name, model, f1_macro_mean, if(isnan(icn), NULL, icn) AS icn
FROM lines WHERE NOT isnan(f1_macro_mean)
QUALIFY row_number() OVER (PARTITION BY report_id, target, variant_name ORDER BY f1_macro_mean DESC, line_no) = 1"""

_BEST_F1_EXPRS = [
    f"max(f1_macro_mean) FILTER (variant_name = '{variant}') AS {name}"
    for variant, name in VARIANTS.items()
]
BEST_SCORES_PIVOT = f"SELECT report_id, target, {', '.join(_BEST_F1_EXPRS)} FROM ({BEST_PER_VARIANT}) GROUP BY ALL"

_PIVOT_COLUMNS = ", ".join(
    f"if(bool_or(variant_name = '{variant}'), max(f1) FILTER (variant_name = '{variant}'), 0) AS {name}"
    for variant, name in VARIANTS.items()
)
SCORES_PIVOT = f"""
WITH {_VARIANT_SCORE_CTES}
SELECT report_id, target, model, {_PIVOT_COLUMNS} FROM firsts GROUP BY ALL HAVING bool_or(variant_name = 'BASE')"""

GAINS_OVER_BASE = f"""
WITH {_VARIANT_SCORE_CTES}
SELECT target, model, other.variant_name, count(*) AS n_reports, count(*) FILTER (other.f1 > base.f1) AS n_improved,
       round(avg(other.f1 - base.f1), 10) AS mean_gain, round(median(other.f1 - base.f1), 10) AS median_gain
FROM firsts base JOIN firsts other USING (report_id, target, model)
WHERE base.variant_name = 'BASE' AND other.variant_name <> 'BASE' AND isfinite(base.f1) AND isfinite(other.f1)
GROUP BY ALL"""
