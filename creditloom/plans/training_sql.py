"""DuckDB SQL equivalents of the `training` jobs that need no trained model."""

from creditloom.functions.csv_text import NA_TOKENS
from creditloom.plans.shared_sql import (
    CATEGORICALS,
    LABEL,
    NUMERICS,
    categories,
    expand_template,
    unpivot_numerics,
    text_list,
)

_NULL_IF_NA = f"if($name IN {text_list(('', *NA_TOKENS))}, NULL, $name) AS $name"

LOAD_TRAINING_CSV = f"""
    SELECT row_id, {expand_template("if(isfinite($name), $name, NULL) AS $name", NUMERICS)},
           {expand_template(_NULL_IF_NA, CATEGORICALS)}, {LABEL} AS label
    FROM loan_applications"""

BEST_SPLIT_PER_FEATURE = f"""
    WITH training AS (
        SELECT *, avg({LABEL}) OVER () AS p, p - {LABEL} AS g, p * (1 - p) AS h
        FROM loan_applications),
    totals AS (SELECT fsum(g) AS g_all, fsum(h) AS h_all FROM training),
    filled_numbers AS (
        SELECT feature, g, h, coalesce(x, median(x) OVER (PARTITION BY feature)) AS cut_value
        FROM {unpivot_numerics("training", "g, h,")}),
    texts AS {categories("training", "g, h,")},
    modes AS (
        SELECT feature, category AS commonest FROM texts WHERE category IS NOT NULL
        GROUP BY feature, category
        QUALIFY row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, category) = 1),
    cuts AS (
        SELECT feature, cut_value, NULL AS cut_category,
               (sum(count(*)) OVER below)::BIGINT AS n_left,
               fsum(fsum(g)) OVER below AS gl, fsum(fsum(h)) OVER below AS hl
        FROM filled_numbers GROUP BY feature, cut_value
        WINDOW below AS (PARTITION BY feature ORDER BY cut_value)
        UNION ALL
        SELECT feature, NULL, coalesce(category, commonest), count(*), fsum(g), fsum(h)
        FROM texts JOIN modes USING (feature) GROUP BY ALL),
    best AS (
        SELECT feature, cut_value, cut_category, n_left,
               (gl ^ 2 / (hl + 1) + (g_all - gl) ^ 2 / (h_all - hl + 1)
                - g_all ^ 2 / (h_all + 1)) / 2
                   AS gain
        FROM cuts, totals WHERE hl >= 1 AND h_all - hl >= 1
        QUALIFY gain >= max(gain) OVER (PARTITION BY feature) * (1 - 1e-9))
    SELECT * FROM best
    QUALIFY row_number() OVER (PARTITION BY feature ORDER BY cut_value, cut_category) = 1"""
