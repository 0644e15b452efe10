"""DuckDB SQL equivalents of the `features` jobs."""

from creditloom.plans.shared_sql import (
    BUNDLES,
    CATEGORICALS,
    FEATURES,
    LABEL,
    NUMERICS,
    ORDERED_FOLDS,
    categories,
    expand_template,
    unpivot_numerics,
    scored,
    text_list,
)


def _build_preprocessor_ctes(training_query: str) -> str:
    """Build the `scalings`, `counts` and `encoders` CTEs for each `fold` of the training query."""
    return f"""
    training AS ({training_query}),
    filled AS (
        SELECT fold, feature, median(x) OVER (PARTITION BY fold, feature) AS fill_value,
               coalesce(x, fill_value) AS value
        FROM {unpivot_numerics("training", "fold,")}),
    scalings AS (
        SELECT fold, feature, fill_value, avg(value) AS center,
               if(min(value) = max(value), 1, stddev_pop(value)) AS spread
        FROM filled WHERE fill_value IS NOT NULL GROUP BY ALL),
    counts AS (
        SELECT fold, feature, category, count(*) AS n_rows
        FROM {categories("training", "fold,")} WHERE category IS NOT NULL GROUP BY ALL),
    encoders AS (
        SELECT fold, feature, first(category ORDER BY n_rows DESC, category) AS fill_category,
               count(*) AS n_categories, list(category ORDER BY category) AS vocabulary
        FROM counts GROUP BY ALL),
    fitted AS (SELECT * FROM scalings UNION ALL BY NAME SELECT * FROM encoders)"""


_PREPROCESSOR_CTES = _build_preprocessor_ctes(
    "SELECT *, 0 AS fold FROM loan_applications"
)

# A single row with a struct per feature, null if the feature had no values.
_FITTED_PARAMS = f"""(
    SELECT {expand_template("any_value(fitted) FILTER (feature = '$name') AS $name_fit")} FROM fitted)"""

_IMPUTED_NUMBER = "coalesce(if(isfinite($name), $name, NULL), $name_fit.fill_value)"
_SCALED_NUMBER = f"({_IMPUTED_NUMBER} - $name_fit.center) / $name_fit.spread"
_IMPUTED_CATEGORY = "coalesce($name, $name_fit.fill_category)"
_INDICATORS = f"""
    list_transform(coalesce($name_fit.vocabulary, []), lambda c: (c = {_IMPUTED_CATEGORY})::INT)"""
_STATISTIC_COLUMNS = "fill_value, center, spread, fill_category, n_categories"

FIT_PREPROCESSOR = f"""
    WITH {_PREPROCESSOR_CTES}
    SELECT feature, if(center IS NULL, 'categorical', 'numeric') AS feature_role, {_STATISTIC_COLUMNS}
    FROM fitted"""

_TRAINING_FOLDS = f"""
    SELECT * EXCLUDE (fold), held_out::INT AS fold
    FROM ({ORDERED_FOLDS}) own JOIN range(5) folds(held_out) ON own.fold <> held_out"""

FOLD_PREPROCESSORS = f"WITH {_build_preprocessor_ctes(_TRAINING_FOLDS)} SELECT fold, feature, {_STATISTIC_COLUMNS} FROM fitted"

IMPUTE_MEDIAN = f"""
    WITH {_PREPROCESSOR_CTES}
    SELECT application_id, {expand_template(_IMPUTED_NUMBER + " AS $name", NUMERICS)},
           {expand_template("(isfinite(a.$name) IS NOT TRUE AND $name_fit IS NOT NULL)::INT", NUMERICS, " + ")}
               AS n_filled
    FROM incoming_applications a, {_FITTED_PARAMS}"""

STANDARDIZE = f"""
    WITH {_PREPROCESSOR_CTES}
    SELECT application_id, {expand_template(_SCALED_NUMBER + " AS $name", NUMERICS)}
    FROM incoming_applications, {_FITTED_PARAMS}"""

IMPUTE_MODE = f"""
    WITH {_PREPROCESSOR_CTES}
    SELECT application_id, {expand_template(_IMPUTED_CATEGORY + " AS $name", CATEGORICALS)},
           {expand_template("(a.$name IS NULL AND $name_fit IS NOT NULL)::INT", CATEGORICALS, " + ")}
               AS n_filled
    FROM incoming_applications a, {_FITTED_PARAMS}"""

ONE_HOT = f"""
    WITH {_PREPROCESSOR_CTES}
    SELECT application_id, {expand_template(_INDICATORS + " AS $name", CATEGORICALS)}
    FROM incoming_applications, {_FITTED_PARAMS}"""

PREPROCESS = f"""
    WITH {_PREPROCESSOR_CTES}
    SELECT row_id,
           list_concat(list_filter([{expand_template(_SCALED_NUMBER, NUMERICS)}], lambda v: v IS NOT NULL),
                       {expand_template(_INDICATORS + "::DOUBLE[]", CATEGORICALS)}) AS features,
           {LABEL} AS label
    FROM loan_applications, {_FITTED_PARAMS}"""

TRANSFORM_WITH_BUNDLE = f"""
    WITH RECURSIVE {scored("SELECT * FROM incoming_applications")}
    SELECT application_id, bundle_id, list(value ORDER BY slot) AS features,
           (count(DISTINCT feature) FILTER (category IS NOT NULL)
            - count(category) FILTER (value = 1))::INT AS n_unknown
    FROM requests JOIN slot_values USING (request_no, bundle_id)
    GROUP BY request_no, application_id, bundle_id"""

FEATURE_NAMES = f"""
    WITH {_PREPROCESSOR_CTES}
    SELECT row_number() OVER (ORDER BY list_position({text_list(FEATURES)}, feature),
                                       category)::INT - 1 AS slot,
           concat_ws('_', feature, category) AS slot_name, feature, category
    FROM (SELECT feature, category FROM counts UNION ALL SELECT feature, NULL FROM scalings)"""

CATEGORY_VOCABULARY = f"""
    WITH {_PREPROCESSOR_CTES}
    SELECT feature, category,
           row_number() OVER (PARTITION BY feature ORDER BY category)::INT AS place,
           n_rows, category = fill_category AS is_mode
    FROM counts JOIN encoders USING (feature)"""

UNSEEN_CATEGORIES = f"""
    WITH {BUNDLES},
    known AS (SELECT feature, category FROM bundle_slots JOIN bundles USING (bundle_id)
              WHERE age = 1)
    SELECT feature, category, count(*) AS n_rows, count(DISTINCT branch_id) AS n_branches,
           min(sent_at)::DATE AS first_day
    FROM {categories("incoming_applications", "branch_id, sent_at,")}
    ANTI JOIN known USING (feature, category) WHERE category IS NOT NULL GROUP BY ALL"""
