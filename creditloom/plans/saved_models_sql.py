"""DuckDB SQL equivalents of the `saved_models` jobs."""

from creditloom.plans.shared_sql import (
    BUNDLES,
    CONFUSION,
    DECISION,
    LABEL,
    PREDICTION,
    RATES,
    auc,
    categories,
    names_where,
    scored,
)

_LABELLED_APPLICATIONS = f"SELECT *, {LABEL} AS label FROM loan_applications"
_DISTINCT_APPLICATIONS = "SELECT DISTINCT * FROM incoming_applications"

CHECK_BUNDLES = f"""
    WITH {BUNDLES}
    SELECT bundle_id, age IS NOT NULL AS is_complete, age IS NOT DISTINCT FROM 1 AS is_current,
           {names_where("m.$name IS NULL", ("preprocessor", "classifier", "feature_columns"))}
               AS missing_artifacts,
           m.classifier.family,
           (len(m.preprocessor.numerics)
            + len(flatten(list_transform(m.preprocessor.categoricals, lambda c: c.categories)))
           )::INT AS n_slots
    FROM model_bundles m LEFT JOIN bundles USING (bundle_id)"""

FEATURE_IMPORTANCE = f"""
    WITH {BUNDLES},
    splits AS (
        SELECT *, gain / sum(gain) OVER (PARTITION BY bundle_id, tree_no)
                  / count(DISTINCT tree_no) OVER (PARTITION BY bundle_id) AS forest_share
        FROM nodes WHERE slot IS NOT NULL),
    measures AS (
        SELECT bundle_id, slot, count(*) AS leafwise, sum(forest_share) AS forest,
               sum(gain) / sum(sum(gain)) OVER (PARTITION BY bundle_id) AS gradient,
               avg(gain) / sum(avg(gain)) OVER (PARTITION BY bundle_id) AS depthwise
        FROM splits GROUP BY bundle_id, slot),
    importances AS (
        SELECT bundle_id, family, slot, concat_ws('_', feature, category) AS slot_name,
               coalesce(CASE family WHEN 'logistic' THEN abs(weight) WHEN 'forest' THEN forest
                                    WHEN 'gradient' THEN gradient WHEN 'depthwise' THEN depthwise
                                    WHEN 'leafwise' THEN leafwise END, 0) AS importance
        FROM bundle_slots LEFT JOIN measures USING (bundle_id, slot))
    SELECT bundle_id,
           row_number() OVER (PARTITION BY bundle_id
                              ORDER BY round(importance, 9) DESC, slot)::INT AS place,
           family, slot, slot_name, importance
    FROM importances QUALIFY place <= 20"""

EVALUATE_BUNDLES = f"""
    WITH RECURSIVE {scored(_LABELLED_APPLICATIONS, "true")}
    SELECT bundle_id, family, n_rows, tn, fp, fn, tp, {RATES}, roc_auc
    FROM (SELECT bundle_id, family, count(*) AS n_rows, {CONFUSION} FROM scored GROUP BY ALL)
    JOIN {auc("scored", "bundle_id", "round(score, 9)")} USING (bundle_id)"""

SEGMENT_ERROR_RATES = f"""
    WITH RECURSIVE {scored(_LABELLED_APPLICATIONS)},
    segments AS (
        SELECT label, score, feature, s.category IS NULL AS is_missing,
               coalesce(s.category, '') AS category
        FROM {categories("scored", "label, score,")} s)
    SELECT feature, is_missing, category, tn, fp, fn, tp, fp / nullif(fp + tn, 0) AS fpr,
           fn / nullif(fn + tp, 0) AS fnr, roc_auc
    FROM (SELECT feature, is_missing, category, {CONFUSION} FROM segments GROUP BY ALL)
    JOIN {auc("segments", "feature, is_missing, category", "round(score, 9)")}
    USING (feature, is_missing, category)"""

BUNDLE_DECISION_CHANGES = f"""
    WITH RECURSIVE {scored(_DISTINCT_APPLICATIONS, "age <= 2")},
    decided AS (SELECT application_id, loan_id, age, score, {DECISION} AS decision FROM scored)
    SELECT application_id, newer.loan_id, older.decision AS old_pred, newer.decision AS new_pred,
           older.score AS old_probability, newer.score AS new_probability
    FROM decided newer JOIN decided older USING (application_id)
    WHERE newer.age = 1 AND older.age = 2 AND old_pred <> new_pred"""

_WITH_ACTIVE_BUNDLE_AGE = f"""
    SELECT *, (SELECT min(age) FROM bundles WHERE saved_at <= sent_at) AS age_in_use
    FROM ({_DISTINCT_APPLICATIONS})"""

SCORE_AS_OF_SENT_TIME = f"""
    WITH RECURSIVE {scored(_WITH_ACTIVE_BUNDLE_AGE, "age = age_in_use")}
    SELECT application_id, bundle_id, {PREDICTION} FROM scored"""
