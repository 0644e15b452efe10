"""DuckDB reference queries for the exact (non-approximate) jobs in `evaluation`."""

from creditloom.plans.shared_sql import CONFUSION, LOGGED_SCORES, RATES, auc

_MODEL_KEY = "run_id, family, candidate"
_FOLD_KEY = f"{_MODEL_KEY}, fold"

CONFUSION_MATRIX = (
    f"WITH {LOGGED_SCORES} SELECT {_MODEL_KEY}, {CONFUSION} FROM scores GROUP BY ALL"
)

CLASSIFICATION_METRICS = f"""
    WITH {LOGGED_SCORES}
    SELECT {_FOLD_KEY}, n_rows, {RATES}
    FROM (SELECT {_FOLD_KEY}, count(*) AS n_rows, {CONFUSION} FROM scores GROUP BY ALL)"""

ROC_AUC = f"WITH {LOGGED_SCORES} SELECT * FROM {auc('scores', _FOLD_KEY)}"

ROC_CURVE = f"""
    WITH {LOGGED_SCORES},
    points AS (
        SELECT {_MODEL_KEY}, score AS threshold, (sum(sum(1 - label)) OVER above)::BIGINT AS fp,
               (sum(sum(label)) OVER above)::BIGINT AS tp
        FROM scores GROUP BY {_MODEL_KEY}, score
        WINDOW above AS (PARTITION BY {_MODEL_KEY} ORDER BY score DESC)),
    corners AS (
        SELECT * FROM points WINDOW w AS (PARTITION BY {_MODEL_KEY} ORDER BY threshold DESC)
        QUALIFY (lag(fp) OVER w + lead(fp) OVER w = 2 * fp
                 AND lag(tp) OVER w + lead(tp) OVER w = 2 * tp) IS NOT TRUE
        UNION ALL SELECT DISTINCT {_MODEL_KEY}, NULL, 0, 0 FROM points)
    SELECT {_MODEL_KEY}, row_number() OVER (model ORDER BY threshold DESC NULLS FIRST) - 1 AS point_no,
           threshold, fp, tp, fp / nullif(max(fp) OVER model, 0) AS fpr,
           tp / nullif(max(tp) OVER model, 0) AS tpr
    FROM corners WINDOW model AS (PARTITION BY {_MODEL_KEY})"""

THRESHOLD_TRADEOFF = f"""
    WITH {LOGGED_SCORES}
    SELECT {_MODEL_KEY}, cutoff_percent,
           count(*) FILTER (label = 0 AND score <= cutoff_percent / 100) AS tn,
           count(*) FILTER (label = 0 AND score > cutoff_percent / 100) AS fp,
           count(*) FILTER (label = 1 AND score <= cutoff_percent / 100) AS fn,
           count(*) FILTER (label = 1 AND score > cutoff_percent / 100) AS tp
    FROM (SELECT *, unnest(range(101))::INT AS cutoff_percent FROM scores) GROUP BY ALL"""

MODEL_LEADERBOARD = f"""
    SELECT {_MODEL_KEY}, count(*)::INT AS n_folds, avg(accuracy) AS accuracy,
           avg("precision") AS "precision", avg(recall) AS recall, avg(f1) AS f1,
           if(count(roc_auc) = count(*), avg(roc_auc), NULL) AS mean_auc
    FROM ({CLASSIFICATION_METRICS}) JOIN ({ROC_AUC}) USING ({_FOLD_KEY}) GROUP BY ALL"""

TOP_MODELS = f"""
    SELECT run_id,
           row_number() OVER (
               PARTITION BY run_id
               ORDER BY round(mean_auc, 9) DESC NULLS LAST,
                        list_position(['logistic', 'forest', 'gradient', 'depthwise', 'leafwise'],
                                      family) NULLS LAST,
                        family)::INT AS place,
           family, mean_auc
    FROM ({MODEL_LEADERBOARD}) WHERE candidate = 0 QUALIFY place <= 2"""

GRID_SCORES = f"""
    SELECT {_MODEL_KEY}, n_folds, mean_auc,
           row_number() OVER (PARTITION BY run_id, family
                              ORDER BY round(mean_auc, 9) DESC NULLS LAST, candidate)::INT AS place,
           place = 1 AND mean_auc IS NOT NULL AS is_best
    FROM ({MODEL_LEADERBOARD}) WHERE candidate > 0"""

SELECT_MODEL = f"""
    SELECT {_MODEL_KEY}, models.mean_auc, candidate > 0 AS is_tuned
    FROM ({MODEL_LEADERBOARD}) models JOIN ({TOP_MODELS}) USING (run_id, family)
    WHERE candidate = 0 AND place = 1 OR candidate > 0 AND models.mean_auc IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY run_id
        ORDER BY is_tuned DESC, round(models.mean_auc, 9) DESC, place, candidate) = 1"""
