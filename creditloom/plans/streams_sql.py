"""DuckDB SQL for the expected output of the `streams` jobs once all input is processed."""

from creditloom.plans.evaluation_sql import CONFUSION_MATRIX
from creditloom.plans.shared_sql import (
    ACCEPTED_RECORDS,
    PARSED_RECORDS,
    PARSED_UPLOADS,
    PREDICTION,
    RATES,
    VERDICT,
    unpivot_numerics,
    scored,
)

APPENDED_PREDICTIONS = f"""
    WITH RECURSIVE {scored("SELECT * FROM incoming_applications")}
    SELECT application_id, loan_id, {PREDICTION} FROM scored"""

SCORED_RECORDS = f"""
    WITH RECURSIVE {PARSED_RECORDS},
    {scored("SELECT DISTINCT * FROM parsed", "age = 1 AND error IS NULL")}
    SELECT record_id, error, error_field, {PREDICTION}, {VERDICT} AS verdict FROM scored"""

UPLOAD_LEDGER = f"""
    WITH RECURSIVE {PARSED_UPLOADS}, {scored(ACCEPTED_RECORDS)}
    SELECT upload_id, status, count(score) AS n_scored, count(*) FILTER (score > 0.5) AS n_approved,
           avg(score) AS mean_probability
    FROM files LEFT JOIN scored USING (upload_id) GROUP BY ALL"""

_LATEST_APPLICATIONS = """
    SELECT * FROM incoming_applications WHERE loan_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY loan_id
                               ORDER BY sent_at DESC, application_id DESC) = 1"""

LATEST_DECISIONS = f"""
    WITH RECURSIVE {scored(_LATEST_APPLICATIONS)}
    SELECT loan_id, application_id, branch_id, sent_at, {PREDICTION} FROM scored"""

DAILY_APPROVALS = f"""
    WITH RECURSIVE {scored("SELECT DISTINCT * FROM incoming_applications")}
    SELECT branch_id, sent_at::DATE AS sent_day, count(*) AS n_applications,
           count(*) FILTER (score > 0.5) AS n_approved, avg(score) AS mean_probability
    FROM scored GROUP BY ALL"""

WEEKLY_PROFILE = f"""
    SELECT date_trunc('week', sent_at)::DATE AS week_start, feature, count(*) AS n_rows,
           count(*) - count(x) AS n_missing, avg(x) AS mean_value, stddev_samp(x) AS std_value,
           min(x) AS min_value, max(x) AS max_value
    FROM {unpivot_numerics("incoming_applications", "sent_at,")} GROUP BY ALL"""

RUNNING_METRICS = f"""
    SELECT run_id, family, candidate, tn + fp + fn + tp AS n_rows, tn, fp, fn, tp, {RATES}
    FROM ({CONFUSION_MATRIX})"""
