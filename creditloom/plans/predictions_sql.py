"""DuckDB SQL equivalents of the `predictions` jobs."""

from creditloom.plans.shared_sql import (
    ACCEPTED_RECORDS,
    FEATURES,
    PARSED_FORMS,
    PARSED_RECORDS,
    PARSED_UPLOADS,
    PREDICTION,
    VERDICT,
    expand_template,
    scored,
    text_list,
)

_PERCENTAGE = "printf('%.2f%%', score * 100) AS probability_text"

SCORE_APPLICATIONS = f"""
    WITH RECURSIVE {scored("SELECT * FROM incoming_applications")}
    SELECT * EXCLUDE (bundle_id, family, age, request_no, score), {PREDICTION} FROM scored"""

_ABLATED_APPLICATIONS = f"""
    SELECT DISTINCT application_id, blank_no,
           {expand_template(f"if({text_list(FEATURES)}[blank_no] = '$name', NULL, $name) AS $name")}
    FROM incoming_applications, range({len(FEATURES) + 1}) AS blanks (blank_no)"""

DECISION_REASONS = f"""
    WITH RECURSIVE {scored(_ABLATED_APPLICATIONS)},
    pushes AS (
        SELECT application_id, whole.score, blanked.blank_no, blanked.score AS score_without,
               round(if(whole.score > 0.5, 1, -1) * (whole.score - blanked.score), 9) AS push
        FROM scored whole JOIN scored blanked USING (application_id)
        WHERE whole.blank_no = 0 AND blanked.blank_no > 0)
    SELECT application_id, {PREDICTION},
           list(score_without ORDER BY blank_no) AS probabilities_without,
           first({text_list(FEATURES)}[blank_no] ORDER BY push DESC, blank_no)
               FILTER (push > 0) AS main_reason
    FROM pushes GROUP BY application_id, score"""

_PREVIEW_ROWS = """
    SELECT *, row_number() OVER (PARTITION BY branch_id
                                 ORDER BY sent_at, application_id)::INT AS row_no
    FROM incoming_applications QUALIFY row_no <= 20"""

PREVIEW_RESULTS = f"""
    WITH RECURSIVE {scored(_PREVIEW_ROWS)}
    SELECT branch_id, row_no, application_id, loan_id, {PREDICTION} FROM scored"""

SCORE_RECORDS = f"""
    WITH RECURSIVE {PARSED_RECORDS}, {scored("SELECT * FROM parsed", "age = 1 AND error IS NULL")}
    SELECT record_id, error, error_field, {PREDICTION}, {_PERCENTAGE} FROM scored"""

SCORE_FORM_ENTRIES = f"""
    WITH RECURSIVE {PARSED_FORMS},
    {scored("SELECT * FROM forms", "age = 1 AND invalid_fields IS NULL")}
    SELECT entry_id, invalid_fields, {PREDICTION}, {VERDICT} AS verdict, {_PERCENTAGE}
    FROM scored"""

SCORE_UPLOADS_WITH_INPUT = f"""
    WITH RECURSIVE {PARSED_UPLOADS}, {scored(ACCEPTED_RECORDS)}
    SELECT upload_id, record_no, NULL AS error, header AS input_columns, fields AS input_fields,
           {PREDICTION}
    FROM scored
    UNION ALL
    SELECT upload_id, 0, status, NULL, NULL, NULL, NULL FROM files WHERE status <> 'accepted'"""

PREDICT_CSV_FILES = rf"""
    WITH RECURSIVE {PARSED_UPLOADS}, {scored(ACCEPTED_RECORDS)},
    remaining AS (
        SELECT upload_id,
               regexp_replace(file_name, '\.[^.]*$', '') || '_predictions.csv' AS output_name
        FROM files WHERE status = 'accepted'
        QUALIFY row_number() OVER (PARTITION BY branch_id, output_name
                                   ORDER BY sent_at DESC, upload_id DESC) = 1)
    SELECT branch_id, output_name, record_no, upload_id, loan_id, {PREDICTION}
    FROM scored JOIN remaining USING (upload_id)"""

_VALID_REQUESTS = f"""
    SELECT branch_id, 'upload' AS channel, {expand_template("$name")} FROM ({ACCEPTED_RECORDS})
    UNION ALL SELECT branch_id, 'record', {expand_template("$name")} FROM parsed WHERE error IS NULL
    UNION ALL SELECT branch_id, 'form', {expand_template("$name")} FROM forms WHERE invalid_fields IS NULL"""

INTAKE_SUMMARY = f"""
    WITH RECURSIVE {PARSED_UPLOADS}, {PARSED_RECORDS}, {PARSED_FORMS}, {scored(_VALID_REQUESTS)},
    received AS (
        SELECT branch_id, 'upload' AS channel, status <> 'accepted' AS is_rejected FROM files
        UNION ALL SELECT branch_id, 'record', error IS NOT NULL FROM parsed
        UNION ALL SELECT branch_id, 'form', invalid_fields IS NOT NULL FROM forms),
    decided AS (
        SELECT branch_id, channel, count(*) AS n, count(*) FILTER (score > 0.5) AS n_yes
        FROM scored GROUP BY ALL)
    SELECT branch_id, channel, count(*) AS n_requests, count(*) FILTER (is_rejected) AS n_rejected,
           coalesce(n, 0) AS n_scored, coalesce(n_yes, 0) AS n_approved
    FROM received LEFT JOIN decided USING (branch_id, channel) GROUP BY ALL"""
