"""DuckDB SQL equivalents of the `intake` jobs."""

from creditloom.plans.shared_sql import (
    BUNDLES,
    CATEGORICALS,
    PARSED_FORMS,
    PARSED_RECORDS,
    PARSED_UPLOADS,
    expand_template,
    is_invalid_number,
    names_where,
)

VALIDATE_UPLOADS = f"""
    WITH {PARSED_UPLOADS}
    SELECT upload_id, status, n_records, missing_columns, n_extra_columns, n_bad_numbers
    FROM files"""

READ_CSV_UPLOADS = f"""
    WITH {PARSED_UPLOADS}
    SELECT upload_id, record_no, loan_id, {expand_template("$name")}, n_bad_numbers FROM records"""

PREVIEW_UPLOADS = f"""
    WITH {PARSED_UPLOADS}
    SELECT upload_id, record_no, header AS input_columns, fields AS input_fields
    FROM records WHERE record_no <= 10"""

INFER_COLUMN_ROLES = f"""
    WITH {PARSED_UPLOADS},
    names AS (
        SELECT upload_id, generate_subscripts(header, 1)::INT AS column_no,
               unnest(header) AS column_name
        FROM readable),
    roles AS (
        SELECT upload_id, column_no, column_name, count(fields[column_no]) AS n_present,
               CASE WHEN column_name = 'loan_id' THEN 'key'
                    WHEN column_name = 'loan_status' THEN 'target'
                    WHEN bool_or({is_invalid_number("fields[column_no]")}) THEN 'categorical'
                    ELSE 'numeric' END AS column_role
        FROM names LEFT JOIN records USING (upload_id) GROUP BY upload_id, column_no, column_name)
    SELECT *, row_number() OVER (PARTITION BY upload_id
                                 ORDER BY column_role DESC, column_no)::INT AS feature_no
    FROM roles WHERE column_role IN ('numeric', 'categorical')
    UNION ALL SELECT *, NULL FROM roles WHERE column_role IN ('key', 'target')"""

PARSE_RECORDS = f"WITH {PARSED_RECORDS} SELECT * EXCLUDE (branch_id) FROM parsed"

_IS_UNKNOWN = """$name IS NOT NULL AND $name NOT IN (
    SELECT category FROM bundle_slots JOIN bundles USING (bundle_id)
    WHERE age = 1 AND feature = '$name')"""

VALIDATE_FIELDS = f"""
    WITH {BUNDLES}, {PARSED_FORMS}
    SELECT entry_id, invalid_fields IS NULL AND unknown_fields IS NULL AS is_valid, invalid_fields,
           unknown_fields, {expand_template("$name")}
    FROM (SELECT *, {names_where(_IS_UNKNOWN, CATEGORICALS)} AS unknown_fields FROM forms)"""
