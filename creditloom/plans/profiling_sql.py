"""DuckDB SQL equivalents of the `profiling` jobs."""

from creditloom.plans.shared_sql import (
    CATEGORICALS,
    FEATURES,
    LABEL,
    NUMERICS,
    categories,
    expand_template,
    unpivot_numerics,
    text_list,
)

_NUMERIC_STATS_CTES = f"""
    vals AS {unpivot_numerics("loan_applications", "row_id, loan_id,")},
    stats AS (
        SELECT feature, count(x) AS n_present, avg(x) AS mean_value, stddev_samp(x) AS std_value,
               min(x) AS min_value, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS q2,
               quantile_cont(x, 0.75) AS q3, max(x) AS max_value,
               q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence
        FROM vals GROUP BY feature),
    described AS (
        SELECT stats.*, count(*) AS n_rows,
               count(*) FILTER (x < low_fence) AS n_below,
               count(*) FILTER (x > high_fence) AS n_above,
               min(x) FILTER (x >= low_fence) AS lowest, max(x) FILTER (x <= high_fence) AS highest
        FROM stats JOIN vals USING (feature) GROUP BY ALL)"""

_TEXT_COLUMN_PROFILE = """
    SELECT '$name' AS column_name,
           if('$name' = 'loan_status', 'target', 'categorical') AS column_role,
           count(*) AS n_rows, count($name) AS n_present, count(*) - count($name) AS n_missing
    FROM loan_applications"""

PROFILE_REPORT = f"""
    WITH {_NUMERIC_STATS_CTES}
    SELECT feature AS column_name, 'numeric' AS column_role, n_rows, n_present,
           n_rows - n_present AS n_missing, mean_value, std_value, min_value, q1, q2, q3, max_value,
           n_below + n_above AS n_outliers
    FROM described UNION ALL BY NAME
    ({expand_template(_TEXT_COLUMN_PROFILE, (*CATEGORICALS, "loan_status"), " UNION ALL ")})"""

COLUMN_OVERVIEW = f"""
    WITH cells AS (
        SELECT feature, 'double' AS data_type, 'numeric' AS role, x IS NOT NULL AS is_present
        FROM {unpivot_numerics("loan_applications")}
        UNION ALL SELECT feature, 'string', 'categorical', category IS NOT NULL
        FROM {categories("loan_applications")}
        UNION ALL SELECT 'row_id', 'bigint', 'key', row_id IS NOT NULL FROM loan_applications
        UNION ALL SELECT 'loan_id', 'string', 'key', loan_id IS NOT NULL FROM loan_applications
        UNION ALL SELECT 'loan_status', 'string', 'target', loan_status IS NOT NULL
        FROM loan_applications)
    SELECT feature AS column_name, data_type, role AS column_role,
           count(*) FILTER (is_present) AS n_present, count(*) AS n_rows,
           count(*) FILTER (NOT is_present) AS n_missing,
           list_position({text_list(FEATURES)}, feature) AS feature_no
    FROM cells GROUP BY feature, data_type, role"""

_TEXT_MISSING_COUNTS = expand_template(
    "count(*) - count($name) AS $name", ("loan_id", *CATEGORICALS)
)
_NUMERIC_MISSING_COUNTS = expand_template(
    "count(*) FILTER (isfinite($name) IS NOT TRUE) AS $name", NUMERICS
)

MISSING_COUNTS = f"""
    SELECT *, row_number() OVER (ORDER BY n_missing DESC, column_name)::INT AS place
    FROM (UNPIVOT (SELECT {_TEXT_MISSING_COUNTS}, {_NUMERIC_MISSING_COUNTS} FROM incoming_applications)
          ON COLUMNS(*) INTO NAME column_name VALUE n_missing)
    WHERE n_missing > 0"""

CLASS_COUNTS = """
    SELECT loan_status, count(*) AS n_rows,
           row_number() OVER (ORDER BY count(*) DESC, loan_status)::INT AS place
    FROM loan_applications WHERE loan_status IS NOT NULL GROUP BY loan_status"""

IQR_OUTLIERS = f"""
    WITH {_NUMERIC_STATS_CTES}
    SELECT feature, q1, q3, low_fence, high_fence, n_below, n_above, n_below + n_above AS n_outliers
    FROM described WHERE n_outliers > 0"""

BOX_STATS = f"""
    WITH {_NUMERIC_STATS_CTES},
    boxes AS (
        SELECT feature, q1, q2, q3, least(lowest, q1) AS whisker_low,
               greatest(highest, q3) AS whisker_high
        FROM described WHERE n_present > 0)
    SELECT boxes.*, count(*) FILTER (x < whisker_low OR x > whisker_high) AS n_fliers
    FROM boxes JOIN vals USING (feature) GROUP BY ALL"""

OUTLIER_ROWS = f"""
    WITH {_NUMERIC_STATS_CTES}
    SELECT row_id, feature, loan_id, x AS feature_value, if(x < low_fence, 'low', 'high') AS side
    FROM vals JOIN stats USING (feature) WHERE x < low_fence OR x > high_fence"""

HISTOGRAM = f"""
    WITH {_NUMERIC_STATS_CTES},
    bins AS (
        SELECT feature, if(min_value = max_value, 0.5, 0) AS margin, min_value - margin AS lo,
               max_value + margin AS hi, unnest(range(30))::INT AS bin_no
        FROM stats WHERE n_present > 0)
    SELECT feature, bin_no, lo + bin_no * (hi - lo) / 30 AS bin_low,
           lo + (bin_no + 1) * (hi - lo) / 30 AS bin_high,
           count(x) FILTER (least(floor((x - lo) * 30 / (hi - lo)), 29) = bin_no) AS n_values
    FROM bins JOIN vals USING (feature) GROUP BY feature, bin_no, lo, hi"""

CORRELATION_MATRIX = f"""
    WITH vals AS (
        SELECT * FROM {unpivot_numerics("loan_applications", "row_id,")}
        UNION ALL SELECT row_id, 'loan_status', {LABEL} FROM loan_applications),
    pairs AS (
        SELECT a.feature AS column_a, b.feature AS column_b,
               if(b.x IS NULL, NULL, a.x) AS x, if(a.x IS NULL, NULL, b.x) AS y
        FROM vals a JOIN vals b USING (row_id))
    SELECT column_a, column_b, count(x) AS n_pairs,
           if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
    FROM pairs GROUP BY ALL"""

DESCRIBE_BY_BRANCH = f"""
    SELECT branch_id, feature, count(x) AS n_present, avg(x) AS mean_value,
           stddev_samp(x) AS std_value, min(x) AS min_value, quantile_cont(x, 0.25) AS q1,
           quantile_cont(x, 0.5) AS q2, quantile_cont(x, 0.75) AS q3, max(x) AS max_value
    FROM {unpivot_numerics("incoming_applications", "branch_id,")} GROUP BY ALL"""

BRANCH_INPUT_QUALITY = f"""
    WITH {_NUMERIC_STATS_CTES},
    known AS (SELECT DISTINCT *, true AS is_known FROM {categories("loan_applications")})
    SELECT branch_id, feature, count(*) AS n_rows, count(*) - count(x) AS n_missing,
           count(x) FILTER (n_present = 0 OR x < low_fence OR x > high_fence) AS n_unusual
    FROM {unpivot_numerics("incoming_applications", "branch_id,")} JOIN stats USING (feature) GROUP BY ALL
    UNION ALL
    SELECT branch_id, feature, count(*), count(*) - count(category),
           count(category) FILTER (is_known IS NULL)
    FROM {categories("incoming_applications", "branch_id,")}
    LEFT JOIN known USING (feature, category) GROUP BY ALL"""
