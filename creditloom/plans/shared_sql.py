"""DuckDB SQL fragments shared by the other `_sql` modules.

The SQL favours simplicity over scalability and shares no logic with the Spark jobs. Each table
must be registered as a view of the same name.
"""

from creditloom.functions.csv_text import NA_TOKENS
from creditloom.schema import LOAN_FEATURES

NUMERICS = LOAN_FEATURES.numerics
CATEGORICALS = LOAN_FEATURES.categoricals
FEATURES = LOAN_FEATURES.names
LABEL = "(loan_status IS NOT DISTINCT FROM 'Y')::INT"

_WHITESPACE_PATTERN = r"[\t-\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_DIGITS_PATTERN = "[0-9](_?[0-9])*"
_QUOTED_FIELD_PATTERN = r'"((?:[^"]|"")*)"([^",\r\n][^,\r\n]*)?'


def expand_template(template: str, names=FEATURES, separator: str = ", ") -> str:
    """Join one copy of the template per name, substituting `$name` and its 1-based index `$no`."""
    return separator.join(
        template.replace("$name", name).replace("$no", str(i))
        for i, name in enumerate(names, 1)
    )


def unpivot_numerics(table: str, passthrough: str = "") -> str:
    """Build a subquery that unpivots the numeric features; `x` is null for non-finite values."""
    template = f"SELECT {passthrough} '$name' AS feature, if(isfinite($name), $name, NULL) AS x FROM {table}"
    return f"({expand_template(template, NUMERICS, ' UNION ALL ')})"


def categories(table: str, passthrough: str = "") -> str:
    """Build a subquery that unpivots the categorical features."""
    template = (
        f"SELECT {passthrough} '$name' AS feature, $name AS category FROM {table}"
    )
    return f"({expand_template(template, CATEGORICALS, ' UNION ALL ')})"


def text_list(values) -> str:
    return "[" + expand_template("'$name'", values) + "]"


def trimmed(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def number(expr: str) -> str:
    """Build an expression that parses a string as a double, or null if missing or invalid."""
    pattern = rf"[+-]?({_DIGITS_PATTERN}(\.({_DIGITS_PATTERN})?)?|\.{_DIGITS_PATTERN})([eE][+-]?{_DIGITS_PATTERN})?"
    value = f"try_cast(replace({trimmed(expr)}, '_', '') AS DOUBLE)"
    is_valid = f"regexp_full_match({trimmed(expr)}, '{pattern}') AND isfinite({value})"
    return f"if({is_valid}, {value}, NULL)"


def is_invalid_number(expr: str) -> str:
    is_present = (
        f"coalesce(lower({trimmed(expr)}), '') NOT IN ('', 'nan', '+nan', '-nan')"
    )
    return f"({is_present} AND {number(expr)} IS NULL)"


def names_where(condition: str, names) -> str:
    name_exprs = expand_template(f"if({condition}, '$name', NULL)", names)
    return f"nullif(concat_ws(', ', {name_exprs}), '')"


def auc(scores: str, group_by: str, order_by: str = "score") -> str:
    """Build a subquery of `n_pos`, `n_neg` and `roc_auc` per group from the positives' rank sum."""
    return f"""(
        SELECT {group_by}, sum(label)::BIGINT AS n_pos, sum(1 - label)::BIGINT AS n_neg,
               (sum(label * mid_rank) - n_pos * (n_pos + 1) / 2)
                   / nullif(n_pos * n_neg, 0) AS roc_auc
        FROM (SELECT *, rank() OVER (PARTITION BY {group_by} ORDER BY {order_by})
                        + (count(*) OVER (PARTITION BY {group_by}, {order_by}) - 1) / 2 AS mid_rank
              FROM {scores})
        GROUP BY {group_by})"""


def scored(requests: str, bundle_condition: str = "age = 1") -> str:
    """Build recursive CTEs ending in `scored`.

    `scored` left-joins the `requests` query to every complete bundle matching `bundle_condition`,
    adding `bundle_id`, `family`, `age` and `score`. The current bundle has age 1.
    """
    return f"""
    {BUNDLES},
    models AS MATERIALIZED (
        SELECT bundle_id, age, classifier.family, classifier.intercept FROM bundles),
    requests AS MATERIALIZED (
        SELECT r.*, bundle_id, family, age, row_number() OVER () AS request_no
        FROM ({requests}) r LEFT JOIN models ON {bundle_condition}),
    inputs AS (
        SELECT * FROM {unpivot_numerics("requests", "request_no, bundle_id,")} UNION ALL BY NAME
        SELECT * FROM {categories("requests", "request_no, bundle_id,")}),
    slot_values AS MATERIALIZED (
        SELECT request_no, bundle_id, slot, feature, s.category,
               if(s.category IS NULL, (coalesce(x, fill_value) - center) / spread,
                  (coalesce(i.category, fill_category) = s.category)::DOUBLE) AS value
        FROM inputs i JOIN bundle_slots s USING (bundle_id, feature)),
    vectors AS (
        SELECT request_no, bundle_id, list(value ORDER BY slot) AS vector
        FROM slot_values GROUP BY ALL),
    walk(request_no, bundle_id, vector, tree_no, node_no) AS (
        SELECT request_no, bundle_id, vector, tree_no, node_no
        FROM vectors JOIN nodes USING (bundle_id) WHERE node_no = 0
        UNION ALL
        SELECT request_no, bundle_id, vector, tree_no,
               if(vector[slot + 1] <= threshold, left_no, right_no)
        FROM walk JOIN nodes USING (bundle_id, tree_no, node_no) WHERE slot IS NOT NULL),
    terms AS (
        SELECT request_no, bundle_id, leaf_value AS term
        FROM walk JOIN nodes USING (bundle_id, tree_no, node_no) WHERE slot IS NULL
        UNION ALL
        SELECT request_no, bundle_id, weight * value
        FROM slot_values JOIN bundle_slots USING (bundle_id, slot) WHERE family = 'logistic'),
    probabilities AS (
        SELECT request_no,
               if(family = 'forest', avg(term), 1 / (1 + exp(-intercept - sum(term)))) AS score
        FROM terms JOIN models USING (bundle_id) GROUP BY request_no, family, intercept),
    scored AS MATERIALIZED (SELECT * FROM requests LEFT JOIN probabilities USING (request_no))"""


DECISION = "CASE WHEN score > 0.5 THEN 'Y' WHEN score <= 0.5 THEN 'N' END"
PREDICTION = f"{DECISION} AS loan_status_pred, score AS probability_approved"
VERDICT = (
    "CASE WHEN score > 0.5 THEN 'Approved' WHEN score <= 0.5 THEN 'Not approved' END"
)

CONFUSION = """
    count(*) FILTER (label = 0 AND score <= 0.5) AS tn,
    count(*) FILTER (label = 0 AND score > 0.5) AS fp,
    count(*) FILTER (label = 1 AND score <= 0.5) AS fn,
    count(*) FILTER (label = 1 AND score > 0.5) AS tp"""

RATES = """
    (tp + tn) / (tn + fp + fn + tp) AS accuracy,
    coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1"""

ORDERED_FOLDS = f"""
    SELECT *, (ntile(5) OVER (PARTITION BY label ORDER BY row_id) - 1)::INT AS fold
    FROM (SELECT *, {LABEL} AS label FROM loan_applications)"""

BUNDLES = """
    bundles AS (
        SELECT *, row_number() OVER (ORDER BY saved_at DESC, bundle_id DESC) AS age
        FROM model_bundles
        WHERE preprocessor IS NOT NULL AND classifier IS NOT NULL AND feature_columns IS NOT NULL),
    nodes AS MATERIALIZED (
        SELECT bundle_id, unnest(classifier.nodes, recursive := true) FROM bundles),
    encoders AS (
        SELECT bundle_id, unnest(preprocessor.categoricals) AS encoder,
               generate_subscripts(preprocessor.categoricals, 1) AS feature_no
        FROM bundles),
    unnumbered_slots AS (
        SELECT bundle_id, 0 AS part, generate_subscripts(preprocessor.numerics, 1) AS feature_no,
               unnest(preprocessor.numerics, recursive := true)
        FROM bundles
        UNION ALL BY NAME
        SELECT bundle_id, 1 AS part, feature_no, encoder.feature, encoder.fill_category,
               unnest(encoder.categories) AS category,
               generate_subscripts(encoder.categories, 1) AS category_no
        FROM encoders),
    bundle_slots AS MATERIALIZED (
        SELECT s.*, classifier.family, classifier.weights[slot + 1] AS weight
        FROM (SELECT *, row_number() OVER (PARTITION BY bundle_id
                                           ORDER BY part, feature_no, category_no)::INT - 1 AS slot
              FROM unnumbered_slots) s
        JOIN bundles USING (bundle_id))"""

# CTEs ending in `parsed`, which has one row per non-blank line.
PARSED_RECORDS = f"""
    pieces AS (
        SELECT record_id, branch_id,
               list_transform(string_split(record_text, ','), lambda f: {trimmed("f")}) AS fields
        FROM text_records WHERE {trimmed("record_text")} <> ''),
    mistakes AS (
        SELECT *, len(fields)::INT AS n_fields,
               if(n_fields = 11,
                  coalesce({expand_template(f"if({is_invalid_number('fields[$no]')}, $no, NULL)", NUMERICS)}),
                  NULL) AS first_bad,
               CASE WHEN n_fields <> 11 THEN 'field_count' WHEN first_bad > 0 THEN 'bad_number'
               END AS error,
               if(error IS NULL, fields, NULL) AS good
        FROM pieces),
    parsed AS (
        SELECT record_id, branch_id, n_fields, error,
               {text_list(NUMERICS)}[first_bad] AS error_field, fields[first_bad] AS error_value,
               {expand_template(number("good[$no]") + " AS $name", NUMERICS)},
               {expand_template("nullif(good[5 + $no], '') AS $name", CATEGORICALS)}
        FROM mistakes)"""

PARSED_FORMS = f"""
    forms AS (
        SELECT entry_id, branch_id,
               {names_where(is_invalid_number("e.$name"), NUMERICS)} AS invalid_fields,
               {expand_template(number("e.$name") + " AS $name", NUMERICS)},
               {expand_template("nullif(e.$name, '') AS $name", CATEGORICALS)}
        FROM form_entries e)"""

_FIELD = "fields[list_position(header, '$name')]"

# CTEs defining `records` (rows from all parseable files) and `files` (one row per upload).
PARSED_UPLOADS = rf"""
    tokens AS (
        SELECT upload_id, unnest(found) AS token, generate_subscripts(found, 1) AS token_no
        FROM (SELECT upload_id,
                     regexp_extract_all(regexp_replace(csv_text, '^\x{{feff}}', '') || chr(10),
                                        '(?:{_QUOTED_FIELD_PATTERN}|[^,\r\n]*)[,\r\n]') AS found
              FROM csv_uploads)),
    cells AS (
        SELECT upload_id, token_no, left(token, -1) AS raw,
               regexp_full_match(raw, '{_QUOTED_FIELD_PATTERN}') AS is_quoted,
               if(is_quoted, replace(regexp_extract(raw, '^{_QUOTED_FIELD_PATTERN}$', 1), '""', '"')
                             || regexp_extract(raw, '^{_QUOTED_FIELD_PATTERN}$', 2), raw) AS field,
               count(*) FILTER (right(token, 1) <> ',') OVER (
                   PARTITION BY upload_id ORDER BY token_no
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS line_no
        FROM tokens),
    lines AS MATERIALIZED (
        SELECT upload_id, list(field ORDER BY token_no) AS texts,
               bool_or(starts_with(raw, '"') AND NOT is_quoted) AS is_unclosed,
               row_number() OVER (PARTITION BY upload_id ORDER BY line_no) - 1 AS record_no
        FROM cells GROUP BY upload_id, line_no
        HAVING count(*) > 1 OR NOT regexp_full_match(any_value(raw), '[ \t]*')),
    readable AS (
        SELECT upload_id, arg_min(texts, record_no) AS header FROM lines GROUP BY upload_id
        HAVING NOT bool_or(is_unclosed) AND max(len(texts)) = len(header)),
    records AS MATERIALIZED (
        SELECT *, {expand_template(_FIELD + " AS $name", ("loan_id", *CATEGORICALS))},
               {expand_template(number(_FIELD) + " AS $name", NUMERICS)},
               {expand_template(is_invalid_number(_FIELD) + "::INT", NUMERICS, " + ")} AS n_bad_numbers
        FROM (SELECT upload_id, record_no, header,
                     list_transform(list_resize(texts, len(header)),
                                    lambda f: if(f IN {text_list(("", *NA_TOKENS))}, NULL, f))
                                    AS fields
              FROM lines JOIN readable USING (upload_id) WHERE record_no > 0)),
    findings AS (
        SELECT upload_id, count(record_no) AS n_records,
               {names_where("NOT list_contains(readable.header, '$name')", FEATURES)}
                   AS missing_columns,
               len(list_filter(
                   readable.header,
                   lambda h: h NOT IN {text_list((*FEATURES, "loan_id", "loan_status"))}
               ))::INT AS n_extra_columns,
               coalesce(sum(n_bad_numbers), 0)::BIGINT AS n_bad_numbers
        FROM readable LEFT JOIN records USING (upload_id) GROUP BY upload_id, readable.header),
    files AS MATERIALIZED (
        SELECT * EXCLUDE (csv_text),
               CASE WHEN n_records IS NULL THEN 'broken'
                    WHEN missing_columns IS NOT NULL THEN 'missing_columns'
                    WHEN n_records = 0 THEN 'no_records'
                    WHEN n_bad_numbers > 0 THEN 'bad_number' ELSE 'accepted' END AS status
        FROM csv_uploads LEFT JOIN findings USING (upload_id))"""

ACCEPTED_RECORDS = """
    SELECT records.*, branch_id FROM records JOIN files USING (upload_id)
    WHERE status = 'accepted'"""

LOGGED_SCORES = f"""
    scores AS (SELECT *, {LABEL} AS label FROM validation_scores WHERE isfinite(score))"""
