"""Parse manually entered applications: comma-separated lines and web form entries.

Invalid input is flagged per row and never fails the job. Both operators are projections, so they
also work on streaming DataFrames.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.functions.text import (
    is_invalid_number,
    null_if_empty,
    parse_number,
    trim_whitespace,
    null_if_invalid,
)
from creditloom.functions.values import named, concat_matching_names
from creditloom.schema import FeatureColumns, require_columns


def parse_records(df: DataFrame, text_col: str, features: FeatureColumns) -> DataFrame:
    """Parse each line as comma-separated values in feature order, dropping blank lines.

    Adds `n_fields`, `error`, `error_field`, `error_value` and the typed features. `error` is
    'field_count' for the wrong number of fields, else 'bad_number' for the first invalid numeric
    field, else null. All features are null in rows with an error.
    """
    fields = {
        name: trim_whitespace(F.get("_fields", i))
        for i, name in enumerate(features.names)
    }
    values = {
        name: parse_number(F.get("_fields", i))
        for i, name in enumerate(features.numerics)
    }
    values |= {name: null_if_empty(fields[name]) for name in features.categoricals}

    is_complete = F.col("n_fields") == len(features.names)
    parse_errors = [
        F.when(is_invalid_number(named(name)), F.array(F.lit(name), fields[name]))
        for name in features.numerics
    ]
    first_error = F.when(
        is_complete, F.coalesce(*parse_errors, F.lit(None).cast("array<string>"))
    )
    error = F.when(~is_complete, "field_count").when(
        F.isnotnull("_mistake"), "bad_number"
    )
    return (
        df.filter(trim_whitespace(named(text_col)) != "")
        .withColumn("_fields", F.split(named(text_col), ","))
        .withColumns({"n_fields": F.array_size("_fields")} | values)
        .withColumn("_mistake", first_error)
        .withColumns(
            {
                "error": error,
                "error_field": F.get("_mistake", 0),
                "error_value": F.get("_mistake", 1),
            }
        )
        .withColumns(
            {name: F.when(F.isnull("error"), named(name)) for name in features.names}
        )
        .drop("_fields", "_mistake")
    )


def parse_form_entries(df: DataFrame, features: FeatureColumns) -> DataFrame:
    """Parse each feature column from a string to its typed value, and add `invalid_fields`.

    `invalid_fields` lists all numeric features with an invalid number; these become null, as do
    blank fields. Categories come from predefined options, so they are not trimmed.
    """
    require_columns(df, features.names)
    parsed_numbers = {name: parse_number(named(name)) for name in features.numerics}
    invalid_fields = concat_matching_names(
        {name: is_invalid_number(named(name)) for name in features.numerics}
    )
    values = {name: null_if_invalid(named(name)) for name in features.numerics}
    values |= {name: null_if_empty(named(name)) for name in features.categoricals}
    return df.withColumns(parsed_numbers).withColumns(
        values | {"invalid_fields": invalid_fields}
    )
