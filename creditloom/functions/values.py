"""Column helpers for missing values, label encoding and array literals."""

import json
import math
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def named(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def finite_or_null(name: str) -> Column:
    """Cast a numeric column to double, replacing NaN and infinite values with null."""
    number = named(name).cast("double")
    # Spark sorts NaN above infinity, so one comparison rules out both.
    return F.when(F.abs(number) < math.inf, number)


def encode_label(target_col: str, positive_label: str = "Y") -> Column:
    """Encode the target as 1 if it equals `positive_label` and 0 otherwise, including for null."""
    return named(target_col).cast("string").eqNullSafe(positive_label).cast("int")


def string_array(values: Sequence[str]) -> Column:
    """Build a string array literal, sent to the JVM in a single call regardless of length."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<string>")


def double_array(values: Iterable[float]) -> Column:
    """Build a double array literal. See `string_array`."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<double>")


def struct_array(rows: Iterable[Sequence], schema: str) -> Column:
    """Build an array of structs from rows of columns and literals, to explode with `inline`."""
    row_type = f"struct<{schema}>"
    structs = [F.struct(*map(F.lit, row)).cast(row_type) for row in rows]
    return F.array(*structs) if structs else F.array().cast(f"array<{row_type}>")


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Join the names whose condition is true with ', ', in order. Return null if none match."""
    matching_names = F.concat_ws(
        ", ", *[F.when(condition, name) for name, condition in conditions.items()]
    )
    return F.nullif(matching_names, F.lit(""))
