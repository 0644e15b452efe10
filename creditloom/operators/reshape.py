"""Unpivot features from wide to long format, so that one aggregation covers all of them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.functions.values import finite_or_null, named


def unpivot_numeric_features(
    df: DataFrame, names: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to `id_cols`, `feature` and `value`. Missing or non-finite values become null."""
    return _unpivot(
        df, {name: finite_or_null(name) for name in names}, id_cols, "value", "double"
    )


def unpivot_categorical_features(
    df: DataFrame, names: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to `id_cols`, `feature` and `category`, keeping nulls."""
    return _unpivot(
        df, {name: named(name) for name in names}, id_cols, "category", "string"
    )


def _unpivot(
    df: DataFrame,
    exprs: dict[str, Column],
    id_cols: Sequence[str],
    value_col: str,
    data_type: str,
) -> DataFrame:
    if not exprs:
        null_cols = {
            "feature": F.lit(None).cast("string"),
            value_col: F.lit(None).cast(data_type),
        }
        return df.select(*id_cols).withColumns(null_cols).filter(F.lit(False))
    stack_args = [arg for name, expr in exprs.items() for arg in (F.lit(name), expr)]
    return df.select(
        *id_cols, F.stack(F.lit(len(exprs)), *stack_args).alias("feature", value_col)
    )
