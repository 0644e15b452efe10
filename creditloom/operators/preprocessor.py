"""Apply a fitted preprocessor: impute, scale and encode features.

Scaling parameters and small vocabularies are inlined as literals. Larger vocabularies are joined as
lookup tables, so they can be any size. See `creditloom.operators.fitting` for fitting.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.functions.values import finite_or_null, named, string_array
from creditloom.schema import require_columns
from creditloom.sources.tables import local_table

# Up to this many categories, searching an array literal is faster than a join.
SHORT_VOCABULARY = 64


@dataclass(frozen=True)
class NumericScaling:
    """Imputes a numeric feature with its training median and standardises it."""

    feature: str
    fill_value: float
    center: float
    spread: float

    def filled(self) -> Column:
        return F.coalesce(finite_or_null(self.feature), F.lit(self.fill_value))

    def scaled(self) -> Column:
        return (self.filled() - self.center) / self.spread


@dataclass(frozen=True)
class CategoryEncoding:
    """Imputes a categorical feature with its training mode and maps it to a vocabulary index.

    `categories` is a tuple for a small vocabulary, otherwise a DataFrame of `category` and `index`.
    """

    feature: str
    fill_category: str
    size: int
    categories: tuple[str, ...] | DataFrame

    def table(self, spark: SparkSession) -> DataFrame:
        """Return each `category` with its zero-based `index`."""
        if isinstance(self.categories, DataFrame):
            return self.categories
        return local_table(
            spark, zip(self.categories, range(self.size)), "category string, index int"
        )

    def look_up(self, df: DataFrame, temp_col: str) -> tuple[DataFrame, Column]:
        """Return `df`, possibly with `temp_col` added, and the category index (-1 if unknown)."""
        imputed = F.coalesce(
            named(self.feature).cast("string"), F.lit(self.fill_category)
        )
        if not isinstance(self.categories, DataFrame):
            return df, (
                F.array_position(string_array(self.categories), imputed) - 1
            ).cast("int")
        # Spark broadcasts the lookup table if it fits, and otherwise splits skewed partitions.
        lookup_df = self.categories.select(
            F.struct("category", "index").alias(temp_col)
        )
        joined_df = df.join(lookup_df, imputed == F.col(temp_col)["category"], "left")
        return joined_df, F.coalesce(F.col(temp_col)["index"], F.lit(-1))


class Encoding(NamedTuple):
    """Layout of encoded rows: scaled numeric features, then one index per categorical feature.

    It is equivalent to the one-hot feature vector, but its width does not depend on vocabulary
    sizes. Models use this representation for both training and scoring.
    """

    n_numerics: int
    vocabulary_sizes: tuple[int, ...]

    @property
    def columns(self) -> list[str]:
        return [
            f"_x{index}"
            for index in range(self.n_numerics + len(self.vocabulary_sizes))
        ]

    @property
    def slots_per_feature(self) -> list[int]:
        return [1] * self.n_numerics + list(self.vocabulary_sizes)

    @property
    def n_slots(self) -> int:
        return sum(self.slots_per_feature)


@dataclass(frozen=True)
class Preprocessor:
    """Fitted preprocessing parameters. Features with no values in training are excluded."""

    numerics: tuple[NumericScaling, ...] = ()
    categoricals: tuple[CategoryEncoding, ...] = ()

    @property
    def features(self) -> list[str]:
        """The source feature name for each column of `encoding`."""
        return [
            transformer.feature for transformer in self.numerics + self.categoricals
        ]

    @property
    def encoding(self) -> Encoding:
        return Encoding(
            len(self.numerics), tuple(encoder.size for encoder in self.categoricals)
        )

    def slot_names(self, spark: SparkSession) -> DataFrame:
        """Return each `slot` of the feature vector with its `slot_name`."""
        numerics = enumerate(scaling.feature for scaling in self.numerics)
        offsets = accumulate(self.encoding.vocabulary_sizes, initial=len(self.numerics))
        one_hot_dfs = [
            encoder.table(spark).select(
                F.col("index") + offset,
                F.concat(F.lit(f"{encoder.feature}_"), "category"),
            )
            for encoder, offset in zip(self.categoricals, offsets)
        ]
        return reduce(
            DataFrame.union,
            one_hot_dfs,
            local_table(spark, numerics, "slot int, slot_name string"),
        )

    def encode(self, df: DataFrame) -> DataFrame:
        """Add the scaled and indexed columns defined by `encoding`."""
        require_columns(df, self.features)
        columns = self.encoding.columns
        encoded_cols = dict(
            zip(columns, [scaling.scaled() for scaling in self.numerics])
        )
        for name, encoder in zip(columns[len(self.numerics) :], self.categoricals):
            df, encoded_cols[name] = encoder.look_up(df, name)
        return df.withColumns(encoded_cols)

    def unknown_values(self, names: Sequence[str]) -> dict[str, Column]:
        """Return a flag per named feature for non-null out-of-vocabulary values in encoded rows."""
        columns = dict(zip(self.features, map(F.col, self.encoding.columns)))
        return {
            name: named(name).isNotNull() & (columns.get(name, F.lit(-1)) < 0)
            for name in names
        }

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the full vector as `features` and the count of unknown categories as `n_unknown`."""
        encoding = self.encoding
        index_cols = encoding.columns[encoding.n_numerics :]
        n_unknown = sum(
            [(F.col(name) < 0).cast("int") for name in index_cols], F.lit(0)
        )
        output_cols = {"features": feature_vector(encoding), "n_unknown": n_unknown}
        return self.encode(df).withColumns(output_cols).drop(*encoding.columns)


def feature_vector(encoding: Encoding) -> Column:
    """Assemble the feature vector of an encoded row as an array of doubles."""
    names = encoding.columns
    numerics = F.array(*names[: encoding.n_numerics]).cast("array<double>")
    indexes = zip(names[encoding.n_numerics :], encoding.vocabulary_sizes)
    return F.concat(
        numerics, *[one_hot(F.col(name), size, "double") for name, size in indexes]
    )


def one_hot(index: Column, size: int, element_type: str) -> Column:
    """One-hot encode `index` by slicing `size` elements from a constant array centred on a 1."""
    zeros = F.array_repeat(F.lit(0), size)
    template = F.concat(zeros, F.array(F.lit(1)), zeros).cast(f"array<{element_type}>")
    return F.slice(template, size + 1 - index, size)


def impute(
    df: DataFrame, exprs: Mapping[str, Column], fill_values: Mapping[str, float | str]
) -> DataFrame:
    """Set each named column to its expression, imputing nulls and counting them in `n_filled`.

    A column without a fill value keeps its nulls.
    """
    imputed = {
        name: F.coalesce(expr, F.lit(fill_values.get(name)))
        for name, expr in exprs.items()
    }
    n_filled = sum([exprs[name].isNull().cast("int") for name in fill_values], F.lit(0))
    return df.withColumns(imputed | {"n_filled": n_filled})
