"""Per-group quantile sketches that scale to groups of any size."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.functions.values import named, double_array
from creditloom.session import task_count

# A KLL sketch of size k has a rank error below 3 / k in 99% of cases, and its errors have Gaussian
# tails. This factor makes the allowed error about seven standard deviations.
_SKETCH_SIZE_FACTOR = 8


def sketch_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    values: Mapping[str, Column],
    probabilities: Sequence[float],
    rank_error: float,
) -> DataFrame:
    """Return a struct per group and double column: exact `n`, `low`, `high` and approximate `quantiles`.

    A large group has a partial sketch from every input partition, so they are merged in two stages.
    """
    sketch_size = math.ceil(_SKETCH_SIZE_FACTOR / rank_error)

    def build_sketch(col: Column) -> Column:
        aggregates = (
            F.count(col),
            F.min(col),
            F.max(col),
            F.kll_sketch_agg_double(col, sketch_size),
        )
        return F.struct(*aggregates).cast(
            "struct<n: bigint, low: double, high: double, sketch: binary>"
        )

    def merge_sketches(partial: Column) -> Column:
        n = F.sum(partial["n"])
        sketch = F.kll_merge_agg_double(partial["sketch"], sketch_size)
        quantiles = F.when(
            n > 0, F.kll_sketch_get_quantile_double(sketch, double_array(probabilities))
        )
        low = F.min(partial["low"]).alias("low")
        high = F.max(partial["high"]).alias("high")
        return F.struct(n.alias("n"), low, high, quantiles.alias("quantiles"))

    return (
        df.withColumn("_share", F.spark_partition_id() % task_count(df.sparkSession))
        .groupBy(*group_cols, "_share")
        .agg(*[build_sketch(col).alias(name) for name, col in values.items()])
        .groupBy(*group_cols)
        .agg(*[merge_sketches(named(name)).alias(name) for name in values])
    )
