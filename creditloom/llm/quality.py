"""A document quality classifier: gradient-boosted trees over text statistics."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.llm.arrays import from_lists
from creditloom.llm.boosted_trees import FlatTrees, fit_trees
from creditloom.llm.documents import map_arrow_columns, split_batches, sanitize_text
from creditloom.llm.text_statistics import STATISTICS, text_statistics

_SAMPLING_BUCKETS = 2**40


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> FlatTrees:
    """Train on the documents that `labels` marks as 1 (good) or 0 (bad), using only text features.

    At most `max_examples` labelled ids are sampled by hash. This bounds the data that is broadcast
    or collected, and makes the model independent of partitioning. Other labels and null ids are
    ignored. Duplicate ids count once, as bad if their labels conflict. With no examples every text
    scores 0.5, and with a single class every score is biased towards that class.
    """
    id_labels = labels.select(
        F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label")
    )
    id_labels = id_labels.filter(F.col("id").isNotNull() & F.col("label").isin(0, 1))
    id_labels = id_labels.groupBy("id").agg(F.min("label").alias("label"))
    # Downsample first so the final limit does not read `max_examples` rows from every partition.
    hash_bucket = F.pmod(F.xxhash64("id"), F.lit(_SAMPLING_BUCKETS))
    downsampled = id_labels.filter(
        hash_bucket < 2.0 * _SAMPLING_BUCKETS * max_examples / max(id_labels.count(), 1)
    )
    sampled_labels = downsampled.orderBy(hash_bucket, "id").limit(max_examples)

    def extract_features(texts: pa.Array) -> list[pa.Array]:
        return [pa.array(list(text_statistics(texts.to_pylist())))]

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    texts = texts.join(F.broadcast(sampled_labels), "id")
    features = map_arrow_columns(
        texts,
        ["id", "label"],
        [sanitize_text("text")],
        extract_features,
        "row array<float>",
    )
    deduplicated = features.groupBy("id", "label").agg(F.min("row").alias("row"))
    examples = deduplicated.toArrow().sort_by("id")
    feature_matrix = from_lists(examples["row"].combine_chunks())[0].reshape(
        -1, len(STATISTICS)
    )
    return fit_trees(feature_matrix, np.asarray(examples["label"]))


def quality_score(model: FlatTrees, text_col: str = "text") -> Column:
    """Return a column with the probability that each text is good, computed without a shuffle.

    The score depends only on the full, untruncated text, so identical texts get the same score
    regardless of other columns. A null text is scored as an empty string.
    """

    @F.arrow_udf("double")
    def score(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in split_batches(
            pa.record_batch([texts], ["text"]) for texts in text_batches
        ):
            yield pa.array(model.probabilities(text_statistics(batch[0].to_pylist())))

    return score(sanitize_text(text_col))
