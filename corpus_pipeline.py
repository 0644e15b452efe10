"""From raw documents to training sequences: filter, deduplicate, redact and pack.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the input table directory. Every stage
except the last preserves the `documents` schema, and stages that modify the text recompute
`n_chars`.
"""

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.llm.documents import temp_column_name
from creditloom.llm.jaccard_join import drop_near_duplicates
from creditloom.llm.line_dedup import remove_repeated_lines
from creditloom.llm.packing import assign_sequence_ids
from creditloom.llm.pii import detect_pii, redact_spans
from creditloom.llm.quality import quality_score
from creditloom.llm.queries import MIN_QUALITY, tokenize_and_pack, train_quality_model
from creditloom.session import get_spark
from creditloom.sources import storage
from creditloom.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents whose quality score is below `MIN_QUALITY`.

    Null text is scored as an empty string, and duplicate rows are kept or dropped together. If
    there are no usable labels, all documents are kept.
    """
    return docs.filter(quality_score(train_quality_model(docs, sf_dir)) >= MIN_QUALITY)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate runs of lines and drop any documents left blank as a result.

    Documents whose text was already null or empty are kept, as are duplicate rows.
    """
    removed_count_col = temp_column_name()
    deduped_df = remove_repeated_lines(docs, count_col=removed_count_col)
    has_content = (F.col(removed_count_col) == 0) | F.col("text").rlike(r"\S")
    return _with_char_count(deduped_df.filter(has_content).drop(removed_count_col))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping the document with the smallest ID in each cluster.

    Rows with no ID or no words are not clustered and are always kept. Rows that share an ID are
    kept or dropped together.
    """
    return drop_near_duplicates(docs, threshold=0.8, shingle_words=5)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders such as `[EMAIL]`. Keeps all rows; null text stays null."""
    spans_col = temp_column_name()
    pii_df = detect_pii(docs, spans_col=spans_col)
    return _with_char_count(
        pii_df.withColumn("text", redact_spans(F.col("text"), F.col(spans_col))).drop(
            spans_col
        )
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per training sequence, with its token `ids` and position in its document.

    All rows are packed, including duplicates. Null or empty text yields only the end token ID.
    """
    return assign_sequence_ids(tokenize_and_pack(docs)).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("quality", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply all stages to the `documents` table and return the training sequences.

    Each stage is written as Parquet under `<output_dir>/<stage>` and read back by the next.
    Rerunning with the same directory resumes after the last committed stage. All stages read the
    full text, pass through extra columns of any name until packing, and return an empty DataFrame
    for empty input.
    """
    base_dir = output_dir or storage.new_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = storage.find_last_committed(spark, f"{base_dir}/{name}", "attempt-")
        if path is None:
            path = f"{base_dir}/{name}/attempt-{uuid.uuid4().hex}"
            stage(spark, docs, sf_dir).write.parquet(path)
            storage.commit(spark, path)
        docs = spark.read.parquet(path)
    return docs


def _with_char_count(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast("long"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder of documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output_dir", help="folder for the stages; a rerun resumes there"
    )
    options = parser.parse_args()
    sequences = run(get_spark(), options.data_dir, options.output_dir)
    sequences.groupBy("length").count().orderBy("length").show()
