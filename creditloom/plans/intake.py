"""Parse and validate raw requests: CSV uploads, text records and form entries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.functions.values import concat_matching_names
from creditloom.operators import typed_input, uploads
from creditloom.schema import LOAN_FEATURES, LOAN_ID, FeatureColumns
from creditloom.sources.bundles import get_current_bundle
from creditloom.sources.storage import materialize, new_folder
from creditloom.sources.tables import read_table, write_table


def validate_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each uploaded file can be scored, along with all its validation errors."""
    validated = uploads.check_uploads(
        _read_upload_chunks(spark, data_dir), LOAN_FEATURES
    )
    return validated.drop("is_broken", "offsets")


def read_csv_uploads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all readable uploads into one typed DataFrame, regardless of their column layouts.

    Malformed files do not fail the load; they are listed in the `broken_files` table.
    """
    chunks = _read_upload_chunks(spark, data_dir)
    validated = uploads.check_uploads(chunks, FeatureColumns())
    files = validated.select("upload_id", "is_broken", "offsets")
    records = uploads.read_records_with_rejections(
        chunks, files, ~F.col("is_broken"), LOAN_FEATURES, [LOAN_ID]
    )
    columns = ["upload_id", "record_no", LOAN_ID, *LOAN_FEATURES.names, "n_bad_numbers"]
    loaded = materialize(records.select(*columns, "is_broken"))
    malformed_files = loaded.filter("is_broken").select("upload_id")
    write_table(
        malformed_files, output_dir or new_folder(spark, "uploads"), "broken_files"
    )
    return loaded.filter(F.isnotnull("record_no")).select(columns)


def preview_uploads(
    spark: SparkSession, data_dir: str, n_records: int = 10
) -> DataFrame:
    """Return the first records of each readable upload so a branch can check how it was parsed."""
    chunks = _read_upload_chunks(spark, data_dir)
    preview_offsets = F.filter("offsets", lambda offset: offset < n_records).alias(
        "offsets"
    )
    readable_files = uploads.check_uploads(chunks, FeatureColumns()).filter(
        "NOT is_broken"
    )
    return (
        uploads.read_records(
            chunks,
            readable_files.select("upload_id", preview_offsets),
            FeatureColumns(),
        )
        .filter(F.col("record_no") <= n_records)
        .select("upload_id", "record_no", *uploads.raw_input_columns())
    )


def infer_column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column roles and feature order each upload would have as a training set."""
    return uploads.infer_column_roles(_read_upload_chunks(spark, data_dir))


def parse_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse text records into features, with error details for each malformed record."""
    text_records = read_table(spark, data_dir, "text_records")
    return typed_input.parse_records(text_records, "record_text", LOAN_FEATURES).select(
        "record_id",
        "n_fields",
        "error",
        "error_field",
        "error_value",
        *LOAN_FEATURES.names
    )


def validate_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each form entry's invalid numbers and any categories unknown to the current model."""
    preprocessor = get_current_bundle(
        read_table(spark, data_dir, "model_bundles")
    ).preprocessor
    entries = read_table(spark, data_dir, "form_entries")
    return (
        preprocessor.encode(typed_input.parse_form_entries(entries, LOAN_FEATURES))
        .withColumn(
            "unknown_fields",
            concat_matching_names(
                preprocessor.unknown_values(LOAN_FEATURES.categoricals)
            ),
        )
        .withColumn("is_valid", F.isnull("invalid_fields") & F.isnull("unknown_fields"))
        .select(
            "entry_id",
            "is_valid",
            "invalid_fields",
            "unknown_fields",
            *LOAN_FEATURES.names
        )
    )


def _read_upload_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    return uploads.split_uploads(read_table(spark, data_dir, "csv_uploads"))
