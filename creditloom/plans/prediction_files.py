"""Score CSV files and write the predictions as CSV."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.functions.values import named
from creditloom.operators import scoring, typed_input, uploads
from creditloom.operators.ranges import limit_per_group
from creditloom.schema import LOAN_ID
from creditloom.sources import csv_files
from creditloom.sources.bundles import Bundle, load_bundle
from creditloom.sources.storage import materialize
from creditloom.sources.tables import write_table

_OUTPUT_KEY = ["branch_id", "output_name"]


def predict_folder(
    spark: SparkSession,
    csv_path: str,
    model_dir: str,
    output_dir: str,
    id_column: str = LOAN_ID,
) -> DataFrame:
    """Run `predict_files` on a CSV file or directory, using the bundle in `model_dir`."""
    bundle = load_bundle(spark, model_dir)
    return predict_files(
        csv_files.read_as_uploads(spark, csv_path), bundle, output_dir, id_column
    )


def predict_csv_table(
    spark: SparkSession, csv_path: str, model_dir: str, output_dir: str | None = None
) -> str:
    """Score a single-schema CSV dataset of any size and return the output path.

    Writes `scored.csv` in `output_dir` or, by default, `<stem>_predictions.csv` next to the input;
    the default path must not already exist. The output contains the raw input columns,
    `invalid_fields` (invalid numeric fields), and the prediction and probability for valid records.
    """
    bundle = load_bundle(spark, model_dir)
    raw_records = csv_files.read_csv_texts(spark, csv_path)
    parsed = typed_input.parse_form_entries(
        raw_records.withColumn("_input", F.struct("*")), bundle.features
    )
    result_columns = map(
        named, ["invalid_fields", bundle.outputs.prediction, bundle.outputs.probability]
    )
    scored = scoring.score(parsed, bundle, F.isnull("invalid_fields")).select(
        "_input.*", *result_columns
    )
    if output_dir:
        return csv_files.write_csv(scored, output_dir, "scored")
    input_dir, file_name = posixpath.split(csv_path.rstrip("/"))
    output_name = f"{posixpath.splitext(file_name)[0]}_predictions"
    return csv_files.write_csv(scored, input_dir or ".", output_name, replace=False)


def predict_files(
    files: DataFrame, bundle: Bundle, output_dir: str, id_column: str = LOAN_ID
) -> DataFrame:
    """Write `<name>_predictions.csv` for each accepted file and return the scored records.

    Accepted files are deduplicated by branch and output name, keeping the most recently sent. The
    `rejected_files` table lists the reason and all missing columns for each rejected file.
    """
    chunks = uploads.split_uploads(files)
    resolved_files = _resolve_file_outputs(
        files, uploads.check_uploads(chunks, bundle.features)
    )
    is_accepted = F.isnull("_refusal")
    records = uploads.read_records_with_rejections(
        chunks, resolved_files, is_accepted, bundle.features, [id_column]
    )
    result_columns = [
        *map(named, [id_column, bundle.outputs.prediction, bundle.outputs.probability])
    ]
    record_columns = ["record_no", "upload_id", *result_columns]
    scored = scoring.score(records, bundle, is_accepted)
    scored = materialize(
        scored.select("_refusal", "_n_chunks", "_place.*", *record_columns)
    )

    file_statuses = scored.filter(F.zeroifnull("record_no") <= 1)
    file_statuses = materialize(file_statuses.select("_refusal", *_OUTPUT_KEY))
    rejected_files = (
        file_statuses.filter(~is_accepted).select("_refusal.*").drop("sent_at")
    )
    write_table(rejected_files, output_dir, "rejected_files")

    # A single-chunk file is still in one partition, unless scoring shuffled its records.
    is_colocated = (F.col("_n_chunks") == 1) & F.lit(scoring.is_projection_only(bundle))
    colocated = scored.filter(is_accepted & is_colocated).select(
        *_OUTPUT_KEY, *record_columns
    )
    distributed = scored.filter(is_accepted & ~is_colocated).select(
        *_OUTPUT_KEY, *record_columns
    )
    output_keys = file_statuses.filter(is_accepted).select(_OUTPUT_KEY)
    return csv_files.write_prediction_files(
        distributed, output_keys, output_dir, gathered=colocated
    )


def _resolve_file_outputs(files: DataFrame, validation_results: DataFrame) -> DataFrame:
    """Return files with their `offsets` and either a `_refusal` or `_place` and `_n_chunks`.

    Files superseded by a later upload are dropped, so their records are never scored. File metadata
    is nested in structs to avoid name collisions with feature or output columns.
    """
    metadata = files.select("upload_id", "branch_id", "sent_at", "file_name")
    # Both sides have one narrow row per file, so use a shuffle hash join to avoid sorting.
    validated = validation_results.join(metadata.hint("shuffle_hash"), "upload_id")
    is_accepted = F.col("status") == uploads.ACCEPTED

    rejection = F.struct(
        *metadata.columns, F.col("status").alias("reason"), "missing_columns"
    )
    rejected_files = validated.filter(~is_accepted).select(
        "upload_id", "offsets", rejection.alias("_refusal")
    )

    output_name = uploads.output_name(F.col("file_name"))
    accepted_files = validated.filter(is_accepted).withColumn(
        "output_name", output_name
    )
    latest_files = limit_per_group(
        accepted_files, _OUTPUT_KEY, [F.desc("sent_at"), F.desc("upload_id")], 1
    ).select(
        "upload_id",
        "offsets",
        F.struct(*_OUTPUT_KEY).alias("_place"),
        F.array_size("offsets").alias("_n_chunks"),
    )
    return latest_files.unionByName(rejected_files, allowMissingColumns=True)
