"""Score requests with the current model. Every job fails fast if no bundle is complete."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.functions.decisions import is_approved, format_percentage, verdict
from creditloom.functions.values import named
from creditloom.operators import scoring, typed_input, uploads
from creditloom.operators.ranges import limit_per_group
from creditloom.operators.scoring import PREDICTION, PROBABILITY
from creditloom.plans.prediction_files import predict_files
from creditloom.schema import LOAN_ID
from creditloom.sources.bundles import Bundle, get_current_bundle
from creditloom.sources.csv_files import write_upload_copies
from creditloom.sources.storage import new_folder
from creditloom.sources.tables import read_table, write_table


def score_applications(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all incoming applications, unchanged, with prediction columns appended."""
    bundle = _load_current_bundle(spark, data_dir)
    scored = scoring.score(read_table(spark, data_dir, "incoming_applications"), bundle)
    return write_table(
        scored, output_dir or new_folder(spark, "scored"), "scored_applications"
    )


def decision_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each application's prediction, feature ablation probabilities and main reason."""
    bundle = _load_current_bundle(spark, data_dir)
    incoming = read_table(spark, data_dir, "incoming_applications")
    # Redelivered rows are exact duplicates. Drop them first, since each row is scored many times.
    applications = scoring.deduplicate_inputs(
        incoming.drop("branch_id", "sent_at", LOAN_ID), bundle
    )
    return scoring.explain(applications, bundle).select(
        "application_id",
        PREDICTION,
        PROBABILITY,
        "probabilities_without",
        "main_reason",
    )


def preview_results(spark: SparkSession, data_dir: str, n_rows: int = 20) -> DataFrame:
    """Score only the first `n_rows` applications per branch and return their predictions."""
    bundle = _load_current_bundle(spark, data_dir)
    incoming = read_table(spark, data_dir, "incoming_applications")
    preview = limit_per_group(
        incoming, ["branch_id"], ["sent_at", "application_id"], n_rows
    )
    return scoring.score(preview, bundle).select(
        "branch_id", "row_no", "application_id", LOAN_ID, PREDICTION, PROBABILITY
    )


def score_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prediction or parse error for each text record."""
    bundle = _load_current_bundle(spark, data_dir)
    return score_text_records(
        read_table(spark, data_dir, "text_records"), bundle
    ).select(
        "record_id", "error", "error_field", PREDICTION, PROBABILITY, "probability_text"
    )


def score_form_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a formatted decision per form entry. Entries with invalid numbers are not scored."""
    bundle = _load_current_bundle(spark, data_dir)
    return validate_and_score_form_entries(
        read_table(spark, data_dir, "form_entries"), bundle
    ).select(
        "entry_id",
        "invalid_fields",
        PREDICTION,
        PROBABILITY,
        "verdict",
        "probability_text",
    )


def score_uploads_with_input(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each upload as CSV with prediction columns appended, or report why it was rejected."""
    bundle = _load_current_bundle(spark, data_dir)
    target_dir = output_dir or new_folder(spark, "scored-uploads")
    chunks = uploads.split_uploads(read_table(spark, data_dir, "csv_uploads"))
    results = write_table(uploads.score_uploads(chunks, bundle), target_dir, "results")
    prediction_fields = F.array(PREDICTION, F.col(PROBABILITY).cast("string"))
    csv_columns = {
        "header": F.concat("input_columns", F.lit([PREDICTION, PROBABILITY])),
        "fields": F.concat("input_fields", prediction_fields),
    }
    write_upload_copies(
        results.filter(F.isnull("error")).withColumns(csv_columns), target_dir
    )
    return results


def predict_csv_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a predictions file for each accepted upload; see `predict_files`."""
    bundle = _load_current_bundle(spark, data_dir)
    files = read_table(spark, data_dir, "csv_uploads")
    return predict_files(files, bundle, output_dir or new_folder(spark, "predictions"))


def intake_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and rejected requests, scored applications and approvals by branch and channel."""
    bundle = _load_current_bundle(spark, data_dir)
    files = read_table(spark, data_dir, "csv_uploads")
    upload_summary = uploads.summarize_uploads(
        uploads.score_uploads(uploads.split_uploads(files), bundle)
    )
    scored_records = score_text_records(
        read_table(spark, data_dir, "text_records"), bundle
    )
    scored_entries = validate_and_score_form_entries(
        read_table(spark, data_dir, "form_entries"), bundle
    )
    count_columns = {
        "n_scored": F.isnotnull(PROBABILITY).cast("long"),
        "n_approved": F.zeroifnull(is_approved(F.col(PROBABILITY)).cast("long")),
    }
    channels = {
        "upload": upload_summary.join(
            files.select("upload_id", "branch_id"), "upload_id"
        ),
        "record": scored_records.withColumns(count_columns),
        "form": scored_entries.withColumns(count_columns),
    }
    requests = [
        df.select(
            "branch_id", F.lit(channel).alias("channel"), "n_scored", "n_approved"
        )
        for channel, df in channels.items()
    ]
    return (
        reduce(DataFrame.union, requests)
        .groupBy("branch_id", "channel")
        .agg(
            F.count("*").alias("n_requests"),
            F.count_if(F.col("n_scored") == 0).alias("n_rejected"),
            F.sum("n_scored").alias("n_scored"),
            F.sum("n_approved").alias("n_approved"),
        )
    )


def score_text_records(text_records: DataFrame, bundle: Bundle) -> DataFrame:
    """Parse and score each `record_text`, then format the prediction for display."""
    parsed = typed_input.parse_records(text_records, "record_text", bundle.features)
    return _score_and_format(parsed, bundle, F.isnull("error"))


def validate_and_score_form_entries(entries: DataFrame, bundle: Bundle) -> DataFrame:
    """Validate and score each form entry, then format the prediction for display."""
    parsed = typed_input.parse_form_entries(entries, bundle.features)
    return _score_and_format(parsed, bundle, F.isnull("invalid_fields"))


def _load_current_bundle(spark: SparkSession, data_dir: str) -> Bundle:
    return get_current_bundle(read_table(spark, data_dir, "model_bundles"))


def _score_and_format(df: DataFrame, bundle: Bundle, condition: Column) -> DataFrame:
    probability = named(bundle.outputs.probability)
    return scoring.score(df, bundle, condition).withColumns(
        {
            "verdict": verdict(probability),
            "probability_text": format_percentage(probability),
        }
    )
