"""Streaming jobs run as backfills, each replaying an entire stored table in micro-batches.

Rerunning a job with the same `output_dir` resumes it. To stream from a live directory, pass a
stream from `read_feed` to the same jobs in `creditloom.streaming.jobs`.
"""

from pyspark.sql import DataFrame, SparkSession

from creditloom.operators.scoring import PREDICTION, PROBABILITY
from creditloom.plans.evaluation import MODEL_KEY, labelled_scores
from creditloom.schema import LOAN_FEATURES, LOAN_ID
from creditloom.sources.bundles import Bundle, get_current_bundle
from creditloom.sources.storage import new_folder
from creditloom.sources.tables import read_table
from creditloom.streaming import jobs
from creditloom.streaming.feeds import replay_table


def score_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score applications as they arrive and append the predictions to a table."""
    inputs = _load_scoring_inputs(spark, data_dir, "incoming_applications", output_dir)
    return jobs.append_predictions(*inputs, keep=["application_id", LOAN_ID]).drain()


def stream_score_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate and score text records as they arrive, quarantining invalid ones."""
    inputs = _load_scoring_inputs(spark, data_dir, "text_records", output_dir)
    results = jobs.answer_records(*inputs).drain()
    return results.select(
        "record_id", "error", "error_field", PREDICTION, PROBABILITY, "verdict"
    )


def stream_score_uploads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score CSV files as they are uploaded and record the status of each upload."""
    return jobs.score_uploads(
        *_load_scoring_inputs(spark, data_dir, "csv_uploads", output_dir)
    ).drain()


def stream_latest_decisions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the latest decision per loan as new and corrected applications arrive."""
    inputs = _load_scoring_inputs(spark, data_dir, "incoming_applications", output_dir)
    return jobs.latest_decisions(*inputs).drain()


def stream_daily_approvals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain daily counts of scored and approved applications per branch."""
    inputs = _load_scoring_inputs(spark, data_dir, "incoming_applications", output_dir)
    return jobs.daily_approvals(*inputs).drain()


def stream_input_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a weekly profile of numeric features: missing count, mean, stddev, min and max."""
    output_path = output_dir or new_folder(spark, "stream")
    stream_df = replay_table(spark, data_dir, "incoming_applications", output_path)
    return jobs.weekly_profile(stream_df, LOAN_FEATURES.numerics, output_path).drain()


def stream_validation_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each model's confusion matrix and metrics as training runs log their scores."""
    output_path = output_dir or new_folder(spark, "stream")
    stream_df = replay_table(spark, data_dir, "validation_scores", output_path)
    return jobs.running_metrics(
        labelled_scores(stream_df), MODEL_KEY, output_path
    ).drain()


def _load_scoring_inputs(
    spark: SparkSession, data_dir: str, table: str, output_dir: str | None
) -> tuple[DataFrame, Bundle, str]:
    """Return the input stream, current bundle and output path. Fails fast if no bundle exists."""
    bundle = get_current_bundle(read_table(spark, data_dir, "model_bundles"))
    output_path = output_dir or new_folder(spark, "stream")
    return replay_table(spark, data_dir, table, output_path), bundle, output_path
