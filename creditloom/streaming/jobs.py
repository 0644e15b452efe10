"""Streaming scoring and monitoring jobs, built from the batch operators.

Each job stores its tables and checkpoint in one folder. When restarted on that folder, it resumes
with exactly-once semantics. Rows may be arbitrarily late, so no job sets a watermark; state is
kept on disk by RocksDB. Rows can be scored per micro-batch, so streaming supports any model bundle
that batch scoring does, regardless of forest or vocabulary size.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from creditloom.functions.decisions import is_approved, verdict
from creditloom.functions.values import named
from creditloom.operators import uploads
from creditloom.operators.group_profile import compute_group_moments
from creditloom.operators.metrics import COUNTS, RATES, confusion_matrix, with_rates
from creditloom.operators.scoring import (
    PREDICTION,
    PROBABILITY,
    score,
    is_projection_only,
)
from creditloom.operators.typed_input import parse_records
from creditloom.schema import LOAN_ID, LOAN_OUTPUTS, require_columns
from creditloom.session import task_count
from creditloom.sources.bundles import Bundle
from creditloom.streaming.sinks import AppendTable, KeyedTable, SummedTable

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamJob:
    """A configured streaming query and a reader for its current output."""

    spark: SparkSession
    folder: str
    writer: DataStreamWriter
    result: Callable[[], DataFrame]

    def start(self, **trigger) -> StreamingQuery:
        """Start or resume the query. Arguments are passed to `DataStreamWriter.trigger`."""
        writer = self.writer.option("checkpointLocation", f"{self.folder}/checkpoint")
        defaults = _STATE_SETTINGS | {
            "spark.sql.shuffle.partitions": str(task_count(self.spark))
        }
        unset_keys = [key for key in defaults if self.spark.conf.get(key, None) is None]
        # A query copies the session config on start, so the defaults can be unset right after.
        try:
            for key in unset_keys:
                self.spark.conf.set(key, defaults[key])
            return (writer.trigger(**trigger) if trigger else writer).start()
        finally:
            for key in unset_keys:
                self.spark.conf.unset(key)

    def drain(self) -> DataFrame:
        """Process all available data, stop the query, and return the result."""
        self.start(availableNow=True).awaitTermination()
        return self.result()


def append_predictions(
    applications: DataFrame,
    bundle: Bundle,
    folder: str,
    keep: Sequence[str] | None = None,
) -> StreamJob:
    """Score every incoming row, including duplicates, and append the predictions to a table.

    `keep` lists the passthrough columns and defaults to all non-feature columns.
    """
    if keep is None:
        keep = [
            name for name in applications.columns if name not in bundle.features.names
        ]
    schema = _scored_schema(applications, keep, bundle)
    table = AppendTable(applications.sparkSession, f"{folder}/predictions", schema)
    feature_cols = bundle.features.names
    return _build_scoring_job(
        table, applications, feature_cols, folder, lambda df: score(df, bundle)
    )


def answer_records(records: DataFrame, bundle: Bundle, folder: str) -> StreamJob:
    """Deduplicate and score text records, quarantining invalid ones with their text and error.

    The result is the union of the prediction and quarantine tables.
    """
    spark = records.sparkSession
    is_valid = F.isnull("error")
    deduped_df = _deduplicate_stream(
        records.select("record_id", "record_text"), "record_id"
    )
    parsed_df = parse_records(deduped_df, "record_text", bundle.features)
    prediction_schema = _scored_schema(parsed_df, ["record_id"], bundle).add(
        "verdict", "string"
    )
    error_cols = ["record_id", "record_text", "error", "error_field", "error_value"]
    predictions = AppendTable(spark, f"{folder}/answers", prediction_schema)
    quarantine = AppendTable(
        spark, f"{folder}/quarantine", parsed_df.select(error_cols).schema
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        try:
            quarantine.write(batch_df.persist().filter(~is_valid), batch_id)
            scored_df = score(batch_df.filter(is_valid), bundle)
            verdict_expr = verdict(named(bundle.outputs.probability))
            predictions.write(scored_df.withColumn("verdict", verdict_expr), batch_id)
        finally:
            batch_df.unpersist()

    return StreamJob(
        spark,
        folder,
        parsed_df.writeStream.foreachBatch(write_batch),
        lambda: predictions.read().unionByName(
            quarantine.read(), allowMissingColumns=True
        ),
    )


def score_uploads(files: DataFrame, bundle: Bundle, folder: str) -> StreamJob:
    """Append predictions for accepted files to a table, then log every file in an audit table.

    A file never spans micro-batches, so its predictions are written together. The result is the
    audit table (`ledger`).
    """
    spark = files.sparkSession
    predictions = AppendTable(
        spark,
        f"{folder}/predictions",
        StructType.fromDDL(
            f"upload_id bigint, record_no bigint, {LOAN_ID} string, {PREDICTION} string,"
            f" {PROBABILITY} double"
        ),
    )
    audit_table = AppendTable(
        spark,
        f"{folder}/ledger",
        StructType.fromDDL(
            "upload_id bigint, status string, n_scored bigint, n_approved bigint,"
            " mean_probability double"
        ),
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        scored_df = uploads.score_uploads(
            uploads.split_uploads(batch_df), bundle, [LOAN_ID]
        )
        scored_df = scored_df.select("error", *predictions.schema.names).persist()
        try:
            predictions.write(scored_df.filter(F.isnull("error")), batch_id)
            audit_table.write(uploads.summarize_uploads(scored_df), batch_id)
        finally:
            scored_df.unpersist()

    return StreamJob(
        spark, folder, files.writeStream.foreachBatch(write_batch), audit_table.read
    )


def latest_decisions(applications: DataFrame, bundle: Bundle, folder: str) -> StreamJob:
    """Upsert the latest decision for each loan, ordered by `sent_at`, then `application_id`.

    The sink resolves which row is the latest, so the stream is stateless.
    """
    schema = _scored_schema(
        applications, [LOAN_ID, "application_id", "branch_id", "sent_at"], bundle
    )
    order_cols = ["sent_at", "application_id"]
    table = KeyedTable(
        applications.sparkSession, f"{folder}/decisions", schema, [LOAN_ID], order_cols
    )
    valid_df = applications.filter(F.isnotnull(LOAN_ID))
    feature_cols = bundle.features.names
    return _build_scoring_job(
        table, valid_df, feature_cols, folder, lambda df: score(df, bundle)
    )


def daily_approvals(applications: DataFrame, bundle: Bundle, folder: str) -> StreamJob:
    """Maintain deduplicated counts of scored and approved applications per branch and day."""
    key_cols = ["branch_id", "sent_day"]
    schema = StructType.fromDDL(
        "branch_id bigint, sent_day date, n_applications bigint, n_approved bigint,"
        " probability_sum double"
    )
    table = SummedTable(applications.sparkSession, f"{folder}/totals", schema, key_cols)

    def score_applications(df: DataFrame) -> DataFrame:
        day = F.to_date("sent_at").alias("sent_day")
        scored_df = score(df, bundle, outputs=LOAN_OUTPUTS)
        return scored_df.select("application_id", "branch_id", day, PROBABILITY)

    def aggregate_totals(batch_df: DataFrame) -> DataFrame:
        return batch_df.groupBy(key_cols).agg(
            F.count("*").alias("n_applications"),
            F.count_if(is_approved(F.col(PROBABILITY))).alias("n_approved"),
            F.sum(PROBABILITY).alias("probability_sum"),
        )

    def read_result() -> DataFrame:
        mean = F.col("probability_sum") / F.col("n_applications")
        return table.read().withColumn("mean_probability", mean).drop("probability_sum")

    input_df = applications.drop(LOAN_ID)
    if is_projection_only(bundle):
        # Score before deduplicating: a probability is much cheaper to shuffle than the features.
        deduped_df = _deduplicate_stream(score_applications(input_df), "application_id")
        job = _build_scoring_job(table, deduped_df, [], folder, aggregate_totals)
    else:
        deduped_df = _deduplicate_stream(input_df, "application_id")
        feature_cols = bundle.features.names
        job = _build_scoring_job(
            table,
            deduped_df,
            feature_cols,
            folder,
            lambda df: aggregate_totals(score_applications(df)),
        )
    return replace(job, result=read_result)


def weekly_profile(
    applications: DataFrame, feature_cols: Sequence[str], folder: str
) -> StreamJob:
    """Maintain the weekly missing count, mean, standard deviation and range of numeric features.

    Weeks start on Monday.
    """
    day = F.to_date("sent_at")
    weekly_df = applications.withColumn("week_start", F.date_sub(day, F.weekday(day)))
    profile_df = compute_group_moments(weekly_df, ["week_start"], feature_cols)
    return _build_upsert_job(profile_df, folder, "profile", ["week_start", "feature"])


def running_metrics(
    scored_df: DataFrame, group_cols: Sequence[str], folder: str
) -> StreamJob:
    """Maintain per-model confusion matrix counts and rates from `label` and `score` rows."""
    metrics_df = with_rates(confusion_matrix(scored_df, group_cols)).select(
        *group_cols, "n_rows", *COUNTS, *RATES
    )
    return _build_upsert_job(metrics_df, folder, "metrics", group_cols)


def _deduplicate_stream(df: DataFrame, key_col: str) -> DataFrame:
    """Deduplicate a stream by `key_col`.

    Spark shuffles every row to the task that holds its key's state. Duplicates are dropped within
    each Arrow batch before the shuffle, so a frequently redelivered row cannot cause skew.
    """

    @F.arrow_udf("boolean")
    def is_first(keys: pa.Array) -> pa.Array:
        return pc.equal(pc.index_in(keys, keys), np.arange(len(keys)))

    # The flag is nondeterministic because it depends on Arrow batch boundaries. Adding it as a
    # column lets it share a Python worker with tree scoring.
    flagged_df = df.withColumn("_is_first", is_first.asNondeterministic()(key_col))
    return flagged_df.filter("_is_first").drop("_is_first").dropDuplicates([key_col])


def _scored_schema(df: DataFrame, keep: Sequence[str], bundle: Bundle) -> StructType:
    """Return the schema of the `keep` columns followed by the bundle's output columns."""
    schema = StructType([df.schema[name] for name in keep])
    return schema.add(bundle.outputs.prediction, "string").add(
        bundle.outputs.probability, "double"
    )


def _build_scoring_job(
    table: AppendTable,
    df: DataFrame,
    feature_cols: Sequence[str],
    folder: str,
    transform: Callable[[DataFrame], DataFrame],
) -> StreamJob:
    """Build a job that transforms and writes each micro-batch. Fail fast on missing features."""
    require_columns(df, feature_cols)
    writer = df.writeStream.foreachBatch(
        lambda batch_df, batch_id: table.write(transform(batch_df), batch_id)
    )
    return StreamJob(df.sparkSession, folder, writer, table.read)


def _build_upsert_job(
    df: DataFrame, folder: str, table_name: str, key_cols: Sequence[str]
) -> StreamJob:
    table = KeyedTable(df.sparkSession, f"{folder}/{table_name}", df.schema, key_cols)
    writer = df.writeStream.outputMode("update").foreachBatch(table.write)
    return StreamJob(df.sparkSession, folder, writer, table.read)
