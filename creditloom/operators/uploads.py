"""Validate, parse and score CSV uploads, given as rows with an `upload_id` and the full `csv_text`.

Each file is first split into chunks of lines and repartitioned, so a large upload does not cause a
straggler task. File-level validation results are aggregated from the chunks and joined back to them
without shuffling the text a second time.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditloom.functions.csv_text import (
    csv_fields,
    csv_lines,
    is_whole_line,
    unless_na,
)
from creditloom.functions.decisions import is_approved
from creditloom.functions.text import is_invalid_number, parse_number, null_if_invalid
from creditloom.functions.values import named, concat_matching_names, string_array
from creditloom.operators.scoring import PREDICTION, PROBABILITY, score
from creditloom.schema import LOAN_LAYOUT, FeatureColumns, Layout
from creditloom.session import task_count
from creditloom.sources.bundles import Bundle

ACCEPTED = "accepted"
BROKEN = "broken"

CHUNK_RECORDS = 1000
# Each chunk is sliced from a copy of the file's lines, so past this limit the chunk size grows instead.
MAX_CHUNKS = 128

_CHUNK_KEY = ["upload_id", "offset"]


def split_uploads(
    uploads_df: DataFrame, chunk_records: int = CHUNK_RECORDS
) -> DataFrame:
    """Split files into chunks with the `header`, a slice of `lines` and its starting `offset`.

    Every file yields at least one chunk. The header is null if the file has none or ends inside quotes.
    """
    lines = F.col("lines")
    n_records = F.greatest(F.array_size(lines) - 1, F.lit(0))
    chunk_size = F.greatest(
        F.lit(chunk_records), F.ceil(n_records / MAX_CHUNKS).cast("int")
    )
    offsets = F.sequence(F.lit(0), F.greatest(n_records - 1, F.lit(0)), chunk_size)
    is_parseable = is_whole_line(F.try_element_at(lines, F.lit(-1)))
    return (
        uploads_df.filter(F.isnotnull("upload_id"))
        .select("upload_id", csv_lines(F.col("csv_text")).alias("lines"))
        .withColumn("header", F.when(is_parseable, csv_fields(F.get(lines, 0))))
        .withColumn("offset", F.explode(offsets))
        .withColumn("lines", F.slice(lines, F.col("offset") + 2, chunk_size))
        .repartition(task_count(uploads_df.sparkSession), *_CHUNK_KEY)
    )


def check_uploads(
    chunks_df: DataFrame, features: FeatureColumns, layout: Layout = LOAN_LAYOUT
) -> DataFrame:
    """Validate uploads, returning one row per file with its `status` and diagnostics.

    The status is the first match among 'broken', 'missing_columns', 'no_records', 'bad_number'
    and 'accepted'. The diagnostics, null for a 'broken' file, are `n_records`, `missing_columns`,
    `n_extra_columns` and `n_bad_numbers`. `offsets` lists the file's chunk offsets.
    """
    header = F.col("header")
    expected_cols = string_array([*features.names, *layout.ignored, layout.target])
    extra_cols = F.filter(header, lambda name: ~F.array_contains(expected_cols, name))
    chunk_stats_df = (
        _parse_typed_records(chunks_df, FeatureColumns(features.numerics))
        .groupBy(*_CHUNK_KEY, "header")
        .agg(
            F.count("record_no").alias("n_records"),
            F.max(F.array_size("fields")).alias("widest"),
            F.sum("n_bad_numbers").alias("n_bad_numbers"),
        )
    )
    is_malformed = header.isNull() | (F.zeroifnull("widest") > F.array_size(header))
    file_stats_df = chunk_stats_df.groupBy("upload_id").agg(
        F.bool_or(is_malformed).alias("is_broken"),
        F.any_value(header).alias("header"),
        F.sum("n_records").alias("n_records"),
        F.sum("n_bad_numbers").alias("n_bad_numbers"),
        F.collect_list("offset").alias("offsets"),
    )
    diagnostics = {
        "n_records": F.col("n_records"),
        "missing_columns": concat_matching_names(
            {n: ~F.array_contains(header, n) for n in features.names}
        ),
        "n_extra_columns": F.array_size(extra_cols),
        "n_bad_numbers": F.col("n_bad_numbers"),
    }
    status = (
        F.when(F.col("is_broken"), BROKEN)
        .when(diagnostics["missing_columns"].isNotNull(), "missing_columns")
        .when(F.col("n_records") == 0, "no_records")
        .when(F.col("n_bad_numbers") > 0, "bad_number")
        .otherwise(ACCEPTED)
    )
    return file_stats_df.select(
        "upload_id",
        status.alias("status"),
        *[
            F.when(~F.col("is_broken"), value).alias(name)
            for name, value in diagnostics.items()
        ],
        "is_broken",
        "offsets",
    )


def read_records(
    chunks_df: DataFrame,
    files_df: DataFrame,
    features: FeatureColumns,
    text_cols: Sequence[str] = (),
) -> DataFrame:
    """Return one row per record of the files in `files_df` (`check_uploads` rows with `offsets`).

    Each record has its file's columns, a `record_no`, its raw `fields`, and the features and extra
    `text_cols` resolved by header name. Invalid numbers become null and count in `n_bad_numbers`.
    """
    records_df = _parse_typed_records(
        _join_files(chunks_df, files_df), features, text_cols
    )
    return records_df.filter(F.isnotnull("record_no"))


def read_records_with_rejections(
    chunks_df: DataFrame,
    files_df: DataFrame,
    is_selected: Column,
    features: FeatureColumns,
    text_cols: Sequence[str] = (),
) -> DataFrame:
    """Read selected files as in `read_records`, plus a row with null `record_no` per rejected file.

    A selected file with no records also gets such a row. Records and rejections thus share one query
    plan, which splits and shuffles the text only once.
    """
    selected_df = (
        _join_files(chunks_df, files_df)
        .filter(is_selected | (F.col("offset") == 0))
        .withColumns(
            {name: F.when(is_selected, F.col(name)) for name in ("header", "lines")}
        )
    )
    return _parse_typed_records(selected_df, features, text_cols)


def score_uploads(
    chunks_df: DataFrame, bundle: Bundle, text_cols: Sequence[str] = ()
) -> DataFrame:
    """Score the records of accepted files, and return one row with the `error` per rejected file.

    Error rows have `record_no` 0. Each record has its file's `input_columns` and its `input_fields`.
    """
    files_df = check_uploads(chunks_df, bundle.features).select(
        "upload_id", "offsets", F.nullif("status", F.lit(ACCEPTED)).alias("error")
    )
    is_accepted = F.isnull("error")
    records_df = read_records_with_rejections(
        chunks_df, files_df, is_accepted, bundle.features, text_cols
    )
    outputs = replace(bundle.outputs, prediction=PREDICTION, probability=PROBABILITY)
    return score(records_df, bundle, is_accepted, outputs).select(
        "upload_id",
        F.zeroifnull("record_no").alias("record_no"),
        "error",
        *raw_input_columns(),
        *map(named, text_cols),
        PREDICTION,
        PROBABILITY,
    )


def summarize_uploads(scored_df: DataFrame) -> DataFrame:
    """Aggregate the output of `score_uploads` into a status and approval statistics per file."""
    status = F.coalesce("error", F.lit(ACCEPTED)).alias("status")
    return scored_df.groupBy("upload_id", status).agg(
        F.count(PROBABILITY).alias("n_scored"),
        F.count_if(is_approved(F.col(PROBABILITY))).alias("n_approved"),
        F.avg(PROBABILITY).alias("mean_probability"),
    )


def infer_column_roles(chunks_df: DataFrame, layout: Layout = LOAN_LAYOUT) -> DataFrame:
    """Infer each column's role and `feature_no` from its values, for every well-formed file.

    A feature is categorical if any value is not a valid number. Numeric features are numbered first.
    """
    field = unless_na(F.col("cell.fields"))
    role = (
        F.when(F.col("column_name").isin(*layout.ignored), "key")
        .when(F.col("column_name") == layout.target, "target")
        .when(F.col("has_text"), "categorical")
        .otherwise("numeric")
    )
    role_rank = F.nullifzero(
        F.array_position(F.lit(["numeric", "categorical"]), F.col("column_role"))
    )
    file_window = Window.partitionBy("upload_id")
    feature_no = F.row_number().over(
        file_window.orderBy(role_rank.asc_nulls_last(), "column_no")
    )
    return (
        _explode_records(chunks_df)
        .withColumn("fields", F.coalesce("fields", F.array()))
        .select(
            "upload_id",
            F.posexplode(F.arrays_zip("header", "fields")).alias("index", "cell"),
        )
        .groupBy(
            "upload_id",
            (F.col("index") + 1).alias("column_no"),
            F.col("cell.header").alias("column_name"),
        )
        .agg(
            F.count(field).alias("n_present"),
            F.bool_or(is_invalid_number(parse_number(field))).alias("has_text"),
        )
        .withColumn("column_role", role)
        .withColumn("feature_no", F.when(role_rank.isNotNull(), feature_no))
        # A field past the end of the header has no column name and makes its file malformed.
        .withColumn("is_broken", F.bool_or(F.isnull("column_name")).over(file_window))
        .filter(~F.col("is_broken"))
        .drop("has_text", "is_broken")
    )


def raw_input_columns() -> tuple[Column, Column]:
    """Return a record's `input_columns` and the matching raw strings or nulls as `input_fields`."""
    fields = F.transform("header", lambda _, index: unless_na(F.get("fields", index)))
    return F.col("header").alias("input_columns"), fields.alias("input_fields")


def output_name(file_name: Column) -> Column:
    """The name of a file's predictions: 'march.v2.csv' gives 'march.v2_predictions.csv'."""
    return F.concat(
        F.regexp_replace(file_name, r"\.[^.]*+\z", ""), F.lit("_predictions.csv")
    )


def _join_files(chunks_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Join file-level columns to the chunks. Joining on the chunk key avoids skew from large files."""
    return chunks_df.join(
        files_df.withColumn("offset", F.explode("offsets")).drop("offsets"), _CHUNK_KEY
    )


def _explode_records(chunks_df: DataFrame) -> DataFrame:
    """Return a row per line with `record_no` and `fields`, or one with nulls for an empty chunk."""
    return (
        chunks_df.select("*", F.posexplode_outer("lines").alias("index", "line"))
        .withColumn("record_no", (F.col("offset") + F.col("index") + 1).cast("long"))
        .withColumn("fields", csv_fields(F.col("line")))
        .drop("lines", "index", "line")
    )


def _parse_typed_records(
    chunks_df: DataFrame, features: FeatureColumns, text_cols: Sequence[str] = ()
) -> DataFrame:
    """Extend `_explode_records` with feature and text columns, resolving names once per chunk."""
    names = [*features.names, *text_cols]
    numerics = features.numerics
    indexes = F.transform(
        string_array(names), lambda name: F.array_position("header", name) - 1
    )
    selected_fields = F.transform(
        "_places", lambda index: unless_na(F.get("fields", index))
    )
    values = {name: F.get("_picked", i) for i, name in enumerate(names)}
    values |= {name: parse_number(values[name]) for name in numerics}
    validated_cols = {name: null_if_invalid(named(name)) for name in numerics}
    validated_cols["n_bad_numbers"] = sum(
        [is_invalid_number(named(name)).cast("int") for name in numerics], F.lit(0)
    )
    return (
        _explode_records(chunks_df.withColumn("_places", indexes.cast("array<int>")))
        .withColumn("_picked", selected_fields)
        .withColumns(values)
        .withColumns(validated_cols)
        .drop("_places", "_picked")
    )
