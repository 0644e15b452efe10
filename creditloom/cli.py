"""The command line: profile, train, predict, follow a stream, or run a ready-made job."""

import argparse
import importlib
import inspect
import pkgutil
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom import plans
from creditloom.functions.values import named
from creditloom.learning.families import REGISTRY
from creditloom.operators.scoring import score
from creditloom.plans import prediction_files, predictions, workflow
from creditloom.schema import LOAN_ID, LOAN_LAYOUT, LOAN_OUTPUTS, Layout, Outputs
from creditloom.session import get_spark
from creditloom.sources.bundles import MissingArtifactsError, load_bundle
from creditloom.sources.storage import Workspace
from creditloom.sources.tables import local_table, read_table, write_table
from creditloom.streaming import jobs
from creditloom.streaming.feeds import APPLICATION_IDS, read_applications, read_feed

PREVIEW_ROWS = 20

# The streaming jobs that score, and the kind of rows that each one follows.
_STREAMING_JOBS = {
    "predictions": (jobs.append_predictions, "incoming_applications"),
    "decisions": (jobs.latest_decisions, "incoming_applications"),
    "approvals": (jobs.daily_approvals, "incoming_applications"),
    "records": (jobs.answer_records, "text_records"),
    "uploads": (jobs.score_uploads, "csv_uploads"),
}


def main(arguments: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(arguments)
    if options.command is _jobs:
        _jobs()
        return 0
    try:
        options.command(get_spark(), options)
    except (MissingArtifactsError, FileExistsError, ValueError) as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def get_builtin_jobs() -> dict[str, Callable[..., DataFrame]]:
    """The functions of `creditloom.plans` that need nothing but a session and a data folder."""
    found = {}
    for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        imported = importlib.import_module(module.name)
        for name, job in inspect.getmembers(imported, inspect.isfunction):
            parameters = inspect.signature(job).parameters.values()
            required = [p.name for p in parameters if p.default is p.empty]
            if required == ["spark", "data_dir"] and not name.startswith("_"):
                found[name] = job
    return dict(sorted(found.items()))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="creditloom", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def command(action: Callable) -> argparse.ArgumentParser:
        added = commands.add_parser(action.__name__.lstrip("_"), help=action.__doc__)
        added.set_defaults(command=action)
        return added

    profile = command(_profile)
    train = command(_train)
    for each in (profile, train):
        each.add_argument("source", help="header CSV, or a path that ends in .parquet")
        each.add_argument(
            "--report", required=True, help="folder for the report tables"
        )
        each.add_argument("--target", default=LOAN_LAYOUT.target)
        each.add_argument(
            "--positive", default=LOAN_LAYOUT.positive, help="target of label 1"
        )
        each.add_argument(
            "--key", default=LOAN_LAYOUT.key, help="unique column; made if absent"
        )
        each.add_argument(
            "--ignore", nargs="*", default=LOAN_LAYOUT.ignored, help="other ids"
        )
    train.add_argument("--model", required=True, help="folder for the winning bundle")
    train.add_argument(
        "--families", nargs="+", choices=REGISTRY, default=list(REGISTRY)
    )
    train.add_argument(
        "--negative", default=LOAN_OUTPUTS.negative, help="answer for label 0"
    )
    train.add_argument("--prediction-column", default=LOAN_OUTPUTS.prediction)
    train.add_argument("--probability-column", default=LOAN_OUTPUTS.probability)

    predict = command(_predict)
    follow = command(_follow)
    for each in (command(_check), predict, follow):
        each.add_argument("--model", required=True, help="folder of a saved bundle")
    given = predict.add_mutually_exclusive_group(required=True)
    given.add_argument(
        "--files", help="CSV file or folder; each file may have its own layout"
    )
    given.add_argument(
        "--table", help="header CSV of any size, or a path that ends in .parquet"
    )
    given.add_argument(
        "--row", action="append", help="comma-separated values in feature order"
    )
    predict.add_argument(
        "--output", help="folder for predictions; for a CSV table, its own"
    )
    predict.add_argument(
        "--id-column", default=LOAN_ID, help="copied to prediction files"
    )

    follow.add_argument("stream", choices=_STREAMING_JOBS)
    follow.add_argument("feed", help="folder into which Parquet files arrive")
    follow.add_argument(
        "--output", required=True, help="folder for the tables and the checkpoint"
    )
    follow.add_argument(
        "--columns", default=APPLICATION_IDS, help="non-features, as DDL"
    )
    follow.add_argument(
        "--once", action="store_true", help="stop when all that is there is done"
    )

    command(_jobs)
    run = command(_run)
    run.add_argument("job", choices=get_builtin_jobs(), metavar="job")
    run.add_argument("data_dir", help="folder of the Parquet tables")
    run.add_argument(
        "--output", help="folder for the result and whatever else the job writes"
    )
    return parser


def _profile(spark: SparkSession, options: argparse.Namespace) -> None:
    """describe a training set"""
    layout = _build_layout(options)
    with Workspace(spark, "training-set") as work:
        table = workflow.load_training_table(
            spark, _resolve_source(spark, options.source), layout, work
        )
        _show_preview(workflow.write_profile(table, options.report, layout))


def _train(spark: SparkSession, options: argparse.Namespace) -> None:
    """compare and tune model families, and save the best model"""
    families = [family for name, family in REGISTRY.items() if name in options.families]
    source = _resolve_source(spark, options.source)
    layout = _build_layout(options)
    columns = (options.prediction_column, options.probability_column)
    outputs = Outputs(*columns, options.positive, options.negative)
    ranked = workflow.train(
        spark, source, options.report, options.model, layout, families, outputs
    )
    _show_preview(ranked.orderBy("auc_rank"))


def _check(spark: SparkSession, options: argparse.Namespace) -> None:
    """show a saved model's feature order and choices, or what it lacks"""
    bundle = load_bundle(spark, options.model)
    print(f"family: {bundle.classifier.family}")
    print(f"feature order: {', '.join(bundle.features.names)}")
    for encoder in bundle.preprocessor.categoricals:
        first = [
            row.category
            for row in encoder.table(spark).orderBy("index").head(PREVIEW_ROWS)
        ]
        print(f"{encoder.feature} ({encoder.size} categories): {first}")


def _predict(spark: SparkSession, options: argparse.Namespace) -> None:
    """score applications with a saved model"""
    model, output = options.model, options.output
    if options.row:
        lines = local_table(
            spark, [(row,) for row in options.row], "record_text string"
        )
        bundle = load_bundle(spark, model)
        answers = predictions.score_text_records(lines, bundle)
        prediction = bundle.outputs.prediction
        error = F.concat_ws(" ", "error", "error_field", "error_value").alias("error")
        _show_preview(
            answers.select(
                "record_text", named(prediction), "verdict", "probability_text", error
            )
        )
    elif options.table and isinstance(
        table := _resolve_source(spark, options.table), str
    ):
        print(prediction_files.predict_csv_table(spark, table, model, output))
    elif not output:
        raise ValueError("--files and a Parquet --table need an --output folder")
    elif options.files:
        files = options.files
        id_column = options.id_column
        _show_preview(
            prediction_files.predict_folder(spark, files, model, output, id_column)
        )
        _show_preview(read_table(spark, output, "rejected_files"))
    else:
        _show_preview(
            write_table(score(table, load_bundle(spark, model)), output, "scored")
        )


def _follow(spark: SparkSession, options: argparse.Namespace) -> None:
    """score requests as they arrive in a folder"""
    build, table = _STREAMING_JOBS[options.stream]
    bundle = load_bundle(spark, options.model)
    if table == "incoming_applications":
        feed = read_applications(spark, options.feed, bundle.features, options.columns)
    else:
        feed = read_feed(spark, options.feed, table)
    job = build(feed, bundle, options.output)
    if options.once:
        _show_preview(job.drain())
    else:
        job.start().awaitTermination()


def _jobs() -> None:
    """list the ready-made jobs"""
    for name, job in get_builtin_jobs().items():
        print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    """run a ready-made job on a folder of tables"""
    job = get_builtin_jobs()[options.job]
    output = options.output
    writes = (
        {"output_dir": output}
        if "output_dir" in inspect.signature(job).parameters
        else {}
    )
    result = job(spark, options.data_dir, **writes)
    _show_preview(write_table(result, output, options.job) if output else result)


def _build_layout(options: argparse.Namespace) -> Layout:
    return Layout(options.key, options.target, options.positive, tuple(options.ignore))


def _resolve_source(spark: SparkSession, path: str) -> DataFrame | str:
    return spark.read.parquet(path) if path.rstrip("/").endswith(".parquet") else path


def _show_preview(rows: DataFrame) -> None:
    rows.show(PREVIEW_ROWS, truncate=False)
