"""Applying saved models to applications.

Scoring adds columns and leaves the others as they are, so input and prediction need no join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.functions.decisions import predict_status, is_approved
from creditloom.functions.values import named, struct_array, string_array
from creditloom.learning.classifiers import LinearModel, TreeEnsemble
from creditloom.schema import LOAN_OUTPUTS, Outputs, require_columns
from creditloom.sources.bundles import Bundle

PREDICTION = LOAN_OUTPUTS.prediction
PROBABILITY = LOAN_OUTPUTS.probability

_CONTRIBUTION_DECIMALS = 9


def with_probability(
    rows: DataFrame,
    bundle: Bundle,
    output: str = PROBABILITY,
    where: Column | None = None,
) -> DataFrame:
    """Add the bundle's probability of approval; null for rows that do not meet `where`.

    Fails with the list of all feature columns that the rows lack.
    """
    require_columns(rows, bundle.features.names)
    encoded = bundle.preprocessor.encode(rows)
    where = F.lit(True) if where is None else where
    scored = bundle.classifier.with_probability(encoded, output, where)
    return scored.drop(*bundle.preprocessor.encoding.columns)


def score(
    rows: DataFrame,
    bundle: Bundle,
    where: Column | None = None,
    outputs: Outputs | None = None,
) -> DataFrame:
    """Add the prediction and its probability; nulls for rows that do not meet `where`.

    They are named and worded by `outputs`, by default those that the bundle was trained with.
    """
    scored = with_probability(rows, bundle, "_probability", where)
    return _with_prediction(scored, ["_probability"], outputs or bundle.outputs)


def is_projection_only(bundle: Bundle) -> bool:
    """Whether `score` is a mere projection, which starts no job and leaves each row in its task.

    That does not hold for trees that stay in a table, nor for vocabularies that are joined.
    """
    joins = any(
        isinstance(each.categories, DataFrame)
        for each in bundle.preprocessor.categoricals
    )
    return isinstance(bundle.classifier, LinearModel | TreeEnsemble) and not joins


def deduplicate_inputs(rows: DataFrame, bundle: Bundle) -> DataFrame:
    """The distinct rows, for scoring only: an unknown category comes back as another unknown one.

    Categories of short vocabularies are shuffled as indexes, which take less room than their texts.
    """
    require_columns(rows, bundle.features.names)
    indexes, texts, unknown = {}, {}, []
    for each in bundle.preprocessor.categoricals:
        name, categories = each.feature, each.categories
        if isinstance(categories, DataFrame):
            continue
        text = named(name).cast("string")
        indexes[name] = (F.array_position(string_array(categories), text) - 1).cast(
            "int"
        )
        unknown.append(F.when(indexes[name] < 0, text))
        # The text for index -1 is longer than any category, and so is none of them.
        texts[name] = F.get(
            string_array([f"none of {categories}", *categories]), named(name) + 1
        )
    # This keeps rows apart that differ only in unknown texts. The lengths tell where each one ends.
    indexes["_unknown"] = F.concat_ws(",", *map(F.octet_length, unknown), *unknown)
    return rows.withColumns(indexes).distinct().withColumns(texts).drop("_unknown")


def explain(rows: DataFrame, bundle: Bundle) -> DataFrame:
    """`score` with the reasons: `probabilities_without` and `main_reason`.

    The first lists, in feature order, the probability with that feature alone made missing. A
    feature's push is how far its value moved the probability towards the decision. The main reason
    is the first feature with the greatest push, and null if none pushed that way.
    """
    require_columns(rows, bundle.features.names)
    fitted = bundle.preprocessor
    classifier = bundle.classifier
    all_missing = rows.sparkSession.range(1).withColumns(
        dict.fromkeys(fitted.features, F.lit(None))
    )
    fills = fitted.encode(all_missing).first()

    probability = F.col("_probability")
    rows = classifier.with_probability(fitted.encode(rows), "_probability", F.lit(True))
    without = dict.fromkeys(bundle.features.names, probability)
    for feature, column in zip(fitted.features, fitted.encoding.columns):
        # Only rows whose value differs from the fill need scoring again.
        blanked = rows.withColumns(
            {"_given": F.col(column), column: F.lit(fills[column])}
        )
        rows = classifier.with_probability(
            blanked, f"_without{column}", F.col("_given") != F.col(column)
        )
        rows = rows.withColumn(column, F.col("_given"))
        without[feature] = F.coalesce(f"_without{column}", probability)

    towards = F.when(is_approved(probability), 1).otherwise(-1)
    pushes = F.transform(
        "probabilities_without",
        lambda p: F.round(towards * (probability - p), _CONTRIBUTION_DECIMALS),
    )
    strongest = F.array_position("_pushes", F.array_max("_pushes")).cast("int")
    reason = F.when(
        F.array_max("_pushes") > 0, F.element_at(string_array(list(without)), strongest)
    )
    explained = (
        rows.withColumn("probabilities_without", F.array(*without.values()))
        .withColumn("_pushes", pushes)
        .withColumn("main_reason", reason)
        .drop("_given", "_pushes", *fitted.encoding.columns)
        .drop(*[f"_without{column}" for column in fitted.encoding.columns])
    )
    return _with_prediction(explained, ["_probability"], bundle.outputs)


def score_with_bundles(
    rows: DataFrame, bundles: Sequence[Bundle], keep: Sequence[str]
) -> DataFrame:
    """One row per row and bundle, from a single scan: `keep`, `bundle_id`, `family` and `score`."""
    results = []
    for no, bundle in enumerate(bundles):
        rows = with_probability(rows, bundle, f"_probability{no}")
        results.append(
            (bundle.bundle_id, bundle.classifier.family, F.col(f"_probability{no}"))
        )
    columns = "bundle_id bigint, family string, score double"
    return rows.select(*keep, F.inline(struct_array(results, columns)))


def score_as_of(rows: DataFrame, bundles: Sequence[Bundle], time: str) -> DataFrame:
    """Score each row with the last of the bundles saved at or before its time, adding `bundle_id`.

    The bundles must be oldest first. Rows from before the first one get nulls.
    """
    in_use = F.lit(None).cast("long")
    for bundle in bundles:
        saved_at = F.lit(bundle.saved_at.isoformat()).cast(rows.schema[time].dataType)
        in_use = F.when(F.col(time) >= saved_at, bundle.bundle_id).otherwise(in_use)
    rows = rows.withColumn("bundle_id", in_use)
    outputs = [f"_probability{no}" for no in range(len(bundles))]
    for bundle, output in zip(bundles, outputs):
        rows = with_probability(
            rows, bundle, output, F.col("bundle_id") == bundle.bundle_id
        )
    return _with_prediction(rows, outputs, LOAN_OUTPUTS)


def _with_prediction(
    rows: DataFrame, probabilities: Sequence[str], outputs: Outputs
) -> DataFrame:
    """Replace columns of which at most one is set by the decision and its probability."""
    probability = F.coalesce(*probabilities, F.lit(None).cast("double"))
    predicted = predict_status(probability, outputs.positive, outputs.negative)
    added = {outputs.prediction: predicted, outputs.probability: probability}
    return rows.withColumns(added).drop(*probabilities)
