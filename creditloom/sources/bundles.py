"""Model bundles: a preprocessor, a classifier and their feature columns, stored together.

Bundles are loaded from a table with one row per saved model, or from a folder written by
`save_bundle`. Each save adds a version and writes its commit marker last. Readers use the latest
committed version, so they never see a partial write and nothing has to be deleted.
"""

import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, astuple, dataclass, field
from datetime import datetime
from functools import reduce

import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from creditloom.functions.values import concat_matching_names
from creditloom.learning.classifiers import (
    MAX_BROADCAST_NODES,
    Classifier,
    LinearModel,
    StoredTrees,
    TreeEnsemble,
)
from creditloom.learning.mllib import MllibClassifier
from creditloom.learning.trees import NODE_SCHEMA, trees_from_nodes
from creditloom.operators.fitting import PreprocessorTables, store_vocabulary
from creditloom.operators.preprocessor import (
    SHORT_VOCABULARY,
    CategoryEncoding,
    NumericScaling,
    Preprocessor,
)
from creditloom.schema import LOAN_OUTPUTS, FeatureColumns, Outputs
from creditloom.session import run_concurrently
from creditloom.sources import storage
from creditloom.sources.tables import local_table, table_path, write_tables

ARTIFACTS = ("preprocessor", "classifier", "feature_columns")

# Schemas of a saved bundle's tables. Each table is stored under its artifact's folder.
_TABLE_SCHEMAS = {
    "preprocessor/features": (
        "feature_no int, feature_role string, feature string, fill_value double, center double,"
        " spread double, fill_category string, n_categories bigint"
    ),
    "preprocessor/categories": "feature string, category string, index int",
    "classifier/model": (
        "family string, intercept double, weights array<double>, in_mllib boolean,"
        " outputs string, settings string"
    ),
    "classifier/nodes": f"{NODE_SCHEMA}, subtree_no int",
    "feature_columns/names": "numerics array<string>, categoricals array<string>",
}
_MLLIB_MODEL = "classifier/mllib"
_VERSION_PREFIX = "version-"


class MissingArtifactsError(FileNotFoundError):
    """Raised when no complete bundle exists; `artifacts` lists the missing artifacts."""

    def __init__(self, location: str, artifacts: Sequence[str]):
        super().__init__(
            f"No complete model bundle in {location}. Missing: {', '.join(artifacts)}"
        )
        self.artifacts = list(artifacts)


@dataclass(frozen=True)
class Bundle:
    """The model artifacts required for scoring.

    Bundles loaded from a table have an ID and a timestamp. Those trained here record `settings`.
    """

    features: FeatureColumns
    preprocessor: Preprocessor
    classifier: Classifier
    bundle_id: int | None = None
    saved_at: datetime | None = None
    outputs: Outputs = LOAN_OUTPUTS
    settings: Mapping[str, object] = field(default_factory=dict)


def is_complete() -> Column:
    """Return a predicate that is true for bundle rows whose artifacts are all non-null."""
    has_preprocessor, has_classifier, has_feature_columns = map(F.isnotnull, ARTIFACTS)
    return has_preprocessor & has_classifier & has_feature_columns


def check_bundles(bundles_df: DataFrame) -> DataFrame:
    """Report each bundle's missing artifacts and whether it is the current bundle."""
    current_id = (
        _complete_bundles_newest_first(bundles_df).select("bundle_id").limit(1).scalar()
    )
    all_categories = F.flatten("preprocessor.categoricals.categories")
    return bundles_df.select(
        "bundle_id",
        is_complete().alias("is_complete"),
        F.col("bundle_id").eqNullSafe(current_id).alias("is_current"),
        concat_matching_names({name: F.isnull(name) for name in ARTIFACTS}).alias(
            "missing_artifacts"
        ),
        F.col("classifier.family").alias("family"),
        (F.array_size("preprocessor.numerics") + F.array_size(all_categories)).alias(
            "n_slots"
        ),
    )


def get_current_bundle(bundles_df: DataFrame) -> Bundle:
    """Return the latest complete bundle by `saved_at`, breaking ties by `bundle_id`."""
    latest_bundles = collect_complete_bundles(bundles_df, last=1)
    if latest_bundles:
        return latest_bundles[0]
    null_flags = bundles_df.agg(
        *[F.bool_or(F.isnull(name)) for name in ARTIFACTS]
    ).first()
    missing = [
        name for name, has_nulls in zip(ARTIFACTS, null_flags) if has_nulls is not False
    ]
    raise MissingArtifactsError("the bundle table", missing)


def collect_complete_bundles(
    bundles_df: DataFrame, last: int | None = None, max_nodes: int = MAX_BROADCAST_NODES
) -> list[Bundle]:
    """Collect all complete bundles, or only the `last` most recent, sorted oldest first.

    At most `max_nodes` tree nodes are collected to the driver in total. The largest bundles' trees
    stay in the table to respect that limit. High-cardinality vocabularies are not collected either.
    """
    nodes = F.col("classifier.nodes")
    selected_df = (
        bundles_df.filter(is_complete())
        if last is None
        else _complete_bundles_newest_first(bundles_df).limit(last)
    )
    max_nodes_per_bundle = (
        max_nodes // last if last else _max_collectable_size(selected_df, max_nodes)
    )

    def drop_large_vocabulary(encoder: Column) -> Column:
        size = F.array_size(encoder["categories"])
        small_vocabulary = F.when(size <= SHORT_VOCABULARY, encoder["categories"])
        return encoder.withField("size", size).withField("categories", small_vocabulary)

    arrow_table = selected_df.select(
        "bundle_id",
        "saved_at",
        "feature_columns",
        "preprocessor.numerics",
        F.transform("preprocessor.categoricals", drop_large_vocabulary).alias(
            "categoricals"
        ),
        "classifier.family",
        "classifier.intercept",
        "classifier.weights",
        F.when(F.array_size(nodes) <= max_nodes_per_bundle, nodes).alias("nodes"),
    ).toArrow()

    def build_bundle(row: dict, collected_nodes: pa.ListScalar) -> Bundle:
        bundle_row_df = bundles_df.filter(F.col("bundle_id") == row["bundle_id"])

        def build_encoder(
            feature_index: int, categories: list[str] | None, **fields
        ) -> CategoryEncoding:
            if categories is not None:
                return CategoryEncoding(**fields, categories=tuple(categories))
            exploded = F.posexplode(
                F.col("preprocessor.categoricals")[feature_index]["categories"]
            )
            vocabulary = store_vocabulary(
                bundle_row_df.select(exploded.alias("no", "category")), order="no"
            )
            return CategoryEncoding(**fields, categories=vocabulary)

        preprocessor = Preprocessor(
            tuple(NumericScaling(**scaling) for scaling in row["numerics"]),
            tuple(
                build_encoder(i, **fields)
                for i, fields in enumerate(row["categoricals"])
            ),
        )
        family = row["family"]
        encoding = preprocessor.encoding
        intercept = row["intercept"]
        if family == LinearModel.family:
            classifier = LinearModel(encoding, intercept, tuple(row["weights"]))
        elif collected_nodes.is_valid:
            trees = trees_from_nodes(
                pa.Table.from_struct_array(collected_nodes.values), encoding
            )
            classifier = TreeEnsemble(family, encoding, intercept, trees)
        else:
            nodes_df = _with_subtree_columns(bundle_row_df.select(F.inline(nodes)))
            classifier = StoredTrees(family, encoding, intercept, nodes_df)
        features = _feature_columns(row["feature_columns"])
        return Bundle(
            features, preprocessor, classifier, row["bundle_id"], row["saved_at"]
        )

    bundles = map(
        build_bundle,
        arrow_table.drop_columns("nodes").to_pylist(),
        arrow_table["nodes"],
    )
    return sorted(bundles, key=lambda bundle: (bundle.saved_at, bundle.bundle_id))


def save_bundle(spark: SparkSession, bundle: Bundle, folder: str) -> None:
    """Save the bundle as a new version in `folder`, superseding any previous version."""
    classifier = bundle.classifier
    version = _next_version_path(spark, folder)
    is_mllib = isinstance(classifier, MllibClassifier)
    if is_mllib:
        classifier.model.save(f"{version}/{_MLLIB_MODEL}")
    json_fields = json.dumps(asdict(bundle.outputs)), json.dumps(dict(bundle.settings))
    model_row = (
        classifier.family,
        classifier.intercept,
        classifier.weights,
        is_mllib,
        *json_fields,
    )
    tables = {
        "classifier/model": local_table(
            spark, [model_row], _TABLE_SCHEMAS["classifier/model"]
        ),
        "classifier/nodes": _with_subtree_columns(classifier.node_table(spark)),
    }
    preprocessor = _build_preprocessor_tables(spark, bundle.preprocessor)
    _save_version(version, preprocessor, bundle.features, tables)


def load_bundle(spark: SparkSession, folder: str) -> Bundle:
    """Load the latest committed bundle. Fails before reading any data if artifacts are missing."""
    version, tables = _open_version(spark, folder, ARTIFACTS)
    preprocessor, (model_row,), (names,) = run_concurrently(
        spark,
        lambda: _collect_preprocessor(tables),
        tables["classifier/model"].collect,
        tables["feature_columns/names"].collect,
    )
    encoding = preprocessor.encoding
    if model_row.in_mllib:
        pipeline_model = PipelineModel.load(f"{version}/{_MLLIB_MODEL}")
        classifier = MllibClassifier(model_row.family, encoding, pipeline_model)
    elif model_row.family == LinearModel.family:
        classifier = LinearModel(
            encoding, model_row.intercept, tuple(model_row.weights)
        )
    else:
        nodes = tables["classifier/nodes"]
        stored_trees = StoredTrees(
            model_row.family, encoding, model_row.intercept, nodes
        )
        classifier = (
            stored_trees.collected() if stored_trees.fits_broadcast else stored_trees
        )
    return Bundle(
        _feature_columns(names),
        preprocessor,
        classifier,
        outputs=Outputs(**json.loads(model_row.outputs or "{}")),
        settings=json.loads(model_row.settings or "{}"),
    )


def missing_artifacts(spark: SparkSession, folder: str) -> list[str]:
    """List artifacts missing from the latest committed version, or all if none is committed."""
    return _find_missing_artifacts(
        spark, storage.find_last_committed(spark, folder, _VERSION_PREFIX), ARTIFACTS
    )


def save_preprocessor(
    fitted: PreprocessorTables, features: FeatureColumns, folder: str
) -> None:
    """Save a preprocessor and its feature columns without a classifier."""
    _save_version(
        _next_version_path(fitted.features.sparkSession, folder), fitted, features, {}
    )


def load_preprocessor_tables(spark: SparkSession, folder: str) -> PreprocessorTables:
    """Load the saved preprocessor as DataFrames, regardless of vocabulary size."""
    _, tables = _open_version(spark, folder, ["preprocessor"])
    return PreprocessorTables(
        tables["preprocessor/features"], tables["preprocessor/categories"]
    )


def load_preprocessor(spark: SparkSession, folder: str) -> Preprocessor:
    """Load the saved preprocessor, ready to apply."""
    _, tables = _open_version(spark, folder, ["preprocessor"])
    return _collect_preprocessor(tables)


def _complete_bundles_newest_first(bundles_df: DataFrame) -> DataFrame:
    return bundles_df.filter(is_complete()).orderBy(
        F.desc("saved_at"), F.desc("bundle_id")
    )


def _max_collectable_size(bundles_df: DataFrame, max_nodes: int) -> int:
    """Return the largest per-bundle node limit that keeps the total within `max_nodes`."""
    n_nodes = F.zeroifnull(F.array_size("classifier.nodes.node_no"))
    size_counts = bundles_df.groupBy(n_nodes).count().collect()
    for size, n_bundles in sorted(size_counts):
        max_nodes -= size * n_bundles
        if max_nodes < 0:
            return size - 1
    return max((size for size, _ in size_counts), default=0)


def _feature_columns(names: Mapping) -> FeatureColumns:
    return FeatureColumns(tuple(names["numerics"]), tuple(names["categoricals"]))


def _with_subtree_columns(nodes: DataFrame) -> DataFrame:
    """Default `subtree_no` to 0 for trees that were not trained as separate subtrees."""
    return (
        nodes
        if "subtree_no" in nodes.columns
        else nodes.withColumn("subtree_no", F.lit(0))
    )


def _next_version_path(spark: SparkSession, folder: str) -> str:
    versions = [
        n
        for n in storage.list_child_names(spark, folder)
        if n.startswith(_VERSION_PREFIX)
    ]
    next_version = int(versions[-1].split("-")[1]) + 1 if versions else 1
    # The random suffix prevents path collisions between concurrent writers.
    return f"{folder}/{_VERSION_PREFIX}{next_version:06d}-{uuid.uuid4().hex[:8]}"


def _save_version(
    version: str,
    preprocessor: PreprocessorTables,
    features: FeatureColumns,
    classifier: Mapping[str, DataFrame],
) -> None:
    spark = preprocessor.features.sparkSession
    names_df = local_table(
        spark, [astuple(features)], _TABLE_SCHEMAS["feature_columns/names"]
    )
    tables = {
        "preprocessor/features": preprocessor.features,
        "preprocessor/categories": preprocessor.categories,
        "feature_columns/names": names_df,
    }
    write_tables({**tables, **classifier}, version)
    storage.commit(spark, version)


def _find_missing_artifacts(
    spark: SparkSession, version: str | None, artifacts: Sequence[str]
) -> list[str]:
    def artifact_exists(artifact: str) -> bool:
        table_names = [
            name for name in _TABLE_SCHEMAS if name.startswith(f"{artifact}/")
        ]
        return all(
            storage.exists(spark, table_path(version, name)) for name in table_names
        )

    return [
        artifact
        for artifact in artifacts
        if version is None or not artifact_exists(artifact)
    ]


def _open_version(
    spark: SparkSession, folder: str, artifacts: Sequence[str]
) -> tuple[str, dict[str, DataFrame]]:
    version = storage.find_last_committed(spark, folder, _VERSION_PREFIX)
    missing = _find_missing_artifacts(spark, version, artifacts)
    if missing:
        raise MissingArtifactsError(folder, missing)
    return version, {
        name: spark.read.schema(schema_ddl).parquet(table_path(version, name))
        for name, schema_ddl in _TABLE_SCHEMAS.items()
        if name.split("/")[0] in artifacts
    }


def _build_preprocessor_tables(
    spark: SparkSession, preprocessor: Preprocessor
) -> PreprocessorTables:
    features = [
        ("numeric", *astuple(scaling), None, None) for scaling in preprocessor.numerics
    ]
    small_vocab_rows, large_vocab_dfs = [], []
    for encoder in preprocessor.categoricals:
        features.append(
            (
                "categorical",
                encoder.feature,
                None,
                None,
                None,
                encoder.fill_category,
                encoder.size,
            )
        )
        if isinstance(encoder.categories, DataFrame):
            large_vocab_dfs.append(
                encoder.categories.select(F.lit(encoder.feature), "category", "index")
            )
        else:
            small_vocab_rows += [
                (encoder.feature, category, i)
                for i, category in enumerate(encoder.categories)
            ]
    feature_rows = [(i, *feature) for i, feature in enumerate(features, 1)]
    categories_df = local_table(
        spark, small_vocab_rows, _TABLE_SCHEMAS["preprocessor/categories"]
    ).coalesce(1)
    return PreprocessorTables(
        local_table(
            spark, feature_rows, _TABLE_SCHEMAS["preprocessor/features"]
        ).coalesce(1),
        reduce(DataFrame.union, large_vocab_dfs, categories_df),
    )


def _collect_preprocessor(tables: Mapping[str, DataFrame]) -> Preprocessor:
    features = sorted(
        tables["preprocessor/features"].collect(), key=lambda row: row.feature_no
    )
    categoricals = [row for row in features if row.feature_role == "categorical"]
    small_vocab_features = [
        row.feature for row in categoricals if row.n_categories <= SHORT_VOCABULARY
    ]
    # Categories saved without an index are sorted by code point.
    sort_key = F.struct(F.zeroifnull("index"), "category").alias("order")
    categories_df = tables["preprocessor/categories"].select(
        sort_key, "feature", "category"
    )
    small_vocab_rows = sorted(
        categories_df.filter(F.col("feature").isin(small_vocab_features)).collect()
    )

    def build_encoder(row: Row) -> CategoryEncoding:
        if row.feature in small_vocab_features:
            vocabulary = tuple(
                entry.category
                for entry in small_vocab_rows
                if entry.feature == row.feature
            )
        else:
            vocabulary = store_vocabulary(
                categories_df.filter(F.col("feature") == row.feature), "order"
            )
        return CategoryEncoding(
            row.feature, row.fill_category, row.n_categories, vocabulary
        )

    return Preprocessor(
        tuple(
            NumericScaling(row.feature, row.fill_value, row.center, row.spread)
            for row in features
            if row.feature_role == "numeric"
        ),
        tuple(map(build_encoder, categoricals)),
    )
