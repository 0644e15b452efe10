"""Wrap any MLlib estimator as a model family that uses the shared folds and training sets."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.functions.values import named
from creditloom.learning.examples import FitSpec, TrainingSets
from creditloom.learning.families import ModelFamily, MllibSettings
from creditloom.learning.trees import NODE_SCHEMA
from creditloom.operators.preprocessor import Encoding
from creditloom.operators.sampling import expand_copies
from creditloom.sources.tables import local_table


@dataclass(frozen=True)
class MllibClassifier:
    """A fitted MLlib model that reads the feature vector from the `features` column."""

    intercept: ClassVar[float] = 0.0
    family: str
    encoding: Encoding
    model: PipelineModel

    @property
    def weights(self) -> tuple[float, ...]:
        """The feature importance or coefficient of each vector slot, or empty if unavailable."""
        last_stage = self.model.stages[-1]
        for attribute in ("featureImportances", "coefficients"):
            if len(getattr(last_stage, attribute, ())) == self.encoding.n_slots:
                return tuple(getattr(last_stage, attribute).toArray().tolist())
        return ()

    def with_probability(
        self, df: DataFrame, output_col: str, condition: Column
    ) -> DataFrame:
        """Add the probability of label 1, or the 0/1 prediction if the model outputs none."""
        scored_df = self.model.transform(with_feature_vector(df, self.encoding))
        if "probability" in scored_df.columns:
            probability = vector_to_array(F.col("probability"))[1]
        else:
            probability = F.col("prediction")
        return scored_df.select(
            *map(named, df.columns), F.when(condition, probability).alias(output_col)
        )

    def node_table(self, spark: SparkSession) -> DataFrame:
        return local_table(spark, [], NODE_SCHEMA)


def create_mllib_family(
    name: str, estimator: Estimator, grid: Sequence[dict] = ()
) -> ModelFamily:
    """Create a model family from an estimator and a `ParamGridBuilder` grid.

    The estimator must read the `features` and `label` columns.
    """
    return ModelFamily(
        MllibSettings(name, estimator),
        tuple(MllibSettings(name, estimator.copy(p)) for p in grid),
    )


def fit_plugins(
    sets: TrainingSets, fits: Sequence[FitSpec]
) -> dict[FitSpec, MllibClassifier]:
    """Fit the estimators sequentially, replicating rows because not all support sample weights."""

    def fit_model(fit: FitSpec) -> MllibClassifier:
        train_df = expand_copies(weighted_vectors(sets, fit.held_out))
        model = Pipeline(stages=[fit.settings.estimator]).fit(train_df.drop("copy_no"))
        return MllibClassifier(fit.settings.family, sets.preprocessor.encoding, model)

    return {fit: fit_model(fit) for fit in fits}


def weighted_vectors(sets: TrainingSets, held_out: int | None) -> DataFrame:
    """Return one training set with the columns `features`, `label` and `n_copies`."""
    n_copies = F.get("copies", sets.set_no(held_out))
    train_df = with_feature_vector(
        sets.encoded().filter(n_copies > 0), sets.preprocessor.encoding
    )
    return train_df.select("features", "label", n_copies.alias("n_copies"))


def with_feature_vector(df: DataFrame, encoding: Encoding) -> DataFrame:
    """Assemble the encoded columns into the MLlib vector `features`, sparse if that is smaller."""
    numeric_cols = encoding.columns[: encoding.n_numerics]
    index_cols = encoding.columns[encoding.n_numerics :]
    one_hot_cols = [f"{name}_indicators" for name in index_cols]
    if index_cols:
        # Put the vocabulary sizes in the metadata so that fitting the encoder needs no data scan.
        for name, size in zip(index_cols, encoding.vocabulary_sizes):
            df = df.withMetadata(
                name, {"ml_attr": {"type": "nominal", "num_vals": size}}
            )
        # Unknown values map to an extra last category, which the encoder then drops.
        encoder = OneHotEncoder(
            inputCols=index_cols, outputCols=one_hot_cols, handleInvalid="keep"
        )
        df = encoder.fit(df).transform(df)
    assembler = VectorAssembler(
        inputCols=numeric_cols + one_hot_cols, outputCol="features"
    )
    return assembler.transform(df).drop(*one_hot_cols)
