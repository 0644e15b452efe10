"""Train any mix of models together and evaluate them with cross-validation."""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.functions.values import named, string_array
from creditloom.learning.boosting import fit_boosting
from creditloom.learning.classifiers import Classifier
from creditloom.learning.examples import FitSpec, TrainingSets
from creditloom.learning.families import (
    BoostingSettings,
    ModelFamily,
    ForestSettings,
    LogisticSettings,
    MllibSettings,
    Settings,
)
from creditloom.learning.forest import fit_forests
from creditloom.learning.logistic import fit_logistic
from creditloom.learning.mllib import fit_plugins
from creditloom.operators.metrics import evaluate
from creditloom.operators.selection import mean_over_folds
from creditloom.session import run_concurrently
from creditloom.sources.storage import materialize

# Settings keyed by family name and candidate number: 0 if untuned, else the 1-based grid index.
Candidates = Mapping[tuple[str, int], Settings]
MODEL_KEY = ("family", "candidate")


def untuned(families: Iterable[ModelFamily]) -> Candidates:
    return {(family.name, 0): family.untuned for family in families}


def build_candidates(families: Iterable[ModelFamily]) -> Candidates:
    return {
        (family.name, candidate): settings
        for family in families
        for candidate, settings in enumerate(family.grid, 1)
    }


def fit_models(
    sets: TrainingSets, settings: Iterable[Settings], progress_dir: str | None = None
) -> dict[FitSpec, Classifier]:
    """Fit every configuration on every training set. Models of the same type share data passes.

    If `progress_dir` is set, boosting is checkpointed there and resumes after an interruption.
    """
    fits = [
        FitSpec(config, fold)
        for config in dict.fromkeys(settings)
        for fold in sets.held_out
    ]
    learners = {
        LogisticSettings: fit_logistic,
        ForestSettings: fit_forests,
        MllibSettings: fit_plugins,
        BoostingSettings: partial(fit_boosting, progress_dir=progress_dir),
    }
    models = {}
    for kind in dict.fromkeys(type(fit.settings) for fit in fits):
        models |= learners[kind](
            sets, [fit for fit in fits if type(fit.settings) is kind]
        )
    return models


def score_out_of_fold(
    sets: TrainingSets, models: Mapping[FitSpec, Classifier], candidates: Candidates
) -> DataFrame:
    """Score each row per candidate, using the model trained with that row's fold held out."""
    folds = [fold for fold in sets.held_out if fold is not None]
    return _score_candidates(sets, models, candidates, folds)


def score_in_sample(
    sets: TrainingSets, models: Mapping[FitSpec, Classifier], candidates: Candidates
) -> DataFrame:
    """Score each row once per candidate, using the model trained on all rows."""
    return _score_candidates(sets, models, candidates, [None])


def fold_metrics(
    sets: TrainingSets, models: Mapping[FitSpec, Classifier], candidates: Candidates
) -> DataFrame:
    """Compute confusion counts, rates and the exact AUC per candidate and held-out fold."""
    return evaluate(score_out_of_fold(sets, models, candidates), [*MODEL_KEY, "fold"])


def build_leaderboard(
    sets: TrainingSets, models: Mapping[FitSpec, Classifier], candidates: Candidates
) -> DataFrame:
    """Return each candidate's metrics as unweighted means over the held-out folds."""
    return materialize(
        mean_over_folds(fold_metrics(sets, models, candidates), MODEL_KEY)
    )


def _score_candidates(
    sets: TrainingSets,
    models: Mapping[FitSpec, Classifier],
    candidates: Candidates,
    folds: Sequence[int | None],
) -> DataFrame:
    """Return the key, label and fold of each scored row, with `family`, `candidate` and `score`."""
    base_cols = [named(sets.key), "label", "fold"]
    encoded_df = sets.encoded().select(*base_cols, *sets.preprocessor.encoding.columns)

    def score_fold(fold: int | None, model_keys: list[tuple[str, int]]) -> DataFrame:
        df = encoded_df if fold is None else encoded_df.filter(F.col("fold") == fold)
        score_cols = [f"_score{i}" for i in range(len(model_keys))]
        for key, score_col in zip(model_keys, score_cols):
            model = models[FitSpec(candidates[key], fold)]
            df = model.with_probability(df, score_col, F.lit(True))
        families, candidate_numbers = zip(*model_keys)
        return df.select(
            *base_cols, F.posexplode(F.array(*score_cols)).alias("_no", "score")
        ).select(
            *base_cols,
            F.get(string_array(families), "_no").alias("family"),
            F.get(F.lit(list(candidate_numbers)), "_no").alias("candidate"),
            "score",
        )

    def materialize_scores(
        model_keys: list[tuple[str, int]], fold_ids: Sequence[int | None]
    ) -> DataFrame:
        return materialize(
            reduce(DataFrame.union, [score_fold(fold, model_keys) for fold in fold_ids])
        )

    # Score small models in one pass. Forests can be large, so each task holds only one.
    forest_keys = [
        key
        for key, settings in candidates.items()
        if isinstance(settings, ForestSettings)
    ]
    small_model_keys = [key for key in candidates if key not in forest_keys]
    jobs = (
        [partial(materialize_scores, small_model_keys, folds)]
        if small_model_keys
        else []
    )
    jobs += [
        partial(materialize_scores, [key], [fold])
        for key in forest_keys
        for fold in folds
    ]
    return reduce(DataFrame.union, run_concurrently(encoded_df.sparkSession, *jobs))
