"""Tests for tree model training jobs, evaluated by holdout AUC.

Each model family is trained at full size. Jobs that train many models use fewer trees by default;
`pytest -m slow` also runs them at full size, with more rows and a higher AUC threshold.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pytest

from creditloom.learning.families import REGISTRY, ModelFamily
from creditloom.plans import training, workflow
from creditloom.sources.bundles import load_bundle
from creditloom.sources.tables import read_table
from tests.support import auc, read_pandas_table


@dataclass
class Setup:
    data_dir: str
    is_full_size: bool

    @property
    def rows(self) -> pd.DataFrame:
        return read_pandas_table(self.data_dir, "loan_applications")

    @property
    def bar(self) -> float:
        """AUC threshold: the AUC of the strongest single feature, plus 0.08 at full size."""
        credit_history = self.rows["credit_history"]
        return (
            auc(self.rows["label"], credit_history.fillna(credit_history.median()))
            + 0.08 * self.is_full_size
        )


@pytest.fixture
def few_trees(monkeypatch) -> None:
    for name in ("forest", "gradient", "depthwise", "leafwise"):
        divisor = 5 if name == "forest" else 50
        untuned, *grid = (
            replace(settings, n_trees=settings.n_trees // divisor)
            for settings in (REGISTRY[name].untuned, *REGISTRY[name].grid)
        )
        monkeypatch.setitem(REGISTRY, name, ModelFamily(untuned, tuple(grid)))


@pytest.fixture(params=["few trees", pytest.param("full size", marks=pytest.mark.slow)])
def setup(request, small_dir, medium_dir) -> Setup:
    if request.param == "full size":
        return Setup(medium_dir, True)
    request.getfixturevalue("few_trees")
    return Setup(small_dir, False)


each_family = pytest.mark.parametrize(
    "job",
    [
        training.random_forest,
        training.gradient_boosting,
        training.boosting_depthwise,
        training.boosting_leafwise,
    ],
)


@each_family
def test_family_generalises_to_stratified_holdout(spark, medium_dir, job):
    setup = Setup(medium_dir, is_full_size=True)
    scored = job(spark, setup.data_dir).toPandas()
    assert sorted(scored["row_id"]) == sorted(setup.rows["row_id"])
    assert scored["probability"].between(0, 1).all()
    for _, class_rows in scored.groupby("label"):
        assert class_rows["held_out"].sum() == pytest.approx(len(class_rows) / 5, abs=1)
    held_out = scored[scored["held_out"]]
    assert auc(held_out["label"], held_out["probability"]) > setup.bar


@each_family
def test_shuffled_labels_give_chance_level_auc(spark, setup, medium_dir, tmp_path, job):
    rows = replace(setup, data_dir=medium_dir).rows.drop(columns="label")
    rows["loan_status"] = np.random.default_rng(5).permutation(rows["loan_status"])
    rows.to_parquet(tmp_path / "loan_applications.parquet")
    held_out = job(spark, str(tmp_path)).where("held_out").toPandas()
    assert auc(held_out["label"], held_out["probability"]) < 0.6


def test_training_loss_decreases_monotonically(spark, setup):
    losses = (
        training.boosting_loss_by_round(spark, setup.data_dir)
        .orderBy("round_no")
        .toPandas()
    )
    p = setup.rows["label"].mean()
    initial_loss = -p * math.log(p) - (1 - p) * math.log(1 - p)
    assert losses["round_no"].tolist() == list(
        range(REGISTRY["depthwise"].untuned.n_trees + 1)
    )
    assert losses.iloc[0].tolist() == pytest.approx(
        [0, len(setup.rows), initial_loss, 0]
    )
    assert losses["log_loss"].is_monotonic_decreasing
    assert losses["n_leaves"][1:].between(1, 64).all()
    assert losses["log_loss"].iloc[-1] < 0.8 * initial_loss


def test_credit_history_has_highest_feature_importance(spark, setup):
    top = (
        training.train_feature_importance(spark, setup.data_dir)
        .orderBy("place")
        .toPandas()
    )
    assert top["slot_name"][0] == "credit_history" and top["slot"].nunique() == 20
    assert (
        top["importance"].is_monotonic_decreasing
        and 0.9 < top["importance"].sum() < 1 + 1e-9
    )


def test_all_families_are_compared_on_the_same_folds(spark, setup, tmp_path):
    folds = training.compare_models(spark, setup.data_dir, str(tmp_path)).toPandas()
    positives = folds.assign(n=folds["tp"] + folds["fn"]).pivot(
        index="fold", columns="family"
    )["n"]
    assert positives.shape == (5, 5) and (positives.nunique(axis=1) == 1).all()
    assert (positives.sum() == setup.rows["label"].sum()).all()
    mean_aucs = folds.groupby("family")["roc_auc"].mean()
    assert mean_aucs.min() > setup.bar
    saved_rows = read_table(spark, str(tmp_path), "model_comparison").collect()
    assert {row.family: row.mean_auc for row in saved_rows} == pytest.approx(
        mean_aucs.to_dict()
    )


def test_all_families_train_on_edge_case_data(spark, awkward_dir, few_trees):
    folds = training.compare_models(spark, awkward_dir).toPandas()
    assert len(folds) == 25
    assert folds.groupby("family")["roc_auc"].mean().min() > 0.55


def test_jobs_accept_non_default_families(spark, awkward_dir, few_trees, tmp_path):
    scored = training.fit_classifier(spark, awkward_dir, family="forest").toPandas()
    assert scored["probability_approved"].between(0, 1).all()
    assert (
        scored.groupby("application_id")["probability_approved"].nunique() == 1
    ).all()

    out_of_fold = training.cross_validate(
        spark, awkward_dir, family="gradient"
    ).toPandas()
    assert auc(out_of_fold["label"], out_of_fold["probability"]) > 0.6

    grid = training.grid_search_trees(
        spark, awkward_dir, str(tmp_path), "leafwise"
    ).toPandas()
    assert len(grid) == 4 and grid["mean_auc"].min() > 0.6
    assert load_bundle(spark, str(tmp_path)).classifier.family == "leafwise"


def test_in_sample_metrics_match_roc_curves(spark, setup):
    metrics = (
        training.training_diagnostics(spark, setup.data_dir)
        .toPandas()
        .set_index("family")
    )
    assert (metrics[["tn", "fp", "fn", "tp"]].sum(axis=1) == len(setup.rows)).all()
    assert (
        metrics["train_auc"].idxmax() == "forest"
        and metrics["train_auc"].min() > setup.bar
    )
    curves = (
        training.training_roc_curves(spark, setup.data_dir)
        .orderBy("point_no")
        .toPandas()
    )
    aucs = {
        name: np.trapezoid(roc["tpr"], roc["fpr"])
        for name, roc in curves.groupby("family")
    }
    assert aucs == pytest.approx(metrics["train_auc"].to_dict())


def test_tree_grid_search_saves_best_model(spark, setup, tmp_path):
    grid = training.grid_search_trees(spark, setup.data_dir, str(tmp_path)).collect()
    assert [row.max_depth for row in grid] == [3, 3, 6, 6]
    assert min(row.mean_auc for row in grid) > setup.bar
    (best,) = [row for row in grid if row.is_best]
    assert best == max(grid, key=lambda row: row.mean_auc)
    nodes = load_bundle(spark, str(tmp_path)).classifier.node_table(spark)
    assert nodes.where("node_no = 0").count() == best.n_trees


def test_workflow_selects_best_tuned_family(spark, setup):
    ranked = (
        workflow.train_workflow(spark, setup.data_dir).orderBy("auc_rank").toPandas()
    )
    assert sorted(ranked["family"]) == sorted(REGISTRY)
    assert ranked[["roc_auc", "tuned_auc"]].min(axis=None) > setup.bar
    assert ranked.index[ranked["selected"]].tolist() == [ranked["tuned_auc"].idxmax()]
