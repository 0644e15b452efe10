"""End-to-end tests for the training workflow and CLI on a synthetic, non-loan dataset."""

import json
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import DecisionTreeClassifier, LinearSVC
from pyspark.ml.tuning import ParamGridBuilder

from creditloom import cli
from creditloom.learning import validation
from creditloom.learning.families import (
    DEPTHWISE,
    LOGISTIC,
    ModelFamily,
    ForestSettings,
    family,
)
from creditloom.learning.mllib import create_mllib_family
from creditloom.operators.scoring import PROBABILITY, score
from creditloom.plans import workflow
from creditloom.schema import FeatureColumns, Layout, MissingColumnsError
from creditloom.sources.bundles import load_bundle, missing_artifacts
from creditloom.sources.tables import read_table
from tests.support import auc

LAYOUT = Layout(target="Stays", positive="1", ignored=("Member ID",))


def members(n_rows: int, seed: int) -> pd.DataFrame:
    """Generate retention data where middle-aged members stay, which a linear model cannot fit."""
    rng = np.random.default_rng(seed)
    age = rng.uniform(18, 80, n_rows).round()
    stays = (abs(age - 45) < 10) ^ (rng.random(n_rows) < 0.05)
    return pd.DataFrame(
        {
            "Member ID": [f"M{i}" for i in range(n_rows)],
            "plan.kind": rng.choice(
                np.array(["basic", "1", "plus, yearly", None]), n_rows
            ),
            "Age": np.where(rng.random(n_rows) < 0.02, np.nan, age),
            "Stays": stays.astype(int),
        }
    )


def train(spark, source, folder, families) -> pd.DataFrame:
    ranked = workflow.train(
        spark, source, f"{folder}/report", f"{folder}/model", LAYOUT, families
    )
    return ranked.toPandas().set_index("family").sort_values("auc_rank")


def held_out_auc(spark, folder) -> float:
    bundle = load_bundle(spark, f"{folder}/model")
    scored = score(spark.createDataFrame(members(500, 9)), bundle).toPandas()
    return auc(scored["Stays"], scored[PROBABILITY])


def test_training_from_csv_tunes_top_two_families_and_saves_best_model(spark, tmp_path):
    members(600, 1).to_csv(tmp_path / "members.csv", index=False)
    families = [
        LOGISTIC,
        family(ForestSettings(n_trees=4), max_depth=(1, 6)),
        family(replace(DEPTHWISE.untuned, n_trees=2), max_depth=(1, 2), n_trees=(1, 2)),
    ]
    ranked = train(spark, str(tmp_path / "members.csv"), tmp_path, families)

    assert ranked.index[-1] == "logistic" and ranked["roc_auc"].is_monotonic_decreasing
    assert ranked["tuned_auc"].notna().tolist() == [True, True, False]
    assert (
        ranked["best_candidate"]["forest"] == 2
        and ranked["best_candidate"]["depthwise"] > 1
    )
    assert ranked.index[ranked["selected"]].tolist() == [ranked["tuned_auc"].idxmax()]
    bundle = load_bundle(spark, f"{tmp_path}/model")
    assert bundle.classifier.family == ranked["tuned_auc"].idxmax()
    assert bundle.features == FeatureColumns(("Age",), ("plan.kind",))
    assert held_out_auc(spark, tmp_path) > 0.9

    def read_report(name: str) -> pd.DataFrame:
        return read_table(spark, f"{tmp_path}/report", name).toPandas()

    row_counts = dict(
        column_profile=3, histograms=30, box_stats=1, correlations=4, grid_scores=6
    )
    assert {name: len(read_report(name)) for name in row_counts} == row_counts
    assert (
        read_report("confusion_matrices").set_index("family").sum(axis=1).tolist()
        == [600] * 3
    )
    assert read_report("roc_curves").groupby("family")["tpr"].max().tolist() == [
        1,
        1,
        1,
    ]
    assert read_report("feature_importance").set_index("place")["slot_name"][1] == "Age"


def test_interrupted_run_resumes_without_repeating_completed_stages(
    spark, tmp_path, monkeypatch
):
    members_df = spark.createDataFrame(members(300, 6).assign(row_id=range(300)))
    families = [family(ForestSettings(n_trees=3), max_depth=(1, 6))]
    fit_counts, fit_models = [], validation.fit_models

    def interrupt_first_tuning(training_sets, settings, progress_dir):
        fit_counts.append(len(settings) * len(training_sets.held_out))
        if len(fit_counts) == 2:
            raise InterruptedError
        return fit_models(training_sets, settings, progress_dir)

    monkeypatch.setattr(validation, "fit_models", interrupt_first_tuning)
    with pytest.raises(InterruptedError):
        train(spark, members_df, tmp_path, families)
    assert missing_artifacts(spark, f"{tmp_path}/model")
    assert train(spark, members_df, tmp_path, families)["best_candidate"].tolist() == [
        2
    ]
    assert fit_counts == [6, 10, 10, 1]
    settings = load_bundle(spark, f"{tmp_path}/model").settings
    assert settings == {"candidate": 2, "n_trees": 3, "max_depth": 6}
    best = (
        read_table(spark, f"{tmp_path}/report", "grid_scores").where("is_best").first()
    )
    assert json.loads(best.settings) == {"n_trees": 3, "max_depth": 6}


def test_model_selection_supports_mllib_estimators(spark, tmp_path):
    tree = DecisionTreeClassifier(maxDepth=2)
    families = [
        create_mllib_family("margin", LinearSVC(maxIter=1)),
        create_mllib_family(
            "tree", tree, ParamGridBuilder().addGrid(tree.maxDepth, [3]).build()
        ),
    ]
    ranked = train(spark, spark.createDataFrame(members(600, 2)), tmp_path, families)
    assert ranked["selected"].to_dict() == {"tree": True, "margin": False}
    assert held_out_auc(spark, tmp_path) > 0.9


def test_selects_untuned_model_without_grids_or_numeric_features(spark, tmp_path):
    categorical_df = spark.createDataFrame(members(100, 3).drop(columns="Age"))
    ranked = train(spark, categorical_df, tmp_path, [ModelFamily(LOGISTIC.untuned)])
    assert ranked["selected"].all() and ranked["tuned_auc"].isna().all()


def test_training_requires_target_column(spark, tmp_path):
    with pytest.raises(MissingColumnsError, match="Stays"):
        train(
            spark,
            spark.createDataFrame(members(9, 4)).drop("Stays"),
            tmp_path,
            [LOGISTIC],
        )


def test_cli_trains_and_predicts_end_to_end(spark, tmp_path, capsys):
    source = str(tmp_path / "members.csv")
    model = str(tmp_path / "model")
    members(200, 5).drop(columns="plan.kind").to_csv(source, index=False)

    def run_cli(*args: str) -> tuple[int, str]:
        return cli.main(args), "".join(capsys.readouterr())

    exit_code, output = run_cli("predict", "--model", model, "--row", "40")
    assert exit_code == 1 and "preprocessor, classifier, feature_columns" in output

    layout_args = ["--target", "Stays", "--positive", "1", "--ignore", "Member ID"]
    layout_args += [
        "--negative",
        "0",
        "--prediction-column",
        "Will.Stay",
        "--probability-column",
        "P",
    ]
    dir_args = ["--report", str(tmp_path / "report"), "--model", model]
    assert (
        run_cli("train", source, *dir_args, "--families", "logistic", *layout_args)[0]
        == 0
    )
    assert "feature order: Age" in run_cli("check", "--model", model)[1]
    _, output = run_cli("predict", "--model", model, "--row", "40", "--row", "forty")
    assert "%" in output and "bad_number Age forty" in output
    output_args = ["--output", str(tmp_path / "out"), "--id-column", "Member ID"]
    _, output = run_cli("predict", "--model", model, "--files", source, *output_args)
    assert "members_predictions.csv" in output

    assert run_cli("predict", "--model", model, "--table", source)[0] == 0
    (part_file,) = (tmp_path / "members_predictions.csv").glob("part-*")
    batch_predictions = pd.read_csv(part_file).set_index("Member ID").sort_index()
    assert (batch_predictions["Will.Stay"] == (batch_predictions["P"] > 0.5)).all()

    input_dir = str(tmp_path / "feed")
    sink = str(tmp_path / "live")
    follow_args = [
        "--model",
        model,
        "--output",
        sink,
        "--columns",
        "`Member ID` string",
        "--once",
    ]
    spark.createDataFrame(members(200, 5)).write.parquet(input_dir)
    spark.createDataFrame(members(5, 5)).drop("Age").write.parquet(
        f"{input_dir}-lacking"
    )
    assert (
        "absent: Age"
        in run_cli("follow", "predictions", f"{input_dir}-lacking", *follow_args)[1]
    )
    assert run_cli("follow", "predictions", input_dir, *follow_args)[0] == 0
    streamed = (
        spark.read.parquet(f"{sink}/predictions/batch-*")
        .toPandas()
        .sort_values("Member ID")
    )
    assert streamed.columns.tolist() == ["Member ID", "Will.Stay", "P"]
    assert streamed["P"].tolist() == pytest.approx(batch_predictions["P"].tolist())


def test_cli_runs_builtin_job(spark, small_dir, tmp_path):
    assert (
        cli.main(["run", "imbalance_check", small_dir, "--output", str(tmp_path)]) == 0
    )
    assert read_table(spark, str(tmp_path), "imbalance_check").first().resample
