"""Tests for the jobs' CSV input and output. All loan applications are synthetic."""

import csv
from pathlib import Path

import pytest
from creditloom.operators.sampling import ORDERED_FOLDS, SHUFFLED_FOLDS, assign_folds
from creditloom.plans import intake, prediction_files, predictions
from creditloom.sources.bundles import (
    MissingArtifactsError,
    get_current_bundle,
    save_bundle,
)
from creditloom.sources.storage import Workspace
from creditloom.sources.tables import read_table
from tests.awkward_tables import HEADER, RECORD
from tests.support import assert_same_rows, collect_tuples


@pytest.fixture(scope="module")
def model_dir(spark, small_dir, tmp_path_factory) -> str:
    bundle_dir = str(tmp_path_factory.mktemp("model"))
    save_bundle(
        spark,
        get_current_bundle(read_table(spark, small_dir, "model_bundles")),
        bundle_dir,
    )
    return bundle_dir


def write_files(directory: Path, contents_by_name: dict[str, str]) -> str:
    directory.mkdir()
    for name, text in contents_by_name.items():
        (directory / name).write_bytes(text.encode())
    return str(directory)


def read_only_file(directory: Path) -> list[list[str]]:
    (part_path,) = directory.glob("part-*")
    with part_path.open(newline="", encoding="utf-8") as csv_file:
        return list(csv.reader(csv_file))


def test_predict_folder_writes_one_output_per_file_and_overwrites_on_rerun(
    spark, model_dir, tmp_path
):
    def predict(dir_name: str, contents_by_name: dict[str, str]) -> dict[str, int]:
        input_dir = write_files(tmp_path / dir_name, contents_by_name)
        scored_df = prediction_files.predict_folder(
            spark, input_dir, model_dir, str(tmp_path / "out")
        )
        return dict(collect_tuples(scored_df.groupBy("output_name").count()))

    first_batch = {
        "may + june.csv": f"{HEADER}\n{RECORD}\n{RECORD}",
        "july.csv": f"loan_id,{HEADER}\nL1,{RECORD}\nL2,{RECORD}\nL3,{RECORD}",
        "short.csv": HEADER.replace("married,", "").replace("loan_amount,", ""),
        "empty.csv": "",
    }
    assert predict("first", first_batch) == {
        "may + june_predictions.csv": 2,
        "july_predictions.csv": 3,
    }
    rejected_df = read_table(spark, str(tmp_path / "out"), "rejected_files")
    assert sorted(
        collect_tuples(rejected_df.select("file_name", "reason", "missing_columns"))
    ) == [
        ("empty.csv", "broken", None),
        ("short.csv", "missing_columns", "loan_amount, married"),
    ]

    second_batch = {"july.csv": f"loan_id,{HEADER}\nL9,{RECORD}", "may + june.csv": '"'}
    assert predict("second", second_batch) == {"july_predictions.csv": 1}
    (previous_output_dir,) = (tmp_path / "out/predictions/branch_id=0").glob(
        "file=may*"
    )
    assert len(read_only_file(previous_output_dir)) == 3
    july_output_dir = tmp_path / "out/predictions/branch_id=0/file=july_predictions.csv"
    header, record = read_only_file(july_output_dir)
    assert header[-3:] == ["loan_id", "loan_status_pred", "probability_approved"]
    assert record[-3] == "L9"


def test_nothing_is_written_without_a_bundle(spark, tmp_path):
    input_dir = write_files(tmp_path / "in", {"a.csv": f"{HEADER}\n{RECORD}"})
    with pytest.raises(MissingArtifactsError):
        prediction_files.predict_folder(
            spark, input_dir, f"{tmp_path}/none", f"{tmp_path}/out"
        )
    assert not (tmp_path / "out").exists()


def test_predict_csv_table_preserves_raw_values_and_scores_only_valid_records(
    spark, model_dir, tmp_path
):
    records = [RECORD.replace("135", amount) for amount in ("12000000", "12k")]
    input_dir = write_files(
        tmp_path / "in", {"a.v2.csv": "\n".join([HEADER, *records])}
    )
    output_path = prediction_files.predict_csv_table(
        spark, f"{input_dir}/a.v2.csv", model_dir
    )
    assert output_path == f"{input_dir}/a.v2_predictions.csv"
    header, valid_row, invalid_row = read_only_file(Path(output_path))
    assert header[-3:] == ["invalid_fields", "loan_status_pred", "probability_approved"]
    assert [",".join(row[:-3]) for row in (header, valid_row, invalid_row)] == [
        HEADER,
        *records,
    ]
    assert 0 < float(valid_row[-1]) < 1 and invalid_row[-3:] == ["loan_amount", "", ""]
    with pytest.raises(FileExistsError):
        prediction_files.predict_csv_table(spark, f"{input_dir}/a.v2.csv", model_dir)


def test_accepted_uploads_preserve_input_columns(spark, awkward_dir, tmp_path):
    result_df = predictions.score_uploads_with_input(spark, awkward_dir, str(tmp_path))
    accepted_uploads = (
        result_df.where("error IS NULL")
        .orderBy("record_no")
        .toPandas()
        .groupby("upload_id")
    )
    assert (
        len(list((tmp_path / "files").glob("upload_id=*"))) == accepted_uploads.ngroups
    )
    for upload_id, upload_pdf in accepted_uploads:
        header, *rows = read_only_file(tmp_path / f"files/upload_id={upload_id}")
        assert header[:-2] == list(upload_pdf["input_columns"].iloc[0])
        assert header[-2:] == ["loan_status_pred", "probability_approved"]
        fields = [[field or None for field in row[:-2]] for row in rows]
        assert fields == list(map(list, upload_pdf["input_fields"]))
        assert [float(row[-1]) for row in rows] == upload_pdf[
            "probability_approved"
        ].tolist()


def test_ingestion_reports_malformed_files(spark, awkward_dir, tmp_path):
    intake.read_csv_uploads(spark, awkward_dir, str(tmp_path))
    reported_df = read_table(spark, str(tmp_path), "broken_files")
    malformed_df = intake.validate_uploads(spark, awkward_dir).where(
        "status = 'broken'"
    )
    assert_same_rows(reported_df, malformed_df.select("upload_id"))
