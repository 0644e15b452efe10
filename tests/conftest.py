import os

import pytest

from creditloom.learning.examples import TrainingSets, prepare_training_sets
from creditloom.operators.sampling import SHUFFLED_FOLDS
from creditloom.schema import LOAN_LAYOUT
from creditloom.session import get_spark
from creditloom.sources.tables import read_table
from tests.awkward_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = get_spark("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def sample_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def small_dir() -> str:
    return sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(small_dir, tmp_path_factory) -> str:
    """Return a directory containing the small tables with edge-case rows added."""
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(small_dir, output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def training_sets(spark, small_dir) -> TrainingSets:
    """Return two small class-balanced training sets: one holding out fold 0, one with all folds."""
    applications = read_table(spark, small_dir, "loan_applications")
    return prepare_training_sets(applications, LOAN_LAYOUT, SHUFFLED_FOLDS, [0, None])
