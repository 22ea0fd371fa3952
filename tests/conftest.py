"""Fixtures. ``TEST_DATA_DIR`` names the folder that holds the tables at the scales sf0.001, sf0.01 and sf0.1."""

import os
from pathlib import Path

import pytest

from limnotrend.jobs import get_all_jobs
from limnotrend.session import build_session
from tests.support.results import Results
from tests.support.rough_tables import write_dirty_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def rough_dir(data_root, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("rough")
    write_dirty_tables(data_root / "sf0.01", output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def results(request, spark, rough_dir):
    """Provide job results on the dirty tables. Jobs named in a selected test's ``job`` parameter start immediately."""
    job_results = Results(spark, rough_dir, get_all_jobs())
    test_params = [
        item.callspec.params
        for item in request.session.items
        if hasattr(item, "callspec")
    ]
    job_results.start(params["job"] for params in test_params if "job" in params)
    yield job_results
    job_results.close()
