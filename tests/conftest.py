"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os

import pytest

from rowtide.core import timeline
from rowtide.core.folders import Folder
from rowtide.core.runtime import build_session
from rowtide.core.scratch import scratch_scope
from tests.rough_shop import EdgeCaseShopGenerator, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Deliberately far from UTC: results must not depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(autouse=True)
def tidy_scratch():
    with scratch_scope():
        yield


@pytest.fixture(scope="session", autouse=True)
def fine_slices():
    """Lower the minimum slice size so that short test histories span multiple slices, as long ones do."""
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(timeline, "MIN_SLICE_ROWS", timeline.SAMPLES_PER_SLICE)
        yield


@pytest.fixture
def folder(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path))


def _data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _data_folder("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return _data_folder("sf0.1")


@pytest.fixture(scope="session")
def rough_dir(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("rough"), EdgeCaseShopGenerator(1).tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="module", params=["sample", "rough", "empty"])
def data_dir(request) -> str:
    """Parametrize tests over the sample, edge-case and empty datasets."""
    return request.getfixturevalue(f"{request.param}_dir")
