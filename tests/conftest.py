"""Shared Spark session and catalogue fixtures."""

import os
from pathlib import Path

import pytest

from shelfmark.session import SETTINGS as LIBRARY_SETTINGS
from shelfmark.session import build_session, clone_session
from tests.awkward import write_catalogue
from tests.plain.tables import tables_in

SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", SETTINGS)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def plain_spark(spark):
    """Return a session without the library's SQL settings, as a caller might supply."""
    session = clone_session(spark, {})
    for key in LIBRARY_SETTINGS:
        if key.startswith("spark.sql."):
            session.conf.unset(key)
    return session


@pytest.fixture(scope="session")
def sample_data():
    """Return the directory containing the sample catalogues sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward(tmp_path_factory, sample_data):
    catalogue_dir = tmp_path_factory.mktemp("awkward")
    write_catalogue(catalogue_dir, tables_in(sample_data / "sf0.001").contracts)
    return tables_in(catalogue_dir)


@pytest.fixture(scope="session", params=["sf0.01", "awkward"])
def tables(request, sample_data):
    """Parametrize tests over a realistic catalogue and an edge-case catalogue."""
    if request.param == "awkward":
        return request.getfixturevalue("awkward")
    return tables_in(sample_data / request.param)
