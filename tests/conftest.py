import os
from contextlib import contextmanager

import pytest

from homeledger.operators.skew import HEAVY_ROWS_SETTING
from homeledger.session import local_session
from tests.support.awkward import make_edge_case_tables
from tests.support.tables import write_tables


@pytest.fixture(scope="session")
def spark():
    session = local_session()
    session.sparkContext.setLogLevel("ERROR")
    return session


def _test_data_dir(scale):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def sample_dir():
    """Directory of realistic tables large enough to train the models."""
    return _test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def small_dir():
    return _test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Directory of small edge-case tables with nulls, duplicates, ties, skewed keys and orphaned foreign keys."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_tables(seed=7)
    )


@pytest.fixture
def settings(spark):
    """Return a context manager that temporarily overrides the Spark session configuration."""

    @contextmanager
    def override_conf(overrides):
        original_conf = {name: spark.conf.get(name, None) for name in overrides}
        try:
            for name, value in overrides.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in original_conf.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)

    return override_conf


@pytest.fixture
def tiny_tasks(settings):
    """Lower the skew threshold so that any group of more than four rows triggers skew handling."""
    with settings({HEAVY_ROWS_SETTING: "4"}):
        yield
