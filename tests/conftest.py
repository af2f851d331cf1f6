import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from tendershare.session import build_session
from tendershare.sources.warehouse import Warehouse
from tests import samples


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a local SparkSession that retries failed tasks, as a cluster does."""
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*,2]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configured(spark):
    """Return a context manager that temporarily overrides the session config."""

    @contextmanager
    def override_config(overrides):
        original_config = {key: spark.conf.get(key, None) for key in overrides}
        try:
            for key, value in overrides.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in original_config.items():
                spark.conf.unset(key) if value is None else spark.conf.set(key, value)

    return override_config


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=4,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def typical_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return samples.write_dataset(
        tmp_path_factory.mktemp("awkward"), samples.make_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return samples.write_dataset(tmp_path_factory.mktemp("empty"), {})
