import os
import tempfile

import pytest

from pinglake import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        app_name="pinglake-tests",
        master="local[*]",
        shuffle_partitions=8,
        conf={
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": tempfile.mkdtemp(prefix="pinglake-tests-"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture
def scratch(spark):
    """A fresh folder under the session's shared folder, for one test."""
    from pinglake.session import new_run_dir

    return new_run_dir(spark, "test")
