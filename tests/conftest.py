import contextlib
import os
from pathlib import Path

import pytest

from paymart.session import build_session
from tests import tables
from tests.support import STRESS_SETTINGS, session_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Session that mimics a cluster: failed tasks are retried, and workers start where they cannot import the library."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.maxMetadataStringLength": "10000",
        "spark.ui.showConsoleProgress": "false",
    }
    with contextlib.chdir(tmp_path_factory.mktemp("spark")):
        session = build_session("local[*, 2]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def harsh(spark):
    """Stress-test session with broadcast joins disabled, a low hot-key threshold and a time zone that observes DST."""
    with session_settings(spark, STRESS_SETTINGS):
        yield spark


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return tables.write_tables(
        tmp_path_factory.mktemp("awkward"), **tables.edge_case_rows()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return tables.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def setting(request):
    """Return a session and data directory for each dataset. The edge-case dataset uses the `harsh` session."""
    session_fixture = "harsh" if request.param == "awkward_dir" else "spark"
    return request.getfixturevalue(session_fixture), request.getfixturevalue(
        request.param
    )
