import os
from pathlib import Path

import pytest

from shelfwright.session import build_session
from tests.awkward import make_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "2g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        # Use a large, fractional-hour UTC offset to expose any dependency on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dirs():
    """Return the sample data directory for each dataset size."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    root = Path(os.environ["TEST_DATA_DIR"])
    return {
        "small": str(root / "sf0.001"),
        "medium": str(root / "sf0.01"),
        "large": str(root / "sf0.1"),
    }


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_tables(seed=1)
    )


@pytest.fixture
def tables(tmp_path_factory):
    """Return a factory that writes rows to a new input directory and returns its path. Omitted tables are empty."""
    return lambda **rows: write_tables(tmp_path_factory.mktemp("tables"), **rows)


@pytest.fixture
def folder(tmp_path):
    """Return a function that maps a name to a path under this test's temporary directory."""
    return lambda name: str(tmp_path / name)
