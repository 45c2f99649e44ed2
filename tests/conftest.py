from __future__ import annotations

import os
import tempfile

import pytest

from gustline.session import builder


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="gustline-tests-")
    session = builder(
        "local[*]",
        "gustline-tests",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
            "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
        },
    ).getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_dir) -> str:
    """Folder with the smallest copy of the stored tables."""
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture()
def scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="gustline-run-")
