"""Shared fixtures: one local Spark session and the folder of test extracts.

The folder holding the extracts (with sf0.001, sf0.01, sf0.1 and odd
inside) comes from the TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os

import pytest

from bazaarspark.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(master="local[*]", shuffle_partitions=8,
                            extra={"spark.ui.showConsoleProgress": "false", "spark.driver.memory": "8g"})
    session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return os.path.join(data_root, "odd")
