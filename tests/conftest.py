"""Shared fixtures: one local Spark session and the folder of test tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from tessa.session import local_session

DATA_DIR = os.environ["TEST_DATA_DIR"]


def data_root(scale: str) -> str:
    """Folder of one scale (``sf0.001``, ``sf0.01``, ``sf0.1``) or of the ``odd`` copy."""
    if scale == "odd":
        return os.path.join(os.path.dirname(DATA_DIR.rstrip("/")), "odd") \
            if not os.path.isdir(os.path.join(DATA_DIR, "odd")) else os.path.join(DATA_DIR, "odd")
    return os.path.join(DATA_DIR, scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tessa-test-")
    session = local_session(cores="*", shuffle_partitions=8, driver_memory="8g",
                            extra={"spark.checkpoint.dir": os.path.join(scratch, "checkpoints")})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return data_root("sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return data_root("sf0.001")


@pytest.fixture(scope="session")
def odd():
    return data_root("odd")
