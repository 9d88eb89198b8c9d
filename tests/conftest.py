"""Shared fixtures: one local Spark session in UTC with a fresh checkpoint
folder, and the folders of test tables."""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parent.parent))


def _data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    scratch = tempfile.mkdtemp(prefix="featurekiln-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("featurekiln-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.variant.allowDuplicateKeys", "true")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return str(_data_root() / "sf0.01")


@pytest.fixture(scope="session")
def sf01() -> str:
    return str(_data_root() / "sf0.1")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return str(_data_root() / "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return str(_data_root() / "odd")


@pytest.fixture()
def scratch(spark) -> str:
    """A fresh folder under the session's shared checkpoint folder."""
    from featurekiln.session import new_run_folder

    return new_run_folder(spark, "test")
