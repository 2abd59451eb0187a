from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from genedup.session import build_session


def data_root() -> str:
    """The folder holding sf0.001, sf0.01 and sf0.1 (environment variable TEST_DATA_DIR)."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    ckpt = tempfile.mkdtemp(prefix="genedup-test-ckpt-")
    session = build_session(
        "genedup-tests", master="local[*]", shuffle_partitions=8,
        conf={"spark.checkpoint.dir": ckpt, "spark.sql.shuffle.partitions": "8",
              "spark.default.parallelism": "8"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf_small() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf_mid() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture()
def workdir() -> str:
    return tempfile.mkdtemp(prefix="genedup-test-")
