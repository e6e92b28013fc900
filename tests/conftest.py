"""Shared fixtures: one local Spark session and the test table folders.

TEST_DATA_DIR names the folder holding sf0.001, sf0.01, sf0.1 and odd.
"""

from __future__ import annotations

import os
import sys

import pytest
from pyspark.sql import SparkSession

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)
# Python workers start from this folder's parent too, so they import the package.
os.environ["PYTHONPATH"] = os.pathsep.join(p for p in [ROOT, os.environ.get("PYTHONPATH", "")] if p)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("salesflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
    from salesflow.session import configure

    configure(session)
    yield session


# Table sets the comparisons run on; TEST_SCALES (comma-separated folder
# names) widens them, for example to "odd,sf0.001,sf0.01".
SCALES = os.environ.get("TEST_SCALES", "odd,sf0.001").split(",")


@pytest.fixture(scope="session", params=SCALES)
def data_dir(request):
    return os.path.join(data_root(), request.param)


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(data_root(), "odd")
