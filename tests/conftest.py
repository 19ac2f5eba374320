"""Shared fixtures: one local Spark session and the folder of test tables.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR."""

import datetime as dt
import os
import tempfile
import time

import pytest

from fathom.session import local_session

UTC = dt.timezone.utc

# Python-side datetimes in the tests are naive UTC: pin the process time zone.
os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def spark():
    s = local_session(cores=4, shuffle_partitions=4, app="fathom-tests")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="fathom-test-ckpt-"))
    yield s


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="fathom-test-")


def ts(*args):
    """A naive UTC datetime (how PySpark returns timestamps in a UTC process)."""
    return dt.datetime(*args)
