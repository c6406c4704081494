"""Shared fixtures: one local session and the test table folders."""

from __future__ import annotations

import os
import subprocess

import pytest

from offerkit.session import local_session


def data_root() -> str:
    # The folder holding sf0.001, sf0.01, sf0.1 and odd comes from the environment.
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    ck = subprocess.run(["mktemp", "-d", "/tmp/run-XXXXXX"], capture_output=True, text=True, check=True).stdout.strip()
    s = local_session("offerkit-tests", shuffle_partitions=8, checkpoint_dir=ck)
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def tables(request) -> str:
    return os.path.join(data_root(), request.param)


@pytest.fixture(scope="session")
def small() -> str:
    return os.path.join(data_root(), "sf0.001")
