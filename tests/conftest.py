"""Shared fixtures for the Spark session, test data and failure injection."""

import itertools
import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from shelfpulse.session import session_builder
from shelfpulse.sources import files
from shelfpulse.sources.scratch import create_scratch_database
from tests.datasets import generate_edge_case_tables, write_data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = (
        session_builder()
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(base_dir / "shared"))
        .config("spark.sql.warehouse.dir", str(base_dir / "warehouse"))
        .config("spark.sql.maxMetadataStringLength", "2000")
        # Use a time zone where DST skips midnight to expose time-zone-dependent results.
        .config("spark.sql.session.timeZone", "America/Sao_Paulo")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Create a data folder of edge cases: nulls, ties, duplicates and orphaned foreign keys."""
    return write_data_folder(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """Create a data folder of empty tables."""
    return write_data_folder(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def database(spark):
    return create_scratch_database(spark, "test")


@pytest.fixture
def without_broadcasts(spark):
    """Disable automatic broadcast joins and partition coalescing to get large-table query plans."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture
def stop_at_commit(monkeypatch):
    """Return a context manager that injects a failure and expects it to be raised.

    Within ``with stop_at_commit(n)``, the n-th commit fails after writing its data but before
    writing its marker. With ``"move"`` as the step, the n-th folder move fails instead.
    """

    @contextmanager
    def inject_failure(fail_on_call, step="create_text"):
        call_counter = itertools.count(1)
        original_fn = getattr(files, step)

        def call_or_fail(*args):
            if next(call_counter) == fail_on_call:
                raise RuntimeError("stopped by the test")
            original_fn(*args)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(files, step, call_or_fail)
            yield

    return inject_failure
