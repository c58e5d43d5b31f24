import os
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter, SparkSession

from formcheck.sources.folders import ensure_checkpoint_dir
from tests.tables import write_messy_tables

pytest.register_assert_rewrite("tests.results")


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.executorEnv.PYTHONPATH", str(Path(__file__).parents[1]))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Reduce per-query overhead, since the tests run many tiny queries.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        # Use a time zone with daylight saving time; results must not depend on it.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(session)
    return session


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    return write_messy_tables(tmp_path_factory.mktemp("messy"), seed=1)


@pytest.fixture(scope="session", params=["sample_dir", "messy_dir"])
def data_dir(request):
    """Run a test on both the realistic sample tables and the edge-case tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def settings(spark):
    """Yield a function that overrides the session config until the end of the test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def stop_at(monkeypatch):
    """Return a context manager that injects a write failure and expects the job to fail.

    The error is raised just before a write to a path with the given suffix.
    """

    @contextmanager
    def inject_write_failure(path_suffix: str):
        def wrap_write(write):
            def write_or_fail(writer, path):
                if path.endswith(path_suffix):
                    raise OSError("stopped by the test")
                write(writer, path)

            return write_or_fail

        with monkeypatch.context() as patch:
            patch.setattr(
                DataFrameWriter, "parquet", wrap_write(DataFrameWriter.parquet)
            )
            patch.setattr(DataFrameWriter, "csv", wrap_write(DataFrameWriter.csv))
            with pytest.raises(
                (OSError, StreamingQueryException), match="stopped by the test"
            ):
                yield

    return inject_write_failure
