import os
from contextlib import contextmanager
from itertools import count

import pytest

from tablelens.operators.joins import BROADCAST_CONFIG_KEY
from tablelens.session import start_session
from tablelens.sources.stored import StoredTable
from tablelens.sources.tables import create_local_table
from tests.samples import EDGE_CASE_TABLES, write_tables
from tests.sessions import settings

SMALL_DATA_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.default.parallelism": "3",
    "spark.driver.memory": "4g",
    # Each test plan runs only once, so the JVM's optimizing JIT compiler costs more than it saves.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    "spark.ui.showConsoleProgress": "false",
}


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01",
        help="the folder below TEST_DATA_DIR that the queries read",
    )


@pytest.fixture(scope="session")
def spark():
    session = start_session("local[*, 2]", SMALL_DATA_SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def given_tables(request):
    return os.path.join(
        os.environ["TEST_DATA_DIR"], request.config.getoption("--tables", "sf0.01")
    )


@pytest.fixture(scope="session")
def data_dir(given_tables):
    """Input directory for queries. Override it in a module to parametrize its tests over ``folders``."""
    return given_tables


@pytest.fixture(scope="session")
def folders(given_tables, tmp_path_factory):
    """Directories of the provided dataset and of handwritten edge-case and empty datasets with the same schemas."""
    return {
        "given": given_tables,
        "odd": write_tables(
            tmp_path_factory.mktemp("odd"), given_tables, EDGE_CASE_TABLES
        ),
        "empty": write_tables(
            tmp_path_factory.mktemp("empty"),
            given_tables,
            dict.fromkeys(EDGE_CASE_TABLES),
        ),
    }


@pytest.fixture(scope="session")
def table(spark):
    """Build a DataFrame from a schema and rows."""
    return lambda schema, rows: create_local_table(spark, rows, schema)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def stop_at(monkeypatch):
    """Inject a failure just before a write to the named table, after ``skip`` such writes, and expect the job to fail."""

    @contextmanager
    def inject_write_failure(name, skip=0):
        original_write = StoredTable._write
        write_counter = count()

        def failing_write(stored_table, *args):
            if stored_table.path.endswith(name) and next(write_counter) >= skip:
                raise InterruptedError("stopped by the test")
            return original_write(stored_table, *args)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(StoredTable, "_write", failing_write)
            yield

    return inject_write_failure


@pytest.fixture
def no_broadcast(spark):
    """Disable broadcast joins, so every operator uses its code path for large inputs."""
    with settings(
        spark,
        **{BROADCAST_CONFIG_KEY: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        yield
