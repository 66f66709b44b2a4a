import os

import pytest

from cellweave.session import build_session, session_settings
from cellweave.sources.stored import StoredTable
from cellweave.sources.workspace import Workspace
from tests import awkward
from tests.support import TINY_PARTITIONS_CONF, Stopped


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "3g",
        "spark.sql.shuffle.partitions": "4",
        # The suite runs thousands of tiny queries, which need little memory and no UI history.
        "spark.buffer.pageSize": "1m",
        "spark.sql.ui.retainedExecutions": "10",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    return _get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir():
    return _get_data_dir("sf0.01")


def _get_data_dir(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return awkward.write_tables(
        tmp_path_factory.mktemp("awkward"), awkward.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Empty tables, except for the ``run_params`` row required to determine the matrix size."""
    return awkward.write_tables(
        tmp_path_factory.mktemp("empty"), {"run_params": [(3, 1, None)]}
    )


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, str(tmp_path / "workspace"))


@pytest.fixture
def tiny_pieces(spark):
    with session_settings(spark, TINY_PARTITIONS_CONF):
        yield


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request):
    """Run on the sample data with default settings, then on the edge-case data with hot keys split."""
    if request.param == "awkward":
        request.getfixturevalue("tiny_pieces")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def stop_before(monkeypatch):
    """Return a function that makes one write to a stored table fail after ``skip`` successful writes."""

    def inject_failure(table_name, skip=0):
        original_save = StoredTable._save
        should_fail = iter([False] * skip + [True])

        def failing_save(table, *args):
            if table.location.endswith(f"/{table_name}") and next(should_fail, False):
                raise Stopped(table_name)
            original_save(table, *args)

        monkeypatch.setattr(StoredTable, "_save", failing_save)

    return inject_failure
