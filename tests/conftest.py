import os
from concurrent.futures import ThreadPoolExecutor
from inspect import signature
from unittest.mock import patch
from uuid import uuid4

import pytest

from faultscope.cli import discover_batch_jobs
from faultscope.sinks.commits import Folder
from tests.odd_tables import make_edge_case_tables, write_tables
from tests.support import local_session, with_failure_injection

OUTCOME = pytest.StashKey()


@pytest.fixture(scope="session")
def spark():
    with patch.object(Folder, "commit", with_failure_injection(Folder.commit)):
        yield local_session()


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory):
    """Directories for three datasets: a realistic sample, edge cases and empty tables."""
    return {
        "sample": f"{os.environ['TEST_DATA_DIR']}/sf0.01",
        "odd": write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables()),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="session")
def run_on(spark, tmp_path_factory):
    """Run a job by name on a new data directory with the given rows; other tables are empty."""
    jobs = discover_batch_jobs()
    root = tmp_path_factory.mktemp("cases")
    return lambda name, **tables: jobs[name](
        spark, write_tables(root / uuid4().hex, **tables)
    )


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture(scope="module")
def pool():
    with ThreadPoolExecutor(6) as executor:
        yield executor
        executor.shutdown(cancel_futures=True)


@pytest.fixture(autouse=True)
def start_side_by_side(request, pool, tmp_path_factory):
    """Submit all of a module's ``side_by_side`` tests to the pool when its first test starts.

    They run concurrently because no single test can saturate Spark. They may use ``folder``,
    ``tmp_path`` and module- or session-scoped fixtures.
    """

    def resolve_arg(item, name):
        if hasattr(item, "callspec") and name in item.callspec.params:
            return item.callspec.params[name]
        if name in ("folder", "tmp_path"):
            path = tmp_path_factory.mktemp("test")
            return path if name == "tmp_path" else str(path / "output")
        return request.getfixturevalue(name)

    for item in request.session.items:
        is_eligible = item.module is request.module and item.get_closest_marker(
            "side_by_side"
        )
        if is_eligible and OUTCOME not in item.stash:
            arguments = [
                resolve_arg(item, name) for name in signature(item.function).parameters
            ]
            item.stash[OUTCOME] = pool.submit(item.function, *arguments)


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem):
    """Wait for the result of an already submitted test instead of running it again."""
    if OUTCOME not in pyfuncitem.stash:
        return None
    pyfuncitem.stash[OUTCOME].result()
    return True


def pytest_configure(config):
    config.addinivalue_line(
        "markers", "side_by_side: runs in a thread beside its module's others"
    )
