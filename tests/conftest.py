import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from shoptrail.operators import skew
from shoptrail.session import build_session
from shoptrail.sources.folders import Folder
from shoptrail.sources.schemas import SCHEMAS
from tests.awkward import generate_edge_case_tables
from tests.support import append_source_file


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    tmp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.checkpoint.dir": str(tmp_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        "spark.sql.shuffle.partitions": "3",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
        # Results must not depend on the session time zone, so run the tests in an unusual one.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("shoptrail tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def finished_checks() -> dict[Callable, dict[str, Future]]:
    return {}


@pytest.fixture
def side_by_side(
    request, finished_checks
) -> Callable[[Callable[[str], None], str], None]:
    """Run the cases of a test parametrized by ``job`` concurrently, since the jobs are small.

    The first case runs the checks for all selected jobs, and each case then reports its own cached result.
    """

    def run_check(check: Callable[[str], None], job: str) -> None:
        if request.function not in finished_checks:
            jobs = [
                item.callspec.params["job"]
                for item in request.session.items
                if item.function is request.function
            ]
            with ThreadPoolExecutor(max_workers=6) as pool:
                finished_checks[request.function] = {
                    name: pool.submit(check, name) for name in jobs
                }
        finished_checks[request.function][job].result()

    return run_check


@pytest.fixture
def no_broadcast(spark) -> Iterator[None]:
    """Disable automatic broadcast joins."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def at_scale(no_broadcast, monkeypatch) -> None:
    """Force the large-data code paths: disable broadcast joins and treat keys with only a few rows as skewed."""
    monkeypatch.setattr(skew, "PROBE_FRACTION", 1.0)
    monkeypatch.setattr(skew, "BUSY_KEY_ROWS", 5)
    monkeypatch.setattr(skew, "BUSY_KEYS_PER_TASK", 1)


@pytest.fixture
def folder(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path / "work"))


@pytest.fixture(scope="session")
def sample() -> str:
    """Path to the sample dataset: about 40,000 actions and 20,000 ad records."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Path to a small dataset consisting mostly of edge cases."""
    source = tmp_path_factory.mktemp("awkward")
    for table, rows in generate_edge_case_tables().items():
        append_source_file(source, table, rows[::2])
        append_source_file(source, table, rows[1::2])
    return str(source)


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Path to a dataset in which every table is empty."""
    source = tmp_path_factory.mktemp("empty")
    for table in SCHEMAS:
        append_source_file(source, table, [])
    return str(source)
