import inspect
import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import hypothesis
import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from kithgraph.session import build_session
from tests import odd_network
from tests.support import LARGE_SCALE_CONF, new_session, write_inputs
from tests.watching import wrap_with_watcher

OUTCOME_KEY = pytest.StashKey[Future]()

# Hypothesis examples compete with Spark jobs for CPU, so timing checks are unreliable.
hypothesis.settings.register_profile(
    "shared machine",
    deadline=None,
    suppress_health_check=[hypothesis.HealthCheck.too_slow],
)
hypothesis.settings.load_profile("shared machine")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        # Tests run thousands of tiny jobs, so the optimising JIT compiler is not worth its overhead.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
        ),
        "spark.buffer.pageSize": "1m",
        "spark.sql.shuffle.partitions": "3",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("kithgraph tests", conf)
    session.sparkContext.setLogLevel("ERROR")
    with pytest.MonkeyPatch.context() as patch:
        for name in ("parquet", "text"):
            patch.setattr(
                DataFrameWriter, name, wrap_with_watcher(getattr(DataFrameWriter, name))
            )
        yield session
    session.stop()


@pytest.fixture
def large(spark) -> SparkSession:
    """Return a session that runs small inputs through the large-scale code paths."""
    return new_session(spark, LARGE_SCALE_CONF)


def _get_sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_data() -> str:
    return _get_sample_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return _get_sample_folder("sf0.01")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("odd"), **odd_network.inputs())


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def open_data(
    spark, small_data, medium_data, odd_data, empty_data
) -> Callable[[str], tuple[SparkSession, str]]:
    """Return a factory mapping a dataset name to a session and input folder ("odd" uses the large-scale config)."""
    folders = {
        "small": small_data,
        "medium": medium_data,
        "odd": odd_data,
        "empty": empty_data,
    }
    return lambda name: (
        new_session(spark, LARGE_SCALE_CONF if name == "odd" else {}),
        folders[name],
    )


@pytest.fixture(scope="module", autouse=True)
def start_side_by_side(request, tmp_path_factory) -> Iterator[None]:
    """Run a module's `side_by_side` tests concurrently, since one small job leaves most cores idle.

    Each test gets its own session and temp directory. Other fixtures must be module-scoped or wider.
    """
    per_test_fixtures = {
        "spark": lambda: request.getfixturevalue("spark").newSession(),
        "large": lambda: new_session(
            request.getfixturevalue("spark"), LARGE_SCALE_CONF
        ),
        "tmp_path": lambda: tmp_path_factory.mktemp("test"),
    }

    def resolve_argument(item: pytest.Function, name: str):
        if hasattr(item, "callspec") and name in item.callspec.params:
            return item.callspec.params[name]
        return (
            per_test_fixtures[name]()
            if name in per_test_fixtures
            else request.getfixturevalue(name)
        )

    pool = ThreadPoolExecutor(7)
    for item in request.session.items:
        if item.module is request.module and item.get_closest_marker("side_by_side"):
            param_names = inspect.signature(item.function).parameters
            item.stash[OUTCOME_KEY] = pool.submit(
                item.function, *[resolve_argument(item, n) for n in param_names]
            )
    yield
    pool.shutdown(cancel_futures=True)


def pytest_pyfunc_call(pyfuncitem: pytest.Function) -> bool | None:
    """Wait for a test already submitted to the pool and re-raise any error, instead of running it again."""
    if OUTCOME_KEY not in pyfuncitem.stash:
        return None
    pyfuncitem.stash[OUTCOME_KEY].result()
    return True
