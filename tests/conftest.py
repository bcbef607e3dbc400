"""Fixtures for a shared Spark session, a fresh warehouse per test, and the dataset directories."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from playmart.session import build_session
from playmart.warehouse import Warehouse
from playmart.warehouse.commits import Commit, CommitLog
from tests.odd_data import generate_edge_case_datasets
from tests.records import write_datasets

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a shared session, in a time zone far from UTC to expose results that depend on it."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"), buckets=4)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return a directory with 13 weeks of realistic input data."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of small datasets with many nulls, ties, duplicates and hot keys."""
    return write_datasets(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_datasets()
    )


@pytest.fixture(params=["odd_dir", "sample_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override session settings for the duration of one test."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def shuffled(spark: SparkSession, configure: Callable[..., None]) -> Callable[..., int]:
    """Measure the "Records" or "Bytes" a job shuffles, with automatic broadcast joins disabled."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    executor_source = (
        spark._jsc.sc().env().metricsSystem().getSourcesByName("executor").head()
    )

    def measure(unit: str, job: Callable[[], object]) -> int:
        counter = executor_source.metricRegistry().counter(f"shuffle{unit}Written")
        count_before = counter.getCount()
        job()
        return counter.getCount() - count_before

    return measure


@pytest.fixture
def rows_read(
    spark: SparkSession, configure: Callable[..., None]
) -> Callable[..., int]:
    """Count the rows a job reads from files, with automatic broadcast joins disabled."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    executor_source = (
        spark._jsc.sc().env().metricsSystem().getSourcesByName("executor").head()
    )

    def measure(job: Callable[[], object]) -> int:
        counter = executor_source.metricRegistry().counter("recordsRead")
        count_before = counter.getCount()
        job()
        return counter.getCount() - count_before

    return measure


@pytest.fixture
def crash_at(monkeypatch: pytest.MonkeyPatch) -> Callable[..., None]:
    """Make the next commit to a table raise, either before it is written or just `after`."""

    def inject_failure(table_name: str, after: bool = False) -> None:
        original_add = CommitLog.add

        def failing_add(self: CommitLog, name: str, commit: Commit) -> Commit:
            if name != table_name:
                return original_add(self, name, commit)
            monkeypatch.setattr(CommitLog, "add", original_add)
            if after:
                original_add(self, name, commit)
            raise OSError("staged crash")

        monkeypatch.setattr(CommitLog, "add", failing_add)

    return inject_failure
