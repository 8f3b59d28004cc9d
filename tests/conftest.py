"""Shared fixtures. TEST_DATA_DIR must point to the directory containing sf0.001, sf0.01 and sf0.1."""

import os
from collections.abc import Callable, Iterator, Mapping
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from fareline.session import build_session
from fareline.sources.store import Transaction
from tests.builders import write_source
from tests.datasets import edge_case_tables, small_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    conf = {
        "spark.checkpoint.dir": tmp_path_factory.mktemp("checkpoints").as_uri(),
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Use a time zone with DST to catch accidental conversions of wall-clock times to timezone-aware timestamps.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[Mapping[str, object]], None]]:
    """Yield a function that overrides Spark config options for the duration of the test."""
    original_conf: dict[str, str | None] = {}

    def set_conf(options: Mapping[str, object]) -> None:
        for key, value in options.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def explain(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": 1000})

    def get_physical_plan(df):
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan


@pytest.fixture
def materialized_plans(monkeypatch, explain):
    """Capture the physical plan of every DataFrame that a transaction materializes during the test."""
    plans = []
    original_materialize = Transaction.materialize

    def materialize_spy(transaction, df, **options):
        plans.append(explain(df))
        return original_materialize(transaction, df, **options)

    monkeypatch.setattr(Transaction, "materialize", materialize_spy)
    return plans


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def town_dir(data_root: Path) -> str:
    """Return the path to the dataset with one town and 3,000 trips."""
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def region_dir(data_root: Path) -> str:
    """Return the path to the dataset with ten towns and 30,000 trips."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def small_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_source(tmp_path_factory.mktemp("small"), small_tables())


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_source(tmp_path_factory.mktemp("awkward"), edge_case_tables(seed=1))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_source(tmp_path_factory.mktemp("empty"), {})
