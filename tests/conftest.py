"""Shared fixtures for the Spark session, DataFrames and data directories."""

from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from reeltally.session import get_session
from reeltally.sources import schemas
from reeltally.sources.tables import literal_frame
from tests.event_log import event_log_settings
from tests.odd_rows import EDGE_CASE_ROWS
from tests.small_catalog import MOVIES, RATINGS
from tests.support import to_arrow_table, get_sample_data_path


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a local session in a time zone far from UTC to expose time-zone-dependent results."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.sql.leafNodeDefaultParallelism": "2",
        "spark.driver.memory": "4g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        **event_log_settings(tmp_path_factory.mktemp("events")),
    }
    session = get_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides session settings for the duration of one test."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture(scope="session")
def frame(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a factory that builds a DataFrame from tuples and a schema."""
    return partial(literal_frame, spark)


@pytest.fixture(scope="session")
def movies(frame: Callable[..., DataFrame]) -> DataFrame:
    return frame(MOVIES, schemas.MOVIES)


@pytest.fixture(scope="session")
def ratings(frame: Callable[..., DataFrame]) -> DataFrame:
    return frame(RATINGS, schemas.RATINGS)


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory: pytest.TempPathFactory) -> Path:
    """Write the smallest sample dataset plus ``EDGE_CASE_ROWS`` and return its directory."""
    folder = tmp_path_factory.mktemp("odd")
    for name, (schema, rows) in EDGE_CASE_ROWS.items():
        edge_cases = to_arrow_table(rows, schema)
        sample = pq.read_table(
            get_sample_data_path("sf0.001") / f"{name}.parquet"
        ).cast(edge_cases.schema)
        pq.write_table(
            pa.concat_tables([sample, edge_cases]), folder / f"{name}.parquet"
        )
    return folder


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory: pytest.TempPathFactory) -> Path:
    """Write a dataset of empty tables and return its directory."""
    folder = tmp_path_factory.mktemp("empty")
    for name, (schema, _) in EDGE_CASE_ROWS.items():
        pq.write_table(to_arrow_table([], schema), folder / f"{name}.parquet")
    return folder
