from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from loanhouse.session import build_session, create_local_df
from loanhouse.sources.book import LoanBook, source_schema
from loanhouse.sources.warehouse import Warehouse
from tests.awkward_book import write_edge_case_book

# Force small inputs through the large-data code paths: salted joins and multiple range partitions.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Create a session in a time zone with DST to verify that results are time zone independent."""
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("FATAL")
    yield session
    session.stop()


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure) -> None:
    configure(LARGE_DATA_CONF)


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_book(data_dir)
    return str(data_dir)


@pytest.fixture
def frame(spark) -> Callable[..., DataFrame]:
    """Return a DataFrame factory: ``frame("a int, b string", (1, "x"), ...)``.

    Single-column rows can be passed as scalars instead of tuples.
    """

    def build(schema: str, *rows) -> DataFrame:
        return create_local_df(
            spark, [r if isinstance(r, tuple) else (r,) for r in rows], schema
        )

    return build


@pytest.fixture
def make_book(spark) -> Callable[..., LoanBook]:
    """Return a factory that builds a LoanBook from lists of row dicts keyed by table name.

    Omitted columns are null and omitted tables are empty.
    """

    def build(**tables: list[dict]) -> LoanBook:
        def read_table(name: str) -> DataFrame:
            schema = source_schema(name)
            columns = schema.names
            assert all(set(row) <= set(columns) for row in tables.get(name, []))
            rows = [tuple(map(row.get, columns)) for row in tables.get(name, [])]
            return create_local_df(spark, rows, schema.toDDL())

        return LoanBook(read_table)

    return build


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
