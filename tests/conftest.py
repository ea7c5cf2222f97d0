"""Fixtures for the SparkSession and the datasets that every query is tested against.

Select datasets with the repeatable ``--dataset`` option: any subdirectory of ``TEST_DATA_DIR``, ``awkward`` (generated
edge-case rows), ``awkward-split`` (the same rows, with thresholds low enough to run every large-data path) or ``empty``.
"""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

from bankweave.cli import main
from bankweave.operators.graph import EDGES_PER_TASK_SETTING
from bankweave.operators.similarity_join import LARGE_NAME_COUNT_SETTING
from bankweave.operators.skew import HOT_KEY_ROWS_SETTING
from bankweave.session import build_session, session_settings
from bankweave.sources.folders import BLOCK_BYTES_SETTING
from bankweave.sources.tables import SCHEMAS, read_table, table_path
from tests import awkward

DEFAULT_DATASETS = ["sf0.001", "awkward"]
LOW_THRESHOLD_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.files.maxPartitionBytes": "6000",
    "spark.sql.files.openCostInBytes": "1",
    HOT_KEY_ROWS_SETTING: "4",
    EDGES_PER_TASK_SETTING: "25",
    LARGE_NAME_COUNT_SETTING: "0",
    BLOCK_BYTES_SETTING: "40",
}


class Dataset:
    """A directory containing the ten tables. Queries run concurrently because planning dominates on small data."""

    def __init__(self, spark, folder, thread_pool):
        self.spark = spark
        self.folder = str(folder)
        self._threads = thread_pool
        self._results = {}
        self._database = duckdb.connect()
        for name in SCHEMAS:
            self._database.execute(f"CREATE VIEW {name} AS FROM '{self.path(name)}'")

    def start(self, query):
        if query not in self._results:
            self._results[query] = self._threads.submit(
                lambda: query(self.spark, self.folder).toArrow()
            )
        return self._results[query]

    def run(self, query):
        return self.start(query).result()

    def sql(self, sql_text):
        return self._database.sql(sql_text).to_arrow_table()

    def path(self, table):
        return table_path(self.folder, table)

    def read(self, table):
        return read_table(self.spark, self.folder, table)

    def __getitem__(self, table):
        return pq.read_table(self.path(table)).to_pylist()


def pytest_addoption(parser):
    parser.addoption(
        "--dataset", action="append", help="a set of tables to check the queries on"
    )


def pytest_generate_tests(metafunc):
    if "dataset" in metafunc.fixturenames:
        dataset_names = metafunc.config.getoption("dataset") or getattr(
            metafunc.module, "DATASETS", DEFAULT_DATASETS
        )
        metafunc.parametrize("dataset", dataset_names, indirect=True, scope="module")


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="module")
def dataset(request, spark, data_root, tmp_path_factory):
    name = request.param
    folder = data_root / name
    if name in ("awkward", "awkward-split", "empty"):
        folder = awkward.write_tables(
            tmp_path_factory.mktemp(name),
            {} if name == "empty" else awkward.build_tables(),
        )
    with session_settings(
        spark, LOW_THRESHOLD_CONF if name == "awkward-split" else {}
    ), ThreadPoolExecutor(6) as thread_pool:
        tables = Dataset(spark, folder, thread_pool)
        for item in request.session.items:
            params = item.callspec.params if hasattr(item, "callspec") else {}
            if (
                item.module is request.module
                and params.get("dataset") == name
                and "query" in params
            ):
                tables.start(params["query"])
        yield tables
        thread_pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def odd_tables(spark, tmp_path_factory):
    with ThreadPoolExecutor(1) as thread_pool:
        yield Dataset(
            spark,
            awkward.write_tables(
                tmp_path_factory.mktemp("odd"), awkward.build_tables()
            ),
            thread_pool,
        )


@pytest.fixture(scope="session")
def large_tables(spark, data_root):
    with ThreadPoolExecutor(1) as thread_pool:
        yield Dataset(spark, data_root / "sf0.1", thread_pool)


@pytest.fixture
def job(spark):
    """Return a function that runs a CLI subcommand in the test SparkSession."""
    return lambda *args, **options: main(
        [*args, *(f"--{name}={value}" for name, value in options.items())]
    )


@pytest.fixture(params=["usual limits", "low limits"])
def any_limits(request, spark):
    """Run a test twice: with default thresholds (small-data paths) and with low thresholds (large-data paths)."""
    with session_settings(
        spark, LOW_THRESHOLD_CONF if request.param == "low limits" else {}
    ):
        yield


@pytest.fixture
def low_limits(spark):
    with session_settings(spark, LOW_THRESHOLD_CONF):
        yield
