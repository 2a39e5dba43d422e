import os
from collections import Counter
from threading import Lock

import pyarrow.dataset as ds
import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from tallyhouse.session import settings, start_session
from tallyhouse.warehouse.store import Warehouse
from tests import odd_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = start_session(
        "local[4,2]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def many_tasks(spark):
    """Disable AQE partition coalescing so small shuffles use all partitions, as large ones do."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture
def written(monkeypatch) -> Counter:
    """Count the values written to Parquet per column, including scratch tables."""
    counts = Counter()
    lock = Lock()
    original_parquet = DataFrameWriter.parquet

    def write_and_count(writer, path, **options):
        original_parquet(writer, path, **options)
        dataset = ds.dataset(path.removeprefix("file:"))
        with lock:
            counts.update(dict.fromkeys(dataset.schema.names, dataset.count_rows()))

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count)
    return counts


@pytest.fixture(scope="session")
def data_root() -> str:
    """Return the folder containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def large_dir(data_root) -> str:
    return f"{data_root}/sf0.1"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return odd_tables.write(
        tmp_path_factory.mktemp("odd"), odd_tables.generate_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return odd_tables.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    """Return an empty warehouse at the path used by jobs whose output folder is ``tmp_path``."""
    return Warehouse(spark, f"{tmp_path}/warehouse")
