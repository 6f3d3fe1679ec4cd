from __future__ import annotations

import os
import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from lotline.session import build_session
from tests import awkward_tables
from tests.support import physical_plan

DATASET_WRITERS = {
    "awkward": awkward_tables.write_awkward,
    "empty": awkward_tables.write_empty,
}


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.001,awkward",
        help="Where to check the named queries: 'awkward', 'empty' or folders below TEST_DATA_DIR, with commas.",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        metafunc.parametrize(
            "data_dir", metafunc.config.getoption("tables").split(","), indirect=True
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a SparkSession configured to expose bugs: no shuffle partition coalescing and a non-UTC time zone."""
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "200",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.ui.showConsoleProgress": "false",
        # The JVM's optimizing JIT compiler is not worth its overhead for hundreds of tiny jobs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m -XX:+UseParallelGC",
        "spark.driver.memory": "3g",
    }
    session = build_session("local[4,2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(request, tmp_path_factory) -> str:
    if request.param not in DATASET_WRITERS:
        return str(request.getfixturevalue("data_root") / request.param)
    folder = tmp_path_factory.mktemp(request.param)
    DATASET_WRITERS[request.param](folder)
    return str(folder)


@pytest.fixture
def check_plan(monkeypatch):
    """Return a plan check that rejects Cartesian or nested loop joins and row-at-a-time Python UDFs. It also runs on all Parquet writes."""
    original_write = DataFrameWriter.parquet

    def validate_plan(df):
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|BatchEvalPython", physical_plan(df)
        )

    def validate_and_write(writer, *args, **options):
        validate_plan(writer._df)
        original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", validate_and_write)
    return validate_plan
