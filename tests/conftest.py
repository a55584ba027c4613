"""Shared fixtures: a single SparkSession for all tests and the input datasets for the jobs."""

import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from orderloom.session import LOCAL_DISK_SETTINGS, build_session
from tests.awkward import generate_edge_case_data
from tests.support import CLUSTER_LIKE_CONF, Data, count_shuffled_rows, spark_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.driver.memory": "6g",
        # Tests run many short jobs, which the optimising JIT compiler only slows down.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "2",
        # Hadoop forks a process for every local file and directory it creates, so minimise their number.
        "spark.hadoop.mapreduce.fileoutputcommitter.algorithm.version": "2",
        "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", conf | LOCAL_DISK_SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_folder(tmp_path_factory):
    """Return a cached dataset lookup by name: a folder in ``TEST_DATA_DIR``, ``empty``, or ``awkward<seed>``."""
    cache = {}

    def load_dataset(name: str) -> Data:
        if name == "empty":
            return Data.write(tmp_path_factory.mktemp(name))
        if name.startswith("awkward"):
            return generate_edge_case_data(
                tmp_path_factory.mktemp(name), seed=int(name.removeprefix("awkward"))
            )
        return Data(Path(os.environ["TEST_DATA_DIR"]) / name)

    return lambda name: cache.get(name) or cache.setdefault(name, load_dataset(name))


@pytest.fixture(params=os.environ.get("TEST_FOLDERS", "sf0.01,awkward1").split(","))
def data(request, spark, data_folder):
    """Yield each dataset in ``TEST_FOLDERS``. Edge-case datasets use cluster-like plans and a non-UTC time zone."""
    edge_case_conf = {
        **CLUSTER_LIKE_CONF,
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    with spark_settings(
        spark, edge_case_conf if request.param.startswith("awkward") else {}
    ):
        yield data_folder(request.param)


@pytest.fixture
def cluster_like(spark):
    """Yield the session configured to plan like a large job: multiple partitions and no automatic broadcast joins."""
    with spark_settings(spark, CLUSTER_LIKE_CONF):
        yield spark


@pytest.fixture
def rows_shuffled_by(cluster_like, monkeypatch):
    """Return a function that runs a job with cluster-like plans and counts the rows shuffled across all its writes."""

    def measure(job) -> int:
        counts = []
        original_write = DataFrameWriter.parquet

        def count_and_write(writer, *args, **kwargs):
            counts.append(count_shuffled_rows(writer._df))
            original_write(writer, *args, **kwargs)

        with monkeypatch.context() as patch:
            patch.setattr(DataFrameWriter, "parquet", count_and_write)
            job()
        return sum(counts)

    return measure
