import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from studytide.operators.joins import MIN_BYTES_SETTING, SLICE_ROWS_SETTING
from studytide.session import build_session, setting
from studytide.sources.replicas import Replicas
from studytide.sources.tables import Workspace
from tests.awkward import generate_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    spark_conf = {
        "spark.driver.memory": "4g",
        # On small datasets, the JVM's optimising compiler and concurrent GC cost more than they save.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseSerialGC",
        "spark.sql.shuffle.partitions": "3",
        "spark.ui.showConsoleProgress": "false",
        # Use a non-UTC time zone to verify that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
    }
    session = build_session("local[4]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.001", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def replicas(spark, awkward_dir) -> Replicas:
    return Replicas.from_folder(spark, awkward_dir)


@pytest.fixture
def workspace(spark, tmp_path) -> Workspace:
    return Workspace(spark, str(tmp_path / "workspace"))


@pytest.fixture
def salted(spark) -> Iterator[None]:
    """Force salting of every join key with more than three rows to simulate skew in large inputs."""
    with (
        setting(spark, MIN_BYTES_SETTING, 0),
        setting(spark, SLICE_ROWS_SETTING, 3),
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
    ):
        yield
