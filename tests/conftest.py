import os
import sys
from pathlib import Path

import pytest

from cylmart.session import build_session
from cylmart.sources.store import Store
from tests.builders import SAMPLE_TABLES, write_tables
from tests.odd_business import generate_edge_case_tables
from tests.traffic import generate_high_volume_tables

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # On tables this small, most of the time is spent compiling generated code that runs only once.
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.artifact.isolation.enabled": "false",
        # The rest is file I/O: without its native library, Hadoop spawns a process for each file.
        "spark.driver.extraJavaOptions": (
            "-Djdk.lang.Process.launchMechanism=vfork"
            if sys.platform == "linux"
            else ""
        ),
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings for the duration of the test."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def small_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("small"), SAMPLE_TABLES)


@pytest.fixture(scope="session")
def busy_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("busy"), generate_high_volume_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def database(spark, small_dir, tmp_path) -> Store:
    """Return a new store seeded with the small sample dataset."""
    return Store(spark, str(tmp_path / "database"), seed=small_dir)
