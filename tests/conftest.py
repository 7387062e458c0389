import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from quantloom.runtime import ROWS_PER_TASK_SETTING
from tests import awkward_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = SparkSession.builder.config(
        map={
            "spark.master": "local[4]",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.shuffle.partitions": "4",
            # Use a large UTC offset to catch results that depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
            # The suite runs thousands of tiny jobs, so compilation overhead dominates the run time.
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": (
                "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
            ),
            "spark.sql.codegen.cache.maxEntries": "4000",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
        }
    ).getOrCreate()
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """The smallest folder of sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of sample tables.")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return awkward_tables.write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def tiny_tasks(spark):
    """Lower size thresholds so that small tables exercise group splitting, block sharding and multi-batch histories."""
    settings = {
        ROWS_PER_TASK_SETTING: "600",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)
