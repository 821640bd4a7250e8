import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from pricetide.operators.joins import SKEW_THRESHOLD_ROWS_CONF
from tests.odd_rows import write_with_edge_case_rows

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with daylight saving time. Results must not depend on the session time zone."""
    spark_conf = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "2g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn400m -XX:ReservedCodeCacheSize=512m",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    session = (
        SparkSession.builder.master("local[*]").config(map=spark_conf).getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def as_at_scale(spark):
    """Force large-table code paths on small data: low skew threshold, no auto-broadcast, no partition coalescing."""
    overrides = {
        SKEW_THRESHOLD_ROWS_CONF: "12",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for key, value in overrides.items():
        spark.conf.set(key, value)
    yield
    for key in overrides:
        spark.conf.unset(key)


@pytest.fixture(scope="session")
def small_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_data(small_data, tmp_path_factory) -> str:
    """Return the path to a copy of the small dataset with edge-case rows added."""
    folder = tmp_path_factory.mktemp("odd")
    write_with_edge_case_rows(Path(small_data), folder)
    return str(folder)
