import os
import sys

import pytest

from logsilt.session import build_session
from logsilt.sinks.archive import Archive
from logsilt.sinks.table_formats import ParquetFiles
from tests.odd_tables import write_edge_case_tables

# Reduce the main overheads of many short jobs: heap growth and spawning chmod for Hadoop's local files.
JVM_OPTIONS = (
    "-XX:+UseParallelGC -Xms3g -XX:MetaspaceSize=1g -XX:ReservedCodeCacheSize=1g"
)
if sys.platform == "linux":
    JVM_OPTIONS += (
        " -XX:+UseTransparentHugePages -Djdk.lang.Process.launchMechanism=vfork"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            # Retry failed tasks once to mimic a cluster.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.default.parallelism": "2",
            "spark.sql.shuffle.partitions": "2",
            # Results must not depend on the session time zone, so use one with DST and an unusual UTC offset.
            "spark.sql.session.timeZone": "Australia/Lord_Howe",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def strained(spark):
    """Return a session with low thresholds, so small inputs exercise the code paths for large shards and side tables."""
    session = spark.newSession()
    session.conf.set("spark.logsilt.broadcastRows", "2")
    session.conf.set("spark.logsilt.blockBits", "2")
    session.conf.set("spark.logsilt.foldValues", "30")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    return session


@pytest.fixture
def archive(spark, tmp_path):
    return Archive(
        spark,
        str(tmp_path / "archive"),
        ParquetFiles(compression=None, dictionaries=False, extension=""),
    )


@pytest.fixture(scope="session")
def sample_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory, sample_dir):
    folder = tmp_path_factory.mktemp("odd tables")
    write_edge_case_tables(folder, sample_dir)
    return str(folder)
