import os
from pathlib import Path

import pytest

from aislemeter.session import build_session
from tests import odd_rows
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        # Enlarge the JVM code cache: thousands of small queries in one session generate a lot of code.
        "spark.driver.defaultJavaOptions": "-XX:ReservedCodeCacheSize=768m -XX:+UseParallelGC",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a time zone with DST and a minimal server's ASCII charset to verify that results depend on neither.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.extraJavaOptions": "-Dfile.encoding=US-ASCII",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory):
    """Map each dataset to its directory: the samples, the hand-built edge cases ('odd') and the 'empty' tables."""
    samples_dir = Path(os.environ["TEST_DATA_DIR"])
    return {
        **{name: str(samples_dir / name) for name in ("sf0.001", "sf0.01", "sf0.1")},
        "odd": write_tables(tmp_path_factory.mktemp("odd"), odd_rows.build_tables()),
        "empty": write_tables(tmp_path_factory.mktemp("empty"), {}),
    }
