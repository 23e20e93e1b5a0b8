import os
from contextlib import chdir
from pathlib import Path

import pytest

from celltally.core.session import build_session
from tests.odd_study import EdgeCaseStudy
from tests.plain.study import ExpectedResults

pytest.register_assert_rewrite("tests.helpers", "tests.plain.guarantees")

# Spark codegen produces tens of thousands of classes during the test run.
JVM_OPTIONS = "-XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:MetaspaceSize=1g -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Mimic a cluster: tasks are retried, and workers start in an empty directory so they cannot import the package."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
        "spark.sql.ui.retainedExecutions": "10",
        "spark.ui.showConsoleProgress": "false",
    }
    with chdir(tmp_path_factory.mktemp("session")):
        session = build_session("local[*, 2]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    """The folder that holds the sample studies sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds the sample studies")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd(tmp_path_factory):
    return ExpectedResults(EdgeCaseStudy().write(tmp_path_factory.mktemp("odd")))


@pytest.fixture(scope="session")
def sample(data_root):
    return ExpectedResults(data_root / "sf0.01")
