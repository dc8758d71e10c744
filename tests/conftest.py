import os

import pytest

from foldwise.operators.catalog import build_standard_specs
from foldwise.session import build_session
from tests.awkward import write_edge_case_tables
from tests.samples import random_forms, write_forms


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "foldwise-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "8g",
            # Test tables are tiny, so JIT and codegen compilation dominate run time; these settings reduce that overhead.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def forms_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("forms")
    build_standard_specs(spark).write.parquet(f"{data_dir}/model_specs.parquet")
    return write_forms(data_dir, random_forms(450))


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))
