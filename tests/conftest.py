from __future__ import annotations

import os

import pytest
from hypothesis import HealthCheck, Phase, settings

from kinroll.session import build_session
from kinroll.sources.layouts import SCHEMAS
from tests.building import write_tables
from tests.odd_rows import generate_edge_case_tables

# Each example runs a Spark job, so use a few examples with many values each and disable shrinking.
settings.register_profile(
    "spark",
    max_examples=5,
    phases=[Phase.explicit, Phase.generate],
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark():
    return build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # Test jobs are too short to benefit from the JVM's optimizing JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "OFF",
        },
    )


@pytest.fixture
def uncoalesced(spark):
    """Return a session with AQE partition coalescing disabled, to mimic the partitioning of a large input."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, []))


@pytest.fixture(scope="session")
def data_dirs(sample_dir, odd_dir, empty_dir) -> dict[str, str]:
    """Return three data directories: realistic sample data, schema-valid edge cases and empty tables."""
    return {"sample": sample_dir, "odd": odd_dir, "empty": empty_dir}


@pytest.fixture(params=["sample", "odd", "empty"])
def data_dir(request, data_dirs) -> str:
    return data_dirs[request.param]
