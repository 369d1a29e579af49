from __future__ import annotations

import uuid

import pytest

from tablemirror import Mirror, Scratch, build_session
from tests import odd_lab
from tests.support import data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={base_dir}",
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.sql.shuffle.partitions": "8",
            # Code generation and zeroing new memory pages dominate the runtime of small jobs.
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.buffer.pageSize": "2m",
            # Use a time zone with a DST gap to verify that naive timestamps are never converted.
            "spark.sql.session.timeZone": "America/New_York",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def mirror(spark):
    return Mirror(spark, f"test_{uuid.uuid4().hex}")


@pytest.fixture
def scratch(spark):
    with Scratch(spark) as scratch_space:
        yield scratch_space


@pytest.fixture(scope="session")
def odd_export(tmp_path_factory):
    return odd_lab.write(tmp_path_factory.mktemp("odd"), odd_lab.tables())


@pytest.fixture(scope="session")
def empty_export(tmp_path_factory):
    empty_tables = {name: table.slice(0, 0) for name, table in odd_lab.tables().items()}
    return odd_lab.write(tmp_path_factory.mktemp("empty"), empty_tables)


@pytest.fixture(scope="session")
def given_export():
    return data_dir("sf0.01")


@pytest.fixture(params=["given", "odd", "empty"])
def export(request):
    """Provide each variant of the lab tables: sample data, edge-case values and empty."""
    return request.getfixturevalue(f"{request.param}_export")
