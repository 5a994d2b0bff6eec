import os
from pathlib import Path

import pytest

from quarterbook.session import build_session
from tests import awkward
from tests.support import override_spark_conf, write_tables


@pytest.fixture(scope="session")
def spark():
    """Local session with four cores that retries a failed task once, to mimic a cluster."""
    session = build_session(4, {"spark.master": "local[4,2]"})
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit("Set TEST_DATA_DIR to the folder that holds sf0.01.", returncode=4)
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Directory of small multi-file tables containing mostly edge-case values."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), awkward.generate_tables(), files=3
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(awkward.generate_tables(), [])
    )


@pytest.fixture
def without_broadcasts(spark):
    """Disable auto broadcast joins and AQE partition coalescing to exercise large-scale code paths."""
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with override_spark_conf(spark, conf_overrides):
        yield


@pytest.fixture(params=["sample", "awkward", "awkward_at_scale", "empty"])
def data_dir(request) -> str:
    """Input directory, parametrized over every dataset that a job must handle correctly."""
    if request.param == "awkward_at_scale":
        request.getfixturevalue("without_broadcasts")
    return request.getfixturevalue(f"{request.param.split('_')[0]}_dir")


@pytest.fixture
def skewed(spark):
    """Skewed DataFrame in which a third of the rows share a hot key and a third have a null key."""
    key_expr = "case id % 3 when 0 then 'hot' when 1 then string(id % 500) end"
    return spark.range(30_000).selectExpr("id", f"{key_expr} as key")
