import os
from datetime import datetime
from pathlib import Path

import pytest

from parcelspark import settings
from parcelspark.jobs.run import Run
from parcelspark.session import build_session
from tests import samples
from tests.support import configured, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "tests",
        {
            "spark.master": "local[4]",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.sql.ui.retainedExecutions": "5",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_tables() -> dict[str, list[dict]]:
    return samples.make_edge_case_tables()


@pytest.fixture(scope="session")
def odd_dir(odd_tables, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), odd_tables)


@pytest.fixture
def new_run(spark, odd_dir, tmp_path):
    """Create runs over the edge-case tables. Runs with the same warehouse name share tables."""

    def make_run(
        warehouse="warehouse", inputs=odd_dir, time=datetime(2025, 4, 1), database=None
    ):
        return Run.at(spark, str(inputs), str(tmp_path / warehouse), time, database)

    return make_run


@pytest.fixture
def as_if_huge(spark):
    """Lower all size thresholds so a few hundred rows exercise the large-scale code paths."""
    thresholds = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        settings.BROADCAST_BYTES.key: 0,
        settings.HOT_KEY_ROWS.key: 15,
        settings.HOT_KEY_PAIRS.key: 60,
        settings.BUCKET_BYTES.key: 1000,
        settings.BOX_POINTS.key: 2,
        settings.EDGES_PER_TASK.key: 60,
    }
    with configured(spark, thresholds):
        yield


@pytest.fixture(params=["small", "huge"])
def any_size(request):
    """Run a test with both the small-scale and large-scale execution strategies."""
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")
