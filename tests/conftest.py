import pytest

from gridmorrow.session import build_session
from tests.fleet import write_fleet


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Use a large UTC offset with DST to verify that results do not depend on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def fleet(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("fleet")
    write_fleet(data_dir)
    return str(data_dir)
