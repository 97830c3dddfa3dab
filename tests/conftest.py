import os

import pytest

from hirepath.session import build_session


def data_dir(name: str) -> str:
    """A folder of input tables under TEST_DATA_DIR, e.g. ``sf0.01`` or ``odd``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    checkpoints = str(tmp_path_factory.mktemp("checkpoints"))
    session = build_session(
        "local[4]",
        app_name="hirepath-tests",
        conf={
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": checkpoints,
            "spark.sql.session.timeZone": "UTC",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
