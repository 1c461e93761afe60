import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from orderflow.session import build_session

    ck = tmp_path_factory.mktemp("checkpoints")
    session = build_session(app_name="orderflow-tests", master="local[4]", shuffle_partitions=4,
                            extra={"spark.checkpoint.dir": str(ck),
                                   "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse"))})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
