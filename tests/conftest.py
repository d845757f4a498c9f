import os
import tempfile

import pytest

from vigilo.session import build_session


def data_dir(sf: str) -> str:
    """Folder of one scale of the shared test tables."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="vigilo-test-")
    s = build_session("local[4]", shuffle_partitions=8, extra={
        "spark.driver.memory": "4g",
        "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
        "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
    })
    yield s
    s.stop()


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="vigilo-run-")
