import os
import tempfile

import pytest

from kiln.session import local_session

TABLES = ["rankings", "uservisits", "crawl_lines", "kv_pairs", "kv_stream", "word_files",
          "points", "ratings", "baskets", "item_sequences", "monitor_logs"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    warehouse = tempfile.mkdtemp(prefix="kiln-test-")
    os.chdir(warehouse)
    s = local_session(cores="*", shuffle_partitions=8,
                      extra_conf={"spark.sql.warehouse.dir": os.path.join(warehouse, "warehouse")})
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(os.path.join(warehouse, "checkpoints"))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture()
def tmp_dir():
    return tempfile.mkdtemp(prefix="kiln-run-")
