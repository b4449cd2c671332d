import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from storefront.session import builder


@pytest.fixture(scope="session")
def spark():
    b = (
        builder("local[4]", "storefront-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "4g")
    )
    s = b.getOrCreate()
    s.sparkContext.setLogLevel("ERROR")
    if not s.conf.get("spark.checkpoint.dir", None):
        # Tests keep job state in a fresh scratch folder when the session names none.
        d = tempfile.mkdtemp(prefix="storefront-ckpt-")
        s.conf.set("spark.checkpoint.dir", d)
        s.sparkContext.setCheckpointDir(d)
    yield s
    s.stop()


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="storefront-test-")


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
