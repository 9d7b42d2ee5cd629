import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from carebeam.schemas import FEED_SCHEMA, RECORD_FIELDS


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="carebeam-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("carebeam-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoint")
        .config("carebeam.lake.dir", f"{scratch}/lake")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


RECEIVED = dt.datetime(2021, 3, 1, 8, 0, 0)


def feed_rows(spark, rows):
    """A feed DataFrame from dicts; missing record fields are null."""
    out = []
    for i, r in enumerate(rows):
        base = {
            "batch_file": r.get("batch_file", "landing/test/file_a.csv"),
            "line_no": r.get("line_no", i + 2),
            "received_at": r.get("received_at", RECEIVED),
        }
        for name in RECORD_FIELDS:
            base[name] = r.get(name)
        out.append(tuple(base[f.name] for f in FEED_SCHEMA.fields))
    return spark.createDataFrame(out, FEED_SCHEMA)
