import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession
    work = tempfile.mkdtemp(prefix="tickwright-tests-")
    session = (SparkSession.builder.master("local[4]")
               .appName("tickwright-tests")
               .config("spark.sql.shuffle.partitions", "4")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.checkpoint.dir", os.path.join(work, "checkpoints"))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="tickwright-case-")


def message_rows(payloads, start="2024-01-01 00:00:00"):
    """Message envelope rows for the given payloads, one partition, offsets from 0."""
    import datetime as dt
    t0 = dt.datetime.fromisoformat(start)
    rows = []
    for i, p in enumerate(payloads):
        value = p.encode("utf-8") if isinstance(p, str) else p
        rows.append((0, i, t0 + dt.timedelta(seconds=i), value))
    return rows


MESSAGE_DDL = "partition int, offset bigint, received_at timestamp, value binary"
