from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

from pyspark.sql import SparkSession

from support import line, lines_frame


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("basketry-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .config("spark.local.dir", scratch)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        # spark.checkpoint.dir cannot change once the session runs; name a folder instead.
        session.sparkContext.setCheckpointDir(scratch)
    yield session


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


# Fourteen invented lines covering the cleaning rules: a repeated line, the same
# product with another quantity, a gap month, a cancellation, a line on the
# cutoff date, another country and the placeholder customer.
HAND_ROWS = [
    line("101", "2019-01-07", "A", "Mug", "10.00", 2, "1"),
    line("101", "2019-01-07", "B", "Tea", "5.00", 1, "1"),
    line("101", "2019-01-07", "A", "Mug", "10.00", 2, "1"),
    line("101", "2019-01-07", "A", "Mug", "10.00", 1, "1"),
    line("102", "2019-01-17", "A", "Mug", "10.00", 1, "1"),
    line("102", "2019-01-17", "B", "Tea", "5.00", 2, "1"),
    line("103", "2019-03-08", "D", "Lamp", "20.00", 1, "1"),
    line("104", "2019-01-07", "D", "Lamp", "20.00", 2, "2"),
    line("105", "2019-08-05", "A", "Mug", "10.00", 3, "2"),
    line("106", "2019-11-30", "D", "Lamp", "20.00", 5, "3"),
    line("C107", "2019-11-30", "D", "Lamp", "20.00", -5, "3"),
    line("108", "2019-12-01", "A", "Mug", "10.00", 1, "3"),
    line("109", "2019-05-01", "A", "Mug", "10.00", 1, "4", country="France"),
    line("110", "2019-03-08", "E", "Card", "7.50", 2, "0"),
]


@pytest.fixture()
def hand(spark):
    return lines_frame(spark, HAND_ROWS)
