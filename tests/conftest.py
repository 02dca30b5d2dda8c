import os
import tempfile
import tracemalloc

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture
def peak_of_task(spark, monkeypatch):
    """``peak_of_task(job, batch)``: bytes that the Arrow function of the frame
    that ``job()`` makes last allocates at once for ``batch``."""
    frame, functions = type(spark.range(0)), []
    made = frame.mapInArrow
    monkeypatch.setattr(frame, "mapInArrow", lambda df, run, *rest, **named: (functions.append(run), made(df, run, *rest, **named))[1])

    def peak(job, batch):
        job()
        tracemalloc.start()
        try:
            for _ in functions[-1](iter([batch])):
                pass
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    return peak


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("pagewright-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
    )
    session = builder.getOrCreate()
    # A shared folder for written tables and checkpoints; set only when the
    # environment has not named one.
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "work"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
