import os
import uuid
from pathlib import Path

import pytest

from musterbook.session import SESSION_DEFAULTS, build_session
from tests.messy_data import generate_messy_tables
from tests.support import TEST_CONF, write_data


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {**TEST_CONF, "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared"))},
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def unaided(spark):
    """Return a session without skew tuning, auto-broadcast or partition coalescing, to mimic large-table plans."""
    session = spark.newSession()
    for key in SESSION_DEFAULTS:
        if key.startswith("spark.sql.adaptive."):
            session.conf.unset(key)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture
def through_spark(spark, tmp_path):
    """Return a function that maps a path under ``tmp_path`` to a ViewFS URI that only the JVM can resolve."""
    mount = f"mount{uuid.uuid4().hex}"
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount}.link./mounted", tmp_path.as_uri()
    )
    return lambda path: f"viewfs://{mount}/mounted/{Path(path).relative_to(tmp_path)}"


@pytest.fixture(scope="session")
def small_data():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def messy_data(tmp_path_factory):
    return write_data(tmp_path_factory.mktemp("messy data"), **generate_messy_tables())


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return write_data(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def make_data(tmp_path_factory):
    """Return a function that writes the given rows to a new data folder. Omitted tables are empty."""
    return lambda **tables: write_data(tmp_path_factory.mktemp("data"), **tables)


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session config for the duration of one test."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
