"""Shared fixtures for the Spark session and input table directories."""

import os

import pytest

from claimlens.session import build_session
from tests import awkward, builders


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        # The suite runs many small tests, so the JVM's optimizing JIT compiler would cost more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    # Allow two attempts per task so that failed tasks are retried, as on a cluster.
    session = build_session("local[4, 2]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@pytest.fixture
def like_a_cluster(configure):
    """Simulate a cluster by keeping small tables in many partitions and disabling automatic broadcast joins."""
    configure(
        {
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.files.minPartitionNum": "16",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture(scope="session")
def small_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    return builders.write_tables(
        tmp_path_factory.mktemp("awkward"), **awkward.generate_tables(seed=1)
    )


@pytest.fixture(scope="session")
def tables_without_filings(tmp_path_factory):
    """Write input tables with providers and scenario requests, but no plan lines, sheets, payments or findings."""
    generated_tables = awkward.generate_tables(seed=1)
    return builders.write_tables(
        tmp_path_factory.mktemp("without_filings"),
        plan_filings=builders.filings({"issuer_id": None, "plan_id": None}),
        provider_profiles=generated_tables["provider_profiles"],
        provider_scenarios=generated_tables["provider_scenarios"],
    )
