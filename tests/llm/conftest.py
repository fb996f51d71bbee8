"""Spark session fixtures for the corpus tests."""

import pytest


@pytest.fixture(scope="session")
def scattered_spark(spark):
    """A session with several uncoalesced partitions, tiny Arrow batches and no auto-broadcast."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    return session
