import pytest


@pytest.fixture
def many_partitions(configure):
    """Disable coalescing and auto-broadcast so groups span range partitions as they do at scale."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
