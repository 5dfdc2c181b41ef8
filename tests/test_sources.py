"""Sources whose systems are not available here fail clearly; stored layers read back."""

from __future__ import annotations

import pytest

from pinglake.plans import batch, streams
from pinglake.schemas import GOLD
from pinglake.sources import kafka_message_stream, read_layer, read_registry_jdbc


def test_kafka_source_needs_its_connector(spark):
    # Without Spark's Kafka connector on the classpath the source is not found;
    # no connection is attempted.
    with pytest.raises(Exception, match="(?i)kafka"):
        kafka_message_stream(spark, "broker.invalid:9092", options={"maxOffsetsPerTrigger": "1000"})


def test_jdbc_extract_needs_a_driver(spark):
    # A made-up URL: with no JDBC driver registered for it, the read fails before connecting.
    with pytest.raises(Exception, match="(?i)driver"):
        read_registry_jdbc(spark, "jdbc:nosuchdb://registry.invalid/fleet", lower_bound=1, upper_bound=100, num_partitions=4)


def test_recent_rows_of_a_stored_gold_layer(spark, sf001):
    gold = streams.gold_windows_stream(spark, sf001)
    folder = gold.inputFiles()[0].rsplit("/", 1)[0]
    recent = batch.recent_stored_windows(spark, folder).collect()
    starts = sorted((r.start for r in gold.collect()), reverse=True)[:10]
    assert [r.start for r in recent] == starts
    assert read_layer(spark, folder, GOLD).count() == gold.count()
