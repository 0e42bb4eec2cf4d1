"""Tests for topics, replays and the event generator."""

import json
import re
from collections import Counter
from datetime import timedelta

from tests.support import at, to_multiset, frame, records
from tillstream.functions import rules
from tillstream.functions.lifecycle import STATUSES
from tillstream.jobs.publishing import start_publishing
from tillstream.plans.steps.queries import generate_order_events
from tillstream.sources.synthetic import generate_event_stream, generate_events
from tillstream.sources.topics import FolderTopic, KafkaTopic
from tillstream.workspace import compute_stats


def test_publish_assigns_unique_offsets_and_stable_partition_per_key(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path / "topic"), partitions=3)
    for batch_prefix in ("a", "b"):
        keys_df = spark.range(0, 60, 1, 4).selectExpr(
            "binary(string(nullif(id % 10, 0))) AS msg_key", "id"
        )
        topic.publish(
            keys_df.selectExpr(
                "msg_key", f"binary(concat('{batch_prefix}', id)) AS msg_value"
            )
        )
    messages = records(topic.read())

    assert len(to_multiset(messages, "msg_partition", "msg_offset")) == 120
    assert (
        len(
            to_multiset(
                [row for row in messages if row["msg_key"]], "msg_key", "msg_partition"
            )
        )
        == 9
    )
    assert set(to_multiset(messages, "msg_topic", "msg_partition")) == {
        ("order-events", partition) for partition in range(3)
    }
    sorted_messages = sorted(messages, key=lambda row: row["msg_offset"])
    assert (
        bytes(row["msg_value"][0] for row in sorted_messages) == b"a" * 60 + b"b" * 60
    )


def test_kafka_reads_from_earliest_and_writes_with_acks_all(spark):
    topic = KafkaTopic(
        spark,
        "broker:9092",
        max_messages_per_batch=500,
        options={"kafka.security.protocol": "SSL"},
    )
    common_options = {
        "kafka.bootstrap.servers": "broker:9092",
        "kafka.security.protocol": "SSL",
    }
    read_options = {
        "subscribe": "order-events",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "500",
    }
    write_options = {"topic": "order-events", "kafka.acks": "all", "kafka.retries": "5"}
    assert topic.read_options().items() >= (common_options | read_options).items()
    assert topic.write_options().items() >= (common_options | write_options).items()


def test_kafka_seeks_to_committed_offsets_and_defaults_to_earliest(spark):
    commits = [("order-events", 1, 2**32), ("older-topic", 0, 5)]
    start_offsets = compute_stats(
        frame(
            spark,
            "kafka_topic string, kafka_partition int, next_offset bigint",
            commits,
        )
    )
    offsets_json = KafkaTopic(spark, "broker:9092", partitions=2).read_options(
        start_offsets
    )["startingOffsets"]
    assert json.loads(offsets_json) == {"order-events": {"0": -2, "1": 2**32}}


def test_generated_events_are_valid_and_uniformly_distributed(spark):
    generated_df = generate_events(spark, 5000, at("10:00:00"))
    events = records(generated_df)
    assert generated_df.where(~rules.passes_table_rules()).isEmpty()
    assert len({row["event_id"] for row in events}) == 5000
    assert {row["event_time"] for row in events} == {
        at("10:00:00") + timedelta(seconds=n) for n in range(5000)
    }
    assert {row["quantity"] for row in events} == {1, 2, 3, 4, 5}
    for row in events:
        assert re.fullmatch(r".{14}4...-8.{16}", row["event_id"])
        assert all(
            1 <= row[name] <= 100_000
            for name in ("order_id", "customer_id", "product_id")
        )
        assert (
            10 <= row["unit_price"] <= 1000
            and row["line_total"] == row["quantity"] * row["unit_price"]
        )
        assert row["city"]
    status_counts = Counter(row["status"] for row in events)
    assert all(900 < status_counts[status] < 1100 for status in STATUSES)
    assert not to_multiset(
        generate_events(spark, 50, at("10:00:00"), seed=1), "event_id"
    ) & to_multiset(events, "event_id")
    assert not to_multiset(
        generate_events(spark, 50, at("12:00:00")), "event_id"
    ) & to_multiset(events, "event_id")
