"""Tests for KafkaTopic against a file-backed fake of Spark's Kafka connector.

These cover the columns and options exchanged with the connector. They do not exercise a real broker.
"""

import pickle
import time
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from tests.support import at, frame, records
from tillstream.jobs.publishing import republish
from tillstream.sources.topics import KafkaTopic
from tillstream.streaming.event_log import start_event_log
from tillstream.tables.specs import EVENT_LOG


def make_fake_connector(folder, sent):
    """Build a fake Kafka data source. The classes are local so that Spark pickles them by value for its workers."""

    def read_messages(topic):
        key_values = [
            pair
            for path in sorted(Path(folder).glob(f"{topic}.*"))
            for pair in pickle.loads(path.read_bytes())
        ]
        return [
            (key, value, topic, 0, offset, sent, 0)
            for offset, (key, value) in enumerate(key_values)
        ]

    class BatchReaderWriter(DataSourceReader, DataSourceWriter):
        def __init__(self, topic):
            self.topic = topic

        def read(self, partition):
            return iter(read_messages(self.topic))

        def write(self, rows):
            pickled = pickle.dumps([(row.key, row.value) for row in rows])
            Path(folder, f"{self.topic}.{time.time_ns()}.{uuid4().hex}").write_bytes(
                pickled
            )
            return WriterCommitMessage()

    class StreamReader(SimpleDataSourceStreamReader):
        def __init__(self, topic):
            self.topic = topic

        def initialOffset(self):
            return {"offset": 0}

        def read(self, start):
            messages = read_messages(self.topic)
            return iter(messages[start["offset"] :]), {"offset": len(messages)}

    class Connector(DataSource):
        def schema(self):
            position = "topic string, partition int, offset bigint"
            return f"key binary, value binary, {position}, timestamp timestamp, timestampType int"

        def reader(self, schema):
            return BatchReaderWriter(self.options["subscribe"])

        def simpleStreamReader(self, schema):
            return StreamReader(self.options["subscribe"])

        def writer(self, schema, overwrite):
            return BatchReaderWriter(self.options["topic"])

    return Connector


@pytest.fixture
def topic(spark, tmp_path, monkeypatch):
    connector = make_fake_connector(str(tmp_path), sent=at("12:00:00"))
    spark.dataSource.register(connector)
    monkeypatch.setattr(KafkaTopic, "connector", connector.name())
    return KafkaTopic(spark, "broker:9092", "replayed-events")


def test_hot_key_is_published_in_order_across_multiple_tasks(
    spark, topic, tmp_path, configure
):
    configure("spark.sql.shuffle.partitions", "2")
    skewed_df = spark.range(600).selectExpr(
        "binary(string(IF(id % 2 = 0, 0, id))) AS msg_key", "-id AS place"
    )
    topic.publish(
        skewed_df.selectExpr("*", "binary(string(place)) AS msg_value"), order=["place"]
    )

    received = [
        int(row.msg_value)
        for row in topic.read().orderBy("msg_offset").collect()
        if row.msg_key == b"0"
    ]
    assert received == list(range(-598, 1, 2))
    keys_by_task = [
        [key for key, _ in pickle.loads(path.read_bytes())]
        for path in tmp_path.glob(f"{topic.name}.*")
    ]
    assert (
        sum(map(len, keys_by_task)) == 600
        and max(keys.count(b"0") for keys in keys_by_task) < 200
    )
