"""Hourly replay of recorded messages.

Which sales a stream drops as late depends on the watermark set by earlier batches. In a single backlog
batch nothing is late, whereas an hourly replay approximates how the messages originally arrived.
"""

from __future__ import annotations

from collections.abc import Iterator
from uuid import uuid4

from pyspark.sql import DataFrame

from tillstream.files import HadoopFileSystem
from tillstream.functions import utc
from tillstream.sources.topics import FolderTopic

DELIVERY_PERIOD = utc.HOUR

# Time-ordered input yields only one or two files per hour, and files split across tasks only by row group.
_ROW_GROUP_BYTES = 2 * 1024 * 1024


def deliver_hourly(messages: DataFrame, topic: FolderTopic) -> Iterator[int]:
    """Replay the messages unchanged into ``topic``, one UTC hour of send time per iteration, oldest first.

    Each iteration yields the epoch hour it delivered. The messages are read only once.
    """
    staging_dir = f"{topic.path}/_waiting-{uuid4().hex}"
    by_hour = messages.withColumn(
        "hour", utc.period_index("msg_timestamp", DELIVERY_PERIOD)
    )
    by_hour.write.option("parquet.block.size", _ROW_GROUP_BYTES).partitionBy(
        "hour"
    ).parquet(staging_dir)

    names = HadoopFileSystem(topic.spark, staging_dir).names(staging_dir)
    for hour in sorted(
        int(name.removeprefix("hour=")) for name in names if name.startswith("hour=")
    ):
        topic.receive(f"{staging_dir}/hour={hour}")
        yield hour
