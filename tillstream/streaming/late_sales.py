"""Late sales dropped by the mart's watermark. Spark only counts these rows; this job persists them."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions import utc
from tillstream.operators import decoding
from tillstream.operators.joins import lookup_join
from tillstream.operators.ordered import SortedGroups, max_before
from tillstream.operators.windows import DEFAULT_LATENESS
from tillstream.schemas import (
    TIMESTAMP,
    LINE_AMOUNT,
    LONG,
    POSITION_KEY,
    POSITION_COLUMNS,
    TEXT,
    build_schema,
)
from tillstream.sources.deliveries import DELIVERY_PERIOD
from tillstream.sources.topics import Topic
from tillstream.streaming.runner import (
    BACKLOG_TRIGGER,
    Reporter,
    log_report,
    start_stream,
)
from tillstream.tables import Partitioning, Table, TableSpec, open_table
from tillstream.workspace import MeasuredFrame, cached, materialize

_SALE_COLUMNS = {
    **POSITION_COLUMNS,
    "event_id": TEXT,
    "event_time": TIMESTAMP,
    "line_total": LINE_AMOUNT,
}

LATE_SALES = TableSpec(
    "late_sales",
    build_schema(
        {
            **_SALE_COLUMNS,
            "window_start": TIMESTAMP,
            "cutoff": TIMESTAMP,
            "copies": LONG,
        }
    ),
    key=POSITION_KEY,
    partitioning=Partitioning.by_serial("kafka_offset"),
)

# State table in the checkpoint directory: the maximum sale event time seen so far for each delivery.
_MAX_SALE_TIMES = TableSpec(
    "newest_sales",
    build_schema({"delivery": LONG, "newest": TIMESTAMP}),
    key=("delivery",),
)


def start_late_sales(
    source: Topic,
    target: Table,
    checkpoint: str,
    *,
    trigger: str = BACKLOG_TRIGGER,
    lateness: timedelta = DEFAULT_LATENESS,
    report: Reporter = log_report,
) -> StreamingQuery:
    """Write the late sales that an hourly mart load would drop to a side table.

    A delivery's watermark is the maximum sale event time of all earlier deliveries, minus ``lateness``. A sale is
    dropped if its minute window ends at or before the watermark. Deliveries are identified by Kafka timestamp,
    so a batch may contain any number of complete deliveries and a long backlog takes a single pass.
    """
    target.create()
    max_sale_times = open_table(source.spark, checkpoint, _MAX_SALE_TIMES)

    def write_batch(sales: DataFrame, batch_id: int) -> dict[str, int]:
        with cached(sales) as batch:
            if not batch.rows:
                return {"dropped": 0}
            sale_times = max_sale_times.read().union(
                batch.frame.select("delivery", "event_time")
            )
            max_sale_times.replace(
                sale_times.groupBy("delivery").agg(F.max("newest").alias("newest"))
            )
            return {
                "dropped": target.upsert(
                    _find_dropped_sales(
                        batch.frame,
                        _compute_watermarks(max_sale_times.read(), lateness),
                    ),
                    batch_id,
                )
            }

    stream = decoding.sales(source.unlimited().read_stream()).select(
        *_SALE_COLUMNS,
        utc.floor_to_period("event_time", utc.MINUTE).alias("window_start"),
        utc.period_index("kafka_timestamp", DELIVERY_PERIOD).alias("delivery"),
    )
    return start_stream(
        stream,
        write_batch,
        job="late_sales",
        checkpoint=checkpoint,
        trigger=trigger,
        report=report,
    )


def _compute_watermarks(
    max_sale_times: DataFrame, lateness: timedelta
) -> MeasuredFrame:
    deliveries = SortedGroups.whole(max_sale_times, ["delivery"]).scan(
        clock=max_before(F.col("newest"))
    )
    return materialize(
        deliveries.rows.select(
            "delivery", utc.add_duration("clock", -lateness).alias("cutoff")
        )
    )


def _find_dropped_sales(sales: DataFrame, watermarks: MeasuredFrame) -> DataFrame:
    with_watermark = lookup_join(sales, watermarks, ["delivery"], keys_from=sales)
    late_sales = with_watermark.where(
        utc.add_duration("window_start", utc.MINUTE) <= F.col("cutoff")
    )
    return late_sales.groupBy(*_SALE_COLUMNS, "window_start", "cutoff").agg(
        F.count("*").alias("copies")
    )
