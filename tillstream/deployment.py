"""Deployment configuration that connects every job to a topic, a table store and a checkpoint root."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql.streaming import StreamingQuery

from tillstream.jobs.retention import COLD_EVENTS
from tillstream.sources.commits import LANDING_GROUP
from tillstream.sources.snapshot import TOPIC_FILE, Snapshot
from tillstream.sources.topics import Topic
from tillstream.streaming import (
    dashboards,
    event_log,
    exact_sales,
    landing,
    late_sales,
    minute_sales,
    order_state,
    payment_bursts,
    payment_matching,
    price_check,
    sessions,
)
from tillstream.streaming.runner import EVENT_TRIGGER, run_concurrently
from tillstream.tables import Store, Table, TableSpec, open_table, specs

# Maps each stream name (also its checkpoint name) to its start function and target table.
STREAMS: dict[str, tuple[Callable[..., StreamingQuery], TableSpec]] = {
    "raw-landing": (landing.start_raw_landing, specs.RAW_EVENTS),
    "event-log": (event_log.start_event_log, specs.EVENT_LOG),
    "minute-sales": (minute_sales.start_minute_sales, specs.MINUTE_SALES),
    "sales-changelog": (
        minute_sales.start_sales_changelog,
        minute_sales.SALES_CHANGELOG,
    ),
    "exact-rebuild": (exact_sales.start_exact_rebuild, exact_sales.EXACT_MINUTE_SALES),
    "late-sales": (late_sales.start_late_sales, late_sales.LATE_SALES),
    "city-sales": (dashboards.start_city_sales, dashboards.CITY_SALES),
    "top-products": (dashboards.start_top_products, dashboards.TOP_PRODUCTS),
    "topic-health": (dashboards.start_topic_health, dashboards.TOPIC_HEALTH),
    "order-state": (order_state.start_order_state, order_state.ORDER_STATE),
    "payment-matching": (
        payment_matching.start_payment_matching,
        payment_matching.PAYMENT_MATCHES,
    ),
    "payment-bursts": (
        payment_bursts.start_payment_bursts,
        payment_bursts.PAYMENT_BURSTS,
    ),
    "customer-sessions": (sessions.start_customer_sessions, sessions.CUSTOMER_SESSIONS),
    "price-check": (price_check.start_price_check, price_check.PRICE_ALERTS),
}

LOADING_STREAMS = ("raw-landing", "event-log", "minute-sales")
STORED_TABLES = (specs.RAW_EVENTS, specs.EVENT_LOG, specs.MINUTE_SALES)


@dataclass(frozen=True)
class Deployment:
    topic: Topic
    store: Store
    checkpoint_root: str
    consumer_group: str = LANDING_GROUP
    event_trigger: str = EVENT_TRIGGER
    max_lead: timedelta | None = None

    def table(self, spec: TableSpec) -> Table:
        """Open a table in the store, creating it if it does not exist."""
        return open_table(self.topic.spark, self.store, spec)

    def start(self, name: str, trigger: str | None = None) -> StreamingQuery:
        """Start one of the ``STREAMS``, using its default trigger unless ``trigger`` is given."""
        start_fn, spec = STREAMS[name]
        options = self._options(name) | ({"trigger": trigger} if trigger else {})
        return start_fn(
            self.topic,
            self.table(spec),
            checkpoint=f"{self.checkpoint_root}/{name}",
            **options,
        )

    def run(self, *names: str, trigger: str | None = None) -> None:
        """Run streams concurrently until all terminate. If one fails, stop the others and raise its error."""
        run_concurrently(*(partial(self.start, name, trigger) for name in names))

    def write_snapshot(self, folder: str) -> Snapshot:
        """Copy the topic and the stored tables to a new snapshot folder."""
        snapshot = Snapshot(self.topic.spark, folder)
        self.topic.read().write.parquet(snapshot.path_of(TOPIC_FILE))
        for spec in (*STORED_TABLES, specs.OFFSET_COMMITS):
            self.table(spec).read().write.parquet(snapshot.path_of(spec.name))
        return snapshot

    def _options(self, name: str) -> dict[str, object]:
        match name:
            case "raw-landing":
                table_specs = {
                    "quarantine": specs.QUARANTINE,
                    "commits": specs.OFFSET_COMMITS,
                    "cold": COLD_EVENTS,
                }
                tables = {
                    option: self.table(spec) for option, spec in table_specs.items()
                }
                return {
                    **tables,
                    "group": self.consumer_group,
                    "trigger": self.event_trigger,
                }
            case "event-log":
                return {
                    "quarantine": self.table(specs.EVENT_LOG_QUARANTINE),
                    "trigger": self.event_trigger,
                }
            case "minute-sales" if self.max_lead is not None:
                return {
                    "max_lead": self.max_lead,
                    "left_out": self.table(minute_sales.FUTURE_SALES),
                }
            case "order-state":
                return {"history": self.table(specs.RAW_EVENTS).read()}
            case "price-check":
                return {"history": self.table(specs.EVENT_LOG).read()}
        return {}
