"""The command line. Options override the environment variables described in ``settings``."""

from __future__ import annotations

import argparse
import logging
import os
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from tillstream.deployment import LOADING_STREAMS, STORED_TABLES, STREAMS, Deployment
from tillstream.functions import utc
from tillstream.jobs import (
    archive,
    backfill,
    compaction,
    consolidation,
    publishing,
    quarantine,
    retention,
)
from tillstream.jobs.load_all import publish_and_load
from tillstream.jobs.offsets_import import import_offsets
from tillstream.operators import decoding, encoding
from tillstream.plans.catalog import discover_plans, summary
from tillstream.reports import stored
from tillstream.schemas import PENDING_EVENT_SCHEMA
from tillstream.session import build_session
from tillstream.settings import Settings
from tillstream.sources import synthetic
from tillstream.sources.topics import FolderTopic, KafkaTopic, Topic
from tillstream.streaming.minute_sales import start_closed_windows
from tillstream.streaming.progress import logging_progress
from tillstream.streaming.runner import BACKLOG_TRIGGER, SALES_TRIGGER
from tillstream.tables import FolderTable, specs
from tillstream.workspace import shared_folder


class Commands:
    """One method per subcommand. Its docstring is the subcommand's help."""

    def __init__(
        self, spark: SparkSession, options: argparse.Namespace, settings: Settings
    ):
        self.spark = spark
        self.options = options
        self.settings = settings

    def create_tables(self) -> None:
        """Create the raw table, the event log and the sales mart if they are absent."""
        for spec in STORED_TABLES:
            self._deployment().table(spec)

    def generate(self) -> None:
        """Publish invented events: a fixed number that end now, or an endless stream."""
        count = self.options.count
        per_second = self.options.per_second
        seed = self.options.seed
        if count is None:
            events = synthetic.generate_event_stream(self.spark, per_second, seed)
            publishing.start_publishing(
                events, self._topic(), f"{self._checkpoint_root()}/generate"
            ).awaitTermination()
        else:
            spacing = utc.SECOND / per_second
            start = datetime.now(timezone.utc) - count * spacing
            self._topic().publish(
                encoding.encode(
                    synthetic.generate_events(self.spark, count, start, spacing, seed)
                )
            )

    def publish(self) -> None:
        """Price the pending events in a Parquet file or folder, and publish them."""
        publishing.publish_pending(self._pending(), self._topic())

    def load_all(self) -> None:
        """Publish the pending events, work off the topic into all three tables, and show the totals."""
        publish_and_load(self._pending(), self._deployment()).show()

    def republish(self) -> None:
        """Publish the raw table again, each order's events in time order."""
        publishing.republish(
            self._deployment().table(specs.RAW_EVENTS).read(), self._topic()
        )

    def stream(self) -> None:
        """Run streams side by side; by default the three loading jobs."""
        with logging_progress(self.spark):
            self._deployment().run(
                *(self.options.jobs or LOADING_STREAMS), trigger=self.options.trigger
            )

    def closed_windows(self) -> None:
        """Append each minute's sales to a Parquet folder, once lateness can no longer change them."""
        checkpoint = f"{self._checkpoint_root()}/closed-windows"
        trigger = self.options.trigger or SALES_TRIGGER
        with logging_progress(self.spark):
            start_closed_windows(
                self._topic(), self.options.folder, checkpoint, trigger=trigger
            ).awaitTermination()

    def check(self) -> None:
        """Show each table's size and freshness, and the latest minutes of sales."""
        raw, log, mart = (
            self._deployment().table(spec).read() for spec in STORED_TABLES
        )
        stored.table_checks(raw, log, mart).show(truncate=False)
        stored.latest_windows(mart).show(truncate=False)

    def backfill(self) -> None:
        """Correct the sales mart from the event log."""
        log, mart = map(self._deployment().table, (specs.EVENT_LOG, specs.MINUTE_SALES))
        backfill.backfill_minute_sales(log.read(), mart).groupBy(
            "merge_action"
        ).count().show()

    def repair_log(self) -> None:
        """Fill holes in the event log from the raw table."""
        raw, log = map(self._deployment().table, (specs.RAW_EVENTS, specs.EVENT_LOG))
        consolidation.repair_event_log(raw.read(), log).groupBy(
            "outcome"
        ).count().show()

    def merge_tables(self) -> None:
        """Merge the raw table and the event log into one table, in which the first stored row wins."""
        tables = (
            specs.RAW_EVENTS,
            specs.EVENT_LOG,
            consolidation.MERGED_EVENTS,
            consolidation.SKIPPED_EVENTS,
        )
        raw, log, merged, skipped = map(self._deployment().table, tables)
        kept, lost = consolidation.merge_event_tables(
            raw.read(), log.read(), merged, skipped
        )
        print(f"Kept {kept} rows and skipped {lost}")

    def replay_rejects(self) -> None:
        """Land the quarantined messages that were only wrapped or quoted wrongly."""
        rejects, raw, cold = map(
            self._deployment().table,
            (specs.QUARANTINE, specs.RAW_EVENTS, retention.COLD_EVENTS),
        )
        landed = quarantine.replay_rejects(
            rejects, raw, decoding.decode_storable_events(self._topic().read()), cold
        )
        print(f"Recovered {landed} events")

    def import_offsets(self) -> None:
        """Load consumer groups' exported commits from Parquet or CSV, so that raw landing starts where they stopped."""
        starts = import_offsets(
            self.options.export,
            self._topic(),
            self._deployment().table(specs.OFFSET_COMMITS),
        )
        starts.groupBy("consumer_group", "verdict").count().show(truncate=False)

    def retire_orders(self) -> None:
        """Move long-finished orders from the raw table to the cold table."""
        raw, cold = map(
            self._deployment().table, (specs.RAW_EVENTS, retention.COLD_EVENTS)
        )
        print(
            f"Moved {retention.move_expired_orders(raw, cold, self.options.days * utc.DAY)} rows"
        )

    def compact_tables(self) -> None:
        """Merge the files of the event tables and the mart in a folder, while their jobs are stopped."""
        for table in map(
            self._deployment().table, (*STORED_TABLES, retention.COLD_EVENTS)
        ):
            if isinstance(table, FolderTable):
                table.compact()

    def archive(self) -> None:
        """Archive the event log in one folder per event date."""
        log = self._deployment().table(specs.EVENT_LOG).read()
        archive.archive_by_day(log, self.options.folder).show(truncate=False)

    def latest_per_key(self) -> None:
        """Write the last message of each key to a new folder, for new readers to start from."""
        compaction.write_latest_per_key(self._topic().read(), self.options.folder)

    def snapshot(self) -> None:
        """Copy the topic and the tables to a new snapshot folder, for plans to run on."""
        self._deployment().write_snapshot(self.options.folder)

    def run(self) -> None:
        """Run a plan on a snapshot, and show its result or write it to a new Parquet folder."""
        result = discover_plans()[self.options.plan](self.spark, self.options.snapshot)
        if self.options.output:
            result.write.parquet(self.options.output)
        else:
            result.show(truncate=False)

    def _pending(self) -> DataFrame:
        return self.spark.read.schema(PENDING_EVENT_SCHEMA).parquet(
            self.options.pending
        )

    def _topic(self) -> Topic:
        options, settings = self.options, self.settings
        if options.topic_folder:
            limit = options.max_batch_files
            return FolderTopic(
                self.spark,
                options.topic_folder,
                settings.topic,
                max_files_per_batch=limit,
            ).create()
        return KafkaTopic(
            self.spark,
            settings.brokers,
            settings.topic,
            options.partitions,
            options.max_batch_messages,
        )

    def _checkpoint_root(self) -> str:
        return (
            self.options.checkpoints
            or self.settings.checkpoint_root
            or f"{shared_folder(self.spark)}/streams"
        )

    def _deployment(self) -> Deployment:
        store = self.options.tables or self.settings.database
        if not store:
            raise SystemExit(
                "Name the tables' folder with --tables, or their database with JDBC_URL or JDBC_HOST"
            )
        group = self.settings.consumer_group
        trigger = self.settings.event_trigger
        return Deployment(
            self._topic(),
            store,
            self._checkpoint_root(),
            group,
            trigger,
            self.options.max_lead,
        )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillstream", description="Order-event loading and analytics on Spark."
    )
    parser.add_argument(
        "--topic-folder", help="use this folder of messages instead of Kafka"
    )
    parser.add_argument(
        "--tables", help="keep the tables in this folder instead of a database"
    )
    parser.add_argument(
        "--checkpoints", help="the root folder of the streams' checkpoints"
    )
    parser.add_argument(
        "--partitions",
        type=int,
        help="the Kafka topic's partitions, so that landing can seek",
    )
    limits = parser.add_argument_group(
        "batch limits", "Streams that judge lateness always take all that is waiting."
    )
    limits.add_argument(
        "--max-batch-messages",
        type=int,
        help="the most Kafka messages in one micro-batch",
    )
    limits.add_argument(
        "--max-batch-files",
        type=int,
        help="the most files of a topic folder in one micro-batch",
    )
    parser.add_argument(
        "--max-lead",
        type=_seconds,
        metavar="SECONDS",
        help="set sales aside that are dated further ahead than this",
    )
    parser.add_argument(
        "--spark-log-level",
        default="WARN",
        help="how much Spark itself logs (default: WARN)",
    )
    subcommands = parser.add_subparsers(required=True, metavar="command")

    def add(
        method: Callable[[Commands], None], *positionals: str, **details
    ) -> argparse.ArgumentParser:
        name = method.__name__.replace("_", "-")
        purpose = method.__doc__
        subcommand = subcommands.add_parser(
            name, help=purpose, description=purpose, **details
        )
        subcommand.set_defaults(command=method)
        for positional in positionals:
            subcommand.add_argument(positional)
        return subcommand

    generate = add(Commands.generate)
    generate.add_argument("--count", type=int, help="how many events to publish")
    generate.add_argument(
        "--per-second", type=int, default=1, help="events per second of event time"
    )
    generate.add_argument(
        "--seed",
        type=int,
        default=0,
        help="give generators that run at once different seeds",
    )
    add(Commands.publish, "pending")
    add(Commands.republish)

    add(Commands.create_tables)
    add(Commands.load_all, "pending")
    stream = _add_trigger_args(add(Commands.stream))
    stream.add_argument(
        "--job",
        dest="jobs",
        action="append",
        choices=STREAMS,
        help="may be given several times",
    )
    _add_trigger_args(add(Commands.closed_windows, "folder"))

    add(Commands.check)
    add(Commands.backfill)
    add(Commands.repair_log)
    add(Commands.merge_tables)
    add(Commands.replay_rejects)
    add(Commands.import_offsets, "export")
    retire = add(Commands.retire_orders)
    retire.add_argument(
        "--days",
        type=int,
        default=retention.DEFAULT_RETENTION.days,
        help="how long orders stay",
    )
    add(Commands.compact_tables)
    add(Commands.archive, "folder")
    add(Commands.latest_per_key, "folder")

    add(Commands.snapshot, "folder")
    listing = "\n".join(
        f"  {name}\n      {summary(plan)}" for name, plan in discover_plans().items()
    )
    run = add(
        Commands.run,
        epilog=f"plans:\n{listing}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    run.add_argument("plan", choices=discover_plans(), metavar="plan")
    run.add_argument("snapshot")
    run.add_argument("--output", help="a new Parquet folder for the result")
    return parser


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=int(text))


def _add_trigger_args(subcommand: argparse.ArgumentParser) -> argparse.ArgumentParser:
    timing = subcommand.add_mutually_exclusive_group()
    timing.add_argument("--trigger", help="an interval such as '30 seconds'")
    timing.add_argument(
        "--backlog",
        dest="trigger",
        action="store_const",
        const=BACKLOG_TRIGGER,
        help="stop once the topic is worked off",
    )
    return subcommand


def main(arguments: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillstream").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        settings={"spark.log.level": options.spark_log_level}
    )
    options.command(Commands(spark, options, Settings.from_environment(os.environ)))
