"""Tests for batch job output and rerun behaviour. All payloads are synthetic."""

from dataclasses import replace

import pytest

from tests.support import at, to_multiset, frame, make_message, records, stored
from tillstream.jobs import consolidation
from tillstream.jobs.archive import archive_by_day, read_archive
from tillstream.jobs.backfill import backfill_minute_sales
from tillstream.jobs.compaction import snapshot_latest_per_key
from tillstream.jobs.offsets_import import import_offsets
from tillstream.jobs.quarantine import replay_rejects
from tillstream.jobs.retention import COLD_EVENTS, move_expired_orders
from tillstream.plans.upkeep.queries import merge_event_tables
from tillstream.schemas import MESSAGE_SCHEMA, POSITION_KEY
from tillstream.sources.topics import FolderTopic
from tillstream.tables.specs import (
    EVENT_LOG,
    MINUTE_SALES,
    OFFSET_COMMITS,
    QUARANTINE,
    RAW_EVENTS,
)


def simulate_sequential_inserts(data):
    rows = [
        row | {"origin": "raw", "stored_at": row["received_at"]}
        for row in records(data.raw)
    ]
    rows += [
        row | {"origin": "log", "stored_at": row["loaded_at"]}
        for row in records(data.log)
    ]
    inserted, skipped, seen_keys = [], [], set()
    for row in sorted(
        rows,
        key=lambda row: (row["stored_at"], row["origin"] == "log", row["event_id"]),
    ):
        unique_keys = {row["event_id"], tuple(row[name] for name in POSITION_KEY)}
        if seen_keys.isdisjoint(unique_keys):
            seen_keys |= unique_keys
            inserted.append(row)
        else:
            skipped.append(row)
    return [
        to_multiset(subset, *consolidation.MERGED_EVENTS.schema.names)
        for subset in (inserted, skipped)
    ]


def test_archive_rerun_overwrites_only_affected_date_partitions(spark, tmp_path):
    old_event = stored(1, 1, event_time=at("23:59:59", "1969-12-31"))
    new_event = stored(2, 2, city=None)
    archive_by_day(
        frame(spark, EVENT_LOG.schema, [old_event, new_event]), str(tmp_path)
    )
    assert {path.name for path in tmp_path.glob("days/event_date=*")} == {
        "event_date=1969-12-31",
        "event_date=2024-01-01",
    }

    manifest = archive_by_day(
        frame(spark, EVENT_LOG.schema, [new_event, stored(3, 3)]), str(tmp_path)
    )
    columns = EVENT_LOG.schema.names
    assert sorted(to_multiset(manifest, "row_count")) == [(1,), (2,)]
    assert to_multiset(read_archive(spark, str(tmp_path)), *columns) == to_multiset(
        [old_event, new_event, stored(3, 3)], *columns
    )
    assert spark.read.parquet(str(tmp_path / "days")).count() == 3
    assert [path.name for path in tmp_path.glob("superseded/*/*")] == [
        "event_date=2024-01-01"
    ]


def test_archive_rerun_with_same_log_is_idempotent(spark, tmp_path):
    log_df = frame(spark, EVENT_LOG.schema, [stored(1, 1), stored(2, 2)])
    for _ in range(2):
        archive_by_day(log_df, str(tmp_path))
    assert list(tmp_path.glob("**/event_date=*")) == [
        tmp_path / "days" / "event_date=2024-01-01"
    ]
    assert spark.read.parquet(str(tmp_path / "days")).count() == 2


def test_incomplete_archive_run_is_not_committed(spark, tmp_path, monkeypatch):
    log_df = frame(spark, EVENT_LOG.schema, [stored(1, 1)])
    monkeypatch.setattr(log_df, "count", lambda: 2)
    with pytest.raises(ValueError, match="holds 1 rows, but the log has 2"):
        archive_by_day(log_df, str(tmp_path))
    assert read_archive(spark, str(tmp_path)).isEmpty()


def test_latest_per_key_snapshot_is_readable_as_topic(spark, tmp_path):
    key_values = [
        (b"a", b"old"),
        (b"a", None),
        (b"a", b""),
        (b"b", b"old"),
        (b"b", None),
        (b"", b"keyless"),
    ]
    messages = [
        make_message(value, offset, key=key)
        for offset, (key, value) in enumerate(key_values)
    ]
    folder = str(tmp_path / "latest")
    assert to_multiset(
        snapshot_latest_per_key(frame(spark, MESSAGE_SCHEMA, messages * 2), folder),
        "superseded",
    ) == {(2,): 1}
    assert records(FolderTopic(spark, folder).read()) == [messages[2]]
    assert (
        spark.read.parquet(folder).schema.simpleString()
        == MESSAGE_SCHEMA.simpleString()
    )
