"""Test that folder and database tables behave alike. The database is in-memory Derby, embedded in the Spark process."""

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import make_arrow_table, at, to_multiset, frame, stored, unreadable
from tillstream.schemas import LONG, TEXT, build_schema
from tillstream.tables import (
    REMOVED,
    FolderTable,
    Partitioning,
    TableSpec,
    folder,
    stored_keys,
)
from tillstream.tables.specs import EVENT_LOG, MINUTE_SALES, QUARANTINE, RAW_EVENTS
from tillstream.workspace import compute_stats

COUNTS = TableSpec(
    "counts",
    build_schema({"total": LONG, "city": TEXT}, nullable=("city",)),
    key=("city",),
)


@pytest.fixture(params=["folder", "database"])
def store(request, tmp_path, database):
    return database if request.param == "database" else str(tmp_path)


def counts(spark, *rows):
    return frame(
        spark,
        f"total bigint, city string, {REMOVED} boolean",
        [(*row, False)[:3] for row in rows],
    )


def events(spark, *rows):
    return frame(spark, EVENT_LOG.schema, rows)


def test_empty_upsert_creates_no_version_or_orphan_folders(spark, tmp_path):
    table = FolderTable(spark, str(tmp_path), COUNTS).create()
    assert table.upsert(counts(spark)) == 0
    assert (table.version, table.unused_folders()) == (0, [])


def test_clone_preserves_source_and_continues_id_sequence(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(folder, "RETENTION_SECONDS", 0)
    source_path = tmp_path / "original.parquet"
    pq.write_table(make_arrow_table(RAW_EVENTS.schema, [stored(500, 0)]), source_path)
    source_bytes = source_path.read_bytes()

    clone = FolderTable(spark, str(tmp_path / "copy"), RAW_EVENTS).create_from(
        str(source_path)
    )
    clone.insert_new(events(spark, stored(500, 1), stored(2, 2)))
    clone.compact()

    assert [row.kafka_offset for row in clone.read().orderBy("id").collect()] == [0, 2]
    assert source_path.read_bytes() == source_bytes


def test_small_writes_are_compacted_without_changing_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(folder, "MAX_SMALL_FOLDERS", 2)
    monkeypatch.setattr(folder, "RETENTION_SECONDS", 0)
    table = FolderTable(spark, str(tmp_path), COUNTS).create()
    expected = {str(number): number for number in range(5000)}
    table.append(spark.range(0, 5000, 1, 1).selectExpr("id AS total", "id AS city"))
    for step in range(3):
        table.append(counts(spark, (step, f"new {step}")))
        expected[f"new {step}"] = step
    assert len(list((tmp_path / "data").iterdir())) == 1
    for step in range(5):
        table.upsert(counts(spark, (step, "busy"), (0, str(step), True)).coalesce(1))
        expected["busy"] = step
        del expected[str(step)]

    assert {
        row.city: row.total
        for row in FolderTable(spark, str(tmp_path), COUNTS).read().collect()
    } == expected
    assert len(list((tmp_path / "data").iterdir())) == 1
    assert len(list((tmp_path / "_markers").glob("[0-9]*"))) < table.version


def test_upsert_touches_only_affected_partitions(spark, tmp_path):
    spec = TableSpec(
        "tens",
        build_schema({"id": LONG, "total": LONG}),
        key=("id",),
        partitioning=Partitioning("id", 10),
    )
    table = FolderTable(spark, str(tmp_path), spec).create()
    table.append(spark.range(-20, 30).selectExpr("id", "0 AS total"))
    with unreadable(tmp_path.glob("data/*/part=[02]/*.parquet")):
        table.upsert(frame(spark, spec.schema, [(15, 1), (-15, 1), (77, 1)]))
        assert to_multiset(
            table.read_matching(compute_stats(spark.range(14, 16)), "id")
        ) == {(14, 0): 1, (15, 1): 1}
    assert to_multiset(table.read(), "total") == {(0,): 48, (1,): 3}
    assert "Join" not in table.read()._jdf.queryExecution().executedPlan().toString()


def test_insert_deduplicates_without_scanning_old_data_files(
    spark, tmp_path, monkeypatch, configure
):
    configure("spark.sql.maxMetadataStringLength", "2000")
    monkeypatch.setattr(stored_keys, "CATCH_UP_WRITES", 2)
    table = FolderTable(
        spark, str(tmp_path), replace(RAW_EVENTS, partitioning=Partitioning("id", 1))
    ).create()
    table.insert_new(events(spark, stored(1, 1)))
    oldest_files = list(tmp_path.glob("data/*/*/*.parquet"))
    for number in (2, 3):
        table.insert_new(events(spark, stored(number, number)))

    with unreadable(oldest_files):
        assert (
            table.insert_new(
                events(spark, stored(1, 10), stored(3, 11), stored(4, 12), stored(5, 3))
            )
            == 1
        )
        assert table.insert_new(events(spark, stored(1, 13), stored(4, 14))) == 0
    assert table.insert_new(events(spark, stored(6, 1))) == 0

    plan = (
        table.new_rows(events(spark, stored(1, 20), stored(7, 25)))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert (
        "GreaterThanOrEqual(kafka_offset,20), LessThanOrEqual(kafka_offset,25)" in plan
    )
    assert any(
        "stored_ids" in line and "In(event_id" in line for line in plan.splitlines()
    )


def test_deleted_event_can_be_reinserted(spark, tmp_path):
    table = FolderTable(spark, str(tmp_path), RAW_EVENTS).create()
    table.insert_new(events(spark, stored(1, 1), stored(2, 2)))
    table.compact()
    table.upsert(events(spark, stored(1, 1)).withColumn(REMOVED, F.lit(True)))
    assert table.insert_new(events(spark, stored(1, 3), stored(2, 4))) == 1


def test_writer_does_not_delete_folders_from_earlier_runs(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(folder, "RETENTION_SECONDS", 0)
    FolderTable(spark, str(tmp_path), COUNTS).create().replace(counts(spark, (1, "a")))
    reopened_table = FolderTable(spark, str(tmp_path), COUNTS)
    reopened_table.replace(counts(spark, (2, "a")))
    reopened_table.replace(counts(spark, (3, "a")))

    (orphan_folder,) = reopened_table.unused_folders()
    assert pq.read_table(Path(orphan_folder))["total"].to_pylist() == [1]


def test_concurrent_write_conflict_fails_without_losing_rows(
    spark, tmp_path, monkeypatch
):
    slow_writer, fast_writer = (
        FolderTable(spark, str(tmp_path), COUNTS).create() for _ in range(2)
    )
    original_write = slow_writer._write

    def write_after_concurrent_commit(*args, **kwargs):
        fast_writer.append(counts(spark, (1, "fast")))
        return original_write(*args, **kwargs)

    monkeypatch.setattr(slow_writer, "_write", write_after_concurrent_commit)
    with pytest.raises(FileExistsError):
        slow_writer.append(counts(spark, (1, "slow")))
    assert to_multiset(slow_writer.read()) == {(1, "fast"): 1}
