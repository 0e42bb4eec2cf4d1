"""Tests for physical plan properties that matter at scale and for shared storage usage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import to_multiset, frame, stored
from tillstream.operators import dedup
from tillstream.operators.components import find_connected_components
from tillstream.operators.dedup import deduplicate_new_rows
from tillstream.operators.joins import lookup_join
from tillstream.operators.ordered import SortedGroups, count_before
from tillstream.reports import sales
from tillstream.streaming.tuning import StateSize, stream_settings
from tillstream.tables.database import SCRATCH_DATABASE_SETTING, scratch_database
from tillstream.tables.specs import EVENT_LOG
from tillstream.workspace import (
    materialize,
    compute_stats,
    create_run_folder,
    shared_folder,
)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("broadcast_bytes", ["1000", "4000"])
def test_large_batch_shuffles_full_rows_only_for_duplicate_keys(
    spark, configure, monkeypatch, broadcast_bytes
):
    configure("spark.tillstream.broadcastBytes", broadcast_bytes)
    shuffled_counts = []
    original_fn = dedup.lowest_position
    monkeypatch.setattr(
        dedup,
        "lowest_position",
        lambda df, key: shuffled_counts.append(df.count()) or original_fn(df, key),
    )
    existing = [stored(1, 1), stored(2, 2), stored(0, 3, event_id=None)]
    originals = [stored(3, 10), stored(4, 12), stored(0, 14, event_id=None)]
    duplicates = [stored(3, 11), stored(4, 12), stored(0, 15, event_id=None)]
    conflicting = [stored(1, 20), stored(2, 21), stored(2, 22), stored(100, 2)]
    unique = [stored(number, number) for number in range(100, 200)]
    batch_df = frame(
        spark, EVENT_LOG.schema, duplicates + originals + conflicting + unique
    )

    new_df = deduplicate_new_rows(batch_df, frame(spark, EVENT_LOG.schema, existing))
    assert to_multiset(new_df, *EVENT_LOG.schema.names) == to_multiset(
        originals + unique, *EVENT_LOG.schema.names
    )
    assert shuffled_counts == [len(originals + duplicates)]


def test_lookup_table_is_broadcast_only_below_size_threshold(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "1")
    configure("spark.tillstream.broadcastBytes", "1000")
    for text, expect_broadcast in (("x", True), ("x" * 1000, False)):
        table = materialize(frame(spark, "id bigint, text string", [(1, text)]))
        assert (
            "Broadcast"
            in get_physical_plan(lookup_join(spark.range(10), table, ["id"]))
        ) == expect_broadcast


def test_lookup_join_on_large_table_evaluates_input_once(spark, as_if_huge):
    calls = spark.sparkContext.accumulator(0)
    input_df = spark.range(50).select(
        F.udf(lambda x: calls.add(1) or x % 2, "long")("id").alias("id")
    )
    table = materialize(spark.range(2))
    assert (
        len(lookup_join(lookup_join(input_df, table, ["id"]), table, ["id"]).collect())
        == calls.value
        == 50
    )


def test_computed_size_includes_nested_values(spark):
    nested_df = spark.sql(
        "SELECT array(struct(repeat('x', 500)), struct(repeat('y', 500))) AS values"
    )
    assert compute_stats(nested_df).size > 1000


def test_global_ranking_avoids_single_partition_shuffle(spark):
    ranked_df = (
        SortedGroups.whole(spark.range(1000), ["id"]).scan(ahead=count_before()).rows
    )
    assert "SinglePartition" not in get_physical_plan(ranked_df)
    assert ranked_df.where("ahead != id").isEmpty()


def test_connected_components_iterations_do_not_inflate_size_estimate(
    spark, as_if_huge
):
    edges_df = spark.range(300).selectExpr("id", "id + 1")
    components_df = find_connected_components(edges_df)
    assert (
        components_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        < 10**6
    )


def test_run_folders_are_created_under_session_checkpoint_dir(spark):
    first = create_run_folder(spark)
    second = create_run_folder(spark)
    assert first != second
    assert Path(first).parent == Path(shared_folder(spark))
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    assert shared_folder(spark) == (
        configured_dir or spark.sparkContext.getCheckpointDir()
    )


@pytest.mark.parametrize(
    "shared_place, setting",
    [
        (shared_folder, "spark.checkpoint.dir"),
        (scratch_database, SCRATCH_DATABASE_SETTING),
    ],
)
def test_cluster_does_not_fall_back_to_local_storage(shared_place, setting):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=setting):
        shared_place(SimpleNamespace(conf={}, sparkContext=context))


def test_per_key_state_uses_rocksdb_unless_provider_is_configured(
    spark, configure, tmp_path
):
    provider_key = "spark.sql.streaming.stateStore.providerClass"
    assert (
        "RocksDB"
        in stream_settings(spark, str(tmp_path), StateSize.PER_KEY)[provider_key]
    )
    assert provider_key not in stream_settings(spark, str(tmp_path), StateSize.FEW_ROWS)
    configure(provider_key, spark.conf.get(provider_key))
    assert provider_key not in stream_settings(spark, str(tmp_path), StateSize.PER_KEY)
