"""Test the skew-resistant operators against plain Python references, using data with a hot key."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.support import to_multiset, frame
from tillstream.operators import components, cooccurrence, quantiles
from tillstream.operators.conflicts import resolve_insert_conflicts
from tillstream.operators.frequent import find_frequent_values
from tillstream.operators.joins import lookup_join, prefilter_by_keys
from tillstream.operators.membership import BloomFilter
from tillstream.operators.ordered import (
    SortedGroups,
    lead_struct,
    max_before,
    lag_struct,
    count_before,
    sum_before,
)
from tillstream.operators.quantiles import exact_percentiles
from tillstream.workspace import materialize


@pytest.fixture
def dice():
    return random.Random(7)


@pytest.mark.parametrize("arrange", [SortedGroups.of, SortedGroups.of_small])
def test_running_aggregates_match_sequential_scan(spark, dice, arrange):
    keys = ["hot"] * 8 + [None] * 4 + list("abcdefgh")
    rows = [
        (dice.choice(keys), dice.randint(0, 3), n, dice.choice([None, *range(-5, 99)]))
        for n in range(3000)
    ]
    rows += [("alone", 0, 0, 1)]
    groups = arrange(
        frame(spark, "key string, time int, tie int, value int", rows),
        ["key"],
        ["time", "tie"],
    )
    result_df = groups.scan(
        number=count_before(),
        total=sum_before(F.col("value")),
        most=max_before(F.col("value")),
        before=lag_struct("value"),
        after=lead_struct("value"),
    ).rows

    expected = Counter()
    for key in {row[0] for row in rows}:
        group = sorted((row for row in rows if row[0] == key), key=lambda row: row[1:3])
        neighbours = [None, *((row[3],) for row in group), None]
        for index, row in enumerate(group):
            preceding = [other[3] for other in group[:index] if other[3] is not None]
            aggregates = (
                index,
                sum(preceding),
                max(preceding, default=None),
                neighbours[index],
                neighbours[index + 2],
            )
            expected[row + aggregates] += 1
    assert to_multiset(result_df) == expected


def test_hot_group_is_sliced_when_all_timestamps_are_equal(spark):
    df = spark.range(30_000).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "5 AS time", "id"
    )
    sliced_df = SortedGroups.of(df, ["key"], ["time", "id"]).sliced
    assert (
        sliced_df.groupBy("key", "_slice").count().agg(F.max("count")).first()[0]
        < 30_000 / 8
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(spark, as_if_huge, how):
    df = spark.range(0, 900, 1, 4).selectExpr(
        "CASE id % 3 WHEN 0 THEN 2 WHEN 1 THEN 3 ELSE id END AS key", "id"
    )
    lookup_df = spark.range(0, 900, 2).selectExpr("int(id) AS key", "-id AS value")
    assert to_multiset(
        lookup_join(df, materialize(lookup_df), ["key"], how)
    ) == to_multiset(df.join(lookup_df, "key", how))


def test_lookup_join_spreads_hot_key_across_partitions(spark, as_if_huge):
    df = spark.range(0, 900, 1, 4).selectExpr("IF(id % 3 = 0, 0, id) AS key")
    joined_df = lookup_join(
        df, materialize(spark.range(900).toDF("key")), ["key"]
    ).withColumn("task", F.spark_partition_id())
    assert len({row.task for row in joined_df.collect() if row.key == 0}) > 1


@pytest.mark.parametrize("broadcast_bytes, left", [("48", 2), ("47", 1000)])
def test_prefilter_applies_only_when_key_hashes_fit_broadcast_threshold(
    spark, configure, broadcast_bytes, left
):
    configure("spark.tillstream.broadcastBytes", broadcast_bytes)
    keys = materialize(frame(spark, "id int", [(3,), (4,), (-1,)]))
    actual = to_multiset(prefilter_by_keys(spark.range(1000), keys, ["id"]))
    assert len(actual) == left and {(3,), (4,)} <= actual.keys()


@pytest.mark.parametrize("rows_for_one_task", [1, 1000])
def test_percentiles_match_nearest_rank_values(
    spark, dice, monkeypatch, rows_for_one_task
):
    monkeypatch.setattr(quantiles, "_ROWS_FOR_ONE_TASK", rows_for_one_task)
    groups = {
        "wide": [
            dice.randint(-(2**63), 2**63 - 1) >> dice.randint(0, 63)
            for _ in range(1001)
        ],
        "close": [2**62 + dice.randint(0, 300) for _ in range(200)],
        "equal": [0] * 100,
        None: [-1, 1],
        "single": [-(2**63)],
    }
    df = frame(
        spark,
        "key string, value bigint",
        [(key, value) for key in groups for value in groups[key]],
    )
    percentiles = {"p1": 1, "p50": 50, "p95": 95, "p100": 100}
    result_df = exact_percentiles(
        df, ["key"], "value", percentiles, {"negative": F.col("value") < 0}
    )

    def build_expected_row(key, values):
        ranks = [-(-percent * len(values) // 100) for percent in percentiles.values()]
        return (
            key,
            len(values),
            *(sorted(values)[rank - 1] for rank in ranks),
            sum(value < 0 for value in values),
        )

    assert to_multiset(result_df) == Counter(
        build_expected_row(*group) for group in groups.items()
    )


def test_percentiles_with_many_distinct_values_in_one_bucket(spark):
    df = spark.range(1, 100_001).selectExpr("'close' AS key", f"id + {10**15} AS value")
    result_df = exact_percentiles(df, ["key"], "value", {"p50": 50, "p99": 99})
    assert to_multiset(result_df) == {
        ("close", 100_000, 10**15 + 50_000, 10**15 + 99_000): 1
    }


def test_connected_components_of_chain_star_and_random_graphs(
    spark, dice, as_if_huge, configure, monkeypatch
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "40")
    monkeypatch.setattr(components, "_BATCHES_PER_CHUNK", 1)
    chain = dice.sample(range(-40, 40), 80)
    edges = [
        *zip(chain, chain[1:]),
        *((2**63 - 1, leaf) for leaf in range(1000, 1150)),
        (5000, 5000),
    ]
    edges += [
        (dice.randint(2000, 2200), dice.randint(2000, 2200)) for _ in range(100)
    ] + edges[:5]

    component_by_node = {node: {node} for edge in edges for node in edge}
    for left, right in edges:
        merged = component_by_node[left] | component_by_node[right]
        component_by_node.update(dict.fromkeys(merged, merged))
    expected = Counter(
        (node, min(members))
        for node, members in component_by_node.items()
        if node != min(members)
    )
    assert (
        to_multiset(
            components.find_connected_components(
                frame(spark, "a bigint, b bigint", edges)
            )
        )
        == expected
    )


def test_conflict_resolution_matches_row_by_row_inserts(spark, dice, as_if_huge):
    def make_chain(start, length):
        return [(start + step // 2, start + (step + 1) // 2) for step in range(length)]

    cycle = [*make_chain(3000, 9), (3004, 3000)]
    shuffled = dice.sample(
        [*make_chain(1000, 200), *cycle, (5000, 5000), (5000, 5000), (6000, 6000)], 213
    )
    rows = [
        (*keys, insert_order)
        for insert_order, keys in enumerate([*make_chain(0, 301), *shuffled])
    ]

    expected, existing_keys = Counter(), set()
    for first_key, second_key, insert_order in rows:
        row_keys = {("first", first_key), ("second", second_key)}
        is_inserted = existing_keys.isdisjoint(row_keys)
        existing_keys |= row_keys if is_inserted else set()
        expected[first_key, second_key, insert_order, is_inserted] += 1
    result_df = resolve_insert_conflicts(
        frame(spark, "a int, b int, turn int", rows), (["a"], ["b"]), ["turn"]
    )
    assert to_multiset(result_df) == expected


def test_long_conflict_chain_keeps_alternate_rows(spark):
    chain_df = spark.range(100_000).selectExpr(
        "id DIV 2 AS a", "(id + 1) DIV 2 AS b", "id AS turn"
    )
    resolved_df = resolve_insert_conflicts(chain_df, (["a"], ["b"]), ["turn"])
    assert to_multiset(resolved_df.groupBy("kept", F.col("turn") % 2).count()) == {
        (True, 0, 50_000): 1,
        (False, 1, 50_000): 1,
    }


def test_conflict_resolution_raises_when_three_rows_share_a_key(spark):
    with pytest.raises(ValueError, match="third or later"):
        resolve_insert_conflicts(
            spark.range(3).withColumn("same", F.lit(1)), (["id"], ["same"]), ["id"]
        )


def test_frequent_pairs_are_exact_with_several_large_baskets(spark, dice):
    baskets = [
        dice.sample(range(150), size)
        for size in [150, 90, 70, 70, 40, 33, 32, *[4] * 200]
    ]
    rows = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    basket_items_df = frame(spark, "basket bigint, item bigint", rows)
    pair_counts = Counter(
        pair for items in baskets for pair in combinations(sorted(items), 2)
    )
    expected = Counter(
        (*pair, count) for pair, count in pair_counts.items() if count >= 3
    )
    assert to_multiset(cooccurrence.find_frequent_pairs(basket_items_df, 3)) == expected


def test_frequent_pairs_avoid_pair_explosion_for_huge_basket(spark):
    huge_df = spark.range(100_000).selectExpr("0L AS basket", "id AS item")
    small_df = frame(
        spark, "basket bigint, item bigint", [(1, 5), (1, 6), (2, 5), (2, 6), (2, 7)]
    )
    assert to_multiset(
        cooccurrence.find_frequent_pairs(huge_df.union(small_df), 3)
    ) == {(5, 6, 3): 1}


def test_frequent_values_stay_within_error_bound_when_sketch_overflows(spark):
    value_expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 50 = 1 THEN -2 WHEN id % 250 = 2 THEN -3 ELSE id END AS value"
    df = spark.range(0, 150_000, 1, 5).selectExpr("'field' AS name", value_expr)
    actual = {
        row.value: row
        for row in find_frequent_values(
            df, "value", 0.0075, error=0.001, by=["name"]
        ).collect()
    }
    assert set(actual) == {-1, -2}
    assert actual[-1].all_rows == 150_000
    assert (
        abs(actual[-1].rows_estimate - 50_000) <= 150
        and abs(actual[-2].rows_estimate - 2_000) <= 150
    )


def test_saved_bloom_filter_is_small_and_has_no_false_negatives(spark, tmp_path):
    ids_df = spark.range(200_000).selectExpr(
        "id < 100000 AS stored", "md5(string(id)) AS name"
    )
    path = tmp_path / "filter"
    BloomFilter.of(ids_df.where("stored"), "name").save(str(path))
    flagged_df = BloomFilter.load(spark, str(path)).screen(ids_df, "name", "maybe")

    counts = Counter(
        {
            row[:2]: row["count"]
            for row in flagged_df.groupBy("stored", "maybe").count().collect()
        }
    )
    assert counts[True, False] == 0
    assert counts[False, True] < 300
    assert sum(file.stat().st_size for file in path.iterdir()) < 3 * 100_000
