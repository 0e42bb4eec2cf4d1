"""Exact co-occurrence counts for frequent item pairs in baskets of any size.

Generating all pairs in a very large basket would dominate the job. Prefix filtering avoids this: a pair
that shares n baskets still shares one after each item's n - 1 largest baskets are deferred (Bayardo
et al., "Scaling Up All Pairs Similarity Search", 2007). Candidates are generated from the remaining
baskets, and deferred baskets are only checked for those candidates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.operators.joins import lookup_join
from tillstream.workspace import MeasuredFrame, materialize

# Baskets up to this size are paired directly. Larger ones are deferred or paired in tiles of this side length.
TILE_SIZE = 32

_PAIR_COLUMNS = ("item_a", "item_b")


def find_frequent_pairs(items: DataFrame, min_baskets: int) -> DataFrame:
    """Return ``(item_a, item_b, baskets)`` with ``item_a < item_b`` for pairs in at least ``min_baskets`` baskets.

    ``items`` must contain distinct ``(basket, item)`` rows and is read more than once.
    """
    large_baskets = materialize(
        items.groupBy("basket")
        .agg(F.count("*").alias("size"))
        .where(f"size > {TILE_SIZE}")
    )
    with_size = lookup_join(items, large_baskets, ["basket"], "left", keys_from=items)
    large_basket_items = materialize(with_size.where("size IS NOT NULL"))

    deferred_baskets = materialize(
        _get_largest_baskets(large_basket_items.frame, min_baskets - 1)
    )
    with_deferred = lookup_join(
        with_size, deferred_baskets, ["item"], "left", keys_from=items
    )
    candidates = materialize(
        _generate_candidate_pairs(with_deferred, min_baskets)
    ).frame

    counts = candidates.select(*_PAIR_COLUMNS, "baskets").union(
        _count_in_deferred_baskets(candidates, large_basket_items)
    )
    return (
        counts.groupBy(*_PAIR_COLUMNS)
        .agg(F.sum("baskets").alias("baskets"))
        .where(F.col("baskets") >= min_baskets)
    )


def _get_largest_baskets(items: DataFrame, top_k: int) -> DataFrame:
    """Return the ``top_k`` largest baskets containing each item, as the array column ``held``."""
    window = Window.partitionBy("item").orderBy(F.desc("size"), "basket")
    largest = items.withColumn("nth", F.row_number().over(window)).where(
        F.col("nth") <= top_k
    )
    return largest.groupBy("item").agg(F.collect_list("basket").alias("held"))


def _generate_candidate_pairs(items: DataFrame, min_baskets: int) -> DataFrame:
    """Return pairs that could reach ``min_baskets``, counted over the baskets deferred for neither item."""
    eligible = items.withColumn("held", F.coalesce("held", F.array())).where(
        "NOT array_contains(held, basket)"
    )
    counts = (
        _generate_tiled_pairs(eligible)
        .groupBy(*_PAIR_COLUMNS, "held_a", "held_b")
        .agg(F.count("*").alias("baskets"))
    )
    return counts.where(
        F.col("baskets") + F.size(F.array_union("held_a", "held_b")) >= min_baskets
    )


def _generate_tiled_pairs(items: DataFrame) -> DataFrame:
    """Generate item pairs within each basket, with each task processing one tile at a time.

    A basket's items are hashed into buckets of about ``TILE_SIZE``, and each pair of buckets forms one tile.
    """
    num_buckets = F.ceil(F.coalesce("size", F.lit(1)) / TILE_SIZE).cast("int")
    bucketed = items.select(
        "basket",
        "item",
        "held",
        F.pmod(F.hash("item"), num_buckets).alias("hand"),
        F.explode(F.sequence(F.lit(0), num_buckets - 1)).alias("partner"),
    )
    tile_key = F.least("hand", "partner").alias("low"), F.greatest(
        "hand", "partner"
    ).alias("high")
    tiles = bucketed.groupBy("basket", *tile_key).agg(
        F.collect_list(F.struct("item", "held", "hand")).alias("members")
    )
    return (
        tiles.withColumn("a", F.explode("members"))
        .withColumn("b", F.explode("members"))
        .where("a.item < b.item AND (low = high OR a.hand != b.hand)")
        .selectExpr(
            "a.item AS item_a",
            "b.item AS item_b",
            "a.held AS held_a",
            "b.held AS held_b",
        )
    )


def _count_in_deferred_baskets(
    candidates: DataFrame, large_basket_items: MeasuredFrame
) -> DataFrame:
    """Return partial counts of the deferred baskets that contain both items of each candidate pair.

    A basket deferred for both items is counted directly. One deferred for only one item needs a lookup for the other.
    """

    def build_lookup_keys(deferred_col: str, exclude_col: str, item_col: str) -> Column:
        baskets = F.array_except(deferred_col, exclude_col)
        return F.transform(
            baskets,
            lambda basket: F.struct(
                basket.alias("basket"), F.col(item_col).alias("item")
            ),
        )

    keys = F.concat(
        build_lookup_keys("held_a", "held_b", "item_b"),
        build_lookup_keys("held_b", "held_a", "item_a"),
    )
    matched = lookup_join(
        candidates.select(*_PAIR_COLUMNS, F.inline(keys)),
        large_basket_items,
        ["basket", "item"],
    )
    shared_counts = candidates.select(
        *_PAIR_COLUMNS, F.size(F.array_intersect("held_a", "held_b")).alias("baskets")
    )
    return shared_counts.union(matched.select(*_PAIR_COLUMNS, F.lit(1)))
