"""Pairwise comparison within groups of any size, using bounded tasks and without materializing the pairs.

Members are ``(group, node, load)`` rows, where ``load`` is the fraction of a task's block that a member
occupies. A group's *core* is a set of members that need not be compared with each other; the rest are
*non-core* (``fringe`` in column names). A group is *skewed* if its non-core members fill more than a few blocks.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.operators.joins import lookup_join
from tillstream.workspace import MeasuredFrame, materialize_to_parquet

# Takes payloads and two arrays of indices into them, and returns a boolean matrix of the similar pairs.
SimilarityFn = Callable[[list[bytes], np.ndarray, np.ndarray], np.ndarray]

# Takes the ``(node, load)`` members of all skewed groups, and returns the ``(node, root)`` edges between them.
SkewedGroupLinker = Callable[[DataFrame], DataFrame]

# Tiling shuffles about two copies of a group for each of its non-core blocks.
_MAX_NON_CORE_BLOCKS = 4

_ROOTED_MEMBER_SCHEMA = "group bigint, node bigint, load double, root bigint"


def assign_tiles(members: DataFrame) -> DataFrame:
    """Assign ``members``, which also have a boolean ``core``, to tiles ``(group, low, high)`` of two blocks each.

    A member's ``block`` is ``low``, ``high`` or both. Any two members of a group are compared in exactly
    one tile, unless both are in the core. The cost is therefore the non-core size times the group size.
    """
    block_counts = members.groupBy("group").agg(
        F.expr("ceil(sum(IF(core, 0, load))) AS fringe_blocks"),
        F.expr("ceil(sum(IF(core, load, 0))) AS core_blocks"),
    )
    groups_to_tile = materialize_to_parquet(block_counts.where("fringe_blocks > 0"))
    exploded = lookup_join(
        members, groups_to_tile, ["group"], keys_from=members
    ).selectExpr(
        *members.columns,
        "IF(core, fringe_blocks + pmod(xxhash64(node), core_blocks), pmod(xxhash64(node), fringe_blocks)) AS block",
        "explode(sequence(0, fringe_blocks - 1 + IF(core, 0, core_blocks))) AS partner",
    )
    return exploded.selectExpr(
        "*", "least(block, partner) AS low", "greatest(block, partner) AS high"
    ).drop("partner")


def get_block_indices(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of a tile's ``low`` and ``high`` blocks."""
    block_ids = tile["block"].to_numpy()
    return np.flatnonzero(block_ids == tile["low"][0].as_py()), np.flatnonzero(
        block_ids == tile["high"][0].as_py()
    )


def spanning_links(
    members: DataFrame,
    payloads: DataFrame,
    similarity_fn: SimilarityFn,
    link_skewed: SkewedGroupLinker | None = None,
) -> DataFrame:
    """Return ``(node, root)`` edges with the same connected components as the similar pairs within the groups.

    ``payloads`` has a binary ``payload`` for each ``node``. Members are first linked within each block,
    which is sufficient for small groups. In a large group, the highest-degree member (the hub) is then
    compared with every block, and the members connected to it form the core. This handles near-duplicates
    of one text in linear time, even if they are similar only to the original. Non-core members are compared
    in tiles. That takes quadratic time for skewed groups, so ``link_skewed`` handles those if provided.
    """
    labeled = materialize_to_parquet(
        _link_within_blocks(members, payloads, similarity_fn),
        split=F.count_if(F.col("blocks") > 1),
    )
    edges = labeled.frame.where("blocks = 1").select("node", "root")
    if labeled.figures["split"]:
        hub_linked = materialize_to_parquet(
            _link_to_hubs(labeled.frame.where("blocks > 1"), payloads, similarity_fn)
        ).frame
        if link_skewed and (skewed_groups := _find_skewed_groups(hub_linked)).rows:
            joined = lookup_join(
                hub_linked, skewed_groups, ["group"], "left", keys_from=hub_linked
            )
            edges = edges.union(
                link_skewed(
                    joined.where("fringe IS NOT NULL").select("node", "load").distinct()
                )
            )
            hub_linked = joined.where("fringe IS NULL").drop("fringe")
        edges = edges.union(hub_linked.select("node", "root")).union(
            _link_within_tiles(hub_linked, payloads, similarity_fn)
        )
    return edges.where("node != root")


def label_components(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each node with the lowest index in its connected component, given edges from ``left`` to ``right``."""
    root = np.arange(num_nodes)
    while (unmerged := root[left] != root[right]).any():
        left = root[left[unmerged]]
        right = root[right[unmerged]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, root[root]):
            root = root[root]
    return root


def _link_within_blocks(
    members: DataFrame, payloads: DataFrame, similarity_fn: SimilarityFn
) -> DataFrame:
    """Add each member's ``block``, its ``root`` and ``degree`` within it, and its group's number of ``blocks``."""

    def link_block(block: pa.Table) -> pa.Table:
        block, indices = block.sort_by("node"), np.arange(block.num_rows)
        adjacency = similarity_fn(block["payload"].to_pylist(), indices, indices)
        roots = block["node"].take(
            label_components(block.num_rows, *np.nonzero(adjacency))
        )
        return (
            block.drop_columns("payload")
            .append_column("root", roots)
            .append_column("degree", [adjacency.sum(axis=1)])
        )

    large_groups = materialize_to_parquet(
        members.groupBy("group")
        .agg(F.expr("ceil(sum(load)) AS blocks"))
        .where("blocks > 1")
    )
    with_block_counts = lookup_join(
        members, large_groups, ["group"], "left", keys_from=members
    ).fillna({"blocks": 1})
    assigned = with_block_counts.selectExpr(
        "group", "node", "load", "blocks", "pmod(xxhash64(node), blocks) AS block"
    )
    blocks = assigned.join(payloads, "node").groupBy("group", "block")
    return blocks.applyInArrow(
        link_block,
        f"{_ROOTED_MEMBER_SCHEMA}, blocks bigint, block bigint, degree bigint",
    )


def _link_to_hubs(
    labeled: DataFrame, payloads: DataFrame, similarity_fn: SimilarityFn
) -> DataFrame:
    """Flag members connected to the group's hub through their block as ``core``, and set their root to the hub."""

    def link_to_hub(block: pa.Table) -> pa.Table:
        block = block.sort_by("root", null_placement="at_start")
        hub = block["node"][0].as_py()
        members = block.slice(1)
        (matches_hub,) = similarity_fn(
            block["payload"].to_pylist(), np.array([0]), np.arange(1, block.num_rows)
        )
        roots = members["root"].to_numpy()
        is_core = np.isin(roots, roots[matches_hub])
        relabeled = members.select(["group", "node", "load"]).append_column(
            "root", [np.where(is_core, hub, roots)]
        )
        return relabeled.append_column("core", [is_core])

    hubs = labeled.groupBy("group", "blocks").agg(
        F.expr("max(struct(degree, node)).node AS node")
    )
    hub_copies = hubs.selectExpr(
        "group", "node", "explode(sequence(0, blocks - 1)) AS block"
    )
    blocks = (
        labeled.unionByName(hub_copies, allowMissingColumns=True)
        .join(payloads, "node")
        .groupBy("group", "block")
    )
    return blocks.applyInArrow(link_to_hub, f"{_ROOTED_MEMBER_SCHEMA}, core boolean")


def _find_skewed_groups(members: DataFrame) -> MeasuredFrame:
    non_core_loads = (
        members.where("NOT core").groupBy("group").agg(F.sum("load").alias("fringe"))
    )
    return materialize_to_parquet(
        non_core_loads.where(F.col("fringe") > _MAX_NON_CORE_BLOCKS)
    )


def _link_within_tiles(
    members: DataFrame, payloads: DataFrame, similarity_fn: SimilarityFn
) -> DataFrame:
    def link_tile(tile: pa.Table) -> pa.Table:
        left, right = get_block_indices(tile)
        left_matches, right_matches = np.nonzero(
            similarity_fn(tile["payload"].to_pylist(), left, right)
        )
        roots = label_components(
            tile.num_rows, left[left_matches], right[right_matches]
        )
        return tile.select(["node"]).append_column("root", tile["node"].take(roots))

    tiles = assign_tiles(members).join(payloads, "node").groupBy("group", "low", "high")
    return tiles.applyInArrow(link_tile, "node bigint, root bigint")
