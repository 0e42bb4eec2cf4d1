"""Cutting a set of vectors into overlapping clusters.

A shard that is too large is split around centres fitted on a sample of about 8,192 rows at most, again
and again. A row moves on to its nearest cell, and visits some others as a guest. ``draw`` is a seeded
order of the rows that does not depend on the partitioning.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm.tasks import to_list_array, to_unit_vectors
from tillstream.llm.vector_graph import medoid, squared_distances
from tillstream.operators.joins import lookup_join
from tillstream.workspace import MeasuredFrame, materialize_to_parquet

_MAX_CELLS = 256
_SAMPLE_PER_CELL = 32
_KMEANS_ITERATIONS = 4

# Rows that one task assigns to a shard's centres at a time.
_ASSIGN_ROWS = 8192

# Guests add to the shuffle, so a cut pays only if it leaves at most this share of the pairs to compare.
_MAX_PAIR_FRACTION = 1 / 3

# Far more than the rounding error of a squared distance between unit vectors.
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class _CellAssignment:
    """How rows lie among ``centres``. ``excess`` is what the squared distance to each other one adds to the least."""

    centres: np.ndarray
    nearest: np.ndarray
    excess: np.ndarray
    at_home: np.ndarray


@dataclass(frozen=True)
class _SplitPolicy:
    """Splits shards with over ``most_rows`` rows that are ``counted``, if that leaves ``most_pairs`` of their pairs.

    ``visits`` gives the matrix that says which rows are guests in which cells.
    """

    visits: Callable[[_CellAssignment], np.ndarray]
    most_rows: int
    counted: str = "true"
    most_pairs: float = 1.0

    def place(self, rows: pa.Table, centres: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Each row's nearest cell, and the matrix of all the cells that it goes to."""
        units = to_unit_vectors(centres.sort_by("draw")["vector"])
        distances = squared_distances(to_unit_vectors(rows["vector"]), units)
        nearest = distances.argmin(axis=1)
        is_nearest = np.arange(len(units)) == nearest[:, None]
        excess = np.where(
            is_nearest, np.inf, distances - distances.min(axis=1, keepdims=True)
        )
        return nearest, is_nearest | self.visits(
            _CellAssignment(units, nearest, excess, rows["home"].to_numpy())
        )

    def pays(self, sample: pa.Table, centres: pa.Table) -> bool:
        nearest, goes_to = self.place(sample, centres)
        return (
            goes_to.sum(axis=0)[nearest].sum() <= self.most_pairs * sample.num_rows**2
        )


def overlapping_shards(points: DataFrame, shard_rows: int, seed: int) -> DataFrame:
    """``(shard, node, vector, draw)`` for ``points`` ``(space, node, vector)`` whose directions all differ.

    Each space starts as one shard, and no shard ends with over ``shard_rows``. A point is at home in its
    nearest cell and a guest in the second nearest. Guests move on to one cell only, so each level adds
    one copy of a point. Most near pairs share a shard, but not all.
    """
    rows = points.selectExpr("space AS shard", "node", "vector", "true AS home")
    return _split_shards(
        rows, _SplitPolicy(_second_nearest_mask, shard_rows), seed
    ).drop("home")


def covering_shards(
    rows: DataFrame, radius: float, home_rows: int, seed: int
) -> DataFrame:
    """``rows`` ``(shard, vector, home, ...)`` in smaller shards that lose no neighbour of a row that is at ``home``.

    Such a row stays at home in exactly one shard, which also holds every row within ``radius`` of it.
    Shards with over ``home_rows`` at home are split unless that saves little, as in one dense clump.
    """
    cut = _SplitPolicy(
        partial(_boundary_mask, radius),
        home_rows,
        counted="home",
        most_pairs=_MAX_PAIR_FRACTION,
    )
    return _split_shards(rows, cut, seed).drop("draw")


def _second_nearest_mask(placing: _CellAssignment) -> np.ndarray:
    return placing.at_home[:, None] & (
        np.arange(len(placing.centres)) == placing.excess.argmin(axis=1)[:, None]
    )


def _boundary_mask(radius: float, placing: _CellAssignment) -> np.ndarray:
    """A row can have a neighbour in another cell only if it is within ``radius`` of the plane between the centres."""
    apart = np.sqrt(
        squared_distances(placing.centres, placing.centres) + _ROUNDING_TOLERANCE
    )
    return placing.excess <= 2 * radius * apart[placing.nearest]


def _split_shards(rows: DataFrame, cut: _SplitPolicy, seed: int) -> DataFrame:
    pending = rows.withColumn("draw", F.xxhash64(F.lit(seed), "vector"))
    finished = []
    while centres := _fit_centres(pending, cut):
        splitting = materialize_to_parquet(
            centres.frame.select("shard", "parts").distinct()
        )
        marked = lookup_join(pending, splitting, ["shard"], "left", keys_from=pending)
        finished.append(marked.where("parts IS NULL").drop("parts"))

        # A row is stored once with the list of its cells, and is copied only as it is read.
        placed = materialize_to_parquet(
            _assign_cells(marked.where("parts IS NOT NULL"), centres, cut)
        ).frame
        copies = placed.withColumn("cell", F.explode("cells"))
        moved = copies.withColumns(
            {
                "shard": F.xxhash64("shard", "cell"),
                "home": F.expr("home AND cell = nearest"),
            }
        )
        pending = moved.select(*pending.columns)
    return reduce(DataFrame.unionByName, finished, pending)


def _fit_centres(rows: DataFrame, cut: _SplitPolicy) -> MeasuredFrame | None:
    """``(shard, parts, draw, vector)`` for the centres of the shards that are to be split, if there are any."""
    sizes = rows.groupBy("shard").agg(
        F.expr(f"count_if({cut.counted}) AS size"),
        F.expr(f"ceil(count(1) / {_ASSIGN_ROWS}) AS parts"),
    )
    large = materialize_to_parquet(sizes.where(F.col("size") > cut.most_rows))
    if not large.rows:
        return None

    # With two copies of each row, this many cells are half full on average.
    cells = f"least(ceil(4 * size / {cut.most_rows}), {_MAX_CELLS}) AS cells"
    sample = lookup_join(
        rows.where(cut.counted), large, ["shard"], keys_from=rows
    ).selectExpr("*", cells)
    sample = sample.where(
        f"pmod(xxhash64(shard, draw), size) < cells * {_SAMPLE_PER_CELL}"
    )
    schema = sample.select("shard", "parts", "draw", "vector").schema.toNullable()

    def fit(drawn: pa.Table) -> pa.Table:
        centres = _medoids(drawn).select(schema.names)
        return centres if cut.pays(drawn, centres) else centres.slice(0, 0)

    centres = materialize_to_parquet(sample.groupBy("shard").applyInArrow(fit, schema))
    return centres if centres.rows else None


def _medoids(sample: pa.Table) -> pa.Table:
    """The medoids of k-means cells. As each is a point of the shard, no cell stays empty and splitting ends."""
    sample = sample.sort_by("draw")
    points = to_unit_vectors(sample["vector"])
    points = points - points[0]
    means = points[: sample["cells"][0].as_py()]
    for _ in range(_KMEANS_ITERATIONS):
        nearest = squared_distances(points, means).argmin(axis=1)
        cells = [np.flatnonzero(nearest == cell) for cell in np.unique(nearest)]
        means = np.array([points[cell].mean(axis=0) for cell in cells])
    return sample.take([cell[medoid(points[cell])] for cell in cells])


def _assign_cells(
    rows: DataFrame, centres: MeasuredFrame, cut: _SplitPolicy
) -> DataFrame:
    """Add each row's ``nearest`` cell and all its ``cells``."""
    schema = f"{rows.schema.toNullable().toDDL()}, nearest int, cells array<int>"
    names = rows.columns

    def assign(block: pa.Table, own_centres: pa.Table) -> pa.Table:
        nearest, goes_to = cut.place(block, own_centres)
        cells = to_list_array(
            np.nonzero(goes_to)[1].astype(np.int32), goes_to.sum(axis=1)
        )
        return (
            block.select(names)
            .append_column("nearest", [nearest.astype(np.int32)])
            .append_column("cells", cells)
        )

    # Centres that measure small go to the rows, which then need no shuffle.
    if centres.small:
        all_centres = centres.frame.toArrow()

        def assign_in_place(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            centres_of = dict(_group_by_shard(all_centres))
            for batch in batches:
                for shard, block in _group_by_shard(pa.table(batch)):
                    yield from assign(block, centres_of[shard]).to_batches()

        return rows.mapInArrow(assign_in_place, schema)

    offered = centres.frame.repartition("shard", "draw").selectExpr(
        "*", "explode(sequence(0, parts - 1)) AS part"
    )
    waiting = rows.selectExpr("*", "pmod(draw, parts) AS part").groupBy("shard", "part")
    return waiting.cogroup(offered.groupBy("shard", "part")).applyInArrow(
        assign, schema
    )


def _group_by_shard(rows: pa.Table) -> Iterator[tuple[int, pa.Table]]:
    shards = rows["shard"].to_numpy()
    order = np.argsort(shards, kind="stable")
    names, starts = np.unique(shards[order], return_index=True)
    return zip(
        names.tolist(), map(rows.combine_chunks().take, np.split(order, starts[1:]))
    )
