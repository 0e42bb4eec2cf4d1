"""Near-duplicate detection for embeddings using proximity graph search.

1. Deduplicate vectors with the same label and direction into a single node.
2. Partition the nodes into overlapping cluster shards and build a robust-pruned graph for each shard.
3. Union each node's adjacency lists across its shards. In every shard, run a beam search for each node
   from the medoid, widening the beam until it contains all nodes in range.
4. Verify candidate pairs in double precision and group them into connected components. Count the links
   within each component exactly, without materializing them and comparing only adjacent regions.
5. Audit recall by brute force, sampling nodes until enough have links or all have been checked.
   If an audited link spans two components, retry the search with new shards and a wider beam, and
   accumulate the results. Audited links that the last attempt still misses are added as well.

Vectors are stored and shuffled in their input precision. Tasks upcast and normalize them.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm.groups import connected_components
from tillstream.llm.tasks import to_list_array, to_unit_vectors
from tillstream.llm.tiles import label_components, get_block_indices, assign_tiles
from tillstream.llm.vector_graph import (
    cosine_similarities,
    range_search,
    build_robust_pruned_graph,
)
from tillstream.llm.vector_shards import covering_shards, overlapping_shards
from tillstream.operators.joins import lookup_join
from tillstream.workspace import MeasuredFrame, materialize_to_parquet

# Floating-point tolerance for bounds used in place of the exact cosine similarity.
_TOLERANCE = 1e-9

# Tolerance for the graph search, which runs in single precision.
_SEARCH_TOLERANCE = 1e-4

# Approximate limit on audit nodes sent to tasks per round, and the limit a task compares per batch.
_MOST_DRAWN, _MOST_COMPARED = 8192, 256

# Largest absolute value in a vector. NaN is treated as the largest.
_MAX_ABS_EXPR = "double(greatest(array_max(vector), -array_min(vector)))"
_IS_VALID_VECTOR = f"{_MAX_ABS_EXPR} > 0 AND {_MAX_ABS_EXPR} < double('inf') AND forall(vector, x -> x IS NOT NULL)"

# Maps query node ids, a block of candidate nodes and the link matrix between them to output rows.
_SummaryFn = Callable[[np.ndarray, pa.RecordBatch, np.ndarray], pa.RecordBatch]


@dataclass(frozen=True)
class GraphSearchConfig:
    """Settings for graph construction, search and the recall audit.

    Each task holds a few square matrices of ``shard_rows`` rows in memory. The audit takes a seeded sample
    of nodes until ``audit_queries`` of them have links, so its cost grows as links get sparser. With fewer
    linked nodes than that, it compares all pairs. The search runs up to ``attempts`` times to find every
    audited link, and must reach ``min_recall``.
    """

    shard_rows: int = 1024
    degree: int = 24
    alpha: float = 1.2
    beam: int = 4
    audit_queries: int = 512
    min_recall: float = 0.95
    attempts: int = 3
    seed: int = 0


DEFAULT_SEARCH_CONFIG = GraphSearchConfig()


def embedding_duplicates(
    vectors: DataFrame,
    min_cosine: float = 0.98,
    search: GraphSearchConfig = DEFAULT_SEARCH_CONFIG,
) -> DataFrame:
    """Find near duplicates among ``(vec_id, embedding, label)`` rows.

    Returns ``vec_id``, ``n_links``, ``component_id``, ``kept`` and ``audit_recall`` for each input row.

    Vectors are linked if they have the same non-null label, the same dimension and a cosine similarity of
    at least ``min_cosine``. Null vectors, zero vectors and vectors with a null or non-finite element have
    no links. ``component_id`` is the smallest id in the component, and rows with that id are kept; a null
    id is used only if there is no other. Duplicate rows link to each other and share the same ``kept`` value.

    ``audit_recall`` is the mean fraction of an audited node's true links that the search found, and is the
    same in every row. The audit sample is empty only if all pairs of distinct directions were compared and
    none is linked. In that case nothing was missed and recall is 1.

    Raises ``RuntimeError`` if the audited recall is below ``search.min_recall``.
    """
    fingerprinted = _fingerprint_vectors(vectors)
    row_digests = materialize_to_parquet(fingerprinted.select("vec_id", "digest")).frame
    nodes = _deduplicate_vectors(fingerprinted)
    ground_truth = _sample_exact_link_counts(nodes, min_cosine, search)
    link_dfs, recall = [], 0.0
    for attempt in range(search.attempts):
        shards = overlapping_shards(nodes, search.shard_rows, search.seed + attempt)
        link_dfs.append(
            materialize_to_parquet(
                _search_shards(shards, min_cosine, search, search.beam << attempt)
            ).frame
        )
        link_counts = _count_links(
            nodes,
            connected_components(reduce(DataFrame.union, link_dfs)),
            min_cosine,
            search,
        )
        recall, nodes_missing_links = _audit_recall(ground_truth, link_counts.frame)
        if not nodes_missing_links:
            break
    if recall < search.min_recall:
        raise RuntimeError(
            f"The search stayed below a recall of {search.min_recall}; raise its degree, beam or attempts"
        )
    if nodes_missing_links:
        link_dfs.append(
            materialize_to_parquet(
                _find_exact_links(nodes, nodes_missing_links, min_cosine)
            ).frame
        )
        link_counts = _count_links(
            nodes,
            connected_components(reduce(DataFrame.union, link_dfs)),
            min_cosine,
            search,
        )
    return _build_report(row_digests, nodes, link_counts).withColumn(
        "audit_recall", F.lit(recall)
    )


def _fingerprint_vectors(vectors: DataFrame) -> DataFrame:
    """Return each row's ``vector``, blocking key ``space`` and 128-bit unit vector ``digest`` (null if invalid)."""
    vector_type = (
        "array<float>"
        if vectors.select("embedding").dtypes[0][1] == "array<float>"
        else "array<double>"
    )
    keyed = vectors.selectExpr(
        "vec_id",
        "xxhash64(label, size(embedding)) AS space",
        f"IF(label IS NULL, NULL, CAST(embedding AS {vector_type})) AS vector",
    )
    digest_expr = "struct(xxhash64(space, unit) AS high, xxhash64(unit, space) AS low)"
    return _with_unit_vector(keyed).selectExpr(
        *keyed.columns, f"IF(unit IS NULL, NULL, {digest_expr}) AS digest"
    )


def _with_unit_vector(df: DataFrame) -> DataFrame:
    """Add ``unit``, the L2-normalized ``vector`` in double precision, or null if the vector is invalid."""
    # Scale by the largest absolute value first so that the squares cannot overflow.
    with_max_abs = df.selectExpr(
        "*", f"IF({_IS_VALID_VECTOR}, {_MAX_ABS_EXPR}, NULL) AS peak"
    )
    scaled = with_max_abs.selectExpr(
        "*", "IF(peak > 0, transform(vector, x -> x / peak), NULL) AS scaled"
    )
    scaled = scaled.selectExpr(
        "*", "sqrt(aggregate(scaled, 0D, (total, x) -> total + x * x)) AS norm"
    )
    return scaled.selectExpr(
        *df.columns, "IF(norm > 0, transform(scaled, x -> x / norm), NULL) AS unit"
    )


def _deduplicate_vectors(df: DataFrame) -> DataFrame:
    by_digest = df.where(_IS_VALID_VECTOR).groupBy("digest", "space")
    nodes = by_digest.agg(
        *map(
            F.expr,
            ["min(vec_id) AS first_id", "count(1) AS copies", "min(vector) AS vector"],
        )
    )
    return materialize_to_parquet(
        nodes.withColumn("node", F.monotonically_increasing_id())
    ).frame


def _search_shards(
    shards: DataFrame, min_cosine: float, search: GraphSearchConfig, beam: int
) -> DataFrame:
    """Search each shard and return ``(node, root)`` links that span its verified pairs."""

    def build_shard_graph(shard: pa.Table, memberships: pa.Table) -> pa.Table:
        shard = shard.sort_by("draw")
        graph = build_robust_pruned_graph(
            to_unit_vectors(shard["vector"]), search.degree, search.alpha
        )
        return _route_edges_to_shards(shard["node"].to_numpy(), graph, memberships)

    def search_shard(shard: pa.Table, adjacency: pa.Table) -> pa.Table:
        shard = shard.sort_by("draw")
        nodes = shard["node"].to_numpy()
        unit_vectors = to_unit_vectors(shard["vector"])
        squared_radius = 2 - 2 * min_cosine + _SEARCH_TOLERANCE
        left, right = range_search(
            unit_vectors.astype(np.float32),
            _build_local_graph(nodes, adjacency),
            squared_radius,
            beam,
        )
        verified = cosine_similarities(unit_vectors, left, right) >= min_cosine
        return pa.table(
            {
                "node": nodes,
                "root": nodes[
                    label_components(len(nodes), left[verified], right[verified])
                ],
            }
        )

    node_shards = shards.groupBy(F.col("node").alias("member")).agg(
        F.collect_list("shard").alias("shards")
    )
    memberships = node_shards.selectExpr(
        "explode(shards) AS shard", "member", "shards"
    ).groupBy("shard")
    by_shard = shards.groupBy("shard")
    adjacency_lists = by_shard.cogroup(memberships).applyInArrow(
        build_shard_graph, "shard long, node long, edges array<long>"
    )
    return (
        by_shard.cogroup(adjacency_lists.groupBy("shard"))
        .applyInArrow(search_shard, "node long, root long")
        .where("node != root")
    )


def _route_edges_to_shards(
    nodes: np.ndarray, graph: np.ndarray, memberships: pa.Table
) -> pa.Table:
    """Convert ``graph`` to ``(shard, node, edges)`` rows, routing each edge to every shard with both endpoints."""
    member_indices = pc.index_in(
        nodes, value_set=memberships["member"].combine_chunks()
    )
    node_shards = memberships["shards"].take(member_indices).combine_chunks()
    sources = pc.list_parent_indices(node_shards).to_numpy()
    shards = node_shards.flatten().to_numpy()
    unique_shards, shard_indices = np.unique(shards, return_inverse=True)
    is_member = np.zeros((len(nodes), len(unique_shards)), dtype=bool)
    is_member[sources, shard_indices] = True

    targets = graph[sources]
    is_routed = is_member[targets, shard_indices[:, None]] & (
        targets != sources[:, None]
    )
    edges = to_list_array(nodes[targets[is_routed]], is_routed.sum(axis=1))
    return pa.table({"shard": shards, "node": nodes[sources], "edges": edges}).filter(
        is_routed.any(axis=1)
    )


def _build_local_graph(nodes: np.ndarray, adjacency: pa.Table) -> np.ndarray:
    """Union the adjacency lists routed to a shard, with neighbors expressed as indices into ``nodes``."""
    edges = adjacency["edges"].combine_chunks()
    node_ids = pa.array(nodes)
    endpoints = (
        adjacency["node"].combine_chunks().take(pc.list_parent_indices(edges)),
        edges.flatten(),
    )
    is_edge = np.zeros((len(nodes), len(nodes)), dtype=bool)
    is_edge[
        tuple(
            pc.index_in(endpoint, value_set=node_ids).to_numpy()
            for endpoint in endpoints
        )
    ] = True
    sources, targets = np.nonzero(is_edge)
    slots = np.arange(len(sources)) - np.searchsorted(sources, sources)
    graph = np.repeat(np.arange(len(nodes))[:, None], slots.max(initial=0) + 1, axis=1)
    graph[sources, slots] = targets
    return graph


def _count_links(
    nodes: DataFrame, roots: DataFrame, min_cosine: float, search: GraphSearchConfig
) -> MeasuredFrame:
    """Return each linked ``node`` with its ``component_id`` and exact count of ``links`` to other nodes' rows.

    Nodes within half the threshold angle of their component's centroid are guaranteed to link to each
    other. They form the core, so only pairs involving a non-core node need to be compared.
    """
    members = materialize_to_parquet(
        nodes.join(roots.toDF("node", "group"), "node").drop("digest", "space")
    ).frame
    normalized = _with_unit_vector(members)
    # With a non-outer explode, Spark infers a filter that recomputes the norm for every vector element.
    elements = normalized.select(
        "group", "first_id", F.posexplode_outer("unit").alias("axis", "x")
    )
    axis_sums = elements.groupBy("group", "axis").agg(
        F.sum("x").alias("x"), F.min("first_id").alias("first_id")
    )
    centroids = axis_sums.groupBy("group").agg(
        F.min("first_id").alias("component_id"),
        F.expr("sort_array(collect_list(struct(axis, x))).x AS centre"),
        F.expr("sqrt(sum(x * x)) AS norm"),
    )
    dot_product = F.expr(
        "aggregate(zip_with(unit, centre, (a, b) -> a * b), 0D, (total, x) -> total + x)"
    )
    is_core = dot_product > F.col("norm") * (
        math.sqrt((1 + min_cosine) / 2) + _TOLERANCE
    )
    flagged = lookup_join(
        normalized, materialize_to_parquet(centroids), ["group"], keys_from=members
    ).withColumn("core", is_core)
    flagged = flagged.drop("first_id", "unit", "centre", "norm").withColumn(
        "load", F.lit(1 / search.shard_rows)
    )
    flagged = materialize_to_parquet(flagged).frame

    non_core_counts = _count_non_core_links(flagged, min_cosine, search)
    core = flagged.where("core")
    core_sizes = materialize_to_parquet(
        core.groupBy("group").agg(F.sum("copies").alias("core_rows"))
    )
    core_counts = lookup_join(core, core_sizes, ["group"], keys_from=core)
    core_counts = core_counts.selectExpr(
        "node", "component_id", "core_rows - copies AS links"
    )
    return materialize_to_parquet(
        non_core_counts.union(core_counts)
        .groupBy("node", "component_id")
        .agg(F.sum("links").alias("links"))
    )


def _count_non_core_links(
    members: DataFrame, min_cosine: float, search: GraphSearchConfig
) -> DataFrame:
    """Return partial counts ``(node, component_id, links)`` of links with an endpoint outside the ``core``.

    Widely spread components are first partitioned into regions, so distant nodes are never compared. A non-core
    node counts its links in its home region; a core node counts them in every region it is replicated to.
    """

    def count_tile_links(tile: pa.Table) -> pa.Table:
        unit_vectors, copies, (left, right) = (
            to_unit_vectors(tile["vector"]),
            tile["copies"].to_numpy(),
            get_block_indices(tile),
        )
        is_linked = unit_vectors[left] @ unit_vectors[right].T >= min_cosine
        if tile["low"][0] == tile["high"][0]:
            is_linked = np.triu(is_linked, 1)
        link_counts = np.zeros_like(copies)
        link_counts[left] += is_linked @ copies[right]
        link_counts[right] += copies[left] @ is_linked
        return (
            tile.select(["node", "component_id"])
            .append_column("links", pa.array(link_counts))
            .filter(tile["counts"])
        )

    sharded = members.withColumnRenamed("group", "shard").withColumn(
        "home", ~F.col("core")
    )
    regions = covering_shards(
        sharded,
        math.sqrt(2 - 2 * min_cosine + _TOLERANCE),
        2 * search.shard_rows,
        search.seed,
    )
    # Replicas in a region need not be compared with each other, so treat them as its core when tiling.
    role_exprs = ["shard AS group", "NOT home AS core", "home OR core AS counts"]
    grouped = regions.selectExpr(
        *role_exprs, "node", "load", "vector", "copies", "component_id"
    )
    by_tile = assign_tiles(grouped).groupBy("group", "low", "high")
    return by_tile.applyInArrow(
        count_tile_links, "node bigint, component_id bigint, links bigint"
    )


def _sample_exact_link_counts(
    nodes: DataFrame, min_cosine: float, search: GraphSearchConfig
) -> dict[int, int]:
    """Return exact link counts for a seeded sample of at least ``audit_queries`` linked nodes, or all if fewer."""

    def count_block_links(
        query_ids: np.ndarray, block: pa.RecordBatch, is_linked: np.ndarray
    ) -> pa.RecordBatch:
        return pa.record_batch(
            {"node": query_ids, "links": is_linked @ block["copies"].to_numpy()}
        )

    num_nodes = nodes.count()
    bucket = F.pmod(F.xxhash64(F.lit(search.seed), "digest"), F.lit(num_nodes))
    ground_truth = {}
    offset = 0
    sample_size = search.audit_queries
    while offset < num_nodes and len(ground_truth) < search.audit_queries:
        sample_size = min(sample_size, _MOST_DRAWN)
        counts = _compare_brute_force(
            nodes,
            bucket.between(offset, offset + sample_size - 1),
            min_cosine,
            count_block_links,
            "node long, links long",
        )
        ground_truth.update(counts.groupBy("node").agg(F.sum("links")).collect())
        offset += sample_size
        # Oversample by 25% based on the fraction of linked nodes so far, so one more round is usually enough.
        sample_size = (
            math.ceil(1.25 * offset * search.audit_queries / max(len(ground_truth), 1))
            - offset
        )
    return ground_truth


def _find_exact_links(
    nodes: DataFrame, node_ids: list[int], min_cosine: float
) -> DataFrame:
    """Return ``(node, root)`` links that connect ``node_ids`` to all of their true neighbors."""

    def build_links(
        query_ids: np.ndarray, block: pa.RecordBatch, is_linked: np.ndarray
    ) -> pa.RecordBatch:
        endpoints, (left, right) = np.concatenate(
            [query_ids, block["node"].to_numpy()]
        ), np.nonzero(is_linked)
        return pa.record_batch(
            {
                "node": endpoints,
                "root": endpoints[
                    label_components(len(endpoints), left, len(query_ids) + right)
                ],
            }
        )

    return _compare_brute_force(
        nodes,
        F.col("node").isin(node_ids),
        min_cosine,
        build_links,
        "node long, root long",
    ).where("node != root")


def _compare_brute_force(
    nodes: DataFrame,
    is_query: Column,
    min_cosine: float,
    summary_fn: _SummaryFn,
    schema: str,
) -> DataFrame:
    """Compare a small set of query nodes with all other ``nodes``, block by block and without a shuffle."""
    queries = nodes.where(is_query).select("space", "node", "vector").toArrow()
    queries_by_space = {
        space: _filter_by_space(queries, space).combine_chunks()
        for space in queries["space"].unique().to_pylist()
    }

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for space in queries_by_space.keys() & set(
                batch["space"].unique().to_pylist()
            ):
                block = _filter_by_space(batch, space)
                unit_vectors = to_unit_vectors(block["vector"])
                for query_batch in queries_by_space[space].to_batches(_MOST_COMPARED):
                    is_linked = (
                        to_unit_vectors(query_batch["vector"]) @ unit_vectors.T
                        >= min_cosine
                    )
                    is_linked &= (
                        query_batch["node"].to_numpy()[:, None]
                        != block["node"].to_numpy()
                    )
                    if (has_links := is_linked.any(axis=1)).any():
                        yield summary_fn(
                            query_batch["node"].to_numpy()[has_links],
                            block,
                            is_linked[has_links],
                        )

    return nodes.select("space", "node", "vector", "copies").mapInArrow(
        compare_batches, schema
    )


def _filter_by_space(
    rows: pa.Table | pa.RecordBatch, space: int
) -> pa.Table | pa.RecordBatch:
    return rows.filter(pc.equal(rows["space"], space))


def _audit_recall(
    ground_truth: dict[int, int], link_counts: DataFrame
) -> tuple[float, list[int]]:
    """Return the mean recall and the audited nodes that are missing at least one link.

    Links within a component are counted exactly, so any missing link must lead to another component.
    """
    if not ground_truth:
        return 1.0, []
    audited = link_counts.sparkSession.createDataFrame(
        pa.table({"node": list(ground_truth)})
    )
    found_counts = dict(
        link_counts.join(F.broadcast(audited), "node").select("node", "links").collect()
    )
    recalls = {
        node: found_counts.get(node, 0) / true_count
        for node, true_count in ground_truth.items()
    }
    return math.fsum(recalls.values()) / len(recalls), [
        node for node, recall in recalls.items() if recall < 1
    ]


def _build_report(
    row_digests: DataFrame, nodes: DataFrame, link_counts: MeasuredFrame
) -> DataFrame:
    duplicate_nodes = nodes.join(link_counts.for_join(), "node", "left").where(
        "links IS NOT NULL OR copies > 1"
    )
    node_results = duplicate_nodes.selectExpr(
        "digest",
        "copies - 1 + coalesce(links, 0) AS n_links",
        "coalesce(component_id, first_id) AS component_id",
    )
    report = lookup_join(
        row_digests,
        materialize_to_parquet(node_results),
        ["digest"],
        "left",
        keys_from=row_digests,
    ).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(component_id, vec_id) AS component_id",
    )
    return report.selectExpr("*", "vec_id <=> component_id AS kept")
