import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import reference_components
from tests.support import to_multiset, frame, records
from tillstream.llm import embedding_dedup
from tillstream.llm.embedding_dedup import GraphSearchConfig, embedding_duplicates
from tillstream.llm.vector_graph import range_search, build_robust_pruned_graph
from tillstream.llm.vector_shards import covering_shards, overlapping_shards

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def l2_normalize(points):
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def generate_clustered_vectors(seed, scattered=150):
    """Generate random unit vectors, near-duplicates of some, a tight cluster, a loose cluster and a chain."""
    rng = np.random.default_rng(seed)
    base = l2_normalize(rng.normal(size=(scattered, 24)))
    chain = [
        np.cos(angle) * base[2] + np.sin(angle) * base[3]
        for angle in np.arange(0.15, 1.2, 0.15)
    ]
    noise_specs = [
        (base[10:50], 0.035),
        (base[[0] * 60], 0.001),
        (base[[1] * 70], 0.029),
    ]
    return l2_normalize(
        np.vstack(
            [
                base,
                chain,
                *(
                    means + rng.normal(0, std, means.shape)
                    for means, std in noise_specs
                ),
            ]
        )
    )


def generate_closed_curve(count, seed=0):
    """Generate points on a closed curve about 200 times as long as the near-duplicate distance threshold."""
    angles = np.linspace(0, 2 * np.pi, count, endpoint=False)[:, None] * [1, 3, 7, 11]
    curve = l2_normalize(np.hstack([np.cos(angles), np.sin(angles)]))
    return l2_normalize(
        curve + np.random.default_rng(seed).normal(0, 0.004, curve.shape)
    )


def compute_covering_shards(spark, points, home_rows):
    rows = [(0, node, point, True) for node, point in enumerate(points.tolist())]
    assignments_df = frame(
        spark, "shard long, node long, vector array<double>, home boolean", rows
    )
    return records(
        covering_shards(assignments_df, radius=0.2, home_rows=home_rows, seed=0).drop(
            "vector"
        )
    )


def test_range_search_has_high_recall_and_no_false_positives():
    points = generate_clustered_vectors(0, scattered=800)
    expected = set(zip(*np.nonzero(points @ points.T >= 0.98)))
    actual = set(
        zip(
            *range_search(
                points, build_robust_pruned_graph(points, 24, 1.2), reach=0.04, beam=4
            )
        )
    )
    assert actual <= expected and len(actual) >= 0.99 * len(expected)


def test_shards_are_bounded_and_overlap_with_near_identical_vectors(spark):
    points = np.vstack(
        [
            generate_clustered_vectors(1),
            l2_normalize(1 + np.random.default_rng(1).normal(0, 1e-12, (150, 24))),
        ]
    )
    nodes_df = frame(
        spark,
        "space long, node long, vector array<double>",
        [(0, *row) for row in enumerate(points.tolist())],
    )
    shards = records(overlapping_shards(nodes_df, shard_rows=100, seed=0).drop("unit"))
    assert max(to_multiset(shards, "shard").values()) <= 100
    assert (
        len(to_multiset(shards, "node")) == len(points)
        and min(to_multiset(shards, "node").values()) >= 2
    )


def test_covering_shards_contain_all_neighbours_with_limited_replication(
    spark, any_size
):
    points = generate_closed_curve(3000)
    shards = compute_covering_shards(spark, points, home_rows=200)
    primary_rows = [row for row in shards if row["home"]]
    membership = to_multiset(shards, "shard", "node")
    shard_sizes = to_multiset(shards, "shard")
    assert sorted(row["node"] for row in primary_rows) == list(range(len(points)))
    for row in primary_rows:
        assert all(
            membership[row["shard"], neighbour] == 1
            for neighbour in np.flatnonzero(points @ points[row["node"]] >= 0.98)
        )
    assert (
        sum(shard_sizes[row["shard"],] for row in primary_rows) < len(points) ** 2 / 10
    )


def test_dense_cluster_is_not_split_across_shards(spark):
    cluster = l2_normalize(1 + np.random.default_rng(0).normal(0, 0.15, (500, 24)))
    assert to_multiset(
        compute_covering_shards(spark, cluster, home_rows=100), "shard", "home"
    ) == {(0, True): 500}


def test_large_diameter_component_with_dense_core_and_duplicates_matches_brute_force(
    spark,
):
    curve = generate_closed_curve(600)
    points = np.vstack(
        [
            curve,
            curve[::50],
            l2_normalize(curve[0] + np.random.default_rng(1).normal(0, 0.01, (40, 8))),
        ]
    )
    n_links = (points @ points.T >= 0.98).sum(axis=1) - 1
    vectors = frame(
        spark,
        VECTOR_SCHEMA,
        [(vec_id, point, 0) for vec_id, point in enumerate(points.tolist())],
    )
    result_df = embedding_duplicates(vectors, search=GraphSearchConfig(shard_rows=64))
    assert to_multiset(result_df, "vec_id", "n_links", "component_id") == {
        (*row, 0): 1 for row in enumerate(n_links.tolist())
    }


def test_edges_and_components_match_brute_force(spark, any_size):
    points = generate_clustered_vectors(2)
    points = np.vstack([points, points[[5] * 30], 3e200 * points[[5]], points[[6, 7]]])
    labels = [0] * (len(points) - 2) + [1, None]
    invalid_vectors = [
        None,
        [],
        [0.0] * 24,
        [None] + [1.0] * 23,
        [np.nan] * 24,
        [np.inf] * 24,
    ] * 2
    rows = [
        *zip(points.tolist(), labels),
        *((vector, 0) for vector in [*invalid_vectors, points[5, :7].tolist()]),
    ]

    unit_vectors = l2_normalize(
        points[:-2] / np.abs(points[:-2]).max(axis=1, keepdims=True)
    )
    edges = [
        (a, b)
        for a, b in zip(*np.nonzero(unit_vectors @ unit_vectors.T >= 0.98))
        if a != b
    ]
    components = reference_components(range(len(rows)), edges)
    expected = [
        (
            node,
            sum(a == node for a, _ in edges),
            components[node],
            node == components[node],
            1.0,
        )
        for node in components
    ]

    vectors = frame(
        spark, VECTOR_SCHEMA, [(vec_id, *row) for vec_id, row in enumerate(rows)]
    )
    vectors = vectors.withColumns(
        dict.fromkeys(["v", "unit", "node", "kept"], F.lit("clash"))
    )
    assert (
        sorted(
            to_multiset(
                embedding_duplicates(vectors, search=GraphSearchConfig(shard_rows=64))
            ).elements()
        )
        == expected
    )


def test_single_precision_vectors_are_compared_in_double_precision(spark):
    boundary_slope = np.float32(np.sqrt(1 / 0.98**2 - 1))
    slopes = [
        float(boundary_slope + step * np.spacing(boundary_slope))
        for step in range(-3, 4)
    ]
    rows = [
        (2 * i + side, [1.0, side * slope], i)
        for i, slope in enumerate(slopes)
        for side in (0, 1)
    ]
    expected = {
        (vec_id, int(1 / np.hypot(1, slopes[i]) >= 0.98)): 1 for vec_id, _, i in rows
    }
    result_df = embedding_duplicates(
        frame(spark, VECTOR_SCHEMA.replace("double", "float"), rows)
    )
    assert to_multiset(result_df, "vec_id", "n_links") == expected and {
        n_links for _, n_links in expected
    } == {0, 1}


def test_handles_null_ids_and_duplicate_rows(spark):
    vectors = frame(
        spark,
        VECTOR_SCHEMA,
        [(4, [1.0, 0.0], 0)] * 2 + [(None, [1.0, 0.01], 0), (None, [0.0, 1.0], 0)],
    )
    expected = {(4, 2, 4, True): 2, (None, 2, 4, False): 1, (None, 0, None, True): 1}
    assert to_multiset(embedding_duplicates(vectors).drop("audit_recall")) == expected


def test_raises_when_recall_audit_fails(spark):
    vectors = frame(
        spark,
        VECTOR_SCHEMA,
        [
            (vec_id, point, 0)
            for vec_id, point in enumerate(generate_clustered_vectors(3).tolist())
        ],
    )
    with pytest.raises(RuntimeError, match="recall"):
        embedding_duplicates(vectors, search=GraphSearchConfig(degree=1, attempts=1))


@pytest.fixture
def hard_border(monkeypatch):
    """Make the first search miss every edge between vectors whose second coordinates differ in sign."""

    def fake_overlapping_shards(nodes, shard_rows, seed):
        disjoint_shards = nodes.selectExpr(
            "bigint(vector[1] > 0) AS shard",
            "node",
            "vector",
            "xxhash64(vector) AS draw",
        )
        return overlapping_shards(nodes, shard_rows, seed) if seed else disjoint_shards

    monkeypatch.setattr(embedding_dedup, "overlapping_shards", fake_overlapping_shards)


def test_audit_keeps_sampling_until_it_finds_rare_edge(spark, hard_border):
    points = l2_normalize(np.random.default_rng(4).normal(size=(600, 24)))
    points[1] = points[0]
    points[:2, 1] = 0.01, -0.01
    vectors = frame(
        spark,
        VECTOR_SCHEMA,
        [(vec_id, point, 0) for vec_id, point in enumerate(points.tolist())],
    )
    with pytest.raises(RuntimeError, match="recall"):
        embedding_duplicates(
            vectors, search=GraphSearchConfig(audit_queries=16, attempts=1)
        )


@pytest.mark.parametrize("attempts, recall", [(2, 1.0), (1, 39 / 40)])
def test_missed_bridge_edge_is_recovered_by_retry_or_audit(
    spark, hard_border, attempts, recall
):
    angles = 0.15 * (np.arange(40) - 19.5)
    chain = np.column_stack([np.cos(angles), np.sin(angles)])
    vectors = frame(
        spark,
        VECTOR_SCHEMA,
        [(vec_id, point, 0) for vec_id, point in enumerate(chain.tolist())],
    )
    result_df = embedding_duplicates(
        vectors, search=GraphSearchConfig(attempts=attempts)
    )
    assert to_multiset(result_df, "n_links", "component_id", "audit_recall") == {
        (1, 0, recall): 2,
        (2, 0, recall): 38,
    }
