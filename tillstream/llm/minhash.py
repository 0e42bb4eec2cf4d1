"""Near-duplicate detection with MinHash and locality-sensitive hashing (LSH).

1. Compute a signature for each text in one pass, and collapse identical shingle sets into one node.
2. Assign nodes to the same LSH bucket if their signatures match on an entire band.
3. Within each bucket, link nodes whose signatures are similar enough, forming candidate clusters.
4. Re-read only the texts of clustered nodes. Within each cluster, link nodes whose full shingle
   sets meet the similarity threshold.

Steps 3 and 4 emit spanning links rather than all pairs, then compute connected components. Bucket
and cluster sizes are not capped: ``tiles`` distributes large groups across tasks, and
``rare_shingles`` splits groups that are connected only by shared boilerplate.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm.columns import row_key, text_or_empty
from tillstream.llm.groups import connected_components, apply_dedup_decisions
from tillstream.llm.rare_shingles import possible_links
from tillstream.llm.shingles import SimilarityConfig, signatures_agree
from tillstream.llm.tasks import map_texts
from tillstream.llm.tiles import spanning_links
from tillstream.operators.joins import lookup_join
from tillstream.workspace import MeasuredFrame, materialize_to_parquet

DEFAULT_SIMILARITY = SimilarityConfig()

# Texts with more shingles than this count as multiple rows when sizing a block.
_SHINGLES_PER_ROW = 1024


def near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = DEFAULT_SIMILARITY,
    block_rows: int = 1024,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Words are split on ASCII whitespace and compared after ASCII lowercasing. A component contains
    all texts transitively connected by similar pairs. Its smallest ID is kept and becomes the
    component ID; a null ID is chosen only if there is no other. A text with no words forms its own
    component. Duplicate rows get the same result. Texts are not truncated, extra columns are
    ignored, and empty input produces empty output.

    ``block_rows`` is the number of texts per block; a task compares one block against another.
    """
    decisions = _compute_dedup_decisions(docs, similarity, block_rows)
    return decisions.select(
        "row_key.doc_id",
        "n_shingles",
        F.col("winner.doc_id").alias("component_id"),
        "kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = DEFAULT_SIMILARITY,
    block_rows: int = 1024,
) -> DataFrame:
    """Keep one row per component found by ``near_duplicates``, preserving all columns."""
    return apply_dedup_decisions(
        docs, _compute_dedup_decisions(docs, similarity, block_rows)
    )


def _compute_dedup_decisions(
    docs: DataFrame, similarity: SimilarityConfig, block_rows: int
) -> DataFrame:
    texts = docs.select(row_key(), "text")
    sketches = map_texts(
        texts,
        similarity.sketch,
        "n_shingles bigint, digest binary, signature binary",
        ["row_key"],
    )
    rows = materialize_to_parquet(sketches).frame
    nodes = _deduplicate_shingle_sets(rows)
    clusters = materialize_to_parquet(
        connected_components(
            _find_candidate_links(texts, nodes, similarity, block_rows)
        )
    )
    links = _verify_candidate_links(
        texts, nodes.join(clusters.for_join(), "node"), similarity, block_rows
    )
    decisions = lookup_join(
        rows.drop("signature"),
        _select_canonical_rows(nodes, connected_components(links)),
        ["digest"],
        "left",
        keys_from=rows,
    )
    decisions = decisions.withColumn("winner", F.coalesce("winner", "row_key"))
    return decisions.withColumn("kept", F.col("row_key") == F.col("winner"))


def _min_row_key() -> Column:
    return F.expr("min(struct(row_key.doc_id IS NULL, row_key)).row_key")


def _deduplicate_shingle_sets(rows: DataFrame) -> DataFrame:
    """Assign a ``node`` ID to each distinct non-empty shingle set, materialized so task retries cannot change it."""
    by_digest = rows.where("n_shingles > 0").groupBy("digest")
    nodes = by_digest.agg(
        _min_row_key().alias("row_key"),
        F.count("*").alias("copies"),
        *(F.any_value(name).alias(name) for name in ("n_shingles", "signature")),
    )
    return materialize_to_parquet(
        nodes.withColumn("node", F.monotonically_increasing_id())
    ).frame


def _find_candidate_links(
    texts: DataFrame, nodes: DataFrame, similarity: SimilarityConfig, block_rows: int
) -> DataFrame:
    width = similarity.band_width
    band_starts = range(1, similarity.hashes - width + 2, width)
    bands = F.array(
        *(
            F.xxhash64(F.lit(start), F.substring("signature", start, width))
            for start in band_starts
        )
    )
    node_buckets = nodes.select("node", F.explode(bands).alias("group"))

    # Near duplicates collide in most bands, so deduplicate buckets with identical members.
    bucket_aggs = [
        F.count("*").alias("size"),
        F.min("node").alias("least"),
        F.expr("bit_xor(xxhash64(node)) AS checksum"),
    ]
    shared_buckets = node_buckets.groupBy("group").agg(*bucket_aggs).where("size > 1")
    buckets = (
        shared_buckets.groupBy("size", "least", "checksum")
        .agg(F.min("group").alias("group"))
        .select("group")
    )

    members = lookup_join(
        node_buckets, materialize_to_parquet(buckets), ["group"], keys_from=node_buckets
    )
    members = members.withColumn("load", F.lit(1 / block_rows))
    signatures = nodes.select("node", F.col("signature").alias("payload"))
    compare_signatures = partial(signatures_agree, similarity.least_agreement)

    def link_oversized_groups(oversized_members: DataFrame) -> DataFrame:
        node_keys = materialize_to_parquet(
            nodes.select("node", "row_key").join(oversized_members, "node", "left_semi")
        )
        return possible_links(_get_node_texts(texts, node_keys), similarity)

    return spanning_links(
        materialize_to_parquet(members).frame,
        signatures,
        compare_signatures,
        link_oversized_groups,
    )


def _verify_candidate_links(
    texts: DataFrame,
    clustered_nodes: DataFrame,
    similarity: SimilarityConfig,
    block_rows: int,
) -> DataFrame:
    load = F.least(
        F.greatest(F.col("n_shingles") / _SHINGLES_PER_ROW, F.lit(1.0)) / block_rows,
        F.lit(1.0),
    )
    members = materialize_to_parquet(
        clustered_nodes.select(
            F.col("root").alias("group"), "node", load.alias("load"), "row_key"
        )
    )
    node_texts = materialize_to_parquet(_get_node_texts(texts, members)).frame
    payloads = node_texts.selectExpr("node", "binary(text) AS payload")

    def link_oversized_groups(oversized_members: DataFrame) -> DataFrame:
        components = connected_components(
            possible_links(
                node_texts.join(oversized_members, "node", "left_semi"), similarity
            )
        )
        regrouped = materialize_to_parquet(
            oversized_members.join(components.toDF("node", "group"), "node")
        ).frame
        return spanning_links(regrouped, payloads, similarity.sets_overlap)

    return spanning_links(
        members.frame, payloads, similarity.sets_overlap, link_oversized_groups
    )


def _get_node_texts(texts: DataFrame, nodes: MeasuredFrame) -> DataFrame:
    node_texts = texts.join(nodes.for_join("row_key", "node"), "row_key")
    return node_texts.groupBy("node").agg(F.any_value(text_or_empty()).alias("text"))


def _select_canonical_rows(nodes: DataFrame, components: DataFrame) -> MeasuredFrame:
    """Return ``(digest, winner)`` for each shingle set whose component has more than one row."""
    duplicates = nodes.join(components, "node", "left").where(
        "root IS NOT NULL OR copies > 1"
    )
    duplicates = materialize_to_parquet(
        duplicates.selectExpr("digest", "row_key", "coalesce(root, node) AS root")
    ).frame
    canonical_keys = materialize_to_parquet(
        duplicates.groupBy("root").agg(_min_row_key().alias("winner"))
    )
    return materialize_to_parquet(
        lookup_join(duplicates, canonical_keys, ["root"]).select("digest", "winner")
    )
