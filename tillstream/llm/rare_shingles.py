"""Split large groups of dissimilar texts that share boilerplate, without pairwise comparisons.

Each shingle set is sorted by ascending document frequency. No shingle before the first one that two
texts share can be in their intersection, so similar texts must share a shingle early in both
orderings. Boilerplate sorts last and therefore does not link dissimilar texts. These are the prefix
and positional filters from Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm.shingles import SimilarityConfig
from tillstream.llm.tasks import to_list_array, map_texts
from tillstream.operators.joins import lookup_join
from tillstream.workspace import materialize_to_parquet


def possible_links(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return candidate links ``(node, root)`` that connect every similar pair in ``texts`` (``node``, ``text``).

    Texts are read in full, with no false negatives and few false positives. The cost is linear in
    the number of shingles.
    """
    prefixes = materialize_to_parquet(_prefix_shingles(texts, similarity)).frame
    min_positions = prefixes.groupBy("shingle").agg(
        F.expr("min(struct(place, node)) AS earliest")
    )
    candidates = lookup_join(
        prefixes, materialize_to_parquet(min_positions), ["shingle"], keys_from=prefixes
    )
    # A text that first overlaps at this shingle adds at least ``earliest.place`` shingles to the union.
    can_meet_threshold = similarity.reached(
        F.expr("n_shingles - place"), F.expr("n_shingles + earliest.place")
    )
    return (
        candidates.where(can_meet_threshold)
        .selectExpr("node", "earliest.node AS root")
        .where("node != root")
        .distinct()
    )


def _prefix_shingles(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each shared ``shingle`` whose position (``place``) leaves enough of its text to meet the threshold."""

    def hash_shingles(chunk: list[str]) -> list[pa.Array]:
        shingle_sets = [similarity.shingles(text.encode()) for text in chunk]
        return [
            to_list_array(
                np.concatenate(shingle_sets).view(np.int64),
                list(map(len, shingle_sets)),
            )
        ]

    shingle_sets = materialize_to_parquet(
        map_texts(texts, hash_shingles, "shingles array<bigint>", ["node"])
    ).frame
    exploded = shingle_sets.selectExpr(
        "node", "bigint(size(shingles)) AS n_shingles", "explode(shingles) AS shingle"
    )
    shared_shingles = materialize_to_parquet(
        exploded.groupBy("shingle")
        .agg(F.count("*").alias("holders"))
        .where("holders > 1")
    )
    by_text = lookup_join(
        exploded, shared_shingles, ["shingle"], keys_from=exploded
    ).groupBy("node", "n_shingles")
    sorted_shingles = by_text.agg(
        F.expr("sort_array(collect_list(struct(holders, shingle))).shingle AS shared")
    )

    # Shingles unique to a text sort first, so offset the shared shingles by their count.
    ranked = sorted_shingles.selectExpr(
        "node",
        "n_shingles",
        "n_shingles - size(shared) AS own",
        "posexplode(shared) AS (rank, shingle)",
    )
    positions = ranked.selectExpr(
        "node", "n_shingles", "shingle", "own + rank AS place"
    )
    return positions.where(
        similarity.reached(F.expr("n_shingles - place"), F.col("n_shingles"))
    )
