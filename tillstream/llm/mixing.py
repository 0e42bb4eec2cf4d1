"""Mix sources according to target weights, with word-level precision.

Each source is repeated in full as many times as its target allows. Filling the remaining budget is
a subset-sum problem, solved on the source's histogram of exact document lengths, which stays small
even for large sources. Seeded sampling then selects the required number of documents of each length.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm.columns import text_or_empty, word_count
from tillstream.llm.knapsack import fit_budget
from tillstream.operators.joins import equi_join, lookup_join
from tillstream.operators.ordered import SortedGroups, count_before
from tillstream.workspace import MeasuredFrame, materialize_to_parquet

_STRATUM_KEY = ["source", "size"]


@dataclass(frozen=True)
class MixPlan:
    """Sampling rules by source and length: ``passes`` copies per document, plus one if ``draw <= last_draw``."""

    sized: DataFrame
    rules: MeasuredFrame
    seed: int

    def report(self) -> DataFrame:
        """Return each row's ``doc_id``, ``source``, ``size``, ``source_size``, source ``target`` and ``copies``."""
        return self._with_copies(self.sized).select(
            "doc_id", "source", "size", "source_size", "target", "copies"
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Repeat each row of the planned corpus by its copy count. Uses a lookup join to avoid shuffling the texts."""
        rows = self._with_copies(
            docs.select(F.struct("*").alias("row"), *_sampling_columns(self.seed))
        )
        return rows.select("row", F.explode(F.array_repeat(F.lit(0), "copies"))).select(
            "row.*"
        )

    def _with_copies(self, rows: DataFrame) -> DataFrame:
        copies = F.expr("int(IF(size = 0, 0, passes + IF(draw <= last_draw, 1, 0)))")
        with_rules = lookup_join(
            rows,
            self.rules,
            _STRATUM_KEY,
            "left",
            nulls_match=True,
            keys_from=self.sized,
        )
        return with_rules.withColumn("copies", copies)


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    total: float = 1.5,
    max_repeats: int = 2,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``total`` times the corpus word count, allocated by ``weights`` (``source``, ``weight``).

    Each document is sampled at most ``max_repeats`` times; any budget a source cannot use is
    redistributed to the others by weight. Null is treated as a regular source. Sources without a
    positive weight and documents with no words are excluded. Rows with the same ID, source and text
    are sampled together, so these duplicates can overshoot a target. The plan is deterministic for
    the given rows and ``seed``, regardless of row order, partitioning or extra columns. An empty
    corpus produces an empty mix.
    """
    doc_sizes = materialize_to_parquet(docs.select("doc_id", *_sampling_columns(seed)))
    strata = materialize_to_parquet(
        doc_sizes.frame.groupBy(*_STRATUM_KEY).agg(F.count("*").alias("documents"))
    ).frame
    source_targets = _compute_source_targets(strata, weights, total, max_repeats)
    quotas = materialize_to_parquet(
        _allocate_quotas(
            lookup_join(
                strata, source_targets, ["source"], nulls_match=True, keys_from=strata
            ),
            seed,
        )
    )

    # A single stratum can hold much of the corpus, so rank its draws in slices to handle skew.
    ranked = (
        SortedGroups.of(doc_sizes, _STRATUM_KEY, ["draw"])
        .scan(rank=count_before())
        .rows
    )
    cutoff_rows = lookup_join(
        ranked, quotas, _STRATUM_KEY, nulls_match=True, keys_from=doc_sizes.frame
    ).where("rank + 1 = quota")
    cutoffs = cutoff_rows.select(*_STRATUM_KEY, F.col("draw").alias("last_draw"))
    rules = equi_join(quotas.frame, cutoffs, _STRATUM_KEY, "left", nulls_match=True)
    return MixPlan(
        doc_sizes.frame,
        materialize_to_parquet(rules.drop("documents", "rest", "quota")),
        seed,
    )


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weights`` round-robin to the sources, sorted by code point with nulls last."""
    sources = (
        docs.select("source")
        .distinct()
        .selectExpr("source", "source IS NULL AS unnamed")
    )
    numbered = (
        SortedGroups.whole(sources, ["unnamed", "source"])
        .scan(number=count_before())
        .rows
    )
    weight = F.get(
        F.array(*(F.lit(float(weight)) for weight in weights)),
        (F.col("number") % len(weights)).cast("int"),
    )
    return numbered.select("source", weight.alias("weight"))


def _sampling_columns(seed: int) -> list[Column]:
    sampling_hash = F.xxhash64(F.lit(seed), "doc_id", text_or_empty())
    return [
        F.col("source"),
        word_count(text_or_empty()).alias("size"),
        sampling_hash.alias("draw"),
    ]


def _compute_source_targets(
    strata: DataFrame, weights: DataFrame, total: float, max_repeats: int
) -> MeasuredFrame:
    """Compute each source's size and target, split into full ``passes`` and a remainder in words (``rest``)."""
    source_sizes = strata.groupBy("source").agg(
        F.expr("sum(size * documents) AS source_size")
    )
    with_weights = equi_join(
        source_sizes,
        weights.groupBy("source").agg(F.sum("weight").alias("weight")),
        ["source"],
        "left",
        True,
    )
    sources = materialize_to_parquet(
        with_weights.withColumn("weight", F.expr("greatest(double(weight), 0D)")),
        words=F.sum("source_size"),
    )
    cap = F.col("source_size") * float(max_repeats)
    scale = _words_per_weight(
        sources.frame, cap, total * (sources.figures["words"] or 0)
    )
    targets = sources.frame.select(
        "source", "source_size", F.least(cap, F.col("weight") * scale).alias("target")
    )
    target_words = "bigint(round(target))"
    pass_words = "greatest(source_size, 1)"
    return materialize_to_parquet(
        targets.selectExpr(
            "*",
            f"{target_words} DIV {pass_words} AS passes",
            f"{target_words} % {pass_words} AS rest",
        )
    )


def _words_per_weight(sources: DataFrame, cap: Column, budget: float) -> float:
    """Compute words per unit weight by water-filling: redistribute ``budget`` until no more sources hit ``cap``."""
    scale, prev_capped_count = 0.0, -1
    while True:
        exceeds_cap = F.col("weight") * scale > cap
        capped_count, capped_words, uncapped_weight = sources.agg(
            F.count_if(exceeds_cap),
            F.sum(F.when(exceeds_cap, cap).otherwise(0.0)),
            F.sum(F.when(~exceeds_cap, F.col("weight"))),
        ).first()
        if capped_count <= prev_capped_count or not uncapped_weight:
            return scale
        scale = (budget - capped_words) / uncapped_weight
        prev_capped_count = capped_count


def _allocate_quotas(strata: DataFrame, seed: int) -> DataFrame:
    """Add a ``quota`` per stratum. An n-word source has under sqrt(2n) + 1 distinct lengths, so it fits in one task."""

    def allocate_source_quotas(histogram: pa.Table) -> pa.Table:
        histogram = histogram.sort_by("size")
        sizes = histogram["size"].to_numpy()
        counts = histogram["documents"].to_numpy()
        remaining_words = histogram["rest"][0].as_py()
        quotas = np.zeros_like(counts)
        has_words = sizes > 0
        if remaining_words:
            rng = np.random.default_rng(
                zlib.crc32(f"{seed} {histogram['source'][0]}".encode())
            )
            quotas[has_words] = fit_budget(
                sizes[has_words], counts[has_words], remaining_words, rng
            )
        return histogram.append_column("quota", pa.array(quotas))

    return strata.groupBy("source").applyInArrow(
        allocate_source_quotas, f"{strata.schema.toNullable().toDDL()}, quota bigint"
    )
