from collections import Counter
from itertools import product
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import corpus, split_words
from tests.support import to_multiset, frame, records
from tillstream.llm.knapsack import closest_subset_sum, fit_budget
from tillstream.llm.mixing import assign_round_robin_weights, plan_mix


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 40), st.integers(0, 5), min_size=1, max_size=4),
    st.integers(0, 200),
)
def test_closest_subset_sum_matches_brute_force(counts_by_size, budget):
    sizes, counts = np.array(sorted(counts_by_size.items())).T
    selected = closest_subset_sum(sizes, counts, budget, np.random.default_rng(0))
    min_error = min(
        abs(sizes @ choice - budget)
        for choice in product(*(range(count + 1) for count in counts))
    )
    assert abs(sizes @ selected - budget) == min_error and (selected <= counts).all()


def test_fit_budget_meets_huge_budget_exactly_without_length_bias():
    sizes = np.arange(1, 5001)
    counts = np.full(5000, 1_000_000)
    budget = int(sizes @ counts) // 3
    selected = fit_budget(sizes, counts, budget, np.random.default_rng(0))
    assert sizes @ selected == budget
    assert np.allclose(selected / counts, 1 / 3, atol=0.05)


def reference_water_filling(sizes, weights):
    targets, budget = {}, 1.5 * sum(sizes.values())
    while True:
        uncapped = {
            name: weight for name, weight in weights.items() if name not in targets
        }
        shares = {
            name: (budget - sum(targets.values())) * weight / sum(uncapped.values())
            for name, weight in uncapped.items()
        }
        if not (
            capped := {
                name: 2 * sizes[name]
                for name in uncapped
                if shares[name] > 2 * sizes[name]
            }
        ):
            return targets | shares
        targets |= capped


def test_mix_meets_source_targets_regardless_of_partitioning(spark, any_size):
    rng = Random(1)
    doc_counts = {"": 15, "Z": 300, "a": 90, "empty": 0, "é": 60, None: 120}
    texts = [
        ("w x\t" * rng.randint(0, 30), source)
        for source, count in doc_counts.items()
        for _ in range(count)
    ]
    texts += [(None, "empty"), ("long " * 900, "Z"), *[("a hot text", "Z")] * 300]
    rows = [(doc_id, *text) for doc_id, text in enumerate(texts)]
    sizes = {
        name: sum(len(split_words(text)) for text, source in texts if source == name)
        for name in doc_counts
    }
    targets = reference_water_filling(sizes, dict(zip(doc_counts, [3, 1, 2] * 2)))

    docs = corpus(spark, rows)
    weights = assign_round_robin_weights(docs, [3, 1, 2])
    report = records(plan_mix(docs, weights).report())
    sampled_sizes = Counter()
    for row in report:
        assert row["size"] == len(split_words(texts[row["doc_id"]][0])) and row[
            "copies"
        ] in (0, 1, 2)
        assert (row["source_size"], row["target"]) == pytest.approx(
            (sizes[row["source"]], targets[row["source"]])
        )
        sampled_sizes[row["source"]] += row["size"] * row["copies"]
    assert len(report) == len(rows)
    assert all(
        abs(sampled_sizes[source] - target) <= 0.5 for source, target in targets.items()
    )

    mixed_df = plan_mix(corpus(spark, rows[::-1]).repartition(2), weights).apply(docs)
    assert mixed_df.columns == docs.columns
    assert to_multiset(mixed_df, "doc_id") == {
        (row["doc_id"],): row["copies"] for row in report if row["copies"]
    }


def test_mix_samples_duplicates_together_and_excludes_unweighted_sources(spark):
    docs = corpus(spark, [(None, "a b", "s"), (None, "a b", "s"), (1, "c", "other")])
    mix = plan_mix(
        docs, frame(spark, "source string, weight double", [("s", 1.0)]), total=1.2
    )
    assert to_multiset(mix.report(), "doc_id", "target", "copies") == {
        (None, 6, 2): 2,
        (1, 0, 0): 1,
    }
