from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest

from tests.llm.corpora import (
    ascii_lower,
    corpus,
    reference_components,
    words,
    split_words,
)
from tests.support import to_multiset, frame, records
from tillstream.llm import minhash
from tillstream.llm.minhash import drop_near_duplicates, near_duplicates
from tillstream.llm.rare_shingles import possible_links
from tillstream.llm.shingles import SimilarityConfig
from tillstream.llm.tiles import spanning_links, assign_tiles


def shingles(text, length):
    tokens = split_words(ascii_lower(text))
    return {
        tuple(tokens[i : i + length])
        for i in range(max(len(tokens) - length + 1, 1))
        if tokens
    }


def similar_pairs(sets, threshold):
    overlaps = {
        (a, b): len(sets[a] & sets[b]) for a, b in combinations(range(len(sets)), 2)
    }
    min_jaccard = Fraction(threshold)
    return [
        (a, b)
        for (a, b), overlap in overlaps.items()
        if overlap and overlap >= min_jaccard * (len(sets[a]) + len(sets[b]) - overlap)
    ]


def apply_random_edits(rng, sequence, n_edits):
    positions = rng.sample(range(len(sequence)), n_edits)
    return [
        f"edit{rng.random()}" if position in positions else word
        for position, word in enumerate(sequence)
    ]


def generate_near_duplicate_texts():
    """Generate near-threshold variants, an edit chain, texts sharing only a passage, duplicates and edge cases."""
    rng = Random(0)
    original = words(rng, 120)
    passage = words(rng, 70)
    long_doc = words(rng, 30_000)
    chain = [words(rng, 100)]
    for _ in range(12):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    sequences = [
        original,
        *(apply_random_edits(rng, original, rng.randint(1, 5)) for _ in range(70)),
        *chain,
    ]
    sequences += [passage + words(rng, rng.randint(4, 20)) for _ in range(40)] + [
        long_doc,
        apply_random_edits(rng, long_doc, 99),
    ]
    texts = [
        *map(" ".join, sequences),
        *["the same"] * 30,
        "THE\tsame ",
        "same the",
        "É b",
        "é b",
        None,
        "",
        " ",
        " ",
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "length, threshold, block_rows", [(3, "0.85", 16), (5, "0.8", 1024)]
)
def test_components_match_brute_force(spark, request, length, threshold, block_rows):
    if block_rows < 1024:
        request.getfixturevalue("as_if_huge")
    texts = generate_near_duplicate_texts()
    sets = [shingles(text, length) for text in texts]
    components = reference_components(range(len(sets)), similar_pairs(sets, threshold))

    result_df = near_duplicates(
        corpus(spark, enumerate(texts)),
        SimilarityConfig(length, float(threshold)),
        block_rows,
    )
    assert sorted(to_multiset(result_df).elements()) == [
        (node, len(sets[node]), components[node], node == components[node])
        for node in components
    ]


def test_finds_near_duplicates_among_many_documents_sharing_a_passage(
    spark, monkeypatch
):
    rng, fallback_row_counts = Random(2), []
    passage = words(rng, 100)
    sequences = [passage + words(rng, rng.randint(12, 16)) for _ in range(500)]
    texts = list(
        map(
            " ".join,
            sequences
            + [
                apply_random_edits(rng, sequence, rng.randint(1, 4))
                for sequence in sequences[:30]
            ],
        )
    )
    components = reference_components(
        range(len(texts)), similar_pairs([shingles(text, 3) for text in texts], "0.85")
    )

    def spy_possible_links(candidates_df, similarity):
        fallback_row_counts.append(candidates_df.count())
        return possible_links(candidates_df, similarity)

    monkeypatch.setattr(minhash, "possible_links", spy_possible_links)
    result_df = near_duplicates(
        corpus(spark, enumerate(texts)), SimilarityConfig(3, 0.85), block_rows=48
    )
    assert {row.doc_id: row.component_id for row in result_df.collect()} == components
    assert 500 < len(set(components.values())) < 530 and max(fallback_row_counts) > 400


def test_finds_near_duplicates_in_buckets_skewed_by_shared_passage(spark):
    rng = Random(3)
    passage = words(rng, 100)
    suffix_lengths = [*(rng.randint(30, 40) for _ in range(400)), *range(0, 24, 2)]
    texts = [" ".join(passage + words(rng, length)) for length in suffix_lengths]
    components = reference_components(
        range(len(texts)), similar_pairs([shingles(text, 5) for text in texts], "0.8")
    )
    result_df = near_duplicates(corpus(spark, enumerate(texts)), block_rows=8)
    assert {row.doc_id: row.component_id for row in result_df.collect()} == components


def test_rare_shingle_candidates_connect_all_similar_pairs(spark, any_size):
    rng = Random(4)
    originals = [words(rng, rng.randint(1, 30)) for _ in range(60)]
    texts = [
        " ".join(word for word in original if rng.random() < 0.9)
        for original in originals * 3
    ]
    texts += [" ".join(map(str, range(count))) for count in (100, 85)] + [None, ""]
    edges_df = possible_links(
        frame(spark, "node bigint, text string", list(enumerate(texts))),
        SimilarityConfig(1, 0.85),
    )
    components = reference_components(range(len(texts)), edges_df.collect())
    pairs = similar_pairs([shingles(text, 1) for text in texts], "0.85")
    assert (180, 181) in pairs and all(components[a] == components[b] for a, b in pairs)


def test_shared_passage_yields_no_candidates_just_below_threshold(spark):
    passage = " ".join(map(str, range(100)))
    rows = [
        (node, passage + "".join(f" {node}-{word}" for word in range(9)))
        for node in range(300)
    ]
    assert possible_links(
        frame(spark, "node bigint, text string", rows), SimilarityConfig(1, 0.85)
    ).isEmpty()


def test_similarity_threshold_is_inclusive():
    texts = [" ".join(map(str, range(count))).encode() for count in (100, 85, 84)]
    assert SimilarityConfig(1, 0.85).sets_overlap(
        texts, np.array([0]), np.array([1, 2])
    ).tolist() == [[True, False]]


def test_signatures_estimate_jaccard_similarity_like_independent_hashes():
    similarity = SimilarityConfig(words=1)
    texts = [
        " ".join(f"{pair}-{start + word}" for word in range(90))
        for pair in range(400)
        for start in (0, 10)
    ]
    signatures = np.frombuffer(b"".join(similarity.sketch(texts)[2]), np.uint8).reshape(
        400, 2, -1
    )
    match_counts = (signatures[:, 0] == signatures[:, 1]).sum(axis=1)
    assert match_counts.mean() == pytest.approx(
        0.8 * 256, abs=1.5
    ) and match_counts.std() == pytest.approx(6.4, abs=1)
    assert match_counts.min() >= similarity.least_agreement


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = " ".join(words(Random(1), 80))
    duplicates = [(5, text), (5, text), (None, f"{text} more"), (6, text)]
    docs = corpus(spark, [*duplicates, (6, "other"), (None, "x"), (7, None)])
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert to_multiset(deduped_df, "doc_id", "text") == dict.fromkeys(
        [(5, text), (6, "other"), (None, "x"), (7, None)], 1
    )


def test_tiles_cover_each_non_core_pair_exactly_once(spark):
    members = spark.range(40).selectExpr(
        "0L AS group", "id AS node", "0.1D AS load", "id < 25 AS core"
    )
    assignments = records(assign_tiles(members))
    covered_pairs = [
        tuple(sorted((a["node"], b["node"])))
        for a, b in combinations(assignments, 2)
        if (a["low"], a["high"]) == (b["low"], b["high"])
        and {a["block"], b["block"]} == {a["low"], a["high"]}
    ]
    assert sorted(covered_pairs) == [
        (a, b) for a, b in combinations(range(40), 2) if b >= 25
    ]


@pytest.mark.parametrize(
    "resembles_all",
    ["true", "id = 1234"],
    ids=["mutual copies", "copies of one original"],
)
def test_large_duplicate_cluster_takes_linear_work_with_bounded_task_size(
    spark, resembles_all
):
    rows_processed = spark.sparkContext.accumulator(0)

    def compare_payloads(payloads, left, right):
        if len(payloads) > 150:
            raise MemoryError
        rows_processed.add(len(payloads))
        matches_all = np.array(payloads) == b"true"
        return matches_all[left, None] | matches_all[right]

    members = spark.range(3000).selectExpr("0L AS group", "id AS node", "0.02D AS load")
    payloads = spark.range(3000).selectExpr(
        "id AS node", f"binary(string({resembles_all})) AS payload"
    )
    edges = spanning_links(members, payloads, compare_payloads).collect()
    assert set(reference_components(range(3000), edges).values()) == {0}
    assert rows_processed.value < 2.1 * 3000
