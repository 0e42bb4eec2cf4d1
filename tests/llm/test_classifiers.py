"""Tests for the quality and toxicity classifiers. All low-quality and toxic text is synthetic."""

from random import Random

import numpy as np
import pytest

from tests.llm.corpora import (
    corpus,
    generate_junk_text,
    get_physical_plan,
    generate_prose,
)
from tests.support import to_multiset, frame
from tillstream.llm.examples import sample_training_examples
from tillstream.llm.quality import (
    Gaussian,
    drop_low_quality,
    fit_quality,
    score_quality,
)
from tillstream.llm.toxicity import fit_toxicity, score_toxicity

LABEL_SCHEMA = "doc_id bigint, label int"
EDGE_CASE_ROWS = [
    (None, None),
    (None, None),
    (-1, ""),
    (-2, " \n"),
    (-3, "\U0001f600\U000e0041"),
]


def scores(scored_df):
    return {row.doc_id: row.score for row in scored_df.collect()}


def insert_insults(rng, text):
    tokens = text.split(" ")
    for stem in rng.choices(["Nitwit", "blockhead", "DIMWIT"], k=3):
        tokens.insert(
            rng.randrange(len(tokens)), stem + rng.choice(["", "s", "ish!", "ery,"])
        )
    return " ".join(tokens)


def generate_prose_with_repeated_word(rng, n_sentences, n_occurrences):
    """Generate prose with a word inserted at random positions in a fixed context, so frequency is the only signal."""
    tokens = generate_prose(rng, n_sentences).split(" ")
    for position in rng.sample(range(len(tokens)), n_occurrences):
        tokens[position] += " and the rubbish and the"
    return " ".join(tokens)


def test_training_sample_is_bounded_distinct_and_deterministic(spark):
    docs = corpus(
        spark,
        [
            *((n, f"text {n}") for n in range(50)),
            (50, "text 0"),
            (1, "text 1"),
            (None, "x"),
        ],
    )
    labels = frame(
        spark,
        LABEL_SCHEMA,
        [*((n, 1) for n in range(51)), (1, 1), (2, None), (3, 7), (None, 0), (99, 0)],
    )
    assert to_multiset(sample_training_examples(docs, labels, 100)) == {
        (1, f"text {n}".encode()): 1 for n in range(50)
    }
    first, second = (
        to_multiset(
            sample_training_examples(docs, labels.repartition(n_partitions), 10)
        )
        for n_partitions in (1, 3)
    )
    assert first == second and 8 <= len(first) <= 10


def test_log_density_with_cached_factor_matches_gaussian_formula():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(5, 3))
    mean = np.ones(3)
    covariance = np.cov(rng.normal(size=(3, 9)))
    distances = np.einsum(
        "ij,jk,ik->i", points - mean, np.linalg.inv(covariance), points - mean
    )
    expected = np.log(0.3) - (np.log(np.linalg.det(covariance)) + distances) / 2
    assert Gaussian.of(mean, covariance, 0.3).log_density(points) == pytest.approx(
        expected
    )


def test_quality_classifier_generalizes_to_unlabelled_texts(spark):
    rng = Random(0)
    rows = [
        (
            n,
            (
                generate_prose(rng, rng.randint(3, 60))
                if n % 5
                else generate_junk_text(rng)
            ),
        )
        for n in range(400)
    ]
    docs = corpus(spark, [*rows, (401, generate_prose(rng, 3000)), *EDGE_CASE_ROWS])
    model = fit_quality(
        docs, frame(spark, LABEL_SCHEMA, [(n, int(n % 5 > 0)) for n in range(200)])
    )

    scored_df = score_quality(docs, model)
    doc_scores = scores(scored_df)
    assert (
        sum((doc_scores[n] >= 0.7) == (n % 5 > 0) for n in range(200, 400)) >= 198
        and doc_scores[401] >= 0.7
    )
    assert (
        all(0 <= score <= 1 for score in doc_scores.values())
        and doc_scores[None] == doc_scores[-1]
    )
    assert "hashpartitioning" not in get_physical_plan(scored_df)

    filtered_df = drop_low_quality(docs, model)
    assert filtered_df.columns == docs.columns
    assert to_multiset(filtered_df) == {
        row: count
        for row, count in to_multiset(docs).items()
        if doc_scores[row[0]] >= 0.7
    }


def test_detects_toxicity_in_unlabelled_texts_regardless_of_length(spark):
    rng = Random(1)
    rows = [
        (n, generate_prose(rng) if n % 4 else insert_insults(rng, generate_prose(rng)))
        for n in range(400)
    ]
    long_text = generate_prose(rng, 3000)
    docs = corpus(
        spark,
        [
            *rows,
            (401, long_text),
            (404, f"{long_text} {insert_insults(rng, 'you are')}"),
            *EDGE_CASE_ROWS,
        ],
    )
    model = fit_toxicity(
        docs, frame(spark, LABEL_SCHEMA, [(n, int(n % 4 == 0)) for n in range(200)])
    )

    doc_scores = scores(score_toxicity(docs, model))
    assert sum((doc_scores[n] >= 0.7) == (n % 4 == 0) for n in range(200, 400)) >= 198
    assert doc_scores[401] < 0.1 and doc_scores[404] >= 0.7
    assert doc_scores[None] == doc_scores[-1] == min(doc_scores.values())


def test_ambiguous_word_does_not_inflate_toxicity_of_long_text(spark):
    rng = Random(2)
    rows = [
        (n, generate_prose(rng) + " rubbish" * (3 if n % 4 == 0 else n % 20 == 1))
        for n in range(400)
    ]
    long_text = " rubbish ".join(generate_prose(rng, 500) for _ in range(6))
    docs = corpus(
        spark, [*rows, (401, long_text), (404, generate_prose(rng) + " rubbish" * 3)]
    )
    model = fit_toxicity(
        docs, frame(spark, LABEL_SCHEMA, [(n, int(n % 4 == 0)) for n in range(400)])
    )
    doc_scores = scores(score_toxicity(docs, model))
    assert doc_scores[401] < 0.3 and doc_scores[404] >= 0.7


def test_toxic_text_with_ambiguous_word_stays_toxic_when_repeated(spark):
    rng = Random(2)
    rows = [
        (n, generate_prose_with_repeated_word(rng, 12, 3 if n % 4 == 0 else n % 8 == 1))
        for n in range(400)
    ]
    toxic = generate_prose_with_repeated_word(rng, 12, 3)
    clean = generate_prose(rng)
    docs = corpus(
        spark,
        [
            *rows,
            (401, toxic),
            (402, " ".join([toxic] * 100)),
            (403, " ".join([clean] * 100)),
        ],
    )
    model = fit_toxicity(
        docs, frame(spark, LABEL_SCHEMA, [(n, int(n % 4 == 0)) for n in range(400)])
    )
    doc_scores = scores(score_toxicity(docs, model))
    assert doc_scores[402] >= doc_scores[401] >= 0.7 and doc_scores[403] < 0.3


def test_long_examples_are_classified_using_full_term_counts(spark):
    rng = Random(3)
    docs = corpus(
        spark,
        [
            (
                n,
                generate_prose_with_repeated_word(
                    rng, 100, 60 if n % 4 == 0 else 3 * (n % 8 == 1)
                ),
            )
            for n in range(240)
        ],
    )
    model = fit_toxicity(
        docs, frame(spark, LABEL_SCHEMA, [(n, int(n % 4 == 0)) for n in range(200)])
    )
    doc_scores = scores(score_toxicity(docs, model))
    assert [n for n in range(200, 240) if doc_scores[n] >= 0.7] == list(
        range(200, 240, 4)
    )


@pytest.mark.parametrize(
    "labels, quality, toxicity", [([], 1, 0), ([(1, 0)], 0, 0), ([(1, 1)], 1, 1)]
)
def test_scores_are_constant_with_fewer_than_two_classes(
    spark, labels, quality, toxicity
):
    docs = corpus(spark, [(1, "one"), (2, None)])
    labels = frame(spark, LABEL_SCHEMA, labels)
    assert scores(score_quality(docs, fit_quality(docs, labels))) == {
        1: quality,
        2: quality,
    }
    assert scores(score_toxicity(docs, fit_toxicity(docs, labels))) == {
        1: toxicity,
        2: toxicity,
    }


def test_uninformative_examples_yield_class_prior(spark):
    docs = corpus(spark, [(1, ""), (2, None)])
    labels = frame(spark, LABEL_SCHEMA, [(1, 0), (2, 1)])
    assert scores(score_quality(docs, fit_quality(docs, labels))) == pytest.approx(
        {1: 0.5, 2: 0.5}
    )
    assert scores(score_toxicity(docs, fit_toxicity(docs, labels))) == pytest.approx(
        {1: 0.5, 2: 0.5}
    )
