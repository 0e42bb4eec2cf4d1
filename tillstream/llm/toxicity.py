"""Toxicity scoring with a linear classifier over character n-grams, scaled by naive Bayes.

Each feature is an n-gram's scaled count times its log-count ratio between toxic and clean texts, following
Wang and Manning, "Baselines and Bigrams" (2012). Only n-grams strongly associated with toxic texts are used.
The raw count is first discounted by the count expected in a clean text of the same length, and only then
clipped at 3. Longer texts therefore do not dilute the signal, as long as their n-grams are just as frequent.

Spark counts the n-grams and encodes the examples, which are collected as sparse rows only for the final fit.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm.examples import sample_training_examples
from tillstream.llm.tasks import code_points, map_texts, iter_text_chunks

_SHORTEST, _LONGEST = 4, 8
_HASH_BITS = 22

# Cap on discounted counts: one occurrence may be noise, but after a few, more add no information.
_MAX_FEATURE_VALUE = 3

# One entry of a sparse count vector: the n-gram's vocabulary index (``place``) and its count in the text.
_SPARSE_COUNT_DTYPE = np.dtype([("place", "<u4"), ("count", "<u4")])

# The prime nearest to 2^32 divided by the golden ratio, a common multiplier for hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# Lookup table of word separators by code point. The last entry covers all non-ASCII code points.
_IS_SEPARATOR = np.array([*(not chr(point).isalnum() for point in range(128)), False])

# An n-gram must be about three times as likely in toxic texts, and pass a G-test at p = 0.0001.
_MIN_RATIO = 1.1
_MIN_TEST_STATISTIC = 15.1

# An n-gram's count is halved when this fraction of clean texts of the same length would contain it.
_HALF_WEIGHT_EXPECTED_COUNT = 0.01

_STEPS, _STEP_EXAMPLES, _STEP_SIZE = 600, 512, 0.5


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model over the sorted n-gram hashes ``grams``, with ``weights`` and ``bias`` in log-odds.

    ``rates`` holds each n-gram's frequency per character of clean text.
    """

    grams: np.ndarray
    rates: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: list[str]) -> np.ndarray:
        encoded = zip(_vectorize_texts(texts, self.grams), map(len, texts))
        logits = [
            self.weights[row["place"]] @ _scale_features(row, self.rates, length)
            for row, length in encoded
        ]
        return _sigmoid(self.bias + np.array(logits))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_features: int = 4096,
    penalty: float = 10.0,
    max_examples: int = 30_000,
) -> ToxicityModel:
    """Fit a model on up to ``max_examples`` of ``labels`` (``doc_id``, ``label``), where 1 is toxic and 0 is clean.

    Training uses eight bytes of memory per non-zero feature in each example. ``penalty`` is the L2
    regularization strength relative to the summed loss, which is class-balanced because toxic texts are
    rare. With no toxic examples every text scores 0, and with only toxic examples every text scores 1.
    See ``sample_training_examples`` for the handling of null, unmatched and duplicate rows.
    """
    examples = sample_training_examples(docs, labels, max_examples)
    num_clean, num_toxic, num_clean_chars = examples.selectExpr(
        "count_if(label = 0)",
        "count_if(label = 1)",
        "sum(IF(label = 0, length(string(text)), 0))",
    ).first()
    if not (num_clean and num_toxic):
        return ToxicityModel(
            np.zeros(0, dtype=np.int64),
            np.zeros(0),
            np.zeros(0),
            np.inf if num_toxic else -np.inf,
        )
    top_ngrams = _select_top_ngrams(examples, num_clean, num_toxic, max_features)
    vocabulary = top_ngrams["gram"].to_numpy()
    ratios = top_ngrams["ratio"].to_numpy()
    rates = top_ngrams["clean"].to_numpy() / max(num_clean_chars, 1)

    def encode(texts: list[str]) -> tuple[list[bytes], list[int]]:
        return [row.tobytes() for row in _vectorize_texts(texts, vocabulary)], list(
            map(len, texts)
        )

    texts = examples.withColumn("text", F.col("text").cast("string"))
    encoded = map_texts(
        texts, encode, "held binary, length bigint", ["label"]
    ).toArrow()
    encoded = encoded.sort_by([(name, "ascending") for name in encoded.column_names])
    weights, bias = _fit_logistic_regression(encoded, ratios, rates, penalty)
    is_nonzero = weights > 0
    return ToxicityModel(
        vocabulary[is_nonzero], rates[is_nonzero], (weights * ratios)[is_nonzero], bias
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return each row's ``keep`` columns and a ``score`` from 0 to 1 that depends only on its text.

    Null and empty texts get the model's minimum score, and long texts are not truncated. Duplicate
    rows and rows with null ids are all scored, and empty input produces empty output.
    """
    return map_texts(docs, lambda texts: [model.scores(texts)], "score double", keep)


def _hash_ngrams(text: str) -> np.ndarray:
    """Hash every character n-gram of the lowercased text, with word boundaries marked by spaces."""
    points = code_points(f" {text.lower()} ")
    points = np.where(
        _IS_SEPARATOR.take(points, mode="clip"), np.uint32(ord(" ")), points
    )
    rolling, hashes = points * _HASH_MULTIPLIER, []
    for length in range(2, _LONGEST + 1):
        rolling = (
            rolling[:-1] ^ (rolling[:-1] >> 15) ^ points[length - 1 :]
        ) * _HASH_MULTIPLIER
        if length >= _SHORTEST:
            hashes.append(rolling >> (32 - _HASH_BITS))
    return np.concatenate(hashes, dtype=np.intp)


def _vectorize_texts(texts: list[str], vocabulary: np.ndarray) -> Iterator[np.ndarray]:
    """Yield each text's counts of the ``vocabulary`` n-grams as ``_SPARSE_COUNT_DTYPE`` records."""
    in_vocabulary = np.zeros(1 << _HASH_BITS, dtype=bool)
    in_vocabulary[vocabulary] = True
    for hashes in map(_hash_ngrams, texts):
        ngrams, counts = np.unique(hashes[in_vocabulary[hashes]], return_counts=True)
        entries = np.empty(len(ngrams), dtype=_SPARSE_COUNT_DTYPE)
        entries["place"], entries["count"] = np.searchsorted(vocabulary, ngrams), counts
        yield entries


def _scale_features(
    entries: np.ndarray, rates: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    return np.minimum(
        entries["count"]
        / (1 + rates[entries["place"]] * (lengths / _HALF_WEIGHT_EXPECTED_COUNT)),
        _MAX_FEATURE_VALUE,
    )


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count the clean and toxic texts in a partition that contain each n-gram."""
    counts = np.zeros((2, 1 << _HASH_BITS), dtype=np.int32)
    for (labels,), texts in iter_text_chunks(batches):
        for label, text in zip(labels.to_pylist(), texts):
            # NumPy increments a repeated index only once, so each n-gram counts once per text.
            counts[label][_hash_ngrams(text)] += 1
    ngrams = np.flatnonzero(counts.any(axis=0))
    yield pa.record_batch(
        {"gram": ngrams, "clean": counts[0, ngrams], "toxic": counts[1, ngrams]}
    )


def _select_top_ngrams(
    examples: DataFrame, num_clean: int, num_toxic: int, max_features: int
) -> pa.Table:
    """Return the top toxic n-grams by G-test, sorted by hash, with log-count ``ratio`` and ``clean`` text count."""
    counts = examples.mapInArrow(
        _count_document_frequencies, "gram bigint, clean int, toxic int"
    ).groupBy("gram")
    counts = counts.agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))

    clean, toxic = F.col("clean"), F.col("toxic")
    pooled_rate = (clean + toxic) / (num_clean + num_toxic)
    cells = [(clean, pooled_rate * num_clean), (toxic, pooled_rate * num_toxic)]
    cells += [
        (num_clean - clean, (1 - pooled_rate) * num_clean),
        (num_toxic - toxic, (1 - pooled_rate) * num_toxic),
    ]
    g_statistic = 2 * sum(
        F.when(obs > 0, obs * F.log(obs / expected)).otherwise(0.0)
        for obs, expected in cells
    )
    ratio = F.log((toxic + 1) / (num_toxic + 2)) - F.log((clean + 1) / (num_clean + 2))

    scored = counts.select(
        "gram", "clean", ratio.alias("ratio"), g_statistic.alias("evidence")
    )
    significant = scored.where(
        f"ratio >= {_MIN_RATIO} AND evidence >= {_MIN_TEST_STATISTIC}"
    )
    return (
        significant.orderBy(F.desc("evidence"), "gram")
        .limit(max_features)
        .toArrow()
        .sort_by("gram")
    )


def _fit_logistic_regression(
    examples: pa.Table, ratios: np.ndarray, rates: np.ndarray, penalty: float
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and a bias using projected AdaGrad on seeded mini-batches."""
    encoded = examples["held"].to_pylist()
    sizes = np.array(
        [len(example) // _SPARSE_COUNT_DTYPE.itemsize for example in encoded]
    )
    labels = examples["label"].to_numpy()
    lengths = examples["length"].to_numpy()
    rng = np.random.default_rng(0)
    sample_weights = np.where(labels == 1, (1 - labels.mean()) / labels.mean(), 1)
    weights, bias = np.zeros(len(ratios)), 0.0
    weight_grad_sq_sum = np.full(len(ratios), 1e-2)
    bias_grad_sq_sum = 1e-4
    for _ in range(_STEPS):
        batch = rng.choice(len(labels), min(_STEP_EXAMPLES, len(labels)), replace=False)
        entries = np.frombuffer(
            b"".join(encoded[example] for example in batch), dtype=_SPARSE_COUNT_DTYPE
        )
        rows = np.repeat(np.arange(len(batch)), sizes[batch])
        columns = entries["place"]
        features = (
            _scale_features(entries, rates, lengths[batch][rows]) * ratios[columns]
        )
        logits = np.bincount(rows, features * weights[columns], minlength=len(batch))
        errors = (_sigmoid(logits + bias) - labels[batch]) * sample_weights[batch]
        loss_gradient = np.bincount(
            columns, errors[rows] * features, minlength=len(ratios)
        )
        gradient = loss_gradient / len(batch) + penalty * weights / len(labels)
        weight_grad_sq_sum += gradient**2
        bias_grad_sq_sum += errors.mean() ** 2
        weights = np.maximum(
            weights - _STEP_SIZE * gradient / np.sqrt(weight_grad_sq_sum), 0
        )
        bias -= _STEP_SIZE * errors.mean() / np.sqrt(bias_grad_sq_sum)
    return weights, float(bias)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
