"""Queries that run each operator on a corpus folder and return a report with one row per document.

Texts and token IDs are reported as digests to keep the reports small and easy to compare.
"""

from __future__ import annotations

from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm import pii, secret_scan
from tillstream.llm.bpe import encode_texts, load_vocabulary
from tillstream.llm.corpus import (
    MIN_SCORE,
    QUALITY_HOLDOUT,
    SOURCE_WEIGHTS,
    TOXICITY_HOLDOUT,
    Corpus,
    Holdout,
)
from tillstream.llm.embedding_dedup import embedding_duplicates
from tillstream.llm.exact_dedup import exact_duplicates
from tillstream.llm.line_dedup import drop_common_lines
from tillstream.llm.minhash import near_duplicates
from tillstream.llm.mixing import assign_round_robin_weights, plan_mix
from tillstream.llm.quality import fit_quality, score_quality
from tillstream.llm.shingles import SimilarityConfig
from tillstream.llm.toxicity import fit_toxicity, score_toxicity

# Equivalent DuckDB queries, which read from a view named ``documents``.
EQUAL_TEXTS_SQL = Path(__file__).with_name("equal_texts.sql").read_text()
COMMON_LINES_SQL = Path(__file__).with_name("common_lines.sql").read_text()


def equal_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Report which document is kept from each group of exact duplicates, ignoring ASCII case."""
    return exact_duplicates(Corpus(spark, folder).documents)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report the words sampled per document for a mix of 150% of the corpus, with at most two copies of each."""
    docs = Corpus(spark, folder).documents
    plan = plan_mix(
        docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS), total=1.5, max_repeats=2
    )
    return plan.report().selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "source"
    )


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Group embeddings that share a label and are connected by a cosine similarity of at least 0.98."""
    return embedding_duplicates(Corpus(spark, folder).embeddings, min_cosine=0.98)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality with a model trained on three quarters of the labels."""
    corpus = Corpus(spark, folder)
    model = fit_quality(corpus.documents, corpus.training_labels(QUALITY_HOLDOUT))
    return _select_predictions(score_quality(corpus.documents, model), QUALITY_HOLDOUT)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Report the email addresses, IP addresses, card numbers, phone numbers and other PII in each document."""
    return _summarize_spans(
        pii.find_personal_data(Corpus(spark, folder).documents), pii.BASE_KINDS
    )


def common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each document after removing lines that appear in ten or more documents."""
    cleaned = drop_common_lines(
        Corpus(spark, folder).documents.select("doc_id", "text"), min_documents=10
    )
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def similar_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents connected by a Jaccard similarity of at least 0.85 over three-word shingles."""
    return near_duplicates(
        Corpus(spark, folder).documents, SimilarityConfig(words=3, threshold=0.85)
    )


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's credentials and how many look live, treating it as a repository owned by its source."""
    findings = secret_scan.scan_secrets(
        Corpus(spark, folder).documents, repository="doc_id", owner="source"
    )
    return _summarize_spans(
        findings,
        secret_scan.BASE_KINDS,
        _count_spans("verdict", "live"),
        _count_spans("verdict", "example"),
    )


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's token count and the digests of its token IDs and decoded bytes."""
    encoded = encode_texts(
        Corpus(spark, folder).documents, load_vocabulary(), round_trip=True
    )
    return encoded.selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model trained on two thirds of the labels."""
    corpus = Corpus(spark, folder)
    model = fit_toxicity(corpus.documents, corpus.training_labels(TOXICITY_HOLDOUT))
    return _select_predictions(
        score_toxicity(corpus.documents, model), TOXICITY_HOLDOUT
    )


def _select_predictions(scored: DataFrame, holdout: Holdout) -> DataFrame:
    predicted = (F.col("score") >= MIN_SCORE).cast("int")
    return scored.select(
        "doc_id",
        holdout.is_held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def _summarize_spans(
    findings: DataFrame, base_kinds: Sequence[str], *extra_columns: Column
) -> DataFrame:
    return findings.select(
        "doc_id",
        *(_count_spans("kind", kind) for kind in base_kinds),
        F.sha2(
            _serialize_spans(F.filter("spans", lambda span: span["base"])), 256
        ).alias("base_sha256"),
        _serialize_spans(F.col("spans")).alias("spans"),
        *extra_columns,
    )


def _count_spans(field: str, value: str) -> Column:
    return (
        F.size(F.filter("spans", lambda span: span[field] == value))
        .cast("long")
        .alias(f"n_{value}")
    )


def _serialize_spans(spans: Column) -> Column:
    serialized = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(serialized, ",")
