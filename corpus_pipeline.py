"""Convert a raw corpus into a tokenized training mix.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py CORPUS OUTPUT

Each stage takes the session, the previous stage's output, and the corpus directory. All but the last
return only the ``documents`` columns. Empty input produces empty output, null text is treated as an
empty string, and long texts are not truncated. Other nulls pass through. Duplicate rows are
processed identically until the third stage deduplicates them.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm.bpe import encode_texts, load_vocabulary
from tillstream.llm.corpus import (
    DOCUMENT_COLUMNS,
    MIN_SCORE,
    QUALITY_HOLDOUT,
    SOURCE_WEIGHTS,
    Corpus,
)
from tillstream.llm.line_dedup import drop_common_lines
from tillstream.llm.minhash import drop_near_duplicates
from tillstream.llm.mixing import assign_round_robin_weights, plan_mix
from tillstream.llm.quality import drop_low_quality, fit_quality
from tillstream.llm.shingles import SimilarityConfig
from tillstream.session import build_session
from tillstream.workspace import materialize_to_parquet


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled documents in ``sf_dir``."""
    corpus = Corpus(spark, sf_dir)
    model = fit_quality(corpus.documents, corpus.training_labels(QUALITY_HOLDOUT))
    return drop_low_quality(docs.select(*DOCUMENT_COLUMNS), model, MIN_SCORE)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents, keeping every row and recomputing ``n_chars``."""
    deduped_df = drop_common_lines(docs.select(*DOCUMENT_COLUMNS), min_documents=10)
    return deduped_df.withColumn("n_chars", F.length("text").cast("long")).select(
        *DOCUMENT_COLUMNS
    )


def dedup_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the lowest id, per near-duplicate cluster (five-word shingle similarity >= 0.8)."""
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), SimilarityConfig(words=5, threshold=0.8)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight. Each appears zero, one or two times under its original id."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    return plan_mix(
        docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS), total=1.5, max_repeats=2
    ).apply(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids and whether they decode back to the original text."""
    encoded_df = encode_texts(
        docs,
        load_vocabulary(),
        keep=["doc_id", "lang", "source", "text"],
        round_trip=True,
    )
    return encoded_df.selectExpr(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        "bigint(size(token_ids)) AS n_tokens",
        "decoded = binary(coalesce(text, '')) AS round_trip_ok",
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", dedup_lines),
    ("minhash_near_dedup", dedup_near_copies),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to Parquet."""
    docs = Corpus(spark, sf_dir).documents
    for _, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir)).frame
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "corpus", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the token ids")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
