"""Size-limited sampling and labeled training examples for classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm.columns import text_or_empty
from tillstream.workspace import materialize_to_parquet

# Target bytes of training text per task. Each task emits its own summary, so fewer tasks shuffle less data.
_TASK_BYTES = 16 << 20


def sample_by_hash(df: DataFrame, row_hash: Column, sample_size: int) -> DataFrame:
    """Return a deterministic sample of the ``sample_size`` rows with the lowest 64-bit ``row_hash``."""
    # Prefilter so that the final top-k task does not read sample_size rows from every partition.
    candidates = df.where(
        (row_hash / 2.0**64 + 0.5) * df.count() <= 1.2 * sample_size + 100
    )
    return candidates.orderBy(row_hash).limit(sample_size)


def sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Materialize up to ``max_examples`` pairs of ``label`` and UTF-8 ``text`` for ``labels`` (``doc_id``, ``label``).

    Labels other than 0 and 1, and labels with no matching document, are ignored. Examples are deduplicated
    so that a heavily repeated text cannot dominate its class. A label applies to every text with its id.
    """
    valid_labels = labels.select("doc_id", F.col("label").cast("int")).where(
        "doc_id IS NOT NULL AND label IN (0, 1)"
    )
    sample = materialize_to_parquet(
        sample_by_hash(
            valid_labels.distinct(), F.xxhash64("doc_id", "label"), max_examples
        )
    )
    texts = docs.select("doc_id", text_or_empty().cast("binary").alias("text")).join(
        sample.for_join(), "doc_id"
    )
    examples = materialize_to_parquet(texts.select("label", "text").distinct())
    if examples.rows > max_examples:
        examples = materialize_to_parquet(
            sample_by_hash(examples.frame, F.xxhash64("label", "text"), max_examples)
        )
    return examples.frame.coalesce(examples.size // _TASK_BYTES + 1)
