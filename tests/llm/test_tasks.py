import pyarrow as pa
import pytest

from tillstream.llm.tasks import BATCH_BYTES_SETTING, map_texts


def compute_text_lengths(docs):
    return map_texts(docs, lambda texts: [list(map(len, texts))], "length bigint")


def get_max_batch_size(docs):
    sizes = docs.mapInArrow(
        lambda batches: (pa.record_batch({"n": [batch.nbytes]}) for batch in batches),
        "n bigint",
    )
    return sizes.groupBy().max("n").first()[0]


@pytest.fixture
def without_batch_size(spark, configure):
    configure(BATCH_BYTES_SETTING, "1")
    spark.conf.unset(BATCH_BYTES_SETTING)


def test_arrow_batch_size_is_capped_for_long_texts(spark, without_batch_size):
    docs = spark.range(200, numPartitions=1).selectExpr(
        "id AS doc_id", "repeat('x', 100000) AS text"
    )
    assert (
        compute_text_lengths(docs).groupBy().sum("length").first()[0] == 200 * 100_000
    )
    assert get_max_batch_size(docs) < 5 << 20


def test_text_exceeding_batch_size_is_not_truncated(spark, without_batch_size):
    docs = spark.range(3, numPartitions=1).selectExpr(
        "id AS doc_id", "repeat('x', int(id) * 5000000) AS text"
    )
    assert compute_text_lengths(docs).collect() == [
        (0, 0),
        (1, 5_000_000),
        (2, 10_000_000),
    ]


def test_configured_batch_size_is_not_overridden(spark, configure):
    configure(BATCH_BYTES_SETTING, "16m")
    compute_text_lengths(
        spark.range(1).selectExpr("id AS doc_id", "'x' AS text")
    ).collect()
    assert spark.conf.get(BATCH_BYTES_SETTING) == "16m"
