"""Tests for the built-in reports and the pipeline on sample, edge-case and empty corpora."""

import subprocess
import sys
import zlib
from hashlib import sha256
from random import Random

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import corpus, generate_junk_text, generate_prose
from tests.support import to_multiset, records
from tillstream.llm import queries
from tillstream.llm.corpus import (
    DOCUMENT_COLUMNS,
    QUALITY_HOLDOUT,
    TOXICITY_HOLDOUT,
    Corpus,
)
from tillstream.llm.pii import PiiScanner
from tillstream.workspace import materialize_to_parquet

REPORTS = [
    queries.equal_texts,
    queries.source_mix,
    queries.similar_embeddings,
    queries.quality_scores,
    queries.personal_data,
    queries.common_lines,
    queries.similar_texts,
    queries.secrets,
    queries.token_round_trip,
    queries.toxicity_scores,
]


@pytest.fixture(scope="module")
def empty_folder(tmp_path_factory, sample_data):
    folder = tmp_path_factory.mktemp("empty_corpus")
    for name in ("documents.parquet", "labels.parquet", "embeddings.parquet"):
        pq.write_table(
            pq.read_schema(sample_data / "sf0.001" / name).empty_table(), folder / name
        )
    return str(folder)


def digest(text):
    return sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    "job", [*REPORTS, corpus_pipeline.run], ids=lambda job: job.__name__
)
def test_empty_corpus_returns_no_rows(spark, empty_folder, job):
    assert job(spark, empty_folder).collect() == []


@pytest.mark.parametrize(
    "report, statement",
    [
        (queries.equal_texts, queries.EQUAL_TEXTS_SQL),
        (queries.common_lines, queries.COMMON_LINES_SQL),
    ],
    ids=["equal_texts", "common_lines"],
)
def test_report_matches_reference_sql(spark, sample_data, report, statement):
    folder = sample_data / "sf0.01"
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{folder}/documents.parquet'"
        )
        expected = connection.sql(statement)
        actual = report(spark, str(folder))
        assert actual.columns == expected.columns
        assert sorted(to_multiset(actual).elements()) == sorted(expected.fetchall())


@pytest.mark.parametrize(
    "report, holdout, rare, least_caught",
    [
        (queries.quality_scores, QUALITY_HOLDOUT, 0, 0.9),
        (queries.toxicity_scores, TOXICITY_HOLDOUT, 1, 0.85),
    ],
    ids=["quality", "toxicity"],
)
def test_classifier_meets_minimum_recall_on_holdout(
    spark, sample_data, report, holdout, rare, least_caught
):
    folder = sample_data / "sf0.1"
    rows = records(report(spark, str(folder)))
    holdout_ids = {
        row["doc_id"]
        for row in rows
        if zlib.crc32(b"%d" % row["doc_id"]) % holdout.folds == holdout.held_fold
    }
    assert holdout_ids == {row["doc_id"] for row in rows if row["held_out"]}
    assert holdout_ids.isdisjoint(
        row.doc_id
        for row in Corpus(spark, str(folder)).training_labels(holdout).collect()
    )

    predicted = {row["doc_id"]: row["predicted"] for row in rows}
    labelled = [
        row
        for row in pq.read_table(folder / "labels.parquet").to_pylist()
        if row["doc_id"] in holdout_ids
    ]
    for label, min_recall in ((rare, least_caught), (1 - rare, 0.99)):
        correct = [
            predicted[row["doc_id"]] == label
            for row in labelled
            if row[holdout.label] == label
        ]
        assert sum(correct) >= min_recall * len(correct)


def test_digest_columns_hash_serialized_spans_and_token_ids(spark, tmp_path):
    # The email address, phone number and password are synthetic.
    text = "a@b.c tel: 555 0100 password=k9Qw2mZx"
    corpus(spark, [(1, text), (2, "ab c")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    folder = str(tmp_path)
    pii_rows = to_multiset(queries.personal_data(spark, folder))
    assert (
        1,
        1,
        0,
        0,
        0,
        digest("email:0:5"),
        "email:0:5,local_phone:11:19",
    ) in pii_rows
    assert set(to_multiset(queries.secrets(spark, folder))) == {
        (1, 1, 0, 0, digest("assign:20:37"), "assign:20:37", 1, 0),
        (2, 0, 0, 0, digest(""), "", 0, 0),
    }
    assert (2, 2, digest("397 269"), digest("ab c")) in to_multiset(
        queries.token_round_trip(spark, folder)
    )


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    rng = Random(0)
    clean_texts = {doc_id: generate_prose(rng, 30) for doc_id in range(80)}
    rows = [
        (n, f"{text}\nAll rights reserved." if n < 10 else text, "ab"[n % 2])
        for n, text in clean_texts.items()
    ]
    rows += [(100 + n, generate_junk_text(rng), "a") for n in range(30)]
    rows += [
        (200, f"{clean_texts[20]} More.", "a"),
        rows[30],
        (None, generate_prose(rng), None),
        (201, None, "a"),
        (202, "", "b"),
    ]
    docs = corpus(spark, rows).withColumns(
        {"lang": F.lit(None).cast("string"), "n_chars": F.length("text")}
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = spark.range(130).selectExpr("id AS doc_id", "int(id < 100) AS quality")
    labels.write.parquet(str(tmp_path / "labels.parquet"))

    results = []
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize_to_parquet(stage(spark, docs, str(tmp_path))).frame
        results.append(records(docs))
        docs = docs.withColumns(
            dict.fromkeys(
                ["row", "score", "size", "n_lines", "token_ids"], F.lit("clash")
            )
        )
    filtered, stripped, deduplicated, mixed, encoded = results

    assert all(tuple(stage_rows[0]) == DOCUMENT_COLUMNS for stage_rows in results[:-1])
    assert {row["doc_id"] for row in filtered} - {201, 202} == {*clean_texts, 200, None}
    assert to_multiset(stripped, "doc_id") == to_multiset(filtered, "doc_id")
    assert (0, clean_texts[0], len(clean_texts[0])) in to_multiset(
        stripped, "doc_id", "text", "n_chars"
    )
    assert to_multiset(stripped, "doc_id") - to_multiset(deduplicated, "doc_id") == {
        (200,): 1,
        (30,): 1,
    }
    assert (
        set(to_multiset(mixed)) <= set(to_multiset(deduplicated))
        and to_multiset(mixed, "doc_id")[0,] == 2
    )
    assert to_multiset(encoded, "doc_id") == to_multiset(mixed, "doc_id") and all(
        row["round_trip_ok"] for row in encoded
    )


def test_pickled_task_code_runs_without_package_installed(tmp_path):
    program = "import pickle, sys; sys.modules['tillstream'] = None; print(pickle.load(sys.stdin.buffer)('a@b.c'))"
    pickled = cloudpickle.dumps(PiiScanner().masked)
    assert (
        subprocess.check_output(
            [sys.executable, "-c", program], input=pickled, cwd=tmp_path
        ).strip()
        == b"<EMAIL>"
    )
