from collections import Counter
from random import Random

import pytest

from tests.llm.corpora import ascii_lower, corpus, has_native_plan, get_physical_plan
from tests.support import to_multiset
from tillstream.llm.line_dedup import LineIndex, drop_common_lines, line_hashes


def reference_line_dedup(rows, min_documents):
    def normalize_line(line):
        return ascii_lower(line.strip(" \t\n\v\f\r"))

    doc_lines = [(doc_id, (text or "").split("\n")) for doc_id, text in rows]
    doc_frequency = Counter(
        key for _, lines in doc_lines for key in set(map(normalize_line, lines)) if key
    )
    for doc_id, lines in doc_lines:
        retained_lines = [
            line
            for line in lines
            if doc_frequency[normalize_line(line)] < min_documents
        ]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def test_drop_common_lines_matches_reference(spark, any_size):
    rng = Random(0)
    lines = [
        "",
        " \t",
        "Menu",
        " mENU\r",
        " menu",
        "É",
        "é",
        *(f"line {number}" for number in range(60)),
    ]
    rows = [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randint(0, 8))))
        for doc_id in range(60)
    ]
    rows += [
        (None, None),
        (None, "Menu\nown"),
        (7, "menu"),
        *[(70, "twice\nMenu\n")] * 2,
    ]
    rows += [(71, "alone\nmenu\n" * 20_000)]

    result_df = drop_common_lines(corpus(spark, rows), min_documents=4)
    assert to_multiset(result_df, "doc_id", "text", "n_lines", "n_dropped") == Counter(
        reference_line_dedup(rows, 4)
    )
    assert to_multiset(result_df, "lines", "dropped") == {("clash", "clash"): len(rows)}
    assert has_native_plan(result_df)


def test_index_counts_across_batches_compactions_replays_and_restarts(spark, tmp_path):
    def make_batch(batch_id):
        return line_hashes(
            corpus(
                spark,
                [(batch_id, f"everywhere\nnearly {batch_id > 0}\nonly {batch_id}")],
            )
        )

    for batch_id in (0, 1, 1, 2, 3, 0, 4):
        index = LineIndex(spark, str(tmp_path), min_documents=5, runs_per_level=2)
        index.add(make_batch(batch_id), batch_id)
    assert [(run.first, run.last, run.level) for run in index.runs] == [
        (0, 3, 2),
        (4, 4, 0),
    ]

    docs = corpus(spark, [(9, "everywhere\nnearly True")])
    assert to_multiset(index.strip(docs, line_hashes(docs)), "text") == {
        ("nearly True",): 1
    }
    assert "Exchange" not in get_physical_plan(index.common_lines())
    assert not spark.catalog.listTables(pattern="line_run*")
    with pytest.raises(ValueError, match="not counted as far"):
        LineIndex(spark, str(tmp_path), min_documents=6)


def test_already_common_line_is_not_stored_again(spark, tmp_path):
    index = LineIndex(spark, str(tmp_path), min_documents=2, runs_per_level=3)
    for batch_id in range(2):
        index.add(
            line_hashes(corpus(spark, [(1, "common"), (2, f"common\nnew {batch_id}")])),
            batch_id,
        )
    assert (
        spark.read.parquet(str(tmp_path / "data" / index.runs[1].folder)).count() == 1
    )
