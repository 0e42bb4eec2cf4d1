from collections import defaultdict
from hashlib import sha256

import pytest

from tests.llm.corpora import ascii_lower, corpus, has_native_plan
from tests.support import to_multiset
from tillstream.llm.exact_dedup import (
    drop_exact_duplicates,
    exact_duplicates,
    find_heavy_hitters,
)
from tillstream.workspace import compute_stats

TEXTS = [
    None,
    "",
    "Été",
    "ÉTé",
    "été",
    "K",
    "K",
    "k ",
    "x" * 300_000,
    "X" * 300_000,
    *["Hot", "hOT"] * 20,
    *"abc",
]


@pytest.mark.parametrize("counters", [2, 8192])
def test_duplicate_groups_match_reference(spark, counters):
    groups = defaultdict(list)
    for doc_id, text in enumerate(TEXTS):
        groups[sha256(ascii_lower(text).encode()).hexdigest()].append(doc_id)
    expected = [
        (member_id, max(ids), len(ids), member_id == max(ids), digest)
        for digest, ids in groups.items()
        for member_id in ids
    ]

    result_df = exact_duplicates(corpus(spark, enumerate(TEXTS)), counters)
    assert sorted(to_multiset(result_df).elements()) == sorted(expected)
    assert has_native_plan(result_df)


def test_only_verified_heavy_hitters_are_broadcast(spark):
    digests = spark.range(0, 3000, 1, 5).selectExpr(
        "id AS row_key", "binary(string(IF(id % 3 = 0, 0, id))) AS digest"
    )
    assert to_multiset(find_heavy_hitters(compute_stats(digests), counters=10)) == {
        (b"0", 2997, 1000): 1
    }


def test_prefers_non_null_ids_and_removes_duplicate_rows(spark, any_size):
    docs = corpus(
        spark,
        [(1, "a"), (1, "a"), (None, "A"), (None, "b"), (2, "c"), (2, "d"), (0, "a")],
    )
    assert to_multiset(exact_duplicates(docs, counters=2).drop("text_sha256")) == {
        (1, 1, 4, True): 2,
        (None, 1, 4, False): 1,
        (0, 1, 4, False): 1,
        (None, None, 1, True): 1,
        (2, 2, 1, True): 2,
    }
    deduped_df = drop_exact_duplicates(docs, counters=2)
    assert deduped_df.columns == docs.columns
    assert to_multiset(deduped_df, "doc_id", "text") == dict.fromkeys(
        [(1, "a"), (None, "b"), (2, "c"), (2, "d")], 1
    )
