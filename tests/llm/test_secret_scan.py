"""Tests for secret scanning. All credentials are synthetic."""

import re
from random import Random

from tests.llm.corpora import corpus, has_native_plan
from tillstream.llm.secret_scan import scan_secrets

# Secret kind -> (pattern, capture group, minimum length of that group).
BASE_RULES = {
    "assign": (
        r"""(?ia)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def base_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in BASE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_base_spans_match_reference_regexes(spark, any_size):
    rng = Random(0)
    fragments = [
        *"=: '\"\né😀",
        "token:",
        "ApiKey=",
        "toKen=",
        "secret",
        "AKIA",
        "ABCD1234",
        "0123456789ab",
        "abcdef",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(1500)]
    texts += [None, "token:token:abcdefg", "😀 passwd=abcdef " * 20_000]

    result_df = scan_secrets(corpus(spark, enumerate(texts)))
    spans = {
        row.doc_id: [span[:3] for span in row.spans if span.base]
        for row in result_df.collect()
    }
    assert spans == dict(enumerate(map(base_spans, texts)))
    assert {
        span[0] for doc_spans in spans.values() for span in doc_spans
    } == BASE_RULES.keys()
    assert has_native_plan(result_df)


def test_owner_count_distinguishes_examples_from_live_credentials(spark):
    example_token = "ghp_" + "aB3" * 12
    live_token = "ghp_" + "Zy9" * 12
    rows = [
        (doc_id, f"{example_token} secret=fromTheManual1", owner)
        for doc_id, owner in enumerate(["a", "b", None])
    ]
    rows += [(doc_id, live_token, "a") for doc_id in range(10, 40)]
    rows += [(None, "password: changeme", "a")] * 2
    rows += [(50, "postgres://app:k9Qw2mZx@db and Bearer q8Lm2Vx7Tz4Kp9Wd3Rn6Ys", "b")]

    results = scan_secrets(corpus(spark, rows)).collect()
    verdicts = {
        row.doc_id: [(s.kind, s.repositories, s.owners, s.verdict) for s in row.spans]
        for row in results
    }
    assert len(results) == len(rows)
    assert verdicts[0] == [("assign", 3, 3, "example")]
    assert verdicts[10] == [("vendor", 30, 1, "live")]
    assert verdicts[None] == [("assign", 1, 1, "placeholder")]
    assert verdicts[50] == [("url_password", 1, 1, "live"), ("bearer", 1, 1, "live")]
