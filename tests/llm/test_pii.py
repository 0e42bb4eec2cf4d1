"""Tests for PII detection and masking. All addresses, numbers and logins are synthetic."""

import re
import time
from random import Random

import pytest

from tests.llm.corpora import corpus
from tests.support import to_multiset
from tillstream.llm.pii import PiiScanner, find_personal_data, mask_personal_data

FINDER = PiiScanner()


def digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    doubled = "".join(
        str(digit * (1 + index % 2))
        for index, digit in enumerate(reversed(digits(value)))
    )
    return 12 <= len(digits(value)) <= 19 and sum(digits(doubled)) % 10 == 0


BASE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(digits(value)) <= 15,
    ),
}


def test_base_spans_match_reference_regexes():
    rng, kinds_seen = Random(0), set()
    fragments = [*"@@...+-- ()0019aZé%\n😀", "255.", "256", "1.2.", "x.org"]
    fragments += ["4111 1111 1111 1111", "+1 555 ", "0000", "tel:"]
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randint(0, 25)))
        expected = [
            (kind, *match.span(), True)
            for kind, (pattern, is_valid) in BASE_RULES.items()
            for match in re.finditer(pattern, text)
            if is_valid(match[0])
        ]
        assert [span for span in FINDER.spans(text) if span[3]] == sorted(
            expected, key=lambda span: span[1]
        ), text
        kinds_seen.update(span[0] for span in expected)
    assert kinds_seen == BASE_RULES.keys()


@pytest.mark.parametrize(
    "text, masked",
    [
        ("write to jo.b [at] example (dot) org now", "write to <MASKED_EMAIL> now"),
        ("from 2001:db8::8a2e:370 on", "from <IPV6> on"),
        ("ftp://jo:open-sesame@host/x", "ftp://<URL_LOGIN>@host/x"),
        ("Phone: (030) 555 0100.", "Phone: <LOCAL_PHONE>."),
        ("IBAN DE89 3704 0044 0532 0130 00 thanks", "IBAN <IBAN> thanks"),
        ("account no. 12345678", "account no. <ACCOUNT>"),
        ("my SSN is 078-05-1120", "my SSN is <SSN>"),
        ("Passport number: X1234567", "Passport number: <PASSPORT>"),
        ("Address: 12 Old Mill Road, Oslo", "Address: <STREET_ADDRESS>, Oslo"),
        ("a@10.0.0.1 b", "<EMAIL> b"),
    ],
)
def test_masks_pii_detected_by_context_or_format(text, masked):
    assert FINDER.masked(text) == masked


@pytest.mark.parametrize(
    "text",
    [
        "at 10:30:15",
        "a[1::2]",
        "std::face",
        "hotel 5550100",
        "IBAN DE88370400440532013000",
        "https://x.org/@a",
    ],
)
def test_no_false_positives_on_near_matches(text):
    assert FINDER.spans(text) == []


@pytest.mark.parametrize(
    "unit", ["a", "1", "1.", "a@", "+1", ":a", "://", "1 ", "tel ", "a(at)"]
)
def test_scans_repetitive_input_in_linear_time(unit):
    start_time = time.process_time()
    FINDER.spans(unit * 100_000 + ".1.1.1@b")
    assert time.process_time() - start_time < 5


def test_returns_spans_per_row_and_masking_preserves_other_columns(spark):
    docs = corpus(
        spark,
        [
            (None, None),
            (1, ""),
            (2, "😀 a@b.c"),
            (2, "😀 a@b.c"),
            (3, "x " * 800_000 + "1.2.3.4"),
        ],
    )
    rows = find_personal_data(docs).orderBy("doc_id").collect()
    actual = [(row.doc_id, [span[:3] for span in row.spans]) for row in rows]
    assert actual == [
        (None, []),
        (1, []),
        *[(2, [("email", 2, 7)])] * 2,
        (3, [("ip", 1_600_000, 1_600_007)]),
    ]

    masked_df = mask_personal_data(docs.where("doc_id = 2"))
    assert masked_df.columns == docs.columns and to_multiset(
        masked_df, "text", "spans"
    ) == {("😀 <EMAIL>", "clash"): 2}
