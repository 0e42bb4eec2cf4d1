"""Tests for decoding, validation, pricing and encoding. The malformed payloads are synthetic."""

import json
from datetime import timezone
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import (
    ABSENT,
    as_json,
    at,
    to_multiset,
    make_event,
    frame,
    make_message,
    records,
    make_uuid,
)
from tillstream.functions import rules, wire
from tillstream.operators import decoding, encoding
from tillstream.plans.steps.queries import encode_order_events
from tillstream.schemas import (
    EVENT_COLUMNS,
    EVENT_FIELDS,
    MESSAGE_SCHEMA,
    PENDING_EVENT_SCHEMA,
    build_schema,
)

STORED = None, None
NOT_OBJECT = "not_object", None

# Case name -> (payload, passes the event log filter, is a sale, (rejection reason, field name)).
VALIDATION_CASES = {
    "valid": (make_event(), True, True, STORED),
    "no city": (make_event(city=ABSENT), True, True, STORED),
    "extra key": (
        make_event(coupon={"status": "x", "quantity": 0}),
        True,
        True,
        STORED,
    ),
    "free of charge": (make_event(unit_price=0, line_total=0), True, True, STORED),
    "total does not add up": (make_event(line_total=1), True, True, STORED),
    "upper-case id": (make_event(event_id=make_uuid(1).upper()), True, True, STORED),
    "escaped status": (
        as_json(make_event()).replace("paid", "\\u0070aid").encode(),
        True,
        True,
        STORED,
    ),
    "other status": (make_event(status="created"), True, False, STORED),
    "upper-case status": (make_event(status="PAID"), True, False, STORED),
    "zero quantity": (
        make_event(quantity=0),
        False,
        False,
        ("out_of_range", "quantity"),
    ),
    "quoted quantity": (
        make_event(quantity="3"),
        False,
        False,
        ("bad_value", "quantity"),
    ),
    "negative total": (
        make_event(line_total=-1),
        False,
        False,
        ("out_of_range", "line_total"),
    ),
    "negative price": (
        make_event(unit_price=-1),
        False,
        True,
        ("out_of_range", "unit_price"),
    ),
    "no price": (
        make_event(unit_price=ABSENT),
        False,
        True,
        ("missing_key", "unit_price"),
    ),
    "overflowing price": (
        make_event(unit_price=1e10),
        False,
        True,
        ("bad_value", "unit_price"),
    ),
    "no id": (make_event(event_id=ABSENT), False, False, ("missing_key", "event_id")),
    "short id": (make_event(event_id="abc"), True, True, ("bad_event_id", "event_id")),
    "id with a line end": (
        make_event(event_id=make_uuid(1) + "\n"),
        True,
        True,
        ("bad_event_id", "event_id"),
    ),
    "no order": (make_event(order_id=ABSENT), True, True, ("missing_key", "order_id")),
    "null order": (make_event(order_id=None), True, True, ("bad_value", "order_id")),
    "no time": (
        make_event(event_time=ABSENT),
        True,
        False,
        ("missing_key", "event_time"),
    ),
    "unreadable time": (
        make_event(event_time="soon"),
        True,
        False,
        ("bad_value", "event_time"),
    ),
    "two faults": (
        make_event(order_id=None, status=ABSENT),
        True,
        False,
        ("missing_key", "status"),
    ),
    "empty object": ({}, False, False, ("missing_key", "event_id")),
    "plain text": (b"not json", False, False, NOT_OBJECT),
    "cut off": (as_json(make_event()).encode()[:-1], False, False, NOT_OBJECT),
    "json null": (b"null", False, False, NOT_OBJECT),
    "in an array": ([make_event()], False, False, NOT_OBJECT),
    "in a string": (as_json(make_event()), False, False, NOT_OBJECT),
    "not utf-8": (b"\xc3\x01\xff", False, False, NOT_OBJECT),
    "empty": (b"", False, False, NOT_OBJECT),
    "tombstone": (None, False, False, NOT_OBJECT),
}

# (field name, raw value, expected decoded value)
FIELD_PARSING_CASES = [
    ("unit_price", "12.50", Decimal("12.50")),
    ("unit_price", 1.005, Decimal("1.01")),
    ("unit_price", -1.005, Decimal("-1.01")),
    ("unit_price", 9999999999.995, None),
    ("unit_price", True, None),
    ("line_total", 999999999999.994, Decimal("999999999999.99")),
    ("quantity", 2.0, None),
    ("quantity", 2**31, None),
    ("order_id", 2**63 - 1, 2**63 - 1),
    ("order_id", 2**63, None),
    ("order_id", {"order_id": 4}, None),
    ("city", " Malmö ", " Malmö "),
    ("city", 12, "12"),
    ("city", ["a"], '["a"]'),
    ("event_time", "2024-01-01T13:00:05+03:00", at("10:00:05")),
    ("event_time", "2024-01-01T10:00:05.000001", at("10:00:05.000001")),
    ("event_time", "2024-01-01T10:00:05Z", at("10:00:05")),
    ("event_time", "2024-02-30T10:00:05Z", None),
    ("event_time", 1704103205, at("10:00:05")),
    ("event_time", -1, at("23:59:59", "1969-12-31")),
    ("event_time", 1704103205.5, None),
    ("event_time", 1704103205000, None),
    ("event_time", 18446744073710, None),
]


@pytest.fixture(scope="module")
def verdicts(spark):
    messages_df = frame(
        spark,
        MESSAGE_SCHEMA,
        [
            make_message(case[0], offset)
            for offset, case in enumerate(VALIDATION_CASES.values())
        ],
    )
    log_offsets = to_multiset(
        decoding.decode(messages_df).where(rules.passes_event_log_filter()),
        "kafka_offset",
    )
    sale_offsets = to_multiset(decoding.sales(messages_df), "kafka_offset")
    rejected_rows = decoding.rejected(
        decoding.decode_and_validate(messages_df)
    ).collect()
    errors = {row.kafka_offset: (row.reason, row.field_name) for row in rejected_rows}
    return {
        name: ((n,) in log_offsets, (n,) in sale_offsets, errors.get(n, STORED))
        for n, name in enumerate(VALIDATION_CASES)
    }


@pytest.mark.parametrize("name", VALIDATION_CASES)
def test_each_job_applies_its_own_validation_rules(verdicts, name):
    assert verdicts[name] == VALIDATION_CASES[name][1:]


def test_fields_are_parsed_independently(spark):
    messages = [
        make_message(make_event(**{field: raw_value}), offset)
        for offset, (field, raw_value, _) in enumerate(FIELD_PARSING_CASES)
    ]
    decoded_df = (
        decoding.decode(frame(spark, MESSAGE_SCHEMA, messages))
        .orderBy("kafka_offset")
        .select(*EVENT_FIELDS)
    )
    assert records(decoded_df) == [
        make_event(**{field: value}) for field, _, value in FIELD_PARSING_CASES
    ]


def test_decode_key_returns_null_unless_non_empty_utf8(spark):
    keys_df = frame(spark, "key binary", [(b"17",), (b"",), (None,), (b"\xff",)])
    assert [
        row[0] for row in keys_df.select(wire.decode_key(F.col("key"))).collect()
    ] == ["17", None, None, None]


def test_prices_round_half_away_from_zero_and_overflow_to_null(spark):
    cases = [
        (3, "1.005", "1.01", "3.03"),
        (3, "-1.005", "-1.01", "-3.03"),
        (None, "2", "2.00", None),
        (1, "9999999999.995", None, None),
        (101, "9999999999", "9999999999.00", None),
    ]
    pending_events = [
        make_event(quantity=quantity, unit_price=Decimal(price))
        for quantity, price, _, _ in cases
    ]
    result_df = encoding.with_line_totals(
        frame(spark, PENDING_EVENT_SCHEMA, pending_events)
    ).selectExpr("string(unit_price)", "string(line_total)")
    assert [tuple(row) for row in result_df.collect()] == [case[2:] for case in cases]


def test_encoded_event_includes_all_ten_fields(spark):
    (encoded,) = encoding.encode(
        frame(spark, build_schema(EVENT_COLUMNS), [make_event(city=None)])
    ).collect()
    payload = json.loads(encoded.msg_value, parse_float=Decimal)
    assert encoded.msg_key == b"7"
    assert tuple(payload) == EVENT_FIELDS
    assert payload == make_event(
        city=None, event_time="2024-01-01T10:00:05.123456+00:00"
    )


def _nullable(strategy):
    return st.none() | strategy


EVENT_STRATEGY = st.fixed_dictionaries(
    {
        "event_id": _nullable(st.text()),
        **dict.fromkeys(
            ("order_id", "customer_id", "product_id"),
            _nullable(st.integers(-(2**63), 2**63 - 1)),
        ),
        "quantity": _nullable(st.integers(-(2**31), 2**31 - 1)),
        "unit_price": _nullable(
            st.decimals("-9999999999.99", "9999999999.99", places=2)
        ),
        "line_total": _nullable(
            st.decimals("-999999999999.99", "999999999999.99", places=2)
        ),
        "status": _nullable(st.text()),
        "city": _nullable(st.text()),
        "event_time": _nullable(
            st.datetimes(timezones=st.just(timezone.utc)).filter(
                lambda time: 1 < time.year < 9999
            )
        ),
    }
)


@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(EVENT_STRATEGY, min_size=20, max_size=40))
def test_encode_decode_round_trip(spark, events):
    encoded_df = encoding.encode(frame(spark, build_schema(EVENT_COLUMNS), events))
    decoded_df = decoding.with_event_fields(
        encoded_df, F.col("msg_value").cast("string")
    )
    assert to_multiset(decoded_df, *EVENT_FIELDS) == to_multiset(events, *EVENT_FIELDS)


# Raw payload amount -> expected value, rounded to cents.
AMOUNT_CASES = {
    "1e99999999": None,
    "-1E+999999999": None,
    "1e-99999999": Decimal("0.00"),
    "0e99999999": Decimal("0.00"),
    "125e-1": Decimal("12.50"),
    "1.00499999999999999999999999999999999999999": Decimal("1.00"),
    "1.00500000000000000000001": Decimal("1.01"),
    "-0.00499999999999999999": Decimal("0.00"),
    "9999999999.99499999999999": Decimal("9999999999.99"),
}


@pytest.mark.parametrize("quote", ["", '"'], ids=["bare", "quoted"])
def test_extreme_amounts_decode_without_hanging_or_losing_precision(spark, quote):
    payloads = [
        as_json(make_event(unit_price="?"))
        .replace('"?"', f"{quote}{amount}{quote}")
        .encode()
        for amount in AMOUNT_CASES
    ]
    validated_df = decoding.decode_and_validate(
        frame(
            spark,
            MESSAGE_SCHEMA,
            [make_message(payload, n) for n, payload in enumerate(payloads)],
        )
    )
    assert [
        row.unit_price for row in validated_df.orderBy("kafka_offset").collect()
    ] == list(AMOUNT_CASES.values())
    assert to_multiset(decoding.rejected(validated_df), "reason", "field_name") == {
        ("bad_value", "unit_price"): 2
    }
