"""Synthetic test tables for a small shop, with a high rate of edge cases.

The data is skewed: one order and customer account for a third of the events. Coarse timestamps produce ties and
exact boundary values. Some predate 1970, ids and Kafka positions collide, and payloads are deliberately corrupted.
"""

import random
from datetime import timedelta
from decimal import Decimal

from tests.support import ABSENT, as_json, at, make_event, make_message, make_uuid
from tillstream.functions.lifecycle import STATUSES
from tillstream.schemas import EVENT_FIELDS, POSITION_KEY

# The topic's three hours of data cross midnight on the day daylight saving time began in North America.
BASE_TIME = at("22:00:00", "2024-03-10")
MINUTE = timedelta(minutes=1)

PARTITION_START_OFFSETS = {
    ("order-events", 0): 0,
    ("order-events", 1): 2**32 - 70,
    ("order-events", 5): 60,
    ("Orders-old", 0): 0,
}
CITIES = [
    "Oslo",
    "Oslo",
    "OSLO",
    " Oslo ",
    "Malmö",
    "Malmö",
    'A "B", \\C',
    "",
    "  ",
    "\t",
    None,
    None,
]
EDGE_CASE_VALUES = {
    "event_id": [None, ABSENT, "abc", 17, make_uuid(1) + "\n"],
    "order_id": [None, ABSENT, "12", "-12", 1.5, 2**63],
    "customer_id": [None, "007", True],
    "product_id": [None, ABSENT, "3", [3]],
    "quantity": [0, -1, "2", 2.5, 2**31, ABSENT],
    "unit_price": [-1, None, "n/a", "12.345", 1e10, ABSENT],
    "line_total": [-0.01, 0, "7.005", ABSENT],
    "status": [None, ABSENT, 5],
    "city": [ABSENT, 12, False],
    "event_time": [
        None,
        ABSENT,
        "soon",
        1710109800,
        1710109800000,
        "2024-03-11T04:00:05+05:30",
        "2024-03-10T22:30:05",
    ],
    "coupon": [{"status": "paid", "event_time": 1710109800000}, ["x"], None, True],
    "Status": ["paid"],
}


def _random_event(rng, event_number, event_time, order_id):
    order_id = 1 if rng.random() < 1 / 3 else order_id
    quantity = rng.randint(1, 2)
    price = Decimal(
        rng.choice(["10", "10", "10", "10", "5", "4.99", "20", "20.01", "0"])
    )
    if rng.random() < 0.03:
        event_time = (
            at("00:00:00", "1970-01-01")
            + rng.choice([-400_000, -10.5, -1, 0, 0.5]) * MINUTE
        )
    return make_event(
        event_number,
        order_id=order_id,
        customer_id=order_id % 40 if rng.random() < 0.95 else rng.randint(-2, 60),
        product_id=int(rng.paretovariate(0.8)) % 50,
        quantity=quantity,
        unit_price=price,
        line_total=quantity * price + (rng.random() < 0.03),
        status=rng.choice(
            [*STATUSES, *STATUSES, "created", *["paid"] * 5, "PAID", "paid ", ""]
        ),
        city=rng.choice(CITIES) if order_id > 1 else rng.choice([None, "Oslo"]),
        event_time=event_time + timedelta(microseconds=rng.choice([0, 0, 0, 1, -1])),
    )


def _random_payload(rng, event):
    random_value = rng.random()
    if random_value < 0.2:
        field = rng.choice(list(EDGE_CASE_VALUES))
        return make_event(**event | {field: rng.choice(EDGE_CASE_VALUES[field])})
    if random_value < 0.3:
        text = as_json(event)
        escaped = text.replace('"paid"', '"p\\u0061id"').encode()
        wrapped = [[event], [event | {"quantity": "1"}], [event] * 2, [text], text]
        return rng.choice(
            [
                *wrapped,
                escaped,
                escaped,
                text[:-9].encode(),
                None,
                b"",
                b"{}",
                b"null",
                b"\xc3\x01",
            ]
        )
    return (
        event | {"event_id": event["event_id"].upper()} if random_value < 0.4 else event
    )


def _generate_order_messages(rng):
    offsets = dict(PARTITION_START_OFFSETS)
    messages = []
    for step in range(600):
        sent_at = BASE_TIME + step * 18 * timedelta(seconds=1)
        event_time = (
            sent_at.replace(second=0)
            - rng.choice([0, 0, 0, 0, 1, 2, 3, 15, 30, 70]) * MINUTE
        )
        event = _random_event(
            rng,
            rng.randint(500, 1400),
            event_time,
            80 + step // 12 + rng.randint(0, 12),
        )
        topic, partition = topic_partition = rng.choice(list(PARTITION_START_OFFSETS))
        offsets[topic_partition] += rng.choice([1, 1, 1, 2])
        key = rng.choice(
            [str(event["order_id"]).encode()] * 12 + [None, b"", b"01", b"\xff"]
        )
        message = make_message(
            _random_payload(rng, event),
            offsets[topic_partition] + 200,
            partition,
            sent_at,
            key,
            topic,
        )
        messages += [message] * rng.choice([1] * 20 + [2, 5])
    rng.shuffle(messages)
    return messages + _generate_payment_burst(offsets["order-events", 0] + 300)


def _generate_kiosk_messages(rng):
    """Generate messages with clock skew: some are timestamped early by exactly a minute, just over, or an hour."""
    clock_skews = [timedelta(0)] * 12 + [
        MINUTE,
        MINUTE + timedelta(microseconds=1),
        60 * MINUTE,
    ]
    messages = _generate_order_messages(rng)
    skew_by_offset = {
        offset: rng.choice(clock_skews)
        for offset in sorted({row["msg_offset"] for row in messages})
    }
    return [
        row
        | {"msg_timestamp": row["msg_timestamp"] - skew_by_offset[row["msg_offset"]]}
        for row in messages
    ]


def _generate_payment_burst(first_offset):
    """Generate the hot-key customer's payments for sixty orders within two hours, with some paid twice."""
    rng, messages = random.Random(0), []
    for i in range(80):
        event_time = (
            BASE_TIME
            + rng.randint(0, 120) * MINUTE
            + timedelta(microseconds=rng.choice([0, 0, 1]))
        )
        payment = make_event(
            2000 + i, order_id=300 + i % 60, customer_id=1, event_time=event_time
        )
        messages.append(
            make_message(
                payment,
                first_offset + i,
                sent=event_time + timedelta(milliseconds=i + 1),
            )
        )
    return messages


def _generate_stored_events(rng):
    """Generate two mostly matching tables, each with unique event ids and unique Kafka positions."""

    def random_position():
        (topic, partition), start_offset = rng.choice(
            list(PARTITION_START_OFFSETS.items())
        )
        return dict(
            zip(
                POSITION_KEY,
                (
                    topic,
                    partition,
                    start_offset + rng.randint(0, 230) + 5000 * (rng.random() < 0.01),
                ),
            )
        )

    tables = {}, {}
    for event_number in range(1, 700):
        order_id = rng.randint(2, 90)
        event_time = (
            BASE_TIME
            - timedelta(days=(90 - order_id) // 4)
            - rng.choice([0, 2, 4, 30, 90, 24 * 60, -115]) * MINUTE
        )
        if event_number % 8:
            original = (
                _random_event(rng, event_number, event_time, order_id)
                | random_position()
            )
        else:
            duplicate_time = (
                original["event_time"] + rng.choice([0, 1, 2, 2.001]) * MINUTE
            )
            original = (
                original
                | random_position()
                | {"event_id": make_uuid(event_number), "event_time": duplicate_time}
            )
        for table in tables:
            overrides = rng.choice(
                [{}] * 6
                + [random_position(), random_position(), {"city": None, "quantity": 9}]
            )
            loaded_at = min(
                event_time + rng.choice([0, 1, 2, 2, 3, -2, -3]) * MINUTE, BASE_TIME
            )
            timestamps = {
                "received_at": loaded_at,
                "loaded_at": loaded_at,
                "kafka_timestamp": rng.choice([event_time, None]),
            }
            row = (
                original
                | overrides
                | timestamps
                | {"id": 3 * event_number, "spark_batch_id": event_number % 3}
            )
            if rng.random() < 0.9:
                table.setdefault(tuple(row[name] for name in POSITION_KEY), row)
    return [list(table.values()) for table in tables]


def _generate_mart_rows(rng):
    window_bounds = [
        (minute, minute + 1) for minute in range(-30, 10) if rng.random() < 0.8
    ] + [(9, 14), (-2, 0)]
    return [
        (
            BASE_TIME + start * MINUTE,
            BASE_TIME + end * MINUTE,
            1,
            rng.randint(1, 2),
            Decimal(10),
            4,
            BASE_TIME,
        )
        for start, end in window_bounds
    ]


def _pending(rng):
    prices = ["1.005", "-1.005", "0.0049", "9999999999.995", "9999999999.9949", "19.99"]
    pending_events = []
    for step in range(80):
        row = _random_event(
            rng, rng.randint(1, 70), BASE_TIME + step * MINUTE / 4, step // 3
        )
        row["unit_price"] = Decimal(rng.choice(prices))
        if rng.random() < 0.3:
            row |= rng.choice(
                [
                    {rng.choice(EVENT_FIELDS): None},
                    {"quantity": 2**31 - 1},
                    {"event_id": "abc"},
                ]
            )
        pending_events += [row] * rng.choice([1, 1, 1, 2])
    return pending_events
