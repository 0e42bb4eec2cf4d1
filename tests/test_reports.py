"""Edge-case tests for the reports. All test data is synthetic."""

from datetime import date
from decimal import Decimal

from tests.support import at, to_multiset, make_event, frame, make_message, stored
from tillstream.reports import consumers, gaps, lateness, orders, products
from tillstream.reports.stored import city_spellings
from tillstream.schemas import MESSAGE_SCHEMA
from tillstream.tables.specs import EVENT_LOG, OFFSET_COMMITS


def events(spark, *overrides):
    return frame(
        spark,
        EVENT_LOG.schema,
        [stored(index, index, **fields) for index, fields in enumerate(overrides)],
    )


def test_city_spellings_normalize_case_padding_and_unicode_but_not_accents(spark):
    canonical = "Königstraße"
    variants = [canonical, canonical, "KÖNIGSTRASSE", f" {canonical} ", "Königstraße"]
    log_df = events(
        spark, *({"city": city} for city in [*variants, "Konigstrasse", " ", None])
    )
    actual = {row.city: row.usual_city for row in city_spellings(log_df).collect()}
    assert actual == dict.fromkeys(variants, canonical) | {
        "Konigstrasse": "Konigstrasse"
    }


def test_offset_gaps_at_bitmap_word_boundaries_and_max_long(spark):
    def make_events_at_offsets(*offsets):
        return events(spark, *({"kafka_offset": offset} for offset in offsets))

    raw_df = make_events_at_offsets(62, 63, 64, 127, 129, 2**63 - 1)
    log_df = make_events_at_offsets(126, 127, 128)
    assert set(
        to_multiset(
            gaps.offset_gaps(raw_df, log_df), "gap_start", "gap_end", "in_other_table"
        )
    ) == {
        (65, 126, 1),
        (128, 128, 1),
        (130, 2**63 - 2, 0),
    }


def test_pause_requires_commit_gap_above_threshold_across_all_partitions(spark):
    times = ["10:00:00", "10:20:00", "10:50:00", "11:20:00.000001"]
    commits = [
        ("audit", "order-events", index % 2, 5, at(time))
        for index, time in enumerate(times)
    ]
    pauses_df = consumers.consumer_pauses(
        frame(spark, OFFSET_COMMITS.schema, commits * 2)
    )
    assert to_multiset(pauses_df) == {
        ("audit", at("10:50:00"), at("11:20:00.000001"), 1800): 1
    }


def test_out_of_order_events_are_detected_per_order_and_partition(spark):
    rows = [
        (7, 0, "10:05:00"),
        (7, 0, "10:01:00"),
        (7, 0, "10:02:00"),
        (7, 0, "10:05:00"),
        (8, 0, "10:00:00"),
    ]
    messages = [
        make_message(
            make_event(offset, order_id=order_id, event_time=at(time)),
            offset,
            partition,
        )
        for offset, (order_id, partition, time) in enumerate(
            [*rows, (7, 1, "10:00:00")]
        )
    ]
    result_df = lateness.out_of_order_events(frame(spark, MESSAGE_SCHEMA, messages * 2))
    assert to_multiset(result_df, "kafka_offset", "newest_before") == {
        (1, at("10:05:00")): 1,
        (2, at("10:05:00")): 1,
    }


def test_price_history_spans_days_without_sales_and_ignores_single_outliers(spark):
    prices_by_day = {1: [10], 2: [10, 10, 1], 5: [12, 14], 6: [12], 9: [10]}
    rows = [
        {"event_time": at("12:00:00", f"2024-01-0{day}"), "unit_price": Decimal(price)}
        for day, prices in prices_by_day.items()
        for price in prices
    ]
    assert set(
        to_multiset(
            products.price_history(events(spark, *rows)),
            "unit_price",
            "valid_from",
            "valid_to",
        )
    ) == {
        (10, date(2024, 1, 1), date(2024, 1, 5)),
        (12, date(2024, 1, 5), date(2024, 1, 9)),
        (10, date(2024, 1, 9), None),
    }


def test_funnel_counts_only_steps_completed_in_sequence(spark):
    status_histories = [
        ["created", "paid", "shipped", "delivered"],
        ["created", "shipped", "paid", "delivered", "shipped"],
        ["cancelled", "paid", "created", "shipped"],
    ]
    rows = [
        {"order_id": order_id, "status": status, "event_time": at(f"10:0{minute}:00")}
        for order_id, statuses in enumerate(status_histories)
        for minute, status in enumerate(statuses)
    ]
    assert to_multiset(orders.funnel(events(spark, *rows))) == {
        (date(2024, 1, 1), 3, 2, 2, 1, 0): 1
    }


def test_stopped_consumer_group_has_open_ended_pause(spark):
    times = [("stopped", "20:20:00"), ("running", "20:50:00"), ("running", "21:20:00")]
    commits_df = frame(
        spark,
        OFFSET_COMMITS.schema,
        [(group, "t", 0, 1, at(time)) for group, time in times],
    )
    assert to_multiset(consumers.consumer_pauses(commits_df)) == {
        ("stopped", at("20:20:00"), None, 3600): 1
    }


def test_future_dated_sale_endangers_mart_only_if_watermark_closes_send_time_window(
    spark,
):
    times = ("10:02:11", "10:02:59.999999", "10:03:00")
    messages = [
        make_message(make_event(event_time=at(time)), offset, sent=at("10:00:10"))
        for offset, time in enumerate(times)
    ]
    flagged_df = lateness.future_dated_events(frame(spark, MESSAGE_SCHEMA, messages))
    assert sorted(to_multiset(flagged_df, "kafka_offset", "endangers_mart")) == [
        (0, False),
        (1, False),
        (2, True),
    ]


def test_replay_offsets_cover_hours_with_sales_only_in_other_partitions(spark):
    sales = [(0, 1, "10:05:00"), (0, 2, "12:05:00"), (1, 7, "11:05:00")]
    messages = [
        make_message(make_event(event_time=at(time)), offset, partition)
        for partition, offset, time in sales
    ]
    actual = to_multiset(
        consumers.replay_offsets(frame(spark, MESSAGE_SCHEMA, messages)),
        "kafka_partition",
        "hour_start",
        "next_offset",
    )
    expected = [(0, 10, 1), (0, 11, 2), (0, 12, 2), (1, 10, 7), (1, 11, 7)]
    assert [
        (partition, hour.hour, offset) for partition, hour, offset in sorted(actual)
    ] == expected
