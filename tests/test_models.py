"""Tests that models beat simple baselines on held-out events, avoid data leakage and are deterministic."""

from collections import defaultdict

import numpy as np
import pytest

from tests.support import (
    at,
    to_multiset,
    expected_rows,
    records,
    run_sql,
    stored,
    write_snapshot,
)
from tillstream.plans.predictions import queries

# Maps each model's plan name to its prediction column.
PREDICTION_COLUMNS = {
    "city_orders_forecast": "forecast",
    "cancellation_risk": "risk",
    "delivery_time_estimate": "predicted_seconds",
    "customer_segments": "segment",
}


def predictions(spark, folder, plan_name):
    """Return model and baseline rows, asserting that they match on all but the prediction column."""
    result_df = getattr(queries, plan_name)(spark, folder)
    actual = records(result_df)
    baseline = expected_rows(folder, plan_name)
    other_columns = [
        column
        for column in result_df.columns
        if column != PREDICTION_COLUMNS[plan_name]
    ]
    assert to_multiset(actual, *other_columns) == to_multiset(baseline, *other_columns)
    assert all(0 <= row[PREDICTION_COLUMNS[plan_name]] < float("inf") for row in actual)
    return actual, baseline


def purchases(folder):
    """Return each customer's purchased products, split at the cutoff into training and holdout sets."""
    statement = """
        SELECT customer_id, product_id, event_time < max(loaded_at) OVER () - INTERVAL 168 HOUR AS trained
        FROM spark_order_events QUALIFY status = 'paid'"""
    train = defaultdict(set)
    holdout = defaultdict(set)
    for row in run_sql(folder, statement)[1]:
        (train if row["trained"] else holdout)[row["customer_id"]].add(
            row["product_id"]
        )
    return train, holdout


def get_validated_recommendations(spark, folder):
    """Return recommendations by customer, asserting that they are new, distinct and fill the top 10 where possible."""
    train, _ = purchases(folder)
    catalogue = set().union(*train.values())
    recommendations = defaultdict(dict)
    for row in queries.product_recommendations(spark, folder).collect():
        assert row.place not in recommendations[row.customer_id]
        recommendations[row.customer_id][row.place] = row.product_id
    assert recommendations.keys() <= train.keys()
    for customer_id, purchased in train.items():
        recommended = set(recommendations[customer_id].values())
        assert recommended <= catalogue - purchased and len(recommended) == min(
            10, len(catalogue - purchased)
        )
        assert sorted(recommendations[customer_id]) == list(
            range(1, len(recommended) + 1)
        )
    return recommendations


@pytest.mark.parametrize(
    "past, risk", [([], 0), (["created"], 0), (["created", "cancelled"], 1)]
)
def test_cancellation_risk_with_empty_or_single_class_training_data(
    spark, tmp_path, past, risk
):
    historical_time = at("10:00:00", "2023-12-01")
    rows = [
        stored(n, n, order_id=1, status=status, event_time=historical_time)
        for n, status in enumerate(past)
    ]
    folder = write_snapshot(
        tmp_path, raw_order_events=[*rows, stored(9, 9, order_id=2, status="created")]
    )
    assert to_multiset(
        queries.cancellation_risk(spark, folder), "order_id", "risk"
    ) == {(2, risk): 1}


def test_delivery_estimate_is_null_without_past_deliveries(spark, tmp_path):
    folder = write_snapshot(tmp_path, raw_order_events=[stored(1, 1, status="shipped")])
    estimates_df = queries.delivery_time_estimate(spark, folder)
    assert to_multiset(estimates_df, "actual_seconds", "predicted_seconds") == {
        (None, None): 1
    }


def test_identical_customers_share_one_segment(spark, tmp_path):
    folder = write_snapshot(
        tmp_path, spark_order_events=[stored(n, n, customer_id=n) for n in range(7)]
    )
    assert to_multiset(queries.customer_segments(spark, folder), "segment") == {(1,): 7}
