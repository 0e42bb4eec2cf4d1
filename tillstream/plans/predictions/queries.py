"""Queries that run the models against a snapshot. Each model is saved to a table and read back for prediction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.lifecycle import has_status
from tillstream.models import (
    cancellation,
    delivery,
    forecast,
    recommendations,
    segments,
)
from tillstream.models.holdout import cutoff_before_last_load
from tillstream.sources.snapshot import Snapshot
from tillstream.tables import TableSpec


def city_orders_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the last full day's paid orders from the preceding four weeks and compare with actuals.

    Returns one row per known city and hour. The forecast day is held out from training, so the comparison
    shows how reliable the method is for planning.
    """
    snapshot = Snapshot(spark, data_dir)
    return _save_and_read(
        snapshot, forecast.CITY_FORECASTS, forecast.forecast_last_full_day(snapshot.raw)
    )


def cancellation_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the last week's orders for cancellation risk using a model trained on earlier orders.

    Returns one row per order, with a risk score from 0 to 1 and the actual outcome. The features are the
    amount, hour and city at creation, so the score is available before the order is packed.
    """
    snapshot = Snapshot(spark, data_dir)
    cutoff = cutoff_before_last_load(snapshot.raw, "received_at")
    scorecard = _save_and_read(
        snapshot,
        cancellation.SCORECARD,
        cancellation.train_scorecard(snapshot.raw, cutoff),
    )
    return cancellation.score_new_orders(snapshot.raw, cutoff, scorecard)


def delivery_time_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict delivery times for the last week's shipments using a model trained on earlier deliveries.

    Returns one row per shipped order, for giving customers an ETA. ``actual_seconds`` is included for
    evaluation and is null while the order is in transit.
    """
    snapshot = Snapshot(spark, data_dir)
    cutoff = cutoff_before_last_load(snapshot.raw, "received_at")
    shipments = delivery.build_shipments(snapshot.raw)
    model = _save_and_read(
        snapshot,
        delivery.DELIVERY_MODEL,
        delivery.train_delivery_model(shipments, cutoff),
    )
    return delivery.predict_deliveries(shipments, cutoff, model)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign paying customers to five segments by recency, frequency and monetary value (RFM).

    Returns one row per customer, for targeting similar customers together. Segment 1 has the highest spend,
    and assignments are deterministic across runs.
    """
    snapshot = Snapshot(spark, data_dir)
    features = segments.compute_rfm_features(snapshot.log)
    return segments.assign_segments(
        features,
        _save_and_read(
            snapshot, segments.SEGMENT_MODEL, segments.train_segments(features)
        ),
    )


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new products to each customer based on similar customers' purchases.

    Returns one row per customer and rank, with the best match ranked first. The last week's payments are
    held out from training for evaluation.
    """
    snapshot = Snapshot(spark, data_dir)
    cutoff = cutoff_before_last_load(snapshot.log, "loaded_at")
    payments = snapshot.log.where(has_status("paid") & (F.col("event_time") < cutoff))
    return _save_and_read(
        snapshot,
        recommendations.RECOMMENDATIONS,
        recommendations.recommend_products(payments),
    )


def _save_and_read(snapshot: Snapshot, spec: TableSpec, df: DataFrame) -> DataFrame:
    table = snapshot.new_table(spec)
    table.replace(df)
    return table.read()
