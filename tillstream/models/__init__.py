"""Predictive models trained on stored events.

Models are fitted with Spark aggregations over integers and decimals. These sums are independent of
row order, so results are deterministic across reruns, clusters and task retries. ``pyspark.ml``
estimators cannot guarantee this because they sum floating-point values in task completion order.
"""
