"""Run the pipeline end to end: publish events, then load all three tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillstream.deployment import LOADING_STREAMS, STORED_TABLES, Deployment
from tillstream.jobs.publishing import publish_pending
from tillstream.reports.stored import load_totals
from tillstream.streaming.runner import BACKLOG_TRIGGER
from tillstream.tables.specs import QUARANTINE


def publish_and_load(pending_df: DataFrame, deployment: Deployment) -> DataFrame:
    """Publish pending events, then process the backlog with the three loading jobs, each with its own checkpoint.

    ``deployment`` provides the topic, the table store and the checkpoint root. Missing tables are
    created. Returns a single row of totals computed from the written data.
    """
    publish_pending(pending_df, deployment.topic)
    deployment.run(*LOADING_STREAMS, trigger=BACKLOG_TRIGGER)
    table_dfs = (deployment.table(spec).read() for spec in (QUARANTINE, *STORED_TABLES))
    return load_totals(deployment.topic.read(), *table_dfs)
