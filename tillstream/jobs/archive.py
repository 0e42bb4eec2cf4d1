"""Archive the event log as plain Parquet under ``days``, partitioned by event date.

Each run writes to a staging folder and validates it, so a failed or incomplete write leaves the
archive unchanged. It then commits only the new or changed partitions. The archive may hold the
only remaining copy of its rows, so replaced partitions are backed up under ``superseded``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstream.files import HadoopFileSystem, FolderAllocator
from tillstream.functions import metrics, utc
from tillstream.schemas import DATE, TIMESTAMP, LONG, TOTAL_AMOUNT, build_schema
from tillstream.tables import TableSpec, open_table
from tillstream.tables.specs import EVENT_LOG
from tillstream.workspace import materialize

MANIFEST = TableSpec(
    "manifest",
    build_schema(
        {
            "event_date": DATE,
            "row_count": LONG,
            "late_rows": LONG,
            "null_cities": LONG,
            "amount": TOTAL_AMOUNT,
            "first_time": TIMESTAMP,
            "last_time": TIMESTAMP,
        }
    ),
    key=("event_date",),
)

_ARCHIVE_SCHEMA = StructType([*EVENT_LOG.schema, *build_schema({"event_date": DATE})])


def archive_by_day(log_df: DataFrame, folder: str) -> DataFrame:
    """Archive every date in ``log_df`` and return the manifest. Other archived dates are unchanged."""
    spark = log_df.sparkSession
    staging = FolderAllocator(spark, f"{folder}/staging")
    run_id = staging.new_name()
    staging_path = f"{folder}/staging/{run_id}"
    try:
        # Rebalance to avoid small files while still splitting skewed dates across tasks.
        dated_df = log_df.withColumn("event_date", utc.to_utc_date("event_time")).hint(
            "rebalance", "event_date"
        )
        dated_df.write.partitionBy("event_date").parquet(staging_path)
        staged_df = spark.read.schema(_ARCHIVE_SCHEMA).parquet(staging_path)
        entries = materialize(
            _build_manifest_entries(staged_df),
            archived=metrics.coalesce_zero(F.sum("row_count")),
        )
        archived_count = entries.figures["archived"]
        expected_count = log_df.count()
        if archived_count != expected_count:
            raise ValueError(
                f"The archive run holds {archived_count} rows, but the log has {expected_count}"
            )
        _commit_staged_partitions(
            entries.frame,
            staging_path,
            f"{folder}/days",
            f"{folder}/superseded/{run_id}",
        )
    finally:
        staging.discard(run_id)

    manifest = open_table(spark, folder, MANIFEST)
    manifest.upsert(entries.frame)
    return manifest.read()


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archived events, including ``event_date``. Filtering on that column enables partition pruning."""
    HadoopFileSystem(spark, folder).make_folder(f"{folder}/days")
    return spark.read.schema(_ARCHIVE_SCHEMA).parquet(f"{folder}/days")


def _build_manifest_entries(archived_df: DataFrame) -> DataFrame:
    return archived_df.groupBy("event_date").agg(
        F.count("*").alias("row_count"),
        F.count_if(utc.to_utc_date("loaded_at") > F.col("event_date")).alias(
            "late_rows"
        ),
        F.count_if(F.isnull("city")).alias("null_cities"),
        metrics.amount("line_total").alias("amount"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
        F.sum(F.xxhash64(*EVENT_LOG.schema.names).cast("decimal(20)")).alias(
            "checksum"
        ),
    )


def _commit_staged_partitions(
    entries_df: DataFrame, staging_path: str, archive_path: str, backup_path: str
) -> None:
    """Move new or changed partitions from staging into ``archive_path``. An interrupted run is safe to retry."""
    spark = entries_df.sparkSession
    fs = HadoopFileSystem(spark, archive_path)
    if fs.names(archive_path):
        entries_df = entries_df.subtract(
            _build_manifest_entries(
                spark.read.schema(_ARCHIVE_SCHEMA).parquet(archive_path)
            )
        )
    fs.make_folder(archive_path)
    for (partition,) in entries_df.selectExpr(
        "concat('event_date=', event_date)"
    ).toLocalIterator():
        if fs.exists(f"{archive_path}/{partition}"):
            fs.make_folder(backup_path)
            fs.move(f"{archive_path}/{partition}", f"{backup_path}/{partition}")
        fs.move(f"{staging_path}/{partition}", f"{archive_path}/{partition}")
