"""Streaming jobs run once over everything available in a data folder, each into a new folder under the session's
checkpoint root; they return the resulting table. Passing the same ``work_dir`` again resumes from the
checkpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lojaflow.plans.replication import MOVEMENT_REPLICA_SQL, SYNC_LOG_SUMMARY_SQL
from lojaflow.sources.store import VersionedTable, fresh_dir
from lojaflow.sources.tables import read_table, table_path
from lojaflow.streaming import collection, coverage, logs, replica
from lojaflow.streaming.common import stream_table


def run_stream_movement_replica(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                                max_files: int | None = None) -> DataFrame:
    """The sale-header replica kept by a stream of saved versions: latest version per movement."""
    work = work_dir or fresh_dir(spark, "stream-movement-replica")
    changes = stream_table(spark, table_path(data_dir, "movements"), "movements", max_files)
    replica.stream_replication(changes, f"{work}/movements", f"{work}/checkpoint", ["movement_id"], "changed_at")
    return replica.read_replica(spark, f"{work}/movements", ["movement_id"], "changed_at")


def run_stream_sync_log_summary(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                                max_files: int | None = None) -> DataFrame:
    """Per log day: rows saved and numbers of save, error, schema and all events, kept by a stream."""
    work = work_dir or fresh_dir(spark, "stream-sync-log-summary")
    lines = stream_table(spark, table_path(data_dir, "sync_log"), "sync_log", max_files)
    logs.stream_log_summary(lines, f"{work}/summary", f"{work}/checkpoint")
    return VersionedTable(spark, f"{work}/summary").read().select(
        "day", "rows_saved", "saves", "errors", "schema_events", "events")


def run_stream_competitor_coverage(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                                   max_files: int | None = None) -> DataFrame:
    """Distinct products and observations per competitor and collection hour, with hourly totals."""
    work = work_dir or fresh_dir(spark, "stream-competitor-coverage")
    path = table_path(data_dir, "price_history")
    coverage.stream_coverage(stream_table(spark, path, "price_history", max_files), f"{work}/coverage",
                             f"{work}/checkpoint")
    coverage.close_newest_hour(spark, f"{work}/coverage")
    return coverage.read_coverage(spark, f"{work}/coverage")


def run_stream_collected_prices(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                                max_files: int | None = None) -> DataFrame:
    """Up to three shops' prices per product and collection day, from payloads that arrive in any order."""
    work = work_dir or fresh_dir(spark, "stream-price-collection")
    blocks = stream_table(spark, table_path(data_dir, "fetch_blocks"), "fetch_blocks", max_files)
    collection.stream_collection(blocks, read_table(spark, data_dir, "products"), f"{work}/history", f"{work}/checkpoint")
    return collection.read_history(spark, f"{work}/history").select(
        "product_code", "price_date", "site", "product_id", "product_name", "ean", "competitor", "url", "price",
        "cash_price", "pix_price")


def run_stream_price_collection(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                                max_files: int | None = None) -> DataFrame:
    """The same prices as rows of the price history table, with ids and collection times."""
    work = work_dir or fresh_dir(spark, "stream-price-collection")
    run_stream_collected_prices(spark, data_dir, work, max_files)
    return collection.as_price_history(collection.read_history(spark, f"{work}/history"), read_table(spark, data_dir, "products"))


# Independent SQL statements of the streams' final results, once the whole table has been read.

STREAM_COMPETITOR_COVERAGE_SQL = """
WITH r AS (SELECT date_trunc('hour', collected_at) AS hour, competitor, product_code FROM price_history
           WHERE ean IS NOT NULL AND ean <> ''),
g AS (SELECT hour, competitor, count(DISTINCT product_code) AS products, count(*) AS observations
      FROM r GROUP BY hour, competitor)
SELECT hour, false AS is_total, competitor, products, observations FROM g
UNION ALL
SELECT hour, true, CAST(NULL AS VARCHAR), CAST(sum(products) AS BIGINT), CAST(sum(observations) AS BIGINT)
FROM g GROUP BY hour
"""

STREAM_MOVEMENT_REPLICA_SQL = MOVEMENT_REPLICA_SQL

STREAM_SYNC_LOG_SUMMARY_SQL = SYNC_LOG_SUMMARY_SQL
