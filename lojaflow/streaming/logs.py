"""The replicator's per-day log summary, kept current as log lines arrive.

Lines are parsed to events without state; the per-day totals are a streaming aggregation whose state (one row
per day) lives in the checkpoint. No watermark: a day's late lines still count. Each micro-batch emits the
days whose totals changed, and they replace those days' rows in a versioned summary table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lojaflow.sources.json_logs import log_events, summarize_events
from lojaflow.sources.store import keyed_merge, VersionedTable
from lojaflow.streaming.common import run_once


def summary_writer(spark: SparkSession, summary_root: str):
    def write(days: DataFrame, batch_id: int) -> None:
        store = VersionedTable(spark, summary_root)
        current = store.read(before=batch_id + 1)
        store.commit(keyed_merge(current, days, ["day"], "upsert"), version=batch_id + 1)

    return write


def stream_log_summary(lines: DataFrame, summary_root: str, checkpoint: str, trigger_seconds: int | None = None):
    """Summarise the stream ``lines`` of (file_name, line_no, line) into ``summary_root``; returns the query."""
    spark = lines.sparkSession
    totals = summarize_events(log_events(lines))
    writer = totals.writeStream.outputMode("update").foreachBatch(summary_writer(spark, summary_root))
    return run_once(writer, checkpoint, trigger_seconds)
