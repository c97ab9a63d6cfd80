"""A replica kept current from a stream of saved row versions.

Every micro-batch is appended to the replica as it is, reduced to the newest version per key; readers take the newest
version over all batches. So a version that arrives late never replaces a newer one, exact repeats collapse, a batch costs
only its own rows, and one that is written again after a stop replaces itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lojaflow.functions.columns import latest_versions
from lojaflow.sources.store import AppendedTable
from lojaflow.streaming.common import run_once


def read_replica(spark: SparkSession, replica_root: str, keys: list[str], version_col: str) -> DataFrame | None:
    """The replica written by :func:`stream_replication`."""
    return AppendedTable(spark, replica_root, keys, version_col).read()


def stream_replication(changes: DataFrame, replica_root: str, checkpoint: str, keys: list[str],
                       version_col: str, trigger_seconds: int | None = None):
    """Keep the replica at ``replica_root`` current from the stream ``changes`` of saved versions.

    ``trigger_seconds`` None runs once over everything available (then stops); 300 is the five-minute cycle.
    Returns the streaming query.
    """
    replica = AppendedTable(changes.sparkSession, replica_root, keys, version_col)
    writer = changes.writeStream.foreachBatch(lambda rows, batch_id: replica.append(latest_versions(rows, keys, version_col), batch_id))
    return run_once(writer, checkpoint, trigger_seconds)
