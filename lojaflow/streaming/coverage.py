"""Hourly competitor coverage of the price collection, as observations stream in.

Every micro-batch stores its observations counted per (hour, competitor, product). These counts add up, so an
observation counts however late it arrives, and the stream keeps no state. The batch then writes the coverage of the
hours that are due: those it added to and the one open before, but for the newest hour, which may still grow. Readers
take each hour from the newest batch that wrote it, so a late observation corrects an hour written earlier.

When the input is finite and fully read, :func:`close_newest_hour` writes the hour still open.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lojaflow.functions.columns import blank
from lojaflow.streaming.common import BatchFolders, event_time, run_once, wall_clock

COVERAGE_COLUMNS = ["hour", "is_total", "competitor", "products", "observations"]


def product_counts(observations: DataFrame) -> DataFrame:
    """Observations with a filled barcode per (hour, competitor, product_code); a null competitor is its own group."""
    hour = F.window(event_time("collected_at"), "1 hour").alias("w")
    counts = observations.where(~blank("ean")).groupBy(hour, "competitor", "product_code").agg(F.count("*").alias("n"))
    return counts.select(wall_clock("w.start").alias("hour"), "competitor", "product_code", "n")


def coverage(counts: DataFrame) -> DataFrame:
    """Products and observations per hour and competitor, and one total row per hour that adds them up."""
    products = counts.groupBy("hour", "competitor", "product_code").agg(F.sum("n").alias("n"))
    groups = products.groupBy("hour", "competitor").agg(F.count("*").alias("products"), F.sum("n").alias("observations"))
    totals = groups.groupBy("hour").agg(F.sum("products").alias("products"), F.sum("observations").alias("observations"))
    return groups.withColumn("is_total", F.lit(False)).select(*COVERAGE_COLUMNS).unionByName(
        totals.withColumn("is_total", F.lit(True)).withColumn("competitor", F.lit(None).cast("string")))


def coverage_writer(spark: SparkSession, out_root: str):
    """The ``foreachBatch`` function that adds one micro-batch to the counts and writes the hours that are due."""
    stored, sink = BatchFolders(spark, f"{out_root}/counts"), BatchFolders(spark, f"{out_root}/hours")

    def write(observations: DataFrame, batch_id: int) -> None:
        stored.write(product_counts(observations), batch_id)
        counts = stored.read_all()
        newest, open_before = counts.agg(F.max("hour"), F.max(F.when(F.col("batch") < batch_id, F.col("hour")))).first()
        touched = counts.where(F.col("batch") == batch_id).select("hour").distinct()
        due = counts.join(touched, "hour", "left_semi")
        if open_before is not None:
            due = due.where(F.col("hour") != F.lit(open_before)).unionByName(counts.where(F.col("hour") == F.lit(open_before)))
        sink.write(coverage(due.where(F.col("hour") < F.lit(newest))), batch_id)

    return write


def stream_coverage(observations: DataFrame, out_root: str, checkpoint: str, trigger_seconds: int | None = None):
    """Keep the coverage under ``out_root`` current from the stream ``observations``; returns the query."""
    writer = observations.writeStream.foreachBatch(coverage_writer(observations.sparkSession, out_root))
    return run_once(writer, checkpoint, trigger_seconds)


def close_newest_hour(spark: SparkSession, out_root: str) -> None:
    """For finite input read to its end: write the newest hour too."""
    counts = BatchFolders(spark, f"{out_root}/counts").read_all()
    if counts is not None:
        newest = counts.agg(F.max("hour")).first()[0]
        sink = BatchFolders(spark, f"{out_root}/hours")
        sink.write(coverage(counts.where(F.col("hour") == F.lit(newest))), sink.last_batch() + 1)


def read_coverage(spark: SparkSession, out_root: str) -> DataFrame | None:
    """The coverage table: per hour, the rows of the newest batch that wrote that hour."""
    rows = BatchFolders(spark, f"{out_root}/hours").read_latest(["hour"])
    return None if rows is None else rows.select(*COVERAGE_COLUMNS)
