"""Shared pieces of the streaming jobs: file-stream sources over stored tables, event-time columns, idempotent
per-batch sinks and one-shot runs over all available input."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lojaflow.sources.tables import schema_of


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file-stream source accepts: a folder as it is; a single file as a glob that matches only it
    (the source lists folders, and a glob is expanded to the files it names)."""
    path = path.rstrip("/")
    if _is_dir(spark, path):
        return path
    return f"{path[:-1]}[{path[-1]}]"


def stream_table(spark: SparkSession, path: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read a stored table as a stream of its Parquet files, with the table's declared schema. New files that
    land under a folder are picked up by later micro-batches."""
    reader = spark.readStream.schema(schema_of(name))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(stream_path(spark, path))


EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def event_time(col: str) -> Column:
    """A shop-local wall-clock time (timestamp without zone) as a zoned timestamp whose UTC reading is that wall
    clock, so that watermarks accept it and hour and day windows line up with local hours and days. Plain
    interval arithmetic from the epoch, so the session's zone plays no part."""
    return F.expr(f"timestamp_seconds(0) + ({col} - {EPOCH_NTZ})")


def wall_clock(col: str) -> Column:
    """The inverse of :func:`event_time`: back to a local wall-clock timestamp without zone."""
    return F.expr(f"{EPOCH_NTZ} + ({col} - timestamp_seconds(0))")


def run_once(writer: DataStreamWriter, checkpoint: str, trigger_seconds: int | None = None) -> StreamingQuery:
    """Start a stream with its progress kept in ``checkpoint``.

    With ``trigger_seconds`` None the stream processes everything available and stops (``availableNow``);
    otherwise it runs a micro-batch every ``trigger_seconds`` until stopped. A restart with the same checkpoint
    resumes after the last committed batch.
    """
    w = writer.option("checkpointLocation", checkpoint)
    if trigger_seconds is None:
        w = w.trigger(availableNow=True)
    else:
        w = w.trigger(processingTime=f"{int(trigger_seconds)} seconds")
    q = w.start()
    if trigger_seconds is None:
        q.awaitTermination()
    return q


class BatchFolders:
    """An append-only result written one folder per micro-batch, ``<root>/batch=<id>``.

    A replayed batch overwrites its own folder, so writes are idempotent. Readers may keep, per key, only the
    rows of the newest batch that wrote that key, so a later batch can restate earlier results.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.root}/batch={int(batch_id)}")

    def exists(self) -> bool:
        return _is_dir(self.spark, self.root)

    def read_all(self) -> DataFrame | None:
        """Every written row with its ``batch`` number."""
        if not self.exists():
            return None
        return self.spark.read.parquet(self.root)

    def read_latest(self, keys: list[str]) -> DataFrame | None:
        """Rows of the newest batch per key; the ``batch`` column dropped."""
        rows = self.read_all()
        if rows is None:
            return None
        renamed = [f"_key{i}" for i in range(len(keys))]
        newest = rows.groupBy(*keys).agg(F.max("batch").alias("_newest")).toDF(*renamed, "_newest")
        cond = [rows[k].eqNullSafe(newest[r]) for k, r in zip(keys, renamed)] + \
            [rows["batch"] == newest["_newest"]]
        return rows.join(newest, cond, "left_semi").drop("batch")

    def last_batch(self) -> int:
        """The highest batch number written, -1 for none (read from the folder names)."""
        if not self.exists():
            return -1
        jvm = self.spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(self.root)
        fs = root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        ids = [int(n[6:]) for n in (st.getPath().getName() for st in fs.listStatus(root))
               if n.startswith("batch=") and n[6:].isdigit()]
        return max(ids, default=-1)
