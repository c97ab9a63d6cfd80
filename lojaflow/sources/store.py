"""Keyed merges and versioned tables on plain files (Parquet has no MERGE).

A stored table is a folder of versions ``v000001``, ``v000002``, ...; a version counts once its ``_SUCCESS`` marker
exists. A merge reads the newest version and writes the next one, so no job overwrites a path it reads, and a
failed write leaves the previous version current. File listing goes through Hadoop's FileSystem, so the same
code runs on local disk, HDFS or an object store.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lojaflow.functions.sizing import broadcast_if_small

MERGE_MODES = ("upsert", "insert_if_absent", "update_only", "seed_if_empty")


def _key_match(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def keyed_merge(target: DataFrame | None, updates: DataFrame, keys: list[str], mode: str = "upsert",
                set_exprs: dict[str, Column] | None = None) -> DataFrame:
    """Merge ``updates`` into ``target`` by ``keys``.

    * ``upsert``: new rows replace old rows of the same key, other rows are added. With ``set_exprs`` a matched
      row takes ``set_exprs[col]`` (an expression over ``old.col`` and ``new.col``) instead of the new value.
    * ``insert_if_absent``: only rows whose key the target lacks are added.
    * ``update_only``: rows of the target whose key has an update are replaced; nothing is added.
    * ``seed_if_empty``: the updates, when the target is empty; otherwise the target unchanged.

    Updates must hold one row per key; keys compare null-safely.
    """
    if mode not in MERGE_MODES:
        raise ValueError(f"unknown merge mode {mode!r}")
    if target is None:
        return updates if mode in ("upsert", "insert_if_absent", "seed_if_empty") else updates.limit(0)
    updates = updates.select(*target.columns)
    if mode == "seed_if_empty":
        has_rows = target.limit(1).count() > 0
        return target if has_rows else updates
    if mode == "insert_if_absent":
        fresh = updates.join(target.select(*keys), _key_match(updates, target.select(*keys), keys), "left_anti")
        return target.unionByName(fresh)
    if mode == "update_only":
        tk = target.select(*keys)
        matched = updates.join(tk, _key_match(updates, tk, keys), "left_semi")
        uk = matched.select(*keys)
        kept = target.join(uk, _key_match(target, uk, keys), "left_anti")
        return kept.unionByName(matched)
    if set_exprs:
        old, new = target.alias("old"), updates.alias("new")
        cond = None
        for k in keys:
            c = F.col("old." + k).eqNullSafe(F.col("new." + k))
            cond = c if cond is None else cond & c
        j = old.join(new, cond, "full_outer").withColumn(
            "_matched", F.col("old." + keys[0]).isNotNull() & F.col("new." + keys[0]).isNotNull())
        cols = []
        for c in target.columns:
            if c in keys:
                cols.append(F.coalesce(F.col("new." + c), F.col("old." + c)).alias(c))
            elif c in set_exprs:
                cols.append(F.when(F.col("_matched"), set_exprs[c])
                            .when(F.col("new." + keys[0]).isNotNull(), F.col("new." + c))
                            .otherwise(F.col("old." + c)).alias(c))
            else:
                cols.append(F.when(F.col("new." + keys[0]).isNotNull(), F.col("new." + c))
                            .otherwise(F.col("old." + c)).alias(c))
        return j.select(*cols)
    uk = updates.select(*keys)
    kept = target.join(uk, _key_match(target, uk, keys), "left_anti")
    return kept.unionByName(updates)


def replace_slices(target: DataFrame | None, updates: DataFrame, slice_cols: list[str]) -> DataFrame:
    """Replace every slice (distinct value of ``slice_cols``) present in ``updates``; keep the other slices."""
    if target is None:
        return updates
    updates = updates.select(*target.columns)
    sl = updates.select(*slice_cols).distinct()
    sl = broadcast_if_small(sl)
    kept = target.join(sl, _key_match(target, sl, slice_cols), "left_anti")
    return kept.unionByName(updates)


class VersionedTable:
    """A table stored as numbered Parquet versions under one folder."""

    def __init__(self, spark: SparkSession, root: str, partition_by: list[str] | None = None):
        self.spark, self.root, self.partition_by = spark, root.rstrip("/"), partition_by or []
        jvm = spark.sparkContext._jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def versions(self) -> list[int]:
        p = self._path(self.root)
        if not self._fs.exists(p):
            return []
        out = []
        for st in self._fs.listStatus(p):
            name = st.getPath().getName()
            if name.startswith("v") and name[1:].isdigit() and \
                    self._fs.exists(self._path(st.getPath(), "_SUCCESS")):
                out.append(int(name[1:]))
        return sorted(out)

    def path_of(self, version: int) -> str:
        return f"{self.root}/v{version:06d}"

    def read(self, before: int | None = None) -> DataFrame | None:
        """The newest committed version, or the newest below ``before``; None when there is none."""
        vs = [v for v in self.versions() if before is None or v < before]
        return self.spark.read.parquet(self.path_of(vs[-1])) if vs else None

    def commit(self, df: DataFrame, version: int | None = None) -> int:
        """Write ``df`` as the next version (or as ``version``, replacing an unfinished or replayed one)."""
        vs = self.versions()
        v = version if version is not None else (vs[-1] + 1 if vs else 1)
        w = df.write.mode("overwrite")
        if self.partition_by:
            w = w.partitionBy(*self.partition_by)
        w.parquet(self.path_of(v))
        return v

    def merge(self, updates: DataFrame, keys: list[str], mode: str = "upsert",
              set_exprs: dict[str, Column] | None = None) -> int:
        return self.commit(keyed_merge(self.read(), updates, keys, mode, set_exprs))

    def replace(self, updates: DataFrame, slice_cols: list[str]) -> int:
        return self.commit(replace_slices(self.read(), updates, slice_cols))

    def append(self, rows: DataFrame) -> int:
        current = self.read()
        return self.commit(rows if current is None else current.unionByName(rows.select(*current.columns)))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for job state and lineage cuts: the session's checkpoint directory
    (``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``).

    Only a local session without one gets a folder under the system's temporary folder; a cluster session
    without one is an error, as executors on other machines could not read a machine-local folder.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("no checkpoint folder: set spark.checkpoint.dir to a folder all executors share")
        import tempfile
        configured = tempfile.mkdtemp(prefix="lojaflow-checkpoints-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder for ``name`` under the checkpoint root."""
    import uuid
    return f"{checkpoint_root(spark)}/lojaflow/{name}-{uuid.uuid4().hex[:12]}"


class AppendedTable:
    """A keyed table kept as appended batches: a write stores only its own rows, and readers merge them.

    For each key, readers take the row with the greatest ``version``, of equal ones that of the newest batch; without a
    version column, the newest batch's. Batches are folders of their own and count once Spark has marked them as complete,
    so a stop at any moment loses nothing, and a batch that is written again under its number replaces itself. Every
    ``merge_every`` batches a write stores the merged table anew, so that readers never merge more. Folders from before that
    aren't read any more and can be removed at any time.
    """

    def __init__(self, spark: SparkSession, root: str, keys: list[str], version: str | None = None, merge_every: int = 100):
        self.spark, self.root, self.keys, self.version, self.merge_every = spark, root.rstrip("/"), keys, version, merge_every

    def _batches(self) -> list[tuple[int, str]]:
        """The numbers and names of the complete batches from the last whole one on."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        files = path(self.root).getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not files.exists(path(self.root)):
            return []
        names = [status.getPath().getName() for status in files.listStatus(path(self.root))]
        found = sorted((int(name.rpartition("-")[2]), name) for name in names if name.startswith(("rows-", "whole-")))
        found = [(n, name) for n, name in found if files.exists(path(f"{self.root}/{name}/_SUCCESS"))]
        whole = max((n for n, name in found if name.startswith("whole-")), default=-1)
        return [(n, name) for n, name in found if n > whole or name.startswith("whole-") and n == whole]

    def _write(self, rows: DataFrame, kind: str, batch: int) -> None:
        rows.withColumn("_batch", F.lit(batch).cast("long")).write.mode("overwrite").parquet(f"{self.root}/{kind}-{batch:09d}")

    def append(self, rows: DataFrame, batch: int | None = None) -> None:
        """Add new rows and new versions of rows, as the next batch or under a given number."""
        batches = self._batches()
        batch = batches[-1][0] + 1 if batch is None and batches else batch or 0
        self._write(rows, "rows", batch)
        if len(batches) >= self.merge_every:
            self._write(self.read(), "whole", batch)

    def replace(self, rows: DataFrame) -> None:
        """Put ``rows``, one per key, in place of all rows. They may come from the table itself."""
        batches = self._batches()
        self._write(rows, "whole", batches[-1][0] + 1 if batches else 0)

    def _stored(self, batches: list[tuple[int, str]]) -> DataFrame:
        return self.spark.read.option("mergeSchema", True).parquet(*(f"{self.root}/{name}" for _, name in batches))

    def largest_key(self):
        """The largest value of the first key column, read without merging; None for an empty table."""
        batches = self._batches()
        return self._stored(batches).agg(F.max(self.keys[0])).first()[0] if batches else None

    def read(self) -> DataFrame | None:
        """The current rows, one per key; None before the first batch."""
        batches = self._batches()
        if not batches:
            return None
        rows = self._stored(batches)
        if len(batches) == 1 and batches[0][1].startswith("whole-"):
            return rows.drop("_batch")
        rest = [c for c in rows.columns if c not in (*self.keys, "_batch")]
        order = F.struct(*([self.version] if self.version else []), "_batch")
        newest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*rest), order).alias("_row"))
        return newest.select(*(F.col(c) if c in self.keys else F.col(f"_row.{c}").alias(c) for c in rows.columns if c != "_batch"))
