"""Replication of ERP tables into a replica store: full, incremental and look-back loads, schema evolution
and the per-table cycle that returns an event table."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lojaflow.functions.columns import DEFAULT_AS_OF, latest_versions, since, ts_literal
from lojaflow.sources.store import AppendedTable

MOVEMENT_KEY, MOVEMENT_VERSION = "movement_id", "changed_at"


@dataclass(frozen=True)
class TableSpec:
    """How a table replicates: its key columns, its change column (None for none) and its kind."""

    name: str
    keys: tuple[str, ...]
    change_column: str | None = None
    kind: str = "master"  # "master", "movement" or "skip"


def in_period(df: DataFrame, col: str, start=None, end=None) -> DataFrame:
    """Rows with ``start <= col < end``; a missing bound is open."""
    if start is not None:
        df = df.where(F.col(col) >= ts_literal(start))
    if end is not None:
        df = df.where(F.col(col) < ts_literal(end))
    return df


def current_rows(df: DataFrame, keys: list[str], version: str | None) -> DataFrame:
    """One row per key: the latest version when there is a change column, else one of the (identical) rows."""
    if version is None:
        return df.dropDuplicates(keys)
    return latest_versions(df, keys, version)


def table_scan(source: DataFrame, target_columns: list[str], period_col: str | None = None, start=None,
               end=None) -> DataFrame | None:
    """The source's columns that the target also has (names matched case-insensitively), in the target's order
    and under the target's names; movement tables keep ``start <= period_col < end``. None when the two share
    no column, so the caller skips the table."""
    by_lower = {c.lower(): c for c in source.columns}
    shared = [(by_lower[t.lower()], t) for t in target_columns if t.lower() in by_lower]
    if not shared:
        return None
    rows = source
    if period_col is not None:
        rows = in_period(rows, by_lower.get(period_col.lower(), period_col), start, end)
    return rows.select(*[F.col(s).alias(t) for s, t in shared])


def full_load(source: DataFrame, store: AppendedTable, spec: TableSpec, start=None, end=None) -> int:
    """Replace the replica in ``store`` from the source: master tables whole, movement tables only for the
    period ``start <= change column < end`` (the replica's rows outside it are kept). Returns the rows copied,
    counted while the new version is written."""
    current = store.read()
    columns = current.columns if current is not None else source.columns
    period_col = spec.change_column if spec.kind == "movement" else None
    copied = table_scan(source, columns, period_col, start, end)
    if copied is None:
        return 0
    seen = Observation(f"full_load_{spec.name}")
    out = copied.observe(seen, F.count(F.lit(1)).alias("rows"))
    if current is not None and period_col is not None:
        inside = F.lit(True)
        if start is not None:
            inside = inside & (F.col(period_col) >= ts_literal(start))
        if end is not None:
            inside = inside & (F.col(period_col) < ts_literal(end))
        out = current.where(~F.coalesce(inside, F.lit(False))).unionByName(out, allowMissingColumns=True)
    store.replace(out)
    return int(seen.get["rows"])


def movement_replica(movements: DataFrame) -> DataFrame:
    """The replica of sale headers: each movement's row with the greatest change time."""
    return current_rows(movements, [MOVEMENT_KEY], MOVEMENT_VERSION)


def lookback_upsert(source: DataFrame, keys: list[str], version: str, as_of=DEFAULT_AS_OF, days: int = 30,
                    start=None, end=None) -> DataFrame:
    """Rows changed in the last ``days`` (and inside the optional period), latest per key: the upsert batch that
    lets edits and back-dated rows land. Deletions are not represented."""
    cand = in_period(source.where(since(version, as_of, days)), version, start, end)
    return current_rows(cand, keys, version)


def period_load(source: DataFrame, keys: list[str], version: str, start, end) -> DataFrame:
    """The source's current rows of one period ``start <= version < end``, latest per key."""
    return current_rows(in_period(source, version, start, end), keys, version)


def incremental_append(source: DataFrame, key: str, version: str | None, watermark=None) -> DataFrame:
    """Rows whose key exceeds the target's largest key (all rows for an empty target, ``watermark`` None)."""
    rows = source if watermark is None else source.where(F.col(key) > F.lit(watermark))
    return current_rows(rows, [key], version)


def missing_key_backfill(source: DataFrame, target: DataFrame, keys: list[str], version: str | None,
                         period_col: str | None = None, start=None, end=None) -> DataFrame:
    """Source rows of the period whose key the target lacks (latest per key); repeating it adds nothing."""
    rows = source if period_col is None else in_period(source, period_col, start, end)
    fresh = rows.join(target.select(*keys).distinct(), keys, "left_anti")
    return current_rows(fresh, keys, version)


def aligned(rows: DataFrame, target: DataFrame) -> DataFrame:
    """``rows`` with the target's columns in the target's order; columns it lacks are null."""
    have = set(rows.columns)
    return rows.select(*[F.col(f.name) if f.name in have else F.lit(None).cast(f.dataType).alias(f.name)
                         for f in target.schema.fields])


def replica_store(spark: SparkSession, root: str, spec: TableSpec) -> AppendedTable:
    """Where the replica of a table lives."""
    return AppendedTable(spark, root, list(spec.keys), spec.change_column)


def schema_changes(target_schema: T.StructType, source_schema: T.StructType) -> list[tuple[str, str, str, str]]:
    """(action, column, before, after) to make the target's columns cover the source's: ADD new columns, ALTER
    columns whose type differs; names match case-insensitively; target-only columns are kept."""
    tgt = {f.name.lower(): f for f in target_schema.fields}
    out = []
    for f in source_schema.fields:
        t = tgt.get(f.name.lower())
        if t is None:
            out.append(("ADD", f.name, None, f.dataType.simpleString()))
        elif t.dataType != f.dataType:
            out.append(("ALTER", t.name, t.dataType.simpleString(), f.dataType.simpleString()))
    return out


def schema_evolve(target: DataFrame, source_schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """Align a replica with its source's schema.

    New source columns are added (null in old rows), retyped columns are cast with ``try_cast`` and target-only
    columns are kept. A column whose cast would turn a non-null value into null is left unchanged and logged as
    failed. Returns the evolved target and a log of (action, column, before, after, lost_values, status).
    """
    spark = target.sparkSession
    changes = schema_changes(target.schema, source_schema)
    alters = [c for c in changes if c[0] == "ALTER"]
    losses = {}
    if alters:
        # One pass counts, for every retyped column, the values the cast would lose.
        agg = target.agg(*[F.count_if(F.col(col).isNotNull() & F.col(col).try_cast(after).isNull()).alias(col)
                           for _, col, _, after in alters]).collect()[0]
        losses = {col: agg[col] for _, col, _, _ in alters}
    out = target
    log = []
    for action, col, before, after in changes:
        if action == "ADD":
            out = out.withColumn(col, F.lit(None).cast(after))
            log.append((action, col, before, after, 0, "applied"))
        elif losses[col] == 0:
            out = out.withColumn(col, F.col(col).try_cast(after))
            log.append((action, col, before, after, 0, "applied"))
        else:
            log.append((action, col, before, after, int(losses[col]), "failed"))
    schema = ("action string, column_name string, type_before string, type_after string, lost_values bigint, "
              "status string")
    return out, spark.createDataFrame(log, schema)


def replicate_tables(spark: SparkSession, sources: dict[str, DataFrame], replica_root: str,
                     specs: dict[str, TableSpec], as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """One replication cycle over every table: evolve the replica's schema, then append rows above the key
    high-water mark and, for movement tables, upsert the edits of the look-back window. So a first cycle copies
    every table whole.

    Skipped tables, empty sources and movement tables without a change column are left out. A failing table is
    reported as an ``error`` event and does not stop the others. Returns (table_name, kind, rows, action,
    message, at) events.
    """
    events = []
    at = datetime.now().replace(microsecond=0)
    for name in sorted(sources):
        spec = specs.get(name) or TableSpec(name, (sources[name].columns[0],))
        if spec.kind == "skip" or (spec.kind == "movement" and not spec.change_column):
            continue
        try:
            src = sources[name]
            store = replica_store(spark, f"{replica_root}/{name}", spec)
            target = store.read()
            if target is not None:
                target, log = schema_evolve(target, src.schema)
                applied = False
                for r in log.collect():
                    events.append((name, "schema", 0, r.action, f"{r.column_name}: {r.type_before} -> "
                                   f"{r.type_after} ({r.status})", at))
                    applied = applied or r.status == "applied"
                if applied:
                    store.replace(target)
            mark = store.largest_key()
            wanted = F.lit(True) if mark is None else F.col(spec.keys[0]) > F.lit(mark)
            if spec.kind == "movement":
                wanted = wanted | since(spec.change_column, as_of, days)
            rows = src.where(wanted)
            if rows.isEmpty():
                continue
            batch = current_rows(rows, list(spec.keys), spec.change_column)
            copied = Observation(f"copied_{name}")
            store.append((batch if target is None else aligned(batch, target)).observe(copied, F.count(F.lit(1)).alias("rows")))
            events.append((name, "saved", int(copied.get["rows"]), None, None, at))
        except Exception as exc:  # one table's failure is an event, not the end of the cycle
            events.append((name, "error", 0, None, str(exc)[:300], at))
    schema = "table_name string, kind string, rows bigint, action string, message string, at timestamp_ntz"
    return spark.createDataFrame(events, schema)
