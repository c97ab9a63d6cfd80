"""Reconciliation and change monitoring between ERP sources and their replicas."""

from __future__ import annotations

from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lojaflow.functions.columns import ts_literal, as_datetime


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, rows) for every table: one union of count aggregates, scanned in parallel."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
             for name, df in sorted(tables.items())]
    return reduce(DataFrame.unionByName, parts)


def open_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The stored table at ``path``; None when there is none or its files have no readable schema."""
    try:
        return spark.read.parquet(path)
    except (PySparkException, Py4JJavaError):
        return None


def key_counts(spark: SparkSession, tables: dict[str, DataFrame | None], keys: dict[str, list[str]]) -> DataFrame:
    """(table_name, rows) with the number of distinct keys of every table, -1 for a table that can't be read.

    Each table is counted by a job of its own, so one broken table doesn't hide the others.
    """
    counts = []
    for name, rows in sorted(tables.items()):
        try:
            counts.append((name, -1 if rows is None else rows.select(*keys[name]).distinct().count()))
        except (PySparkException, Py4JJavaError):
            counts.append((name, -1))
    return spark.createDataFrame(counts, "table_name string, rows bigint")


def rowcount_reconcile(source_counts: DataFrame, target_counts: DataFrame) -> DataFrame:
    """Per table the first status that applies: ``error`` (a count is -1), ``source_only``, ``ok``,
    ``divergent``; with target - source and target/source in percent to one decimal (null for an empty source).
    A table only in the target has source count 0."""
    s = source_counts.select("table_name", F.col("rows").alias("source_rows"))
    t = target_counts.select("table_name", F.col("rows").alias("target_rows"))
    j = s.join(t, "table_name", "full_outer").withColumn("source_rows", F.coalesce("source_rows", F.lit(0)))
    status = (F.when((F.col("source_rows") == -1) | (F.col("target_rows") == -1), "error")
              .when(F.col("target_rows").isNull(), "source_only")
              .when(F.col("source_rows") == F.col("target_rows"), "ok").otherwise("divergent"))
    diverge = status == "divergent"
    return j.select("table_name", status.alias("status"), "source_rows", "target_rows",
                    F.when(diverge, F.col("target_rows") - F.col("source_rows")).alias("difference"),
                    F.when(diverge & (F.col("source_rows") != 0),
                           F.round(100.0 * F.col("target_rows") / F.col("source_rows"), 1)).alias("target_pct"))


def reconcile_summary(reconciled: DataFrame) -> DataFrame:
    """Number of tables in total and per status."""
    return reconciled.agg(F.count(F.lit(1)).alias("tables"),
                          *[F.count_if(F.col("status") == s).alias(s)
                            for s in ["ok", "divergent", "source_only", "error"]])


def column_catalog(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, ordinal, data_type, nullable) from the tables' schemas."""
    rows = [(name, f.name, i + 1, sql_type(f.dataType), f.nullable)
            for name, df in sorted(tables.items()) for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, "table_name string, column_name string, ordinal int, data_type string, "
                                       "nullable boolean")


def sql_type(dt) -> str:
    """Lower-case SQL name of a Spark type; zone-less timestamps read as 'timestamp'."""
    s = dt.simpleString()
    return "timestamp" if s == "timestamp_ntz" else s


# Source type names and the replica type each maps to (SQL Server to PostgreSQL conventions).
TYPE_MAP = {
    "int": "integer", "bigint": "bigint", "smallint": "smallint", "tinyint": "smallint", "bit": "boolean",
    "money": "numeric(19,4)", "smallmoney": "numeric(10,4)", "float": "double precision", "real": "real",
    "datetime": "timestamp", "datetime2": "timestamp", "smalldatetime": "timestamp", "date": "date",
    "time": "time", "text": "text", "ntext": "text", "xml": "text", "sql_variant": "text",
    "uniqueidentifier": "uuid", "binary": "bytea", "varbinary": "bytea", "image": "bytea",
    "rowversion": "bytea", "timestamp": "timestamp",
    # Spark's own names, for catalogs read from DataFrames
    "integer": "integer", "boolean": "boolean", "double": "double precision", "string": "text",
}


def normalized_type(col: str) -> F.Column:
    """Map a type name to its replica form; decimals keep their precision and scale, unknown names pass."""
    t = F.lower(F.trim(F.col(col)))
    base = F.regexp_extract(t, r"^([a-z_ 0-9]+?)\s*(\(|$)", 1)
    mapping = F.create_map(*[x for k, v in TYPE_MAP.items() for x in (F.lit(k), F.lit(v))])
    args = F.regexp_extract(t, r"(\(.*\))", 1)
    dec = F.when(base.isin("decimal", "numeric"),
                 F.when(args == "", F.lit("numeric(38,18)")).otherwise(F.concat(F.lit("numeric"), args)))
    chars = F.when(base.isin("varchar", "nvarchar", "char", "nchar"),
                   F.when((args == "") | args.isin("(-1)", "(0)", "(max)"), F.lit("text"))
                   .otherwise(F.concat(F.when(base == "char", F.lit("char")).otherwise(F.lit("varchar")), args)))
    return F.coalesce(dec, chars, F.element_at(mapping, base), t)


def schema_drift(source_columns: DataFrame, target_columns: DataFrame,
                 change_columns: list[str] = ("changed_at",)) -> DataFrame:
    """(table_name, action, column_name, type_before, type_after) to make each replica cover its source:
    ADD when the replica has no column of the name (case-insensitive), ALTER when
    the normalised types differ, MISSING_TABLE for tables the replica lacks; has_change_column flags tables
    with a change column."""
    s = source_columns.select("table_name", "column_name", normalized_type("data_type").alias("src_type"),
                              F.lower("column_name").alias("k"))
    t = target_columns.select(F.col("table_name").alias("t_table"), F.lower("column_name").alias("tk"),
                              normalized_type("data_type").alias("tgt_type"))
    present = t.select("t_table").distinct()
    flags = source_columns.groupBy("table_name").agg(
        F.bool_or(F.lower("column_name").isin([c.lower() for c in change_columns])).alias("has_change_column"))
    missing = (source_columns.select("table_name").distinct()
               .join(present, F.col("table_name") == F.col("t_table"), "left_anti")
               .select("table_name", F.lit("MISSING_TABLE").alias("action"),
                       F.lit(None).cast("string").alias("column_name"), F.lit(None).cast("string").alias("type_before"),
                       F.lit(None).cast("string").alias("type_after")))
    existing = s.join(present, F.col("table_name") == F.col("t_table"), "left_semi")
    exact = existing.join(t, (F.col("table_name") == F.col("t_table")) & (F.col("k") == F.col("tk")), "left")
    adds = exact.where(F.col("tk").isNull()).select(
        "table_name", F.lit("ADD").alias("action"), "column_name", F.lit(None).cast("string").alias("type_before"),
        F.col("src_type").alias("type_after"))
    alters = exact.where(F.col("tk").isNotNull() & (F.col("src_type") != F.col("tgt_type"))).select(
        "table_name", F.lit("ALTER").alias("action"), "column_name", F.col("tgt_type").alias("type_before"),
        F.col("src_type").alias("type_after"))
    return adds.unionByName(alters).unionByName(missing).join(flags, "table_name", "left")


def pending_changes(sources: dict[str, DataFrame], targets: dict[str, DataFrame], keys: dict[str, list[str]],
                    change_columns: dict[str, str]) -> DataFrame:
    """Per table, source rows changed strictly after the replica's latest change, split into rows of new keys
    and of keys the replica holds, with that watermark; largest first. Tables without a key, change column,
    replica watermark or pending rows are left out."""
    parts = []
    for name in sorted(sources):
        if name not in targets or not keys.get(name) or not change_columns.get(name):
            continue
        k, c = keys[name], change_columns[name]
        mark = targets[name].agg(F.max(c).alias("_mark"))
        changed = sources[name].crossJoin(F.broadcast(mark)).where(F.col(c) > F.col("_mark"))
        tk = targets[name].select(*k).distinct().withColumn("_held", F.lit(True))
        flagged = changed.join(tk, k, "left")
        parts.append(flagged.groupBy("_mark").agg(
            F.count_if(F.col("_held").isNull()).alias("new_rows"),
            F.count_if(F.col("_held").isNotNull()).alias("updated_rows"))
            .select(F.lit(name).alias("table_name"), F.col("_mark").alias("watermark"), "new_rows",
                    "updated_rows"))
    if not parts:
        raise ValueError("no table has both a key and a change column")
    out = reduce(DataFrame.unionByName, parts).withColumn("pending", F.col("new_rows") + F.col("updated_rows"))
    return out.where(F.col("pending") > 0).orderBy(F.desc("pending"), "table_name")


def daily_activity(tables: dict[str, DataFrame], day, change_column: str = "changed_at", k: int = 40,
                   labels: list[tuple[str, str]] | None = None) -> DataFrame:
    """Rows changed since midnight of ``day`` per table (non-zero only, largest first, top k), plus a total row
    with null name and rank. ``labels`` (prefix, label) tag a table with the first prefix its name starts with."""
    start = ts_literal(as_datetime(day).replace(hour=0, minute=0, second=0, microsecond=0))
    counts = reduce(DataFrame.unionByName, [
        df.agg(F.count_if(F.col(change_column) >= start).alias("changed_rows"))
          .select(F.lit(name).alias("table_name"), "changed_rows") for name, df in sorted(tables.items())])
    per = counts.where(F.col("changed_rows") > 0)
    from lojaflow.functions.columns import top_k
    ranked = top_k(per, [F.desc("changed_rows"), F.asc("table_name")], k).select(
        "table_name", "changed_rows", F.col("rank").cast("int"))
    total = counts.agg(F.lit(None).cast("string").alias("table_name"),
                       F.coalesce(F.sum("changed_rows"), F.lit(0)).cast("bigint").alias("changed_rows"),
                       F.lit(None).cast("int").alias("rank"))
    out = ranked.unionByName(total)
    if labels:
        spark = out.sparkSession
        lab = spark.createDataFrame([(i, p, lbl) for i, (p, lbl) in enumerate(labels)],
                                    "ord int, prefix string, label string")
        tagged = out.join(F.broadcast(lab), out.table_name.startswith(lab.prefix), "left") \
            .groupBy("table_name", "changed_rows", "rank").agg(F.min_by("label", "ord").alias("label"))
        return tagged
    return out


def daily_row_counts(tables: dict[str, DataFrame], day) -> DataFrame:
    """(table_name, day, rows): every stored row counted, for the count history."""
    return row_counts(tables).select("table_name", F.lit(as_datetime(day).date()).alias("day"),
                                     F.col("rows").cast("bigint"))
