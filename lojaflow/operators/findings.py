"""The dated findings table: every daily analysis result in one long table.

Each analysis returns its own typed rows; :func:`as_findings` unpivots a result into (module, metric, subject,
value) rows, and :func:`daily_findings` stamps them with the day and the module's confidence. The stored table is
partitioned by (day, module) and written with dynamic partition overwrite, so rerunning a module for a day
replaces exactly that module's rows for that day and leaves every other day and module as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lojaflow.functions.columns import as_datetime

FINDINGS_COLUMNS = ["day", "module", "metric", "subject", "value", "confidence"]

# How far each module's findings are trusted, from 0 to 1.
MODULE_CONFIDENCE = {"alerts": 0.9, "sales": 0.85, "tax": 0.85, "audit": 0.8, "abc": 0.8, "cross_sell": 0.7,
                     "what_if": 0.7}


def _is_value(dt: T.DataType) -> bool:
    return isinstance(dt, (T.NumericType, T.BooleanType))


def as_findings(result: DataFrame, module: str, source: str, subject_cols: list[str] | None = None,
                value_cols: list[str] | None = None) -> DataFrame:
    """One finding per row and value column of ``result``: metric ``source.column``, the subject columns joined
    by '|' (null when there are none), the value as a double (booleans as 0 or 1)."""
    subject_cols = list(subject_cols or [])
    if value_cols is None:
        value_cols = [f.name for f in result.schema.fields if _is_value(f.dataType) and f.name not in subject_cols
                      and f.name != "rank"]
    subject = F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in subject_cols]) \
        if subject_cols else F.lit(None).cast("string")
    wide = result.select(subject.alias("subject"), *[F.col(c).cast("double").alias(c) for c in value_cols])
    long = wide.unpivot(["subject"], value_cols, "metric", "value")
    return long.select(F.lit(module).alias("module"), F.concat(F.lit(source + "."), "metric").alias("metric"),
                       "subject", "value")


def count_finding(rows: DataFrame, module: str, metric: str, sums: list[str] | None = None) -> DataFrame:
    """The number of rows of a check's offending rows (and the sums of ``sums``) as findings without subject."""
    aggs = [F.count(F.lit(1)).cast("double").alias("count")] + \
        [F.coalesce(F.sum(c), F.lit(0)).cast("double").alias(f"sum_{c}") for c in (sums or [])]
    return as_findings(rows.agg(*aggs), module, metric)


def daily_findings(results: list[DataFrame], day) -> DataFrame:
    """The day's findings from ``as_findings`` results, with each module's confidence."""
    rows = results[0]
    for r in results[1:]:
        rows = rows.unionByName(r)
    conf = F.create_map(*[x for k, v in MODULE_CONFIDENCE.items() for x in (F.lit(k), F.lit(float(v)))])
    return rows.select(F.lit(as_datetime(day).date()).alias("day"), "module", "metric", "subject", "value",
                       F.coalesce(conf[F.col("module")], F.lit(0.5)).alias("confidence"))


def store_findings(findings: DataFrame, path: str) -> None:
    """Write findings under ``path`` partitioned by (day, module), replacing only the (day, module) partitions
    present in ``findings``."""
    (findings.select(*FINDINGS_COLUMNS).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day", "module").parquet(path))
