"""Global ordering without a single-partition window.

A window with ``orderBy`` and no ``partitionBy`` moves every row into one task. For ranks and running sums over a
whole table we cut the value range into bands at approximate quantiles, number and sum rows inside each band in
parallel, and add each band's offset, taken from a table with one row per band.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def ranked_running_sum(df: DataFrame, value: str, tie_key: str, bands: int = 64,
                       rank_col: str = "rank", running_col: str = "running") -> DataFrame:
    """Add the 1-based position of each row in ``(value desc, tie_key asc)`` and the running sum of ``value``
    over all rows up to and including it.

    Rows with equal ``value`` always share a band, so the order inside a band is the global order. A band holds
    about ``1/bands`` of the rows unless one value repeats very often; those rows then share one band, which is
    still sorted with spilling.
    """
    qs = [i / bands for i in range(1, bands)]
    bounds = df.agg(F.percentile_approx(F.col(value), qs, 10000).alias("_bounds"))
    banded = (df.crossJoin(F.broadcast(bounds))
                .withColumn("_band", F.coalesce(
                    F.size(F.filter(F.col("_bounds"), lambda b: b > F.col(value))), F.lit(0)))
                .drop("_bounds"))
    order = [F.col(value).desc(), F.col(tie_key).asc()]
    w = Window.partitionBy("_band").orderBy(*order)
    local = (banded.withColumn("_local_rank", F.row_number().over(w))
                   .withColumn("_local_sum", F.sum(value).over(w.rowsBetween(Window.unboundedPreceding, 0))))
    totals = banded.groupBy("_band").agg(F.count(F.lit(1)).alias("_n"), F.sum(value).alias("_s"))
    before = Window.orderBy("_band").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_band",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off_n"),
        F.coalesce(F.sum("_s").over(before), F.lit(0)).alias("_off_s"))
    out = local.join(F.broadcast(offsets), "_band")
    return (out.withColumn(rank_col, (F.col("_off_n") + F.col("_local_rank")).cast("bigint"))
               .withColumn(running_col, F.col("_off_s") + F.col("_local_sum"))
               .drop("_band", "_local_rank", "_local_sum", "_off_n", "_off_s"))


def dense_ids(df: DataFrame, start, order: list[str], buckets: int = 64, id_col: str = "id") -> DataFrame:
    """Number rows ``start + 1, start + 2, ...`` in parallel: rows are hashed into buckets, numbered inside their
    bucket in ``order`` and shifted by the sizes of the buckets before them."""
    hashed = df.withColumn("_b", F.pmod(F.xxhash64(*[F.col(c) for c in order]), F.lit(buckets)))
    w = Window.partitionBy("_b").orderBy(*[F.col(c).asc_nulls_first() for c in order])
    local = hashed.withColumn("_i", F.row_number().over(w))
    sizes = hashed.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_b", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    start_col = start if not isinstance(start, (int,)) else F.lit(start)
    out = local.join(F.broadcast(offsets), "_b")
    return (out.withColumn(id_col, (start_col + F.col("_off") + F.col("_i")).cast("bigint"))
               .drop("_b", "_i", "_off"))


def _literal(value, dtype: T.DataType) -> Column:
    if value is None:
        return F.lit(None).cast(dtype)
    if isinstance(dtype, T.TimestampNTZType):
        return F.lit(value.isoformat(sep=" ")).cast(dtype)
    return F.lit(value).cast(dtype)


ONE_TASK_ROWS = 1_000_000


def global_row_number(df: DataFrame, keys: list[Column], rank_col: str = "rank", bands: int = 64,
                      sample_size: int = 20_000, one_task_rows: int = ONE_TASK_ROWS) -> DataFrame:
    """Add the 1-based position of every row in the ascending order of ``keys`` (nulls first), in parallel.

    Write each key so that its natural ascending order is the wanted one (for example ``price.isNull()`` before
    ``price`` for nulls last). Band bounds are quantiles of a bounded sample of the composite key; rows are
    numbered inside their band and shifted by the sizes of the bands before it, so no task holds more than about
    one band even when one leading key value (one product) covers much of the table. Keys should make rows
    unique, or ties are numbered in an arbitrary order. An input counted at no more than ``one_task_rows`` rows
    is numbered by one sorted task, which is cheaper than sampling.
    """
    keyed = df.withColumn("_k", F.struct(*[k.alias(f"k{i}") for i, k in enumerate(keys)]))
    kt = keyed.schema["_k"].dataType
    n = keyed.count()
    if n <= one_task_rows:
        return keyed.withColumn(rank_col, F.row_number().over(Window.orderBy("_k")).cast("bigint")).drop("_k")
    fraction = min(1.0, sample_size / n) if n else 1.0
    sample = [r[0] for r in keyed.select("_k").sample(fraction=fraction, seed=17).orderBy("_k").collect()]
    step = max(1, len(sample) // bands)
    bounds = sample[step::step][: bands - 1]
    arr = F.array(*[F.struct(*[_literal(v, f.dataType).alias(f.name) for v, f in zip(b, kt.fields)])
                    for b in bounds]) if bounds else F.array().cast(T.ArrayType(kt))
    banded = keyed.withColumn("_band", F.size(F.filter(arr, lambda b: b <= F.col("_k"))))
    local = banded.withColumn("_i", F.row_number().over(Window.partitionBy("_band").orderBy("_k")))
    sizes = banded.groupBy("_band").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_band").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_band", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    out = local.join(F.broadcast(offsets), "_band")
    return (out.withColumn(rank_col, (F.col("_off") + F.col("_i")).cast("bigint"))
               .drop("_k", "_band", "_i", "_off"))
