"""Small column helpers: time windows, null-safe sums and means, top-k with a rank column."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_AS_OF = "2026-07-01 00:00:00"
DEC38_4 = T.DecimalType(38, 4)
DEC38_2 = T.DecimalType(38, 2)


def as_datetime(value: str | datetime | date) -> datetime:
    if isinstance(value, datetime):
        return value
    if isinstance(value, date):
        return datetime(value.year, value.month, value.day)
    return datetime.fromisoformat(str(value))


def ts_literal(value: str | datetime | date) -> Column:
    """A TIMESTAMP_NTZ literal; constant, so comparisons with it reach the Parquet scan."""
    return F.lit(as_datetime(value).strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def window_start(as_of: str | datetime, days: int) -> datetime:
    return as_datetime(as_of) - timedelta(days=days)


def since(col: str | Column, as_of: str | datetime = DEFAULT_AS_OF, days: int = 30) -> Column:
    """Rows with ``col >= as_of - days``; no upper bound, nulls drop out."""
    c = F.col(col) if isinstance(col, str) else col
    return c >= ts_literal(window_start(as_of, days))


def in_window(df: DataFrame, col: str, as_of: str | datetime = DEFAULT_AS_OF, days: int = 30,
              branches: list[int] | None = None) -> DataFrame:
    """Scope a fact table to the analysis window and, optionally, to some branches."""
    out = df.where(since(col, as_of, days))
    if branches:
        out = out.where(F.col("branch_id").isin(list(branches)))
    return out


def blank(col: str | Column) -> Column:
    """True when the text is null or the empty string."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | (c == F.lit(""))


def null_or_zero(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | (c == F.lit(0))


def sum0(col: str, alias: str | None = None, dtype: T.DataType = DEC38_4) -> Column:
    """Sum that is 0 when every value is null."""
    return F.coalesce(F.sum(col), F.lit(0)).cast(dtype).alias(alias or col)


def added_sums(cols: list[str], alias: str, dtype: T.DataType = DEC38_4) -> Column:
    """``sum(a) + sum(b) + ...``, 0 when any of the sums is null (a column with no value at all)."""
    total = None
    for c in cols:
        total = F.sum(c) if total is None else total + F.sum(c)
    return F.coalesce(total, F.lit(0)).cast(dtype).alias(alias)


def mean(col: str, alias: str | None = None, default: float | None = None) -> Column:
    """Mean of the non-null values as double; ``default`` when there is none."""
    m = F.avg(F.col(col).cast("double"))
    if default is not None:
        m = F.coalesce(m, F.lit(float(default)))
    return m.alias(alias or col)


def dec(value) -> Column:
    """An exact decimal literal."""
    return F.lit(Decimal(str(value)))


def round_half_up(col: Column, scale: int, dtype: T.DataType) -> Column:
    """Decimal rounding, half away from zero, then a cast to the output type."""
    return F.round(col, scale).cast(dtype)


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based rank column in front.

    ``orderBy().limit()`` plans as a distributed TakeOrderedAndProject; the rank is numbered on at most k rows.
    """
    head = df.orderBy(*order).limit(k)
    ranked = head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    return ranked.select(rank_col, *[c for c in df.columns])


def latest_versions(df: DataFrame, key: str | list[str], version_col: str) -> DataFrame:
    """One row per key: the row with the greatest ``version_col``.

    Rows equal in key and version are copies, so which of them wins does not matter. ``max_by`` aggregates
    partially on the map side, so a key with many versions never lands whole in one task.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(c) for c in rest])
    agg = (df.where(F.col(version_col).isNotNull())
             .groupBy(*keys).agg(F.max_by(packed, F.col(version_col)).alias("_row")))
    return agg.select(*keys, *[F.col("_row." + c).alias(c) for c in rest]).select(*df.columns)
