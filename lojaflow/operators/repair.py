"""Row by row comparison of a replica with its source, and the rows that repair it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def matched_rows(source: DataFrame, replica: DataFrame, key: str, version: str) -> DataFrame:
    """One row per key of either side with both sides' rows, ``source`` and ``replica``, null where a side has none.

    ``differing`` names the columns whose values differ, in table order; nulls equal each other only. ``status`` is
    'missing' (only the source has the key), 'orphan' (only the replica has it), 'stale' (the source has a later
    version), 'altered' (the rows differ otherwise) or null for equal rows. Both sides hold one row per key.
    """
    columns = source.columns
    sides = (rows.select(key, F.struct(*columns).alias(name)) for name, rows in (("source", source), ("replica", replica)))
    both = F.col("source").isNotNull() & F.col("replica").isNotNull()
    differing = F.array_compact(F.array(*(F.when(~F.col(f"source.{c}").eqNullSafe(F.col(f"replica.{c}")), F.lit(c)) for c in columns)))
    status = (F.when(F.col("replica").isNull(), "missing").when(F.col("source").isNull(), "orphan")
              .when(F.col(f"source.{version}") > F.col(f"replica.{version}"), "stale").when(F.size("differing") > 0, "altered"))
    joined = next(sides).join(next(sides), key, "full_outer")
    return joined.withColumn("differing", F.when(both, differing)).withColumn("status", status)


def differences(matched: DataFrame, key: str, amount: str) -> DataFrame:
    """Every key whose rows differ: status, differing columns, and by how much the source's ``amount`` is higher."""
    gap = F.coalesce(f"source.{amount}", F.lit(0)) - F.coalesce(f"replica.{amount}", F.lit(0))
    return matched.where("status is not null").select(key, "status", "differing", gap.cast("decimal(20,4)").alias(f"{amount}_difference"))


def repairs(matched: DataFrame) -> DataFrame:
    """The source's rows that the replica lacks or holds otherwise. Orphans stay, as deletions aren't replicated."""
    return matched.where(F.col("status").isin("missing", "stale", "altered")).select("source.*")
