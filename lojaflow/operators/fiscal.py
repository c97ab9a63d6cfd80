"""Fiscal aggregates over sale lines and configured tax classes, and the reform what-ifs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lojaflow.functions.columns import (DEFAULT_AS_OF, added_sums, blank, in_window, mean, sum0, top_k)

FISCAL_SUMS = ["gross", "net", "discount", "icms", "icms_st", "icms_withheld", "icms_substitute", "icms_effective",
               "pis", "pis_st", "cofins", "cofins_st", "ipi", "iss", "fcp_st", "cbs", "ibs"]


def fiscal_totals(lines: DataFrame, as_of=DEFAULT_AS_OF, days: int = 1) -> DataFrame:
    """The daily fiscal snapshot: 23 measures in one scan of the window's lines."""
    w = in_window(lines, "posted_at", as_of, days).where(
        F.col("gross").isNotNull() | F.col("icms").isNotNull() | F.col("icms_st").isNotNull())
    agg = w.agg(F.count(F.lit(1)).alias("items"),
                F.count_if(F.col("icms_st") > 0).alias("st_items"),
                F.count_if(F.col("discount") > 0).alias("discounted_items"),
                *[sum0(c) for c in FISCAL_SUMS],
                mean("discount_pct", "discount_pct_mean"), mean("mva_pct", "mva_pct_mean"),
                mean("icms_st_pct", "icms_st_pct_mean"))
    return agg.withColumn("discounted_share", F.when(F.col("items") > 0,
                                                     100.0 * F.col("discounted_items") / F.col("items")))


def ncm_profile(lines: DataFrame, as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Distinct and repeated NCM codes of all time, and recent lines without a code."""
    per_code = (lines.where(~blank("ncm")).groupBy("ncm").agg(F.count(F.lit(1)).alias("n"))
                .agg(F.count(F.lit(1)).alias("distinct_ncms"), F.count_if(F.col("n") > 1).alias("repeated_ncms")))
    missing = in_window(lines, "posted_at", as_of, days).agg(F.count_if(blank("ncm")).alias("lines_without_ncm"))
    return per_code.crossJoin(missing)


def cst_mix(lines: DataFrame, as_of=DEFAULT_AS_OF, days: int = 30, k: int = 20) -> DataFrame:
    """Lines and mean ICMS, PIS and COFINS rates per CST (null its own group), most lines first."""
    per = in_window(lines, "posted_at", as_of, days).groupBy("cst").agg(
        F.count(F.lit(1)).alias("lines"), mean("icms_pct", "mean_icms_pct"), mean("pis_pct", "mean_pis_pct"),
        mean("cofins_pct", "mean_cofins_pct"))
    return top_k(per, [F.desc("lines"), F.col("cst").asc_nulls_first()], k)


def code_frequency(lines: DataFrame, as_of=DEFAULT_AS_OF, days: int = 30, cfop_k: int = 15, cst_k: int = 8,
                   ncm_k: int = 15) -> DataFrame:
    """Top CFOP and CST codes of the window and top repeated NCM codes of all time."""
    w = in_window(lines, "posted_at", as_of, days)

    def ranked(df: DataFrame, column: str, k: int, min_lines: int) -> DataFrame:
        per = (df.where(~blank(column)).groupBy(F.col(column).alias("code"))
               .agg(F.count(F.lit(1)).alias("lines")).where(F.col("lines") >= min_lines))
        return top_k(per, [F.desc("lines"), F.asc("code")], k).select(
            F.lit(column).alias("code_column"), "rank", "code", "lines")

    return (ranked(w, "cfop", cfop_k, 1).unionByName(ranked(w, "cst", cst_k, 1))
            .unionByName(ranked(lines, "ncm", ncm_k, 2)))


def tax_burden(lines: DataFrame, as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """ICMS, PIS plus COFINS, CBS and IBS totals, the first two also as a share of gross."""
    agg = in_window(lines, "posted_at", as_of, days).agg(
        added_sums(["icms", "icms_st", "icms_withheld"], "icms_total"), added_sums(["pis", "cofins"], "pis_cofins"),
        sum0("cbs"), sum0("ibs"), sum0("gross"))

    def share(c: str) -> F.Column:
        return F.when(F.col("gross") != 0, 100.0 * F.col(c).cast("double") / F.col("gross").cast("double"))

    return agg.withColumn("icms_share", share("icms_total")).withColumn("pis_cofins_share", share("pis_cofins"))


def _class_means(tax_classes: DataFrame) -> DataFrame:
    return tax_classes.groupBy("cst").agg(
        F.count(F.lit(1)).alias("classes"),
        *[mean(c, c, default=0.0) for c in ["icms_pct", "pis_pct", "cofins_pct", "icms_st_pct", "cbs_pct",
                                             "ibs_state_pct", "ibs_city_pct"]])


def tax_class_rates(tax_classes: DataFrame, as_of=DEFAULT_AS_OF, k: int = 12) -> DataFrame:
    """Mean configured ICMS, PIS and COFINS rates per CST, the k largest groups, as a dated snapshot."""
    per = _class_means(tax_classes).select(
        "cst", "classes", F.col("icms_pct").alias("mean_icms_pct"), F.col("pis_pct").alias("mean_pis_pct"),
        F.col("cofins_pct").alias("mean_cofins_pct"))
    top = top_k(per, [F.desc("classes"), F.col("cst").asc_nulls_first()], k)
    return top.select(F.to_date(F.lit(str(as_of)[:10])).alias("snapshot_date"), *top.columns)


def _future(cbs_mean: F.Column, ibs_state: F.Column, ibs_city: F.Column, cbs: float, ibs: float) -> F.Column:
    recorded = cbs_mean + ibs_state + ibs_city
    return F.when(recorded > 0, recorded).otherwise(F.lit(float(cbs) + float(ibs)))


def reform_impact_by_class(tax_classes: DataFrame, cbs: float = 8.0, ibs: float = 15.5, k: int = 12) -> DataFrame:
    """Per CST, the current ICMS+PIS+COFINS burden against the reform's CBS+IBS burden."""
    per = _class_means(tax_classes)
    current = F.col("icms_pct") + F.col("pis_pct") + F.col("cofins_pct")
    future = _future(F.col("cbs_pct"), F.col("ibs_state_pct"), F.col("ibs_city_pct"), cbs, ibs)
    per = per.select("cst", "classes", F.col("icms_st_pct").alias("icms_st"), current.alias("current_burden"),
                     future.alias("future_burden"), (future - current).alias("difference"))
    return top_k(per, [F.desc("classes"), F.col("cst").asc_nulls_first()], k)


def reform_price_impact(lines: DataFrame, as_of=DEFAULT_AS_OF, days: int = 30, cbs: float = 8.0,
                        ibs: float = 15.5) -> DataFrame:
    """The average window line's margin today, and its price and margin if the extra burden is passed on."""
    m = in_window(lines, "posted_at", as_of, days).agg(
        F.count(F.lit(1)).alias("lines"), mean("cost", "cost", 0.0), mean("gross", "price", 0.0),
        mean("icms_pct", "icms"), mean("pis_pct", "pis"), mean("cofins_pct", "cofins"),
        mean("cbs_pct", "cbs_m"), mean("ibs_state_pct", "ibs_s"), mean("ibs_city_pct", "ibs_c"))
    current = F.coalesce(F.col("icms") + F.col("pis") + F.col("cofins"), F.lit(0.0))
    recorded = F.coalesce(F.col("cbs_m") + F.col("ibs_s") + F.col("ibs_c"), F.lit(0.0))
    future = F.when(recorded > 0, recorded).otherwise(F.lit(float(cbs) + float(ibs)))
    out = (m.where(F.col("price") > 0)
           .withColumn("current_burden", current).withColumn("future_burden", future)
           .withColumn("delta", F.col("future_burden") - F.col("current_burden"))
           .withColumn("margin", 100.0 * (F.col("price") - F.col("cost")) / F.col("price"))
           .withColumn("new_price", F.when(F.col("delta") > 0, F.col("price") * (1 + F.col("delta") / 100.0))
                       .otherwise(F.col("price")))
           .withColumn("new_margin", 100.0 * (F.col("new_price") - F.col("cost")) / F.col("new_price"))
           .withColumn("price_change", 100.0 * (F.col("new_price") - F.col("price")) / F.col("price")))
    return out.select("lines", "cost", "price", "margin", "current_burden", "future_burden", "delta", "new_price",
                      "new_margin", "price_change")
