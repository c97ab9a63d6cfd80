"""Audit checks: each returns the offending rows; the alert and readiness reports aggregate them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lojaflow.functions.columns import (DEC38_2, DEC38_4, DEFAULT_AS_OF, added_sums, blank, in_window, mean,
                                        null_or_zero, round_half_up, top_k)
from lojaflow.operators.sales import current_movements

SUBSTITUTION_CSTS = ["10", "30", "70", "90"]


def below_cost_sales(lines: DataFrame, as_of=DEFAULT_AS_OF, days: int = 30, positive_only: bool = True) -> DataFrame:
    """Lines sold for less than their recorded cost (cost as stored, not times quantity), with the loss."""
    cond = (F.col("cost") > 0) & (F.col("net") < F.col("cost"))
    if positive_only:
        cond = cond & (F.col("net") > 0)
    return (in_window(lines, "posted_at", as_of, days).where(cond)
            .select("line_id", "movement_id", "product_id", "net", "cost", "discount",
                    (F.col("net") - F.col("cost")).alias("loss")))


def excessive_discounts(lines: DataFrame, as_of=DEFAULT_AS_OF, days: int = 30, pct: float = 20) -> DataFrame:
    """Lines whose discount percentage is strictly above ``pct``."""
    return (in_window(lines, "posted_at", as_of, days).where(F.col("discount_pct") > F.lit(pct))
            .select("line_id", "movement_id", "product_id", "discount_pct", "discount"))


def party_tax_id() -> F.Column:
    """Company id when filled, else personal id; no normalisation."""
    return (F.when(~blank("cnpj"), F.col("cnpj")).when(~blank("cpf"), F.col("cpf")))


def duplicate_parties(parties: DataFrame) -> DataFrame:
    """Tax ids held by two or more parties (map-side counts, so a hot id never gathers its rows)."""
    return (parties.select(party_tax_id().alias("tax_id")).where(F.col("tax_id").isNotNull())
            .groupBy("tax_id").agg(F.count(F.lit(1)).alias("parties")).where(F.col("parties") > 1))


def incomplete_movements(movements: DataFrame, as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Current sale headers of the window lacking an operation type or a party."""
    current = in_window(current_movements(movements, ["operation_id", "party_id", "moved_at"]), "moved_at",
                        as_of, days)
    return (current.select("movement_id", null_or_zero("operation_id").alias("missing_operation"),
                           null_or_zero("party_id").alias("missing_party"))
            .where(F.col("missing_operation") | F.col("missing_party")))


def products_without_tax_class(products: DataFrame) -> DataFrame:
    """Products with neither an inbound nor an outbound tax class."""
    return (products.where(null_or_zero("tax_class_in") & null_or_zero("tax_class_out"))
            .select("product_id", "code", "name"))


def seller_discounts(movements: DataFrame, as_of=DEFAULT_AS_OF, days: int = 30, k: int = 10) -> DataFrame:
    """Sellers with the highest mean discount amount per order."""
    current = in_window(current_movements(movements, ["seller_id", "discount", "moved_at"]), "moved_at", as_of,
                        days)
    per = (current.withColumn("seller_id", F.coalesce(F.col("seller_id"), F.lit(0)).cast("int"))
           .groupBy("seller_id").agg(mean("discount", "mean_discount", default=0.0),
                                     F.count(F.lit(1)).alias("orders")))
    return top_k(per, [F.desc("mean_discount"), F.asc("seller_id")], k)


def st_without_cest(lines: DataFrame, as_of=DEFAULT_AS_OF, days: int = 30, codes=None) -> DataFrame:
    """Substitution lines (CST 10, 30, 70, 90 by default) without a CEST code."""
    codes = list(codes or SUBSTITUTION_CSTS)
    return (in_window(lines, "posted_at", as_of, days)
            .where(F.col("cst").isin(codes) & blank("cest"))
            .select("line_id", "movement_id", "product_id", "cst", "cest"))


def abnormal_icms_rates(lines: DataFrame, as_of=DEFAULT_AS_OF, days: int = 30, lo: float = 0,
                        hi: float = 20) -> DataFrame:
    """One row: lines with an ICMS rate outside [lo, hi], and the mean ICMS and ICMS-ST rates."""
    w = in_window(lines, "posted_at", as_of, days)
    return w.agg(F.count_if((F.col("icms_pct") < F.lit(lo)) | (F.col("icms_pct") > F.lit(hi)))
                 .alias("abnormal_lines"),
                 mean("icms_pct", "mean_icms_pct"), mean("icms_st_pct", "mean_icms_st_pct"))


def ncm_usage(lines: DataFrame, as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Window lines per filled NCM code."""
    return (in_window(lines, "posted_at", as_of, days).where(~blank("ncm"))
            .groupBy("ncm").agg(F.count(F.lit(1)).alias("lines")))


def ncm_rule_coverage(lines: DataFrame, ncm_rules: DataFrame, as_of=DEFAULT_AS_OF, days: int = 30,
                      k: int = 10) -> DataFrame:
    """The k most used NCM codes of the window, then flagged by whether a rule names them exactly."""
    top = top_k(ncm_usage(lines, as_of, days), [F.desc("lines"), F.asc("ncm")], k)
    covered = (ncm_rules.select("ncm").join(F.broadcast(top.select("ncm")), "ncm", "left_semi").distinct()
               .withColumn("has_rule", F.lit(True)))
    return (top.join(F.broadcast(covered), "ncm", "left")
            .select("rank", "ncm", "lines", F.coalesce(F.col("has_rule"), F.lit(False)).alias("has_rule")))


def _line_checks(lines: DataFrame, as_of, days: int) -> DataFrame:
    """One pass over the window lines for every line-level check."""
    w = in_window(lines, "posted_at", as_of, days)
    below = (F.col("cost") > 0) & (F.col("net") < F.col("cost"))
    return w.agg(
        F.count_if(F.col("cst").isin(SUBSTITUTION_CSTS) & blank("cest")).alias("st_without_cest"),
        F.count_if(below).alias("below_cost_sales"),
        F.sum(F.when(below, F.col("net") - F.col("cost"))).cast(DEC38_4).alias("below_cost_amount"),
        F.count_if(F.col("discount_pct") > 20).alias("excessive_discounts"),
        F.count_if((F.col("icms_pct") < 0) | (F.col("icms_pct") > 20)).alias("abnormal_icms_rates"),
        F.count_if(blank("ncm")).alias("lines_without_ncm"),
        F.coalesce(F.sum("cbs"), F.lit(0)).alias("cbs_total"),
        F.coalesce(F.sum("ibs"), F.lit(0)).alias("ibs_total"),
        added_sums(["icms", "pis", "cofins"], "current_taxes"))


def risk_alerts(lines: DataFrame, parties: DataFrame, products: DataFrame, ncm_rules: DataFrame,
                as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """One row per check that fires: check, severity, occurrences, amount (below-cost loss only), detail."""
    checks = _line_checks(lines, as_of, days)
    dup = duplicate_parties(parties).agg(F.count(F.lit(1)).alias("duplicate_parties"))
    untaxed = products_without_tax_class(products).agg(F.count(F.lit(1)).alias("products_without_tax_class"))
    uncovered = (ncm_rule_coverage(lines, ncm_rules, as_of, days)
                 .agg(F.count_if(~F.col("has_rule")).alias("ncm_without_rule"),
                      F.array_join(F.slice(F.transform(F.array_sort(F.collect_list(
                          F.when(~F.col("has_rule"), F.struct("rank", "ncm")))), lambda x: x["ncm"]), 1, 5),
                          ", ").alias("uncovered_list")))
    one = checks.crossJoin(dup).crossJoin(untaxed).crossJoin(uncovered)
    spec = [
        ("st_without_cest", "high", "substitution lines without a CEST code"),
        ("below_cost_sales", "high", "lines sold below their recorded cost"),
        ("excessive_discounts", "medium", "lines with a discount above 20%"),
        ("duplicate_parties", "medium", "tax ids shared by several parties"),
        ("abnormal_icms_rates", "medium", "lines with an ICMS rate below 0% or above 20%"),
        ("ncm_without_rule", "medium", "top-10 NCM codes without a reform rule"),
        ("products_without_tax_class", "low", "products without inbound and outbound tax class"),
    ]
    rows = []
    for check, severity, text in spec:
        amount = F.col("below_cost_amount") if check == "below_cost_sales" else F.lit(None).cast(DEC38_4)
        detail = F.format_string("%d " + text.replace("%", "%%"), F.col(check))
        if check == "ncm_without_rule":
            detail = F.concat(detail, F.lit(": "), F.col("uncovered_list"))
        rows.append(F.struct(F.lit(check).alias("check"), F.lit(severity).alias("severity"),
                             F.col(check).cast("bigint").alias("occurrences"), amount.alias("amount"),
                             detail.alias("detail")))
    return one.select(F.inline(F.array(*rows))).where(F.col("occurrences") > 0)


def reform_audit(lines: DataFrame, ncm_rules: DataFrame, as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Readiness of the window's sales for the tax reform, one row per metric."""
    checks = _line_checks(lines, as_of, days)
    uncovered = ncm_rule_coverage(lines, ncm_rules, as_of, days).agg(
        F.count_if(~F.col("has_rule")).alias("uncovered_top_ncms"))
    with_rule = (ncm_rules.where(~blank("ncm")).select("ncm").distinct()
                 .agg(F.count(F.lit(1)).alias("ncms_with_rule")))
    one = checks.crossJoin(uncovered).crossJoin(with_rule)
    spec = [("lines_without_ncm", "high"), ("st_without_cest", "high"), ("cbs_total", "medium"),
            ("ibs_total", "medium"), ("current_taxes", "medium"), ("uncovered_top_ncms", "medium"),
            ("ncms_with_rule", "medium")]
    rows = [F.struct(F.lit(m).alias("metric"), F.lit(c).alias("confidence"),
                     round_half_up(F.col(m).cast(DEC38_4), 2, DEC38_2).alias("value")) for m, c in spec]
    return one.select(F.inline(F.array(*rows)))
