"""The daily findings job: run the day's sales, audit, alert, fiscal and tax, ABC, cross-sell and what-if analyses
and gather their results into one dated findings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lojaflow.functions.columns import DEFAULT_AS_OF, as_datetime
from lojaflow.operators.findings import FINDINGS_COLUMNS, as_findings, count_finding, daily_findings, store_findings
from lojaflow.plans import audit, fiscal, sales

MODULES = ("sales", "audit", "alerts", "tax", "abc", "cross_sell", "what_if")


def module_results(spark: SparkSession, data_dir: str, module: str) -> list[DataFrame]:
    """The findings of one module, one DataFrame per analysis."""
    def run(job) -> DataFrame:
        return job(spark, data_dir)

    if module == "sales":
        return [as_findings(run(sales.run_top_products), module, "top_products", ["product_id"], ["net", "lines"]),
                as_findings(run(sales.run_customer_ranking), module, "customer_ranking", ["party_id"]),
                as_findings(run(sales.run_seller_ranking), module, "seller_ranking", ["seller_id"]),
                as_findings(run(sales.run_daily_sales_trend), module, "daily_sales_trend", ["day"]),
                as_findings(run(sales.run_sales_summary), module, "sales_summary")]
    if module == "audit":
        incomplete = run(audit.run_incomplete_movements).agg(
            F.count_if("missing_operation").alias("missing_operation"), F.count_if("missing_party").alias("missing_party"))
        return [count_finding(run(audit.run_below_cost_sales), module, "below_cost_sales", ["loss"]),
                count_finding(run(audit.run_excessive_discounts), module, "excessive_discounts"),
                count_finding(run(audit.run_duplicate_parties), module, "duplicate_parties"),
                as_findings(incomplete, module, "incomplete_movements"),
                count_finding(run(audit.run_products_without_tax_class), module, "products_without_tax_class"),
                as_findings(run(audit.run_seller_discounts), module, "seller_discounts", ["seller_id"]),
                count_finding(run(audit.run_st_without_cest), module, "st_without_cest")]
    if module == "alerts":
        return [as_findings(run(audit.run_risk_alerts), module, "risk_alerts", ["check", "severity"])]
    if module == "tax":
        return [as_findings(run(fiscal.run_fiscal_totals), module, "fiscal_totals"),
                as_findings(run(fiscal.run_tax_burden), module, "tax_burden"),
                as_findings(run(fiscal.run_ncm_profile), module, "ncm_profile"),
                as_findings(run(fiscal.run_cst_mix), module, "cst_mix", ["cst"]),
                as_findings(run(audit.run_abnormal_icms_rates), module, "abnormal_icms_rates"),
                as_findings(run(audit.run_ncm_rule_coverage), module, "ncm_rule_coverage", ["ncm"]),
                as_findings(run(audit.run_reform_audit), module, "reform_audit", ["metric", "confidence"])]
    if module == "abc":
        return [as_findings(run(sales.run_abc_xyz_summary), module, "abc_xyz_summary", ["class_group"],
                            ["products"])]
    if module == "cross_sell":
        return [as_findings(run(sales.run_cross_sell_pairs), module, "cross_sell_pairs",
                            ["product_a", "product_b"])]
    if module == "what_if":
        return [as_findings(run(fiscal.run_reform_impact_by_class), module, "reform_impact_by_class", ["cst"]),
                as_findings(run(fiscal.run_reform_price_impact), module, "reform_price_impact")]
    raise ValueError(f"unknown module {module!r}")


def run_daily_findings(spark: SparkSession, data_dir: str, modules=MODULES, out_dir: str | None = None) -> DataFrame:
    """The findings of ``modules`` for the analyses' day (their common as-of time). With ``out_dir`` they are
    stored there (replacing those modules' rows of that day) and the stored rows of the day are returned."""
    results = [r for m in modules for r in module_results(spark, data_dir, m)]
    findings = daily_findings(results, DEFAULT_AS_OF)
    if out_dir is None:
        return findings
    store_findings(findings, out_dir)
    day = as_datetime(DEFAULT_AS_OF).date()
    return spark.read.parquet(out_dir).where(F.col("day") == F.lit(day)).select(*FINDINGS_COLUMNS)
