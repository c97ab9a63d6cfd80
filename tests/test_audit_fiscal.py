import datetime as dt
from decimal import Decimal

import pytest

from lojaflow.operators import audit
from lojaflow.plans import audit as audit_jobs
from lojaflow.plans import fiscal as fiscal_jobs
from tests.oracle import assert_same

CASES = [
    (audit_jobs.run_below_cost_sales, audit_jobs.BELOW_COST_SALES_SQL, None),
    (audit_jobs.run_excessive_discounts, audit_jobs.EXCESSIVE_DISCOUNTS_SQL, None),
    (audit_jobs.run_duplicate_parties, audit_jobs.DUPLICATE_PARTIES_SQL, None),
    (audit_jobs.run_incomplete_movements, audit_jobs.INCOMPLETE_MOVEMENTS_SQL, None),
    (audit_jobs.run_products_without_tax_class, audit_jobs.PRODUCTS_WITHOUT_TAX_CLASS_SQL, None),
    (audit_jobs.run_seller_discounts, audit_jobs.SELLER_DISCOUNTS_SQL, None),
    (audit_jobs.run_st_without_cest, audit_jobs.ST_WITHOUT_CEST_SQL, None),
    (audit_jobs.run_abnormal_icms_rates, audit_jobs.ABNORMAL_ICMS_RATES_SQL, None),
    (audit_jobs.run_ncm_rule_coverage, audit_jobs.NCM_RULE_COVERAGE_SQL, None),
    (audit_jobs.run_reform_audit, audit_jobs.REFORM_AUDIT_SQL, None),
    (fiscal_jobs.run_fiscal_totals, fiscal_jobs.FISCAL_TOTALS_SQL, None),
    (fiscal_jobs.run_ncm_profile, fiscal_jobs.NCM_PROFILE_SQL, None),
    (fiscal_jobs.run_cst_mix, fiscal_jobs.CST_MIX_SQL, None),
    (fiscal_jobs.run_code_frequency, fiscal_jobs.CODE_FREQUENCY_SQL, None),
    (fiscal_jobs.run_tax_burden, fiscal_jobs.TAX_BURDEN_SQL, None),
    (fiscal_jobs.run_tax_class_rates, fiscal_jobs.TAX_CLASS_RATES_SQL, None),
    (fiscal_jobs.run_reform_impact_by_class, fiscal_jobs.REFORM_IMPACT_BY_CLASS_SQL, None),
    (fiscal_jobs.run_reform_price_impact, fiscal_jobs.REFORM_PRICE_IMPACT_SQL, None),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, scale, job, sql, key):
    import os
    d = os.path.join(data_root, scale)
    assert_same(job(spark, d), sql, d, sort_by=key)


def test_risk_alerts_fire_only_when_counted(spark, sf001):
    rows = {r.check: r for r in audit_jobs.run_risk_alerts(spark, sf001).collect()}
    assert all(r.occurrences > 0 for r in rows.values())
    assert rows["below_cost_sales"].amount < 0
    assert all(r.amount is None for c, r in rows.items() if c != "below_cost_sales")
    assert {r.severity for r in rows.values()} <= {"high", "medium", "low"}


def test_below_cost_positive_only_switch(spark):
    schema = ("line_id bigint, movement_id bigint, product_id bigint, posted_at timestamp_ntz, "
              "net decimal(19,4), cost decimal(19,4), discount decimal(19,4)")
    d = dt.datetime(2026, 6, 30)
    rows = [(1, 1, 1, d, Decimal(0), Decimal(10), Decimal(0)), (2, 1, 1, d, Decimal(5), Decimal(10), Decimal(1)),
            (3, 1, 1, d, Decimal(5), None, Decimal(1)), (4, 1, 1, None, Decimal(5), Decimal(10), Decimal(1))]
    lines = spark.createDataFrame(rows, schema)
    assert sorted(r.line_id for r in audit.below_cost_sales(lines).collect()) == [2]
    assert sorted(r.line_id for r in audit.below_cost_sales(lines, positive_only=False).collect()) == [1, 2]
