"""Audit and alert jobs over the sale lines, headers, parties and products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lojaflow.operators import audit
from lojaflow.sources.tables import read_table


def run_below_cost_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.below_cost_sales(read_table(spark, data_dir, "movement_lines"))


def run_excessive_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.excessive_discounts(read_table(spark, data_dir, "movement_lines"))


def run_duplicate_parties(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.duplicate_parties(read_table(spark, data_dir, "parties"))


def run_incomplete_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.incomplete_movements(read_table(spark, data_dir, "movements"))


def run_products_without_tax_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.products_without_tax_class(read_table(spark, data_dir, "products"))


def run_seller_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.seller_discounts(read_table(spark, data_dir, "movements"))


def run_st_without_cest(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.st_without_cest(read_table(spark, data_dir, "movement_lines"))


def run_abnormal_icms_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.abnormal_icms_rates(read_table(spark, data_dir, "movement_lines"))


def run_ncm_rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.ncm_rule_coverage(read_table(spark, data_dir, "movement_lines"),
                                   read_table(spark, data_dir, "ncm_rules"))


def run_risk_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.risk_alerts(read_table(spark, data_dir, "movement_lines"), read_table(spark, data_dir, "parties"),
                             read_table(spark, data_dir, "products"), read_table(spark, data_dir, "ncm_rules"))


def run_reform_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.reform_audit(read_table(spark, data_dir, "movement_lines"), read_table(spark, data_dir, "ncm_rules"))


# Independent SQL statements of the same checks, with the default parameters (as of 2026-07-01 00:00).

_W = "w AS (SELECT * FROM movement_lines WHERE posted_at >= TIMESTAMP '2026-06-01 00:00:00')"
_CUR = """cur AS (SELECT * FROM movements
  QUALIFY row_number() OVER (PARTITION BY movement_id ORDER BY changed_at DESC) = 1)"""

BELOW_COST_SALES_SQL = f"""
WITH {_W}
SELECT line_id, movement_id, product_id, net, cost, discount, net - cost AS loss
FROM w WHERE cost > 0 AND net < cost AND net > 0
"""

EXCESSIVE_DISCOUNTS_SQL = f"""
WITH {_W} SELECT line_id, movement_id, product_id, discount_pct, discount FROM w WHERE discount_pct > 20
"""

DUPLICATE_PARTIES_SQL = """
WITH t AS (SELECT CASE WHEN cnpj IS NOT NULL AND cnpj <> '' THEN cnpj
                       WHEN cpf IS NOT NULL AND cpf <> '' THEN cpf END AS tax_id FROM parties)
SELECT tax_id, count(*) AS parties FROM t WHERE tax_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1
"""

INCOMPLETE_MOVEMENTS_SQL = f"""
WITH {_CUR}
SELECT movement_id, coalesce(operation_id, 0) = 0 AS missing_operation, coalesce(party_id, 0) = 0 AS missing_party
FROM cur WHERE moved_at >= TIMESTAMP '2026-06-01 00:00:00'
  AND (coalesce(operation_id, 0) = 0 OR coalesce(party_id, 0) = 0)
"""

PRODUCTS_WITHOUT_TAX_CLASS_SQL = """
SELECT product_id, code, name FROM products WHERE coalesce(tax_class_in, 0) = 0 AND coalesce(tax_class_out, 0) = 0
"""

SELLER_DISCOUNTS_SQL = f"""
WITH {_CUR},
g AS (SELECT CAST(coalesce(seller_id, 0) AS INTEGER) AS seller_id,
             coalesce(avg(CAST(discount AS DOUBLE)), 0) AS mean_discount, count(*) AS orders
      FROM cur WHERE moved_at >= TIMESTAMP '2026-06-01 00:00:00' GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY mean_discount DESC, seller_id) AS INTEGER) AS rank, *
FROM g ORDER BY mean_discount DESC, seller_id LIMIT 10
"""

ST_WITHOUT_CEST_SQL = f"""
WITH {_W} SELECT line_id, movement_id, product_id, cst, cest FROM w
WHERE cst IN ('10', '30', '70', '90') AND (cest IS NULL OR cest = '')
"""

ABNORMAL_ICMS_RATES_SQL = f"""
WITH {_W}
SELECT count(*) FILTER (WHERE icms_pct < 0 OR icms_pct > 20) AS abnormal_lines,
       avg(CAST(icms_pct AS DOUBLE)) AS mean_icms_pct, avg(CAST(icms_st_pct AS DOUBLE)) AS mean_icms_st_pct
FROM w
"""

NCM_RULE_COVERAGE_SQL = f"""
WITH {_W},
t AS (SELECT ncm, count(*) AS lines FROM w WHERE ncm IS NOT NULL AND ncm <> '' GROUP BY ncm
      ORDER BY lines DESC, ncm LIMIT 10)
SELECT CAST(row_number() OVER (ORDER BY lines DESC, ncm) AS INTEGER) AS rank, ncm, lines,
       EXISTS (SELECT 1 FROM ncm_rules r WHERE r.ncm = t.ncm) AS has_rule
FROM t
"""

REFORM_AUDIT_SQL = f"""
WITH {_W},
t AS (SELECT ncm, count(*) AS lines FROM w WHERE ncm IS NOT NULL AND ncm <> '' GROUP BY ncm
      ORDER BY lines DESC, ncm LIMIT 10),
m AS (
  SELECT 'lines_without_ncm' AS metric, 'high' AS confidence,
         CAST((SELECT count(*) FROM w WHERE ncm IS NULL OR ncm = '') AS DECIMAL(38, 4)) AS v
  UNION ALL SELECT 'st_without_cest', 'high',
         (SELECT count(*) FROM w WHERE cst IN ('10', '30', '70', '90') AND (cest IS NULL OR cest = ''))
  UNION ALL SELECT 'cbs_total', 'medium', (SELECT coalesce(sum(cbs), 0) FROM w)
  UNION ALL SELECT 'ibs_total', 'medium', (SELECT coalesce(sum(ibs), 0) FROM w)
  UNION ALL SELECT 'current_taxes', 'medium', (SELECT coalesce(sum(icms) + sum(pis) + sum(cofins), 0) FROM w)
  UNION ALL SELECT 'uncovered_top_ncms', 'medium',
         (SELECT count(*) FROM t WHERE NOT EXISTS (SELECT 1 FROM ncm_rules r WHERE r.ncm = t.ncm))
  UNION ALL SELECT 'ncms_with_rule', 'medium',
         (SELECT count(DISTINCT ncm) FROM ncm_rules WHERE ncm IS NOT NULL AND ncm <> ''))
SELECT metric, confidence, CAST(round(v, 2) AS DECIMAL(38, 2)) AS value FROM m
"""
