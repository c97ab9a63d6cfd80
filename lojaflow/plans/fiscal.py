"""Fiscal aggregate jobs and the reform what-ifs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lojaflow.operators import fiscal
from lojaflow.sources.store import VersionedTable
from lojaflow.sources.tables import read_table


def run_fiscal_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return fiscal.fiscal_totals(read_table(spark, data_dir, "movement_lines"))


def run_ncm_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return fiscal.ncm_profile(read_table(spark, data_dir, "movement_lines"))


def run_cst_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return fiscal.cst_mix(read_table(spark, data_dir, "movement_lines"))


def run_code_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return fiscal.code_frequency(read_table(spark, data_dir, "movement_lines"))


def run_tax_burden(spark: SparkSession, data_dir: str) -> DataFrame:
    return fiscal.tax_burden(read_table(spark, data_dir, "movement_lines"))


def run_tax_class_rates(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The rates of the day; with ``out_dir``, also stored there in place of an earlier snapshot of that day."""
    rates = fiscal.tax_class_rates(read_table(spark, data_dir, "tax_classes"))
    if out_dir:
        VersionedTable(spark, f"{out_dir}/tax_class_rates").replace(rates, ["snapshot_date"])
    return rates


def run_reform_impact_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return fiscal.reform_impact_by_class(read_table(spark, data_dir, "tax_classes"))


def run_reform_price_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return fiscal.reform_price_impact(read_table(spark, data_dir, "movement_lines"))


# Independent SQL statements of the same aggregates, with the default parameters (as of 2026-07-01 00:00).

_W30 = "w AS (SELECT * FROM movement_lines WHERE posted_at >= TIMESTAMP '2026-06-01 00:00:00')"

FISCAL_TOTALS_SQL = """
WITH w AS (SELECT * FROM movement_lines WHERE posted_at >= TIMESTAMP '2026-06-30 00:00:00'
           AND (gross IS NOT NULL OR icms IS NOT NULL OR icms_st IS NOT NULL))
SELECT count(*) AS items, count(*) FILTER (WHERE icms_st > 0) AS st_items,
       count(*) FILTER (WHERE discount > 0) AS discounted_items,
       coalesce(sum(gross), 0) AS gross, coalesce(sum(net), 0) AS net, coalesce(sum(discount), 0) AS discount,
       coalesce(sum(icms), 0) AS icms, coalesce(sum(icms_st), 0) AS icms_st,
       coalesce(sum(icms_withheld), 0) AS icms_withheld, coalesce(sum(icms_substitute), 0) AS icms_substitute,
       coalesce(sum(icms_effective), 0) AS icms_effective, coalesce(sum(pis), 0) AS pis,
       coalesce(sum(pis_st), 0) AS pis_st, coalesce(sum(cofins), 0) AS cofins,
       coalesce(sum(cofins_st), 0) AS cofins_st, coalesce(sum(ipi), 0) AS ipi, coalesce(sum(iss), 0) AS iss,
       coalesce(sum(fcp_st), 0) AS fcp_st, coalesce(sum(cbs), 0) AS cbs, coalesce(sum(ibs), 0) AS ibs,
       avg(CAST(discount_pct AS DOUBLE)) AS discount_pct_mean, avg(CAST(mva_pct AS DOUBLE)) AS mva_pct_mean,
       avg(CAST(icms_st_pct AS DOUBLE)) AS icms_st_pct_mean,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE discount > 0) / count(*) END AS discounted_share
FROM w
"""

NCM_PROFILE_SQL = f"""
WITH {_W30},
c AS (SELECT ncm, count(*) AS n FROM movement_lines WHERE ncm IS NOT NULL AND ncm <> '' GROUP BY ncm)
SELECT (SELECT count(*) FROM c) AS distinct_ncms, (SELECT count(*) FROM c WHERE n > 1) AS repeated_ncms,
       (SELECT count(*) FROM w WHERE ncm IS NULL OR ncm = '') AS lines_without_ncm
"""

CST_MIX_SQL = f"""
WITH {_W30},
g AS (SELECT cst, count(*) AS lines, avg(CAST(icms_pct AS DOUBLE)) AS mean_icms_pct,
             avg(CAST(pis_pct AS DOUBLE)) AS mean_pis_pct, avg(CAST(cofins_pct AS DOUBLE)) AS mean_cofins_pct
      FROM w GROUP BY cst)
SELECT CAST(row_number() OVER (ORDER BY lines DESC, cst NULLS FIRST) AS INTEGER) AS rank, *
FROM g ORDER BY lines DESC, cst NULLS FIRST LIMIT 20
"""

CODE_FREQUENCY_SQL = f"""
WITH {_W30},
cf AS (SELECT cfop AS code, count(*) AS lines FROM w WHERE cfop IS NOT NULL AND cfop <> '' GROUP BY 1),
cs AS (SELECT cst AS code, count(*) AS lines FROM w WHERE cst IS NOT NULL AND cst <> '' GROUP BY 1),
nc AS (SELECT ncm AS code, count(*) AS lines FROM movement_lines WHERE ncm IS NOT NULL AND ncm <> ''
       GROUP BY 1 HAVING count(*) > 1),
r AS (
  SELECT 'cfop' AS code_column, row_number() OVER (ORDER BY lines DESC, code) AS rank, code, lines FROM cf
  UNION ALL SELECT 'cst', row_number() OVER (ORDER BY lines DESC, code), code, lines FROM cs
  UNION ALL SELECT 'ncm', row_number() OVER (ORDER BY lines DESC, code), code, lines FROM nc)
SELECT code_column, CAST(rank AS INTEGER) AS rank, code, lines FROM r
WHERE (code_column = 'cfop' AND rank <= 15) OR (code_column = 'cst' AND rank <= 8)
   OR (code_column = 'ncm' AND rank <= 15)
"""

TAX_BURDEN_SQL = f"""
WITH {_W30},
a AS (SELECT coalesce(sum(icms) + sum(icms_st) + sum(icms_withheld), 0) AS icms_total,
             coalesce(sum(pis) + sum(cofins), 0) AS pis_cofins, coalesce(sum(cbs), 0) AS cbs,
             coalesce(sum(ibs), 0) AS ibs, coalesce(sum(gross), 0) AS gross FROM w)
SELECT *, CASE WHEN gross <> 0 THEN 100.0 * CAST(icms_total AS DOUBLE) / CAST(gross AS DOUBLE) END AS icms_share,
       CASE WHEN gross <> 0 THEN 100.0 * CAST(pis_cofins AS DOUBLE) / CAST(gross AS DOUBLE) END
         AS pis_cofins_share
FROM a
"""

TAX_CLASS_RATES_SQL = """
WITH g AS (SELECT cst, count(*) AS classes, coalesce(avg(CAST(icms_pct AS DOUBLE)), 0) AS mean_icms_pct,
                  coalesce(avg(CAST(pis_pct AS DOUBLE)), 0) AS mean_pis_pct,
                  coalesce(avg(CAST(cofins_pct AS DOUBLE)), 0) AS mean_cofins_pct
           FROM tax_classes GROUP BY cst)
SELECT DATE '2026-07-01' AS snapshot_date,
       CAST(row_number() OVER (ORDER BY classes DESC, cst NULLS FIRST) AS INTEGER) AS rank, *
FROM g ORDER BY classes DESC, cst NULLS FIRST LIMIT 12
"""

REFORM_IMPACT_BY_CLASS_SQL = """
WITH g AS (SELECT cst, count(*) AS classes,
                  coalesce(avg(CAST(icms_pct AS DOUBLE)), 0) AS i, coalesce(avg(CAST(pis_pct AS DOUBLE)), 0) AS p,
                  coalesce(avg(CAST(cofins_pct AS DOUBLE)), 0) AS c,
                  coalesce(avg(CAST(icms_st_pct AS DOUBLE)), 0) AS icms_st,
                  coalesce(avg(CAST(cbs_pct AS DOUBLE)), 0) + coalesce(avg(CAST(ibs_state_pct AS DOUBLE)), 0)
                    + coalesce(avg(CAST(ibs_city_pct AS DOUBLE)), 0) AS rec
           FROM tax_classes GROUP BY cst),
h AS (SELECT cst, classes, icms_st, i + p + c AS current_burden,
             CASE WHEN rec > 0 THEN rec ELSE 23.5 END AS future_burden FROM g)
SELECT CAST(row_number() OVER (ORDER BY classes DESC, cst NULLS FIRST) AS INTEGER) AS rank, cst, classes, icms_st,
       current_burden, future_burden, future_burden - current_burden AS difference
FROM h ORDER BY classes DESC, cst NULLS FIRST LIMIT 12
"""

REFORM_PRICE_IMPACT_SQL = f"""
WITH {_W30},
m AS (SELECT count(*) AS lines, coalesce(avg(CAST(cost AS DOUBLE)), 0) AS cost,
             coalesce(avg(CAST(gross AS DOUBLE)), 0) AS price,
             coalesce(avg(CAST(icms_pct AS DOUBLE)) + avg(CAST(pis_pct AS DOUBLE))
                      + avg(CAST(cofins_pct AS DOUBLE)), 0) AS current_burden,
             coalesce(avg(CAST(cbs_pct AS DOUBLE)) + avg(CAST(ibs_state_pct AS DOUBLE))
                      + avg(CAST(ibs_city_pct AS DOUBLE)), 0) AS rec FROM w),
f AS (SELECT *, CASE WHEN rec > 0 THEN rec ELSE 23.5 END AS future_burden FROM m WHERE price > 0),
d AS (SELECT *, future_burden - current_burden AS delta FROM f),
p AS (SELECT *, CASE WHEN delta > 0 THEN price * (1 + delta / 100.0) ELSE price END AS new_price FROM d)
SELECT lines, cost, price, 100.0 * (price - cost) / price AS margin, current_burden, future_burden, delta,
       new_price, 100.0 * (new_price - cost) / new_price AS new_margin, 100.0 * (new_price - price) / price
       AS price_change
FROM p
"""
