"""Sales report jobs: rankings, dead stock, daily trend, ABC/XYZ classes and cross-selling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lojaflow.operators import sales
from lojaflow.operators.customers import unified_customers
from lojaflow.operators.forecast import demand_forecast
from lojaflow.sources.store import VersionedTable
from lojaflow.sources.tables import read_table


def run_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.top_products(read_table(spark, data_dir, "movement_lines"))


def run_customer_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.customer_ranking(read_table(spark, data_dir, "movements"))


def run_seller_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.seller_ranking(read_table(spark, data_dir, "movements"))


def run_dead_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.dead_stock(read_table(spark, data_dir, "products"), read_table(spark, data_dir, "movement_lines"))


def run_daily_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.daily_sales_trend(read_table(spark, data_dir, "movements"))


def run_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.sales_summary(read_table(spark, data_dir, "movement_lines"),
                               read_table(spark, data_dir, "movements"),
                               read_table(spark, data_dir, "products"))


def run_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.abc_classes(read_table(spark, data_dir, "movement_lines"))


def run_xyz_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.xyz_classes(read_table(spark, data_dir, "movement_lines"))


def run_abc_xyz_snapshot(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The dated snapshot; with ``out_dir``, also merged into the stored snapshots there, and its 200 first products
    replace the stored current state."""
    snapshot = sales.abc_xyz_snapshot(read_table(spark, data_dir, "movement_lines"))
    if out_dir:
        VersionedTable(spark, f"{out_dir}/abc_xyz_snapshots").merge(snapshot, ["product_id", "snapshot_date"])
        VersionedTable(spark, f"{out_dir}/abc_xyz_current").commit(snapshot.where("rank <= 200"))
    return snapshot


def run_abc_xyz_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.abc_xyz_summary(read_table(spark, data_dir, "movement_lines"))


def run_cross_sell_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.cross_sell_pairs(read_table(spark, data_dir, "movement_lines"))


def run_branch_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales results per branch and month, with totals per branch, per month and for the company."""
    return sales.branch_results(read_table(spark, data_dir, "movement_lines"))


def run_unified_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per customer: party records of one tax id merged, with their orders and spending."""
    return unified_customers(read_table(spark, data_dir, "parties"), read_table(spark, data_dir, "movements"))


def run_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quantity every recently sold product is expected to sell in each of the next four weeks."""
    return demand_forecast(read_table(spark, data_dir, "movement_lines"))


# Independent SQL statements of the same reports, with the default parameters (as of 2026-07-01 00:00).

_CURRENT_MOVEMENTS = """
current_movements AS (
  SELECT * FROM movements
  QUALIFY row_number() OVER (PARTITION BY movement_id ORDER BY changed_at DESC) = 1)"""

TOP_PRODUCTS_SQL = """
WITH w AS (SELECT * FROM movement_lines WHERE posted_at >= TIMESTAMP '2026-06-01 00:00:00'),
g AS (
  SELECT product_id, count(*) AS lines,
         coalesce(sum(net), 0) AS net, coalesce(sum(gross), 0) AS gross, coalesce(sum(discount), 0) AS discount,
         coalesce(avg(CAST(discount_pct AS DOUBLE)), 0) AS discount_pct_mean, coalesce(sum(cost), 0) AS cost,
         coalesce(sum(icms) + sum(pis) + sum(cofins) + sum(icms_st) + sum(pis_st) + sum(cofins_st), 0) AS taxes
  FROM w GROUP BY product_id)
SELECT CAST(row_number() OVER (ORDER BY net DESC, product_id) AS INTEGER) AS rank, *
FROM g ORDER BY net DESC, product_id LIMIT 20
"""

CUSTOMER_RANKING_SQL = f"""
WITH {_CURRENT_MOVEMENTS},
g AS (SELECT coalesce(party_id, 0) AS party_id, count(*) AS orders, coalesce(sum(net), 0) AS value
      FROM current_movements WHERE moved_at >= TIMESTAMP '2026-06-01 00:00:00' GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY value DESC, party_id) AS INTEGER) AS rank, *
FROM g ORDER BY value DESC, party_id LIMIT 15
"""

SELLER_RANKING_SQL = f"""
WITH {_CURRENT_MOVEMENTS},
g AS (SELECT CAST(coalesce(seller_id, 0) AS INTEGER) AS seller_id, count(*) AS orders,
             coalesce(sum(net), 0) AS value
      FROM current_movements WHERE moved_at >= TIMESTAMP '2026-06-01 00:00:00' GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY value DESC, seller_id) AS INTEGER) AS rank, *
FROM g ORDER BY value DESC, seller_id LIMIT 15
"""

DEAD_STOCK_SQL = """
SELECT product_id, code, name FROM products p
WHERE NOT EXISTS (SELECT 1 FROM movement_lines l
                  WHERE l.product_id = p.product_id AND l.posted_at >= TIMESTAMP '2026-06-01 00:00:00')
"""

DAILY_SALES_TREND_SQL = f"""
WITH {_CURRENT_MOVEMENTS}
SELECT CAST(moved_at AS DATE) AS day, count(*) AS orders, coalesce(sum(net), 0) AS value
FROM current_movements WHERE moved_at >= TIMESTAMP '2026-06-01 00:00:00' GROUP BY 1
"""

SALES_SUMMARY_SQL = f"""
WITH {_CURRENT_MOVEMENTS},
w AS (SELECT * FROM movement_lines WHERE posted_at >= TIMESTAMP '2026-06-01 00:00:00'),
m AS (SELECT * FROM current_movements WHERE moved_at >= TIMESTAMP '2026-06-01 00:00:00'),
d AS (SELECT CAST(moved_at AS DATE) AS day, coalesce(sum(net), 0) AS value FROM m GROUP BY 1)
SELECT (SELECT count(DISTINCT product_id) FROM w) AS products_sold,
       (SELECT count(DISTINCT coalesce(party_id, 0)) FROM m) AS customers,
       (SELECT count(DISTINCT coalesce(seller_id, 0)) FROM m) AS sellers,
       (SELECT count(*) FROM products p WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.product_id = p.product_id))
         AS dead_products,
       (SELECT coalesce(avg(CAST(value AS DOUBLE)), 0) FROM d) AS mean_daily_revenue
"""

_ABC = """
w AS (SELECT * FROM movement_lines WHERE posted_at >= TIMESTAMP '2026-04-02 00:00:00'),
rev AS (SELECT product_id, coalesce(sum(net), 0) AS revenue, count(*) AS lines FROM w GROUP BY product_id),
tot AS (SELECT CASE WHEN coalesce(sum(revenue), 0) = 0 THEN 1 ELSE sum(revenue) END AS total FROM rev),
run AS (SELECT product_id, revenue, lines,
               row_number() OVER (ORDER BY revenue DESC, product_id) AS rank,
               sum(revenue) OVER (ORDER BY revenue DESC, product_id ROWS UNBOUNDED PRECEDING) AS running
        FROM rev),
abc AS (SELECT product_id, rank, revenue, lines, 100.0 * CAST(running AS DOUBLE) / CAST(total AS DOUBLE)
               AS running_share,
               CASE WHEN 100 * running <= 80 * total THEN 'A' WHEN 100 * running <= 95 * total THEN 'B'
                    ELSE 'C' END AS abc_class
        FROM run, tot)"""

_XYZ = """
wk AS (SELECT product_id, date_trunc('week', posted_at) AS week, count(*) AS n FROM w GROUP BY 1, 2),
st AS (SELECT product_id, count(*) AS weeks, sum(n) AS s, sum(n * n) AS q FROM wk GROUP BY 1),
xyz AS (SELECT product_id, weeks,
               round(sqrt(CAST(weeks * q - s * s AS DOUBLE)) / s, 2) AS cv,
               CASE WHEN 4 * (weeks * q - s * s) < s * s THEN 'X'
                    WHEN weeks * q - s * s < s * s THEN 'Y' ELSE 'Z' END AS xyz_class
        FROM st)"""

ABC_CLASSES_SQL = f"""
WITH {_ABC}
SELECT product_id, rank, revenue, running_share, abc_class FROM abc
"""

XYZ_CLASSES_SQL = f"""
WITH w AS (SELECT * FROM movement_lines WHERE posted_at >= TIMESTAMP '2026-04-02 00:00:00'), {_XYZ}
SELECT product_id, weeks, cv, xyz_class FROM xyz
"""

ABC_XYZ_SNAPSHOT_SQL = f"""
WITH {_ABC}, {_XYZ}
SELECT abc.product_id, DATE '2026-07-01' AS snapshot_date, rank, lines, revenue, abc_class, xyz_class, cv
FROM abc JOIN xyz USING (product_id) WHERE rank <= 500
"""

CROSS_SELL_PAIRS_SQL = """
WITH a AS (SELECT movement_id, product_id FROM movement_lines
           WHERE posted_at >= TIMESTAMP '2026-06-01 00:00:00'),
p AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_count
      FROM a JOIN movement_lines b ON a.movement_id = b.movement_id AND a.product_id < b.product_id
      GROUP BY 1, 2),
t AS (SELECT * FROM p ORDER BY pair_count DESC, product_a, product_b LIMIT 20)
SELECT CAST(row_number() OVER (ORDER BY pair_count DESC, product_a, product_b) AS INTEGER) AS rank,
       product_a, product_b, pair_count, (SELECT count(DISTINCT movement_id) FROM a) AS window_movements
FROM t
"""

ABC_XYZ_SUMMARY_SQL = f"""
WITH {_ABC}, {_XYZ},
j AS (SELECT abc.product_id, revenue, abc_class, xyz_class FROM abc JOIN xyz USING (product_id)),
g AS (SELECT * FROM (VALUES ('A'), ('B'), ('C'), ('X'), ('Y'), ('Z'), ('ALL')) v(class_group)),
c AS (SELECT abc_class AS class_group, count(*) AS n FROM j GROUP BY 1
      UNION ALL SELECT xyz_class, count(*) FROM j GROUP BY 1
      UNION ALL SELECT 'ALL', count(*) FROM j),
top_all AS (SELECT coalesce(list(product_id ORDER BY revenue DESC, product_id), []) AS top5
            FROM (SELECT * FROM j ORDER BY revenue DESC, product_id LIMIT 5)),
top_z AS (SELECT coalesce(list(product_id ORDER BY revenue DESC, product_id), []) AS top5
          FROM (SELECT * FROM j WHERE xyz_class = 'Z' ORDER BY revenue DESC, product_id LIMIT 5))
SELECT g.class_group, CAST(coalesce(c.n, 0) AS BIGINT) AS products,
       CASE WHEN g.class_group = 'ALL' THEN (SELECT top5 FROM top_all)
            WHEN g.class_group = 'Z' THEN (SELECT top5 FROM top_z) END AS top5
FROM g LEFT JOIN c USING (class_group)
"""

BRANCH_RESULTS_SQL = """
WITH l AS (SELECT *, CAST(date_trunc('month', posted_at) AS DATE) AS month FROM movement_lines),
g AS (
  SELECT 'branch_month' AS level, branch_id, month, l.* EXCLUDE (branch_id, month) FROM l
  UNION ALL SELECT 'branch', branch_id, NULL, l.* EXCLUDE (branch_id, month) FROM l
  UNION ALL SELECT 'month', NULL, month, l.* EXCLUDE (branch_id, month) FROM l
  UNION ALL SELECT 'company', NULL, NULL, l.* EXCLUDE (branch_id, month) FROM l)
SELECT level, branch_id, month, count(*) AS lines, count(DISTINCT movement_id) AS movements,
       count(DISTINCT product_id) AS products, coalesce(sum(gross), 0) AS gross, coalesce(sum(discount), 0) AS discount,
       coalesce(sum(net), 0) AS net, coalesce(sum(cost), 0) AS cost,
       CASE WHEN coalesce(sum(gross), 0) <> 0
            THEN 100 * CAST(sum(gross) - coalesce(sum(cost), 0) AS DOUBLE) / CAST(sum(gross) AS DOUBLE) END AS margin_pct
FROM g GROUP BY ALL
"""

UNIFIED_CUSTOMERS_SQL = """
WITH p AS (SELECT party_id, regexp_replace(coalesce(cnpj, ''), '[^0-9]', '', 'g') AS company,
                  regexp_replace(coalesce(cpf, ''), '[^0-9]', '', 'g') AS personal FROM parties),
k AS (SELECT party_id, CASE WHEN company <> '' THEN company WHEN personal <> '' THEN personal END AS tax_id,
             CASE WHEN company <> '' THEN 'company' WHEN personal <> '' THEN 'personal' ELSE CAST(party_id AS VARCHAR) END AS kind
      FROM p),
m AS (SELECT * FROM movements QUALIFY row_number() OVER (PARTITION BY movement_id ORDER BY changed_at DESC) = 1)
SELECT min(k.party_id) AS customer_id, list_sort(list_distinct(list(k.party_id))) AS party_ids, tax_id,
       count(m.movement_id) AS orders, coalesce(sum(m.net), 0) AS net, min(m.moved_at) AS first_order,
       max(m.moved_at) AS last_order
FROM k LEFT JOIN m ON m.party_id = k.party_id GROUP BY kind, tax_id
"""
