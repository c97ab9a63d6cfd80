"""Competitor price jobs: monitored products, payload parsing, offer selection, history and the price board."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lojaflow.operators import prices
from lojaflow.sources import payloads
from lojaflow.sources.store import VersionedTable
from lojaflow.sources.tables import read_table


def run_monitored_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return prices.monitored_products(read_table(spark, data_dir, "products"),
                                     read_table(spark, data_dir, "product_prices"))


def run_collection_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    monitored = run_monitored_products(spark, data_dir)
    return prices.collection_worklist(monitored)


def run_search_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return payloads.search_hits(read_table(spark, data_dir, "fetch_blocks")).select(
        "fetch_id", "position", "product_code", "block_no", "url", "title", "description")


def run_offer_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    hits = payloads.search_hits(read_table(spark, data_dir, "fetch_blocks"))
    return prices.offer_prices(hits).select("fetch_id", "position", "list_price", "cash_price", "pix_price")


def run_page_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    return prices.page_offers(read_table(spark, data_dir, "fetch_blocks"))


def run_offer_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    hits = payloads.search_hits(read_table(spark, data_dir, "fetch_blocks"))
    return prices.offer_sites(hits).select("fetch_id", "position", "site", "root", "display", "competitor")


def run_select_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    blocks = read_table(spark, data_dir, "fetch_blocks")
    return prices.select_offers(prices.search_offers(blocks), prices.page_offers(blocks))


def run_saved_link_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    blocks = read_table(spark, data_dir, "fetch_blocks")
    return prices.saved_link_refresh(read_table(spark, data_dir, "price_history"), prices.page_offers(blocks))


def run_price_history_append(spark: SparkSession, data_dir: str, as_of=prices.DEFAULT_AS_OF) -> DataFrame:
    blocks = read_table(spark, data_dir, "fetch_blocks")
    history = read_table(spark, data_dir, "price_history")
    pages = prices.page_offers(blocks)
    refreshed = prices.saved_link_refresh(history, pages)
    selected = prices.select_offers(prices.search_offers(blocks), pages)
    return prices.price_history_append(history, refreshed, selected, read_table(spark, data_dir, "products"),
                                       as_of)


def run_price_collection_cycle(spark: SparkSession, data_dir: str, as_of=prices.DEFAULT_AS_OF,
                               out_dir: str | None = None) -> DataFrame:
    """The day's new history rows; with ``out_dir`` they are appended to a stored copy of the history, and a
    second run for the same day then finds every product done."""
    history = read_table(spark, data_dir, "price_history")
    store = None
    if out_dir:
        store = VersionedTable(spark, f"{out_dir}/price_history")
        if store.read() is None:
            store.commit(history)
        history = store.read()
    new = prices.price_collection_cycle(read_table(spark, data_dir, "products"),
                                        read_table(spark, data_dir, "product_prices"),
                                        read_table(spark, data_dir, "fetch_blocks"), history, as_of)
    if store is not None:
        store.append(new)
    return new


def run_competitor_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every day on which a competitor's price of a product moved, from what and by how much."""
    return prices.competitor_price_changes(read_table(spark, data_dir, "price_history"))


def run_daily_price_board(spark: SparkSession, data_dir: str) -> DataFrame:
    return prices.daily_price_board(read_table(spark, data_dir, "price_history"))


def run_tracked_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return prices.tracked_products(read_table(spark, data_dir, "price_history"))


def run_price_history_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return prices.price_history_summary(read_table(spark, data_dir, "price_history"))


def run_latest_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return prices.latest_observations(read_table(spark, data_dir, "price_history"))


def run_competitor_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return prices.competitor_coverage(read_table(spark, data_dir, "price_history"))


def run_competitor_price_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    return prices.competitor_price_gap(read_table(spark, data_dir, "products"),
                                       read_table(spark, data_dir, "product_prices"),
                                       read_table(spark, data_dir, "price_history"))


def run_product_photo_selection(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Chosen photos; with ``out_dir`` each decodable photo's bytes are written under its path."""
    chosen = prices.product_photo_selection(read_table(spark, data_dir, "product_photos"),
                                            read_table(spark, data_dir, "products"))
    if out_dir:
        export_files(chosen.where(F.col("bytes").isNotNull()), out_dir)
    return chosen


def export_files(files: DataFrame, out_dir: str) -> None:
    """Write each row's ``bytes`` to ``out_dir/<path>`` from the executors (Hadoop FileSystem, any store)."""
    conf = {"root": out_dir.rstrip("/")}

    def write_partition(rows):
        import os
        root = conf["root"]
        for r in rows:
            target = os.path.join(root, r["path"])
            os.makedirs(os.path.dirname(target), exist_ok=True)
            with open(target, "wb") as fh:
                fh.write(bytes(r["bytes"]))

    files.select("path", "bytes").foreachPartition(write_partition)


def run_competitor_photo_quota(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offer images of the fetched pages against the photo files the history says are stored."""
    blocks = read_table(spark, data_dir, "fetch_blocks")
    pages = prices.page_offers(blocks)
    offers = pages.select("product_code", prices._site_columns(F.col("url"))["site"].alias("site"), "image")
    history = read_table(spark, data_dir, "price_history")
    stored = history.where(F.col("photo_path").isNotNull() & (F.col("photo_path") != "")) \
        .select("product_code", F.col("photo_path").alias("path")).distinct()
    return prices.competitor_photo_quota(offers, stored)


def run_photo_link_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    return prices.photo_link_backlog(read_table(spark, data_dir, "price_history"))


def write_back_links(spark: SparkSession, history_root: str, links: DataFrame, attempted_root: str) -> None:
    """Store returned links (only those starting with 'http') by id, and record every attempted id."""
    store = VersionedTable(spark, history_root)
    current = store.read()
    good = prices.returned_links(links)
    updated = current.join(good.withColumnRenamed("photo_link", "_new"), "id", "inner") \
        .withColumn("photo_link", F.col("_new")).drop("_new").select(*current.columns)
    store.merge(updated, ["id"], mode="update_only")
    VersionedTable(spark, attempted_root).merge(links.select("id").distinct(), ["id"], mode="insert_if_absent")


# Independent SQL statements of the same results, with the default parameters.

MONITORED_PRODUCTS_SQL = """
SELECT p.product_id, p.code, p.name, p.ean, p.alt_code, pp.price AS own_price
FROM products p LEFT JOIN (SELECT product_id, price FROM product_prices WHERE price_list = 7) pp USING (product_id)
WHERE length(regexp_replace(p.ean, '\\s+$', '')) >= 8
"""

DAILY_PRICE_BOARD_SQL = """
SELECT id, row_number() OVER (ORDER BY product_code NULLS FIRST, nullif(price, 0) NULLS LAST, id) AS rank,
       product_code, product_name, coalesce(competitor, '') AS competitor, coalesce(url, '') AS url,
       coalesce(site, '') AS site, coalesce(photo_link, '') AS photo_link, nullif(price, 0) AS price,
       nullif(cash_price, 0) AS cash_price, nullif(pix_price, 0) AS pix_price,
       nullif(original_price, 0) AS original_price, collected_at
FROM price_history WHERE price_date = DATE '2026-06-30'
"""

TRACKED_PRODUCTS_SQL = "SELECT DISTINCT product_code, product_name, ean FROM price_history"

PRICE_HISTORY_SUMMARY_SQL = """
SELECT count(*) AS observations, count(DISTINCT product_id) AS products, min(price_date) AS first_day,
       max(price_date) AS last_day
FROM price_history
"""

LATEST_OBSERVATIONS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY id DESC) AS INTEGER) AS rank, id, product_code, competitor, price,
       collected_at, price_date
FROM price_history ORDER BY id DESC LIMIT 10
"""

COMPETITOR_COVERAGE_SQL = """
WITH g AS (SELECT competitor, count(DISTINCT product_code) AS products, count(*) AS observations
           FROM price_history WHERE price_date = DATE '2026-06-30' GROUP BY competitor)
SELECT false AS is_total, competitor, products, observations FROM g
UNION ALL
SELECT true, CAST(NULL AS VARCHAR), CAST(coalesce(sum(products), 0) AS BIGINT),
       CAST(coalesce(sum(observations), 0) AS BIGINT) FROM g
"""

COMPETITOR_PRICE_GAP_SQL = """
WITH r AS (SELECT h.* FROM price_history h
           WHERE price_date = DATE '2026-06-30' AND price > 0
             AND EXISTS (SELECT 1 FROM products p WHERE p.product_id = h.product_id)),
g AS (SELECT product_id, min(price) AS min_price, count(DISTINCT competitor) AS competitors, count(*) AS observations
      FROM r GROUP BY product_id),
o AS (SELECT product_id, price AS own_price FROM product_prices WHERE price_list = 7 AND price <> 0)
SELECT product_id, own_price, min_price, competitors, observations,
       100.0 * (CAST(own_price AS DOUBLE) - CAST(min_price AS DOUBLE)) / CAST(min_price AS DOUBLE) AS gap_pct
FROM g JOIN o USING (product_id)
"""

PHOTO_LINK_BACKLOG_SQL = """
SELECT CAST(row_number() OVER (ORDER BY id) AS INTEGER) AS rank, id, product_code, competitor, photo_path
FROM price_history
WHERE photo_path IS NOT NULL AND photo_path <> '' AND (photo_link IS NULL OR photo_link = '')
ORDER BY id LIMIT 100
"""

SEARCH_HITS_SQL = """
WITH b AS (SELECT fetch_id, product_code, block_no, body FROM fetch_blocks
           WHERE kind = 'search' AND regexp_matches(body, '^\\s*\\{') AND json_valid(body)
             AND json_type(body) = 'OBJECT'),
l AS (SELECT fetch_id, product_code, block_no,
             CASE WHEN json_type(body, '$.data') = 'OBJECT' AND json_type(body, '$.data.web') = 'ARRAY'
                  THEN json_extract(body, '$.data.web')
                  WHEN json_type(body, '$.data') = 'ARRAY' THEN json_extract(body, '$.data') END AS hits
      FROM b),
e AS (SELECT fetch_id, product_code, block_no, hits, unnest(range(CAST(json_array_length(hits) AS BIGINT))) AS position
      FROM l WHERE hits IS NOT NULL)
SELECT fetch_id, CAST(position AS INTEGER) AS position, product_code, block_no,
       coalesce(json_extract_string(hits, '$[' || position || '].url'), '') AS url,
       coalesce(json_extract_string(hits, '$[' || position || '].title'), '') AS title,
       coalesce(json_extract_string(hits, '$[' || position || '].description'), '') AS description
FROM e
"""

OFFER_SITES_SQL = f"""
WITH h AS ({SEARCH_HITS_SQL}),
s AS (SELECT fetch_id, position, url, regexp_extract(url, '://(?:www\\.)?([^/:?]+)', 1) AS host,
             regexp_extract(url, '://([^/:?]+)', 1) AS full_host, regexp_extract(url, '^(.*?)://', 1) AS scheme
      FROM h),
t AS (SELECT *, CASE WHEN len(string_split(host, '.')) >= 2 THEN string_split(host, '.')[1] ELSE host END AS site
      FROM s)
SELECT fetch_id, position, site, scheme || '://' || full_host AS root,
       substr(translate(site, '-_', '  '), 1, 100) AS display,
       CASE WHEN contains(url, 'casaforte') THEN 'Casa Forte' WHEN contains(url, 'ferramix') THEN 'Ferramix'
            WHEN contains(url, 'obraviva') THEN 'Obra Viva' ELSE site END AS competitor
FROM t WHERE site <> '' AND NOT contains(url, 'ourshop')
"""

COMPETITOR_PRICE_CHANGES_SQL = """
WITH h AS (
  SELECT *, regexp_extract(coalesce(url, ''), '://(?:www\\.)?([^/:?]+)', 1) AS host FROM price_history WHERE price > 0),
s AS (SELECT *, CASE WHEN coalesce(site, '') <> '' THEN site WHEN contains(host, '.') THEN split_part(host, '.', 1)
                     ELSE host END AS shop FROM h),
d AS (SELECT product_id, shop, price_date, price FROM s WHERE shop <> ''
      QUALIFY row_number() OVER (PARTITION BY product_id, shop, price_date ORDER BY collected_at DESC, id DESC) = 1),
p AS (SELECT *, lag(price_date) OVER w AS previous_date, lag(price) OVER w AS previous_price FROM d
      WINDOW w AS (PARTITION BY product_id, shop ORDER BY price_date))
SELECT product_id, shop, price_date, previous_date, previous_price, price,
       100 * (CAST(price AS DOUBLE) - CAST(previous_price AS DOUBLE)) / CAST(previous_price AS DOUBLE) AS change_pct
FROM p WHERE price <> previous_price
"""
