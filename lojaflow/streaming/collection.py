"""Price collection as a stream: fetched payload blocks in, in any order, competitor price history out.

A product is collected on the days that have a search for it; a fetched page belongs to the latest of these days that
isn't after it. Every micro-batch parses its blocks once and stores what they say: search days, hits and page prices.
Then it works out again, from all that is stored, the product-days that its blocks can change, and writes their offers.
Readers take each product-day from the newest batch that wrote it. So a block counts however late it arrives, the result
doesn't depend on how blocks are dealt to batches, and the stream keeps no state of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lojaflow.functions.ordering import dense_ids
from lojaflow.operators import prices
from lojaflow.sources.tables import declared_columns
from lojaflow.streaming.common import BatchFolders, run_once

DAY = ["product_code", "price_date"]
OFFER_COLUMNS = ["product_id", "product_name", "ean", "site", "competitor", "url", "price", "cash_price", "pix_price", "collected_at"]


def _latest_day(is_day: Column, *, before: bool = False) -> Column:
    """The product's latest collection day up to a row's price_date, or before it. Rows have distinct days."""
    rows = Window.partitionBy("product_code").orderBy("price_date").rowsBetween(Window.unboundedPreceding, -1 if before else 0)
    return F.last(F.when(is_day, F.col("price_date")), ignorenulls=True).over(rows)


def touched_days(searches: DataFrame, new_searches: DataFrame, new_pages: DataFrame) -> DataFrame:
    """The collection days (product_code, price_date) whose offers new searches and pages can change.

    A new search day takes pages from the day before it, so that one changes too.
    """
    new = new_searches.select(*DAY, F.lit(True).alias("searched")).unionByName(new_pages.select(*DAY, F.lit(False).alias("searched")))
    known = searches.join(new.select("product_code"), "product_code", "left_semi").select(*DAY, F.lit(None).cast("boolean").alias("searched"))
    dates = new.unionByName(known).groupBy(*DAY).agg(
        F.bool_or("searched").alias("searched"), F.bool_or(F.coalesce("searched", F.lit(True))).alias("is_day"))
    days = F.array(_latest_day(F.col("is_day")), F.when(F.col("searched"), _latest_day(F.col("is_day"), before=True)))
    changed = dates.withColumn("days", days).where(F.col("searched").isNotNull())
    return changed.select("product_code", F.explode("days").alias("price_date")).where("price_date is not null").distinct()


def pages_of_days(pages: DataFrame, searches: DataFrame) -> DataFrame:
    """The pages with the collection day they belong to as price_date; pages from before the first one are left out."""
    dates = pages.select(*DAY, F.lit(False).alias("is_day")).unionByName(searches.select(*DAY, F.lit(True).alias("is_day")))
    dates = dates.groupBy(*DAY).agg(F.bool_or("is_day").alias("is_day"))
    assigned = dates.select(*DAY, _latest_day(F.col("is_day")).alias("day")).where("day is not null")
    return pages.join(assigned, DAY).withColumn("price_date", F.col("day")).drop("day")


def daily_offers(hits: DataFrame, pages: DataFrame, n: int = 3, competitors=prices.DEFAULT_COMPETITORS) -> DataFrame:
    """Up to ``n`` priced offers per product and day, each from another site: listed competitors first, then search order.

    A hit's own price beats that of its page; cash and Pix prices come from the page. Each site's first offer is found by
    partial aggregation, so a product with very many hits is no burden for one task.
    """
    page = prices.last_page_prices(pages, [*DAY, "url"]).withColumnRenamed("list_price", "page_price")
    priced = hits.join(page, [*DAY, "url"], "left").withColumn("price", F.coalesce("list_price", "page_price")).where("price is not null")
    order = F.struct((~prices.is_known(F.col("url"), competitors)).alias("unlisted"), "block_no", "fetch_id", "position")
    rest = F.struct("url", "competitor", "price", "cash_price", "pix_price", "fetched_at")
    first = priced.groupBy(*DAY, "site").agg(F.min(F.struct(order.alias("order"), rest.alias("offer"))).alias("first"))
    rank = F.row_number().over(Window.partitionBy(*DAY).orderBy("first.order"))
    return first.withColumn("rank", rank).where(F.col("rank") <= n).select(*DAY, "rank", "site", "first.offer.*")


def _products_by_code(products: DataFrame) -> DataFrame:
    fields = F.struct("product_id", F.col("name").alias("product_name"), "ean")
    return products.groupBy(F.col("code").alias("product_code")).agg(F.min_by(fields, "product_id").alias("product")).select("product_code", "product.*")


def collection_writer(spark: SparkSession, root: str, products: DataFrame):
    """The ``foreachBatch`` function that stores a micro-batch of blocks and the offers of the days it changes."""
    searches, hits, pages, offers = (BatchFolders(spark, f"{root}/{name}") for name in ("searches", "hits", "pages", "offers"))
    day = F.to_date("fetched_at").alias("price_date")

    def write(blocks: DataFrame, batch_id: int) -> None:
        searches.write(blocks.where("kind = 'search'").select("product_code", day).distinct(), batch_id)
        found = prices.search_offers(blocks).select("product_code", day, "fetched_at", "block_no", "fetch_id", "position", "url", "site", "competitor", "list_price")
        hits.write(found.sortWithinPartitions("price_date"), batch_id)
        pages.write(prices.page_block_prices(blocks).withColumn("price_date", F.to_date("fetched_at")).drop("fetched_at", "image").sortWithinPartitions("price_date"), batch_id)

        all_searches, all_pages = searches.read_all(), pages.read_all()
        own = F.col("batch") == batch_id
        due = touched_days(all_searches, all_searches.where(own), all_pages.where(own)).checkpoint()
        first, last = due.agg(F.min("price_date"), F.max("price_date")).first()
        if first is None:
            return
        codes = due.select("product_code").distinct()
        later = F.col("price_date") >= F.lit(first)
        due_searches, due_pages = (rows.where(later).join(codes, "product_code", "left_semi") for rows in (all_searches, all_pages))
        due_hits = hits.read_all().where(later & (F.col("price_date") <= F.lit(last))).join(due, DAY, "left_semi")
        found = daily_offers(due_hits, pages_of_days(due_pages, due_searches).join(due, DAY, "left_semi"))
        rows = found.withColumnRenamed("fetched_at", "collected_at").join(_products_by_code(products), "product_code")
        listed = rows.groupBy(*DAY).agg(F.collect_list(F.struct(*OFFER_COLUMNS)).alias("offers"))
        offers.write(due.join(listed, DAY, "left"), batch_id)  # a day that has lost its offers is written without any

    return write


def stream_collection(blocks: DataFrame, products: DataFrame, root: str, checkpoint: str, trigger_seconds: int | None = None):
    """Keep the price history under ``root`` current from the stream ``blocks``. Returns the streaming query."""
    writer = blocks.writeStream.foreachBatch(collection_writer(blocks.sparkSession, root, products))
    return run_once(writer, checkpoint, trigger_seconds)


def read_history(spark: SparkSession, root: str) -> DataFrame | None:
    """The price history: one row per product, collection day and site; None before the first batch."""
    rows = BatchFolders(spark, f"{root}/offers").read_all()
    if rows is None:
        return None
    newest = rows.groupBy(*DAY).agg(F.max_by(F.coalesce("offers", F.array()), "batch").alias("offers"))
    return newest.select(*DAY, F.inline("offers"))


def as_price_history(rows: DataFrame, products: DataFrame) -> DataFrame:
    """The collected rows in the columns of the price_history table, numbered from 1."""
    alt_codes = products.select("product_id", "alt_code").dropDuplicates(["product_id"])
    numbered = dense_ids(rows.join(alt_codes, "product_id", "left"), F.lit(0), [*DAY, "site"])
    known = {*numbered.columns, "available"}
    full = numbered.withColumn("available", F.lit(True))
    return full.select(*((F.col(c) if c in known else F.lit(None)).cast(t).alias(c) for c, t in declared_columns("price_history")))
