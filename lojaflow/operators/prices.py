"""Competitor price collection and the price board, over fetched payloads and the price history.

Fetching is outside this library: the jobs read payloads that a crawler stored, pick offers and append them to the
history. Every step is a DataFrame transformation, so all products are processed at once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lojaflow.functions.columns import DEFAULT_AS_OF, as_datetime, blank, top_k, ts_literal
from lojaflow.functions.money import cash_price, list_price, pix_price
from lojaflow.functions.ordering import dense_ids, global_row_number
from lojaflow.sources import payloads

MONEY = "decimal(14,2)"


@dataclass(frozen=True)
class Competitor:
    priority: int
    name: str
    domain: str


# Known competitors in priority order, and tokens of the shop's own store fronts.
DEFAULT_COMPETITORS = (Competitor(1, "Casa Forte", "casaforte"), Competitor(2, "Ferramix", "ferramix"),
                       Competitor(3, "Obra Viva", "obraviva"))
DEFAULT_OWN_STORES = ("ourshop",)
# Search targets of the per-competitor searches.
DEFAULT_TARGET_DOMAINS = ("casaforte.example", "ferramix.example", "obraviva.example")
DEFAULT_PRICE_LIST = 7
DEFAULT_DAY = "2026-06-30"


def monitored_products(products: DataFrame, prices: DataFrame, price_list: int = DEFAULT_PRICE_LIST,
                       codes: list[str] | None = None) -> DataFrame:
    """Products with a barcode of 8+ characters (trailing blanks ignored), or with a code in ``codes``, and
    their own price on ``price_list`` (filtered before the left join, so products without one keep a null)."""
    if codes is not None:
        chosen = products.where(F.col("code").isin(list(codes)))
    else:
        chosen = products.where(F.length(F.regexp_replace("ean", r"(?U)\s+$", "")) >= 8)
    own = prices.where(F.col("price_list") == price_list).select("product_id", F.col("price").alias("own_price"))
    return chosen.join(own, "product_id", "left").select("product_id", "code", "name", "ean", "alt_code",
                                                         "own_price")


def collection_worklist(monitored: DataFrame, done: DataFrame | None = None, limit: int = 0,
                        targets=DEFAULT_TARGET_DOMAINS) -> DataFrame:
    """Today's work: the first ``limit`` monitored products by code (0 is all), then without the codes already
    collected this cycle; when nothing is left the cycle is over and the done-set is ignored.

    One row per product and target: a null target for the general search, and one per competitor domain.
    """
    first = monitored.orderBy("code").limit(limit) if limit else monitored
    if done is not None:
        done_codes = done.select(F.col("code").alias("_done")).distinct()
        flagged = first.join(done_codes, first.code == done_codes._done, "left")
        left = flagged.agg(F.count_if(F.col("_done").isNull()).alias("_left"))
        first = (flagged.crossJoin(F.broadcast(left))
                 .where(F.col("_done").isNull() | (F.col("_left") == 0)).drop("_done", "_left"))
    name = F.regexp_replace(F.trim(F.coalesce("name", "ean")), r"\s+", " ")
    target_list = F.array(F.lit(None).cast("string"), *[F.lit(t) for t in targets])
    return first.select("product_id", "code", name.alias("_n"), F.explode(target_list).alias("target")).select(
        "product_id", "code", "target",
        F.when(F.col("target").isNull(), F.concat("_n", F.lit(" preco")))
         .otherwise(F.concat("_n", F.lit(" site:"), F.col("target"))).alias("phrase"))


def offer_prices(hits: DataFrame) -> DataFrame:
    """List price from the description (else the title), cash and Pix prices from the description."""
    return hits.withColumn("list_price", list_price(F.col("description"), F.col("title"))) \
               .withColumn("cash_price", cash_price(F.col("description"))) \
               .withColumn("pix_price", pix_price(F.col("description")))


def _site_columns(url: Column) -> dict[str, Column]:
    host = F.regexp_extract(url, r"://(?:www\.)?([^/:?]+)", 1)
    labels = F.split(host, r"\.")
    site = F.when(F.size(labels) >= 2, labels[0]).otherwise(host)
    full_host = F.regexp_extract(url, r"://([^/:?]+)", 1)
    scheme = F.regexp_extract(url, r"^(.*?)://", 1)
    return {"site": site, "root": F.concat(scheme, F.lit("://"), full_host),
            "display": F.substring(F.translate(site, "-_", "  "), 1, 100)}


def competitor_of(url: Column, site: Column, competitors=DEFAULT_COMPETITORS) -> Column:
    """The highest-priority competitor whose domain occurs in the url, else the site."""
    out = site
    for c in sorted(competitors, key=lambda c: -c.priority):
        out = F.when(url.contains(c.domain), F.lit(c.name)).otherwise(out)
    return out


def is_known(url: Column, competitors=DEFAULT_COMPETITORS) -> Column:
    cond = F.lit(False)
    for c in competitors:
        cond = cond | url.contains(c.domain)
    return cond


def offer_sites(hits: DataFrame, competitors=DEFAULT_COMPETITORS, own_stores=DEFAULT_OWN_STORES) -> DataFrame:
    """Site, root URL, display name and competitor per hit; hits without a site or to the shop's own store
    are dropped."""
    cols = _site_columns(F.col("url"))
    out = hits.select("*", *[v.alias(k) for k, v in cols.items()])
    own = F.lit(False)
    for token in own_stores:
        own = own | F.col("url").contains(token)
    return (out.where((F.col("site") != "") & ~own)
            .withColumn("competitor", competitor_of(F.col("url"), F.col("site"), competitors)))


def page_block_prices(blocks: DataFrame) -> DataFrame:
    """The prices and the image that each block of a fetched page gives."""
    markdown = F.col("markdown")
    return payloads.page_blocks(blocks).select(
        "product_code", "url", "fetched_at", "block_no", "fetch_id", "image", list_price(markdown).alias("list_price"),
        cash_price(markdown).alias("cash_price"), pix_price(markdown).alias("pix_price"))


def _last_prices() -> list[Column]:
    place = F.struct("block_no", "fetch_id")
    return [F.max_by(c, F.when(F.col(c).isNotNull() & (F.col(c) != 0), place)).alias(c)
            for c in ("list_price", "cash_price", "pix_price")]


def last_page_prices(block_prices: DataFrame, page: list[str]) -> DataFrame:
    """Per page, told apart by the columns ``page``: each price from the last block that gives it."""
    return block_prices.groupBy(*page).agg(*_last_prices())


def page_offers(blocks: DataFrame) -> DataFrame:
    """Per fetched page (product, url): each price from the last block that gives it, the image from the first.

    Blocks are ordered by block number (then fetch); the per-page reduction is a map-side ``max_by``/``min_by``.
    """
    first_image = F.min_by("image", F.when(F.col("image").isNotNull(), F.struct("block_no", "fetch_id")))
    return page_block_prices(blocks).groupBy("product_code", "url").agg(*_last_prices(), first_image.alias("image"))


def search_offers(blocks: DataFrame, competitors=DEFAULT_COMPETITORS, own_stores=DEFAULT_OWN_STORES) -> DataFrame:
    """Every usable search hit with its snippet prices, site and competitor."""
    return offer_sites(offer_prices(payloads.search_hits(blocks)), competitors, own_stores)


def select_offers(hits: DataFrame, pages: DataFrame, n: int = 3, competitors=DEFAULT_COMPETITORS) -> DataFrame:
    """Up to ``n`` priced offers per product from distinct sites: known competitors first, then search order.

    The snippet price beats the page price; cash and Pix come from the page. An unpriced hit does not use up its
    site. Both cuts are ``row_number`` filters, which Spark turns into per-partition group limits before the
    shuffle, so a product with very many hits never gathers them all in one task.
    """
    pg = pages.select("product_code", "url", F.col("list_price").alias("page_price"),
                      F.col("cash_price").alias("page_cash"), F.col("pix_price").alias("page_pix"), "image")
    j = hits.join(pg, ["product_code", "url"], "left")
    priced = j.withColumn("price", F.coalesce(F.col("list_price"), F.col("page_price"))) \
              .where(F.col("price").isNotNull())
    order = [(~is_known(F.col("url"), competitors)).asc(), F.col("fetched_at").asc(), F.col("fetch_id").asc(),
             F.col("block_no").asc(), F.col("position").asc()]
    per_site = priced.withColumn("_r", F.row_number().over(
        Window.partitionBy("product_code", "site").orderBy(*order))).where(F.col("_r") == 1)
    ranked = per_site.withColumn("rank", F.row_number().over(
        Window.partitionBy("product_code").orderBy(*order))).where(F.col("rank") <= n)
    return ranked.select("product_code", F.col("rank").cast("int"), "site", "competitor", "url", "root",
                         F.col("price").cast(MONEY).alias("price"), F.col("page_cash").alias("cash_price"),
                         F.col("page_pix").alias("pix_price"), "image")


def saved_link_refresh(history: DataFrame, pages: DataFrame, depth: int = 3) -> DataFrame:
    """For products with saved links: of their ``depth`` latest history rows with a URL (newest first, repeats
    kept), the first whose page shows a price gives one new observation."""
    linked = history.where(~blank("url")).select("product_code", "url", "competitor", "site", "collected_at", "id")
    w = Window.partitionBy("product_code").orderBy(F.col("collected_at").desc(), F.col("id").desc())
    latest = linked.withColumn("_k", F.row_number().over(w)).where(F.col("_k") <= depth)
    priced = latest.join(pages.where(F.col("list_price").isNotNull() & (F.col("list_price") != 0)),
                         ["product_code", "url"], "inner")
    w2 = Window.partitionBy("product_code").orderBy("_k")
    first = priced.withColumn("_f", F.row_number().over(w2)).where(F.col("_f") == 1)
    site = F.when(~blank("site"), F.col("site")).otherwise(
        F.concat(F.lit("https://"), _site_columns(F.lower("url"))["site"]))
    return first.select("product_code", F.coalesce("competitor", F.lit("")).alias("competitor"), "url",
                        site.alias("site"), F.col("list_price").alias("price"), "cash_price", "pix_price", "image")


def price_history_append(history: DataFrame, refreshed: DataFrame, selected: DataFrame, products: DataFrame,
                         as_of=DEFAULT_AS_OF) -> DataFrame:
    """New history rows: the refreshed observations, and the selected offers of the other products, with product
    fields, collection time and price date; ids continue after the history's largest id. Nothing existing is
    changed."""
    sel = selected.join(refreshed.select("product_code").distinct(), "product_code", "left_anti").select(
        "product_code", "competitor", "url", F.concat(F.lit("https://"), F.col("site")).alias("site"), "price",
        "cash_price", "pix_price")
    new = refreshed.select("product_code", "competitor", "url", "site", "price", "cash_price", "pix_price") \
        .unionByName(sel)
    prod = products.select(F.col("code").alias("product_code"), "product_id", F.col("name").alias("product_name"),
                           "ean", "alt_code")
    rows = new.join(prod, "product_code", "inner")
    start = history.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_start"))
    numbered = dense_ids(rows.crossJoin(F.broadcast(start)), F.col("_start"), ["product_code", "url"])
    when = as_datetime(as_of)
    return numbered.select(
        "id", "product_id", "product_code", "product_name", "ean", "alt_code", "competitor", "url", "site",
        F.lit("").alias("city"), F.lit("").alias("state"), F.lit(None).cast("string").alias("photo_path"),
        F.lit(None).cast("string").alias("photo_link"), F.col("price").cast(MONEY).alias("price"),
        F.col("cash_price").cast(MONEY).alias("cash_price"), F.col("pix_price").cast(MONEY).alias("pix_price"),
        F.lit(None).cast(MONEY).alias("original_price"), F.lit(None).cast("decimal(6,2)").alias("discount_pct"),
        F.lit(True).alias("available"), ts_literal(when).alias("collected_at"),
        F.lit(when.date()).alias("price_date"))


def collected_today(history: DataFrame, day) -> DataFrame:
    """Codes already collected for ``day``: the cycle's done-set, read back from the history itself."""
    return history.where(F.col("price_date") == F.lit(as_datetime(day).date())) \
        .select(F.col("product_code").alias("code")).distinct()


def price_collection_cycle(products: DataFrame, prices: DataFrame, blocks: DataFrame, history: DataFrame,
                           as_of=DEFAULT_AS_OF, limit: int = 0, competitors=DEFAULT_COMPETITORS,
                           own_stores=DEFAULT_OWN_STORES) -> DataFrame:
    """One daily cycle: work list, saved-link refresh, search offers, page prices, selection and the rows to
    append. Products already collected for the day are skipped, so a rerun after a stop resumes."""
    day = as_datetime(as_of).date()
    work = collection_worklist(monitored_products(products, prices), collected_today(history, day), limit) \
        .where(F.col("target").isNull()).select("product_id", "code")
    codes = work.select(F.col("code").alias("product_code"))
    pages = page_offers(blocks.join(codes, "product_code", "left_semi"))
    refreshed = saved_link_refresh(history.join(codes, "product_code", "left_semi"), pages)
    hits = search_offers(blocks.join(codes, "product_code", "left_semi"), competitors, own_stores)
    selected = select_offers(hits.join(refreshed.select("product_code"), "product_code", "left_anti"), pages)
    return price_history_append(history, refreshed, selected, products.join(work.select("product_id"),
                                                                             "product_id", "left_semi"), as_of)


def daily_price_board(history: DataFrame, day=DEFAULT_DAY, code: str | None = None) -> DataFrame:
    """One day's observations by product and price: zero prices shown as null, missing texts as ''.

    The rank is global (product code, then price with nulls last, then id), numbered in parallel range bands so
    no window spans the whole day or one whole product.
    """
    rows = history.where(F.col("price_date") == F.lit(as_datetime(day).date()))
    if code is not None:
        rows = rows.where(F.col("product_code") == code)

    def nz(c):
        return F.when(F.col(c) != 0, F.col(c)).alias(c)

    rows = rows.select("id", "product_code", "product_name",
                       *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ["competitor", "url", "site",
                                                                             "photo_link"]],
                       nz("price"), nz("cash_price"), nz("pix_price"), nz("original_price"), "collected_at")
    ranked = global_row_number(rows, [F.col("product_code"), F.col("price").isNull(), F.col("price"), F.col("id")])
    return ranked.select("id", "rank", "product_code", "product_name", "competitor", "url", "site", "photo_link",
                         "price", "cash_price", "pix_price", "original_price", "collected_at")


def tracked_products(history: DataFrame) -> DataFrame:
    """Distinct (code, name, barcode) with observations."""
    return history.select("product_code", "product_name", "ean").distinct()


def price_history_summary(history: DataFrame) -> DataFrame:
    """Observations, distinct products, first and last price date."""
    return history.agg(F.count(F.lit(1)).alias("observations"), F.count_distinct("product_id").alias("products"),
                       F.min("price_date").alias("first_day"), F.max("price_date").alias("last_day"))


def latest_observations(history: DataFrame, k: int = 10) -> DataFrame:
    """The k newest observations by id."""
    cols = ["id", "product_code", "competitor", "price", "collected_at", "price_date"]
    return top_k(history.select(*cols), [F.desc("id")], k)


def competitor_coverage(history: DataFrame, day=DEFAULT_DAY, since=None) -> DataFrame:
    """Distinct products and observations per competitor for a day (or since a time, with a filled barcode),
    plus a total row that adds the per-competitor counts."""
    if since is not None:
        rows = history.where((F.col("collected_at") >= ts_literal(since)) & ~blank("ean"))
    else:
        rows = history.where(F.col("price_date") == F.lit(as_datetime(day).date()))
    per = rows.groupBy("competitor").agg(F.count_distinct("product_code").alias("products"),
                                         F.count(F.lit(1)).alias("observations"))
    total = per.agg(F.lit(True).alias("is_total"), F.lit(None).cast("string").alias("competitor"),
                    F.coalesce(F.sum("products"), F.lit(0)).cast("bigint").alias("products"),
                    F.coalesce(F.sum("observations"), F.lit(0)).cast("bigint").alias("observations"))
    return per.select(F.lit(False).alias("is_total"), "competitor", "products", "observations").unionByName(total)


def competitor_price_gap(products: DataFrame, prices: DataFrame, history: DataFrame, day=DEFAULT_DAY,
                         price_list: int = DEFAULT_PRICE_LIST) -> DataFrame:
    """Per monitored product seen on ``day``: own retail price against the lowest competitor price."""
    rows = history.where((F.col("price_date") == F.lit(as_datetime(day).date())) & (F.col("price") > 0)) \
        .join(products.select("product_id"), "product_id", "left_semi")
    per = rows.groupBy("product_id").agg(F.min("price").alias("min_price"),
                                         F.count_distinct("competitor").alias("competitors"),
                                         F.count(F.lit(1)).alias("observations"))
    own = prices.where((F.col("price_list") == price_list) & (F.col("price") != 0)).select(
        "product_id", F.col("price").alias("own_price"))
    out = per.join(own, "product_id", "inner")
    gap = 100.0 * (F.col("own_price").cast("double") - F.col("min_price").cast("double")) / \
        F.col("min_price").cast("double")
    return out.select("product_id", "own_price", "min_price", "competitors", "observations", gap.alias("gap_pct"))


BASE64_PADDED = r"^(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?$"
FORBIDDEN_PATH_CHARS = '<>:"/\\|?*'


def product_photo_selection(photos: DataFrame, products: DataFrame, n: int = 4) -> DataFrame:
    """Up to ``n`` photos per product (main first, then position, then id), decoded, with export paths.

    An undecodable payload keeps its slot with null bytes.
    """
    cand = photos.where((F.coalesce("is_main", F.lit(False)) | (F.col("position") < 4))
                        & F.col("photo").isNotNull() & (F.length("photo") >= 50))
    cand = cand.join(products.select("product_id", "code", "name"), "product_id", "inner")
    w = Window.partitionBy("product_id").orderBy(F.coalesce("is_main", F.lit(False)).desc(), F.col("position"),
                                                 F.col("photo_id"))
    top = cand.withColumn("slot", F.row_number().over(w)).where(F.col("slot") <= n)
    clean = F.regexp_replace("photo", r"[^A-Za-z0-9+/=]", "")
    data = F.when(clean.rlike(BASE64_PADDED), F.expr("try_to_binary(regexp_replace(photo, '[^A-Za-z0-9+/=]', ''),"
                                                     " 'base64')"))
    name = F.regexp_replace(F.translate(F.coalesce("name", F.lit("")), FORBIDDEN_PATH_CHARS,
                                        "_" * len(FORBIDDEN_PATH_CHARS)), r"(?U)^\s+|\s+$", "")
    folder = F.concat(F.col("code"), F.lit("_"), F.substring(name, 1, 60))
    return top.select("product_id", F.col("slot").cast("int"), "photo_id",
                      F.concat(folder, F.lit("/"), F.col("slot").cast("string"), F.lit(".webp")).alias("path"),
                      data.alias("bytes"))


def competitor_photo_quota(offers: DataFrame, stored: DataFrame, n: int = 4) -> DataFrame:
    """Which offer images to keep so that no product exceeds ``n`` stored images.

    ``offers`` holds (product_code, site, image); ``stored`` one row per image file already kept
    (product_code, path). Offers of a site that already has a file are not counted again.
    """
    have = stored.groupBy("product_code").agg(F.count(F.lit(1)).alias("stored"))
    paths = offers.where(F.col("image").isNotNull()).select(
        "product_code", "site", "image", F.concat_ws("/", "product_code", F.concat("site", F.lit(".webp")))
        .alias("path"))
    fresh = paths.join(stored.select("product_code", "path"), ["product_code", "path"], "left_anti")
    first = fresh.withColumn("_r", F.row_number().over(Window.partitionBy("product_code", "site")
                                                       .orderBy("image"))).where(F.col("_r") == 1).drop("_r")
    w = Window.partitionBy("product_code").orderBy("site")
    ranked = first.join(have, "product_code", "left").withColumn("stored", F.coalesce("stored", F.lit(0)))
    ranked = ranked.withColumn("slot", F.row_number().over(w))
    return ranked.select("product_code", "site", "image", "path", F.col("stored").cast("bigint"),
                         (F.col("stored") + F.col("slot") <= n).alias("keep"))


def photo_link_backlog(history: DataFrame, attempted: DataFrame | None = None, limit: int = 100) -> DataFrame:
    """The next ``limit`` observations (smallest id first) with a local photo, no remote link and no attempt."""
    rows = history.where(~blank("photo_path") & blank("photo_link"))
    if attempted is not None:
        rows = rows.join(attempted.select("id").distinct(), "id", "left_anti")
    return top_k(rows.select("id", "product_code", "competitor", "photo_path"), [F.asc("id")], limit)


def returned_links(links: DataFrame) -> DataFrame:
    """Links coming back from the upload, kept only when they start with 'http'; one per id."""
    return links.where(F.col("photo_link").startswith("http")).groupBy("id").agg(
        F.max("photo_link").alias("photo_link"))


def competitor_price_changes(history: DataFrame) -> DataFrame:
    """Every day on which a shop's price of a product differs from that of the last day with a price before it.

    A day's price is the one collected last. The shop is the row's site, else the site of its url; rows with neither are left
    out. Days are reduced by partial aggregation before they are compared.
    """
    shop = F.when(~blank("site"), F.col("site")).otherwise(_site_columns(F.coalesce("url", F.lit("")))["site"])
    priced = history.where("price > 0").withColumn("shop", shop).where("shop != ''")
    daily = priced.groupBy("product_id", "shop", "price_date").agg(F.max_by("price", F.struct("collected_at", "id")).alias("price"))
    days = Window.partitionBy("product_id", "shop").orderBy("price_date")
    before = daily.withColumn("previous_date", F.lag("price_date").over(days)).withColumn("previous_price", F.lag("price").over(days))
    price, previous = (F.col(c).cast("double") for c in ("price", "previous_price"))
    return before.where("price != previous_price").select(
        "product_id", "shop", "price_date", "previous_date", "previous_price", "price", (100 * (price - previous) / previous).alias("change_pct"))
