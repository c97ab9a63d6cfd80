"""Sales analytics over sale lines and sale headers.

Lines are windowed on their stock-posting time, headers on their own date. Headers hold one row per saved
version, so every header report first keeps the latest version of each movement.
"""

from __future__ import annotations

from decimal import Decimal
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lojaflow.functions.columns import (DEC38_4, DEFAULT_AS_OF, added_sums, dec, in_window, latest_versions,
                                        mean, since, sum0, top_k)
from lojaflow.functions.ordering import ranked_running_sum
from lojaflow.sources.store import checkpoint_root

TAX_COLUMNS = ["icms", "pis", "cofins", "icms_st", "pis_st", "cofins_st"]


def current_movements(movements: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The latest saved version of every sale header; with ``columns``, only those columns (plus key and change
    time) are carried, so the scan reads no others. Rows equal in key and change time are copies, so pruning
    does not change which values win."""
    if columns is not None:
        keep = ["movement_id", "changed_at"] + [c for c in columns if c not in ("movement_id", "changed_at")]
        movements = movements.select(*keep)
    return latest_versions(movements, "movement_id", "changed_at")


def top_products(lines: DataFrame, as_of=DEFAULT_AS_OF, days: int = 30, k: int = 20) -> DataFrame:
    """The k products with the largest net revenue in the window, with volume, discount, cost and taxes."""
    per_product = in_window(lines, "posted_at", as_of, days).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"),
        sum0("net"), sum0("gross"), sum0("discount"),
        mean("discount_pct", "discount_pct_mean", default=0.0),
        sum0("cost"),
        added_sums(TAX_COLUMNS, "taxes"))
    return top_k(per_product, [F.desc("net"), F.asc("product_id")], k)


def _party_ranking(movements: DataFrame, key: str, key_type: str, as_of, days: int, k: int) -> DataFrame:
    current = in_window(current_movements(movements, [key, "moved_at", "net"]), "moved_at", as_of, days)
    grouped = (current.withColumn(key, F.coalesce(F.col(key), F.lit(0)).cast(key_type))
                      .groupBy(key).agg(F.count(F.lit(1)).alias("orders"), sum0("net", "value")))
    return top_k(grouped, [F.desc("value"), F.asc(key)], k)


def customer_ranking(movements: DataFrame, as_of=DEFAULT_AS_OF, days: int = 30, k: int = 15) -> DataFrame:
    """Orders and net value per customer (null and 0 as party 0), largest value first."""
    return _party_ranking(movements, "party_id", "bigint", as_of, days, k)


def seller_ranking(movements: DataFrame, as_of=DEFAULT_AS_OF, days: int = 30, k: int = 15) -> DataFrame:
    """Orders and net value per first seller (null and 0 as seller 0), largest value first."""
    return _party_ranking(movements, "seller_id", "int", as_of, days, k)


def sold_products(lines: DataFrame, as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Distinct products with a line in the window (deduplicated map-side before any shuffle)."""
    return in_window(lines, "posted_at", as_of, days).select("product_id").distinct()


def dead_stock(products: DataFrame, lines: DataFrame, as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Registered products with no sale line posted in the window."""
    return (products.select("product_id", "code", "name")
                    .join(sold_products(lines, as_of, days), "product_id", "left_anti"))


def daily_sales_trend(movements: DataFrame, as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Orders and net value per calendar day with sales."""
    current = in_window(current_movements(movements, ["moved_at", "net"]), "moved_at", as_of, days)
    return (current.groupBy(F.to_date("moved_at").alias("day"))
                   .agg(F.count(F.lit(1)).alias("orders"), sum0("net", "value")))


def sales_summary(lines: DataFrame, movements: DataFrame, products: DataFrame, as_of=DEFAULT_AS_OF,
                  days: int = 30) -> DataFrame:
    """One row: products sold, customers, sellers, dead products and mean revenue per selling day."""
    sold = sold_products(lines, as_of, days)
    products_sold = sold.agg(F.count(F.lit(1)).alias("products_sold"))
    current = in_window(current_movements(movements, ["party_id", "seller_id", "moved_at"]), "moved_at", as_of,
                        days)
    people = current.agg(
        F.count_distinct(F.coalesce(F.col("party_id"), F.lit(0))).alias("customers"),
        F.count_distinct(F.coalesce(F.col("seller_id"), F.lit(0))).alias("sellers"))
    dead = dead_stock(products, lines, as_of, days).agg(F.count(F.lit(1)).alias("dead_products"))
    daily = daily_sales_trend(movements, as_of, days).agg(
        F.coalesce(F.avg(F.col("value").cast("double")), F.lit(0.0)).alias("mean_daily_revenue"))
    return (products_sold.crossJoin(people).crossJoin(dead).crossJoin(daily)
            .select(F.col("products_sold").cast("bigint"), F.col("customers").cast("bigint"),
                    F.col("sellers").cast("bigint"), F.col("dead_products").cast("bigint"),
                    "mean_daily_revenue"))


def product_weeks(lines: DataFrame, as_of=DEFAULT_AS_OF, days: int = 90) -> DataFrame:
    """Per product: revenue, lines, weeks with sales and the sums of weekly line counts and their squares.

    One pass serves both classifications: lines are counted per (product, Monday-started week) and then
    rolled up per product.
    """
    weekly = (in_window(lines, "posted_at", as_of, days)
              .groupBy("product_id", F.date_trunc("week", "posted_at").alias("week"))
              .agg(F.count(F.lit(1)).alias("n"), F.sum("net").alias("net")))
    return weekly.groupBy("product_id").agg(
        F.coalesce(F.sum("net"), F.lit(0)).cast(DEC38_4).alias("revenue"),
        F.sum("n").cast("bigint").alias("lines"),
        F.count(F.lit(1)).cast("bigint").alias("weeks"),
        F.sum(F.col("n") * F.col("n")).cast("bigint").alias("sum_sq"))


def classify_abc(per_product: DataFrame, cuts=(80, 95)) -> DataFrame:
    """ABC class from the running revenue share, the current product included; a zero total counts as 1."""
    a_cut, b_cut = cuts
    ranked = ranked_running_sum(per_product, "revenue", "product_id")
    total = per_product.agg(F.sum("revenue").alias("_total"))
    total = total.select(F.when(F.coalesce(F.col("_total"), F.lit(0)) == 0, F.lit(1).cast(DEC38_4))
                         .otherwise(F.col("_total")).alias("_total"))
    out = ranked.crossJoin(F.broadcast(total))
    tot = F.col("_total")

    def within(cut) -> F.Column:
        return F.col("running") * 100 <= tot * dec(cut)

    return (out.withColumn("running_share", (F.col("running").cast("double") * 100.0) / tot.cast("double"))
               .withColumn("abc_class", F.when(within(a_cut), "A").when(within(b_cut), "B").otherwise("C"))
               .drop("_total", "running"))


def classify_xyz(per_product: DataFrame, cuts=(0.5, 1.0)) -> DataFrame:
    """XYZ class from the population coefficient of variation of weekly line counts.

    With n weeks, s = sum of counts and q = sum of squares, cv < c exactly when n*q - s*s < c*c*s*s; the class is
    decided on that integer test and cv is rounded half up to 2 decimals afterwards.
    """
    n, s, q = F.col("weeks").cast("decimal(38,0)"), F.col("lines").cast("decimal(38,0)"), \
        F.col("sum_sq").cast("decimal(38,0)")
    spread = n * q - s * s
    cv = F.sqrt(spread.cast("double")) / F.col("lines").cast("double")

    def below(cut) -> F.Column:
        # cut squared as an exact fraction a/b: spread < (a/b) * s * s  <=>  b * spread < a * s * s
        sq = Fraction(Decimal(str(cut))) ** 2
        return F.lit(sq.denominator).cast("decimal(38,0)") * spread < \
            F.lit(sq.numerator).cast("decimal(38,0)") * s * s

    return (per_product
            .withColumn("xyz_class",
                        F.when(F.col("weeks") == 0, F.lit("Z"))
                         .when(below(cuts[0]), "X").when(below(cuts[1]), "Y").otherwise("Z"))
            .withColumn("cv", F.when(F.col("weeks") == 0, F.lit(99.0))
                        .otherwise(F.round(cv.cast("decimal(38,18)"), 2).cast("double"))))


def abc_classes(lines: DataFrame, as_of=DEFAULT_AS_OF, days: int = 90, cuts=(80, 95)) -> DataFrame:
    """Products by 90-day net revenue with rank, running share and ABC class."""
    per = product_weeks(lines, as_of, days).select("product_id", "revenue")
    return classify_abc(per, cuts).select("product_id", "rank", "revenue", "running_share", "abc_class")


def xyz_classes(lines: DataFrame, as_of=DEFAULT_AS_OF, days: int = 90, cuts=(0.5, 1.0)) -> DataFrame:
    """Products by the variability of their weekly line counts, with weeks, cv and XYZ class."""
    per = product_weeks(lines, as_of, days)
    return classify_xyz(per, cuts).select("product_id", "weeks", "cv", "xyz_class")


def abc_xyz(lines: DataFrame, as_of=DEFAULT_AS_OF, days: int = 90) -> DataFrame:
    """Both classifications per product from a single pass over the lines."""
    per = product_weeks(lines, as_of, days)
    return classify_xyz(classify_abc(per))


def abc_xyz_snapshot(lines: DataFrame, as_of=DEFAULT_AS_OF, days: int = 90, k: int = 500) -> DataFrame:
    """Dated snapshot of the k products with the largest revenue, with lines, classes and cv."""
    both = abc_xyz(lines, as_of, days).where(F.col("rank") <= k)
    snap_day = F.to_date(F.lit(str(as_of)[:10]))
    return both.select("product_id", snap_day.alias("snapshot_date"), "rank", "lines", "revenue", "abc_class",
                       "xyz_class", "cv")


def abc_xyz_summary(lines: DataFrame, as_of=DEFAULT_AS_OF, days: int = 90) -> DataFrame:
    """Products per ABC class, per XYZ class and in total; the five largest overall and among class Z."""
    both = abc_xyz(lines, as_of, days)
    both = both.select("product_id", "revenue", "abc_class", "xyz_class")
    counts = (both.select(F.explode(F.array("abc_class", "xyz_class", F.lit("ALL"))).alias("class_group"))
                  .groupBy("class_group").agg(F.count(F.lit(1)).alias("products")))
    order = [F.desc("revenue"), F.asc("product_id")]

    def top5(df: DataFrame, group: str) -> DataFrame:
        head = df.orderBy(*order).limit(5)
        return head.agg(F.transform(F.array_sort(F.collect_list(F.struct(
            (-F.col("revenue")).alias("r"), F.col("product_id").alias("p")))), lambda x: x["p"]).alias("top5")) \
            .select(F.lit(group).alias("class_group"), "top5")

    tops = top5(both, "ALL").unionByName(top5(both.where(F.col("xyz_class") == "Z"), "Z"))
    groups = both.sparkSession.createDataFrame([(g,) for g in ["A", "B", "C", "X", "Y", "Z", "ALL"]],
                                               "class_group string")
    return (groups.join(F.broadcast(counts), "class_group", "left").join(F.broadcast(tops), "class_group", "left")
            .select("class_group", F.coalesce(F.col("products"), F.lit(0)).cast("bigint").alias("products"),
                    F.col("top5").cast(T.ArrayType(T.LongType()))))


LARGE_BASKET = 256


def _basket_pairs(a: DataFrame, b: DataFrame) -> DataFrame:
    """Pair counts Σ na·nb per (product_a < product_b) over the baskets both sides share."""
    return (a.join(b, (a.movement_id == b.movement_id) & (a.product_a < b.product_b))
             .groupBy("product_a", "product_b")
             .agg(F.sum(F.col("na") * F.col("nb")).cast("bigint").alias("pair_count")))


def cross_sell_pairs(lines: DataFrame, as_of=DEFAULT_AS_OF, days: int = 30, k: int = 20,
                     large_basket: int = LARGE_BASKET) -> DataFrame:
    """The k product pairs most often sold together in one movement, counting line pairs.

    A pair's count is Σ over movements of na·nb, na the window lines of the smaller product, nb all lines of the
    larger one (line a must lie in the window, line b may not). Movements without a line in the window are dropped
    first; the others' lines are reduced once to one row per (movement, product), partially aggregated, so a hot
    movement or product never gathers in one task.

    Pairs are enumerated only inside baskets of at most ``large_basket`` distinct products, which bounds the work
    per movement. Larger baskets add to a pair at most H(p) = Σ n(p, h)·max n(h) for either product p, so with
    θ the k-th largest count over small baskets, a pair can reach the top k only if both products have
    max small-basket count + H(p) >= θ; large baskets are paired among those candidates alone. The result is
    exact: every pair left out stays strictly below θ.
    """
    sold = in_window(lines, "posted_at", as_of, days).select("movement_id").distinct()
    basket = lines.join(sold, "movement_id", "left_semi").select("movement_id", "product_id",
                          F.coalesce(since("posted_at", as_of, days), F.lit(False)).alias("win")) \
        .groupBy("movement_id", "product_id").agg(F.count(F.lit(1)).alias("n_all"), F.count_if("win").alias("n_win"))
    sizes = basket.groupBy("movement_id").agg(F.count(F.lit(1)).alias("_m"), F.max("n_all").alias("_max_n"))
    checkpoint_root(lines.sparkSession)
    basket = basket.join(sizes, "movement_id").checkpoint()
    small, large = basket.where(F.col("_m") <= large_basket), basket.where(F.col("_m") > large_basket)

    def sides(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        a = rows.where(F.col("n_win") > 0).select("movement_id", F.col("product_id").alias("product_a"),
                                                   F.col("n_win").alias("na"))
        b = rows.select("movement_id", F.col("product_id").alias("product_b"), F.col("n_all").alias("nb"))
        return a, b

    light = _basket_pairs(*sides(small))
    order = [F.desc("pair_count"), F.asc("product_a"), F.asc("product_b")]
    kth = light.orderBy(*order).limit(k).agg(F.count(F.lit(1)).alias("_n"), F.min("pair_count").alias("_kth"))
    theta = kth.select(F.when(F.col("_n") >= k, F.col("_kth")).otherwise(F.lit(0)).alias("_theta"))
    best_light = light.select(F.explode(F.array(
        F.struct(F.col("product_a").alias("p"), F.col("pair_count").alias("c")),
        F.struct(F.col("product_b").alias("p"), F.col("pair_count").alias("c")))).alias("x")) \
        .groupBy(F.col("x.p").alias("product_id")).agg(F.max("x.c").alias("_best"))
    reach = large.groupBy("product_id").agg(F.sum(F.col("n_all") * F.col("_max_n")).alias("_reach")) \
        .join(best_light, "product_id", "left").crossJoin(F.broadcast(theta)) \
        .where(F.coalesce("_best", F.lit(0)) + F.col("_reach") >= F.col("_theta")).select("product_id")
    heavy = _basket_pairs(*sides(large.join(reach, "product_id", "left_semi")))
    pairs = light.unionByName(heavy).groupBy("product_a", "product_b").agg(
        F.sum("pair_count").cast("bigint").alias("pair_count"))
    top = top_k(pairs, order, k)
    moves = sold.agg(F.count(F.lit(1)).cast("bigint").alias("window_movements"))
    return top.crossJoin(F.broadcast(moves))


LEVELS = {"branch_month": (True, True), "branch": (True, False), "month": (False, True), "company": (False, False)}


def branch_results(lines: DataFrame) -> DataFrame:
    """Sales results per branch and month, per branch, per month and for the company, told apart by ``level``.

    Movements and products are counted once at each level. For that, the branches and months of each one are gathered, at
    most one pair for every branch and month, and spread to the groups of each level; the lines themselves are summed up only
    once, at the finest level. A null posting time forms a month of its own. The margin is a share of gross sales.
    """
    month = F.trunc(F.to_date("posted_at"), "month").alias("month")
    rows = lines.select("branch_id", month, "movement_id", "product_id", "gross", "discount", "net", "cost")
    amounts = ["gross", "discount", "net", "cost"]

    def group(level: str, branch, month) -> F.Column:
        by_branch, by_month = LEVELS[level]
        nothing = F.lit(None)
        return F.struct(F.lit(level).alias("level"), (branch if by_branch else nothing).cast("int").alias("branch_id"),
                        (month if by_month else nothing).cast("date").alias("month"))

    def in_group(level: str):
        return lambda place: group(level, place["branch_id"], place["month"])

    finest = rows.groupBy("branch_id", "month").agg(F.count("*").alias("lines"), *(F.sum(a).alias(a) for a in amounts))
    groups = F.explode(F.array(*(group(level, F.col("branch_id"), F.col("month")) for level in LEVELS)))
    parts = [finest.select(groups.alias("group"), "lines", *amounts)]
    for key, name in (("movement_id", "movements"), ("product_id", "products")):
        places = rows.groupBy(key).agg(F.collect_set(F.struct("branch_id", "month")).alias("places"))
        spread = F.flatten(F.array(*(F.transform("places", in_group(level)) for level in LEVELS)))
        parts.append(places.select(F.explode(F.array_distinct(spread)).alias("group")).groupBy("group").agg(F.count("*").alias(name)))
    merged = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
    counts = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("lines", "movements", "products")]
    total = merged.groupBy("group").agg(*counts, *(sum0(a) for a in amounts))
    margin = F.when(F.col("gross") != 0, 100 * (F.col("gross") - F.col("cost")).cast("double") / F.col("gross").cast("double"))
    return total.select("group.*", "lines", "movements", "products", *amounts, margin.alias("margin_pct"))
