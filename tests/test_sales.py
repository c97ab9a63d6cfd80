import pytest
from pyspark.sql import functions as F

from lojaflow.operators import sales
from lojaflow.plans import sales as jobs
from tests.oracle import assert_same

CASES = [
    (jobs.run_top_products, jobs.TOP_PRODUCTS_SQL, ["rank"]),
    (jobs.run_customer_ranking, jobs.CUSTOMER_RANKING_SQL, ["rank"]),
    (jobs.run_seller_ranking, jobs.SELLER_RANKING_SQL, ["rank"]),
    (jobs.run_dead_stock, jobs.DEAD_STOCK_SQL, ["product_id"]),
    (jobs.run_daily_sales_trend, jobs.DAILY_SALES_TREND_SQL, ["day"]),
    (jobs.run_sales_summary, jobs.SALES_SUMMARY_SQL, None),
    (jobs.run_abc_classes, jobs.ABC_CLASSES_SQL, ["product_id"]),
    (jobs.run_xyz_classes, jobs.XYZ_CLASSES_SQL, ["product_id"]),
    (jobs.run_abc_xyz_snapshot, jobs.ABC_XYZ_SNAPSHOT_SQL, ["product_id"]),
    (jobs.run_cross_sell_pairs, jobs.CROSS_SELL_PAIRS_SQL, ["rank"]),
    (jobs.run_abc_xyz_summary, jobs.ABC_XYZ_SUMMARY_SQL, ["class_group"]),
    (jobs.run_branch_results, jobs.BRANCH_RESULTS_SQL, None),
    (jobs.run_unified_customers, jobs.UNIFIED_CUSTOMERS_SQL, None),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql, key):
    assert_same(job(spark, sf001), sql, sf001, sort_by=key)


def _lines(spark, rows):
    schema = "line_id bigint, movement_id bigint, product_id bigint, posted_at timestamp_ntz, net decimal(19,4)"
    return spark.createDataFrame(rows, schema)


def test_xyz_boundary_counts_one_and_three_are_y(spark):
    import datetime as dt
    d1, d2 = dt.datetime(2026, 6, 1, 10), dt.datetime(2026, 6, 8, 10)
    rows = [(1, 1, 7, d1, 1)] + [(i, i, 7, d2, 1) for i in range(2, 5)]
    from decimal import Decimal
    rows = [(a, b, c, d, Decimal(e)) for a, b, c, d, e in rows]
    out = sales.xyz_classes(_lines(spark, rows)).collect()
    assert [(r.weeks, r.cv, r.xyz_class) for r in out] == [(2, 0.5, "Y")]


def test_sole_product_is_c_and_zero_total(spark):
    import datetime as dt
    from decimal import Decimal
    d = dt.datetime(2026, 6, 20)
    out = sales.abc_classes(_lines(spark, [(1, 1, 5, d, Decimal(10))])).collect()
    assert [(r.rank, r.abc_class) for r in out] == [(1, "C")]
    zero = sales.abc_classes(_lines(spark, [(1, 1, 5, d, Decimal(0)), (2, 2, 6, d, Decimal(0))])).collect()
    assert sorted((r.product_id, r.rank, r.abc_class) for r in zero) == [(5, 1, "A"), (6, 2, "A")]


def test_abc_rank_is_global_across_bands(spark):
    import datetime as dt
    from decimal import Decimal
    d = dt.datetime(2026, 6, 20)
    rows = [(i, i, i % 300, d, Decimal(i % 37)) for i in range(1, 3000)]
    got = {r.product_id: (r.rank, r.revenue) for r in sales.abc_classes(_lines(spark, rows)).collect()}
    per = {}
    for _, _, p, _, n in rows:
        per[p] = per.get(p, 0) + n
    order = sorted(per, key=lambda p: (-per[p], p))
    assert [got[p][0] for p in order] == list(range(1, len(order) + 1))


def test_cross_sell_repeated_lines_multiply(spark):
    import datetime as dt
    from decimal import Decimal
    d = dt.datetime(2026, 6, 20)
    rows = [(1, 9, 1, d, Decimal(1)), (2, 9, 1, d, Decimal(1)), (3, 9, 2, None, Decimal(1))]
    out = sales.cross_sell_pairs(_lines(spark, rows)).collect()
    assert [(r.product_a, r.product_b, r.pair_count, r.window_movements) for r in out] == [(1, 2, 2, 1)]


def test_summary_has_top5(spark, sf001):
    out = {r.class_group: r for r in jobs.run_abc_xyz_summary(spark, sf001).collect()}
    assert set(out) == {"A", "B", "C", "X", "Y", "Z", "ALL"}
    assert out["A"].products + out["B"].products + out["C"].products == out["ALL"].products
    assert out["X"].top5 is None and len(out["ALL"].top5) == 5
    top = jobs.run_abc_classes(spark, sf001).where(F.col("rank") <= 5).orderBy("rank").collect()
    assert out["ALL"].top5 == [r.product_id for r in top]


def _brute_pairs(rows, start, k):
    """Pair counts by enumerating every line pair of every movement."""
    from collections import Counter
    by_move = {}
    for line_id, mid, pid, at, _ in rows:
        by_move.setdefault(mid, []).append((pid, at))
    counts = Counter()
    for items in by_move.values():
        for pa, ta in items:
            if ta is None or ta < start:
                continue
            for pb, _ in items:
                if pa < pb:
                    counts[(pa, pb)] += 1
    return sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:k]


def test_cross_sell_pairs_exact_when_large_baskets_are_pruned(spark):
    import datetime as dt
    import random
    from decimal import Decimal
    rnd = random.Random(7)
    start = dt.datetime(2026, 6, 1)
    rows, line = [], 0
    # Many small baskets, a few large ones (one holding a large share of all lines), repeats and old lines.
    sizes = [rnd.randint(1, 4) for _ in range(300)] + [40, 60, 400]
    for mid, size in enumerate(sizes, start=1):
        for _ in range(size):
            line += 1
            pid = rnd.choice([1, 1, 2, 3, 4, 5, 6, 7, 8, 9]) if size < 40 else rnd.randint(1, 200)
            at = None if rnd.random() < 0.03 else start + dt.timedelta(days=rnd.randint(-20, 29))
            rows.append((line, mid, pid, at, Decimal(1)))
    lines = _lines(spark, rows)
    expected = _brute_pairs(rows, start, 20)
    for cap in (3, 50, 10 ** 6):
        got = sales.cross_sell_pairs(lines, k=20, large_basket=cap).orderBy("rank").collect()
        assert [((r.product_a, r.product_b), r.pair_count) for r in got] == expected, cap


def test_stored_snapshots_keep_one_state_per_day(spark, sf0001, scratch):
    from lojaflow.plans import fiscal as fiscal_jobs
    from lojaflow.plans import sales as sales_jobs
    from lojaflow.sources.store import VersionedTable
    for _ in range(2):
        snapshot = sales_jobs.run_abc_xyz_snapshot(spark, sf0001, scratch)
        rates = fiscal_jobs.run_tax_class_rates(spark, sf0001, scratch)
    stored = {n: sorted(VersionedTable(spark, f"{scratch}/{n}").read().collect(), key=str)
              for n in ("abc_xyz_snapshots", "abc_xyz_current", "tax_class_rates")}
    assert stored["abc_xyz_snapshots"] == sorted(snapshot.collect(), key=str)
    assert stored["abc_xyz_current"] == sorted(snapshot.where("rank <= 200").collect(), key=str)
    assert stored["tax_class_rates"] == sorted(rates.collect(), key=str)
