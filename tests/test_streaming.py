"""Streams against their batch twins: inputs split into several files, read one file per micro-batch, with a stop
and restart from the checkpoint in the middle."""

import datetime as dt
import glob
import json
import os
import shutil
from decimal import Decimal

from pyspark.sql import functions as F

from lojaflow.operators.prices import page_block_prices, search_offers
from lojaflow.operators.replication import movement_replica
from lojaflow.plans import streaming as jobs
from lojaflow.sources.tables import read_table, schema_of
from tests.oracle import assert_same


def _write_files(spark, folder, name, chunks):
    """Write each chunk of rows as one Parquet file under ``folder/<name>.parquet/``."""
    target = os.path.join(folder, f"{name}.parquet")
    os.makedirs(target, exist_ok=True)
    start = len(glob.glob(os.path.join(target, "*.parquet")))
    for i, rows in enumerate(chunks):
        tmp = os.path.join(folder, "_chunks", f"{name}-{start + i}")
        spark.createDataFrame(rows, schema_of(name)).coalesce(1).write.mode("overwrite").parquet(tmp)
        part = glob.glob(os.path.join(tmp, "part-*.parquet"))[0]
        shutil.copy(part, os.path.join(target, f"part-{start + i:05d}.parquet"))


def _mv(mid, changed, net, status="F", party=5):
    moved = dt.datetime(2026, 6, 1, 9)
    return (mid, 1, party, 3, 2, moved, changed, status, Decimal(net), Decimal("0"))


def test_replica_stream_latest_version_wins_across_batches_and_restart(spark, scratch):
    t = [dt.datetime(2026, 6, 1, h) for h in range(9, 15)]
    first = [[_mv(1, t[0], "10"), _mv(2, t[3], "22")],
             [_mv(1, t[2], "12"), _mv(1, t[2], "12"), _mv(3, t[1], "30", party=None)]]
    # Movement 2's older version arrives after its newer one; movement 3 is cancelled in a later edit.
    second = [[_mv(2, t[1], "21"), _mv(3, t[4], "30", status="C")], [_mv(1, t[1], "11"), _mv(4, t[5], "40")]]
    data, work = os.path.join(scratch, "data"), os.path.join(scratch, "work")
    _write_files(spark, data, "movements", first)
    jobs.run_stream_movement_replica(spark, data, work, max_files=1)
    _write_files(spark, data, "movements", second)
    out = jobs.run_stream_movement_replica(spark, data, work, max_files=1)
    expected = movement_replica(read_table(spark, data, "movements"))
    assert sorted(out.collect()) == sorted(expected.collect())
    got = {r.movement_id: (r.net, r.status) for r in out.collect()}
    assert got == {1: (Decimal("12"), "F"), 2: (Decimal("22"), "F"), 3: (Decimal("30"), "C"),
                   4: (Decimal("40"), "F")}


def test_replica_stream_rerun_adds_nothing(spark, scratch):
    data, work = os.path.join(scratch, "data"), os.path.join(scratch, "work")
    _write_files(spark, data, "movements", [[_mv(1, dt.datetime(2026, 6, 1, 9), "10")]])
    a = jobs.run_stream_movement_replica(spark, data, work).collect()
    b = jobs.run_stream_movement_replica(spark, data, work).collect()
    assert a == b and len(a) == 1


def _line(day, no, text):
    return (f"logs/node1/sync_{day}.json", no, text)


def _obs(oid, at, code, competitor, ean="7891234567890"):
    return (oid, 1, code, "x", ean, None, competitor, None, None, None, None, None, None, Decimal("9.90"),
            None, None, None, None, True, at, at.date())


def test_coverage_stream_emits_complete_hours_and_closes_the_rest(spark, scratch):
    h = dt.datetime(2026, 6, 1, 10)
    first = [[_obs(1, h + dt.timedelta(minutes=5), "A", "X"), _obs(2, h + dt.timedelta(minutes=30), "A", "X"),
              _obs(3, h + dt.timedelta(minutes=40), "B", "X"), _obs(4, h + dt.timedelta(minutes=50), "B", None),
              _obs(5, h + dt.timedelta(minutes=55), "C", "Y", ean="")],
             [_obs(6, h + dt.timedelta(hours=2, minutes=10), "A", "Y")]]
    data, work = os.path.join(scratch, "data"), os.path.join(scratch, "work")
    _write_files(spark, data, "price_history", first)
    out = jobs.run_stream_competitor_coverage(spark, data, work, max_files=1)
    got = {(str(r.hour), r.is_total, r.competitor): (r.products, r.observations) for r in out.collect()}
    assert got == {("2026-06-01 10:00:00", False, "X"): (2, 3), ("2026-06-01 10:00:00", False, None): (1, 1),
                   ("2026-06-01 10:00:00", True, None): (3, 4), ("2026-06-01 12:00:00", False, "Y"): (1, 1),
                   ("2026-06-01 12:00:00", True, None): (1, 1)}
    # The 10:00 hour was written by the stream itself, once a later hour had come; 12:00 by the closing step.
    batches = spark.read.parquet(os.path.join(work, "coverage", "hours")).groupBy("hour").agg(F.max("batch")).collect()
    assert len({r[1] for r in batches}) == 2


def test_coverage_stream_matches_sql(spark, sf0001):
    assert_same(jobs.run_stream_competitor_coverage(spark, sf0001), jobs.STREAM_COMPETITOR_COVERAGE_SQL, sf0001)


def test_collection_stream_once_per_product_and_day_across_restart(spark, scratch, sf0001):
    blocks = read_table(spark, sf0001, "fetch_blocks")
    days = sorted({r[0] for r in blocks.select(F.to_date("fetched_at")).distinct().collect()})
    cut = days[len(days) // 2]
    data, work = os.path.join(scratch, "data"), os.path.join(scratch, "work")
    read_table(spark, sf0001, "products").write.parquet(os.path.join(data, "products.parquet"))
    early = [tuple(r) for r in blocks.where(F.to_date("fetched_at") <= F.lit(cut)).collect()]
    late = [tuple(r) for r in blocks.where(F.to_date("fetched_at") > F.lit(cut)).collect()]
    _write_files(spark, data, "fetch_blocks", [early])
    jobs.run_stream_price_collection(spark, data, work)
    _write_files(spark, data, "fetch_blocks", [late])
    out = jobs.run_stream_price_collection(spark, data, work)
    again = jobs.run_stream_price_collection(spark, data, work)
    rows = out.collect()
    assert sorted(rows) == sorted(again.collect())
    assert len({r.id for r in rows}) == len(rows)
    per_key = {}
    for r in rows:
        per_key.setdefault((r.product_code, r.price_date), []).append(r)
    assert per_key
    for (code, day), group in per_key.items():
        assert len(group) <= 3
        assert len({g.site for g in group}) == len(group)
        assert all(g.price is not None and g.price > 0 for g in group)
        assert all(g.collected_at.date() == day for g in group)
    fetched = {(r.product_code, r[1]) for r in blocks.select("product_code", F.to_date("fetched_at")).collect()}
    assert set(per_key) <= fetched


def test_coverage_stream_counts_late_observations_in_any_order(spark, scratch):
    h = dt.datetime(2026, 6, 1, 10)
    files = [[_obs(1, h + dt.timedelta(minutes=5), "A", "X")],
             [_obs(2, h + dt.timedelta(hours=2, minutes=10), "B", "X")],
             [_obs(3, h + dt.timedelta(hours=2, minutes=20), "D", "X")],
             [_obs(4, h + dt.timedelta(minutes=50), "C", "X"), _obs(5, h + dt.timedelta(minutes=51), "A", "X")]]
    results = []
    for name, chunks in {"late": files, "one": [sum(files, [])]}.items():
        data, work = os.path.join(scratch, name, "data"), os.path.join(scratch, name, "work")
        for part in filter(None, (chunks[:3], chunks[3:])):  # the last file comes after a stop
            _write_files(spark, data, "price_history", part)
            out = jobs.run_stream_competitor_coverage(spark, data, work, max_files=1)
        results.append({(r.hour.hour, r.is_total): (r.products, r.observations) for r in out.collect()})
    assert results == [{(10, False): (2, 3), (10, True): (2, 3), (12, False): (2, 2), (12, True): (2, 2)}] * 2


def _search(fetch, code, day, hits, block=0):
    # A made-up search result: (url, price in the snippet or None) per hit.
    web = [{"url": u, "title": "t", "description": f"R$ {p},00" if p else ""} for u, p in hits]
    return (fetch, code, "search", None, block, dt.datetime(2026, 6, day, 9), json.dumps({"data": {"web": web}}))


def _page(fetch, code, day, url, text, block=0):
    return (fetch, code, "page", url, block, dt.datetime(2026, 6, day, 23), json.dumps({"data": {"markdown": text}}))


def test_collected_prices_do_not_depend_on_the_order_of_arrival(spark, scratch):
    a, b, c, known = "https://a.example/1", "https://b.example/1", "https://c.example/1", "https://www.ferramix.example/1"
    blocks = [
        _search(1, "P1", 1, [(a, 10), (a + "/2", 8), (b, None), ("https://ourshop.example/", 1), (c, 30), (known, 40)]),
        _page(2, "P1", 2, b, "R$ 21,00 no pix R$ 20,00"),  # belongs to day 1: day 3 is the next one with a search
        _page(3, "P1", 4, b, "R$ 25,00"),  # belongs to day 3
        _search(4, "P1", 3, [(b, None), (a, 11)]),
        _page(5, "P1", 3, a, "R$ 12,00 a vista", block=1),
        _search(6, "P2", 2, [(b, None)]),  # its only page is from before the first search
        _page(7, "P2", 1, b, "R$ 5,00"),
        _search(8, "unknown", 2, [(a, 5)]),
    ]
    expected = {
        ("P1", 1, "ferramix", 7, "Ferramix", 40, None, None), ("P1", 1, "a", 7, "a", 10, None, None),
        ("P1", 1, "b", 7, "b", 21, None, 20), ("P1", 3, "b", 7, "b", 25, None, None), ("P1", 3, "a", 7, "a", 11, 12, None),
    }
    changed = dt.datetime(2026, 1, 1)
    products = [(i, code, "name", "789", None, None, 1, 1, "UN", True, changed) for i, code in ((9, "P1"), (7, "P1"), (8, "P2"))]

    def result(name, chunks):
        data, work = os.path.join(scratch, name), os.path.join(scratch, name, "work")
        _write_files(spark, data, "products", [products])
        for chunk in chunks:  # the stream stops after each file and resumes with the next one
            _write_files(spark, data, "fetch_blocks", [chunk])
            rows = jobs.run_stream_collected_prices(spark, data, work)
        return {(r.product_code, r.price_date.day, r.site, r.product_id, r.competitor, r.price, r.cash_price, r.pix_price) for r in rows.collect()}

    assert result("at-once", [blocks]) == expected
    assert result("backwards", [[block] for block in reversed(blocks)]) == expected
    assert result("repeated", [blocks[3:], blocks[:5]]) == expected


def test_collected_prices_of_the_tables(spark, sf0001):
    """Each day's offers picked one by one in plain Python from the parsed hits and pages."""
    blocks = read_table(spark, sf0001, "fetch_blocks")
    searched, pages, hits = {}, {}, {}
    for r in blocks.where("kind = 'search'").collect():
        searched.setdefault(r.product_code, set()).add(r.fetched_at.date())
    for r in sorted(page_block_prices(blocks).collect(), key=lambda r: (r.block_no, r.fetch_id)):
        days = [d for d in searched.get(r.product_code, ()) if d <= r.fetched_at.date()]
        if days:
            seen = pages.setdefault((r.product_code, max(days), r.url), {})
            seen.update({k: r[k] for k in ("list_price", "cash_price", "pix_price") if r[k]})
    for r in search_offers(blocks).collect():
        hits.setdefault((r.product_code, r.fetched_at.date()), []).append(r)
    codes = {r.code for r in read_table(spark, sf0001, "products").collect()}
    expected = set()
    for (code, day), rows in hits.items():
        sites = []
        known = ("casaforte", "ferramix", "obraviva")
        for r in sorted(rows, key=lambda r: (not any(k in r.url for k in known), r.block_no, r.fetch_id, r.position)):
            page = pages.get((code, day, r.url), {})
            price = r.list_price or page.get("list_price")
            if price and r.site not in sites and len(sites) < 3 and code in codes:
                sites.append(r.site)
                expected.add((code, day, r.site, r.url, price, page.get("cash_price"), page.get("pix_price")))
    got = jobs.run_stream_collected_prices(spark, sf0001).select("product_code", "price_date", "site", "url", "price", "cash_price", "pix_price")
    assert {tuple(r) for r in got.collect()} == expected and expected
