import datetime
import os

import pytest
from pyspark.sql import functions as F

from lojaflow.operators import reconcile, repair, replication
from lojaflow.operators.replication import TableSpec
from lojaflow.sources.store import AppendedTable, keyed_merge


def stored_movements(spark, folder):
    return AppendedTable(spark, folder + "/movements", ["movement_id"], "changed_at").read()


def test_replica_law_repeated_rows_and_partitioning(spark, sf001):
    m = spark.read.parquet(os.path.join(sf001, "movements.parquet"))
    once = replication.movement_replica(m)
    twice = replication.movement_replica(m.unionByName(m).repartition(7))
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    again = replication.movement_replica(once)
    assert again.exceptAll(once).count() == 0


def test_merge_modes(spark):
    t = spark.createDataFrame([(1, "a", 1.0), (2, "b", 2.0)], "k int, v string, c double")
    u = spark.createDataFrame([(2, "B", 3.0), (3, "C", 4.0)], "k int, v string, c double")

    def rows(df):
        return sorted(tuple(r) for r in df.collect())
    assert rows(keyed_merge(t, u, ["k"])) == [(1, "a", 1.0), (2, "B", 3.0), (3, "C", 4.0)]
    assert rows(keyed_merge(t, u, ["k"], "insert_if_absent")) == [(1, "a", 1.0), (2, "b", 2.0), (3, "C", 4.0)]
    assert rows(keyed_merge(t, u, ["k"], "update_only")) == [(1, "a", 1.0), (2, "B", 3.0)]
    assert rows(keyed_merge(t, u, ["k"], "seed_if_empty")) == rows(t)
    assert rows(keyed_merge(t.limit(0), u, ["k"], "seed_if_empty")) == rows(u)
    least = {"c": F.least(F.col("old.c") + 0.5, F.lit(2.2))}
    assert rows(keyed_merge(t, u, ["k"], "upsert", least)) == [(1, "a", 1.0), (2, "B", 2.2), (3, "C", 4.0)]


def test_schema_evolve_adds_casts_and_keeps(spark):
    target = spark.createDataFrame([(1, "10", "x"), (2, "abc", "y")], "id int, amount string, legacy string")
    source = spark.createDataFrame([], "id bigint, amount int, extra date")
    evolved, log = replication.schema_evolve(target, source.schema)
    got = {r.column_name: (r.action, r.status, r.lost_values) for r in log.collect()}
    assert got == {"id": ("ALTER", "applied", 0), "amount": ("ALTER", "failed", 1), "extra": ("ADD", "applied", 0)}
    assert dict(evolved.dtypes) == {"id": "bigint", "amount": "string", "legacy": "string", "extra": "date"}


def test_replica_repair(spark, scratch):
    columns = "movement_id long, changed_at timestamp_ntz, status string, net int"
    may, june = (datetime.datetime(2026, month, 1) for month in (5, 6))
    source = spark.createDataFrame([(1, may, "F", 1), (2, may, "F", 5), (2, june, "C", 7), (3, may, None, 4), (4, may, "F", 2), (6, may, None, 1)], columns)
    replica = spark.createDataFrame([(2, may, "F", 5), (3, may, "F ", 1), (4, may, "F", 2), (5, june, "F", 9), (6, may, None, 1)], columns)
    matched = repair.matched_rows(replication.movement_replica(source), replica, "movement_id", "changed_at")
    found = {(r.movement_id, r.status, tuple(r.differing or ()), int(r.net_difference)) for r in repair.differences(matched, "movement_id", "net").collect()}
    assert found == {(1, "missing", (), 1), (2, "stale", ("changed_at", "status", "net"), 2), (3, "altered", ("status", "net"), 3), (5, "orphan", (), -9)}
    assert {(r.movement_id, r.net) for r in repair.repairs(matched).collect()} == {(1, 1), (2, 7), (3, 4)}


def test_reconcile_statuses(spark):
    s = spark.createDataFrame([("a", 10), ("b", 5), ("c", -1), ("d", 0), ("e", 3)], "table_name string, rows long")
    t = spark.createDataFrame([("a", 10), ("b", 6), ("c", 1), ("d", 2), ("z", 4)], "table_name string, rows long")
    out = {r.table_name: r for r in reconcile.rowcount_reconcile(s, t).collect()}
    assert out["a"].status == "ok" and out["c"].status == "error" and out["e"].status == "source_only"
    assert (out["b"].status, out["b"].difference, out["b"].target_pct) == ("divergent", 1, 120.0)
    assert (out["d"].difference, out["d"].target_pct) == (2, None)
    assert (out["z"].source_rows, out["z"].status) == (0, "divergent")


def test_table_scan_takes_shared_columns_in_target_order(spark):
    import datetime as dt
    from lojaflow.operators.replication import table_scan
    src = spark.createDataFrame([(1, "a", dt.datetime(2026, 1, 5), 9), (2, "b", dt.datetime(2025, 12, 31), 8)],
                                "ID bigint, Name string, Changed_At timestamp_ntz, extra int")
    out = table_scan(src, ["changed_at", "id", "legacy"], "changed_at", "2026-01-01", "2027-01-01")
    assert out.columns == ["changed_at", "id"]
    assert [tuple(r) for r in out.collect()] == [(dt.datetime(2026, 1, 5), 1)]
    assert table_scan(src, ["nothing"]) is None


def test_full_load_replaces_master_whole_and_movement_period_only(spark, scratch):
    import datetime as dt
    from lojaflow.operators.replication import TableSpec, full_load
    schema = "movement_id bigint, changed_at timestamp_ntz, net int"
    old = spark.createDataFrame([(1, dt.datetime(2025, 6, 1), 10), (2, dt.datetime(2026, 2, 1), 20),
                                 (3, None, 30)], schema)
    src = spark.createDataFrame([(2, dt.datetime(2026, 2, 1), 21), (4, dt.datetime(2026, 3, 1), 40),
                                 (5, dt.datetime(2025, 1, 1), 50)], schema)
    store = AppendedTable(spark, f"{scratch}/movements", ["movement_id"], "changed_at")
    store.append(old)
    copied = full_load(src, store, TableSpec("movements", ("movement_id",), "changed_at", "movement"),
                       "2026-01-01", "2027-01-01")
    assert copied == 2
    assert sorted((r.movement_id, r.net) for r in store.read().collect()) == [(1, 10), (2, 21), (3, 30), (4, 40)]
    master = AppendedTable(spark, f"{scratch}/master", ["movement_id"])
    master.append(old)
    assert full_load(src, master, TableSpec("m", ("movement_id",))) == 3
    assert sorted(r.net for r in master.read().collect()) == [21, 40, 50]


def test_appended_batches_are_merged_by_readers(spark, scratch):
    columns = "movement_id bigint, changed_at timestamp_ntz, net int"
    t = [datetime.datetime(2026, 6, 1, h) for h in range(9, 13)]
    table = AppendedTable(spark, f"{scratch}/replica", ["movement_id"], "changed_at", merge_every=4)

    def rows():
        return sorted((r.movement_id, r.net) for r in table.read().collect())

    assert table.read() is None and table.largest_key() is None
    table.append(spark.createDataFrame([(1, t[0], 10), (15, t[0], 150), (25, t[0], 250)], columns))
    first = sorted(os.listdir(f"{scratch}/replica/rows-000000000"))
    # An edit of movement 15, a new movement 16, and an older version of movement 1 that comes late.
    table.append(spark.createDataFrame([(15, t[1], 151), (16, t[1], 160)], columns))
    table.append(spark.createDataFrame([(1, t[0].replace(hour=8), 9)], columns), batch=2)
    expected = [(1, 10), (15, 151), (16, 160), (25, 250)]
    assert rows() == expected and table.largest_key() == 25
    assert sorted(os.listdir(f"{scratch}/replica/rows-000000000")) == first
    # A write that stopped before it was complete changes nothing, and its batch can be written again.
    table.append(spark.createDataFrame([(16, t[3], 0)], columns), batch=3)
    os.remove(f"{scratch}/replica/rows-000000003/_SUCCESS")
    assert rows() == expected
    for _ in range(2):
        table.append(spark.createDataFrame([(16, t[2], 161)], columns), batch=3)
        assert rows() == [(1, 10), (15, 151), (16, 161), (25, 250)]
    table.append(spark.createDataFrame([(30, t[2], 300)], columns))
    assert os.path.isdir(f"{scratch}/replica/whole-000000003")  # the fourth batch was written again
    assert rows() == [(1, 10), (15, 151), (16, 161), (25, 250), (30, 300)]
    table.replace(table.read().where("movement_id > 20"))
    assert rows() == [(25, 250), (30, 300)]


def test_cycle_appends_and_upserts(spark, scratch):
    import datetime as dt
    from lojaflow.operators.replication import TableSpec, replica_store, replicate_tables
    t = [dt.datetime(2026, 6, 20, h) for h in range(8, 14)]
    mv = "movement_id bigint, changed_at timestamp_ntz, net int"
    pr = "product_id bigint, name string"
    specs = {"movements": TableSpec("movements", ("movement_id",), "changed_at", "movement"),
             "products": TableSpec("products", ("product_id",), None, "master")}
    first = {"movements": spark.createDataFrame([(1, t[0], 10), (2, t[0], 20)], mv),
             "products": spark.createDataFrame([(1, "a"), (2, "b")], pr)}
    replicate_tables(spark, first, scratch, specs)
    # An edit of movement 1, a new movement; a new product and a new product column.
    second = {"movements": spark.createDataFrame([(1, t[0], 10), (1, t[2], 11), (2, t[0], 20), (3, t[1], 30)], mv),
              "products": spark.createDataFrame([(1, "a", "x"), (2, "b", "y"), (3, "c", "z")],
                                                "product_id bigint, name string, unit string")}
    events = {(r.table_name, r.kind): r for r in replicate_tables(spark, second, scratch, specs).collect()}
    assert events[("movements", "saved")].rows == 3 and events[("products", "saved")].rows == 1
    assert events[("products", "schema")].action == "ADD"
    movements = sorted((r.movement_id, r.net) for r in replica_store(spark, f"{scratch}/movements", specs["movements"]).read().collect())
    assert movements == [(1, 11), (2, 20), (3, 30)]
    products = sorted(tuple(r) for r in replica_store(spark, f"{scratch}/products", specs["products"]).read().collect())
    assert products == [(1, "a", None), (2, "b", None), (3, "c", "z")]


def test_cycle_copies_old_movements_and_lands_edits(spark, scratch):
    """A first cycle takes every movement whatever its age; the next one takes later edits and new keys."""
    spec = {"movements": TableSpec("movements", ("movement_id",), "changed_at", "movement")}
    columns = "movement_id bigint, changed_at timestamp_ntz, net int"
    old, recent, edit = (datetime.datetime(2026, m, d) for m, d in ((1, 5), (6, 20), (6, 25)))
    first = spark.createDataFrame([(1, old, 10), (2, recent, 20)], columns)
    replication.replicate_tables(spark, {"movements": first}, scratch, spec)
    then = spark.createDataFrame([(1, old, 10), (1, edit, 11), (2, recent, 20), (3, old, 30)], columns)
    replication.replicate_tables(spark, {"movements": then}, scratch, spec)
    store = replication.replica_store(spark, f"{scratch}/movements", spec["movements"])
    assert {(r.movement_id, r.net) for r in store.read().collect()} == {(1, 11), (2, 20), (3, 30)}


def test_drift_of_times_and_long_names(spark):
    columns = "table_name string, column_name string, data_type string"
    long = "x" * 70
    source = spark.createDataFrame([("t", "at", "timestamp"), ("t", "seen", "datetime"), ("t", long, "int")], columns)
    target = spark.createDataFrame([("t", "at", "binary"), ("t", "seen", "timestamp"), ("t", long[:63], "int")], columns)
    found = {(r.action, r.column_name) for r in reconcile.schema_drift(source, target).collect()}
    assert found == {("ALTER", "at"), ("ADD", long)}
