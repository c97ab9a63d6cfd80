import datetime as dt
import os

from lojaflow.operators.findings import MODULE_CONFIDENCE, as_findings, daily_findings, store_findings
from lojaflow.plans.findings import MODULES, run_daily_findings


def test_as_findings_unpivots_values_with_joined_subjects(spark):
    df = spark.createDataFrame([(1, 7, None, 2.5, True), (2, None, "b", None, False)],
                               "rank int, a int, b string, v double, flag boolean")
    got = sorted(as_findings(df, "sales", "demo", ["a", "b"]).collect(), key=lambda r: (r.subject, r.metric))
    assert [(r.module, r.metric, r.subject, r.value) for r in got] == [
        ("sales", "demo.flag", "7|", 1.0), ("sales", "demo.v", "7|", 2.5),
        ("sales", "demo.flag", "|b", 0.0), ("sales", "demo.v", "|b", None)]


def _day(spark, day, module, value):
    rows = spark.createDataFrame([(value,)], "n double")
    return daily_findings([as_findings(rows, module, "check")], day)


def test_rerun_replaces_only_that_module_and_day(spark, scratch):
    path = os.path.join(scratch, "findings")
    store_findings(_day(spark, "2026-06-30", "audit", 1.0).unionByName(_day(spark, "2026-06-30", "sales", 2.0)),
                   path)
    store_findings(_day(spark, "2026-07-01", "audit", 3.0), path)
    store_findings(_day(spark, "2026-06-30", "audit", 9.0), path)
    got = sorted((str(r.day), r.module, r.value, r.confidence) for r in spark.read.parquet(path).collect())
    assert got == [("2026-06-30", "audit", 9.0, 0.8), ("2026-06-30", "sales", 2.0, 0.85),
                   ("2026-07-01", "audit", 3.0, 0.8)]


def test_daily_findings_cover_every_module_once_per_day(spark, sf0001, scratch):
    path = os.path.join(scratch, "findings")
    first = run_daily_findings(spark, sf0001, out_dir=path).collect()
    again = run_daily_findings(spark, sf0001, modules=("audit",), out_dir=path).collect()
    assert len(again) == len(first)
    per = {}
    for r in first:
        per.setdefault(r.module, set()).add(r.confidence)
    assert set(per) == set(MODULES)
    assert all(per[m] == {MODULE_CONFIDENCE[m]} for m in MODULES)
    assert all(r.metric is not None for r in first)
    assert {r.day for r in first} == {dt.date(2026, 7, 1)}
