"""Branch results, merged customers and demand forecasts by hand-worked rows."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from lojaflow.operators.customers import unified_customers
from lojaflow.operators.forecast import METHODS, backtest, demand_forecast, weekly_quantities
from lojaflow.operators.sales import branch_results
from lojaflow.plans import sales as jobs
from lojaflow.sources.tables import read_table
from tests.oracle import assert_same


@pytest.mark.parametrize("job,sql", [(jobs.run_branch_results, jobs.BRANCH_RESULTS_SQL), (jobs.run_unified_customers, jobs.UNIFIED_CUSTOMERS_SQL)])
def test_odd_rows_match_sql(spark, data_root, job, sql):
    odd = os.path.join(data_root, "odd")
    assert_same(job(spark, odd), sql, odd)


def test_branch_results_count_movements_once_at_each_level(spark):
    may, june = dt.datetime(2026, 5, 31, 23), dt.datetime(2026, 6, 1)
    lines = spark.createDataFrame([  # movement 1 has lines in two months, movement 3 in two branches
        (1, may, 1, 7, 10, 4), (1, june, 1, 7, 20, 10), (1, june, 2, 8, 30, None), (2, june, 3, 7, 0, 5), (1, None, 3, 9, 40, 10),
    ], "branch_id int, posted_at timestamp_ntz, movement_id long, product_id long, gross int, cost int").selectExpr("*", "gross as net", "cast(null as int) as discount")
    found = {(r.level, r.branch_id, r.month and r.month.month): (r.lines, r.movements, r.products, r.gross, r.discount, r.margin_pct) for r in branch_results(lines).collect()}
    assert found == {
        ("branch_month", 1, 5): (1, 1, 1, 10, 0, 60), ("branch_month", 1, 6): (2, 2, 2, 50, 0, 80), ("branch_month", 2, 6): (1, 1, 1, 0, 0, None),
        ("branch_month", 1, None): (1, 1, 1, 40, 0, 75), ("branch", 1, None): (4, 3, 3, 100, 0, 76), ("branch", 2, None): (1, 1, 1, 0, 0, None),
        ("month", None, 5): (1, 1, 1, 10, 0, 60), ("month", None, 6): (3, 3, 2, 50, 0, 70), ("month", None, None): (1, 1, 1, 40, 0, 75),
        ("company", None, None): (5, 3, 3, 100, 0, 71),
    }


def test_parties_of_one_tax_id_are_one_customer(spark):
    # The tax ids are made up for this test.
    parties = spark.createDataFrame([(5, "12.345/0001", None), (3, "123450001", "9"), (4, None, "123450001"), (6, "-", "77"), (7, "", "7-7"), (8, None, ""), (9, "", None)],
                                    "party_id long, cnpj string, cpf string")
    t = [dt.datetime(2026, 1, day) for day in range(1, 6)]
    movements = spark.createDataFrame([(1, 5, t[0], t[0], 10), (1, 5, t[0], t[1], 12), (1, 5, t[0], t[1], 12), (2, 3, t[2], t[2], 5), (3, None, t[0], t[0], 1), (4, 99, t[0], t[0], 1), (5, 8, t[3], t[3], -2)],
                                      "movement_id long, party_id long, moved_at timestamp_ntz, changed_at timestamp_ntz, net int")
    found = {(r.customer_id, tuple(r.party_ids), r.tax_id, r.orders, int(r.net), r.first_order, r.last_order) for r in unified_customers(parties, movements).collect()}
    assert found == {(3, (3, 5), "123450001", 2, 17, t[0], t[2]), (4, (4,), "123450001", 0, 0, None, None), (6, (6, 7), "77", 0, 0, None, None),
                     (8, (8,), None, 1, -2, t[3], t[3]), (9, (9,), None, 0, 0, None, None)}


def test_the_forecast_follows_the_method_that_did_best_before(spark):
    monday = dt.datetime(2026, 6, 1)
    # One product sells the same every week, one has stopped lately, one is returned more than sold, one hasn't sold for long.
    rows = [(1, monday - dt.timedelta(days=7 * w + 1), 10.0) for w in range(30)]
    rows += [(2, monday - dt.timedelta(days=7 * w + 7), 100.0) for w in range(8, 30)]
    rows += [(3, monday - dt.timedelta(days=3), -4.0), (4, monday - dt.timedelta(days=92), 9.0), (1, monday, 1e6), (5, monday, 3.0), (1, None, 1e6)]
    lines = spark.createDataFrame(rows, "product_id long, posted_at timestamp_ntz, quantity double")
    errors = backtest(weekly_quantities(lines, monday, 30))
    assert set(errors) == set(METHODS) and min(errors, key=errors.get) == "fading_4"
    found = {(r.product_id, r.week): r.forecast for r in demand_forecast(lines).collect()}
    assert {week for _, week in found} == {dt.date(2026, 6, day) for day in (1, 8, 15, 22)} and {p for p, _ in found} == {1, 2, 3}
    assert found[1, dt.date(2026, 6, 8)] == pytest.approx(10) and 0 < found[2, dt.date(2026, 6, 1)] < 40 and found[3, dt.date(2026, 6, 1)] == 0


def test_the_forecast_beats_the_plain_mean(spark, sf001):
    lines = read_table(spark, sf001, "movement_lines")
    sold = lines.groupBy("product_id", F.to_date(F.date_trunc("week", "posted_at")).alias("week")).agg(F.sum("quantity").cast("double").alias("sold"))
    plain = lines.where("posted_at >= '2026-03-02' and posted_at < '2026-06-01'").groupBy("product_id").agg((F.sum("quantity") / 13).cast("double").alias("plain"))
    both = demand_forecast(lines).join(sold, ["product_id", "week"], "left").na.fill(0.0, ["sold"]).join(plain, "product_id")
    error, plain_error = both.selectExpr("sum(power(forecast - sold, 2))", "sum(power(plain - sold, 2))").first()
    assert error <= 1.05 * plain_error
