import random
from decimal import Decimal

from pyspark.sql import functions as F

from lojaflow.functions.ordering import global_row_number


def test_global_row_number_matches_a_sort_with_a_hot_key_and_nulls(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(1, 3001):
        # A third of the rows share one code; some codes and prices are null.
        code = "P1" if i % 3 == 0 else (None if i % 17 == 0 else f"P{rnd.randint(2, 60)}")
        price = None if i % 11 == 0 else Decimal(rnd.randint(1, 500)) / 10
        rows.append((i, code, price))
    df = spark.createDataFrame(rows, "id bigint, code string, price decimal(10,2)")
    expected = sorted(rows, key=lambda r: (r[1] is not None, r[1] or "", r[2] is None, r[2] or 0, r[0]))
    for one_task_rows in (0, 10_000):
        got = global_row_number(df, [F.col("code"), F.col("price").isNull(), F.col("price"), F.col("id")],
                                bands=16, sample_size=500, one_task_rows=one_task_rows)
        ranks = {r.id: r.rank for r in got.collect()}
        assert [ranks[r[0]] for r in expected] == list(range(1, len(rows) + 1))


def test_global_row_number_on_empty_input(spark):
    df = spark.createDataFrame([], "id bigint")
    assert global_row_number(df, [F.col("id")]).count() == 0
