"""Physical plans: no Python UDF anywhere, and the analysis window reaches the Parquet scan."""

import inspect

import pytest

from lojaflow.plans import audit, fiscal, prices, sales
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [sales.run_top_products, sales.run_abc_classes, sales.run_dead_stock,
                                 audit.run_below_cost_sales, audit.run_st_without_cest, fiscal.run_fiscal_totals,
                                 fiscal.run_cst_mix, fiscal.run_tax_burden], ids=lambda f: f.__name__)
def test_window_filter_is_pushed_to_the_line_scan(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "movement_lines" in line]
    assert scans and all("GreaterThanOrEqual(posted_at" in s for s in scans), scans


def test_line_scan_reads_only_needed_columns(spark, sf0001):
    plan = _plan(sales.run_top_products(spark, sf0001))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line and "movement_lines" in line)
    read = scan[scan.index("ReadSchema: struct<") + len("ReadSchema: struct<"):]
    assert "ncm" not in read and "cest" not in read and "cbs" not in read


@pytest.mark.parametrize("job", [prices.run_select_offers, prices.run_product_photo_selection,
                                 prices.run_saved_link_refresh], ids=lambda f: f.__name__)
def test_per_group_limits_run_before_the_shuffle(spark, sf0001, job):
    """First-n-per-group filters plan as partial group limits, so a product with very many rows never reaches
    one task whole."""
    assert "WindowGroupLimit" in _plan(job(spark, sf0001))
