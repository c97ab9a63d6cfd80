"""Weekly demand forecasts for many products at once.

Each method is a weighted mean of a product's past weeks, so one aggregation over the weekly quantities gives the
forecasts of all methods. The method is chosen by a back-test: all of them forecast the last weeks that are already known,
and the one with the smallest squared error over all products makes the forecast.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lojaflow.functions.columns import as_datetime, ts_literal, window_start

#: Weeks of history, and for each method how much a week counts by its age (1 is the last week).
HISTORY_WEEKS = 26
METHODS: dict[str, list[float]] = {
    "quarter": [1 / 13 if age <= 13 else 0.0 for age in range(1, HISTORY_WEEKS + 1)],
    "half_year": [1 / HISTORY_WEEKS] * HISTORY_WEEKS,
    **{f"fading_{half_life}": [0.5 ** (age / half_life) / sum(0.5 ** (a / half_life) for a in range(1, HISTORY_WEEKS + 1))
                               for age in range(1, HISTORY_WEEKS + 1)] for half_life in (4, 8)},
}


def weekly_quantities(lines: DataFrame, as_of, weeks: int = HISTORY_WEEKS) -> DataFrame:
    """(product_id, age, quantity): what each product sold in the weeks before ``as_of``; age 1 is the last of them."""
    start, end = window_start(as_of, 7 * weeks), as_datetime(as_of)
    past = lines.where((F.col("posted_at") >= ts_literal(start)) & (F.col("posted_at") < ts_literal(end)))
    age = F.ceil(F.datediff(F.lit(end.date()), F.to_date("posted_at")) / 7).cast("int")
    return past.groupBy("product_id", age.alias("age")).agg(F.sum("quantity").cast("double").alias("quantity"))


def _forecasts(quantities: DataFrame, known_from: int = 1) -> DataFrame:
    """Each product's weekly forecast by every method, from the weeks of age ``known_from`` and older."""
    def by(weights: list[float]) -> Column:
        weight = F.coalesce(F.get(F.array(*map(F.lit, weights)), F.col("age") - known_from), F.lit(0.0))
        return F.greatest(F.sum(F.col("quantity") * weight), F.lit(0.0))

    older = quantities.where(F.col("age") >= known_from)
    return older.groupBy("product_id").agg(*(by(weights).alias(name) for name, weights in METHODS.items()))


def backtest(quantities: DataFrame, weeks: int = 4) -> dict[str, float]:
    """The squared error of every method over all products, had it forecast the last ``weeks`` weeks before they came."""
    sold = quantities.where(F.col("age") <= weeks).groupBy("product_id").agg(F.sum("quantity").alias("sold"), F.sum(F.col("quantity") ** 2).alias("squares"))
    both = _forecasts(quantities, weeks + 1).join(sold, "product_id", "left").na.fill(0.0, ["sold", "squares"])
    errors = both.agg(*(F.sum(F.col("squares") - 2 * F.col(m) * F.col("sold") + weeks * F.col(m) ** 2).alias(m) for m in METHODS)).first()
    return {method: errors[method] or 0.0 for method in METHODS}


def demand_forecast(lines: DataFrame, as_of="2026-06-01 00:00:00", weeks: int = 4, active_days: int = 91) -> DataFrame:
    """(product_id, week, forecast): the quantity each product will sell in each of the ``weeks`` weeks from ``as_of`` on.

    ``as_of`` is a Monday. Only lines posted before it count; products without a line in the ``active_days`` before it get no
    forecast. Forecasts aren't negative.
    """
    monday = as_datetime(as_of)
    quantities = weekly_quantities(lines, as_of, HISTORY_WEEKS + weeks)
    errors = backtest(quantities, weeks)
    method = min(errors, key=errors.get)
    active = quantities.where(F.col("age") <= active_days // 7).select("product_id").distinct()
    mondays = F.array(*(F.lit((monday + timedelta(weeks=i)).date()) for i in range(weeks)))
    return _forecasts(quantities).join(active, "product_id", "left_semi").select(
        "product_id", F.explode(mondays).alias("week"), F.col(method).alias("forecast"))
