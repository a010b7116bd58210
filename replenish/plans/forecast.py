"""Forecast each product's units over the next 30 days from the daily fact.

The trailing 30 days say little about a product that sells a few units a month. The forecast is
a share of the product's mean over one to twelve past periods instead. Which share of which mean
is learned: every combination forecasts twelve earlier periods, and the one with the smallest
total error wins, apart for slow and fast sellers. All that is learned are sums for each of
these classes, so the fit is one aggregation, however many products there are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from replenish.sources.scratch import stage

PERIOD_DAYS = 30
#: Earlier periods that are forecast to learn from, and the longest mean in periods.
TRAINING_PERIODS, LONGEST_MEAN = 12, 12
MEANS = (1, 3, 6, LONGEST_MEAN)
SHARES = tuple(tenths / 10 for tenths in range(3, 15))
#: The greatest class: products with at least 2 ** 6 - 1 units in six periods.
FASTEST = 6


def period_units(fact: DataFrame, cutoff: dt.date) -> DataFrame:
    """Units per product in the period after ``cutoff`` (``next``), in those up to it, the latest
    first (``past``), and before them (``older``). Products not sold by then are left out."""
    periods = TRAINING_PERIODS + LONGEST_MEAN
    back = F.floor(F.datediff(F.lit(cutoff), "date") / PERIOD_DAYS)

    def units(when: Column) -> Column:
        return F.coalesce(F.sum(F.when(when, F.col("qty_sold"))), F.lit(0)).cast("bigint")

    sums = fact.where(F.col("date").isNotNull()).groupBy("product_id").agg(
        units(back == -1).alias("next"), F.array(*[units(back == period) for period in range(periods)]).alias("past"), units(back >= periods).alias("older"), F.min("date").alias("first")
    )
    return sums.where(F.col("first") <= F.lit(cutoff)).drop("first")


def _with_means(products: DataFrame, ago: Column) -> DataFrame:
    """Add each mean as of some periods ago, and the class of the product's demand then."""

    def total(periods: int) -> Column:
        return F.aggregate(F.slice("past", ago + 1, F.lit(periods)), F.lit(0).cast("bigint"), lambda a, b: a + b)

    means = {f"mean_{periods}": total(periods) / periods for periods in MEANS}
    return products.withColumns({**means, "class": F.least(F.floor(F.log2(total(6) + 1)), F.lit(FASTEST)).cast("int")})


def learn_rules(products: DataFrame) -> dict[int, tuple[int, float]]:
    """For each demand class, the mean and the share of it that forecast earlier periods best."""
    earlier = products.withColumn("ago", F.explode(F.sequence(F.lit(1), F.lit(TRAINING_PERIODS))))
    sold_before = F.aggregate(F.slice("past", F.col("ago") + 1, F.size("past")), F.col("older"), lambda a, b: a + b) > 0
    rules = [(periods, share) for periods in MEANS for share in SHARES]
    actual = F.element_at("past", F.col("ago"))
    errors = [F.sum(F.abs(F.col(f"mean_{periods}") * share - actual)).alias(str(number)) for number, (periods, share) in enumerate(rules)]
    classes = _with_means(earlier.where(sold_before), F.col("ago")).groupBy("class").agg(*errors).collect()
    return {row["class"]: rules[min(range(len(rules)), key=lambda number: row[str(number)])] for row in classes}


def demand_forecast(fact: DataFrame, cutoff: dt.date) -> DataFrame:
    """Forecast per product sold by ``cutoff``: ``product_id, trailing_units, forecast_units,
    actual_units``, the last two for the 30 days after it.

    Only sales up to ``cutoff`` are learned from. A class of demand that never occurred in the
    earlier periods is forecast by its trailing units."""
    products = stage(period_units(fact, cutoff), "period_units")
    forecast = F.col("mean_1")
    for demand, (periods, share) in sorted(learn_rules(products).items()):
        forecast = F.when(F.col("class") == demand, F.col(f"mean_{periods}") * share).otherwise(forecast)
    return _with_means(products, F.lit(0)).select(
        "product_id", F.element_at("past", 1).alias("trailing_units"), forecast.cast("double").alias("forecast_units"), F.col("next").alias("actual_units")
    )
