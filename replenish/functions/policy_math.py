"""Column expressions of the reorder policy.

``d`` is the unrounded average daily demand (DOUBLE), ``L`` the lead time in
days.  Arithmetic stays in doubles and is evaluated left to right, exactly as
written, because the thresholds are sensitive to it: with 100 units in a
30-day window, ``(100/30 * 7) * 0.3`` is 7.000000000000001 and its ceiling 8.
Rounding happens only after every decision is made (:func:`round_half_up`).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from replenish.policy import LOW_STOCK, NO_SALES, OK, OVERSTOCK

ColumnLike = Column | str | int | float


def _c(x: ColumnLike) -> Column:
    if isinstance(x, Column):
        return x
    if isinstance(x, str):
        return F.col(x)
    return F.lit(x)


def fill_missing_demand(d: ColumnLike) -> Column:
    """NULL demand (a product with no sales in the window) becomes 0.0."""
    return F.coalesce(_c(d).cast("double"), F.lit(0.0))


def average_daily_demand(units_in_window: ColumnLike, window_days: int) -> Column:
    """Window units over the fixed window length, however few days had sales."""
    return fill_missing_demand(_c(units_in_window)).cast("double") / F.lit(float(window_days))


def current_stock(starting_stock: ColumnLike, sold: ColumnLike) -> Column:
    """Opening stock less units sold, never below zero."""
    return F.greatest(_c(starting_stock) - _c(sold), F.lit(0)).cast("bigint")


def stock_days_left(stock: ColumnLike, d: ColumnLike) -> Column:
    """Days of cover, ``stock / d``; NULL when there is no demand."""
    dd = _c(d)
    return F.when(dd > 0, _c(stock).cast("double") / dd).otherwise(F.lit(None).cast("double"))


def safety_stock(d: ColumnLike, lead_time: ColumnLike, factor: ColumnLike) -> Column:
    """``ceil((d * L) * factor)``: a share of the lead-time demand."""
    return F.ceil(_c(d) * _c(lead_time) * _c(factor).cast("double")).cast("bigint")


def safety_stock_daily(d: ColumnLike, factor: ColumnLike) -> Column:
    """Documented alternative: ``ceil(d * factor)``, a share of one day's demand."""
    return F.ceil(_c(d) * _c(factor).cast("double")).cast("bigint")


def reorder_point(d: ColumnLike, lead_time: ColumnLike, safety: ColumnLike) -> Column:
    """``ceil(d * L + safety)`` with the safety stock already rounded up."""
    return F.ceil(_c(d) * _c(lead_time) + _c(safety)).cast("bigint")


def order_quantity(point: ColumnLike, stock: ColumnLike) -> Column:
    """Units to order: the shortfall below the reorder point, never negative."""
    return F.greatest(_c(point) - _c(stock), F.lit(0)).cast("bigint")


def stock_status(
    d: ColumnLike, stock: ColumnLike, point: ColumnLike, days_left: ColumnLike, overstock_days: ColumnLike
) -> Column:
    """First match wins: no demand, at or below the reorder point, too much cover, else OK."""
    return (
        F.when(_c(d) <= 0, F.lit(NO_SALES))
        .when(_c(stock) <= _c(point), F.lit(LOW_STOCK))
        .when(_c(days_left).isNotNull() & (_c(days_left) > _c(overstock_days)), F.lit(OVERSTOCK))
        .otherwise(F.lit(OK))
    )


def stock_status_by_cover(days_left: ColumnLike, lead_time: ColumnLike, overstock_days: ColumnLike) -> Column:
    """Documented three-status alternative based on days of cover alone.

    Cover shorter than the lead time is LOW_STOCK, longer than the limit is
    OVERSTOCK, anything else (including no demand, a NULL cover) is OK.
    """
    s = _c(days_left)
    return (
        F.when(s.isNotNull() & (s < _c(lead_time)), F.lit(LOW_STOCK))
        .when(s.isNotNull() & (s > _c(overstock_days)), F.lit(OVERSTOCK))
        .otherwise(F.lit(OK))
    )


def round_half_up(x: ColumnLike, places: int) -> Column:
    """Round a double half up to ``places`` decimals."""
    return F.round(_c(x), places)


def percent(part: ColumnLike, whole: ColumnLike, places: int = 2) -> Column:
    """``100 * part / whole`` rounded half up; NULL when ``whole`` is 0."""
    return F.round(F.try_divide(F.lit(100.0) * _c(part).cast("double"), _c(whole).cast("double")), places)
