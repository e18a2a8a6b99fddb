"""Calendar attributes of a date, as the date dimension stores them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_ATTRIBUTES = ["year", "month", "day", "day_of_week", "quarter", "month_name", "is_weekend"]


def date_attributes(d: str | Column) -> list[Column]:
    """Year, month, day, weekday (Sunday 1 to Saturday 7), quarter, English month name, weekend."""
    d = F.col(d) if isinstance(d, str) else d
    weekday = F.dayofweek(d).cast("bigint")
    return [
        F.year(d).cast("bigint").alias("year"),
        F.month(d).cast("bigint").alias("month"),
        F.dayofmonth(d).cast("bigint").alias("day"),
        weekday.alias("day_of_week"),
        F.quarter(d).cast("bigint").alias("quarter"),
        F.date_format(d, "MMMM").alias("month_name"),
        weekday.isin(1, 7).alias("is_weekend"),
    ]


def shift_years(d: Column, years: int) -> Column:
    """The date moved by whole years; 29 February lands on 28 February in a common year."""
    return F.add_months(d, 12 * years)


def day_range(lo: Column, hi: Column) -> Column:
    """One row per day from lo to hi, both included (use inside a select)."""
    return F.explode(F.sequence(lo, hi, F.expr("INTERVAL 1 DAY")))
