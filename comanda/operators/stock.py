"""Stock questions that need counts and sales together: how long stock lasts, and what moved between counts.

Both compare dates that differ for each store and product. They do it with an equality join or one pass over
the days of a product in a store, never with a join on a date range."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ITEM = ["tienda", "producto"]


def daily_counts(stock: DataFrame) -> DataFrame:
    """The stock of each product in each store on each counted date: the lowest where several rows differ."""
    return stock.groupBy(*ITEM, "fecha").agg(F.min("stock").alias("stock"))


def stock_cover(stock: DataFrame, sales: DataFrame, days: int = 28) -> DataFrame:
    """How many days the latest stock lasts at the mean sales of the ``days`` days that end with its date.

    Days left are null without a stock or without sales."""
    latest = daily_counts(stock).groupBy(*ITEM).agg(F.max(F.struct("fecha", "stock")).alias("latest"))
    sold = sales.select(*ITEM, F.col("fecha").alias("sold_on"), "cantidad")
    within = (F.col("sold_on") <= F.col("latest.fecha")) & (F.col("sold_on") > F.date_sub("latest.fecha", days))
    total = F.coalesce(F.sum(F.when(within, F.col("cantidad"))), F.lit(0)).cast("bigint")
    left = F.when(F.col("sold") > 0, F.col("stock") * F.lit(float(days)) / F.col("sold"))
    return (latest.join(sold, ITEM, "left").groupBy(*ITEM, "latest").agg(total.alias("sold"))
            .select(*ITEM, "latest.fecha", "latest.stock", "sold").withColumn("days_left", left))


def stock_movements(stock: DataFrame, sales: DataFrame) -> DataFrame:
    """For every count but a product's first in a store: the sales since the count before, and what else
    came in (or, if negative, went missing).

    Counts and sales become one row a day; running totals of sales then differ by what was sold between."""
    nothing = F.lit(None).cast("bigint")
    days = (
        daily_counts(stock).withColumn("sold", nothing)
        .unionByName(sales.select(*ITEM, "fecha", nothing.alias("stock"), F.col("cantidad").alias("sold")))
        .groupBy(*ITEM, "fecha").agg(F.min("stock").alias("stock"), F.sum("sold").alias("sold"))
    )
    by_day = Window.partitionBy(*ITEM).orderBy("fecha")
    counts = days.withColumn("total", F.coalesce(F.sum("sold").over(by_day), F.lit(0))).where("stock is not null")

    def before(c: str) -> Column:
        return F.lag(c).over(by_day)

    moved = counts.select(*ITEM, "fecha", before("fecha").alias("since"), before("stock").alias("opening"),
                          (F.col("total") - before("total")).cast("bigint").alias("sold"), F.col("stock").alias("closing"))
    return moved.where("since is not null").withColumn("received", F.col("closing") - F.col("opening") + F.col("sold"))


def missing_days(rows: DataFrame) -> DataFrame:
    """Each store's unbroken runs of days without a row, from its first date to the latest of any store."""
    days = rows.select("tienda", "fecha").where("fecha is not null").distinct()
    latest = days.agg(F.max("fecha")).first()[0]
    following = F.lead("fecha").over(Window.partitionBy("tienda").orderBy("fecha"))
    end = F.lit(latest).cast("date")
    runs = days.withColumn("next", F.coalesce(following, F.date_add(end, 1))).where(F.datediff("next", "fecha") > 1)
    runs = runs.select("tienda", F.date_add("fecha", 1).alias("first_day"), F.date_sub("next", 1).alias("last_day"))
    return runs.select("*", (F.datediff("last_day", "first_day") + 1).cast("bigint").alias("days"), (F.col("last_day") == end).alias("ongoing"))
