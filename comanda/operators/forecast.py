"""Forecasts of the units each store will sell of each product in the next four weeks.

A linear model weighs a pair's mean units over short, medium and long stretches of its past. It is fitted on
earlier four-week periods, whose outcome is known, with one row for each pair and period."""

from __future__ import annotations

from pyspark.ml import PipelineModel, Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PERIOD = 28
#: Stretches of the past, in periods, whose means the model weighs.
STRETCHES = (1, 3, 6, 12)
#: Past periods that the model learns to foretell.
LESSONS = 3
PAIR = ["tienda", "producto"]


def period_units(sales: DataFrame, last_day: Column) -> DataFrame:
    """Units per pair and period; period 0 is the four weeks that end with ``last_day``, 1 those before."""
    period = F.floor(F.datediff(last_day, F.col("fecha")) / PERIOD).cast("int")
    return sales.groupBy(*PAIR, period.alias("period")).agg(F.coalesce(F.sum("cantidad"), F.lit(0)).cast("double").alias("units"))


def past_means(units: DataFrame, start: int, oldest: int) -> DataFrame:
    """Per pair with sales in period ``start`` or before, its mean units over each stretch of periods from
    there back, no further than the ``oldest`` full period, and its units in the period after."""
    past = F.col("period") >= start

    def mean(n: int) -> Column:
        within = past & (F.col("period") < start + n)
        return (F.coalesce(F.sum(F.when(within, F.col("units"))), F.lit(0.0)) / max(1, min(n, oldest - start + 1))).alias(f"mean_{n}")

    outcome = F.coalesce(F.sum(F.when(F.col("period") == start - 1, F.col("units"))), F.lit(0.0)).alias("outcome")
    return units.groupBy(*PAIR).agg(F.max(past).alias("known"), outcome, *[mean(n) for n in STRETCHES]).where("known").drop("known")


def learn(units: DataFrame, start: int, oldest: int) -> PipelineModel | None:
    """The model fitted on the periods from ``start`` back; None without a period that has a past."""
    lessons = [past_means(units, start + i + 1, oldest) for i in range(LESSONS) if start + i + 1 <= oldest]
    if not lessons:
        return None
    rows = lessons[0]
    for more in lessons[1:]:
        rows = rows.unionByName(more)
    if rows.isEmpty():
        return None
    weigh = VectorAssembler(inputCols=[f"mean_{n}" for n in STRETCHES], outputCol="past")
    # The means overlap, so a light penalty keeps their weights from cancelling out.
    return Pipeline(stages=[weigh, LinearRegression(featuresCol="past", labelCol="outcome", predictionCol="forecast",
                                                    regParam=0.01)]).fit(rows)


def forecast(units: DataFrame, start: int, oldest: int, model: PipelineModel | None) -> DataFrame:
    """Units expected in the period before ``start`` for each pair known by then, never below 0: by the
    model, or by the longest mean without one."""
    known = past_means(units, start, oldest)
    told = model.transform(known) if model else known.withColumn("forecast", F.col(f"mean_{STRETCHES[-1]}"))
    return told.select(*PAIR, F.greatest("forecast", F.lit(0.0)).alias("forecast"))
