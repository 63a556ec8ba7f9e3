"""Headline figures for every month range and country a filter offers, without reading the order lines again.

:func:`monthly_summaries` reads the lines once and keeps, per month and country, sums and
small sketches that merge. Its size depends on the calendar and the number of countries, not
on the lines, so it can be stored. :func:`range_figures` answers every range from it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: 2**14 registers estimate distinct counts with a standard error of 0.8%.
DISTINCT_BITS = 14
#: Ranks of prices are within about 0.5% at this size.
PRICE_ITEMS = 800


def _merged() -> dict[str, Column]:
    return {"sales": F.sum("sales"), "lines": F.sum("lines"),
            "customers": F.hll_union_agg("customers"), "orders": F.hll_union_agg("orders"),
            "prices": F.kll_merge_agg_double("prices")}


def _distinct(column: str) -> Column:
    # Hashes, as the sketch skips empty text.
    return F.hll_sketch_agg(F.when(F.col(column).isNotNull(), F.xxhash64(column)), DISTINCT_BITS)


def monthly_summaries(tx: DataFrame) -> DataFrame:
    """One row per month and country, and one per month with a null country for all lines together.

    Lines without a date are left out; those without a country count for all together only.
    """
    single = (tx.where(F.col("InvoiceDate").isNotNull())
              .groupBy(F.date_format("InvoiceDate", "yyyy-MM").alias("month"), "Country")
              .agg(F.sum("TotalPrice").alias("sales"), F.count(F.lit(1)).alias("lines"),
                   _distinct("CustomerID").alias("customers"), _distinct("InvoiceNo").alias("orders"),
                   F.kll_sketch_agg_double(F.col("UnitPrice").cast("double"), PRICE_ITEMS).alias("prices")))
    merged = [column.alias(name) for name, column in _merged().items()]
    # One grouping gives both levels; rows without a country have none of their own.
    return (single.rollup("month", "Country").agg(F.grouping_id().alias("level"), *merged)
            .where("level = 1 or level = 0 and Country is not null").drop("level"))


def range_figures(summaries: DataFrame) -> DataFrame:
    """Sales, lines, customers, orders and median price of every month range and country with lines.

    Both months are inclusive and occur in the summaries; a null country stands for all.
    Sales and lines are exact, the distinct counts and the median's rank are estimates.
    """
    months = summaries.agg(F.sort_array(F.collect_set("month"))).scalar()
    known = summaries.withColumn("months", months)
    starts = known.withColumn("month_from", F.explode(F.filter("months", lambda m: m <= F.col("month"))))
    # Merge month by month from each start. A range that ends in a month without lines
    # has the figures of the last month before it that has some.
    so_far = Window.partitionBy("Country", "month_from").orderBy("month")
    running = starts.select(
        "month_from", "Country", "month", "months", F.lead("month").over(so_far).alias("next"),
        *[column.over(so_far.rowsBetween(Window.unboundedPreceding, 0)).alias(name)
          for name, column in _merged().items()])
    ends = F.filter("months", lambda m: (m >= F.col("month")) & (F.col("next").isNull() | (m < F.col("next"))))
    return (running.select(
        "month_from", ends.alias("ends"), "Country", "sales", "lines",
        F.hll_sketch_estimate("customers").alias("customers"), F.hll_sketch_estimate("orders").alias("orders"),
        F.when(F.kll_sketch_get_n_double("prices") > 0, F.kll_sketch_get_quantile_double("prices", F.lit(0.5)))
        .alias("median_price"))
        .select("month_from", F.explode("ends").alias("month_to"), "Country", "sales", "lines", "customers", "orders",
                "median_price"))
