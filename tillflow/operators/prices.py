"""Prices valid at the time of a line: each line meets the last price charged before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_last_price(lines: DataFrame, charged: DataFrame, code_col: str = "StockCode",
                    time_col: str = "InvoiceDate", price_col: str = "UnitPrice") -> DataFrame:
    """Adds ``last_price`` and ``priced_at``: what ``charged`` last asked for a line's product.

    Prices of the line's own moment count; of several at one moment the lowest does. Both
    are null where the line has no product code or time, or no such price exists.

    Lines and prices are sorted together by product and day, and each day begins with the
    last price of the days before it. So nothing is joined, and a best-seller's lines
    spread over as many tasks as it has days.
    """
    code, time = F.col(code_col).alias("_code"), F.col(time_col).alias("_time")
    price = F.struct(F.col("_time").alias("at"), F.col("_price").alias("price"))
    prices = (charged.select(code, time, F.col(price_col).alias("_price")).dropna(subset=["_code", "_time"])
              .groupBy("_code", "_time").agg(F.min("_price").alias("_price"))
              .select("_code", F.to_date("_time").alias("_day"), "_time", F.lit(False).alias("_line"), price.alias("_last")))
    own = lines.select(code, F.to_date(F.col(time_col)).alias("_day"), time, F.lit(True).alias("_line"),
                       F.struct(*lines.columns).alias("_row"))
    placed = own.dropna(subset=["_code", "_time"])

    days = (prices.select("_code", "_day", "_last").unionByName(placed.select("_code", "_day"), allowMissingColumns=True)
            .groupBy("_code", "_day").agg(F.max("_last").alias("_last")))
    before = Window.partitionBy("_code").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    opening = (days.withColumn("_last", F.last("_last", ignorenulls=True).over(before)).where("_last is not null")
               .select("_code", "_day", F.col("_last.at").alias("_time"), F.lit(False).alias("_line"), "_last"))

    upto = (Window.partitionBy("_code", "_day").orderBy("_time", "_line")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    met = (placed.unionByName(prices.unionByName(opening), allowMissingColumns=True)
           .withColumn("_last", F.last("_last", ignorenulls=True).over(upto)).where("_line"))
    unplaced = own.where("_code is null or _time is null")
    return met.unionByName(unplaced, allowMissingColumns=True).select(
        "_row.*", F.col("_last.price").alias("last_price"), F.col("_last.at").alias("priced_at"))
