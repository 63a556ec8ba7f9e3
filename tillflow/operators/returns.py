"""Returned units matched to the sales they came from, first in, first out.

Sales and returns of one customer, product and price are laid along a line of units:
each sale takes the next stretch of sold units, each return the oldest ones still out.
Matching is then a merge of two sorted lists of stretches, done by windows, so no pair of
lines is compared. The running totals are taken within days and then over days, and the
merge within fixed stretches of units, so one customer's many lines spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.operators.cleaning import is_cancellation
from tillflow.session import materialize

#: What a return shares with its sale.
KEYS = ["CustomerID", "StockCode", "UnitPrice"]
#: Units of a key that are merged as one group.
STRETCH = 10_000


def _events(lines: DataFrame) -> DataFrame:
    """Units sold and returned by key, time and invoice."""
    quantity, cancelled = F.col("Quantity"), is_cancellation(F.col("InvoiceNo"))
    fit = lines.where((F.col("UnitPrice") > 0) & ~F.isnan("UnitPrice")).dropna(subset=[*KEYS, "InvoiceDate", "InvoiceNo"])
    return (fit.where((quantity > 0) & ~cancelled | (quantity < 0) & cancelled)
            .groupBy(*KEYS, "InvoiceDate", "InvoiceNo")
            .agg(F.sum(F.greatest(quantity, F.lit(0))).alias("sold"),
                 F.sum(F.greatest(-quantity, F.lit(0))).alias("returned")))


def _stretches(events: DataFrame) -> DataFrame:
    """Adds each event's stretch of units, from ``begin`` to ``end``.

    With S units sold and R returned so far, the units taken back end at R plus the least
    S - R that any return has met, or at R if that is never negative.
    """
    events = events.withColumn("day", F.to_date("InvoiceDate"))
    order = Window.partitionBy(*KEYS, "day").orderBy("InvoiceDate", F.col("returned") > 0, "InvoiceNo")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    placed = (events.withColumn("s", F.sum("sold").over(upto)).withColumn("r", F.sum("returned").over(upto))
              .withColumn("out", F.when(F.col("returned") > 0, F.col("s") - F.col("r")))
              .withColumn("least", F.min("out").over(upto)).withColumn("least_before", F.min("out").over(earlier)))
    days = Window.partitionBy(*KEYS).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    opening = (placed.groupBy(*KEYS, "day")
               .agg(F.sum("sold").alias("s"), F.sum("returned").alias("r"), F.min("out").alias("out"))
               .withColumn("s0", F.coalesce(F.sum("s").over(days), F.lit(0)))
               .withColumn("r0", F.coalesce(F.sum("r").over(days), F.lit(0)))
               .withColumn("least0", F.least(F.lit(0), F.min(F.col("s0") - F.col("r0") + F.col("out")).over(days)))
               .select(*KEYS, "day", "s0", "r0", "least0"))
    both = placed.join(opening, [*KEYS, "day"])
    net = F.col("s0") - F.col("r0")
    sale, r = F.col("sold") > 0, F.col("r0") + F.col("r")
    end = F.when(sale, F.col("s0") + F.col("s")).otherwise(r + F.least("least0", net + F.col("least")))
    begin = F.when(sale, F.col("s0") + F.col("s") - F.col("sold")).otherwise(
        r - F.col("returned") + F.least("least0", net + F.col("least_before")))
    return both.select(*events.columns[:-1], begin.alias("begin"), end.alias("end"))


def match_returns(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The matched units of all returns, and the sales with the units they have left.

    ``lines`` have parsed dates. Returns, the cancelled lines with a negative quantity,
    take units in order of time and then invoice number; sales of the same moment count
    as earlier. The first result has one row per key, ``return_invoice`` and
    ``sale_invoice`` with its ``units``; returned units without a sale have a null
    ``sale_invoice``. The second has ``sold`` and ``left`` for each key, time and invoice.
    """
    events = materialize(_events(lines))
    keys = events.where("returned > 0").select(*KEYS).distinct()
    placed = materialize(_stretches(events.join(keys, KEYS, "left_semi")))

    sale = F.col("sold") > 0
    part = F.explode(F.sequence(F.floor(F.col("begin") / STRETCH), F.floor((F.col("end") - 1) / STRETCH)))
    cut = placed.where("end > begin").withColumn("part", part).select(
        *KEYS, "part", F.least("end", (F.col("part") + 1) * STRETCH).alias("stop"),
        F.when(sale, F.col("InvoiceNo")).alias("sale_invoice"), F.when(~sale, F.col("InvoiceNo")).alias("return_invoice"))
    # From the last unit back, the nearest ends met so far name the sale and return of a unit.
    back = Window.partitionBy(*KEYS, "part").orderBy(F.desc("stop"), "sale_invoice", "return_invoice")
    upto = back.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    named = cut.select(
        *KEYS, *[F.last(c, ignorenulls=True).over(upto).alias(c) for c in ("return_invoice", "sale_invoice")],
        (F.col("stop") - F.coalesce(F.lead("stop").over(back), F.col("part") * STRETCH)).alias("units"))
    found = named.where("units > 0 and return_invoice is not null and sale_invoice is not null")
    lost = placed.where(~sale).select(*KEYS, F.col("InvoiceNo").alias("return_invoice"), F.lit(None).alias("sale_invoice"),
                                      (F.col("returned") - F.col("end") + F.col("begin")).alias("units")).where("units > 0")
    matches = found.unionByName(lost).groupBy(*KEYS, "return_invoice", "sale_invoice").agg(
        F.sum("units").cast("long").alias("units"))

    taken = placed.where(~sale).groupBy(*KEYS).agg(F.max("end").alias("taken"))
    ends = placed.where(sale).join(taken, KEYS).select(
        *KEYS, "InvoiceDate", "InvoiceNo", "sold",
        F.greatest(F.lit(0), F.least("sold", F.col("end") - F.col("taken"))).alias("left"))
    untouched = events.join(keys, KEYS, "left_anti").select(
        *KEYS, "InvoiceDate", "InvoiceNo", "sold", F.col("sold").alias("left"))
    return matches, ends.unionByName(untouched)
