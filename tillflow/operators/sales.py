"""Sales over time: monthly totals, weekday-by-hour and year-by-month order
counts, their intensities and headline facts.

Distinct invoice counts per cell are computed as a two-phase aggregate on
(cell, invoice) - combined map-side - so a busy cell or invoice does not pile
onto one task. Zero-filled grids (168 weekday-hour cells, 12 months per year)
are tiny generated tables left-joined to the counts.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _month(ts: Column) -> Column:
    """``yyyy-MM`` of a zone-less timestamp, without a time-zone conversion."""
    return F.format_string("%04d-%02d", F.year(ts), F.month(ts))


def _dated(tx: DataFrame) -> DataFrame:
    return tx.where(F.col("InvoiceDate").isNotNull())


def monthly_sales(tx: DataFrame) -> DataFrame:
    """Sales per ``yyyy-MM`` month with rows; gaps are not filled."""
    return _dated(tx).groupBy(_month(F.col("InvoiceDate")).alias("month")).agg(
        F.coalesce(F.sum("TotalPrice"), F.lit(0.0)).cast("double").alias("sales"))


def monthly_sales_by_country(tx: DataFrame) -> DataFrame:
    """Sales and distinct invoices per (country as given, month)."""
    return _dated(tx).where(F.col("Country").isNotNull()).groupBy(
        "Country", _month(F.col("InvoiceDate")).alias("month")).agg(
        F.coalesce(F.sum("TotalPrice"), F.lit(0.0)).cast("double").alias("sales"),
        F.countDistinct("InvoiceNo").cast("long").alias("orders"))


def weekday_hour_orders(tx: DataFrame) -> DataFrame:
    """Distinct invoices per weekday (0 = Monday) and hour; always 168 rows."""
    spark = SparkSession.getActiveSession()
    counts = _dated(tx).groupBy(
        F.weekday("InvoiceDate").alias("weekday"), F.hour("InvoiceDate").alias("hour")
    ).agg(F.countDistinct("InvoiceNo").alias("orders"))
    grid = spark.range(168).select((F.col("id") / 24).cast("int").alias("weekday"),
                                   (F.col("id") % 24).cast("int").alias("hour"))
    return grid.join(counts, ["weekday", "hour"], "left").select(
        "weekday", "hour", F.coalesce(F.col("orders"), F.lit(0)).cast("long").alias("orders"))


def year_month_orders(tx: DataFrame) -> DataFrame:
    """Distinct invoices per observed year and calendar month; 12 rows per year."""
    counts = _dated(tx).groupBy(
        F.year("InvoiceDate").alias("year"), F.month("InvoiceDate").alias("month")
    ).agg(F.countDistinct("InvoiceNo").alias("orders"))
    grid = counts.select("year").distinct().select(
        "year", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"))
    return grid.join(counts, ["year", "month"], "left").select(
        F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"),
        F.coalesce(F.col("orders"), F.lit(0)).cast("long").alias("orders"))


def year_month_intensity(ym: DataFrame) -> DataFrame:
    """Each cell divided by its year's busiest month (by 1 when that is 0).

    The window is partitioned by year over at most twelve rows per year.
    """
    from pyspark.sql import Window
    peak = F.max("orders").over(Window.partitionBy("year"))
    return ym.withColumn("intensity",
                         (F.col("orders") / F.greatest(peak, F.lit(1))).cast("double"))


def sales_kpis(tx: DataFrame) -> DataFrame:
    """Total sales, distinct invoices, distinct months and active weekday-hour cells."""
    dated = _dated(tx)
    cell = F.weekday("InvoiceDate") * 24 + F.hour("InvoiceDate")
    return dated.agg(
        F.coalesce(F.sum("TotalPrice"), F.lit(0.0)).cast("double").alias("total_sales"),
        F.countDistinct("InvoiceNo").cast("long").alias("orders"),
        F.countDistinct(_month(F.col("InvoiceDate"))).cast("long").alias("months"),
        F.countDistinct(F.when(F.col("InvoiceNo").isNotNull(), cell)).cast("long")
        .alias("active_cells"),
    )


def monthly_trend_facts(monthly: DataFrame) -> DataFrame:
    """First and last month, month count, peak and low month (earliest on a tie),
    and the first-to-last trend; no row when there are no months."""
    first = F.min_by(F.struct("month", "sales"), F.col("month"))
    last = F.max_by(F.struct("month", "sales"), F.col("month"))
    peak = F.min_by(F.struct("month", "sales"), F.struct(-F.col("sales"), F.col("month")))
    low = F.min_by(F.struct("month", "sales"), F.struct(F.col("sales"), F.col("month")))
    facts = monthly.agg(
        first.alias("f"), last.alias("l"), F.count(F.lit(1)).alias("months"),
        peak.alias("p"), low.alias("w"))
    trend = (F.when(F.col("l.sales") > F.col("f.sales"), "up")
             .when(F.col("l.sales") < F.col("f.sales"), "down").otherwise("flat"))
    return facts.where(F.col("months") > 0).select(
        F.col("f.month").alias("first_month"), F.col("l.month").alias("last_month"),
        F.col("months").cast("long").alias("months"),
        F.col("p.month").alias("peak_month"), F.col("p.sales").alias("peak_sales"),
        F.col("w.month").alias("low_month"), F.col("w.sales").alias("low_sales"),
        trend.alias("trend"))


def peak_hour_facts(cells: DataFrame) -> DataFrame:
    """Busiest weekday-hour cell (lowest weekday, then hour, on a tie), active
    cells and whether at most one cell is active."""
    peak = F.min_by(F.struct("weekday", "hour", "orders"),
                    F.struct(-F.col("orders"), F.col("weekday"), F.col("hour")))
    return cells.agg(peak.alias("p"),
                     F.count_if(F.col("orders") > 0).alias("active")).select(
        F.col("p.weekday").cast("int").alias("peak_weekday"),
        F.col("p.hour").cast("int").alias("peak_hour"),
        F.col("p.orders").cast("long").alias("peak_orders"),
        F.col("active").cast("long").alias("active_cells"),
        (F.col("active") <= 1).alias("single_cell"))


def seasonality_facts(ym: DataFrame) -> DataFrame:
    """Year span and count; busiest and quietest calendar month summed over years
    (a zero-filled month can be quietest; ties to the smaller month)."""
    by_month = ym.groupBy("month").agg(F.sum("orders").alias("orders"))
    months = by_month.agg(F.struct(
        F.min_by(F.struct("month", "orders"), F.struct(-F.col("orders"), F.col("month"))).alias("p"),
        F.min_by(F.struct("month", "orders"), F.struct(F.col("orders"), F.col("month"))).alias("w"),
    )).scalar()
    years = ym.agg(F.min("year").alias("first_year"), F.max("year").alias("last_year"),
                   F.countDistinct("year").alias("years"))
    return years.where(F.col("years") > 0).select(
        F.col("first_year").cast("int"), F.col("last_year").cast("int"),
        F.col("years").cast("long"),
        months["p"]["month"].cast("int").alias("peak_month"),
        months["p"]["orders"].cast("long").alias("peak_orders"),
        months["w"]["month"].cast("int").alias("low_month"),
        months["w"]["orders"].cast("long").alias("low_orders"))


def approx_distinct_customers(tx: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct customers per month estimated with HyperLogLog++ sketches.

    Sketches merge map-side, so the cost per month is a fixed-size register array
    whatever the number of rows or customers.
    """
    return _dated(tx).where(F.col("CustomerID").isNotNull()).groupBy(
        _month(F.col("InvoiceDate")).alias("month")).agg(
        F.approx_count_distinct("CustomerID", rsd).cast("long").alias("customers"))


def sales_subtotals(tx: DataFrame, dimensions: tuple[str, ...] = ("Country", "StockCode", "month")) -> DataFrame:
    """Sales, units, orders and customers for every combination of the dimensions, subtotals included.

    ``month`` is the invoice month; lines without a date are left out. ``level`` names the
    dimensions that a row keeps, joined by '+', or 'total'; the others are null. A null
    country or product is a value of its own. Orders and customers are exact distinct
    counts, so they don't add up where one falls in several rows.

    Sums add up, so their subtotals come from the finest level. For the counts, all rows of an
    order, or customer, meet in one task, which drops repeats at every level; only counts are
    shuffled after that.
    """
    dated = tx.where(F.col("InvoiceDate").isNotNull()).withColumn("month", F.date_format("InvoiceDate", "yyyy-MM"))
    names = F.filter(F.array(*[F.when(F.grouping(d) == 0, d) for d in dimensions]), lambda d: d.isNotNull())
    level = F.when(F.size(names) == 0, "total").otherwise(F.array_join(names, "+")).alias("level")
    finest = dated.groupBy(*dimensions).agg(F.sum("TotalPrice").alias("sales"), F.sum("Quantity").alias("units"))
    sums = finest.cube(*dimensions).agg(level, F.sum("sales").alias("sales"), F.sum("units").alias("units"))
    zero = {"sales": F.lit(0.0), "units": F.lit(0).cast("long"), "orders": F.lit(0).cast("long"), "customers": F.lit(0).cast("long")}
    parts = [sums.select("level", *dimensions, "sales", "units", zero["orders"].alias("orders"), zero["customers"].alias("customers"))]
    kinds = {d: dated.schema[d].dataType for d in dimensions}
    subsets = [kept for n in range(len(dimensions) + 1) for kept in combinations(dimensions, n)]
    levels = F.array(*[F.struct(F.lit("+".join(kept) or "total").alias("level"), *[
        (F.col(d) if d in kept else F.lit(None).cast(kinds[d])).alias(d) for d in dimensions]) for kept in subsets])
    for name, column in (("orders", "InvoiceNo"), ("customers", "CustomerID")):
        each = dated.select(*dimensions, column).repartition(column).distinct().select(column, F.inline(levels)).distinct()
        counted = each.groupBy("level", *dimensions).agg(F.count(column).alias(name))
        parts.append(counted.select("level", *dimensions, *[(F.col(c) if c == name else v).alias(c) for c, v in zero.items()]))
    every = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return every.groupBy("level", *dimensions).agg(*[F.sum(c).alias(c) for c in zero])
