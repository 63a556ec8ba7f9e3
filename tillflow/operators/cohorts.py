"""How customers come, stay and change over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.operators import rfm
from tillflow.session import materialize

#: Stands for the segment of a customer without purchases in a quarter.
ABSENT = "absent"


def monthly_cohort_retention(tx: DataFrame) -> DataFrame:
    """Share of each first-purchase month's customers who buy in each later month.

    A cohort has a row for every month since its own in which anyone bought, also where
    none of its customers did. Lines without a date are left out.
    """
    day = F.col("InvoiceDate")
    seen = materialize(tx.where(day.isNotNull()).select(
        "CustomerID", F.date_format(F.trunc(day, "month"), "yyyy-MM").alias("month")).distinct())
    customers = seen.where("CustomerID is not null")
    first = customers.groupBy("CustomerID").agg(F.min("month").alias("cohort_month"))
    active = customers.join(first, "CustomerID").groupBy("cohort_month", "month").agg(
        F.count(F.lit(1)).alias("active"))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    # There are only as many months as the calendar has, so they fit in one value.
    months = seen.agg(F.collect_set("month")).scalar()
    grid = sizes.withColumn("month", F.explode(months)).where("month >= cohort_month")

    def number(name: str):
        return F.substring_index(name, "-", 1).cast("int") * 12 + F.substring_index(name, "-", -1).cast("int")

    count = F.coalesce("active", F.lit(0))
    return grid.join(active, ["cohort_month", "month"], "left").select(
        "cohort_month", "month", (number("month") - number("cohort_month")).alias("months_since"),
        "cohort_size", count.alias("active"), (count * 100.0 / F.col("cohort_size")).cast("double").alias("retention_pct"))


def segment_migration(tx: DataFrame) -> DataFrame:
    """Customers who moved from one segment to another between neighbouring quarters.

    Each quarter is segmented on its own lines. ``absent`` stands for customers who
    bought in only one quarter of a pair. ``share_pct`` is over the customers of the
    pair with the same ``from_label``.
    """
    quarter = F.year("InvoiceDate") * 4 + F.quarter("InvoiceDate") - 1
    dated = tx.where("InvoiceDate is not null").withColumn("quarter", quarter)
    labels = materialize(rfm.analyze_all(dated, by=["quarter"]).select("quarter", "CustomerID", "Label"))
    span = labels.agg(F.struct(F.min("quarter").alias("first"), F.max("quarter").alias("last"))).scalar()
    none = F.lit(None).cast("string")
    leaving = labels.select("quarter", "CustomerID", F.col("Label").alias("from"), none.alias("to"))
    arriving = labels.select(F.col("quarter") - 1, "CustomerID", none, "Label")
    moves = (leaving.union(arriving).where(F.col("quarter").between(span["first"], span["last"] - 1))
             .groupBy("quarter", "CustomerID").agg(F.max("from").alias("from"), F.max("to").alias("to"))
             .groupBy("quarter", F.coalesce("from", F.lit(ABSENT)).alias("from_label"),
                      F.coalesce("to", F.lit(ABSENT)).alias("to_label"))
             .agg(F.count(F.lit(1)).alias("customers")))

    def name(number):
        return F.format_string("%04d-Q%d", F.floor(number / 4), number % 4 + 1)

    total = F.sum("customers").over(Window.partitionBy("quarter", "from_label"))
    return moves.select(name(F.col("quarter")).alias("from_quarter"), name(F.col("quarter") + 1).alias("to_quarter"),
                        "from_label", "to_label", "customers",
                        (F.col("customers") * 100.0 / total).cast("double").alias("share_pct"))
