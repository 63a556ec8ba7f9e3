"""Headline facts of a data set in one table, ready for a written commentary."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.operators import products, quality, rfm, sales
from tillflow.session import materialize


def _figures(df: DataFrame, section: str, names: list[str]) -> DataFrame:
    """A row for each named column of a one-row table."""
    entries = F.array(*[F.struct(F.lit(n).alias("metric"), F.lit(None).cast("string").alias("label"),
                                 F.col(n).cast("double").alias("value")) for n in names])
    return df.select(F.lit(section).alias("section"), F.inline(entries))


def _ranked(df: DataFrame, section: str, prefix: str, label: str, value: str) -> DataFrame:
    return df.select(F.lit(section).alias("section"), F.concat(F.lit(prefix), "rank").alias("metric"),
                     F.col(label).alias("label"), F.col(value).cast("double").alias("value"))


def fact_sheet(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """``section, metric, label, value``: row counts, customer means, the four largest
    segments, first, last, best and worst month, and the three leading products by units
    and by sales. Segments, months and products that don't exist have no row.

    ``clean`` is read four times, so pass a stored table.
    """
    metrics = rfm.rfm_metrics(clean)
    summary = rfm.segment_summary(rfm.rfm_segments(rfm.rfm_scores(metrics))).where("customers > 0")
    order = [F.desc("customers"), F.asc("display_order")]
    largest = summary.orderBy(*order).limit(4).withColumn("rank", F.row_number().over(Window.orderBy(*order)))

    monthly = materialize(sales.monthly_sales(clean))
    named = sales.monthly_trend_facts(monthly).select(F.inline(F.array(*[
        F.struct(F.lit(n).alias("metric"), F.col(n).alias("month"))
        for n in ("first_month", "last_month", "peak_month", "low_month")])))
    months = named.join(monthly, "month").select(
        F.lit("months").alias("section"), "metric", F.col("month").alias("label"), F.col("sales").alias("value"))

    totals = products.product_totals(clean)
    labels = products.product_labels(totals)
    parts = [
        _figures(quality.retention_summary(raw, clean), "data", ["raw_rows", "raw_columns", "clean_rows"]),
        _figures(rfm.rfm_kpis(metrics), "customers", ["customers", "avg_recency", "avg_frequency", "avg_monetary"]),
        _ranked(largest, "segments", "segment_", "Label", "customers"),
        months,
        _ranked(products.label_ranking(products.top_quantity(totals, 3), labels), "products", "quantity_", "label", "units"),
        _ranked(products.label_ranking(products.top_revenue(totals, 3), labels), "products", "revenue_", "label", "sales"),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
