"""Composed jobs: conforming other merchants' tables, stored cleaning recipes,
the typed ingest of raw lines, quarantine of unfit lines and the end-to-end
segment reports that write their datasets.

Jobs that write several datasets from one expensive intermediate write that
intermediate first and read it back, which cuts the lineage (a lost executor
recomputes from the written table, not from the raw input) and keeps each
dataset from re-running the cleaning.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillflow.functions import dates
from tillflow.functions.expressions import lenient_number, unicode_trim
from tillflow.operators import cleaning, mapping, products, quality, rfm, sales
from tillflow.plans import retail

log = logging.getLogger(__name__)


# -- stored recipes ------------------------------------------------------------------------

def _step_columns(step: dict) -> list[str] | None:
    cols = step.get("columns")
    return list(cols) if cols is not None else None


def apply_step(df: DataFrame, step: dict) -> DataFrame:
    """Apply one stored recipe step (a dict with tool, target, op, value, columns,
    new_column). A step naming an absent column leaves the table unchanged with a
    warning; an unknown tool raises ``ValueError``."""
    tool = step["tool"]
    target, op, value = step.get("target"), step.get("op"), step.get("value")
    if tool == "drop_duplicates":
        return cleaning.drop_duplicates(df, _step_columns(step))
    if tool == "drop_missing":
        return cleaning.drop_missing(df, _step_columns(step) or [])
    if tool == "drop_by_text":
        return cleaning.drop_by_text(df, target, op, value)
    if tool == "drop_by_range":
        return cleaning.drop_by_range(df, target, op, value)
    if tool == "coerce_numeric":
        return cleaning.coerce_numeric(df, _step_columns(step))
    if tool == "normalize_text":
        return cleaning.normalize_text(df, _step_columns(step), value or None)
    if tool == "convert_date":
        return dates.convert_date(df, target or "InvoiceDate")
    if tool == "derive_column":
        return cleaning.derive_column(df, step.get("new_column"), target, op, value)
    if tool == "drop_cancellation_pairs":
        cols = _step_columns(step) or ["InvoiceNo", "CustomerID", "StockCode", "UnitPrice",
                                       "Quantity"]
        inv, cust, code, price, qty = cols
        return cleaning.drop_cancellation_pairs(df, inv, cust, code, price, qty,
                                                value if value is not None else "C")
    raise ValueError(f"unknown cleaning tool {tool!r}")


def recipe_steps(recipes: DataFrame, recipe_id: str) -> list[dict]:
    """The steps of one stored recipe in step order (a recipe is a few rows)."""
    rows = recipes.where(F.col("recipe_id") == recipe_id).dropDuplicates(["step"]) \
        .orderBy("step").collect()
    if not rows:
        raise ValueError(f"no recipe {recipe_id!r}")
    return [r.asDict() for r in rows]


def run_recipe(df: DataFrame, steps: list[dict]) -> DataFrame:
    """Fold the steps over the table, in order, into one lazy plan."""
    for step in steps:
        df = apply_step(df, step)
    return df


# -- conforming other sources --------------------------------------------------------------

def conform_merchant_export(export: DataFrame, mapping_: dict[str, str]) -> DataFrame:
    """A renamed, text-typed export on the standard schema: numbers read from
    dirty text, dates parsed with the column's own day/month vote, ids kept as
    text, ``TotalPrice = Quantity * UnitPrice``."""
    mapping.validate_mapping(mapping_)
    numeric_sources = [mapping_[f] for f in ("Quantity", "UnitPrice") if mapping_.get(f)]
    df = cleaning.coerce_numeric(export, numeric_sources)
    if mapping_.get("InvoiceDate"):
        df = dates.convert_date(df, mapping_["InvoiceDate"])
    return mapping.apply_mapping(df, mapping_)


def conform_order_log(order_log: DataFrame) -> tuple[DataFrame, dict[str, str | None]]:
    """The order log on the standard schema with a mapping guessed from its column
    names; returns the table and the guessed mapping (unmatched fields are None)."""
    guess = mapping.guess_mapping(order_log.columns)
    unmatched = [f for f, s in guess.items() if s is None]
    log.info("guessed mapping %s; unmatched fields %s",
             {f: s for f, s in guess.items() if s}, unmatched)
    df = order_log
    if guess.get("InvoiceDate"):
        df = dates.convert_date(df, guess["InvoiceDate"])
    return mapping.apply_mapping(df, guess), guess


def merchant_transactions(conformed: DataFrame) -> DataFrame:
    """Conformed merchant rows fit for RFM: repeats, cancellations, missing or
    non-positive quantities and prices, missing dates and non-numeric customer ids
    removed; CustomerID becomes its whole-number value (50000123.0 -> 50000123)."""
    cust = lenient_number(unicode_trim(F.col("CustomerID")), T.StringType())
    df = conformed.dropDuplicates().where(
        ~cleaning.is_cancellation(F.col("InvoiceNo"))
        & (F.col("Quantity") > 0) & (F.col("UnitPrice") > 0)
        & F.col("InvoiceDate").isNotNull()
        & cust.isNotNull() & (cust == F.floor(cust)))
    return df.withColumn("CustomerID", cust.cast("long"))


def cross_source_rfm(lines_clean: DataFrame, merchant_clean: DataFrame) -> DataFrame:
    """RFM metrics over two sources together: customers are (source, CustomerID),
    the snapshot is the latest date over both plus one day."""
    cols = ["InvoiceNo", "InvoiceDate", "CustomerID", "TotalPrice"]
    both = lines_clean.select(F.lit("lines").alias("source"), *cols).unionByName(
        merchant_clean.select(F.lit("merchant").alias("source"), *cols))
    return rfm.rfm_metrics(both, customer_keys=["source", "CustomerID"])


# -- typed ingest, quarantine and export ------------------------------------------------------

INGEST_COLUMNS = ["InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate",
                  "UnitPrice", "CustomerID", "Country", "TotalPrice", "is_cancellation",
                  "invoice_month", "source_file", "loaded_at"]


def ingest_invoice_lines(raw: DataFrame) -> DataFrame:
    """Raw lines as a typed standard table, one row per raw row: dates parsed
    (column vote; failures null), NaN prices null, cancellation flag, TotalPrice
    and the ``yyyy-MM`` month used to partition the stored table."""
    retail.require_columns(raw, retail.EXPORT_COLUMNS)
    df = dates.convert_date(raw, "InvoiceDate")
    price = F.when(~F.isnan("UnitPrice"), F.col("UnitPrice"))
    ts = F.col("InvoiceDate")
    return df.select(
        "InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate",
        price.alias("UnitPrice"), "CustomerID", "Country",
        (F.col("Quantity").cast("double") * price).alias("TotalPrice"),
        cleaning.is_cancellation(F.col("InvoiceNo")).alias("is_cancellation"),
        F.when(ts.isNotNull(), F.format_string("%04d-%02d", F.year(ts), F.month(ts)))
        .alias("invoice_month"),
        "source_file", "loaded_at")


def write_ingested(spark: SparkSession, ingested: DataFrame, path: str) -> DataFrame:
    """Store the typed table partitioned by ``invoice_month`` and read it back.

    Rows are gathered by month first, large months over several tasks, so the number
    of files follows the data and not tasks times months.
    """
    schema = ingested.schema
    ingested.hint("rebalance", "invoice_month").write.mode("errorifexists").partitionBy("invoice_month").parquet(path)
    return spark.read.schema(schema).parquet(path).select(*INGEST_COLUMNS)


def quarantine(spark: SparkSession, raw: DataFrame, path: str) -> DataFrame:
    """Write all rows in one pass, those passing every check under
    ``<path>/passed=true`` and failing rows, with their first failed check as
    ``reason``, under ``<path>/passed=false``; return the failing rows."""
    flagged = quality.with_quarantine_reason(raw).withColumn("passed", F.col("reason").isNull())
    flagged.write.mode("errorifexists").partitionBy("passed").parquet(path)
    return spark.read.schema(flagged.schema).parquet(path).where(~F.col("passed")).drop("passed")


# -- end-to-end reports -----------------------------------------------------------------------

def write_report(tx: DataFrame, segments: DataFrame, path: str) -> dict[str, str]:
    """Write the report datasets of a transaction table and its RFM segments:
    segment summary, RFM scatter, monthly sales, weekday-hour orders, year-month
    intensity, top products by units and by sales, and the price histogram."""
    datasets = {
        "segment_summary": rfm.segment_summary(segments),
        "rfm_scatter": rfm.rfm_scatter(segments),
        "monthly_sales": sales.monthly_sales(tx),
        "weekday_hour_orders": sales.weekday_hour_orders(tx),
        "year_month_intensity": sales.year_month_intensity(sales.year_month_orders(tx)),
    }
    if "StockCode" in tx.columns or "Description" in tx.columns:
        datasets["top_quantity"] = products.top_quantity(tx)
        datasets["top_revenue"] = products.top_revenue(tx)
    if "UnitPrice" in tx.columns:
        datasets["price_histogram"] = products.price_histogram(tx)
    written = {}
    for name, df in datasets.items():
        out = f"{path}/{name}"
        df.write.mode("errorifexists").parquet(out)
        written[name] = out
    return written


def append_audit(audit: DataFrame, source: str, path: str) -> None:
    """Add one run's audit rows to the history at ``path``, which is split by source."""
    audit.withColumns({"source": F.lit(source), "audited_at": F.current_timestamp()}) \
        .write.mode("append").partitionBy("source").parquet(path)


def append_mapping(spark: SparkSession, guess: dict[str, str | None], source: str, path: str) -> None:
    """Add a guessed mapping to the history at ``path``: a row per standard field, with a
    null ``source_column`` where no column matched."""
    spark.createDataFrame([(source, field, column) for field, column in guess.items()],
                          "source string, field string, source_column string") \
        .withColumn("guessed_at", F.current_timestamp()).write.mode("append").parquet(path)


def retail_segment_report(spark: SparkSession, raw: DataFrame, path: str) -> DataFrame:
    """Raw invoice lines to the written report: clean view, guessed mapping, RFM
    segments, report datasets and the cleaning audit. Returns the eight-row
    segment summary, read from what was written."""
    clean_path = f"{path}/clean_transactions"
    retail.clean_invoice_lines(raw).write.mode("errorifexists").parquet(clean_path)
    clean = spark.read.parquet(clean_path)
    tx, _ = mapping.auto_conform(clean)
    rfm_path = f"{path}/rfm"
    rfm.analyze_all(tx).write.mode("errorifexists").parquet(rfm_path)
    segments = spark.read.parquet(rfm_path)
    written = write_report(tx, segments, f"{path}/report")
    append_audit(retail.cleaning_audit(raw), "invoice_lines", f"{path}/cleaning_audit")
    return spark.read.parquet(written["segment_summary"]).select(*rfm.SUMMARY_COLUMNS)


def clean_order_log(order_log: DataFrame) -> DataFrame:
    """The order-log preset: drop repeated rows and non-positive prices, parse the
    order times, derive ``amount = quantity * final_unit_price``."""
    df = cleaning.drop_duplicates(order_log)
    df = cleaning.drop_by_range(df, "final_unit_price", "<=", 0)
    df = dates.convert_date(df, "order_time")
    return cleaning.derive_column(df, "amount", "quantity", "*", "final_unit_price")


def order_log_report(spark: SparkSession, order_log: DataFrame, path: str) -> DataFrame:
    """Order log to the written report: cleaned order table, guessed mapping
    (amount becomes TotalPrice), RFM with the buyer id as text, report datasets.
    Returns the eight-row segment summary."""
    clean_path = f"{path}/clean_orders"
    clean_order_log(order_log).write.mode("errorifexists").parquet(clean_path)
    clean = spark.read.parquet(clean_path)
    tx, guess = mapping.auto_conform(clean)
    log.info("order log mapping %s", guess)
    rfm_path = f"{path}/rfm"
    rfm.analyze_all(tx).write.mode("errorifexists").parquet(rfm_path)
    segments = spark.read.parquet(rfm_path)
    written = write_report(tx, segments, f"{path}/report")
    return spark.read.parquet(written["segment_summary"]).select(*rfm.SUMMARY_COLUMNS)
