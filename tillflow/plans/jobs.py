"""Ready-to-run jobs over a folder of tables: each takes ``(spark, data_dir)``,
reads the tables it needs from ``<data_dir>/<name>.parquet`` and returns a lazy
DataFrame (jobs that write datasets write them first, under the session's
shared folder, and return what they wrote).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions import dates
from tillflow.operators import (cleaning, cohorts, deliveries, facts, filter_figures, mapping, prices, products, quality,
                                returns, rfm, sales)
from tillflow.plans import retail
from tillflow.session import read_table

# The month range and country of the example filter.
EXAMPLE_FILTER = {"date_from": "2011-01", "date_to": "2011-06", "country": "United Kingdom"}


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "invoice_lines")


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return retail.clean_invoice_lines(_lines(spark, data_dir))


def _clean_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean view written once as Parquet, for jobs that read it in several branches;
    each branch then reads only its own columns."""
    from tillflow.session import run_dir
    path = f"{run_dir(spark, 'clean_invoice_lines')}/lines"
    _clean(spark, data_dir).write.parquet(path)
    return spark.read.parquet(path)


def _segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.analyze_all(_clean(spark, data_dir))


def recipe_step(spark: SparkSession, data_dir: str, recipe_id: str, tool: str,
                target: str | None = None) -> dict:
    """One stored recipe step as a dict (the recipe table is a handful of rows)."""
    steps = read_table(spark, data_dir, "recipes").where(
        (F.col("recipe_id") == recipe_id) & (F.col("tool") == tool))
    if target is not None:
        steps = steps.where(F.col("target") == target)
    rows = steps.orderBy("step").limit(1).collect()
    if not rows:
        raise ValueError(f"recipe {recipe_id!r} has no {tool} step")
    return rows[0].asDict()


# -- cleaning tools ---------------------------------------------------------------

def drop_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice lines with fully identical rows (all ten columns) kept once."""
    return cleaning.drop_duplicates(_lines(spark, data_dir))


def drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice lines without rows missing a customer, invoice, date, quantity or price."""
    return cleaning.drop_missing(_lines(spark, data_dir), retail.KEY_FIELDS)


def drop_by_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice lines without the service codes listed in the stored merchant recipe."""
    step = recipe_step(spark, data_dir, "merchant_tidy", "drop_by_text", "StockCode")
    return cleaning.drop_by_text(_lines(spark, data_dir), "StockCode", step["op"], step["value"])


def drop_by_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice lines without non-positive unit prices (null and NaN kept)."""
    return cleaning.drop_by_range(_lines(spark, data_dir), "UnitPrice", "<=", 0)


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """The second merchant's quantity and price text read as numbers."""
    return cleaning.coerce_numeric(read_table(spark, data_dir, "merchant_export"),
                                   ["Quantity", "Price"])


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice lines with descriptions and countries tidied and upper-cased."""
    return cleaning.normalize_text(_lines(spark, data_dir), ["Description", "Country"], "upper")


def derive_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order log with ``amount = quantity * final_unit_price``."""
    return cleaning.derive_column(read_table(spark, data_dir, "order_log"), "amount",
                                  "quantity", "*", "final_unit_price")


def drop_cancellation_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw invoice lines without cancellations and the lines they cancel."""
    return cleaning.drop_cancellation_pairs(_lines(spark, data_dir))


def convert_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw invoice lines with InvoiceDate parsed (order voted over the column)."""
    return dates.convert_date(_lines(spark, data_dir), "InvoiceDate")


def convert_numeric_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct numeric InvoiceDate value, its timestamp and the rule used."""
    from tillflow.functions.expressions import unicode_trim
    values = _lines(spark, data_dir).select(
        unicode_trim(F.col("InvoiceDate")).alias("value")).where(
        F.col("value").rlike(dates.NUMBER_TEXT)).distinct()
    return dates.with_numeric_date(values, F.col("value"), "parsed", "rule")


def infer_dayfirst(spark: SparkSession, data_dir: str) -> DataFrame:
    """The day/month vote of the invoice dates of both merchants' tables."""
    a = dates.dayfirst_votes(_lines(spark, data_dir), "InvoiceDate") \
        .withColumn("source_table", F.lit("invoice_lines"))
    b = dates.dayfirst_votes(read_table(spark, data_dir, "merchant_export"), "InvoiceDate") \
        .withColumn("source_table", F.lit("merchant_export"))
    return a.unionByName(b).select("source_table", "first_over_12", "second_over_12", "day_first")


def date_conversion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many invoice dates converted, with some failing values."""
    return quality.date_conversion_report(_lines(spark, data_dir), "InvoiceDate")


# -- mapping ------------------------------------------------------------------------

def apply_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """The second merchant's export renamed by its stored mapping, TotalPrice derived."""
    m = mapping.mapping_from_rows(read_table(spark, data_dir, "field_maps"), "merchant_std")
    return mapping.apply_mapping(read_table(spark, data_dir, "merchant_export"), m)


def auto_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """The guessed source column of each standard field in the three raw tables."""
    tables = {name: read_table(spark, data_dir, name)
              for name in ("invoice_lines", "merchant_export", "order_log")}
    return mapping.guessed_mapping_table(spark, tables)


def filter_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean view for January to June 2011 in the United Kingdom."""
    return mapping.filter_transactions(_clean(spark, data_dir), **EXAMPLE_FILTER)


# -- clean view and RFM ---------------------------------------------------------------

def clean_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The standard clean transaction view of the invoice lines."""
    return _clean(spark, data_dir)


def rfm_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.rfm_metrics(_clean(spark, data_dir))


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.rfm_scores(rfm.rfm_metrics(_clean(spark, data_dir)))


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return _segments(spark, data_dir)


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.segment_summary(_segments(spark, data_dir))


def rfm_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.rfm_kpis(rfm.rfm_metrics(_clean(spark, data_dir)))


def segment_health(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.segment_health(rfm.segment_summary(_segments(spark, data_dir)))


def rfm_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.rfm_scatter(_segments(spark, data_dir))


def rfm_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight-segment summary per country, each country segmented on its own."""
    tx = _clean(spark, data_dir).where(F.col("Country").isNotNull())
    return rfm.segment_summary(rfm.analyze_all(tx, by=["Country"]), by=["Country"])


def rfm_for_period_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment summary with the snapshot and means taken inside the example filter."""
    tx = mapping.filter_transactions(_clean(spark, data_dir), **EXAMPLE_FILTER)
    return rfm.segment_summary(rfm.analyze_all(tx))


def monthly_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers of each first-purchase month come back."""
    return cohorts.monthly_cohort_retention(_clean(spark, data_dir))


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers' moves between segments from quarter to quarter."""
    return cohorts.segment_migration(_clean(spark, data_dir))


def dataset_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dataset_kpis(_clean(spark, data_dir))


def retention_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.retention_summary(_lines(spark, data_dir), _clean(spark, data_dir))


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows before and after each cleaning step, also added to the audit history in the shared folder."""
    from tillflow.plans import pipelines
    from tillflow.session import materialize, shared_dir
    audit = materialize(retail.cleaning_audit(_lines(spark, data_dir)))
    pipelines.append_audit(audit, "invoice_lines", f"{shared_dir(spark)}/tillflow/cleaning_audit")
    return audit


# -- sales ------------------------------------------------------------------------------

def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.monthly_sales(_clean(spark, data_dir))


def monthly_sales_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.monthly_sales_by_country(_clean(spark, data_dir))


def weekday_hour_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.weekday_hour_orders(_clean(spark, data_dir))


def year_month_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.year_month_orders(_clean(spark, data_dir))


def year_month_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.year_month_intensity(sales.year_month_orders(_clean(spark, data_dir)))


def sales_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.sales_kpis(_clean(spark, data_dir))


def monthly_trend_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.monthly_trend_facts(sales.monthly_sales(_clean(spark, data_dir)))


def peak_hour_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.peak_hour_facts(sales.weekday_hour_orders(_clean(spark, data_dir)))


def seasonality_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.seasonality_facts(sales.year_month_orders(_clean(spark, data_dir)))


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.approx_distinct_customers(_clean(spark, data_dir))


def sales_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales by country, product and month with every subtotal."""
    return sales.sales_subtotals(_clean_stored(spark, data_dir))


def match_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returned units with the sales they came from; also writes the sales with the units they have left."""
    from tillflow.session import run_dir
    lines = dict(retail.preset_stages(_lines(spark, data_dir))[:2])["drop_missing"]
    matches, left = returns.match_returns(dates.convert_date(dates.shared_with_vote(lines), "InvoiceDate"))
    left.write.parquet(f"{run_dir(spark, 'match_returns')}/sales")
    return matches


# -- products -----------------------------------------------------------------------------

def top_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.top_quantity(_clean(spark, data_dir))


def top_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.top_revenue(_clean(spark, data_dir))


def product_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.product_labels(_clean(spark, data_dir))


def top_revenue_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    tx = products.product_totals(_clean(spark, data_dir))
    ranked = products.label_ranking(products.top_revenue(tx), products.product_labels(tx))
    return ranked.select("rank", "StockCode", "label", "sales")


def product_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.product_kpis(_clean(spark, data_dir))


def top_product_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    tx = products.product_totals(_clean(spark, data_dir))
    return products.top_product_facts(products.top_quantity(tx), products.top_revenue(tx),
                                      products.product_labels(tx))


def segment_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each customer segment buys most."""
    tx = _clean_stored(spark, data_dir)
    return products.segment_top_products(tx, rfm.analyze_all(tx))


def fact_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline facts on data, customers, segments, months and products."""
    return facts.fact_sheet(_lines(spark, data_dir), _clean_stored(spark, data_dir))


def price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.price_histogram(_clean(spark, data_dir))


def price_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.price_quartiles(_clean(spark, data_dir))


def approx_price_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.approx_price_quartiles(_clean(spark, data_dir))


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.approx_top_products(_clean(spark, data_dir))


# -- profiling -------------------------------------------------------------------------------

def column_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.column_values(_lines(spark, data_dir), "Country")


def column_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.column_samples(read_table(spark, data_dir, "merchant_export"))


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    order = ["InvoiceNo", "StockCode", "InvoiceDate", "Quantity", "UnitPrice", "CustomerID",
             "Description", "Country"]
    return quality.preview(_clean(spark, data_dir), order)


def quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.quality_checks(_lines(spark, data_dir))


def filter_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.filter_domain(_clean_stored(spark, data_dir), **EXAMPLE_FILTER)


def filter_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures of every month range and country, from monthly summaries that it stores first."""
    from tillflow.session import run_dir
    path = f"{run_dir(spark, 'filter_kpis')}/months"
    filter_figures.monthly_summaries(_clean(spark, data_dir)).write.parquet(path)
    return filter_figures.range_figures(spark.read.parquet(path))


def source_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.source_file_audit(_lines(spark, data_dir))


# -- conforming, recipes and reports ------------------------------------------------------------

def _merchant_mapping(spark: SparkSession, data_dir: str) -> dict[str, str]:
    return mapping.mapping_from_rows(read_table(spark, data_dir, "field_maps"), "merchant_std")


def conform_merchant_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The second merchant's export on the standard schema by its stored mapping."""
    from tillflow.plans import pipelines
    return pipelines.conform_merchant_export(read_table(spark, data_dir, "merchant_export"),
                                             _merchant_mapping(spark, data_dir))


def conform_order_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order log on the standard schema by a mapping guessed from its names, which is
    added to the mapping history in the shared folder."""
    from tillflow.plans import pipelines
    from tillflow.session import shared_dir
    conformed, guess = pipelines.conform_order_log(read_table(spark, data_dir, "order_log"))
    pipelines.append_mapping(spark, guess, "order_log", f"{shared_dir(spark)}/tillflow/guessed_mappings")
    return conformed


def merchant_price_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """The second merchant's lines beside the price that the first one last charged for the product."""
    lines = conform_merchant_export(spark, data_dir).select("InvoiceNo", "StockCode", "InvoiceDate", "UnitPrice")
    return prices.with_last_price(lines, _clean(spark, data_dir)).withColumn(
        "difference", F.col("UnitPrice") - F.col("last_price"))


def compare_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a corrected second delivery of the second merchant's export changes."""
    first, second = (read_table(spark, data_dir, name) for name in ("merchant_export", "merchant_restated"))
    return deliveries.compare_deliveries(first, second, ["Invoice", "StockCode"])


def cross_source_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM metrics over the invoice lines and the second merchant together."""
    from tillflow.plans import pipelines
    merchant = pipelines.merchant_transactions(conform_merchant_export(spark, data_dir))
    return pipelines.cross_source_rfm(_clean(spark, data_dir), merchant)


def run_recipe(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored merchant_tidy recipe applied to the second merchant's export."""
    from tillflow.plans import pipelines
    steps = pipelines.recipe_steps(read_table(spark, data_dir, "recipes"), "merchant_tidy")
    return pipelines.run_recipe(read_table(spark, data_dir, "merchant_export"), steps)


def ingest_invoice_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw invoice lines stored as a typed table partitioned by invoice month."""
    from tillflow.plans import pipelines
    from tillflow.session import run_dir
    typed = pipelines.ingest_invoice_lines(_lines(spark, data_dir))
    return pipelines.write_ingested(spark, typed, run_dir(spark, "ingest_invoice_exports"))


def quarantine_invalid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines unfit for analysis, each with its first failed check."""
    from tillflow.plans import pipelines
    from tillflow.session import run_dir
    return pipelines.quarantine(spark, _lines(spark, data_dir),
                                run_dir(spark, "quarantine_invalid_lines"))


def export_clean_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean view written as a CSV folder ``invoice_lines_cleaned``, read back."""
    from tillflow.session import run_dir
    from tillflow.sources import exports
    clean = _clean(spark, data_dir)
    path = f"{run_dir(spark, 'export_clean_csv')}/invoice_lines_cleaned"
    exports.write_csv(clean, path)
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in clean.schema.fields)
    return exports.read_csv(spark, path, ddl)


def retail_segment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole retail job; returns the eight-segment summary it wrote."""
    from tillflow.plans import pipelines
    from tillflow.session import run_dir
    return pipelines.retail_segment_report(spark, _lines(spark, data_dir),
                                           run_dir(spark, "retail_segment_report"))


def order_log_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole order-log job; returns the eight-segment summary it wrote."""
    from tillflow.plans import pipelines
    from tillflow.session import run_dir
    return pipelines.order_log_report(spark, read_table(spark, data_dir, "order_log"),
                                      run_dir(spark, "order_log_report"))


# -- file sources -------------------------------------------------------------------------------

def read_mixed_encoding_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of the CSV exports as text, stored with a list of each file's encoding."""
    from tillflow.session import run_dir
    from tillflow.sources import exports
    folder = run_dir(spark, "read_mixed_encoding_exports")
    files = read_table(spark, data_dir, "export_files")
    exports.read_mixed_encoding_exports(files).write.parquet(f"{folder}/lines")
    lines = spark.read.parquet(f"{folder}/lines")
    exports.encoding_log(lines, files).write.parquet(f"{folder}/encodings")
    return lines


def read_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    from tillflow.sources import exports
    return exports.read_csv_exports(read_table(spark, data_dir, "export_files"))


def read_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    from tillflow.sources import workbooks
    return workbooks.read_workbooks(read_table(spark, data_dir, "workbook_files"))


# -- incremental loads ---------------------------------------------------------------------------

def _two_runs(spark: SparkSession, data_dir: str, run):
    """Run an incremental job twice: first up to the middle of the load period,
    then for the rest, as a stopped-and-restarted schedule would."""
    from tillflow.session import run_dir
    lines = _lines(spark, data_dir)
    bounds = lines.agg(F.min("loaded_at").alias("lo"), F.max("loaded_at").alias("hi")).first()
    state = run_dir(spark, run.__name__)
    if bounds["lo"] is not None:
        middle = bounds["lo"] + (bounds["hi"] - bounds["lo"]) / 2
        run(spark, lines, state, until=middle)
    return run(spark, lines, state)


def incremental_clean_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice lines merged file by file into a de-duplicated target table."""
    from tillflow.plans import incremental
    return _two_runs(spark, data_dir, incremental.incremental_clean_merge)


def incremental_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """The RFM table kept current as export files are merged."""
    from tillflow.plans import incremental
    return _two_runs(spark, data_dir, incremental.incremental_rfm)
