"""Jobs over many lines shuffle them once."""

import re
from collections import Counter
from datetime import datetime

from pyspark.sql import functions as F

from tillflow.operators import sales
from tillflow.plans import incremental, retail
from tillflow.streaming import exports_stream

LINES = ("InvoiceNo string, StockCode string, Description string, Quantity long, InvoiceDate string, "
         "UnitPrice double, CustomerID long, Country string")


def _operators(spark, df, kind, column):
    """How many operators of a plan have a name and take in a column."""
    # Only without these is the whole plan known before the run, and like that of a large table.
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
        plan = df._jdf.queryExecution().explainString(mode)
    finally:
        for name in settings:
            spark.conf.unset(name)
    return len(re.findall(rf"^\(\d+\) {kind}\b.*\nInput \[\d+\]: .*{column}#", plan, re.M))


def _shuffles(spark, df, column):
    """How many shuffles of a plan carry a column."""
    return _operators(spark, df, "Exchange", column)


def test_a_filter_on_the_clean_view_adds_no_shuffle(spark, tmp_path):
    # Made-up lines with a repeat; the first date decides how the others are read.
    rows = [("1", "A", "d", 2, "13/1/2011 10:00", 1.0, 7, "France"), ("1", "A", "d", 2, "13/1/2011 10:00", 1.0, 7, "France"),
            ("2", "B", "d", 1, "2/3/2011 10:00", 3.0, 8, "Spain"), ("3", "B", "d", 1, "2/3/2011 10:00", 3.0, 8, "France")]
    spark.createDataFrame(rows, LINES).write.parquet(f"{tmp_path}/lines")
    french = retail.clean_invoice_lines(spark.read.parquet(f"{tmp_path}/lines")).where("Country = 'France'")
    assert _shuffles(spark, french.select("*"), "Description") == 1
    got = french.select("InvoiceNo", F.col("InvoiceDate").cast("string")).orderBy("InvoiceNo").collect()
    assert [tuple(r) for r in got] == [("1", "2011-01-13 10:00:00"), ("3", "2011-03-02 10:00:00")]


def test_repeats_and_cancellations_take_one_sort_and_no_hash_tables(spark, tmp_path):
    # Made-up lines: repeats with missing values, a sale and its cancellation.
    rows = [("1", "A", None, 2, "1/2/2011 10:00", float("nan"), None, "France")] * 2 + [
        ("2", "A", "d", 2, "1/2/2011 10:00", 1.0, 7, "France"), ("C3", "A", "d", -2, "1/2/2011 11:00", 1.0, 7, "France"),
        ("4", None, None, 2, "1/2/2011 10:00", 1.5, 7, None), ("4", None, None, 2, "1/2/2011 10:00", 1.5, 7, None)]
    spark.createDataFrame(rows, LINES).write.parquet(f"{tmp_path}/lines")
    stages = retail.preset_stages(spark.read.parquet(f"{tmp_path}/lines"))
    assert [df.count() for _, df in stages] == [4, 3, 1, 1, 1, 1]
    kept = stages[2][1].select("*")
    assert [_operators(spark, kept, kind, "Country") for kind in ("Sort", "HashAggregate")] == [1, 0]


def test_subtotals_shuffle_each_order_and_customer_once(spark, tmp_path):
    line = "'A' StockCode, 'France' Country, timestamp_ntz'2011-01-02 10:00:00' InvoiceDate, 2L Quantity, 6D TotalPrice"
    spark.sql(f"select '1' InvoiceNo, 7L CustomerID, {line}").write.parquet(f"{tmp_path}/clean")
    subtotals = sales.sales_subtotals(spark.read.parquet(f"{tmp_path}/clean"))
    assert [_shuffles(spark, subtotals, column) for column in ("InvoiceNo", "CustomerID")] == [1, 1]
    assert {(r["sales"], r["orders"], r["customers"]) for r in subtotals.collect()} == {(6.0, 1, 1)}


def test_a_merge_shuffles_loaded_and_stored_lines_once(spark, tmp_path, monkeypatch):
    # Made-up lines: the first is stored already, and the load repeats it.
    def lines(day, *invoices):
        rows = [(i, "A", "d", 2, "1/2/2011 10:00", 1.0, 7, "France", datetime(2011, 1, day), f"f{day}", 1, 3) for i in invoices]
        return spark.createDataFrame(rows, incremental._TARGET.replace(", version string", ""))

    lines(2, "1", "2", "3").write.parquet(f"{tmp_path}/loaded")
    lines(1, "1").withColumn("version", F.lit("v")).write.parquet(f"{tmp_path}/stored")
    monkeypatch.setattr(incremental, "PART_LINES", 1)  # even this bucket is split
    merged = incremental._merged(spark.read.parquet(f"{tmp_path}/loaded"), spark.read.parquet(f"{tmp_path}/stored"), Counter({3: 4}))
    assert _shuffles(spark, merged, "Description") == 1
    got = {(r["InvoiceNo"], r["first_source_file"], r["times_seen"], r["bucket"]) for r in merged.collect()}
    assert got == {("1", "f1", 2, 3), ("2", "f2", 1, 3), ("3", "f2", 1, 3)} and merged.count() == 3


def test_the_audit_shuffles_lines_once(spark, tmp_path):
    # Made-up lines: a sale, its cancellation, and a sale that stays.
    rows = [("1", "A", "d", 2, "1/2/2011 10:00", 1.0, 7, "France"), ("C2", "A", "d", -2, "1/2/2011 11:00", 1.0, 7, "France"),
            ("3", "A", "d", 2, "1/2/2011 10:00", 1.5, 7, "France")]
    spark.createDataFrame(rows, LINES).write.parquet(f"{tmp_path}/lines")
    audit = retail.cleaning_audit(spark.read.parquet(f"{tmp_path}/lines"))
    assert _shuffles(spark, audit, "InvoiceNo") == 1
    assert [r["rows_after"] for r in audit.orderBy("step").collect()] == [3, 3, 1, 1, 1, 1]


def test_lines_of_an_invoice_travel_together_in_a_stream(spark, tmp_path):
    # Made-up lines of four invoices.
    rows = [(str(n % 4), f"A{n}", "d", 2, "1/2/2011 10:00", 1.0, 7, "France", "f", datetime(2011, 1, 2)) for n in range(40)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sink = exports_stream.CommittedSink(spark, f"{tmp_path}/sink")
        exports_stream.process_batch(sink, spark.createDataFrame(rows, exports_stream.LINES_DDL), 0)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = sink.read("lines", exports_stream.LINES_DDL).select("InvoiceNo", F.input_file_name().alias("file")).groupBy(
        "InvoiceNo").agg(F.countDistinct("file"), F.count("file"))
    assert {tuple(r) for r in files.collect()} == {(str(n), 1, 10) for n in range(4)}
