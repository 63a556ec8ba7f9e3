"""What jobs leave on storage, and values at the edge of what a file or a number can hold."""

import uuid

from pyspark.sql import functions as F

from tillflow.functions import dates
from tillflow.operators import cleaning, products
from tillflow.plans import pipelines
from tillflow.sources import exports

LINES = ("InvoiceNo string, StockCode string, Description string, Quantity long, InvoiceDate string, "
         "UnitPrice double, CustomerID long, Country string, source_file string, loaded_at timestamp_ntz")


def test_audit_history_grows_with_each_run(spark, tmp_path):
    audit = spark.createDataFrame([("drop_missing", 10, 8)], "step string, rows_before long, rows_after long")
    for source in ("till", "till", "web"):
        pipelines.append_audit(audit, source, f"{tmp_path}/audit")
    history = spark.read.parquet(f"{tmp_path}/audit")
    assert {r["source"]: r["count"] for r in history.groupBy("source").count().collect()} == {"till": 2, "web": 1}


def test_quarantine_keeps_every_row_once(spark, tmp_path):
    good = ("1", "A", "cup", 2, "12/1/2010 8:26", 1.5, 7, "France", "f", None)
    bad = ("2", "A", "cup", 2, "12/1/2010 8:26", -1.0, 7, "France", "f", None)
    out = pipelines.quarantine(spark, spark.createDataFrame([good, bad, bad], LINES), f"{tmp_path}/q")
    assert [r["InvoiceNo"] for r in out.collect()] == ["2", "2"] and "passed" not in out.columns
    assert spark.read.parquet(f"{tmp_path}/q").where("passed = 'true'").count() == 1
    assert pipelines.quarantine(spark, spark.createDataFrame([], LINES), f"{tmp_path}/none").count() == 0


def test_ingest_writes_few_files_per_month(spark, tmp_path):
    rows = [(str(i), "A", "cup", 1, f"{1 + i % 3}/15/2011 8:26", 1.5, 7, "France", "f", None) for i in range(300)]
    typed = pipelines.ingest_invoice_lines(spark.createDataFrame(rows, LINES).repartition(8))
    stored = pipelines.write_ingested(spark, typed, f"{tmp_path}/t")
    assert stored.count() == 300 and stored.select("invoice_month").distinct().count() == 3
    assert len(list(tmp_path.glob("t/*/*.parquet"))) <= 6


def test_day_serials_to_the_microsecond(spark):
    df = spark.createDataFrame([("40380.36680555556",), ("40380.5",)], "v string")
    got = [str(r["p"]) for r in dates.with_numeric_date(df, F.col("v"), "p", "rule").collect()]
    assert got == ["2010-07-21 08:48:12", "2010-07-21 12:00:00"]


def test_missing_values_are_filtered_in_the_scan(spark, tmp_path):
    path = f"{tmp_path}/{uuid.uuid4().hex}"
    spark.createDataFrame([(1, 1.0), (None, 1.0), (2, float("nan")), (3, None)], "a long, b double").write.parquet(path)
    kept = cleaning.drop_missing(spark.read.parquet(path), ["a", "b"])
    assert [r["a"] for r in kept.collect()] == [1]
    assert "IsNotNull(a)" in kept._jdf.queryExecution().toString()


def test_long_csv_field(spark):
    # An invented export whose description is longer than the csv module's default limit.
    content = f"InvoiceNo,StockCode,Description\n1,A,{'x' * 200_000}\n".encode()
    files = spark.createDataFrame([("f.csv", bytearray(content))], "path string, content binary")
    assert len(exports.read_mixed_encoding_exports(files).first()["Description"]) == 200_000


def test_price_bins_count_every_line(spark):
    tx = spark.createDataFrame([(1.0,), (1.0,), (10.0,), (100.0,), (0.0,), (None,)], "UnitPrice double")
    got = {r["bin"]: r["lines"] for r in products.price_histogram(tx, bins=2).collect()}
    assert got == {1: 2, 2: 2}
