"""Streams give the same result however files fall into batches; jobs record what they chose."""

from datetime import datetime

import pytest

from tillflow.plans import pipelines
from tillflow.sources import exports
from tillflow.streaming import exports_stream


def test_earliest_load_stays_whatever_the_batches(spark, tmp_path):
    def line(invoice, file, day, customer=7):
        return (invoice, "A", None, 2, "12/1/2010 8:26", 1.5, customer, "France", file, datetime(2011, 1, day))

    landing = f"{tmp_path}/landing"
    for rows in ([line("1", "late", 9), line("2", "late", 9)], [line("1", "early", 2)], [line("1", "middle", 5)]):
        spark.createDataFrame(rows, exports_stream.LINES_DDL).coalesce(1).write.mode("append").parquet(landing)
    for files in (1, 4):
        base = f"{tmp_path}/{files}"
        sink = exports_stream.run_export_stream(spark, landing, f"{base}/sink", f"{base}/checkpoint", files)
        got = {r["InvoiceNo"]: r["source_file"] for r in exports_stream.deduplicated_lines(sink).collect()}
        assert got == {"1": "early", "2": "late"}
        assert [tuple(r) for r in exports_stream.monthly_sales(sink).collect()] == [("2010-12", 6.0, 2)]


def test_encodings_and_extra_fields(spark):
    # Made-up exports, the second with a ninth value.
    files = [("a.csv", "InvoiceNo,StockCode\n1,\u00e9\n".encode("latin-1")), ("b.csv", b"h\n1,2,3,4,5,6,7,8,9\n")]
    df = spark.createDataFrame([(p, bytearray(c)) for p, c in files], "path string, content binary")
    log = exports.encoding_log(exports.read_mixed_encoding_exports(df.where("path = 'a.csv'"))).collect()
    assert [tuple(r) for r in log] == [("a.csv", "latin-1", 1)]
    bare = [("a.csv", files[0][1]), ("none.csv", b""), ("header.csv", "\u53d1\u7968\u53f7,b\r\n".encode("gbk"))]
    every = spark.createDataFrame([(p, bytearray(c)) for p, c in bare], "path string, content binary")
    log = exports.encoding_log(exports.read_mixed_encoding_exports(every), every).collect()
    assert {tuple(r) for r in log} == {("a.csv", "latin-1", 1), ("none.csv", "utf-8", 0), ("header.csv", "gbk", 0)}
    with pytest.raises(Exception, match="b.csv, line 2: 9 fields"):
        exports.read_mixed_encoding_exports(df).collect()


def test_guessed_mappings_are_kept(spark, tmp_path):
    for _ in range(2):
        pipelines.append_mapping(spark, {"InvoiceNo": "order_ID", "Country": None}, "log", f"{tmp_path}/m")
    assert spark.read.parquet(f"{tmp_path}/m").where("source_column is null").count() == 2


def test_a_batch_is_compared_with_its_own_invoices_only(spark):
    stored = spark.createDataFrame([("1", 1), ("1", 2), ("2", 3), (None, 4)], "InvoiceNo string, n int")
    for batch, kept in (([("1",), ("1",), ("9",)], [1, 2]), ([(None,)], [4])):
        rows = exports_stream._of_invoices(stored, spark.createDataFrame(batch, "InvoiceNo string"))
        assert sorted(r["n"] for r in rows.collect()) == kept


def test_a_batch_reads_what_is_stored_once(spark, tmp_path, monkeypatch):
    # Made-up orders; the second batch repeats a line of the first and adds one to its order.
    def lines(*codes):
        return spark.createDataFrame([("1", c, None, 2, "12/1/2010 8:26", 1.5, 7, "France", "f", datetime(2011, 1, 2))
                                      for c in codes], exports_stream.LINES_DDL)

    sink, reads = exports_stream.CommittedSink(spark, f"{tmp_path}/sink"), []
    exports_stream.process_batch(sink, lines("A"), 0)
    read = sink.read
    monkeypatch.setattr(sink, "read", lambda *a: reads.append(a[0]) or read(*a))
    exports_stream.process_batch(sink, lines("A", "B"), 1)
    assert reads == ["lines"]
    assert [tuple(r) for r in exports_stream.monthly_sales(sink).collect()] == [("2010-12", 6.0, 2)]
    assert [tuple(r) for r in exports_stream.weekday_hour_orders(sink).where("orders > 0").collect()] == [(2, 8, 1)]
