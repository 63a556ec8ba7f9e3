import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tillflow.plans import incremental, retail
from tillflow.operators import rfm
from tillflow.streaming import exports_stream

LINES = ("InvoiceNo string, StockCode string, Description string, Quantity long, InvoiceDate string, "
         "UnitPrice double, CustomerID long, Country string, source_file string, loaded_at timestamp_ntz")


def _lines(spark):
    # Made-up export rows: a repeat inside one file, a row re-sent in a later
    # file, and a late cancellation of an earlier sale.
    rows = [
        ("1", "A", "d", 2, "1/5/2011 10:00", 1.0, 7, "UK", "f1", datetime(2011, 1, 6)),
        ("1", "A", "d", 2, "1/5/2011 10:00", 1.0, 7, "UK", "f1", datetime(2011, 1, 6)),
        ("2", "B", "d", 1, "1/6/2011 10:00", 3.0, 8, "UK", "f1", datetime(2011, 1, 6, 1)),
        ("2", "B", "d", 1, "1/6/2011 10:00", 3.0, 8, "UK", "f2", datetime(2011, 1, 9)),
        ("C3", "A", "d", -2, "1/9/2011 10:00", 1.0, 7, "UK", "f3", datetime(2011, 1, 10)),
        ("4", "A", "d", 5, "1/9/2011 11:00", 1.0, 9, None, "f3", datetime(2011, 1, 10)),
    ]
    return spark.createDataFrame(rows, LINES)


def test_merge_once_or_in_steps_is_the_same(spark, tmp_path):
    lines = _lines(spark)
    once = incremental.incremental_clean_merge(spark, lines, str(tmp_path / "a")).collect()
    state = str(tmp_path / "b")
    incremental.incremental_clean_merge(spark, lines, state, until=datetime(2011, 1, 7))
    incremental.incremental_clean_merge(spark, lines, state, until=datetime(2011, 1, 9))
    stepped = incremental.incremental_clean_merge(spark, lines, state).collect()
    again = incremental.incremental_clean_merge(spark, lines, state).collect()
    key = lambda r: r["InvoiceNo"]
    assert sorted(once, key=key) == sorted(stepped, key=key) == sorted(again, key=key)
    by_inv = {r["InvoiceNo"]: r for r in once}
    assert by_inv["1"]["times_seen"] == 2 and by_inv["2"]["first_source_file"] == "f1"
    assert by_inv["2"]["times_seen"] == 2 and len(once) == 4


def test_incremental_rfm_equals_full_recompute(spark, tmp_path):
    lines = _lines(spark)
    state = str(tmp_path / "r")
    incremental.incremental_rfm(spark, lines, state, until=datetime(2011, 1, 7))
    got = incremental.incremental_rfm(spark, lines, state).orderBy("CustomerID").collect()
    want = rfm.analyze_all(retail.clean_invoice_lines(lines)).orderBy("CustomerID").collect()
    assert got == want
    assert 7 not in [r["CustomerID"] for r in got]


def test_each_load_rewrites_only_its_customers(spark, tmp_path):
    # Made-up loads of few customers each; the last one holds late cancellations and
    # enough day-first dates to change how all slash dates are read.
    rng = random.Random(5)
    rows = []
    for load in range(3):
        for _ in range(30):
            customer = rng.choice([load, load + 1, 50, None])
            day, month = (rng.randint(13, 28), 1) if load == 2 else (rng.randint(1, 12), rng.randint(1, 12))
            rows.append((str(rng.randint(1, 60)), rng.choice("AB"), None, rng.randint(1, 3), f"{day}/{month}/2011 9:00",
                         2.0, customer, "UK", f"f{load}", datetime(2011, 1, 1 + load)))
    rows += [(f"C{r[0]}", *r[1:3], -r[3], *r[4:8], "f2", datetime(2011, 1, 3)) for r in rows[:20]]
    lines, state, held = spark.createDataFrame(rows, LINES), str(tmp_path / "s"), {}
    for load in range(3):
        upto = datetime(2011, 1, 1 + load)
        got = incremental.incremental_rfm(spark, lines, state, until=upto).orderBy("CustomerID").collect()
        so_far = lines.where(F.col("loaded_at") <= upto)
        assert got == rfm.analyze_all(retail.clean_invoice_lines(so_far)).orderBy("CustomerID").collect()
        now = incremental.committed(spark, state)
        if load == 1:
            assert any(now[b] == at for b, at in held.items())
        held = now


def test_a_stopped_run_is_done_again(spark, tmp_path, monkeypatch):
    lines, state = _lines(spark), str(tmp_path / "s")
    incremental.incremental_rfm(spark, lines, state, until=datetime(2011, 1, 7))
    with monkeypatch.context() as m:
        m.setattr(incremental, "_commit", lambda *a: 1 / 0)  # stops after the rows are written
        with pytest.raises(ZeroDivisionError):
            incremental.incremental_clean_merge(spark, lines, state)
    got = {r["InvoiceNo"]: r["times_seen"] for r in incremental.incremental_clean_merge(spark, lines, state).collect()}
    assert got == {"1": 2, "2": 2, "C3": 1, "4": 1}


def test_stream_is_exactly_once_across_restarts(spark, tmp_path):
    lines = _lines(spark)
    landing = tmp_path / "landing"
    lines.where(F.col("loaded_at") < datetime(2011, 1, 8)).write.parquet(str(landing / "w0"))
    sink_dir, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    exports_stream.run_export_stream(spark, str(landing / "*"), sink_dir, ckpt)
    lines.where(F.col("loaded_at") >= datetime(2011, 1, 8)).write.parquet(str(landing / "w1"))
    sink = exports_stream.run_export_stream(spark, str(landing / "*"), sink_dir, ckpt)
    sink = exports_stream.run_export_stream(spark, str(landing / "*"), sink_dir, ckpt)
    out = exports_stream.deduplicated_lines(sink).collect()
    assert len(out) == 4
    assert {r["InvoiceNo"]: r["source_file"] for r in out}["2"] == "f1"
    months = exports_stream.monthly_sales(sink).collect()
    assert [(m["month"], m["lines"], m["sales"]) for m in months] == [("2011-01", 3, 10.0)]
    cells = exports_stream.weekday_hour_orders(sink).collect()
    assert len(cells) == 168 and sum(c["orders"] for c in cells) == 3
