from datetime import datetime, timedelta

from pyspark.sql import functions as F

from tillflow.operators import products, rfm, sales

TX = "InvoiceNo string, CustomerID long, InvoiceDate timestamp_ntz, TotalPrice double"


def test_recency_counts_elapsed_days(spark):
    last = datetime(2011, 1, 1, 10)
    rows = [("1", 1, last, 5.0), ("2", None, last + timedelta(hours=26), 1.0)]
    m = rfm.rfm_metrics(spark.createDataFrame(rows, TX)).collect()
    assert len(m) == 1 and m[0]["Recency"] == 2 and m[0]["Frequency"] == 1


def test_single_customer_scores_zero(spark):
    rows = [("1", 1, datetime(2011, 1, 1), 5.0)]
    seg = rfm.analyze_all(spark.createDataFrame(rows, TX)).first()
    assert seg["rfm_code"] == "000" and seg["Label"] == "general_winback"


def test_summary_always_eight_rows_and_adds_up(spark, sf001):
    from tillflow.plans import jobs
    segs = jobs.rfm_segments(spark, sf001)
    summary = rfm.segment_summary(segs).collect()
    assert len(summary) == 8
    assert sum(r["customers"] for r in summary) == segs.count()
    assert abs(sum(r["share_pct"] for r in summary) - 100.0) < 1e-6


def _order_view(spark, d):
    """Lines of the star-schema tables seen as transactions (made up for the test
    from the shared tables: order key as invoice, part as product)."""
    li = spark.read.parquet(f"{d}/lineitem.parquet")
    o = spark.read.parquet(f"{d}/orders.parquet")
    p = spark.read.parquet(f"{d}/part.parquet")
    return li.join(o, li.l_orderkey == o.o_orderkey).join(p, li.l_partkey == p.p_partkey).select(
        F.col("l_orderkey").cast("string").alias("InvoiceNo"),
        F.col("o_custkey").alias("CustomerID"),
        F.col("o_orderdate").cast("timestamp_ntz").alias("InvoiceDate"),
        (F.col("l_quantity").cast("long") * F.col("p_retailprice").cast("decimal(18,2)"))
        .cast("double").alias("TotalPrice"))


def test_order_view_segments_match_expected(spark, sf001):
    summary = {r["rfm_code"]: r for r in
               rfm.segment_summary(rfm.analyze_all(_order_view(spark, sf001))).collect()}
    expected = {"111": (48, 62008778.1), "011": (8, 10668663.8), "101": (6, 6085998.0),
                "001": (2, 2054212.0), "110": (18, 14463829.9), "010": (5, 3881991.9),
                "100": (25, 16556190.0), "000": (38, 22798811.4)}
    for code, (n, total) in expected.items():
        assert summary[code]["customers"] == n
        assert abs(summary[code]["avg_monetary"] * n - total) < 1.0


def test_scatter_size_for_negative_spend(spark):
    df = spark.createDataFrame([(1, 1, 1, -10.0, "general_winback"), (2, 2, 3, 100.0, "key_value")],
                               "CustomerID long, Recency long, Frequency long, Monetary double, Label string")
    sizes = [r["size"] for r in rfm.rfm_scatter(df).collect()]
    assert sizes[0] == 8.0 and sizes[1] > 8.0


def test_top_products_and_labels(spark):
    rows = [("sku-a", "A", 1, 10.0), ("sku-a", "A", 2, 20.0), ("sku-b", " B ", 1, 40.0), ("sku-c", " ", 1, 1.0)]
    tx = spark.createDataFrame(rows, "StockCode string, Description string, Quantity long, TotalPrice double")
    assert [r["StockCode"] for r in products.top_quantity(tx).collect()][:1] == ["sku-a"]
    assert [r["StockCode"] for r in products.top_revenue(tx).collect()][:1] == ["sku-b"]
    labels = {r["StockCode"]: r["label"] for r in products.product_labels(tx).collect()}
    assert labels == {"sku-a": "A", "sku-b": "B", "sku-c": "sku-c"}


def test_ranking_ties_go_to_smaller_key(spark):
    tx = spark.createDataFrame([("b", 5, 1.0), ("a", 5, 1.0)], "StockCode string, Quantity long, TotalPrice double")
    assert [r["StockCode"] for r in products.top_quantity(tx).collect()] == ["a", "b"]


def test_price_histogram_edges(spark):
    tx = spark.createDataFrame([(1.0,), (10.0,), (100.0,), (0.0,), (-1.0,)], "UnitPrice double")
    h = products.price_histogram(tx).orderBy("bin").collect()
    assert len(h) == 49 and sum(r["lines"] for r in h) == 3
    assert h[0]["lines"] == 1 and h[-1]["lines"] == 1
    same = spark.createDataFrame([(2.0,), (2.0,)], "UnitPrice double")
    assert products.price_histogram(same).orderBy("bin").collect()[0]["lines"] == 2


def test_monthly_sales_keeps_last_month(spark):
    rows = [(datetime(2026, m, 1), float(10 * m)) for m in (1, 2, 3)]
    tx = spark.createDataFrame(rows, "InvoiceDate timestamp_ntz, TotalPrice double")
    got = {r["month"]: r["sales"] for r in sales.monthly_sales(tx).collect()}
    assert got == {"2026-01": 10.0, "2026-02": 20.0, "2026-03": 30.0}


def test_one_order_grids(spark):
    tx = spark.createDataFrame([("1", datetime(2026, 1, 5, 9))], "InvoiceNo string, InvoiceDate timestamp_ntz")
    cells = sales.weekday_hour_orders(tx).collect()
    assert len(cells) == 168 and [(c["weekday"], c["hour"]) for c in cells if c["orders"]] == [(0, 9)]
    ym = sales.year_month_orders(tx).collect()
    assert len(ym) == 12 and sum(r["orders"] for r in ym) == 1
    facts = sales.peak_hour_facts(sales.weekday_hour_orders(tx)).first()
    assert facts["single_cell"] and facts["peak_hour"] == 9
