"""The approximate queries stay within their stated bounds of the exact answers."""
import pytest
from pyspark.sql import functions as F

from tillflow.plans import jobs


@pytest.fixture(scope="module")
def clean(spark, sf01):
    return jobs.clean_invoice_lines(spark, sf01).cache()


def test_distinct_customers_within_five_percent(spark, sf01, clean):
    approx = {r["month"]: r["customers"] for r in jobs.approx_distinct_customers(spark, sf01).collect()}
    exact = {r["m"]: r["n"] for r in clean.where(F.col("InvoiceDate").isNotNull() & F.col("CustomerID").isNotNull())
             .groupBy(F.date_format("InvoiceDate", "yyyy-MM").alias("m"))
             .agg(F.countDistinct("CustomerID").alias("n")).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_quartiles_rank_within_one_percent(spark, sf01, clean):
    prices = sorted(r["UnitPrice"] for r in clean.where(F.col("UnitPrice") > 0).select("UnitPrice").collect())
    n = len(prices)
    got = jobs.approx_price_quartiles(spark, sf01).first()
    for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
        value = got[name]
        assert value in set(prices)
        lo = prices.index(value)
        hi = n - prices[::-1].index(value)
        assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_top_products_threshold(spark, sf01, clean):
    exact = {r["StockCode"]: r["u"] for r in clean.where(F.col("StockCode").isNotNull())
             .groupBy("StockCode").agg(F.sum("Quantity").alias("u")).collect()}
    total = sum(exact.values())
    got = {r["StockCode"]: r["units"] for r in jobs.approx_top_products(spark, sf01).collect()}
    assert {c for c, u in exact.items() if u >= 0.01 * total} <= set(got)
    assert all(exact[c] >= 0.005 * total and abs(got[c] - exact[c]) <= 0.005 * total for c in got)


def test_export_round_trip_equals_clean_view(spark, sf01, clean):
    back = jobs.export_clean_csv(spark, sf01)
    assert back.schema == clean.schema
    assert back.exceptAll(clean).count() == 0 and clean.exceptAll(back).count() == 0
