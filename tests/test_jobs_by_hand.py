"""Whole jobs and reports on a few made-up rows whose results are worked out by hand."""

from datetime import datetime

from tillflow.operators import products, rfm
from tillflow.plans import pipelines
from tillflow.sources.exports import STANDARD_ORDER

SALE = "InvoiceNo string, InvoiceDate timestamp_ntz, CustomerID long, TotalPrice double, Country string"


def test_recipe_steps_run_in_their_order(spark):
    recipes = spark.createDataFrame(
        [("tidy", 3, "drop_by_range", "worth", ">", "20", None, None),
         ("tidy", 1, "drop_duplicates", None, None, None, None, None),
         ("tidy", 2, "derive_column", "units", "*", "price", None, "worth"),
         ("tidy", 2, "derive_column", "units", "*", "price", None, "worth"),
         ("tidy", 4, "drop_by_range", "absent", ">", "0", None, None),
         ("other", 1, "drop_by_range", "units", ">", "0", None, None)],
        "recipe_id string, step long, tool string, target string, op string, value string, "
        "columns array<string>, new_column string")
    table = spark.createDataFrame([(2, 4.0), (2, 4.0), (3, 7.0), (5, 4.0)], "units long, price double")
    steps = pipelines.recipe_steps(recipes, "tidy")
    assert [s["step"] for s in steps] == [1, 2, 3, 4]
    got = pipelines.run_recipe(table, steps).select("units", "price", "worth").collect()
    assert sorted(map(tuple, got)) == [(2, 4.0, 8.0), (5, 4.0, 20.0)]


def test_customers_of_two_sources_stay_apart(spark):
    ours = spark.createDataFrame([("1", datetime(2011, 1, 1, 10), 7, 5.0, None), ("2", datetime(2011, 1, 1, 9), 7, 1.0, None)], SALE)
    theirs = spark.createDataFrame([("1", datetime(2011, 1, 10, 10), 7, 30.0, None)], SALE)
    got = pipelines.cross_source_rfm(ours, theirs).select("source", "CustomerID", "Recency", "Frequency", "Monetary")
    assert {tuple(r) for r in got.collect()} == {("lines", 7, 10, 2, 6.0), ("merchant", 7, 1, 1, 30.0)}


def test_countries_are_segmented_on_their_own(spark):
    day = datetime(2011, 5, 1)
    tx = spark.createDataFrame(
        [("1", day, 1, 50.0, "France"), ("2", day, 1, 50.0, "France"), ("3", datetime(2011, 4, 1), 2, 8.0, "France"),
         ("4", datetime(2010, 1, 1), 1, 9.0, "Malta")], SALE)
    got = rfm.segment_summary(rfm.analyze_all(tx, by=["Country"]), by=["Country"])
    assert got.count() == 16
    filled = got.where("customers > 0").select("Country", "rfm_code", "customers", "share_pct", "avg_monetary")
    assert {tuple(r) for r in filled.collect()} == {
        ("France", "111", 1, 50.0, 100.0), ("France", "000", 1, 50.0, 8.0), ("Malta", "000", 1, 100.0, 9.0)}


def test_order_log_report(spark, tmp_path):
    late, early = "2018-03-10 12:00:00.0", "2018-03-01 12:00:00.0"
    rows = [("o1", "a", "s1", late, 1, 10.0, 12.0, 1), ("o1", "a", "s1", late, 1, 10.0, 12.0, 1),
            ("o2", "a", "s2", late, 2, 5.0, 5.0, 1), ("o3", "b", "s1", early, 1, 2.0, 12.0, 2),
            ("o4", "b", "gift", late, 1, 0.0, 3.0, 1)]
    orders = spark.createDataFrame(rows, "order_ID string, user_ID string, sku_ID string, order_time string, quantity long, "
                                         "final_unit_price double, original_unit_price double, type long")
    got = pipelines.order_log_report(spark, orders, f"{tmp_path}/report")
    assert got.count() == 8
    filled = got.where("customers > 0").select("rfm_code", "customers", "share_pct", "avg_monetary").collect()
    assert {tuple(r) for r in filled} == {("111", 1, 50.0, 20.0), ("000", 1, 50.0, 2.0)}
    months = spark.read.parquet(f"{tmp_path}/report/report/monthly_sales").select("month", "sales").collect()
    assert [tuple(r) for r in months] == [("2018-03", 22.0)]


def test_second_merchant_gets_numbers_and_day_first_dates(spark):
    """Brackets are dropped like any other mark around a number; they don't make it negative."""
    export = spark.createDataFrame(
        [("77", "A1", "Lamp", "1,200", "13/12/2010 08:00", "£2.50", "5.0", "Malta"),
         ("78", "A1", "Lamp", "(5)", "02/03/2011 09:30", "GBP 2", "NA", "Malta")],
        "Invoice string, Code string, Name string, Units string, Sold string, Price string, Buyer string, Land string")
    fields = dict(zip(["InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID", "Country"],
                      export.columns, strict=True))
    got = pipelines.conform_merchant_export(export, fields).select("InvoiceNo", "InvoiceDate", "TotalPrice").collect()
    assert {tuple(r) for r in got} == {("77", datetime(2010, 12, 13, 8), 3000.0), ("78", datetime(2011, 3, 2, 9, 30), 10.0)}


def test_leading_products(spark):
    tx = spark.createDataFrame([("A", "apple", 5, 10.0), ("B", "bear", 2, 25.0), ("B", "bear", 1, 15.0)],
                               "StockCode string, Description string, Quantity long, TotalPrice double")
    got = products.top_product_facts(products.top_quantity(tx), products.top_revenue(tx), products.product_labels(tx))
    assert {tuple(r) for r in got.collect()} == {
        ("quantity", "A", "apple", 5.0, 2, 8.0), ("revenue", "B", "bear", 40.0, 2, 50.0)}
