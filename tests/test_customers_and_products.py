"""Retention, segment moves, product figures and the fact sheet on small hand-made tables."""

from datetime import datetime
from statistics import median

import pytest
from pyspark.errors import AnalysisException

from tillflow.operators import cohorts, facts, products
from tillflow.sources import exports

LINES = ("InvoiceNo string, StockCode string, Description string, Quantity long, InvoiceDate timestamp_ntz, "
         "UnitPrice double, CustomerID long, Country string, TotalPrice double")


def lines(spark, rows):
    """Clean lines from (customer, month, code, name, units, price)."""
    return spark.createDataFrame(
        [(str(i), code, name, n, datetime(2011, month, 5), price, customer, "France", n * price)
         for i, (customer, month, code, name, n, price) in enumerate(rows)], LINES)


def test_retention_counts_months_without_returns(spark):
    tx = lines(spark, [(1, 1, "A", "cup", 1, 1.0), (2, 1, "A", "cup", 1, 1.0), (1, 3, "A", "cup", 1, 1.0),
                       (3, 2, "A", "cup", 1, 1.0), (3, 2, "B", "pen", 1, 1.0)])
    got = {(r["cohort_month"], r["month"]): (r["months_since"], r["cohort_size"], r["active"], r["retention_pct"])
           for r in cohorts.monthly_cohort_retention(tx).collect()}
    assert got == {("2011-01", "2011-01"): (0, 2, 2, 100.0), ("2011-01", "2011-02"): (1, 2, 0, 0.0),
                   ("2011-01", "2011-03"): (2, 2, 1, 50.0), ("2011-02", "2011-02"): (0, 1, 1, 100.0),
                   ("2011-02", "2011-03"): (1, 1, 0, 0.0)}
    assert cohorts.monthly_cohort_retention(tx.limit(0)).count() == 0


def test_moves_between_quarters(spark):
    # One customer alone in a quarter equals every mean, so each score is 0.
    tx = lines(spark, [(1, 2, "A", "cup", 1, 1.0), (2, 5, "A", "cup", 1, 1.0), (2, 11, "A", "cup", 1, 1.0)])
    got = {tuple(r)[:5] for r in cohorts.segment_migration(tx).collect()}
    last = "general_winback"
    assert got == {("2011-Q1", "2011-Q2", last, "absent", 1), ("2011-Q1", "2011-Q2", "absent", last, 1),
                   ("2011-Q2", "2011-Q3", last, "absent", 1), ("2011-Q3", "2011-Q4", "absent", last, 1)}


def test_products_without_codes_go_by_name(spark):
    tx = lines(spark, [(1, 1, "x", "cup", 5, 1.0), (1, 1, "y", "cup", 1, 3.0), (1, 1, "z", " cup", 6, 2.0),
                       (1, 1, "z", None, 9, 9.0)]).drop("StockCode")
    report = {(r["measure"], r["rank"]): (r["product"], r["value"], r["products"])
              for r in products.product_report(tx).collect()}
    assert report == {("quantity", 1): (" cup", 6.0, 2), ("quantity", 2): ("cup", 6.0, 2),
                      ("revenue", 1): (" cup", 12.0, 2), ("revenue", 2): ("cup", 8.0, 2)}
    assert tuple(products.product_kpis(tx).first()) == (2, 21, 2.5, " cup", " cup", 12.0)
    with pytest.raises(ValueError):
        products.product_report(tx.drop("Description"))


def test_equal_sales_go_to_the_smaller_code(spark):
    # 0.1 + 0.2 is more than 0.3 in floating point, yet the totals are equal.
    tx = lines(spark, [(1, 1, "B", "pen", 1, 0.1), (1, 1, "B", "pen", 1, 0.2), (1, 1, "A", "cup", 1, 0.3)])
    assert [r["StockCode"] for r in products.top_revenue(tx).orderBy("rank").collect()] == ["A", "B"]


def test_totals_stand_for_their_lines(spark):
    tx = lines(spark, [(1, 1, "A", "cup", 1, 1.0)] * 2 + [(1, 1, "A", "mug", 9, 1.5), (1, 1, "B", "", 2, 4.0)])
    totals = products.product_totals(tx)
    assert totals.count() == 3
    for query in (products.top_quantity, products.top_revenue, products.product_labels, products.price_quartiles):
        assert sorted(query(tx).collect()) == sorted(query(totals).collect())
    assert {r["StockCode"]: r["label"] for r in products.product_labels(totals).collect()} == {"A": "cup", "B": "B"}


def test_quantiles_over_many_tasks(spark):
    prices = [(i * 37 % 101) / 4 for i in range(1000)]
    tx = spark.createDataFrame([(p,) for p in prices], "UnitPrice double").repartition(7)
    assert products.price_quantiles(tx, [0.5]).first()[0] == [median(p for p in prices if p > 0)]
    assert tuple(products.price_quartiles(tx.where("UnitPrice < 0")).first()) == (None, None, None)


def test_fact_sheet_leaves_out_what_does_not_exist(spark):
    tx = lines(spark, [(1, 1, "A", "cup", 1, 2.0), (1, 2, "A", "cup", 1, 3.0)])
    got = {(r["section"], r["metric"]): (r["label"], r["value"]) for r in facts.fact_sheet(tx, tx).collect()}
    assert len(got) == 3 + 4 + 1 + 4 + 2
    assert got["segments", "segment_1"] == ("general_winback", 1.0)
    assert got["months", "peak_month"] == ("2011-02", 3.0)
    assert got["products", "revenue_1"] == ("cup", 5.0)


def test_csv_folder_keeps_text_as_written(spark, tmp_path):
    # Invented lines with text that CSV readers tend to change.
    rows = [("01", ' a,"b" ', 'C:\\dir\\', 3), ("2", "", "N/A", None), ("3", "\u00e9\u4e2d", '"', -4), ("3", "\u00e9\u4e2d", '"', -4)]
    df = spark.createDataFrame(rows, "InvoiceNo string, Description string, Country string, Quantity long")
    exports.write_csv(df.repartition(3), f"{tmp_path}/csv")
    got = exports.read_csv_folder(spark, f"{tmp_path}/csv")
    assert got.dtypes == df.dtypes
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(
        [tuple(None if v in ("", "N/A") else v for v in r) for r in rows], key=repr)
    with pytest.raises(AnalysisException):
        exports.read_csv_folder(spark, f"{tmp_path}/absent")
