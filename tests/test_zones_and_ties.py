"""Results that neither the session's time zone nor rounding may change."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tillflow.operators import rfm
from tillflow.sources import exports


@pytest.fixture(params=["Europe/London", "Asia/Tokyo", "UTC"])
def zone(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", before)


def _sales(spark, rows):
    return spark.createDataFrame(rows, "CustomerID long, InvoiceNo string, InvoiceDate timestamp_ntz, TotalPrice double")


def test_recency_across_a_clock_change(spark, zone):
    tx = _sales(spark, [(1, "a", datetime(2011, 3, 27, 1, 30), 1.0), (2, "b", datetime(2011, 3, 31, 1, 30), 1.0)])
    assert {r["CustomerID"]: r["Recency"] for r in rfm.rfm_metrics(tx).collect()} == {1: 5, 2: 1}


def test_csv_keeps_times(spark, zone, tmp_path):
    rows = [(datetime(2011, 3, 27, 1, 30),), (datetime(2011, 3, 27, 1, 30, 0, 500000),)]
    df = spark.createDataFrame(rows, "t timestamp_ntz")
    exports.write_csv(df, f"{tmp_path}/{zone[:3]}")
    back = exports.read_csv(spark, f"{tmp_path}/{zone[:3]}", "t timestamp_ntz")
    assert sorted(r["t"] for r in back.collect()) == [r[0] for r in rows]


@pytest.mark.parametrize(("spend", "customers"), [(0.7, 3), (1.1, 6)])
def test_equal_spend_scores_zero(spark, spend, customers):
    tx = _sales(spark, [(i, f"n{i}", datetime(2011, 1, 1), spend) for i in range(customers)])
    assert {r["M_score"] for r in rfm.rfm_scores(rfm.rfm_metrics(tx)).collect()} == {0}
    by = rfm.rfm_metrics(tx.withColumn("Country", F.lit("x")), ["Country"])
    assert {r["M_score"] for r in rfm.rfm_scores(by, ["Country"]).collect()} == {0}
