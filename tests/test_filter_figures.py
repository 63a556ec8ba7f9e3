"""Figures from stored monthly summaries against counting the lines of each range."""

import random
from datetime import datetime

import pytest

from tillflow.operators import filter_figures

DDL = "InvoiceNo string, CustomerID long, InvoiceDate timestamp_ntz, UnitPrice double, TotalPrice double, Country string"


def test_every_range_and_country(spark, tmp_path):
    draw = random.Random(3)  # made-up lines; Malta buys in two months only
    rows = []
    for _ in range(9000):
        country = draw.choice(["France", "France", "France", None, "", "Malta"])
        month = draw.choice([3, 9] if country == "Malta" else [1, 3, 4, 9, 12])
        rows.append((draw.choice(["", f"i{draw.randrange(4000)}"]), draw.choice([None, draw.randrange(2500)]),
                     draw.choice([datetime(2011, month, 28, 23, 59)] * 30 + [None]),
                     None if country == "" else draw.randrange(1, 3000) / 100, float(draw.randrange(50)), country))
    lines = spark.createDataFrame(rows, DDL)
    filter_figures.monthly_summaries(lines).write.parquet(f"{tmp_path}/months")
    got = {tuple(r[:3]): r for r in filter_figures.range_figures(spark.read.parquet(f"{tmp_path}/months")).collect()}
    months = ["2011-01", "2011-03", "2011-04", "2011-09", "2011-12"]
    expected = 0
    for first in months:
        for last in (m for m in months if m >= first):
            for country in (None, "France", "Malta", ""):
                part = [r for r in rows if r[2] and first <= f"{r[2]:%Y-%m}" <= last and country in (None, r[5])]
                if not part:
                    assert (first, last, country) not in got
                    continue
                expected += 1
                row = got[first, last, country]
                assert (row.sales, row.lines) == (sum(r[4] for r in part), len(part))
                assert row.orders == pytest.approx(len({r[0] for r in part}), rel=0.05, abs=1)
                assert row.customers == pytest.approx(len({r[1] for r in part} - {None}), rel=0.05, abs=1)
                prices = sorted(r[3] for r in part if r[3] is not None)
                if not prices:
                    assert row.median_price is None
                    continue
                slack = max(1, 0.02 * len(prices))
                places = [i for i, p in enumerate(prices) if p == row.median_price]
                assert places and min(abs(i - (len(prices) - 1) / 2) for i in places) <= slack
    assert len(got) == expected


def test_no_lines(spark):
    none = filter_figures.monthly_summaries(spark.createDataFrame([], DDL))
    assert filter_figures.range_figures(none).collect() == []
