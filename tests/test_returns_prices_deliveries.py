"""Matching jobs against plain loops over small made-up rows."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest

from tillflow.operators import deliveries, prices, returns, sales

START = datetime(2011, 3, 1)


def plain_matches(lines):
    """Every return takes the oldest units sold so far, one by one."""
    stock, out = defaultdict(list), Counter()
    for no, code, quantity, at, price, customer in sorted(lines, key=lambda r: (r[3], r[0].startswith("C"), r[0])):
        key = customer, code, price
        if not no.startswith("C") and quantity > 0:
            stock[key] += [no] * quantity
        elif no.startswith("C") and quantity < 0:
            for _ in range(-quantity):
                out[(*key, no, stock[key].pop(0) if stock[key] else None)] += 1
    return dict(out), {k: Counter(v) for k, v in stock.items()}


@pytest.mark.parametrize("stretch", [7, 10_000])
def test_returns_take_the_oldest_units(spark, monkeypatch, stretch):
    monkeypatch.setattr(returns, "STRETCH", stretch)
    rng = random.Random(stretch)
    lines = []
    for i in range(900):
        back = rng.random() < 0.4
        lines.append((f"{'C' if back else ''}{rng.randint(100, 700)}", rng.choice("AAAB"),
                      rng.randint(-9, -1) if back else rng.randint(1, 12), START + timedelta(hours=rng.randint(0, 400)),
                      rng.choice([1.5, 2.0]), rng.choice([7, 7, 8])))
    lines += [("C1", "A", 3, START, 1.5, 7), ("2", "A", -3, START, 1.5, 7), ("3", "Z", 4, START, 1.0, 9)]
    odd = [("4", None, 1, START, 1.0, 7), ("5", "A", 5, None, 1.5, 7), ("6", "A", 5, START, 0.0, 7), ("7", "A", None, START, 1.5, 7)]
    df = spark.createDataFrame([*lines, *odd], "InvoiceNo string, StockCode string, Quantity long, "
                                               "InvoiceDate timestamp_ntz, UnitPrice double, CustomerID long")
    matches, left = returns.match_returns(df)
    want, stock = plain_matches(lines)
    assert {tuple(r)[:5]: r["units"] for r in matches.collect()} == want
    got = defaultdict(Counter)
    for r in left.where("left > 0").collect():
        got[r["CustomerID"], r["StockCode"], r["UnitPrice"]][r["InvoiceNo"]] += r["left"]
    assert dict(got) == {k: v for k, v in stock.items() if v}


def test_last_price_before_a_line(spark):
    rng = random.Random(3)
    when = [START + timedelta(hours=h) for h in range(0, 200, 5)]
    charged = [(rng.choice("AB"), rng.choice(when), float(rng.randint(1, 9))) for _ in range(60)]
    lines = [(i, rng.choice(["A", "B", "C", None]), rng.choice([*when, None]), 5.0) for i in range(300)]
    lines += lines[:3]
    schema = "StockCode string, InvoiceDate timestamp_ntz, UnitPrice double"
    got = prices.with_last_price(spark.createDataFrame(lines, f"no long, {schema}"),
                                 spark.createDataFrame([*charged, ("A", None, 1.0), (None, START, 1.0)], schema))

    def last(code, at):
        known = [(t, -p) for c, t, p in charged if c == code and at and t <= at]
        return (-max(known)[1], max(known)[0]) if known else (None, None)

    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(repr((*r, *last(r[1], r[2]))) for r in lines)


def test_deliveries_are_compared_row_by_row(spark):
    first = [("1", "A", "x", "5"), ("1", "A", "x", "5"), ("2", None, "x", None), ("3", "B", "y", "1"), ("4", "C", "z", "1"), ("5", "D", "a", "1"), ("5", "D", "b", "2")]
    second = [("1", "A", "x", "5"), ("2", None, "x", "0"), ("3", "B", "y", "1"), ("6", "E", "z", "1"), ("5", "D", "b", "1"), ("5", "D", "a", "2")]
    a, b = (spark.createDataFrame(x, "no string, code string, name string, price string") for x in (first, second))
    got = {tuple(r)[:2]: tuple(r)[2:] for r in deliveries.compare_deliveries(a, b, ["no", "code"]).collect()}
    assert got == {("1", "A"): ("removed", 1, 0, []), ("2", None): ("changed", 1, 1, ["price"]),
                   ("4", "C"): ("removed", 1, 0, []), ("6", "E"): ("added", 0, 1, []), ("5", "D"): ("changed", 2, 2, [])}
    back = {tuple(r)[:2]: (r["added"], r["removed"]) for r in deliveries.compare_deliveries(b, a, ["no", "code"]).collect()}
    assert back == {k: v[1:3] for k, v in got.items()}


def test_subtotals(spark):
    rng = random.Random(4)
    rows = [(rng.choice(["UK", None]), rng.choice(["A", "B", None]), START + timedelta(days=rng.randint(0, 60)),
             rng.randint(1, 9), float(rng.randint(1, 99)), str(rng.randint(1, 40)), rng.randint(1, 9)) for _ in range(200)]
    df = spark.createDataFrame([*rows, ("UK", "A", None, 1, 1.0, "x", 1)],
                               "Country string, StockCode string, InvoiceDate timestamp_ntz, Quantity long, "
                               "TotalPrice double, InvoiceNo string, CustomerID long")
    want = defaultdict(list)
    for r in rows:
        values = {"Country": r[0], "StockCode": r[1], "month": f"{r[2]:%Y-%m}"}
        for mask in range(8):
            kept = [d for i, d in enumerate(values) if mask >> i & 1]
            want["+".join(kept) or "total", *(values[d] if d in kept else None for d in values)].append(r)
    got = {tuple(r)[:4]: tuple(r)[4:] for r in sales.sales_subtotals(df).collect()}
    assert got == {k: (sum(r[4] for r in v), sum(r[3] for r in v), len({r[5] for r in v}), len({r[6] for r in v}))
                   for k, v in want.items()}
