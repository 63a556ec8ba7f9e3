from pyspark.sql import functions as F

from tillflow.operators import cleaning


def test_drop_by_text_prefix_keeps_null_and_other_case(spark):
    df = spark.createDataFrame([(None,), ("C1",), ("c1",)], "inv string")
    out = cleaning.drop_by_text(df, "inv", "startswith", "C")
    assert sorted(r["inv"] or "" for r in out.collect()) == ["", "c1"]


def test_drop_by_text_list_trims_items_not_values(spark):
    df = spark.createDataFrame([("POST",), ("POST ",), ("post",), ("M",), ("DOT",), (None,)], "s string")
    out = cleaning.drop_by_text(df, "s", "in_list", " POST, M ,DOT,, ")
    assert sorted(r["s"] or "-" for r in out.collect()) == ["-", "POST ", "post"]


def test_drop_by_range_text_values(spark):
    df = spark.createDataFrame([(None,), ("x",), ("1d",), ("0",), ("5",)], "v string")
    kept = [r["v"] for r in cleaning.drop_by_range(df, "v", "<=", 0).collect()]
    assert kept == [None, "x", "1d", "5"]
    assert [r["v"] for r in cleaning.drop_by_range(df, "v", "!=", 5).collect()] == ["5"]


def test_drop_by_range_double_keeps_nan_and_null(spark):
    df = spark.createDataFrame([(float("nan"),), (None,), (-1.0,), (0.0,), (2.0,)], "p double")
    kept = cleaning.drop_by_range(df, "p", "<=", 0).collect()
    assert len(kept) == 3


def test_coerce_numeric(spark):
    values = ["1,200", "￥10.5", "(5)", "1e3", "5-10", " 12 ", "NA", "£2.55", "GBP 2.55", None, "１２"]
    df = spark.createDataFrame([(v,) for v in values], "q string")
    got = [r["q"] for r in cleaning.coerce_numeric(df, ["q"]).collect()]
    assert got == [1200.0, 10.5, 5.0, 13.0, None, 12.0, None, 2.55, 2.55, None, 12.0]


def test_normalize_text_unicode_space(spark):
    df = spark.createDataFrame([("\t a　 b c ",), ("   ",), (None,)], "s string")
    out = cleaning.normalize_text(df, ["s"], "upper")
    assert [r["s"] for r in out.collect()] == ["A B C", "", None]
    again = cleaning.normalize_text(out, ["s"], "upper")
    assert again.collect() == out.collect()


def test_derive_column_division_by_zero(spark):
    df = spark.createDataFrame([(1.0, 0.0), (3.0, 2.0), (None, 1.0)], "a double, b double")
    out = cleaning.derive_column(df, "r", "a", "/", "b")
    assert [r["r"] for r in out.collect()] == [None, 1.5, None]


def test_cancellation_pairs_are_set_membership(spark):
    rows = [
        ("1", 7, "A", 2.0, 3),      # sale matched by the cancellation
        ("2", 7, "A", 2.0, 3),      # second matching sale, also removed
        ("C3", 7, "A", 2.0, -3),    # the cancellation
        ("C4", 8, "B", 1.0, -1),    # unmatched cancellation, removed
        ("5", 7, "A", 2.0, 4),      # other quantity, kept
        ("6", None, "A", 2.0, 3),   # null customer never matches
    ]
    df = spark.createDataFrame(rows, "InvoiceNo string, CustomerID long, StockCode string, UnitPrice double, Quantity long")
    out = cleaning.drop_cancellation_pairs(df)
    assert sorted(r["InvoiceNo"] for r in out.collect()) == ["5", "6"]


def test_drop_duplicates_idempotent(spark):
    df = spark.createDataFrame([(1, "x"), (1, "x"), (2, "y"), (None, None), (None, None)], "a long, b string")
    once = cleaning.drop_duplicates(df)
    assert once.count() == 3 and cleaning.drop_duplicates(once).count() == 3


def test_absent_column_leaves_table(spark):
    df = spark.createDataFrame([(1,)], "a long")
    assert cleaning.drop_by_range(df, "missing", ">", 5).collect() == df.collect()
    assert cleaning.drop_missing(df, ["missing"]).count() == 1


def test_keep_predicate_reaches_scan(spark, sf001):
    df = spark.read.parquet(f"{sf001}/invoice_lines.parquet")
    plan = cleaning.drop_by_range(df, "Quantity", "<=", 0)._jdf.queryExecution() \
        .executedPlan().toString()
    assert "PushedFilters" in plan and "Quantity" in plan.split("PushedFilters")[1][:200]


def test_white_space_is_collapsed_in_any_text(spark):
    texts = {"RED  BOWL": "RED BOWL", " a b ": "a b", "a\tb": "a b", "caf\u00e9\u00a0 \u3000x\u2009": "caf\u00e9 x", "a b": "a b", " ": "", "": ""}
    df = spark.createDataFrame([(t,) for t in [*texts, None]], "t string")
    got = cleaning.normalize_text(df.withColumn("u", F.col("t")), ["u"]).collect()
    assert {r["t"]: r["u"] for r in got} == {**texts, None: None}
