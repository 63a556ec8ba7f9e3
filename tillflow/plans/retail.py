"""The retail cleaning preset and the standard clean transaction view.

The preset runs, in order: drop repeated rows (over the eight export columns),
drop rows missing a key field, drop cancellations and the lines they cancel,
drop non-positive quantities and prices, parse the invoice dates (the day/month
order voted over the column after the filters), derive ``TotalPrice``. It is one
lazy plan that shuffles the lines once, for the de-duplication and the cancellations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions import dates
from tillflow.operators import cleaning

EXPORT_COLUMNS = ["InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate",
                  "UnitPrice", "CustomerID", "Country"]
CLEAN_COLUMNS = EXPORT_COLUMNS + ["TotalPrice"]
KEY_FIELDS = ["CustomerID", "InvoiceNo", "InvoiceDate", "Quantity", "UnitPrice"]
# What a cancellation shares with the lines it cancels, apart from the price and the quantity's sign.
CANCELLED_BY = ["CustomerID", "StockCode", "Quantity"]

# The preset as named steps: (tool, arguments).
RETAIL_PRESET = [
    ("drop_duplicates", {}),
    ("drop_missing", {"columns": KEY_FIELDS}),
    ("drop_cancellation_pairs", {}),
    ("drop_by_range", {"column": "Quantity", "op": "<=", "threshold": 0}),
    ("drop_by_range", {"column": "UnitPrice", "op": "<=", "threshold": 0}),
    ("convert_date", {"column": "InvoiceDate"}),
]


def require_columns(df: DataFrame, columns: list[str]) -> None:
    absent = [c for c in columns if c not in df.columns]
    if absent:
        raise ValueError(f"input lacks required column(s): {absent}")


def preset_stages(raw: DataFrame, deduplicated: bool = False) -> list[tuple[str, DataFrame]]:
    """The table after each preset step, as lazy DataFrames sharing one lineage.

    With ``deduplicated=True`` the input already holds each distinct row once and
    the first step is skipped.
    """
    require_columns(raw, EXPORT_COLUMNS)
    df = lines = raw.select(*EXPORT_COLUMNS)
    stages = []
    if not deduplicated:
        # Repeats, cancellations and what they cancel meet in one task by these columns.
        df = cleaning.drop_duplicates_by(df, CANCELLED_BY)
        stages.append(("drop_duplicates", df))
    df = cleaning.drop_missing(df, KEY_FIELDS)
    stages.append(("drop_missing", df))
    df = cleaning.drop_cancellation_pairs(df, repeated=cleaning.drop_missing(lines, KEY_FIELDS))
    stages.append(("drop_cancellation_pairs", df))
    df = cleaning.drop_by_range(df, "Quantity", "<=", 0)
    stages.append(("drop_by_range", df))
    df = cleaning.drop_by_range(df, "UnitPrice", "<=", 0)
    stages.append(("drop_by_range", df))
    df = dates.convert_date(dates.shared_with_vote(df), "InvoiceDate")
    stages.append(("convert_date", df))
    return stages


def clean_invoice_lines(raw: DataFrame, deduplicated: bool = False) -> DataFrame:
    """The clean transaction view: one row per surviving invoice line, text kept
    as given, ``InvoiceDate`` a timestamp (null when unparseable) and
    ``TotalPrice = Quantity * UnitPrice``.
    """
    df = preset_stages(raw, deduplicated)[-1][1]
    return df.select(
        *EXPORT_COLUMNS,
        (F.col("Quantity").cast("double") * F.col("UnitPrice")).alias("TotalPrice"),
    )


def cleaning_audit(raw: DataFrame) -> DataFrame:
    """Rows before, after and removed by each step of the preset.

    One pass: after the de-duplication every row gets a flag per later step
    (key fields present, not cancelled, positive quantity, positive price), and a
    single aggregate counts the rows passing each prefix of the steps. Date
    parsing removes no rows, so its count equals the previous one. The raw row
    count is a scalar subquery over the scan.
    """
    require_columns(raw, EXPORT_COLUMNS)
    raw_rows = raw.agg(F.count(F.lit(1))).scalar()
    lines = raw.select(*EXPORT_COLUMNS)
    present_cond = F.lit(True)
    for c in KEY_FIELDS:
        present_cond = present_cond & F.col(c).isNotNull()
    present_cond = present_cond & ~F.isnan("UnitPrice")
    # As in the preset, one shuffle serves the repeats and the cancellations.
    flagged = cleaning.drop_duplicates_by(lines, CANCELLED_BY).withColumn("__present", present_cond)
    keys = lines.where(present_cond & cleaning.is_cancellation(F.col("InvoiceNo"))).select(
        F.col("CustomerID").alias("__c_customer"), F.col("StockCode").alias("__c_code"),
        F.col("UnitPrice").alias("__c_price"), (-F.col("Quantity")).alias("__c_qty"),
    ).dropna().distinct().withColumn("__matched", F.lit(True))
    cond = [flagged["CustomerID"] == keys["__c_customer"], flagged["StockCode"] == keys["__c_code"],
            flagged["Quantity"] == keys["__c_qty"],
            (flagged["UnitPrice"] <= keys["__c_price"]) & (flagged["UnitPrice"] >= keys["__c_price"])]
    joined = flagged.join(keys, cond, "left")
    kept = ~cleaning.is_cancellation(F.col("InvoiceNo")) & F.col("__matched").isNull()
    s2 = F.col("__present")
    s3 = s2 & kept
    s4 = s3 & (F.col("Quantity") > 0)
    s5 = s4 & (F.col("UnitPrice") > 0)
    counts = joined.agg(F.count(F.lit(1)).alias("c1"), F.count_if(s2).alias("c2"),
                        F.count_if(s3).alias("c3"), F.count_if(s4).alias("c4"),
                        F.count_if(s5).alias("c5"))
    steps = [("drop_duplicates", raw_rows, F.col("c1")), ("drop_missing", F.col("c1"), F.col("c2")),
             ("drop_cancellation_pairs", F.col("c2"), F.col("c3")),
             ("drop_by_range", F.col("c3"), F.col("c4")), ("drop_by_range", F.col("c4"), F.col("c5")),
             ("convert_date", F.col("c5"), F.col("c5"))]
    rows = F.array(*[F.struct(F.lit(i).alias("step"), F.lit(name).alias("tool"),
                              before.cast("long").alias("rows_before"),
                              after.cast("long").alias("rows_after"))
                     for i, (name, before, after) in enumerate(steps, start=1)])
    return counts.select(F.inline(rows)).select(
        F.col("step").cast("int"), "tool", "rows_before", "rows_after",
        (F.col("rows_before") - F.col("rows_after")).alias("rows_removed"))
