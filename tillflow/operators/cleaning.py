"""Cleaning tools: each takes a DataFrame and returns a DataFrame.

They are plain transformations, so a chain of them builds one lazy plan and
Catalyst pushes filters and projections through the whole chain. Only
``drop_duplicates`` and ``drop_cancellation_pairs`` need a shuffle.

A tool naming a column the table lacks logs a warning and returns the table
unchanged; an unknown operator is a caller's mistake and raises ``ValueError``.
"""

from __future__ import annotations

import logging
import operator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillflow.functions.expressions import (
    col_of, collapse_space, dirty_number, field_type, is_text_type, lenient_number,
    text_form,
)

log = logging.getLogger(__name__)

# Comparison operators of drop_by_range.
RANGE_OPS = {"<=": operator.le, "<": operator.lt, ">=": operator.ge, ">": operator.gt,
             "==": operator.eq, "!=": operator.ne}
# Arithmetic operators of derive_column.
ARITH_OPS = ("*", "+", "-", "/")
TEXT_MODES = ("equals", "contains", "startswith", "in_list")


def _missing(df: DataFrame, tool: str, *columns: str) -> bool:
    absent = [c for c in columns if c not in df.columns]
    if absent:
        log.warning("%s: column(s) %s not in the table; step skipped", tool, absent)
    return bool(absent)


def drop_duplicates(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Keep one of each set of rows equal in every column (or in ``subset``).

    Nulls equal nulls and NaN equals NaN, as in Spark's grouping. The aggregate
    combines map-side first, so a heavily repeated row costs one row per task in
    the shuffle.
    """
    return df.dropDuplicates(subset) if subset else df.dropDuplicates()


def drop_duplicates_by(df: DataFrame, by: list[str]) -> DataFrame:
    """As :func:`drop_duplicates` over whole rows, which end up partitioned and sorted by ``by``.

    For large tables that are joined or grouped by these columns next. A task sorts its
    rows once, for both, where hash tables of whole rows and another sort would need
    several times the memory and spill. Copies of one row aren't combined before the shuffle.
    """
    columns = by + [c for c in df.columns if c not in by]
    copies = Window.partitionBy(*map(col_of, columns)).orderBy(col_of(by[0]))
    return df.repartition(*map(col_of, by)).withColumn("__copy", F.row_number().over(copies)).where("__copy = 1").drop("__copy")


def drop_missing(df: DataFrame, columns: list[str]) -> DataFrame:
    """Drop rows where any listed column is null (or NaN); absent columns are ignored."""
    present = [c for c in columns if c in df.columns]
    if len(present) < len(columns):
        log.warning("drop_missing: ignoring absent column(s) %s",
                    [c for c in columns if c not in df.columns])
    for c in present:  # plain conditions, which a Parquet scan can use
        df = df.where(F.col(f"`{c}`").isNotNull())
        if isinstance(df.schema[c].dataType, (T.FloatType, T.DoubleType)):
            df = df.where(~F.isnan(F.col(f"`{c}`")))
    return df


def split_list(value: str | None) -> list[str]:
    """Items of a comma list, trimmed, blanks ignored: ' POST, M ,DOT,, ' -> POST, M, DOT."""
    if value is None:
        return []
    return [item.strip() for item in str(value).split(",") if item.strip()]


def text_match(c: Column, mode: str, value) -> Column:
    """Case-sensitive literal match on the text form of ``c``."""
    text = text_form(c)
    if mode == "equals":
        return text == F.lit(str(value))
    if mode == "contains":
        return text.contains(F.lit(str(value)))
    if mode == "startswith":
        return text.startswith(F.lit(str(value)))
    if mode == "in_list":
        items = value if isinstance(value, (list, tuple)) else split_list(value)
        return text.isin(*items) if items else F.lit(False)
    raise ValueError(f"unknown text mode {mode!r}; expected one of {TEXT_MODES}")


def drop_by_text(df: DataFrame, column: str, mode: str, value) -> DataFrame:
    """Drop rows whose text form matches; null values are kept."""
    if mode not in TEXT_MODES:
        raise ValueError(f"unknown text mode {mode!r}; expected one of {TEXT_MODES}")
    if _missing(df, "drop_by_text", column):
        return df
    c = col_of(column)
    return df.where(c.isNull() | ~text_match(c, mode, value))


def drop_by_range(df: DataFrame, column: str, op: str, threshold) -> DataFrame:
    """Drop rows whose numeric value compares true against ``threshold``.

    Null, NaN and non-numeric values are kept by ``<= < >= > ==``; with ``!=`` a
    row is kept only when its value equals the threshold. On a numeric column
    the predicate is written on the raw column so it reaches the Parquet scan.
    """
    if op not in RANGE_OPS:
        raise ValueError(f"unknown operator {op!r}; expected one of {list(RANGE_OPS)}")
    if _missing(df, "drop_by_range", column):
        return df
    thr = float(threshold)
    c = col_of(column)
    dtype = field_type(df, column)
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        if op == "!=":
            return df.where((c == thr) & ~F.isnan(c))
        return df.where(c.isNull() | F.isnan(c) | ~RANGE_OPS[op](c, thr))
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.DecimalType)):
        if op == "!=":
            return df.where(c == thr)
        return df.where(c.isNull() | ~RANGE_OPS[op](c, thr))
    n = lenient_number(c, dtype)
    if op == "!=":
        return df.where(n == thr)
    return df.where(n.isNull() | ~RANGE_OPS[op](n, thr))


def coerce_numeric(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Turn dirty number text into doubles; numeric columns are left alone.

    Defaults to ``Quantity`` and ``UnitPrice``.
    """
    columns = columns or ["Quantity", "UnitPrice"]
    present = [c for c in columns if c in df.columns]
    if len(present) < len(columns):
        log.warning("coerce_numeric: ignoring absent column(s) %s",
                    [c for c in columns if c not in df.columns])
    text_cols = [c for c in present if is_text_type(field_type(df, c))]
    if not text_cols:
        return df
    return df.withColumns({c: dirty_number(col_of(c)) for c in text_cols})


def normalize_text(df: DataFrame, columns: list[str] | None = None,
                   case: str | None = None) -> DataFrame:
    """Collapse white space runs to one space, trim, then optionally change case.

    Defaults to every text column; non-text columns are skipped. A blank value
    becomes the empty string and null stays null.
    """
    if case not in (None, "", "upper", "lower"):
        raise ValueError(f"unknown case {case!r}; expected 'upper' or 'lower'")
    if columns is None:
        columns = [f.name for f in df.schema.fields if is_text_type(f.dataType)]
    present = [c for c in columns if c in df.columns]
    if len(present) < len(columns):
        log.warning("normalize_text: ignoring absent column(s) %s",
                    [c for c in columns if c not in df.columns])
    text_cols = [c for c in present if is_text_type(field_type(df, c))]
    out = {}
    for c in text_cols:
        v = F.trim(collapse_space(col_of(c)))  # only plain spaces are left
        if case == "upper":
            v = F.upper(v)
        elif case == "lower":
            v = F.lower(v)
        out[c] = v
    return df.withColumns(out) if out else df


def derive_column(df: DataFrame, new_column: str, left: str, op: str, right: str) -> DataFrame:
    """Add or replace ``new_column`` = ``left op right`` on lenient numbers.

    A null or non-numeric operand gives null, and so does division by zero.
    """
    if op not in ARITH_OPS:
        raise ValueError(f"unknown operator {op!r}; expected one of {list(ARITH_OPS)}")
    if _missing(df, "derive_column", left, right):
        return df
    a = lenient_number(col_of(left), field_type(df, left))
    b = lenient_number(col_of(right), field_type(df, right))
    if op == "*":
        v = a * b
    elif op == "+":
        v = a + b
    elif op == "-":
        v = a - b
    else:
        v = F.when(b != 0, a / b)
    return df.withColumn(new_column, v.cast("double"))


def is_cancellation(invoice: Column, prefix: str = "C") -> Column:
    """True when the invoice number starts with ``prefix``; a null invoice is not one."""
    return F.coalesce(invoice.cast("string").startswith(prefix), F.lit(False))


def drop_cancellation_pairs(df: DataFrame, invoice_col: str = "InvoiceNo",
                            customer_col: str = "CustomerID", code_col: str = "StockCode",
                            price_col: str = "UnitPrice", qty_col: str = "Quantity",
                            prefix: str = "C", repeated: DataFrame | None = None) -> DataFrame:
    """Drop cancellations and every row they cancel.

    A row is cancelled when its customer, code and price equal a cancellation's and
    its quantity is minus that cancellation's quantity, whatever the dates. This is
    set membership: one cancellation removes all such rows. Null (and NaN) never
    matches. The cancellation keys are de-duplicated before the anti join, which
    AQE turns into a broadcast when the key set is small. When it is not, rows that
    are partitioned by customer, code and quantity already aren't shuffled again.
    ``repeated`` is the table before its repeats were dropped, if that has been done:
    the same cancellations are read from there without that work.
    """
    if not prefix:
        log.warning("drop_cancellation_pairs: blank prefix; step skipped")
        return df
    if _missing(df, "drop_cancellation_pairs", invoice_col, customer_col, code_col,
                price_col, qty_col):
        return df
    cancel = is_cancellation(col_of(invoice_col), prefix)
    price = col_of(price_col)
    price_key = F.when(~F.isnan(price), price) \
        if isinstance(field_type(df, price_col), (T.FloatType, T.DoubleType)) else price
    keys = (df if repeated is None else repeated).where(cancel).select(
        col_of(customer_col).alias("__c_customer"),
        col_of(code_col).alias("__c_code"),
        price_key.alias("__c_price"),
        (-col_of(qty_col)).alias("__c_qty"),
    ).dropna().distinct()
    kept = df.where(~cancel)
    cond = [
        kept[customer_col] == keys["__c_customer"],
        kept[code_col] == keys["__c_code"],
        kept[qty_col] == keys["__c_qty"],
        # Equal, but not a join key: Spark rewrites keys that are fractions, and would shuffle for it.
        (kept[price_col] <= keys["__c_price"]) & (kept[price_col] >= keys["__c_price"]),
    ]
    return kept.join(keys, cond, "left_anti")
