"""Date rules: turn mixed date text, compact numbers, Unix times and day serials
into ``timestamp_ntz`` values with built-in Spark expressions.

A value is trimmed, blank counts as missing, and the first rule that yields a
valid date wins:

1. a whole number of 4, 6, 8, 10, 12 or 14 digits whose first four are 1678-2261
   reads as ``yyyy[MM[dd[HH[mm[ss]]]]]``;
2. a number whose absolute value lies in [1e8, 1e11), [1e11, 1e14), [1e14, 1e17)
   or [1e17, 1e20) is Unix seconds, milli-, micro- or nanoseconds;
3. a number in [0, 2958466) counts days since 1899-12-30, the fraction giving
   the time of day;
4. text starting with four digits and ``-``, ``/`` or ``.`` is year, month, day
   and an optional time;
5. text ``a/b/yyyy``, ``a-b-yyyy`` or ``a.b.yyyy`` with an optional time is month
   first unless the column votes day first; a value valid only in the other
   order is read in that order.

Times keep microseconds; finer digits are truncated. Numbers go through
``decimal(38,9)`` so nanosecond epochs keep their precision.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillflow.functions.expressions import unicode_trim

NUMBER_TEXT = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"

# Optional time of day after a date: separator, H:MM, optional :SS, optional
# fraction, optional AM/PM marker.
_TIME = r"(?:[ T]+(\d{1,2}):(\d{2})(?::(\d{2})(?:[.,](\d{1,9}))?)?)?(\s+[AaPp][Mm])?$"
# Values that vote on the day/month order: a/b/yyyy or a-b-yyyy, dotted dates excluded.
VOTING = r"^(\d{1,2})[/-](\d{1,2})[/-]\d{4}(\D|$)"

# One pattern for both text shapes: three date parts, then the optional time.
_TEXT_DATE = r"^(\d{1,4})[-/.](\d{1,2})[-/.](\d{1,4})" + _TIME

_UNIX_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
_SERIAL_EPOCH = "TIMESTAMP_NTZ'1899-12-30 00:00:00'"
_COMPACT_WIDTHS = (4, 6, 8, 10, 12, 14)
# Unix units by magnitude: (lower bound, upper bound, microseconds per unit, rule name).
_UNIX_UNITS = (
    ("100000000", "100000000000", "1000000", "unix_s"),
    ("100000000000", "100000000000000", "1000", "unix_ms"),
    ("100000000000000", "100000000000000000", "1", "unix_us"),
    ("100000000000000000", "100000000000000000000", "0.001", "unix_ns"),
)
_SERIAL_LIMIT = 2958466
_P = "__tf_date_"   # prefix of the helper columns, dropped before returning


def _c(name: str) -> Column:
    return F.col(_P + name)


def _add_micros(origin: str, micros: Column) -> Column:
    return F.timestamp_add("MICROSECOND", micros, F.expr(origin))


def _make(year, month, day, hour, minute, second, micro) -> Column:
    """A timestamp from parts, null when any part is out of range."""
    seconds = F.concat(second.cast("string"), F.lit("."),
                       F.lpad(micro.cast("string"), 6, "0")).cast("decimal(16,6)")
    ok = (hour < 24) & (minute < 60) & (second < 60)
    return F.when(ok, F.try_make_timestamp_ntz(year, month, day, hour, minute, seconds))


def _stage_parts(df: DataFrame, value: Column) -> DataFrame:
    """Helper columns: the trimmed text, its number value and its date tokens.

    One ``rlike`` validates the text shape and one ``split`` cuts it into parts, so
    the later rules only read plain columns.
    """
    df = df.withColumn(_P + "t", unicode_trim(value.cast("string")))
    t = _c("t")
    is_number = t.rlike(NUMBER_TEXT)
    return df.withColumns({
        _P + "lng": F.when(is_number, t.try_cast("bigint")),
        _P + "num": F.when(is_number & t.try_cast("bigint").isNull(), t.try_cast("decimal(38,9)")),
        _P + "days": F.when(is_number & t.try_cast("bigint").isNull(), t.try_cast("decimal(24,16)")),
        _P + "isnum": is_number,
        _P + "ok": ~is_number & t.rlike(_TEXT_DATE),
        _P + "tok": F.when(~is_number, F.split(t, r"[-/.:,T\s]+")),
    })


def _numeric_rules() -> tuple[Column, Column]:
    """Rules 1 to 3 on the staged number: (timestamp, rule name).

    Whole numbers that fit a long use exact long arithmetic; other numbers
    (fractions, exponents, very large values) use ``decimal(38,9)``.
    """
    lng, num = _c("lng"), _c("num")
    whole = _c("whole")
    width = F.length(whole)
    year4 = F.substring(whole, 1, 4).try_cast("int")
    compact_ok = whole.isNotNull() & width.isin(*_COMPACT_WIDTHS) & year4.between(1678, 2261)

    def part(pos: int, default: int) -> Column:
        return F.when(width >= pos + 1, F.substring(whole, pos, 2).try_cast("int")) \
            .otherwise(F.lit(default))

    compact = F.when(compact_ok, _make(year4, part(5, 1), part(7, 1), part(9, 0),
                                       part(11, 0), part(13, 0), F.lit(0)))

    magnitude = F.abs(F.coalesce(lng.cast("double"), num.cast("double")))
    unix = None
    unix_rule = None
    for low, high, scale, name in _UNIX_UNITS:
        cond = (magnitude >= float(low)) & (magnitude < float(high))
        if scale == "0.001":
            from_long = F.expr(f"`{_P}lng` div 1000")
        else:
            from_long = lng * int(scale)
        micros = F.coalesce(from_long,
                            (num * F.lit(scale).cast("decimal(20,3)")).cast("long"))
        value = _add_micros(_UNIX_EPOCH, micros)
        unix = F.when(cond, value) if unix is None else unix.when(cond, value)
        unix_rule = F.when(cond, F.lit(name)) if unix_rule is None else unix_rule.when(cond, F.lit(name))

    # A day holds 86.4 billion microseconds, so nine decimals of a day aren't enough.
    serial_micros = F.coalesce(lng * 86400000000, (_c("days") * F.lit(86400000000)).cast("long"))
    serial = F.when((magnitude < _SERIAL_LIMIT) & (F.coalesce(lng.cast("double"), num.cast("double")) >= 0),
                    _add_micros(_SERIAL_EPOCH, serial_micros))
    parsed = F.coalesce(compact, unix, serial)
    rule = (F.when(compact.isNotNull(), F.lit("compact"))
            .when(unix.isNotNull(), unix_rule)
            .when(serial.isNotNull(), F.lit("serial")))
    return parsed, rule


def _stage_numbers(df: DataFrame) -> DataFrame:
    """Second stage: the whole-number digits and the date and clock parts."""
    tok = _c("tok")
    last = F.element_at(tok, -1)
    marker = F.when(_c("ok") & last.rlike("^[AaPp][Mm]$"), F.upper(last))
    n_clock = F.size(tok) - 3 - F.when(marker.isNotNull(), 1).otherwise(0)

    def clock(i: int) -> Column:
        return F.when(_c("ok") & (n_clock > i), F.get(tok, 3 + i))

    hour = F.coalesce(clock(0).cast("int"), F.lit(0))
    hour24 = (F.when(marker.isNull(), hour)
              .when((marker == "PM") & (hour >= 1) & (hour < 12), hour + 12)
              .when((marker == "AM") & (hour == 12), F.lit(0))
              .when((hour >= 1) & (hour <= 12), hour)
              .otherwise(F.lit(99)))
    p1 = F.when(_c("ok"), F.get(tok, 0))
    p3 = F.when(_c("ok"), F.get(tok, 2))
    return df.withColumns({
        _P + "whole": F.coalesce(
            _c("lng").cast("string"),
            F.when(_c("num") == F.round(_c("num"), 0),
                   F.round(_c("num"), 0).cast("decimal(38,0)").cast("string"))),
        _P + "h": hour24,
        _P + "m": F.coalesce(clock(1).cast("int"), F.lit(0)),
        _P + "s": F.coalesce(clock(2).cast("int"), F.lit(0)),
        _P + "us": F.coalesce(F.rpad(F.substring(clock(3), 1, 6), 6, "0").cast("int"), F.lit(0)),
        _P + "a": p1.cast("int"),
        _P + "b": F.when(_c("ok"), F.get(tok, 1)).cast("int"),
        _P + "y": p3.cast("int"),
        _P + "yf": F.length(p1) == 4,
        _P + "yl": (F.length(p3) == 4) & (F.length(p1) <= 2),
    })


def _text_rules(dayfirst: Column) -> Column:
    """Rules 4 and 5 on the staged parts."""
    clock = (_c("h"), _c("m"), _c("s"), _c("us"))
    year_first = _make(_c("a"), _c("b"), _c("y"), *clock)
    month_first = _make(_c("y"), _c("a"), _c("b"), *clock)
    day_first = _make(_c("y"), _c("b"), _c("a"), *clock)
    preferred = F.when(dayfirst, day_first).otherwise(month_first)
    other = F.when(dayfirst, month_first).otherwise(day_first)
    return (F.when(~_c("ok"), F.lit(None).cast("timestamp_ntz"))
            .when(_c("yf"), year_first)
            .when(_c("yl"), F.coalesce(preferred, other)))


def _drop_helpers(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith(_P)])


def with_parsed_date(df: DataFrame, value: Column, target: str,
                     dayfirst: Column | bool = False) -> DataFrame:
    """Add ``target``: the timestamp of ``value`` by the five rules, else null.

    ``dayfirst`` may be a literal or a column, such as the column vote brought in
    as a scalar subquery (see :func:`dayfirst_of`).
    """
    if isinstance(dayfirst, bool):
        dayfirst = F.lit(dayfirst)
    # The vote is bound to one column so a scalar subquery behind it runs once.
    staged = _stage_numbers(_stage_parts(df, value).withColumn(_P + "dayfirst", dayfirst))
    numeric, _ = _numeric_rules()
    parsed = F.when(_c("isnum"), numeric).otherwise(_text_rules(_c("dayfirst")))
    return _barrier(staged, parsed, target)


def _barrier(staged: DataFrame, parsed: Column, target: str) -> DataFrame:
    """Emit ``parsed`` as ``target`` through a one-element ``explode``.

    The parse is a large expression. Without this, the optimizer would copy it into
    every later filter, grouping key or projection that reads ``target`` (pushing
    predicates through projections inlines aliases), evaluating it several times
    per row and producing generated code too large to compile. A generator output
    is an attribute the optimizer cannot inline, so the parse runs once per row.
    """
    keep = [F.col(f"`{c}`") for c in staged.columns if not c.startswith(_P) and c != target]
    return staged.select(*keep, F.explode(F.array(parsed)).alias(target))


def with_numeric_date(df: DataFrame, value: Column, target: str, rule: str) -> DataFrame:
    """Add ``target`` and ``rule``: rules 1 to 3 on number values, else null."""
    staged = _stage_numbers(_stage_parts(df, value))
    parsed, rule_name = _numeric_rules()
    return _drop_helpers(staged.withColumns({
        target: F.when(_c("isnum"), parsed),
        rule: F.when(_c("isnum"), rule_name),
    }))


def is_supplied(value: Column) -> Column:
    """True for a value that is neither null nor blank after trimming."""
    return F.coalesce(unicode_trim(value.cast("string")) != "", F.lit(False))


def over_12(column: str) -> tuple[Column, Column]:
    """Whether the first and the second part of a slash or dash date are above 12."""
    text = unicode_trim(F.col(column).cast("string"))
    parts = [F.regexp_extract(text, VOTING, i) for i in (1, 2)]
    return tuple(F.coalesce(F.when(p != "", p.cast("int")) > 12, F.lit(False)) for p in parts)


def dayfirst_votes(df: DataFrame, column: str) -> DataFrame:
    """One row: ``first_over_12``, ``second_over_12`` and ``day_first``.

    Only values shaped ``a/b/yyyy`` or ``a-b-yyyy`` vote. Day first wins only when
    more values have a first part above 12 than a second part above 12.
    """
    first, second = over_12(column)
    votes = df.agg(F.count_if(first).alias("first_over_12"), F.count_if(second).alias("second_over_12"))
    return votes.withColumn("day_first", F.col("first_over_12") > F.col("second_over_12"))


def dayfirst_of(df: DataFrame, column: str) -> Column:
    """The column vote as a scalar subquery, evaluated once per query."""
    return dayfirst_votes(df, column).select("day_first").scalar()


def shared_with_vote(df: DataFrame) -> DataFrame:
    """The same rows, through a generator at which later filters and projections stop.

    :func:`convert_date` reads a table twice, for the vote and for the dates. Spark runs
    the shuffles behind it once for both while the two plans are alike. A later filter,
    pushed below a de-duplication for the dates only, would make them differ. Tables
    that come straight from files are better off without this.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(f"`{c}`") for c in df.columns]))))


def convert_date(df: DataFrame, column: str = "InvoiceDate",
                 dayfirst: bool | None = None) -> DataFrame:
    """Replace ``column`` by its parsed timestamp; failures become null.

    A timestamp column is left alone. With ``dayfirst=None`` the whole column
    votes on the order of slash dates.
    """
    if column not in df.columns:
        return df
    dtype = df.schema[column].dataType
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType, T.DateType)):
        return df.withColumn(column, F.col(column).cast("timestamp_ntz")) \
            if not isinstance(dtype, T.TimestampNTZType) else df
    vote = F.lit(bool(dayfirst)) if dayfirst is not None else dayfirst_of(df, column)
    tmp = "__tf_parsed_value"
    out = with_parsed_date(df, F.col(column), tmp, vote)
    return out.withColumn(column, F.col(tmp)).drop(tmp)
