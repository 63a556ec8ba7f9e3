"""Column expressions shared by the cleaning, mapping and analysis operators.

Everything here returns a ``pyspark.sql.Column`` built from built-in functions, so
it stays inside whole-stage code generation and never calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A plain decimal literal with optional sign, fraction and exponent, surrounded by
# optional white space. Text in any other shape is not a number.
NUMERIC_LITERAL = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"

# The characters Python counts as white space (str.isspace): ASCII controls
# tab to carriage return, the file/group/record/unit separators, space, U+0085,
# U+00A0, U+1680, U+2000 to U+200A, U+2028, U+2029, U+202F, U+205F and U+3000.
WHITE_SPACE = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
               + "".join(chr(c) for c in range(0x2000, 0x200B))
               + "\u2028\u2029\u202f\u205f\u3000")
# A run of such characters, as a Java regular expression class.
WHITE_SPACE_RUN = "[" + "".join("\\x{%x}" % ord(ch) for ch in WHITE_SPACE) + "]+"

# Full-width digits and their ASCII counterparts, in order 0 to 9.
FULLWIDTH_DIGITS = "０１２３４５６７８９"
ASCII_DIGITS = "0123456789"

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                 T.DoubleType, T.DecimalType)


def col_of(name: str) -> Column:
    """Reference a column by its exact name, dots and spaces included."""
    return F.col("`" + name.replace("`", "``") + "`")


def field_type(df: DataFrame, name: str) -> T.DataType | None:
    """Type of the column called ``name``, or None when the table lacks it."""
    for field in df.schema.fields:
        if field.name == name:
            return field.dataType
    return None


def is_numeric_type(dtype: T.DataType | None) -> bool:
    return isinstance(dtype, NUMERIC_TYPES)


def is_text_type(dtype: T.DataType | None) -> bool:
    return isinstance(dtype, (T.StringType, T.VarcharType, T.CharType))


def unicode_trim(c: Column) -> Column:
    """Strip leading and trailing white space, Unicode spaces included."""
    return F.btrim(c, F.lit(WHITE_SPACE))


def collapse_space(c: Column) -> Column:
    """Turn every run of white space into one ASCII space.

    Text of printable ASCII characters with single spaces only, as most is, stays as it
    is. Finding that out costs far less than replacing each of its spaces by itself.
    """
    return F.when(c.contains("  ") | c.rlike("[^ -~]"), F.regexp_replace(c, WHITE_SPACE_RUN, " ")).otherwise(c)


def lenient_number(c: Column, dtype: T.DataType | None) -> Column:
    """Read a value as a double, giving null where it is not a number.

    Text must be a plain numeric literal (``1,200`` or ``£2.55`` are not); floating
    NaN becomes null; other numeric types are cast as they are.
    """
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        d = c.cast("double")
        return F.when(F.isnan(d), F.lit(None).cast("double")).otherwise(d)
    if is_numeric_type(dtype):
        return c.cast("double")
    if isinstance(dtype, T.BooleanType):
        return c.cast("int").cast("double")
    text = c.cast("string")
    return F.when(text.rlike(NUMERIC_LITERAL), F.trim(text).try_cast("double"))


def text_form(c: Column) -> Column:
    """The text form of a value, used by the text filters."""
    return c.cast("string")


def dirty_number(c: Column) -> Column:
    """Read number text carrying currency signs, separators and other marks.

    Full-width digits become ASCII digits, then every character other than a
    digit, ``.`` or ``-`` is removed and the rest must be a decimal number.
    ``1,200`` is 1200, ``(5)`` is 5, ``1e3`` is 13 and ``5-10`` is null.
    """
    kept = F.regexp_replace(F.translate(c.cast("string"), FULLWIDTH_DIGITS, ASCII_DIGITS),
                            r"[^0-9.\-]", "")
    return F.when(kept.rlike(r"^-?(\d+\.?\d*|\.\d+)$"), kept.try_cast("double"))
