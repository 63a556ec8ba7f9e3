"""Raw CSV exports held as files: detect each file's encoding, split it into
records and type the standard columns; write the clean view back out as CSV.

Input is a binary-file table (``path``, ``modificationTime``, ``length``,
``content``), as ``spark.read.format("binaryFile").load(folder)`` produces or as
stored. Each file is decoded whole inside one task with ``mapInArrow``: files
are the unit of parallelism, so many files spread over the cluster while any
single task holds one file at a time. Typing and null handling then run as
built-in Spark expressions.
"""

from __future__ import annotations

import csv
import io
import logging
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

STANDARD_ORDER = ["InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate",
                  "UnitPrice", "CustomerID", "Country"]

# Whole-field tokens read as missing (the usual CSV null markers of data tools).
NULL_TOKENS = ["", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan", "#N/A",
               "#N/A N/A", "#NA", "<NA>", "None", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"]

# Encodings tried in order: UTF-8 (a leading byte-order mark removed), strict GBK,
# then Latin-1, which accepts any bytes.
ENCODINGS = ("utf-8", "gbk", "latin-1")

_RECORD_SCHEMA = pa.schema([
    ("source_path", pa.string()), ("line_no", pa.int64()), ("encoding", pa.string()),
    *[(c, pa.string()) for c in STANDARD_ORDER],
])
RECORD_DDL = ("source_path string, line_no bigint, encoding string, "
              + ", ".join(f"{c} string" for c in STANDARD_ORDER))


def detect_encoding(content: bytes, allowed: tuple[str, ...] = ENCODINGS) -> tuple[str | None, str | None]:
    """(encoding, text) of a file: the first allowed encoding that decodes it
    strictly, or (None, None)."""
    for enc in allowed:
        try:
            if enc == "utf-8":
                text = content.decode("utf-8")
                return "utf-8", text[1:] if text.startswith("\ufeff") else text
            return enc, content.decode(enc)
        except UnicodeDecodeError:
            continue
    return None, None


def _records(text: str, path: str):
    """Data records of a CSV text: header skipped, blank lines ignored, fields by
    position. Missing fields are null; values beyond the eighth field stop the job."""
    csv.field_size_limit(sys.maxsize)  # a field may be as long as its file
    reader = csv.reader(io.StringIO(text, newline=""), delimiter=",", quotechar='"',
                        doublequote=True, strict=False)
    header_seen = False
    for fields in reader:
        if not fields or fields == [""]:
            continue
        if not header_seen:
            header_seen = True
            continue
        if any(fields[8:]):
            raise ValueError(f"{path}, line {reader.line_num}: {len(fields)} fields where 8 are expected")
        yield (fields + [None] * 8)[:8]


def _decode_batches(batches: Iterator[pa.RecordBatch],
                    allowed: tuple[str, ...]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        paths = batch.column("path").to_pylist()
        contents = batch.column("content").to_pylist()
        for path, content in zip(paths, contents):
            enc, text = detect_encoding(content or b"", allowed)
            if enc is None:
                log.info("%s: not readable as any of %s; skipped", path, allowed)
                continue
            log.info("%s: read as %s", path, enc)
            cols: dict[str, list] = {k: [] for k in _RECORD_SCHEMA.names}
            for i, fields in enumerate(_records(text, path), start=1):
                cols["source_path"].append(path)
                cols["line_no"].append(i)
                cols["encoding"].append(enc)
                for name, value in zip(STANDARD_ORDER, fields):
                    cols[name].append(value)
            if cols["line_no"]:
                yield pa.RecordBatch.from_pydict(cols, schema=_RECORD_SCHEMA)


def _null_tokens(df: DataFrame) -> DataFrame:
    return df.withColumns({
        c: F.when(~F.col(c).isin(*NULL_TOKENS), F.col(c)) for c in STANDARD_ORDER})


def read_mixed_encoding_exports(files: DataFrame) -> DataFrame:
    """One text row per data line of every file, whatever its encoding.

    Columns are taken by position and named as the eight standard fields; the
    null tokens become null, other values stay exactly as written. The chosen
    encoding is kept per row; :func:`encoding_log` lists it per file.
    """
    recs = files.select("path", "content").mapInArrow(
        lambda it: _decode_batches(it, ENCODINGS), RECORD_DDL)
    return _null_tokens(recs)


def _encodings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
            yield pa.RecordBatch.from_pydict(
                {"source_path": [path], "encoding": [detect_encoding(content.as_py() or b"", ENCODINGS)[0]]})


def encoding_log(records: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """The encoding chosen for each file and its data lines, one row per file.

    Files without data lines leave no records; they are listed if ``files`` is given.
    """
    lines = records.select("source_path", "encoding", F.lit(1).alias("lines"))
    if files is not None:
        lines = lines.union(files.select("path", "content").mapInArrow(
            _encodings, "source_path string, encoding string").withColumn("lines", F.lit(0)))
    return lines.groupBy("source_path").agg(F.first("encoding").alias("encoding"), F.sum("lines").alias("lines"))


def read_csv_exports(files: DataFrame) -> DataFrame:
    """UTF-8 exports only (others skipped), with the standard column types:
    whole numbers for Quantity and CustomerID, a decimal number for UnitPrice,
    anything else null."""
    recs = _null_tokens(files.select("path", "content").mapInArrow(
        lambda it: _decode_batches(it, ("utf-8",)), RECORD_DDL))
    whole = r"^[+-]?\d+$"
    decimal = r"^[+-]?(\d+\.?\d*|\.\d+)$"
    return recs.select(
        "source_path", "line_no", "InvoiceNo", "StockCode", "Description",
        F.when(F.col("Quantity").rlike(whole), F.col("Quantity").try_cast("bigint")).alias("Quantity"),
        "InvoiceDate",
        F.when(F.col("UnitPrice").rlike(decimal), F.col("UnitPrice").try_cast("double"))
        .alias("UnitPrice"),
        F.when(F.col("CustomerID").rlike(whole), F.col("CustomerID").try_cast("bigint"))
        .alias("CustomerID"),
        "Country")


# CSV options that round-trip text exactly: double-quote quoting with doubled
# quotes, no white-space trimming, records may span lines.
_CSV_OPTIONS = {"header": "true", "sep": ",", "quote": '"', "escape": '"',
                "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
                "encoding": "UTF-8", "multiLine": "true"}


def write_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as a folder of UTF-8 CSV parts with a header row.

    Nulls are empty fields and empty strings are ``""``; timestamps are written
    ``yyyy-MM-dd HH:mm:ss``, with a fraction only when the value has one.
    """
    out = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if f.dataType.typeName() in ("timestamp_ntz", "timestamp"):
            text = c.cast("string")  # formatting functions would read it in the session's zone
            c = F.when(F.contains(text, F.lit(".")), F.rpad(text, 26, "0")).otherwise(text)
        out.append(c.alias(f.name))
    df.select(*out).write.mode("errorifexists").options(**_CSV_OPTIONS).csv(path)
    return path


def read_csv(spark, path: str, schema: str) -> DataFrame:
    """Read a CSV folder written by :func:`write_csv` back with ``schema``.

    An unquoted empty field is null and a quoted ``""`` is the empty string: the
    null marker is set to a character that never appears in a field, so only the
    parser's own empty-field rule produces nulls.
    """
    return spark.read.options(**_CSV_OPTIONS).option("nullValue", "\u0000").option(
        "timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]").schema(schema).csv(path)


#: Types of the standard fields that aren't text.
NUMBERS = {"Quantity": "bigint", "UnitPrice": "double", "CustomerID": "bigint"}


def read_csv_folder(spark, path: str, numbers: dict[str, str] | None = None) -> DataFrame:
    """A folder of UTF-8 CSV files as one table, one row per data line.

    Records may not span lines, so Spark can split a file of any size over many tasks.
    Column names come from the header. A file whose header differs stops the job, and so
    does a line with more or fewer fields, as none should vanish unseen.
    Null tokens become null, columns in ``numbers`` get the type given there (null where
    the text isn't such a number), and other text stays as written. A missing path fails.
    """
    reader = spark.read.options(**_CSV_OPTIONS | {"multiLine": "false"})
    header = reader.csv(path).schema
    rows = reader.options(enforceSchema="false", mode="FAILFAST", columnPruning="false").schema(header).csv(path)
    types = NUMBERS if numbers is None else numbers

    def read(name: str):
        text = F.col(f"`{name}`")
        known = F.when(~text.isin(*NULL_TOKENS), text)
        return (known.try_cast(types[name]) if name in types else known).alias(name)
    return rows.select(*[read(n) for n in header.names])
