"""Incremental loading of export files into a de-duplicated target table, and an
RFM table kept current from it.

Lines are kept in buckets by customer, and those without one by invoice. A repeated
row, a cancellation and the sales it cancels fall into one bucket, so a load only
concerns the buckets of its own rows: these are written anew, all others keep their
files. State lies in a folder on shared storage:

- ``target/version=<id>/bucket=<n>`` - one row per distinct combination of the eight
  export columns, with first load time, first file and times seen;
- ``customers/version=<id>/bucket=<n>`` - what RFM needs of each customer's clean lines;
- ``files/version=<id>`` - the source files that a version merged;
- ``commits`` - an append-only table: which version holds which buckets.

A version counts from its commit row on. A run that stops before it is re-done by the
next run, so no file is counted twice and nothing has to be deleted. Merging is exact
because the per-row aggregates (min, min-by and count) are associative.
"""

from __future__ import annotations

import uuid
from collections import Counter

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions import dates
from tillflow.operators import rfm
from tillflow.plans import retail

KEYS = retail.EXPORT_COLUMNS
TARGET_COLUMNS = KEYS + ["first_loaded_at", "first_source_file", "times_seen"]
#: Buckets of customers; a load rewrites those that it touches.
BUCKETS = 64
#: Lines of a bucket that are merged together; larger buckets are split by invoice.
PART_LINES = 500_000

_PLACE = "version string, bucket int"
_TARGET = ("InvoiceNo string, StockCode string, Description string, Quantity long, InvoiceDate string, "
           "UnitPrice double, CustomerID long, Country string, first_loaded_at timestamp_ntz, "
           f"first_source_file string, times_seen long, {_PLACE}")
_CUSTOMERS = ("CustomerID long, Frequency long, Monetary double, month_first timestamp_ntz, "
              f"day_first timestamp_ntz, first_over_12 long, second_over_12 long, {_PLACE}")
_COMMITS = "dataset string, seq long, version string, buckets array<int>"


def _table(spark: SparkSession, schema: str, path: str) -> DataFrame:
    """An append-only table, without rows before the first write."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def committed(spark: SparkSession, state_dir: str, dataset: str = "target") -> dict[int, tuple[int, str]]:
    """For each bucket of a dataset the commit that wrote it last, and its version."""
    rows = _table(spark, _COMMITS, f"{state_dir}/commits").where(F.col("dataset") == dataset)
    latest = rows.select(F.struct("seq", "version").alias("at"), F.explode("buckets").alias("bucket")).groupBy(
        "bucket").agg(F.max("at").alias("at"))
    return {r["bucket"]: tuple(r["at"]) for r in latest.collect()}


def _commit(spark: SparkSession, state_dir: str, dataset: str, version: str, buckets: list[int]) -> None:
    last = _table(spark, _COMMITS, f"{state_dir}/commits").agg(F.max("seq")).first()[0]
    row = (dataset, 0 if last is None else last + 1, version, buckets)
    spark.createDataFrame([row], _COMMITS).coalesce(1).write.mode("append").parquet(f"{state_dir}/commits")


def _current(spark: SparkSession, state_dir: str, dataset: str, schema: str, held: dict[int, tuple[int, str]]) -> DataFrame:
    """The rows of some buckets, each from the version that holds it."""
    if not held:
        return spark.createDataFrame([], schema)
    base = f"{state_dir}/{dataset}"
    versions = sorted({v for _, v in held.values()})
    rows = spark.read.schema(schema).option("basePath", base).parquet(*[f"{base}/version={v}" for v in versions])
    return rows.where(F.concat_ws("/", "version", "bucket").isin([f"{v}/{b}" for b, (_, v) in held.items()]))


def _sizes(rows: DataFrame) -> Counter[int]:
    """The number of rows in each bucket."""
    return Counter({r["bucket"]: r["n"] for r in rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).collect()})


def _merged(loaded: DataFrame, old: DataFrame, sizes: Counter[int]) -> DataFrame:
    """Loaded and stored rows as one row per distinct line, ready to be written by bucket.

    Equal lines and a bucket's files come together in the same shuffle, the only one.
    """
    parts = F.array(*[F.lit(1 + sizes[b] // PART_LINES) for b in range(BUCKETS)])
    both = loaded.unionByName(old.drop("version")).withColumn("part", F.pmod(F.xxhash64("InvoiceNo"), parts[F.col("bucket")]))
    return (both.repartition("bucket", "part").groupBy("bucket", "part", *KEYS)
            .agg(F.min(F.struct("first_loaded_at", "first_source_file")).alias("first"), F.sum("times_seen").alias("times_seen"))
            .select(*KEYS, "first.*", "times_seen", "bucket"))


def _merge_pending(spark: SparkSession, lines: DataFrame, state_dir: str, until=None) -> None:
    """Merge every source file not merged yet (first ``loaded_at`` <= ``until`` if given)."""
    held = committed(spark, state_dir)
    files = lines.groupBy("source_file").agg(F.min("loaded_at").alias("first_loaded_at"))
    if until is not None:
        files = files.where(F.col("first_loaded_at") <= F.lit(str(until)).cast("timestamp_ntz"))
    commits = _table(spark, _COMMITS, f"{state_dir}/commits").where("dataset = 'target'")
    done = _table(spark, "source_file string, version string", f"{state_dir}/files").join(commits, "version", "left_semi")
    version = f"v{uuid.uuid4().hex}"
    pending = f"{state_dir}/files/version={version}"
    files.join(done, "source_file", "left_anti").select("source_file").write.parquet(pending)
    files = spark.read.schema("source_file string").parquet(pending)

    bucket = F.pmod(F.xxhash64(F.coalesce(F.col("CustomerID").cast("string"), "InvoiceNo")), F.lit(BUCKETS)).cast("int")
    loaded = lines.join(files, "source_file", "left_semi").select(
        *KEYS, F.col("loaded_at").alias("first_loaded_at"), F.col("source_file").alias("first_source_file"),
        F.lit(1).cast("long").alias("times_seen"), bucket.alias("bucket"))
    sizes = _sizes(loaded)
    if not sizes:
        return
    old = _current(spark, state_dir, "target", _TARGET, {b: v for b, v in held.items() if b in sizes})
    (_merged(loaded, old, sizes + _sizes(old))
     .write.partitionBy("bucket").parquet(f"{state_dir}/target/version={version}"))
    _commit(spark, state_dir, "target", version, list(sizes))


def _customer_totals(target: DataFrame) -> DataFrame:
    """Per customer of merged rows what RFM needs of the clean lines.

    How slash dates are read is voted over all customers, which a later load can change.
    So the latest date is kept for both orders, beside the customer's own votes.
    """
    clean = dict(retail.preset_stages(target.select(*KEYS), deduplicated=True)[:-1])["drop_by_range"]
    first, second = dates.over_12("InvoiceDate")
    clean = clean.withColumn("first", first).withColumn("second", second)
    # Each line twice, once for either order, so that one parser serves both.
    twice = clean.withColumn("by_day", F.explode(F.array(F.lit(False), F.lit(True))))
    parsed, by_day = dates.with_parsed_date(twice, F.col("InvoiceDate"), "at", F.col("by_day")), F.col("by_day")
    return parsed.groupBy("CustomerID").agg(
        F.countDistinct("InvoiceNo").alias("Frequency"),
        F.sum(F.when(~by_day, F.col("Quantity").cast("double") * F.col("UnitPrice"))).alias("Monetary"),
        F.max(F.when(~by_day, F.col("at"))).alias("month_first"), F.max(F.when(by_day, F.col("at"))).alias("day_first"),
        F.count_if(~by_day & F.col("first")).alias("first_over_12"),
        F.count_if(~by_day & F.col("second")).alias("second_over_12"))


def incremental_clean_merge(spark: SparkSession, lines: DataFrame, state_dir: str,
                            until=None) -> DataFrame:
    """Run (or resume) the merge and return the target table."""
    _merge_pending(spark, lines, state_dir, until)
    return _current(spark, state_dir, "target", _TARGET, committed(spark, state_dir)).select(*TARGET_COLUMNS)


def incremental_rfm(spark: SparkSession, lines: DataFrame, state_dir: str,
                    until=None) -> DataFrame:
    """Run (or resume) the merge, bring the stored customers up to date and return their RFM segments.

    Only customers in buckets that changed since their totals were stored are read again.
    The snapshot date and the means are taken over all customers' totals.
    """
    _merge_pending(spark, lines, state_dir, until)
    known = committed(spark, state_dir, "customers")
    stale = {b: at for b, at in committed(spark, state_dir).items() if b not in known or known[b] < at}
    if stale:
        version = f"v{uuid.uuid4().hex}"
        bucket = F.pmod(F.xxhash64(F.col("CustomerID").cast("string")), F.lit(BUCKETS)).cast("int")
        totals = _customer_totals(_current(spark, state_dir, "target", _TARGET, stale))
        (totals.withColumn("bucket", bucket).hint("rebalance", "bucket")
         .write.partitionBy("bucket").parquet(f"{state_dir}/customers/version={version}"))
        _commit(spark, state_dir, "customers", version, list(stale))
    totals = _current(spark, state_dir, "customers", _CUSTOMERS, committed(spark, state_dir, "customers"))
    day_first = totals.agg(F.sum("first_over_12") > F.sum("second_over_12")).scalar()
    last = F.when(day_first, F.col("day_first")).otherwise(F.col("month_first"))
    return rfm.rfm_segments(rfm.rfm_scores(rfm.metrics_of_totals(
        totals.select("CustomerID", last.alias("last"), "Frequency", "Monetary"))))
