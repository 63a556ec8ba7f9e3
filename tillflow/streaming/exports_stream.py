"""Structured Streaming over landing export files: de-duplicated lines, monthly
sales and weekday-hour order counts kept current as files arrive, late rows
included.

The stream is read with ``spark.readStream`` from a landing folder of Parquet
export files, which may land in any order. Each micro-batch goes through ``foreachBatch``:

1. the batch's rows are reduced to one row per distinct combination of the
   eight export columns, keeping the earliest ``(loaded_at, source_file)``;
2. rows already in the sink (committed by earlier batches) are left out, by comparing
   the batch with the stored rows of its own invoices, so a row re-sent in a later file is not counted again; one that was loaded earlier than
   the sink's is added, and readers take the earliest, so results don't depend on
   how files fall into batches;
3. the rows, and the sales of the valid new ones by day, hour and invoice, are written to
   a fresh folder for the batch; readers sum these by month, or count their invoices;
4. a commit row ``(batch_id, folder)`` is appended to the sink's commit table.

Readers only see folders named in the commit table. A batch replayed after a
restart finds its commit row and is skipped, and a batch that failed before its
commit is re-done into a new folder, so the sink is exactly-once without ever
deleting output. The source position itself is restored from the streaming
checkpoint.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions import dates
from tillflow.operators.cleaning import is_cancellation

KEYS = ["InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice",
        "CustomerID", "Country"]
LINE_COLUMNS = KEYS + ["source_file", "loaded_at"]
_COMMITS = "_batch_commits"


class CommittedSink:
    """A folder of per-batch outputs plus an append-only table of commits."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _commits(self) -> DataFrame | None:
        try:
            return self.spark.read.schema("batch_id long, folder string") \
                .parquet(f"{self.path}/{_COMMITS}")
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return None
            raise

    def committed(self, batch_id: int) -> bool:
        c = self._commits()
        return c is not None and c.where(F.col("batch_id") == batch_id).limit(1).count() > 0

    def folders(self) -> list[str]:
        """Committed batch folders (one per micro-batch; a bounded, small list)."""
        c = self._commits()
        if c is None:
            return []
        return [r["folder"] for r in c.select("folder").distinct().collect()]

    def read(self, dataset: str, schema: str) -> DataFrame:
        paths = [f"{f}/{dataset}" for f in self.folders()]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def new_folder(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id}/{uuid.uuid4().hex}"

    def commit(self, batch_id: int, folder: str) -> None:
        self.spark.createDataFrame([(batch_id, folder)], "batch_id long, folder string") \
            .write.mode("append").parquet(f"{self.path}/{_COMMITS}")


LINES_DDL = ("InvoiceNo string, StockCode string, Description string, Quantity bigint, "
             "InvoiceDate string, UnitPrice double, CustomerID bigint, Country string, "
             "source_file string, loaded_at timestamp_ntz")
ORDERS_DDL = "day date, hour int, InvoiceNo string, sales double, lines bigint"


def first_rows(batch: DataFrame) -> DataFrame:
    """One row per distinct export row of a batch, with its earliest load."""
    return batch.groupBy(*KEYS).agg(
        F.min(F.struct("loaded_at", "source_file")).alias("__first")
    ).select(*KEYS, F.col("__first.source_file").alias("source_file"),
             F.col("__first.loaded_at").alias("loaded_at"))


def _of_invoices(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """The stored rows of the invoices in a batch; no others can equal its rows.

    The invoice numbers of one batch go to every task, so the rest of the sink is read
    but never shuffled, however large it has grown.
    """
    invoices = batch.select(F.col("InvoiceNo").alias("__invoice")).distinct()
    return stored.join(F.broadcast(invoices), F.col("InvoiceNo").eqNullSafe(F.col("__invoice")), "left_semi")


def valid_sales_rows(lines: DataFrame) -> DataFrame:
    """Rows that count as sales, with ``ts`` parsed month-first: not a
    cancellation, positive quantity, positive non-NaN price, parseable date."""
    kept = lines.where(~is_cancellation(F.col("InvoiceNo")) & (F.col("Quantity") > 0)
                       & (F.col("UnitPrice") > 0) & ~F.isnan("UnitPrice"))
    parsed = dates.with_parsed_date(kept, F.col("InvoiceDate"), "ts", False)
    return parsed.where(F.col("ts").isNotNull())


def process_batch(sink: CommittedSink, batch: DataFrame, batch_id: int) -> None:
    """The ``foreachBatch`` body: exactly-once update of the two datasets."""
    if sink.committed(batch_id):
        return
    spark, load, arrived = sink.spark, F.struct("loaded_at", "source_file"), F.col("arrived")
    stored = _of_invoices(sink.read("lines", LINES_DDL), batch)
    # Stored rows join the batch's own grouping, so its lines are shuffled once. Lines that
    # go by invoice keep their order, in which they compress better than sorted and scattered.
    both = batch.select(*LINE_COLUMNS, F.lit(True).alias("arrived")).unionByName(
        stored.select(*LINE_COLUMNS, F.lit(False).alias("arrived"))).repartition("InvoiceNo")
    loads = both.groupBy(*KEYS).agg(F.min(F.when(arrived, load)).alias("first"), F.min(F.when(~arrived, load)).alias("seen"))
    new_lines = (loads.where(F.col("first").isNotNull() & (F.col("seen").isNull() | (F.col("first") < F.col("seen"))))
                 .select(*KEYS, "first.source_file", "first.loaded_at", F.col("seen").isNull().alias("is_new")))
    folder = sink.new_folder(batch_id)
    new_lines.write.mode("errorifexists").parquet(f"{folder}/lines")
    written = spark.read.schema(f"{LINES_DDL}, is_new boolean").parquet(f"{folder}/lines")
    ts = F.col("ts")
    (valid_sales_rows(written.where("is_new")).groupBy(F.to_date(ts).alias("day"), F.hour(ts).alias("hour"), "InvoiceNo")
     .agg(F.sum(F.col("Quantity") * F.col("UnitPrice")).alias("sales"), F.count(F.lit(1)).alias("lines"))
     .write.mode("errorifexists").parquet(f"{folder}/orders"))
    sink.commit(batch_id, folder)


def run_export_stream(spark: SparkSession, landing_dir: str, sink_dir: str,
                      checkpoint_dir: str, max_files_per_trigger: int = 4) -> CommittedSink:
    """Process every file now in ``landing_dir`` (resuming from the checkpoint)
    and return the sink. Uses ``trigger(availableNow=True)``, so it can run as a
    scheduled job or, with another trigger, continuously."""
    sink = CommittedSink(spark, sink_dir)
    stream = spark.readStream.schema(LINES_DDL) \
        .option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing_dir)
    query = (stream.writeStream
             .foreachBatch(lambda df, batch_id: process_batch(sink, df, batch_id))
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return sink


def deduplicated_lines(sink: CommittedSink) -> DataFrame:
    """The sink's lines: one row per distinct export row, earliest load kept."""
    return first_rows(sink.read("lines", LINES_DDL)).select(*LINE_COLUMNS)


def monthly_sales(sink: CommittedSink) -> DataFrame:
    """Current monthly sales and line counts, summed over committed partials."""
    month = F.format_string("%04d-%02d", F.year("day"), F.month("day")).alias("month")
    return sink.read("orders", ORDERS_DDL).groupBy(month).agg(
        F.sum("sales").cast("double").alias("sales"), F.sum("lines").cast("long").alias("lines"))


def weekday_hour_orders(sink: CommittedSink) -> DataFrame:
    """Current distinct invoices per weekday-hour cell; always 168 rows."""
    counts = sink.read("orders", ORDERS_DDL).groupBy(F.weekday("day").alias("weekday"), "hour").agg(
        F.countDistinct("InvoiceNo").alias("orders"))
    grid = sink.spark.range(168).select((F.col("id") / 24).cast("int").alias("weekday"),
                                        (F.col("id") % 24).cast("int").alias("hour"))
    return grid.join(counts, ["weekday", "hour"], "left").select(
        "weekday", "hour", F.coalesce(F.col("orders"), F.lit(0)).cast("long").alias("orders"))
