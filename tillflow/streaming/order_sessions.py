"""Buying sessions of marketplace buyers, kept current while the order log streams in.

The stream keeps each distinct log row once, by Spark's own state store, and appends it
to a Parquet table by Spark's own file sink. Both resume from the checkpoint, so restarts
neither lose nor repeat rows, and a batch costs what its own rows cost, however
large the table has grown. :func:`sessions` reads the table as of the last finished batch.

The state holds one entry per distinct row. Beyond what executors can hold in memory,
set ``spark.sql.streaming.stateStore.providerClass`` to Spark's RocksDB provider.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.functions import dates

LOG_DDL = ("order_ID string, user_ID string, sku_ID string, order_time string, quantity bigint, "
           "final_unit_price double, original_unit_price double, type bigint")
_STORED_DDL = f"{LOG_DDL}, ordered_at timestamp_ntz"


def store_order_log(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
                    max_files_per_trigger: int = 4) -> DataFrame:
    """Append every new log file's rows to the table, each distinct row once, and return the table.

    Rows without a known buyer or a readable time (month first) are left out.
    """
    log = (spark.readStream.schema(LOG_DDL).option("maxFilesPerTrigger", max_files_per_trigger)
           .parquet(landing_dir).where("user_ID <> '-'").dropDuplicates())
    (dates.with_parsed_date(log, F.col("order_time"), "ordered_at", False).where("ordered_at is not null")
     .writeStream.format("parquet").option("path", table_dir).option("checkpointLocation", checkpoint_dir)
     .trigger(availableNow=True).start().awaitTermination())
    return spark.read.schema(_STORED_DDL).parquet(table_dir)


def sessions(orders: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """One row per buyer and session: ``user_ID, started, ended, orders, lines, spend``.

    A row more than ``gap_minutes`` after the buyer's last one starts a new session.
    Rows in one clock slot of that length always share a session, so slots are summed up
    first and only they are put in order: a buyer has at most 48 half-hour slots a day,
    however many orders. Spend leaves out rows without a quantity or price.
    """
    amount = F.when(~F.isnan("final_unit_price"), F.col("quantity") * F.col("final_unit_price"))
    parts = (orders.groupBy("user_ID", "order_ID", F.window("ordered_at", f"{gap_minutes} minutes").alias("slot"))
             .agg(F.min("ordered_at").alias("first"), F.max("ordered_at").alias("last"),
                  F.count(F.lit(1)).alias("lines"), F.sum(amount).alias("spend"))
             .withColumn("slot", F.col("slot.start")))
    by_time = Window.partitionBy("user_ID").orderBy("slot")
    pause = F.expr(f"first > before + interval {gap_minutes} minutes")
    slots = (parts.groupBy("user_ID", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
             .withColumn("before", F.lag("last").over(by_time))
             .withColumn("opens", F.when(F.col("before").isNull() | pause, F.col("first")))
             .select("user_ID", "slot", F.last("opens", ignorenulls=True).over(by_time).alias("started")))
    return parts.join(slots, ["user_ID", "slot"]).groupBy("user_ID", "started").agg(
        F.max("last").alias("ended"), F.countDistinct("order_ID").alias("orders"), F.sum("lines").alias("lines"),
        F.coalesce(F.sum("spend"), F.lit(0.0)).alias("spend"))
