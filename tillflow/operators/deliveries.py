"""Differences between two deliveries of one table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compare_deliveries(first: DataFrame, second: DataFrame, keys: list[str]) -> DataFrame:
    """Per key the rows ``removed`` and ``added`` by the second delivery, and what changed.

    Rows equal in every column of ``first`` cancel out one for one, nulls being equal, so
    repeats count. ``change`` is 'removed', 'added' or, where both deliveries have rows
    left over, 'changed'; ``changed_columns`` then names the other columns, in table
    order, whose left-over values differ as collections. Keys without a difference have
    no row.

    One aggregation counts rows with a sign for their delivery. What is left over is
    summed again by column and value, so no two rows are ever compared.
    """
    columns = first.columns
    signed = first.select(*columns, F.lit(1).alias("_n")).unionByName(second.select(*columns, F.lit(-1).alias("_n")))
    left_over = signed.groupBy(*columns).agg(F.sum("_n").alias("_n")).where("_n <> 0")
    others = [c for c in columns if c not in keys]
    cells = F.array(F.struct(F.lit(-1).alias("place"), F.lit(None).cast("string").alias("value")),
                    *[F.struct(F.lit(i).alias("place"), F.col(c).cast("string").alias("value"))
                      for i, c in enumerate(others)])
    n, place = F.col("_n"), F.col("_cell.place")
    sums = left_over.select(*keys, "_n", F.explode(cells).alias("_cell")).groupBy(*keys, "_cell").agg(
        F.sum(F.greatest(n, F.lit(0))).alias("removed"), F.sum(F.greatest(-n, F.lit(0))).alias("added"))
    found = sums.groupBy(*keys).agg(
        *[F.sum(F.when(place < 0, F.col(c)).otherwise(0)).alias(c) for c in ("removed", "added")],
        F.array_sort(F.collect_set(F.when((place >= 0) & (F.col("removed") != F.col("added")), place))).alias("places"))
    change = (F.when(F.col("added") == 0, "removed").when(F.col("removed") == 0, "added").otherwise("changed"))
    names = F.transform("places", lambda i: F.get(F.array(*map(F.lit, others)), i))
    return found.select(*keys, change.alias("change"), "removed", "added",
                        F.when(change == "changed", names).otherwise(F.array().cast("array<string>")).alias("changed_columns"))
