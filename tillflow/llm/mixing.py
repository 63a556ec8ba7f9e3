"""Mixing sources to target weights by weighted fair queueing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
#: Documents per block of a running total; a running total over all rows is taken in
#: two steps, over the blocks' sums and inside each block, so no task gets a whole source.
BLOCK_ROWS = 2000


def word_count(text: Column) -> Column:
    """Number of words parted by white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _row_hash(docs: DataFrame) -> Column:
    """128 bits over all columns, so that only rows equal in everything share it."""
    return F.struct(*[F.xxhash64(F.lit(i), *map(docs.__getitem__, docs.columns)).alias(f"h{i}") for i in (1, 2)])


def rotating_weights(sizes: DataFrame, weights: tuple[float, ...] = (3.0, 1.0, 2.0)) -> DataFrame:
    """``source, weight``: the sources in code point order, null last, weighted in turn."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    turn = F.array(*[F.lit(float(w)) for w in weights])
    return (sizes.select("source").distinct()
            .select("source", F.get(turn, place % len(weights)).alias("weight")))


def source_targets(sizes: DataFrame, weights: DataFrame, share: float, max_repeats: int) -> DataFrame:
    """``source, source_size, rows, target`` for per-document sizes and source weights.

    The budget is ``share`` times all words. A target stops at ``max_repeats`` times
    its source's size; what is left over goes to the others by weight, until none is
    above its limit. That is the level to which sources fill up: taken in order of
    limit / weight, a source is full if the budget reaches its own level.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"),
                                             F.count(F.lit(1)).alias("rows"))
    w = weights.select(F.col("source").alias("s"), "weight")
    t = (per_source.join(w, F.col("source").eqNullSafe(F.col("s")))
         .withColumn("limit", F.col("source_size") * F.lit(float(max_repeats)))
         .withColumn("level", F.col("limit") / F.col("weight")))
    every = Window.partitionBy()
    first = Window.orderBy("level", F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    budget = F.sum("source_size").over(every) * F.lit(float(share))
    t = (t.withColumn("budget", budget)
         .withColumn("reached", F.sum("limit").over(first) + F.col("level")
                     * (F.sum("weight").over(every) - F.sum("weight").over(first)))
         .withColumn("full", F.col("reached") <= F.col("budget")))
    spent = F.sum(F.when(F.col("full"), F.col("limit")).otherwise(0.0)).over(every)
    open_weight = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(every)
    return t.withColumn("fill", (F.col("budget") - spent) / F.nullif(open_weight, F.lit(0.0))).select(
        "source", "source_size", "rows",
        F.when(F.col("full"), F.col("limit"))
        .otherwise(F.least("limit", F.col("weight") * F.col("fill"))).alias("target"))


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, share: float = 1.5,
                max_repeats: int = 2, seed: int = 17, id_col: str = "doc_id",
                text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Choose how often each document enters a mix of sources in given proportions.

    Returns ``doc_id, size, source_size, target, taken, source, row_hash`` for every
    row. Each source's documents queue in a shuffled order, the whole queue up to
    ``max_repeats`` times over. A document's virtual finish time is the number of its
    source's words up to its end divided by the source's target, so all sources reach
    their targets together at time 1. The queues merge in order of finish time, and
    the mix ends where the next document would exceed the budget. Documents enter
    whole, so a source ends within about one document of its target.

    ``weights`` has ``source, weight``; without it sources weigh 3, 1, 2 in turn.
    A null text has size 0 and takes nothing; a null source is a source of its own;
    repeated rows queue one by one. The order depends only on ``seed`` and the rows,
    so runs agree. An empty table gives no rows.
    """
    sizes = materialize(docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
        word_count(F.col(text_col)).alias("size"),
        _row_hash(docs).alias("row_hash"),
        F.monotonically_increasing_id().alias("row")))
    sources = materialize(source_targets(sizes, weights or rotating_weights(sizes), share, max_repeats)
                          .withColumnRenamed("source", "s"))
    place = F.xxhash64(F.lit(seed), "row_hash")
    queue = (sizes.join(sources, F.col("source").eqNullSafe(F.col("s"))).drop("s")
             .withColumn("place", place)
             .withColumn("block", F.pmod("place", F.ceil(F.col("rows") / BLOCK_ROWS))))

    blocks = queue.groupBy("source", "block").agg(F.sum("size").alias("in_block"))
    earlier = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(F.col("source").alias("s"), F.col("block").alias("b"),
                           F.coalesce(F.sum("in_block").over(earlier), F.lit(0)).alias("before"))
    inside = (Window.partitionBy("source", "block").orderBy("place", "row_hash", "row")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    served = (queue.join(blocks, F.col("source").eqNullSafe(F.col("s")) & (F.col("block") == F.col("b")))
              .withColumn("served", F.col("before") + F.sum("size").over(inside)))

    turns = (served.withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1))))
             .withColumn("finish", (F.col("turn") * F.col("source_size") + F.col("served"))
                         / F.nullif(F.col("target"), F.lit(0.0)))
             .where("finish is not null and size > 0")
             .select("row", "row_hash", "size", "turn", "finish"))
    taken = _within_budget(turns, sources).groupBy("row").agg(F.sum("size").alias("got"))
    return (served.join(taken, "row", "left")
            .select("doc_id", "size", "source_size", "target",
                    F.coalesce("got", F.lit(0)).cast("long").alias("taken"), "source", "row_hash"))


def _within_budget(turns: DataFrame, sources: DataFrame) -> DataFrame:
    """The turns, in order of finish time, whose running total stays within all targets."""
    total = sources.agg(F.sum("target").alias("budget"), F.sum("rows").alias("n")).first()
    budget, steps = total["budget"] or 0.0, (total["n"] or 0) // BLOCK_ROWS + 1
    ranged = turns.withColumn("range", F.floor(F.col("finish") * steps))
    sums = ranged.groupBy("range").agg(F.sum("size").alias("in_range"))
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select("range", F.coalesce(F.sum("in_range").over(earlier), F.lit(0)).alias("before"))
    inside = (Window.partitionBy("range").orderBy("finish", "turn", "row_hash", "row")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (ranged.join(sums, "range")
            .withColumn("total", F.col("before") + F.sum("size").over(inside))
            .where(F.col("total") <= budget + 1e-6))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: the documents' rows, each as often as :func:`mix_sources` takes it."""
    times = (mix_sources(docs, **options).where("taken > 0").groupBy("row_hash")
             .agg(F.sum(F.col("taken") / F.col("size")).cast("int").alias("times")))
    rows = docs.select(_row_hash(docs).alias("row_hash"), F.struct(*docs.columns).alias("row")).dropDuplicates(["row_hash"])
    return (rows.join(times, "row_hash").select("row", F.explode(F.sequence(F.lit(1), F.col("times"))))
            .select("row.*"))
