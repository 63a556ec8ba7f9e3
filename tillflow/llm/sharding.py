"""Shards of near-equal bytes, by a k-d tree over the documents' metadata."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tillflow.session import materialize

#: Bits of a split key: the place along the dimension, then the text's and the row's hash.
PLACE_BITS, TEXT_BITS, ROW_BITS = 21, 21, 21
#: A cut is exact enough once it is known to this share of a shard's bytes.
TOLERANCE = 0.01
#: Rows that are numbered as one group.
GROUP = 8192


def _coordinate(column: Column, numeric: bool) -> Column:
    """A value as a number that keeps the order: of text, the first six bytes. NaN is null."""
    if numeric:
        return F.nanvl(column.cast("double"), F.lit(None).cast("double"))
    start = F.rpad(F.hex(F.substring(F.encode(column.cast("string"), "utf-8"), 1, 6)), 12, "0")
    return F.conv(start, 16, 10).cast("double")


def _points(docs: DataFrame, id_col: str, text_col: str, dimensions: Sequence[str]) -> DataFrame:
    """``doc_id, size, text_crc32, text_hash, row_hash, at`` with the coordinates of every row.

    Rows of equal texts get the coordinates of one of them, so that they stay together.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    at = F.array(*[_coordinate(F.col(c), isinstance(docs.schema[c].dataType, NumericType)) for c in dimensions],
                 F.lit(0.0))  # documents without metadata lie at one point
    rows = docs.select(F.col(id_col).alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("text_hash"), at.alias("at"))
    rows = materialize(rows.withColumn("row_hash", F.xxhash64("text_hash", "doc_id", "at")))
    differ = rows.groupBy("text_hash").agg(F.min("at").alias("same"), F.max("at").alias("other")).where(
        ~F.col("same").eqNullSafe(F.col("other"))).drop("other")
    return rows.join(differ, "text_hash", "left").withColumn("at", F.coalesce("same", "at")).drop("same")


def _split_key() -> Column:
    """Where a row lies in its node, along the node's dimension; equal places go by text, then by row."""
    value = F.get("at", F.col("dimension"))
    place = F.coalesce((value - F.col("low")) / F.nullif(F.col("high") - F.col("low"), F.lit(0.0)), F.lit(0.0))
    steps = (1 << PLACE_BITS) - 2
    place = F.when(value.isNull(), 0).otherwise(1 + F.floor(place * steps)).cast("long")
    text, row = (F.shiftrightunsigned(c, 64 - bits) for c, bits in (("text_hash", TEXT_BITS), ("row_hash", ROW_BITS)))
    return F.shiftleft(F.shiftleft(place, TEXT_BITS).bitwiseOR(text), ROW_BITS).bitwiseOR(row)


def _nodes(rows: DataFrame, spans: list[float | None], leaf_bytes: float) -> DataFrame:
    """The nodes still to be split, each with its widest dimension and the bytes that go left."""
    ends = [(F.min(F.get("at", F.lit(i))), F.max(F.get("at", F.lit(i)))) for i in range(len(spans))]
    wide = F.array(*[F.struct(F.coalesce((high - low) / F.lit(span or 1.0), F.lit(0.0)).alias("width"),
                              F.lit(-i).alias("dimension"), low.alias("low"), high.alias("high"))
                     for i, ((low, high), span) in enumerate(zip(ends, spans, strict=True))])
    left = F.floor(F.col("leaves") / 2).cast("int")
    return (rows.where("leaves > 1").groupBy("shard", "leaves").agg(F.sum("size").alias("bytes"), wide.alias("wide"))
            .withColumn("widest", F.array_max("wide"))
            .select("shard", left.alias("left"), (-F.col("widest.dimension")).alias("dimension"), "widest.low",
                    "widest.high", (F.col("bytes") * left / F.col("leaves")).alias("goal"),
                    F.lit(0).cast("long").alias("cut"), F.lit(0).cast("long").alias("before"), "bytes")
            .withColumn("open", F.col("bytes") > TOLERANCE * leaf_bytes))


def _cuts(keyed: DataFrame, nodes: DataFrame, leaf_bytes: float) -> DataFrame:
    """``shard, left, edge``: the weighted median of each node, as a key from which rows go right.

    The first pass finds the place in which a cut falls. Only where that place holds more
    than the tolerance does another pass cut among its texts, and a third among copies of
    one text. Each sums the bytes by the key's next bits, so a node has at most
    2 ** PLACE_BITS sums, whatever the data.
    """
    rest = PLACE_BITS + TEXT_BITS + ROW_BITS
    done = None
    for bits in (PLACE_BITS, TEXT_BITS, ROW_BITS):
        rest -= bits
        near = keyed.join(F.broadcast(nodes.where("open")), "shard").where(  # a row per node
            F.shiftright("key", rest + bits) == F.col("cut"))
        upto = Window.partitionBy("shard").orderBy("bin")
        sums = (near.groupBy("shard", F.shiftright("key", rest).alias("bin")).agg(F.sum("size").alias("mass"))
                .withColumn("upto", F.sum("mass").over(upto)))
        found = (sums.join(F.broadcast(nodes), "shard").where(F.col("before") + F.col("upto") >= F.col("goal"))
                 .groupBy("shard", "left", "goal").agg(F.min(F.struct("bin", "mass", "upto", "before")).alias("b"))
                 .select("shard", "left", "goal", F.col("b.bin").alias("cut"),
                         (F.col("b.before") + F.col("b.upto") - F.col("b.mass")).alias("before"),
                         F.col("b.mass").alias("bytes")))
        nodes = materialize(found.withColumn("open", (F.col("bytes") > TOLERANCE * leaf_bytes) & (rest > 0)))
        # What lies in the cut's own bin goes to the side that it brings nearer to its goal.
        nearer = (F.col("goal") - F.col("before") >= F.col("bytes") / 2).cast("long")
        closed = nodes.where("not open").select("shard", "left", F.shiftleft(F.col("cut"), rest).alias("edge"),
                                                F.shiftleft(F.lit(1).cast("long"), rest).alias("step"),
                                                nearer.alias("nearer"))
        done = closed if done is None else done.unionByName(closed)
        if not rest or nodes.where("open").isEmpty():
            break
    # The last key of all has no successor in 64 bits, so its rows go right only if they exceed the edge.
    return done.select("shard", "left", (F.col("edge") + F.col("nearer") * (F.col("step") - 1)).alias("edge"), "nearer")


def shard(docs: DataFrame, target_bytes: int | None = None, shards: int | None = None, id_col: str = "doc_id",
          text_col: str = "text", dimensions: Sequence[str] = ("source", "lang", "n_chars")) -> DataFrame:
    """Deal documents to shards: ``doc_id, size, text_crc32, shard, slot``.

    ``size`` is the text's bytes in UTF-8 and one more. The tree's root holds all rows.
    Each node is cut at its weighted median along the metadata dimension in which it
    spreads widest, measured by the spread of all rows, until there are ``shards`` leaves
    or leaves of about ``target_bytes``. So shards have near-equal bytes, within about
    :data:`TOLERANCE` or half a document, and similar metadata. ``slot`` numbers a shard's
    rows from 0 in a shuffled order that depends only on the rows.

    Equal texts share a shard, whatever their metadata, but where a cut falls among copies
    that hold more than the tolerance, they are dealt to both sides. Null metadata comes
    first and a null text is empty. Rows that repeat id, text and metadata share a shard.
    An empty table gives no rows. Columns other than those named aren't read.
    """
    rows = materialize(_points(docs, id_col, text_col, dimensions))
    count, *spans = rows.agg(F.struct(F.count(F.lit(1)), F.sum("size")), *[
        F.max(F.get("at", F.lit(i))) - F.min(F.get("at", F.lit(i))) for i in range(len(dimensions) + 1)]).first()
    n, total = count[0], count[1] or 0
    shards = shards or max(1, round(total / target_bytes))
    rows = rows.withColumn("shard", F.lit(0)).withColumn("leaves", F.lit(shards))
    for _ in range((shards - 1).bit_length()):
        nodes = materialize(_nodes(rows, spans, total / shards))
        keyed = rows.join(F.broadcast(nodes.select("shard", "dimension", "low", "high")), "shard").select(
            "shard", "size", _split_key().alias("key"))
        cuts = _cuts(keyed, nodes, total / shards).join(nodes.select("shard", "dimension", "low", "high"), "shard")
        right = F.coalesce((_split_key() > F.col("edge")) | (_split_key() == F.col("edge")) & (F.col("nearer") == 0),
                           F.lit(False))
        rows = materialize(
            rows.join(F.broadcast(cuts), "shard", "left")
            .withColumn("leaves", F.when(right, F.col("leaves") - F.col("left")).otherwise(F.coalesce("left", "leaves")))
            .withColumn("shard", F.when(right, F.col("shard") + F.col("left")).otherwise(F.col("shard")))
            .select(*rows.columns))
    return _with_slots(rows, n).select("doc_id", "size", "text_crc32", "shard", "slot")


def _with_slots(rows: DataFrame, n: int) -> DataFrame:
    """Numbers each shard's rows by their hash, group after group."""
    groups = n // GROUP + 1
    rows = rows.withColumn("group", F.pmod(F.xxhash64("row_hash"), F.lit(groups)))
    earlier = Window.partitionBy("shard").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    before = rows.groupBy("shard", "group").agg(F.count(F.lit(1)).alias("n")).select(
        "shard", "group", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    inside = Window.partitionBy("shard", "group").orderBy("row_hash", "doc_id")
    return rows.join(before, ["shard", "group"]).withColumn(
        "slot", (F.col("before") + F.row_number().over(inside) - 1).cast("long"))
