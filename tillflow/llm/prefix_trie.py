"""Prefix trie of conversations, with totals of its subtrees by an Euler tour."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.llm.list_ranks import steps_to_end
from tillflow.session import materialize

#: Two 64-bit hashes of a sequence of turns; each is the XOR of its turns' hashes.
KEY = ["depth", "h1", "h2"]
#: Siblings, or arcs of the tour, that are handled as one group.
GROUP = 8192
#: Conversation ids in a piece of text that is digested at once.
PIECE = 100_000


def _prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """A row for each conversation and number of first turns, none included.

    ``conv_id, depth, h1, h2`` (of these turns), ``p1, p2`` (without the last),
    ``bytes`` (of the last text) and ``ends`` (whether the conversation has no more).
    """
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = (turns.withColumn("depth", F.row_number().over(order))
              .withColumn("t1", F.xxhash64(F.lit(1), "depth", "role", "text"))
              .withColumn("t2", F.xxhash64(F.lit(2), "depth", "role", "text"))
              .withColumn("bytes", F.octet_length("text").cast("long"))
              .withColumn("ends", F.lead("depth").over(order).isNull()))
    some = (placed.withColumn("h1", F.bit_xor("t1").over(upto)).withColumn("h2", F.bit_xor("t2").over(upto))
            .select("conv_id", *KEY, F.col("h1").bitwiseXOR(F.col("t1")).alias("p1"),
                    F.col("h2").bitwiseXOR(F.col("t2")).alias("p2"), "bytes", "ends"))
    zero = F.lit(0).cast("long")
    none = (conversations.select("conv_id", F.lit(True).alias("empty"))
            .unionByName(turns.select("conv_id", F.lit(False).alias("empty")))
            .groupBy("conv_id").agg(F.min("empty").alias("ends")).where("conv_id is not null")
            .select("conv_id", F.lit(0).alias("depth"), zero.alias("h1"), zero.alias("h2"),
                    zero.alias("p1"), zero.alias("p2"), zero.alias("bytes"), "ends"))
    return some.unionByName(none)


def _ids_digest(ends: DataFrame) -> DataFrame:
    """``depth, h1, h2, ends_sha256`` of the ids of conversations that end there, ascending.

    The ids are sorted and written out in ranges, so a sequence that a large share of
    conversations has is spread over tasks; only ready pieces of text are digested in turn.
    """
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.stack([batch.column(i).to_numpy().astype(np.int64) for i in range(3)], axis=1)
            ids, n = batch.column(3).to_numpy(), batch.num_rows
            new = np.append(True, (keys[1:] != keys[:-1]).any(axis=1))[:n]
            starts = np.flatnonzero(new | (np.arange(n) % PIECE == 0))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i).take(pa.array(starts)) for i in range(4)),
                 pa.array([",".join(map(str, part.tolist())) for part in np.split(ids, starts[1:])][:len(starts)],
                          pa.string())], [*KEY, "first", "ids"])

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, digest = None, None
        for batch in batches:
            done = []
            for *key, _, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if key == now:
                    digest.update(b",")
                else:
                    if now:
                        done.append((*now, digest.hexdigest()))
                    now, digest = key, hashlib.sha256()
                digest.update(ids.encode())
            yield table(done)
        if now:
            yield table([(*now, digest.hexdigest())])

    def table(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int32(), pa.int64(), pa.int64(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)],
                                          [*KEY, "ends_sha256"])

    key = "depth int, h1 long, h2 long"
    return (ends.select(*KEY, "conv_id").repartitionByRange(*KEY, "conv_id").sortWithinPartitions(*KEY, "conv_id")
            .mapInArrow(pieces, f"{key}, first long, ids string")
            .repartition(*KEY).sortWithinPartitions(*KEY, "first").mapInArrow(digests, f"{key}, ends_sha256 string"))


def _arc(node: str, depth: str, leaves: bool):
    """The arc that enters a node, or the one that leaves it."""
    return F.struct(F.col(node).alias("node"), (2 * F.expr(depth) + int(leaves)).alias("arc"))


def _tour(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The Euler tour as links ``at, next``, and ``node, depth, n_children`` of inner nodes.

    Siblings follow each other by the hash of their id, in groups of limited size, so the
    children of one node spread over tasks.
    """
    groups = max(nodes.count() // GROUP, 1)
    family = ["parent_conv_id", "depth"]
    kids = (nodes.where("depth > 0").withColumn("hash", F.xxhash64("conv_id"))
            .withColumn("group", F.floor((F.col("hash") / 2.0 ** 64 + 0.5) * groups)))
    inside = Window.partitionBy(*family, "group").orderBy("hash", "conv_id")
    near = kids.withColumn("then", F.lead("conv_id").over(inside)).where("then is not null").select(
        _arc("conv_id", "depth", True).alias("at"), _arc("then", "depth", False).alias("next"))
    child = F.struct("hash", "conv_id")
    ends = materialize(kids.groupBy(*family, "group").agg(
        F.min(child)["conv_id"].alias("first"), F.max(child)["conv_id"].alias("last"), F.count(F.lit(1)).alias("n")))
    along = Window.partitionBy(*family).orderBy("group")
    far = ends.withColumn("then", F.lead("first").over(along)).select(
        _arc("last", "depth", True).alias("at"),
        F.when(F.col("then").isNotNull(), _arc("then", "depth", False))
        .otherwise(_arc("parent_conv_id", "depth - 1", True)).alias("next"))
    inner = ends.groupBy(*family).agg(F.min_by("first", "group").alias("child"), F.sum("n").alias("n_children")).select(
        F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth"), "child", "n_children")
    down = nodes.join(inner, ["conv_id", "depth"], "left").select(
        _arc("conv_id", "depth", False).alias("at"),
        F.when(F.col("child").isNotNull(), _arc("child", "depth + 1", False))
        .otherwise(_arc("conv_id", "depth", True)).alias("next"))
    end = nodes.where("depth = 0").select(_arc("conv_id", "depth", True).alias("at"))
    return near.unionByName(far).unionByName(down).unionByName(end, allowMissingColumns=True), inner.drop("child")


def _subtree_sums(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``conv_id, depth, n_leaves, saved_tokens``: sums of ``leaf`` and ``saved`` over subtrees.

    A subtree is what the tour meets from entering its top to leaving it, so its sums are
    differences of running totals at these two places.
    """
    values = nodes.select(_arc("conv_id", "depth", False).alias("at"), "leaf", "saved")
    arcs = steps_to_end(links).join(values, "at", "left").withColumn("group", F.floor(F.col("left") / GROUP))
    arcs = materialize(arcs.select("at", "left", "group", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("leaf", "saved")]))
    later = Window.orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    before = arcs.groupBy("group").agg(F.sum("leaf").alias("l"), F.sum("saved").alias("s")).select(
        "group", *[F.coalesce(F.sum(c).over(later), F.lit(0)).alias(c) for c in ("l", "s")])
    inside = Window.partitionBy("group").orderBy("left").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = arcs.join(before, "group").select(
        "at", (F.col("l") + F.sum("leaf").over(inside)).alias("l"), (F.col("s") + F.sum("saved").over(inside)).alias("s"))
    # Running totals count from the tour's end, so entering has the larger one.
    sign = F.when(F.col("at.arc") % 2 == 0, 1).otherwise(-1)
    return totals.groupBy(F.col("at.node").alias("conv_id"), F.floor(F.col("at.arc") / 2).cast("int").alias("depth")).agg(
        F.sum(sign * F.col("l")).alias("n_leaves"), F.sum(sign * F.col("s")).alias("saved_tokens"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, conv_col: str = "conv_id",
                turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per distinct sequence of first turns (role and text) of conversations.

    ``conv_id`` is the smallest id of the ``n_convs`` conversations that start so and
    ``depth`` the number of turns; both together name a node. ``parent_conv_id`` names
    the node one turn shorter, and ``n_children`` those one turn longer. Over a node and
    all below it, ``n_leaves`` counts nodes without children and ``saved_tokens`` sums
    the bytes of last texts that needn't be stored or computed again, as each node's is
    needed once instead of ``n_convs`` times. ``ends_sha256`` digests the ascending ids
    of conversations that end there, parted by commas.

    Conversations have whole numbers as ids. Turns are ordered by number, null first, then
    by role and text, so repeated rows stay. Null roles and texts are empty. Rows without
    an id belong to no conversation and are left out. ``conversations`` may list ids of
    conversations that have no turns; they count in the root, the sequence of no turns.
    Without any conversation there are no rows.
    """
    rows = turns.select(F.col(conv_col).cast("long").alias("conv_id"), F.col(turn_col).alias("turn"),
                        *[F.coalesce(F.col(c), F.lit("")).alias(n) for c, n in ((role_col, "role"), (text_col, "text"))]
                        ).where("conv_id is not null")
    listed = rows if conversations is None else conversations.select(F.col(conv_col).cast("long").alias("conv_id"))
    prefixes = materialize(_prefixes(rows, listed if conversations is not None else listed.limit(0)))

    nodes = materialize(prefixes.groupBy(*KEY).agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.min("p1").alias("p1"),
        F.min("p2").alias("p2"), F.min("bytes").alias("bytes")))
    parents = nodes.select(F.col("conv_id").alias("parent_conv_id"), (F.col("depth") + 1).alias("depth"),
                           F.col("h1").alias("p1"), F.col("h2").alias("p2"))
    nodes = materialize(nodes.join(parents, ["depth", "p1", "p2"], "left")
                        .join(_ids_digest(prefixes.where("ends")), KEY, "left")
                        .select("conv_id", "depth", "parent_conv_id", "n_convs", "bytes", "ends_sha256"))
    links, inner = _tour(nodes)
    nodes = materialize(nodes.join(inner, ["conv_id", "depth"], "left")
                        .withColumn("leaf", F.col("n_children").isNull().cast("long"))
                        .withColumn("saved", (F.col("n_convs") - 1) * F.col("bytes")))
    return nodes.join(_subtree_sums(nodes, links), ["conv_id", "depth"]).select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs",
        F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"), "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
