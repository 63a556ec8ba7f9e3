"""Product quantisation of vectors: each part becomes the number of its nearest codebook entry.

Nearest entries are found in a geometric near-neighbour access tree over each codebook.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.session import materialize

#: Vectors are integers in units of 1 / SCALE.
SCALE = 1024
#: Split points of a tree node, and entries that a node holds without being split.
DEGREE, LEAF = 8, 12
#: Relative error that distances are widened by before a subtree is ruled out; square
#: roots and differences of doubles err by less.
ROUNDING = 2.0 ** -48
#: Vectors whose distances are computed at once.
ROWS = 4096


def _squared(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of all points to all entries, as 64-bit integers."""
    high = max(np.abs(points).max(initial=0), np.abs(entries).max(initial=0))
    if 4 * int(high) ** 2 * points.shape[1] < 1 << 53:  # whole numbers that doubles hold exactly
        p, e = points.astype(float), entries.astype(float)
        return ((p * p).sum(axis=1)[:, None] + (e * e).sum(axis=1) - 2 * (p @ e.T)).astype(np.int64)
    return np.stack([((points - e) ** 2).sum(axis=1) for e in entries], axis=1)


class EntryTree:
    """The entries of a codebook, for exact nearest-neighbour searches.

    A node has some entries as split points, and each other entry lies in the subtree of
    its nearest one. For every pair of split point and subtree the node keeps the range
    of distances between them. By the triangle inequality a subtree can't hold an entry
    as near as the best one so far if the query's distance to some split point is
    further outside that range than the best distance.
    """

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.root = self._node(np.arange(len(entries)))

    def _node(self, members: np.ndarray) -> tuple:
        if len(members) <= LEAF:
            return members, None
        # Split points far from each other: each is the entry farthest from those before.
        apart = _squared(self.entries[members], self.entries[members[:1]])
        while apart.shape[1] < DEGREE:
            far = members[apart.min(axis=1).argmax()]
            apart = np.hstack([apart, _squared(self.entries[members], self.entries[[far]])])
        if not apart.min(axis=1).any():  # no more distinct entries than split points
            return members, None
        splits = np.unique(apart.argmin(axis=0))
        apart = _squared(self.entries[members], self.entries[members[splits]])
        home = apart.argmin(axis=1)
        home[splits] = -1
        distance, below = np.sqrt(apart), []
        for j in range(len(splits)):
            inside = home == j
            if inside.any():
                below.append((j, distance[inside].min(axis=0) * (1 - ROUNDING),
                              distance[inside].max(axis=0) * (1 + ROUNDING), self._node(members[inside])))
        return members[splits], below

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each point, the first of equally near ones, and its squared distance."""
        best = np.full(len(points), len(self.entries)), np.full(len(points), np.iinfo(np.int64).max)
        for at in range(0, len(points), ROWS):
            cut = slice(at, at + ROWS)
            self._search(self.root, points[cut], np.arange(len(points[cut])), best[0][cut], best[1][cut])
        return best

    def _search(self, node: tuple, points: np.ndarray, rows: np.ndarray, entry: np.ndarray,
                squared: np.ndarray) -> None:
        """Improves the best entries of some points by a subtree."""
        members, below = node
        found = _squared(points[rows], self.entries[members])
        near = found.min(axis=1)
        # Equal distances are compared as whole numbers, so the lowest entry wins exactly.
        first = np.where(found == near[:, None], members, len(self.entries)).min(axis=1)
        better = (near < squared[rows]) | (near == squared[rows]) & (first < entry[rows])
        entry[rows[better]], squared[rows[better]] = first[better], near[better]
        if not below:
            return
        distance, home = np.sqrt(found), found.argmin(axis=1)
        for own in (True, False):  # the subtree of the nearest split point first: it tightens the bound
            for j, low, high, child in below:
                turn = np.flatnonzero((home == j) == own)
                radius = np.sqrt(squared[rows[turn]])[:, None] * (1 + ROUNDING)
                d = distance[turn]
                out = (d * (1 - ROUNDING) - high > radius) | (low - d * (1 + ROUNDING) > radius)
                turn = turn[~out.any(axis=1)]
                if len(turn):
                    self._search(child, points, rows[turn], entry, squared)


def _parts(column: pa.Array, parts: int, width: int) -> np.ndarray:
    """Vectors as integers, ``[part, row, place in part]``; short ones end in zeros."""
    values = np.zeros((len(column), parts * width))
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    values[np.arange(parts * width) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    most = isqrt((1 << 60) // (parts * width))
    return np.clip(np.floor(values * SCALE), -most, most).astype(np.int64).reshape(
        len(column), parts, width).transpose(1, 0, 2)


def _learn(vectors: DataFrame, books: list[np.ndarray], parts: int, width: int) -> list[np.ndarray]:
    """The codebooks with each used entry moved to the mean of its parts, rounded down."""
    trees = [EntryTree(book) for book in books]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts, len(books[0]), width + 1), np.int64)
        for batch in batches:
            for part, points in enumerate(_parts(batch.column(0), parts, width)):
                entry = trees[part].nearest(points)[0]
                order = np.argsort(entry, kind="stable")
                used, start = np.unique(entry[order], return_index=True)
                counted = np.hstack([points, np.ones((len(points), 1), np.int64)])
                if len(used):
                    sums[part][used] += np.add.reduceat(counted[order], start)
        part, entry = np.nonzero(sums[:, :, -1])
        yield pa.RecordBatch.from_arrays(
            [pa.array(part, pa.int32()), pa.array(entry, pa.int32()),
             pa.array(list(sums[part, entry]), pa.list_(pa.int64()))], ["part", "entry", "sums"])

    # At most one row for each entry comes back.
    found = (vectors.mapInArrow(run, "part int, entry int, sums array<long>").groupBy("part", "entry")
             .agg(F.array(*[F.sum(F.get("sums", F.lit(i))) for i in range(width + 1)]).alias("sums")).collect())
    books = [book.copy() for book in books]
    for row in found:
        *total, count = row["sums"]
        books[row["part"]][row["entry"]] = [x // count for x in total]
    return books


def compress(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, id_col: str = "vec_id",
             vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Codes of vectors: ``vec_id, label, code, error, label_error, codebooks_sha256``.

    Components become integers, rounded down in units of 1 / :data:`SCALE`, and vectors
    are cut into ``parts`` equal parts. Each part's codebook starts as that part of the
    vectors with the smallest ids and is refined in ``rounds`` passes over all vectors.
    ``code`` has two hexadecimal digits per part (``entries`` is at most 256), ``error``
    is the squared distance to the coded vector and ``label_error`` its sum over the
    vectors of equal label, null being one. The digest covers all codebooks.

    Vectors that are null or hold null, NaN or infinite components are left out. Shorter
    vectors count as ending in zeros. Components so large that distances would exceed 64
    bits are cut to the largest that fit. Rows without an id are coded, but only start
    entries if no row has one; repeated rows are coded one by one. An empty table gives
    no rows. Other columns are not read.
    """
    v = F.col("v")
    kept = (vectors.select(F.col(id_col).alias("vec_id"), F.col(label_col).alias("label"),
                           F.col(vector_col).cast("array<double>").alias("v"))
            .where(v.isNotNull() & F.forall(v, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))))
    # Ids alone first, as every task finds some smallest ones.
    lowest = materialize(kept.select("vec_id").dropna().orderBy("vec_id").limit(entries))
    last = lowest.agg(F.max("vec_id")).first()[0]
    width = -(-max(kept.agg(F.max(F.size("v"))).first()[0] or 1, 1) // parts)
    starts = (kept if last is None else kept.where(F.col("vec_id") <= last)).orderBy("vec_id", "v").limit(entries)
    start = pa.array([r["v"] for r in starts.collect()], pa.list_(pa.float64()))
    books = list(_parts(start, parts, width))
    if len(start):
        for _ in range(rounds):
            books = _learn(kept.select("v"), books, parts, width)
    trees = [EntryTree(book) for book in books]
    digest = hashlib.sha256(",".join(str(x) for book in books for x in book.ravel().tolist()).encode()).hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [tree.nearest(p) for tree, p in zip(trees, _parts(batch.column(2), parts, width), strict=True)]
            codes = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([c.tobytes().hex() for c in codes], pa.string()),
                 pa.array(sum(squared for _, squared in found))], ["vec_id", "label", "code", "error"])

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in kept.schema[:2])
    coded = materialize(kept.mapInArrow(run, f"{kinds}, code string, error long"))
    labels = coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    return (coded.join(labels, F.col("label").eqNullSafe(F.col("same"))).drop("same")
            .withColumn("codebooks_sha256", F.lit(digest)))
