"""Near-duplicate documents: MinHash candidates, sequential Bayesian pruning, exact checks."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.components import connected_components
from tillflow.session import run_dir

BANDS, ROWS = 40, 5
HASHES = BANDS * ROWS
#: Hashes of the texts that have a candidate: later rounds tell pairs near the threshold
#: apart, which takes longer signatures.
LONG_HASHES = 1000
#: Signatures are compared in batches of this many hashes.
BATCH = 40
#: Chance that a pair at the threshold is pruned at one comparison.
MISS = 1e-5
#: Members of a bucket that one task compares; larger buckets are split into blocks.
BLOCK = 4096
#: Members of buckets that a task holds before it compares them.
HELD_BYTES = 64 << 20
#: Pairs that are picked from at once, and those of them whose signatures are in memory.
PAIRS, COMPARED = 1 << 19, 1 << 15
_RANDOM = np.random.default_rng(20240229)
_XOR = _RANDOM.integers(0, 1 << 32, LONG_HASHES, dtype=np.uint32)
_MULTIPLY = _RANDOM.integers(0, 1 << 31, LONG_HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def shingle_hashes(text: str | None, width: int) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct shingles of ``width`` words.

    Words are parted by ASCII white space, and A-Z count as lower case. A text of
    fewer words is one shingle; one without words has none.
    """
    words = (text or "").encode().lower().split()
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(width, len(h))
    if not width:
        return h
    out = np.zeros(len(h) - width + 1, np.uint64)
    for k in range(width):
        out = (out ^ h[k:len(h) - width + 1 + k]) * _MIX
        out ^= out >> np.uint64(29)
    return np.unique(out)


def signature(shingles: np.ndarray, hashes: int) -> np.ndarray:
    """The first MinHash values of a set that isn't empty."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    found = np.full(hashes, 0xFFFFFFFF, np.uint32)
    for i in range(0, len(low), 2048):
        found = np.minimum(found, ((low[i:i + 2048, None] ^ _XOR[:hashes]) * _MULTIPLY[:hashes]).min(axis=0))
    return found


def _short(values: np.ndarray) -> bytes:
    """A byte of each MinHash value."""
    return ((values * np.uint32(0x9E3779B1)) >> np.uint32(24)).astype(np.uint8).tobytes()


@lru_cache
def least_matches(similarity: float) -> tuple[int, ...]:
    """After each batch, the equal hashes a pair needs to stay a candidate.

    With every similarity equally likely before, the chance after ``m`` of ``n``
    equal hashes that it is at least ``t`` is that of at most ``m`` successes in
    ``n + 1`` trials at ``t``; below ``MISS`` the pair is pruned.
    """
    t = similarity
    out = []
    for n in range(BATCH, LONG_HASHES + 1, BATCH):
        chance, m = 0.0, -1
        while chance < MISS:
            m += 1
            chance += comb(n + 1, m) * t ** m * (1 - t) ** (n + 1 - m)
        out.append(m)
    return tuple(out)


def _sketches(docs: DataFrame, width: int) -> DataFrame:
    """``id, n, digest`` (of the shingle set), ``sig`` (a byte a hash) and ``bands`` of each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 1000) for i in range(0, batch.num_rows, 1000)):
                n, digest, sig, bands = [], [], [], []
                for text in part.column(1):
                    s = shingle_hashes(text.as_py(), width)
                    n.append(len(s))
                    if not len(s):
                        for x in (digest, sig, bands):
                            x.append(None)
                        continue
                    short = _short(signature(s, HASHES))
                    digest.append(xxhash.xxh3_128_digest(s.tobytes()))
                    sig.append(short)
                    values = np.frombuffer(short, np.uint8).astype(np.uint64)
                    key = np.arange(BANDS, dtype=np.uint64)
                    for k in range(ROWS):
                        key = (key ^ values[k::ROWS]) * _MIX
                        key ^= key >> np.uint64(31)
                    bands.append(key.view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(n, pa.int64()), pa.array(digest, pa.binary()),
                     pa.array(sig, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                    ["id", "n", "digest", "sig", "bands"])

    return docs.mapInArrow(run, "id long, n long, digest binary, sig binary, bands array<long>")


def _similar(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    """Whether two shingle sets share that much of what either has."""
    if 100 * min(len(x), len(y)) < percent * max(len(x), len(y)):
        return False
    both = len(np.intersect1d(x, y, assume_unique=True))
    return 100 * both >= percent * (len(x) + len(y) - both)


def _alike(sig: np.ndarray, left: np.ndarray, right: np.ndarray, band: np.ndarray,
           need: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of pairs of rows, those alike enough that share no band before the left one's, and their equal hashes.

    In a large family all pairs are alike, so only some signatures are laid side by side at a time.
    """
    found = []
    for at in range(0, max(len(left), 1), COMPARED):
        x, y = left[at:at + COMPARED], right[at:at + COMPARED]
        same = np.zeros(len(x), np.int64)
        for i, least in enumerate(need[:sig.shape[1] // BATCH]):
            cut = slice(i * BATCH, (i + 1) * BATCH)
            same = same + (sig[x, cut] == sig[y, cut]).sum(axis=1)
            keep = same >= least
            x, y, same = x[keep], y[keep], same[keep]
        shared = (sig[x, :HASHES] == sig[y, :HASHES]).reshape(-1, BANDS, ROWS).all(axis=2)
        keep = shared.argmax(axis=1) == band[x]
        found.append((x[keep], y[keep], same[keep]))
    return tuple(map(np.concatenate, zip(*found, strict=True)))


class _Forest:
    """Groups of nodes that grow by links; only links that join two groups are kept."""

    def __init__(self, group: np.ndarray):
        self.parent = {g: g for g in group.tolist()}

    def top(self, group: int) -> int:
        while (up := self.parent[group]) != group:
            self.parent[group] = group = self.parent[up]
        return group


def _candidates(members: DataFrame, similarity: float, best_only: bool) -> DataFrame:
    """``a, b`` with signatures alike enough, from ``bucket, band, block, node, group, sig`` rows.

    Only nodes of different groups are compared, and a pair counts in the first band
    that it shares, so that a large family isn't found anew in every band. ``best_only`` keeps two partners for
    each node: the one with most equal hashes, and the one with most partners itself.
    Copies of one text differ more from each other than from that text, so the second
    joins them where the first would leave many small groups.

    Without ``best_only`` the rows also have ``shingles``. Pairs are then confirmed on these
    whole sets at once, and a pair is passed over if links of its bucket already join its
    groups. So a bucket returns fewer links than it has members, and no group falls apart.
    """
    percent = round(similarity * 100)
    need = least_matches(similarity + (1 - similarity) / 256)

    def pairs(node: np.ndarray, group: np.ndarray, band: np.ndarray, block: np.ndarray,
              later: np.ndarray, sig: np.ndarray) -> Iterator[tuple]:
        """Each row with the later ones of its bucket, some at a time."""
        ends = np.cumsum(later)
        at = 0
        while at < len(node):
            to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + PAIRS)))
            count = later[at:to]
            left = np.repeat(np.arange(at, to), count)
            right = left + 1 + np.arange(len(left)) - np.repeat(np.cumsum(count) - count, count)
            keep = (group[left] != group[right]) & ((block[left] != block[right]) | (block[left] < 0))
            left, right, same = _alike(sig, left[keep], right[keep], band, need)
            yield node[left], node[right], same
            at = to

    def found(rows: pa.Table) -> pa.RecordBatch:
        bucket = rows["bucket"].to_numpy()
        node, group, band, block = (rows[c].to_numpy() for c in ("node", "group", "band", "block"))
        sig = np.frombuffer(b"".join(rows["sig"].to_pylist()), np.uint8).reshape(len(node), -1)
        edges = np.flatnonzero(np.append(bucket[1:] != bucket[:-1], True))
        later = np.repeat(edges, np.diff(np.append(-1, edges))) - np.arange(len(node))
        out = [np.zeros((4, 0), np.int64)]
        if not best_only:
            sets, links, forest = rows["shingles"], [], _Forest(group)
            place = {n: i for i, n in enumerate(node.tolist())}
            for a, b, same in pairs(node, group, band, block, later, sig):
                for i in np.argsort(-same, kind="stable"):
                    x, y = place[int(a[i])], place[int(b[i])]
                    one, other = forest.top(int(group[x])), forest.top(int(group[y]))
                    if one != other and _similar(*(np.frombuffer(sets[k].as_buffer(), np.uint64) for k in (x, y)), percent):
                        forest.parent[one] = other
                        links.append((a[i], b[i], same[i], same[i]))
            out.append(np.array(links, np.int64).reshape(-1, 4).T)
        for a, b, same in pairs(node, group, band, block, later, sig) if best_only else ():
            x = np.stack([np.minimum(a, b), np.maximum(a, b), same, same])
            x = np.concatenate([x, x[[1, 0, 2, 3]]], axis=1)
            _, place, partners = np.unique(x[0], return_inverse=True, return_counts=True)
            x[3] = partners[place[np.roll(np.arange(x.shape[1]), x.shape[1] // 2)]]
            out.append(np.concatenate([_best(x, 2), _best(x, 3)], axis=1))
        x = np.concatenate(out, axis=1)
        x = _pairs(np.concatenate([_best(x, 2), _best(x, 3)], axis=1) if best_only else x)
        return pa.RecordBatch.from_arrays([pa.array(c) for c in x], ["a", "b", "same", "partners"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        rows = 0
        for batch in batches:
            held.append(batch)
            rows += batch.num_rows
            if rows < 50_000 and sum(b.nbytes for b in held) < HELD_BYTES:
                continue
            table = pa.Table.from_batches(held)
            bucket = table["bucket"].to_numpy()
            whole = int(np.searchsorted(bucket, bucket[-1]))  # the last bucket may go on
            if whole:
                yield found(table.slice(0, whole))
                held = table.slice(whole).to_batches()
                rows -= whole
        if rows:
            yield found(pa.Table.from_batches(held))

    out = (members.repartition("bucket").sortWithinPartitions("bucket")
           .mapInArrow(run, "a long, b long, same long, partners long"))
    if best_only:
        return out.groupBy("a").agg(*[F.max_by("b", F.struct(by, -F.col("b"))).alias(by)
                                      for by in ("same", "partners")]).select(
            "a", F.explode(F.array_distinct(F.array("same", "partners"))).alias("b"))
    return out.select("a", "b").distinct()


def _pairs(x: np.ndarray) -> np.ndarray:
    """Each pair once."""
    x = x[:, np.lexsort((x[1], x[0]))]
    return x[:, np.append(True, (x[:2, 1:] != x[:2, :-1]).any(axis=0))] if x.shape[1] else x


def _best(x: np.ndarray, by: int) -> np.ndarray:
    """Of columns ``a, b, ...``, the one with the largest value in a row for each ``a``."""
    x = x[:, np.lexsort((x[1], -x[by], x[0]))]
    return x[:, np.append(True, x[0, 1:] != x[0, :-1])] if x.shape[1] else x


def _confirmed(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose whole shingle sets have the similarity."""
    percent = round(similarity * 100)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch.column(2), batch.column(3), strict=True):
                x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (a, b))
                keep.append(_similar(x, y, percent))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("y"))
    return (pairs.join(left, "a").join(right, "b").select("a", "b", "x", "y")
            .mapInArrow(run, "a long, b long"))


def _in_blocks(buckets: DataFrame) -> DataFrame:
    """Splits buckets of over ``BLOCK`` nodes so that any two blocks meet in some task.

    ``block`` numbers the nodes where two blocks meet, and is -1 where one is alone:
    only there are its nodes compared with each other.
    """
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    mine = F.pmod(F.hash("node"), blocks)
    other = F.explode(F.sequence(F.lit(0), blocks - 1))
    return (buckets.withColumn("mine", mine).withColumn("other", other)
            .withColumn("bucket", F.when(F.col("size") <= BLOCK, F.col("bucket")).otherwise(
                F.xxhash64("bucket", F.least("mine", "other"), F.greatest("mine", "other"))))
            .withColumn("block", F.when(F.col("mine") == F.col("other"), F.lit(-1)).otherwise(F.col("mine")))
            .drop("mine", "other", "size"))


def near_duplicates(docs: DataFrame, width: int = 5, similarity: float = 0.8,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of near-duplicates: ``doc_id, n_shingles, component_id, kept``.

    Two texts are linked when the Jaccard similarity of their sets of ``width``-word
    shingles is at least ``similarity``; a group is all that links reach, named by its
    smallest id, and that document is kept. Ids are whole numbers.

    Texts with the same set count as one. Those that share a MinHash band are
    compared a batch of hashes at a time, and dropped once a similarity over the
    threshold has become improbable. Each first meets only its best partners; then
    candidates that are still in different groups are all compared. Links are
    confirmed on whole shingle sets.

    Null and empty texts have no shingles and stay alone. Rows that repeat an id are
    returned as often as they come. An empty table gives no rows.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "near-duplicates")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketches = stored(_sketches(texts, width), "sketches")
    nodes = stored(sketches.where("n > 0 and id is not null").groupBy("digest").agg(
        F.min("id").alias("node"), F.any_value("sig").alias("sig"), F.any_value("bands").alias("bands")), "nodes")

    banded = nodes.select("node", F.posexplode("bands").alias("band", "bucket"))
    shared = banded.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    buckets = stored(banded.join(shared, "bucket"), "buckets")
    sigs = nodes.select("node", "sig")

    # Rounds that try two partners for each node, then one that tries all that is left.
    groups = links = sets = None
    for turn, best_only in enumerate((True, True, False)):
        members = buckets.withColumn("group", F.col("node"))
        if turn:
            named = (buckets.join(sets.select("node"), "node").join(groups, "node", "left")
                     .withColumn("group", F.coalesce("component", "node")).drop("component"))
            apart = (named.groupBy("bucket").agg(F.min("group").alias("low"), F.max("group").alias("high"))
                     .where("low <> high").select("bucket"))
            members = named.join(apart, "bucket")
            # Whole sets decide in the last round, so short signatures are enough to prune.
            sigs = sets.select("node", "sig") if best_only else sets.withColumn("sig", F.substring("sig", 1, HASHES))
        found = _candidates(_in_blocks(members).join(sigs, "node"), similarity, best_only)
        pairs = stored(found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(),
                       f"pairs-{turn}")
        if not turn:
            involved = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
            sets = stored(_shingle_sets(texts.join(involved, texts["id"] == involved["node"], "left_semi"), width),
                          "sets")
        new = stored(_confirmed(pairs, sets, similarity), f"links-{turn}") if best_only else pairs
        links = new if links is None else links.union(new)
        groups = connected_components(links)
    same_set = sketches.select("id", "n", "digest").join(nodes.select("digest", "node"), "digest", "left")
    return (same_set.join(groups, "node", "left")
            .select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"),
                    F.coalesce("component", "node", "id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def _shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    """``node, shingles, sig`` with a long signature."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 1000) for i in range(0, batch.num_rows, 1000)):
                sets = [shingle_hashes(t.as_py(), width) for t in part.column(1)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([s.tobytes() for s in sets], pa.binary()),
                     pa.array([_short(signature(s, LONG_HASHES)) for s in sets], pa.binary())],
                    ["node", "shingles", "sig"])

    return texts.mapInArrow(run, "node long, shingles binary, sig binary").dropDuplicates(["node"])


def drop_near_duplicates(docs: DataFrame, width: int = 5, similarity: float = 0.8,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents of which one of each group stays, all columns as they came.

    Of a group the document with the smallest id stays. Each distinct pair of id and text
    is a document of its own here, so no text is lost where an id has several or none; of
    rows that repeat both, all stay or go.
    """
    key = F.xxhash64(F.col(id_col), F.col(text_col))
    groups = near_duplicates(docs.select(key.alias("key"), F.col(text_col).alias("text")), width, similarity, "key", "text")
    names = docs.select(key.alias("doc_id"), F.struct(F.col(id_col).isNull().alias("last"), F.col(id_col).alias("id"),
                                                      key.alias("key")).alias("name"))
    stay = groups.join(names, "doc_id").groupBy("component_id").agg(F.min("name")["key"].alias("_stay"))
    return docs.join(stay.select("_stay"), key == stay["_stay"], "left_semi")
