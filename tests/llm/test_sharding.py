"""Laws of sharding on small made-up documents."""

import random
import zlib
from collections import Counter, defaultdict

import pytest

from tillflow.llm import sharding

SCHEMA = "doc_id long, text string, source string, lang string, n_chars long, size string, shard string"


def documents(n, seed=1):
    rng = random.Random(seed)
    return [(i, rng.choice(["é", "ab", "x "]) * rng.randint(0, 60) + str(i), rng.choice("aaaabc"),
             rng.choice(["en", "de", None]), rng.randint(0, 99), "?", "?") for i in range(n)]


def dealt(spark, rows, **how):
    got = sharding.shard(spark.createDataFrame(rows, SCHEMA), **how).collect()
    places = defaultdict(list)
    for r in got:
        places[r["shard"]].append(r["slot"])
    assert len(got) == len(rows) and all(sorted(s) == list(range(len(s))) for s in places.values())
    return got


@pytest.mark.parametrize("shards", [1, 5])
def test_shards_have_near_equal_bytes(spark, shards):
    rows = documents(3000)
    got = dealt(spark, rows, shards=shards)
    texts = {r[0]: r[1].encode() for r in rows}
    assert all((r["size"], r["text_crc32"]) == (len(texts[r["doc_id"]]) + 1, zlib.crc32(texts[r["doc_id"]])) for r in got)
    bytes_of = Counter()
    for r in got:
        bytes_of[r["shard"]] += r["size"]
    assert set(bytes_of) == set(range(shards))
    mean = sum(bytes_of.values()) / shards
    assert all(abs(b / mean - 1) < 0.02 for b in bytes_of.values())
    if shards > 1:
        assert sorted(got) == sorted(dealt(spark, random.Random(2).sample(rows, len(rows)), shards=shards))


def test_a_shard_holds_similar_metadata(spark):
    rows = [(i, f"text {i % 900:03}", "s", "en", i % 900, "", "") for i in range(900)]
    got = dealt(spark, rows, target_bytes=9 * 900 // 4)
    of = defaultdict(list)
    for r in got:
        of[r["shard"]].append(r["doc_id"])
    assert len(of) == 4 and sorted((min(x), max(x)) for x in of.values()) == sorted(
        (min(x), min(x) + len(x) - 1) for x in of.values())


def test_copies_stay_together_unless_they_are_too_many(spark):
    few = [(10_000 + i, f"copy {i % 60}", "abc"[i % 3], "en", i, "", "") for i in range(300)]
    many = [(20_000 + i, "the same long text " * 3, "a", "en", 5, "", "") for i in range(1500)]
    got = dealt(spark, [*documents(3000), *few, *many], shards=8)
    of = defaultdict(set)
    for r in got:
        of[r["text_crc32"]].add(r["shard"])
    assert all(len(of[zlib.crc32(r[1].encode())]) == 1 for r in few)
    assert len(of[zlib.crc32(many[0][1].encode())]) > 1


def test_odd_documents(spark):
    assert dealt(spark, [], shards=8) == []
    rows = [(None, None, None, None, None, "", "")] * 3 + [(1, "", "x", None, 1, "", ""), (2, "w " * 200_000, "x", "", 2, "", "")]
    got = dealt(spark, rows, shards=4)
    assert sum(r["size"] == 1 for r in got) == 4 and {r["text_crc32"] for r in got if r["size"] == 1} == {0}
    assert len(dealt(spark, [(1, "a", "x", "y", 1, "", "")] * 5, target_bytes=100)) == 5
