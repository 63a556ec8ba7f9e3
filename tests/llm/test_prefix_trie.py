"""The prefix trie against a plain computation over small made-up conversations."""

import hashlib
import random

from tillflow.llm import list_ranks, prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, depth string, bytes string"


def plain(rows, extra=()):
    talks = {c: [] for c in [*extra, *(r[0] for r in rows)]}
    for c, turn, role, text, *_ in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        talks[c].append((role or "", text or ""))
    members = {}
    for c, talk in talks.items():
        for d in range(len(talk) + 1):
            members.setdefault(tuple(talk[:d]), []).append(c)
    out = {}
    for node, ids in members.items():
        below = [n for n in members if n[:len(node)] == node]
        leaves = [n for n in below if not any(m[:-1] == n for m in members if m)]
        ends = ",".join(str(c) for c in sorted(ids) if len(talks[c]) == len(node))
        out[min(ids), len(node)] = (
            min(members[node[:-1]]) if node else None, len(ids), sum(len(n) == len(node) + 1 for n in below), len(leaves),
            sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n),
            hashlib.sha256(ends.encode()).hexdigest())
    return out


def result(df):
    return {(r["conv_id"], r["depth"]): tuple(r)[2:] for r in df.collect()}


def test_equals_a_plain_trie(spark, monkeypatch):
    # Short groups, so that siblings and stops take every path.
    monkeypatch.setattr(prefix_trie, "GROUP", 16)
    monkeypatch.setattr(prefix_trie, "PIECE", 3)
    monkeypatch.setattr(list_ranks, "SHORT", 20)
    rng = random.Random(1)
    rows = [(c, t, rng.choice(["user", None]) if t else "user", rng.choice(["é", "hi", ""]) if t % 3 else "hello", "x", "y")
            for c in range(-5, 115) for t in range(rng.randint(1, 6))]
    rows += [(200, 0, "user", "hello", "", ""), (200, 0, "user", "hello", "", ""), (200, None, None, None, "", "")]
    rows += [(c, 0, "user", f"only {c}", "", "") for c in range(300, 340)]
    turns = spark.createDataFrame(rows, SCHEMA)
    silent = spark.createDataFrame([(c,) for c in (-9, 1000, 3)], "conv_id long")
    assert result(prefix_trie.prefix_trie(turns, silent)) == plain(rows, (-9, 1000, 3))


def test_odd_conversations(spark):
    assert result(prefix_trie.prefix_trie(spark.createDataFrame([], SCHEMA))) == {}
    rows = [(7, 1, "user", "long " * 50_000, "", ""), (8, 1, "user", "long " * 50_000, "", "")]
    lost = spark.createDataFrame([*rows, (None, 1, "user", "x", "", "")], SCHEMA)
    assert result(prefix_trie.prefix_trie(lost)) == plain(rows)


def test_places_in_lists(spark, monkeypatch):
    monkeypatch.setattr(list_ranks, "SHORT", 5)
    order = random.Random(2).sample(range(900), 900)
    links = [(a, b) for a, b in zip(order, [*order[1:600], None, *order[601:], None])]
    got = dict(map(tuple, list_ranks.steps_to_end(spark.createDataFrame(links, "at long, next long")).collect()))
    assert got == {a: (600 - i if i < 600 else 900 - i) for i, a in enumerate(order)}
