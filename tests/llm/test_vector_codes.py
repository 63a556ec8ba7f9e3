"""Vector codes against a plain computation over small invented vectors."""

import hashlib
import math

import numpy as np
import pytest

from tillflow.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string, v int"


def plain(rows, parts, entries, rounds):
    """Codes by comparing every part with every entry."""
    rows = [r for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])]
    whole = {i: [math.floor(1024 * float(np.float32(x))) for x in v] for i, v, *_ in rows}
    width = len(next(iter(whole.values()))) // parts
    cut = {i: [v[p * width:(p + 1) * width] for p in range(parts)] for i, v in whole.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]

    def nearest(p, x):
        return min((sum((a - b) ** 2 for a, b in zip(x, e)), k) for k, e in enumerate(books[p]))

    for _ in range(rounds):
        sums = [{} for _ in range(parts)]
        for v in cut.values():
            for p, x in enumerate(v):
                sums[p].setdefault(nearest(p, x)[1], []).append(x)
        for p, found in enumerate(sums):
            for k, xs in found.items():
                books[p][k] = [sum(c) // len(xs) for c in zip(*xs)]
    best = {i: [nearest(p, x) for p, x in enumerate(v)] for i, v in cut.items()}
    error = {i: sum(d for d, _ in b) for i, b in best.items()}
    label = {r[0]: r[2] for r in rows}
    text = ",".join(str(x) for book in books for entry in book for x in entry)
    return {i: ("".join(f"{k:02x}" for _, k in b), error[i],
                sum(e for j, e in error.items() if label[j] == label[i]), hashlib.sha256(text.encode()).hexdigest())
            for i, b in best.items()}


@pytest.mark.parametrize("coarse", [False, True])
def test_codes_equal_a_plain_search(spark, coarse):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(9, 8))
    rows = []
    for i in range(400):
        v = centres[i % 9] + rng.normal(size=8) * 0.2
        v = np.round(v) / 512 if coarse else v  # few distinct values, so that many distances are equal
        rows.append((i * 7 % 400, [float(x) for x in v], None if i % 3 == 0 else i % 5, "?", 0))
    rows += [(900, None, 1, "?", 0), (901, [1.0] * 7 + [None], 1, "?", 0), (902, [math.nan] * 8, 1, "?", 0),
             (903, [math.inf] + [0.0] * 7, None, "?", 0)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r["vec_id"]: (r["code"], r["error"], r["label_error"], r["codebooks_sha256"])
           for r in vector_codes.compress(df, parts=2, entries=60).collect()}
    assert got == plain(rows, 2, 60, 4)


def test_odd_vectors(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert vector_codes.compress(empty).count() == 0
    rows = [(1, [3e38, 1.0], 1, "", 0), (1, [3e38, 1.0], 1, "", 0), (None, [1.0], None, "", 0), (2, [], 2, "", 0)]
    got = vector_codes.compress(spark.createDataFrame(rows, SCHEMA), parts=2).collect()
    assert len(got) == 4 and len({r["code"] for r in got if r["vec_id"] == 1}) == 1
    nameless = spark.createDataFrame([(None, [1.0, 2.0], 1, "", 0)] * 2, SCHEMA)
    assert [r["error"] for r in vector_codes.compress(nameless, parts=2).collect()] == [0, 0]


def test_the_tree_rules_out_entries():
    rng = np.random.default_rng(5)
    centres = rng.integers(-4000, 4000, (16, 6))
    entries = np.repeat(centres, 16, axis=0) + rng.integers(-20, 20, (256, 6))
    points = centres[rng.integers(0, 16, 3000)] + rng.integers(-30, 30, (3000, 6))
    tree = vector_codes.EntryTree(entries)
    compared = []
    plain_squared = vector_codes._squared
    vector_codes._squared = lambda p, e: compared.append(len(p) * len(e)) or plain_squared(p, e)
    try:
        entry, squared = tree.nearest(points)
    finally:
        vector_codes._squared = plain_squared
    every = plain_squared(points, entries)
    assert (entry == every.argmin(axis=1)).all() and (squared == every.min(axis=1)).all()
    assert sum(compared) < every.size / 4
