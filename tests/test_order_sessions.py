"""Buying sessions from a stream equal a row-by-row walk, for any arrival order and batch size."""

import random
from datetime import datetime, timedelta

import pytest

from tillflow.streaming import order_sessions


def walked(rows):
    """Sessions found by walking each buyer's distinct rows in order of time."""
    found = []
    readable = {r for r in rows if r[1] not in (None, "-") and r[3] not in (None, "soon")}
    for row in sorted(readable, key=lambda r: (r[1], r[3])):
        at = datetime.strptime(row[3], "%Y-%m-%d %H:%M:%S.0")
        if not found or found[-1][0] != row[1] or at - found[-1][2] > timedelta(minutes=30):
            found.append([row[1], at, at, set(), 0, 0.0])
        session = found[-1]
        session[2] = at
        session[3].add(row[0])
        session[4] += 1
        if row[4] is not None and row[5] is not None and row[5] == row[5]:
            session[5] += row[4] * row[5]
    return {(s[0], s[1]): (s[2], len(s[3]), s[4], pytest.approx(s[5])) for s in found}


def test_sessions_for_any_arrival(spark, tmp_path):
    draw = random.Random(5)  # made-up orders; one buyer has most of them
    start = datetime(2018, 3, 24, 22)
    rows = [(f"o{draw.randrange(90)}", draw.choice(["hot", "hot", "hot", "b", "B", "-", None]), f"s{draw.randrange(3)}",
             (start + timedelta(minutes=10 * draw.randrange(400))).strftime("%Y-%m-%d %H:%M:%S.0"),
             draw.choice([1, 2, None]), draw.choice([0.0, 2.5, -1.0, None]), 3.0, 1) for _ in range(240)]
    rows += [("edge", "c", "s", f"2018-03-01 {t}.0", 1, 1.0, 1.0, 1)
             for t in ("10:29:59", "10:59:59", "11:30:00", "12:00:00")]
    rows += [("gift", "d", "s", "2018-03-01 10:00:00.0", 1, None, 1.0, 1), ("x", "d", "s", "soon", 1, 1.0, 1.0, 1)]
    rows += rows[::7]
    want = walked(rows)
    for files in (1, 4):
        draw.shuffle(rows)
        base = f"{tmp_path}/{files}"
        for half in (rows[::2], rows[1::2]):  # the second run resumes from the first one's checkpoint
            spark.createDataFrame(half, order_sessions.LOG_DDL).coalesce(2).write.mode("append").parquet(f"{base}/log")
            stored = order_sessions.store_order_log(spark, f"{base}/log", f"{base}/table", f"{base}/state", files)
        assert stored.count() == stored.distinct().count() == sum(lines for _, _, lines, _ in want.values())
        got = {(r[0], r[1]): tuple(r[2:]) for r in order_sessions.sessions(stored).collect()}
        assert got == want
