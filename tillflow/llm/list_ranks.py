"""Places in linked lists that are spread over a cluster."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.session import materialize

#: One element in so many is a stop, where pointers wait.
SPACING = 16
#: A list of stops of at most this length is walked by the driver.
SHORT = 1 << 15


def steps_to_end(links: DataFrame) -> DataFrame:
    """``at, left``: how many elements a list has from each one on, itself included.

    ``links`` has ``at, next``, each element once, with a null ``next`` at the end.
    Every pointer jumps twice as far in each round until it meets a stop, and the stops
    make a shorter list that is ranked in the same way. So only the first few rounds
    touch all elements, however long the list is.
    """
    return _ranked(links.select("at", "next", F.lit(1).cast("long").alias("steps")), 0)


def _is_stop(key: Column, level: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(level), key), F.lit(SPACING)) == 0


def _ranked(links: DataFrame, level: int) -> DataFrame:
    state = materialize(links.withColumn("waits", F.col("next").isNull() | _is_stop(F.col("next"), level)))
    while not state.where("not waits").isEmpty():
        ahead = state.select(F.col("at").alias("next"), F.col("next").alias("then"),
                             F.col("steps").alias("more"), F.col("waits").alias("then_waits"))
        moved = state.where("not waits").join(ahead, "next").select(
            "at", F.col("then").alias("next"), (F.col("steps") + F.col("more")).alias("steps"),
            F.col("then_waits").alias("waits"))
        state = materialize(state.where("waits").unionByName(moved))
    stops = state.where(_is_stop(F.col("at"), level)).select("at", "next", "steps")
    if len(few := stops.limit(SHORT + 1).collect()) > SHORT:
        ranks = _ranked(stops, level + 1)
    else:
        ranks = stops.sparkSession.createDataFrame(
            _walked({r["at"]: (r["next"], r["steps"]) for r in few}),
            f"at {links.schema['at'].dataType.simpleString()}, left long")
    return (state.join(ranks.select(F.col("at").alias("next"), F.col("left").alias("rest")), "next", "left")
            .select("at", (F.col("steps") + F.coalesce("rest", F.lit(0))).alias("left")))


def _walked(links: dict) -> list[tuple]:
    """Steps from each stop to the end of its list."""
    left: dict = {None: 0}
    for at in links:
        path = []
        while at not in left:
            path.append(at)
            at = links[at][0]
        for at in reversed(path):
            following, steps = links[at]
            left[at] = steps + left[following]
    del left[None]
    return list(left.items())
