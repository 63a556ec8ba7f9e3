import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from tillflow.functions import dates


def _parse(spark, values, dtype="string", dayfirst=None):
    df = spark.createDataFrame([(v,) for v in values], f"d {dtype}")
    out = dates.convert_date(df, "d", dayfirst)
    return [r["d"] for r in out.collect()]


def test_written_times_are_read_back(spark):
    rng = random.Random(1)
    forms = ["{0.month}/{0.day}/{0.year} {0.hour}:{0.minute:02}", "{0:%Y-%m-%d %H:%M}", "{0:%Y-%m-%dT%H:%M:%S}",
             "{0:%Y/%m/%d %H:%M}", "{0:%Y%m%d%H%M%S}", " {0:%Y%m%d%H%M} "]
    times = [datetime(2009, 12, 1) + timedelta(minutes=rng.randrange(1_000_000)) for _ in range(60)]
    assert _parse(spark, [forms[i % 6].format(t) for i, t in enumerate(times)]) == times


def test_days_first_if_most_of_the_column_says_so(spark):
    days = [datetime(2011, 5, d) for d in (3, 8, 19, 27)]
    assert _parse(spark, [f"{d:%d/%m/%Y}" for d in days]) == days


def test_short_compact_dates_begin_their_period(spark):
    assert _parse(spark, [2011, 201107, 20110719, 2011071915], "bigint") == [
        datetime(2011, 1, 1), datetime(2011, 7, 1), datetime(2011, 7, 19), datetime(2011, 7, 19, 15)]


def test_seconds_and_days_since_an_epoch(spark):
    # These seconds aren't compact dates, as their month would be 00.
    t = datetime(1970, 1, 1) + timedelta(seconds=1_300_004_321)
    assert _parse(spark, [str(1_300_004_321 * 10 ** k) for k in (0, 3, 6, 9)]) == [t] * 4
    day = datetime(2011, 3, 13)
    assert _parse(spark, [(day - datetime(1899, 12, 30)).days + 0.25], "double") == [day + timedelta(hours=6)]


def test_compact_beats_unix_and_invalid_compact_is_null(spark):
    assert _parse(spark, ["1701011200", "20261340"]) == [datetime(1701, 1, 12), None]


def test_junk_blank_and_null(spark):
    # Made-up junk values for the test.
    assert _parse(spark, ["not-a-date", "", None, "00/00/0000", "TBD"]) == [None] * 5


def test_vote_counts_slash_and_dash_only(spark):
    df = spark.createDataFrame([("13/1/2010",), ("1-14-2010",), ("1-15-2010",), ("31.12.2010",)], "d string")
    row = dates.dayfirst_votes(df, "d").first()
    assert (row["first_over_12"], row["second_over_12"], row["day_first"]) == (1, 2, False)


def test_numeric_rule_names(spark):
    df = spark.createDataFrame([("1701011200",), ("44197.5",), ("1704067200000",)], "v string")
    out = dates.with_numeric_date(df, F.col("v"), "parsed", "rule")
    assert [r["rule"] for r in out.collect()] == ["compact", "serial", "unix_ms"]


def test_parse_runs_once_per_row(spark):
    df = spark.createDataFrame([("12/1/2010 8:26",)], "d string")
    out = dates.with_parsed_date(df, F.col("d"), "ts").where(F.col("ts").isNotNull())
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    filters = [line for line in plan.splitlines() if "Filter" in line]
    assert filters and not any("try_make_timestamp_ntz" in line for line in filters)
