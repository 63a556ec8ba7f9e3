"""Customer RFM: recency, frequency and monetary metrics, 0/1 scores against the
customer means, eight segments and their summaries.

Plan shape: one aggregation by customer (a two-phase distinct count, combined
map-side, so a customer holding a large share of rows costs one partial row per
task), then global scalars - the snapshot date and the three means - brought in
as scalar subqueries. Spark computes each scalar once and inlines it, so no join
or single-partition window over customers is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.session import materialize

# The eight segments: (RFM code, label, display order, key group, churn-risk group,
# growth group). Code digits are the R, F and M scores.
SEGMENTS = [
    ("111", "key_value", 1, True, False, False),
    ("011", "key_retain", 2, True, False, False),
    ("101", "key_develop", 3, True, False, True),
    ("001", "key_winback", 4, True, True, False),
    ("110", "general_value", 5, False, False, False),
    ("010", "general_retain", 6, False, False, False),
    ("100", "general_develop", 7, False, False, True),
    ("000", "general_winback", 8, False, True, False),
]

SUMMARY_COLUMNS = ["rfm_code", "Label", "display_order", "customers", "share_pct", "avg_monetary"]


def _label_of(code: Column) -> Column:
    pairs = []
    for c, label, *_ in SEGMENTS:
        pairs += [F.lit(c), F.lit(label)]
    return F.element_at(F.create_map(*pairs), code)


def _segments_array() -> Column:
    """The eight segments as an array of structs, for exploding next to any key."""
    return F.array(*[
        F.struct(F.lit(c).alias("rfm_code"), F.lit(label).alias("Label"),
                 F.lit(order).alias("display_order"))
        for c, label, order, *_ in SEGMENTS
    ])


def rfm_metrics(tx: DataFrame, by: list[str] | None = None,
                customer_keys: list[str] | None = None) -> DataFrame:
    """Per customer: ``Recency`` (whole days to the snapshot), ``Frequency``
    (distinct invoices) and ``Monetary`` (total sales, 0 when all null).

    The snapshot is the latest non-null InvoiceDate over all rows, those without
    a customer included, plus one day. With ``by`` (for instance ``["Country"]``)
    each group gets its own snapshot and the output carries the ``by`` columns.
    ``customer_keys`` names the columns identifying a customer (default
    ``CustomerID``; for instance ``["source", "CustomerID"]``); a null last key
    means no customer.
    """
    by = by or []
    keys = [k for k in (customer_keys or ["CustomerID"]) if k not in by]
    # One row per customer (plus the no-customer group, which still counts for the
    # snapshot). It is stored once: the snapshot, the means and the summaries
    # all read it, instead of each re-running the transaction plan.
    per_customer = materialize(tx.groupBy(*by, *keys).agg(
        F.max("InvoiceDate").alias("last"),
        F.countDistinct("InvoiceNo").alias("Frequency"),
        F.coalesce(F.sum("TotalPrice"), F.lit(0.0)).cast("double").alias("Monetary"),
    ))
    return metrics_of_totals(per_customer, by, keys)


def metrics_of_totals(per_customer: DataFrame, by: list[str] | None = None,
                      keys: list[str] | None = None) -> DataFrame:
    """Metrics from each customer's ``last`` purchase, ``Frequency`` and ``Monetary``.

    For totals that are kept from one run to the next; see :func:`rfm_metrics`.
    """
    by, keys = by or [], keys or ["CustomerID"]
    if by:
        # One snapshot per group: a small aggregate joined back on the group key.
        snap = per_customer.groupBy(*by).agg(
            F.timestamp_add("DAY", F.lit(1), F.max("last")).alias("__snapshot"))
        joined = per_customer.join(snap, by, "inner")
        snapshot = F.col("__snapshot")
    else:
        snapshot = per_customer.select(
            F.timestamp_add("DAY", F.lit(1), F.max("last"))).scalar()
        joined = per_customer
    out = joined.where(F.col(keys[-1]).isNotNull()).select(
        *by, *keys,
        F.extract(F.lit("DAY"), snapshot - F.col("last")).cast("long").alias("Recency"),
        F.col("Frequency").cast("long").alias("Frequency"),
        "Monetary",
    )
    return out


def _exact(name: str):
    """A sum of money without the error of floating point, to a millionth."""
    return F.col(name).try_cast("decimal(27,6)")


def rfm_scores(metrics: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Add 0/1 scores against the mean over customers (per ``by`` group if given).

    R_score is 1 below the mean Recency, F_score and M_score 1 above their means; a
    value equal to its mean, or a null Recency, scores 0. Comparisons are made as
    ``x * n`` against the exact sum so a value at the mean is never mis-scored.
    """
    by = by or []
    stats = [
        F.sum("Recency").alias("__sr"), F.count("Recency").alias("__nr"),
        F.sum("Frequency").alias("__sf"), F.count(F.lit(1)).alias("__n"),
        F.sum(_exact("Monetary")).alias("__sm"),
    ]
    if by:
        joined = metrics.join(metrics.groupBy(*by).agg(*stats), by, "inner")
        s = {k: F.col(k) for k in ("__sr", "__nr", "__sf", "__n", "__sm")}
    else:
        # One scalar subquery returning a struct: the means are computed once.
        one = metrics.agg(F.struct(*stats).alias("__stats")).scalar()
        s = {k: one[k] for k in ("__sr", "__nr", "__sf", "__n", "__sm")}
        joined = metrics
    ids = [c for c in metrics.columns if c not in by and c not in ("Recency", "Frequency", "Monetary")]
    r = F.coalesce(F.col("Recency").cast("decimal(38,0)") * s["__nr"] < s["__sr"], F.lit(False))
    f = F.col("Frequency").cast("decimal(38,0)") * s["__n"] > s["__sf"]
    m = _exact("Monetary") * s["__n"].cast("decimal(10,0)") > s["__sm"]
    return joined.select(
        *by, *ids, "Recency", "Frequency", "Monetary",
        r.cast("int").alias("R_score"),
        F.coalesce(f, F.lit(False)).cast("int").alias("F_score"),
        F.coalesce(m, F.lit(False)).cast("int").alias("M_score"),
    )


def rfm_segments(scores: DataFrame) -> DataFrame:
    """Add ``rfm_code`` (the three scores as text) and its segment ``Label``."""
    code = F.concat(F.col("R_score").cast("string"), F.col("F_score").cast("string"),
                    F.col("M_score").cast("string"))
    return scores.withColumn("rfm_code", code).withColumn("Label", _label_of(F.col("rfm_code")))


def analyze_all(tx: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Metrics, scores and segments in one plan."""
    return rfm_segments(rfm_scores(rfm_metrics(tx, by), by))


def segment_summary(segments: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Customers, share of customers and mean spend per segment; always eight rows
    (per ``by`` group), empty segments reporting 0 in all three.
    """
    by = by or []
    counts = segments.groupBy(*by, "rfm_code").agg(
        F.count(F.lit(1)).alias("__k"), F.sum("Monetary").alias("__m"))
    if by:
        grid = segments.select(*by).distinct() \
            .select(*by, F.explode(_segments_array()).alias("__s")).select(*by, "__s.*")
        totals = counts.groupBy(*by).agg(F.sum("__k").alias("__total"))
        joined = grid.join(counts, by + ["rfm_code"], "left").join(totals, by, "left")
        total = F.col("__total")
    else:
        spark = SparkSession.getActiveSession()
        grid = spark.range(1).select(F.explode(_segments_array()).alias("__s")).select("__s.*")
        joined = grid.join(counts, ["rfm_code"], "left")
        total = counts.select(F.sum("__k")).scalar()
    k = F.coalesce(F.col("__k"), F.lit(0)).cast("long")
    return joined.select(
        *by, "rfm_code", "Label", F.col("display_order").cast("int").alias("display_order"),
        k.alias("customers"),
        F.coalesce(k * 100.0 / total, F.lit(0.0)).cast("double").alias("share_pct"),
        F.coalesce(F.col("__m") / F.col("__k"), F.lit(0.0)).cast("double").alias("avg_monetary"),
    )


def rfm_kpis(metrics: DataFrame) -> DataFrame:
    """Customer count and mean Recency (over non-null), Frequency and Monetary."""
    return metrics.agg(
        F.count(F.lit(1)).cast("long").alias("customers"),
        F.avg("Recency").cast("double").alias("avg_recency"),
        F.avg("Frequency").cast("double").alias("avg_frequency"),
        F.avg("Monetary").cast("double").alias("avg_monetary"),
    )


def segment_health(summary: DataFrame) -> DataFrame:
    """Headline figures over the eight-row summary.

    Segments in use, the key-customer share (codes 111, 011, 101, 001), the
    largest segment (earliest in display order on a tie) and its share, and the
    churn-risk (001, 000) and growth (101, 100) shares.
    """
    key = [c for c, _, _, k, _, _ in SEGMENTS if k]
    risk = [c for c, _, _, _, r, _ in SEGMENTS if r]
    growth = [c for c, _, _, _, _, g in SEGMENTS if g]
    total = F.sum("customers")

    def share(codes: list[str]) -> Column:
        part = F.sum(F.when(F.col("rfm_code").isin(*codes), F.col("customers")).otherwise(0))
        return F.coalesce(part * 100.0 / F.nullif(total, F.lit(0)), F.lit(0.0)).cast("double")

    largest = F.min_by(F.struct("Label", "customers"),
                       F.struct((-F.col("customers")).alias("k"), F.col("display_order")))
    return summary.agg(
        F.count_if(F.col("customers") > 0).cast("int").alias("non_empty_segments"),
        share(key).alias("key_share_pct"),
        F.when(total > 0, largest["Label"]).alias("largest_label"),
        F.coalesce(F.when(total > 0, largest["customers"] * 100.0 / total), F.lit(0.0))
        .cast("double").alias("largest_share_pct"),
        share(risk).alias("risk_share_pct"),
        share(growth).alias("growth_share_pct"),
    )


def rfm_scatter(segments: DataFrame) -> DataFrame:
    """Chart data per customer: Recency, Frequency, Label and a marker size
    ``8 + 20 * log10(max(Monetary, 0) + 1)``."""
    size = F.lit(8.0) + F.lit(20.0) * F.log10(F.greatest(F.col("Monetary"), F.lit(0.0)) + 1)
    ids = [c for c in segments.columns if c not in (
        "Recency", "Frequency", "Monetary", "R_score", "F_score", "M_score", "rfm_code", "Label")]
    return segments.select(*ids, "Recency", "Frequency", "Label",
                           size.cast("double").alias("size"))
