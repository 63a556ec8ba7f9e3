"""Product analytics: top-N rankings, readable labels, headline figures and the
unit-price distribution.

Rankings aggregate per product (combined map-side, so a best-seller costs one
partial row per task) and take the top N with ``orderBy().limit()``, which
Spark plans as a per-partition top-N followed by a merge of N rows per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.functions.expressions import unicode_trim
from tillflow.session import materialize

PRICE_BINS = 49   # 50 log-spaced edges between the smallest and largest positive price


def product_key(tx: DataFrame) -> str:
    """The column that tells products apart: their code, or their name in tables without codes."""
    if "StockCode" in tx.columns:
        return "StockCode"
    if "Description" in tx.columns:
        return "Description"
    raise ValueError("products need a StockCode or Description column")


def _lines(tx: DataFrame):
    """Number of order lines, of plain lines or of :func:`product_totals`."""
    return F.sum("lines") if "lines" in tx.columns else F.count(F.lit(1))


def _money(name: str):
    """A sum of money without the error of floating point, so that equal totals tie."""
    return F.sum(F.col(name).try_cast("decimal(27,6)"))


def product_totals(tx: DataFrame) -> DataFrame:
    """Units, sales and ``lines`` per product, name and price, stored once.

    It has the column names of the lines it sums up, so the rankings, labels, headline
    figures and quartiles below take it in their place. Jobs that need several of them
    then read the transactions once.
    """
    product_key(tx)
    keys = [c for c in ("StockCode", "Description", "UnitPrice") if c in tx.columns]
    return materialize(tx.groupBy(*keys).agg(
        F.sum("Quantity").alias("Quantity"), _money("TotalPrice").alias("TotalPrice"),
        F.count(F.lit(1)).alias("lines")))


def _top(tx: DataFrame, value, name: str, n: int, cast: str) -> DataFrame:
    key = product_key(tx)
    totals = tx.where(F.col(key).isNotNull()).groupBy(key).agg(value.alias(name))
    top = totals.orderBy(F.col(name).desc_nulls_last(), F.col(key).asc()).limit(n)
    # Numbering runs over the n rows left after the limit.
    rank = F.row_number().over(Window.orderBy(F.col(name).desc_nulls_last(), F.col(key).asc()))
    return top.select(rank.cast("int").alias("rank"), key, F.col(name).cast(cast).alias(name))


def top_quantity(tx: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` products by units sold, ties to the smaller key."""
    return _top(tx, F.coalesce(F.sum("Quantity"), F.lit(0)), "units", n, "long")


def top_revenue(tx: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` products by sales, ties to the smaller key."""
    return _top(tx, F.coalesce(_money("TotalPrice"), F.lit(0)), "sales", n, "double")


def product_labels(tx: DataFrame) -> DataFrame:
    """The most frequent trimmed, non-blank description per code (smallest text on a
    tie), or the code itself when it has none. Without codes, a name is its own label.

    Two-phase: counts per (code, label) combine map-side, then one ``min`` over
    (-count, label) per code.
    """
    if product_key(tx) == "Description":
        return tx.where("Description is not null").select("Description").distinct() \
            .withColumn("label", F.col("Description"))
    name = unicode_trim(F.col("Description")) if "Description" in tx.columns else F.lit(None).cast("string")
    pairs = tx.where(F.col("StockCode").isNotNull()).groupBy(
        "StockCode", F.when(name != "", name).alias("__label")).agg(_lines(tx).alias("count"))
    best = pairs.groupBy("StockCode").agg(
        F.min(F.when(F.col("__label").isNotNull(),
                     F.struct((-F.col("count")).alias("k"), F.col("__label").alias("label"))))
        .alias("__best"))
    return best.select("StockCode",
                       F.coalesce(F.col("__best.label"), F.col("StockCode")).alias("label"))


def label_ranking(ranking: DataFrame, labels: DataFrame) -> DataFrame:
    """Add each ranked product's label; the ranking has at most N rows, so only those
    products' labels are looked up (a semi join prunes the label aggregate's input)."""
    key = product_key(ranking)
    return ranking.join(labels.join(ranking.select(key), key, "left_semi"), key, "left")


def product_kpis(tx: DataFrame) -> DataFrame:
    """Distinct products, total units (truncated), median positive price (0 if
    none) and the top product by sales with its label and value."""
    key = product_key(tx)
    totals = product_totals(tx)
    lead = label_ranking(top_revenue(totals, 1), product_labels(totals)) \
        .select(F.struct(F.col(key).alias("code"), F.col("label"), F.col("sales"))).scalar()
    median = price_quantiles(totals, [0.5]).scalar()[0] if "UnitPrice" in tx.columns else F.lit(None)
    base = totals.agg(F.countDistinct(key).cast("long").alias("products"),
                      F.coalesce(F.sum("Quantity"), F.lit(0)).cast("long").alias("total_units"))
    return base.select("products", "total_units",
                       F.coalesce(median, F.lit(0.0)).cast("double").alias("median_price"),
                       lead["code"].alias("top_code"), lead["label"].alias("top_label"),
                       lead["sales"].cast("double").alias("top_sales"))


def top_product_facts(top_qty: DataFrame, top_rev: DataFrame, labels: DataFrame) -> DataFrame:
    """Leader, its label and value, list length and total for both rankings."""
    def facts(ranking: DataFrame, value: str, measure: str) -> DataFrame:
        labelled = label_ranking(ranking, labels).withColumnRenamed(product_key(ranking), "code")
        return labelled.agg(
            F.min_by(F.struct("code", "label", value), F.col("rank")).alias("lead"),
            F.count(F.lit(1)).alias("n"), F.sum(value).alias("total"),
        ).select(
            F.lit(measure).alias("measure"),
            F.col("lead.code").alias("leader_code"),
            F.col("lead.label").alias("leader_label"),
            F.col(f"lead.{value}").cast("double").alias("leader_value"),
            F.col("n").cast("long").alias("list_length"),
            F.coalesce(F.col("total"), F.lit(0)).cast("double").alias("list_total"))
    return facts(top_qty, "units", "quantity").unionByName(facts(top_rev, "sales", "revenue"))


def product_report(tx: DataFrame, n: int = 10) -> DataFrame:
    """Both rankings in one table, with the number of distinct products in each row.

    Products are told apart by their code, or by their name as written where the
    table has no codes; a table with neither is refused.
    """
    totals = product_totals(tx)
    key = product_key(totals)
    products = totals.agg(F.countDistinct(key)).scalar()

    def rows(ranking: DataFrame, value: str, measure: str) -> DataFrame:
        return ranking.select(F.lit(measure).alias("measure"), "rank", F.col(key).alias("product"),
                              F.col(value).cast("double").alias("value"), products.alias("products"))
    return rows(top_quantity(totals, n), "units", "quantity").unionByName(
        rows(top_revenue(totals, n), "sales", "revenue"))


def segment_top_products(tx: DataFrame, segments: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` codes with most sales in each customer segment, with units and buyers.

    Lines are summed per customer and code before they meet the segments, so a customer
    with a large share of all lines brings one row per product to the join, and the
    buyers of a code are its rows.
    """
    bought = tx.where("CustomerID is not null and StockCode is not null").groupBy("CustomerID", "StockCode").agg(
        F.coalesce(_money("TotalPrice"), F.lit(0)).alias("sales"), F.sum("Quantity").alias("units"))
    totals = bought.join(segments.select("CustomerID", "Label"), "CustomerID").groupBy("Label", "StockCode").agg(
        F.sum("sales").alias("sales"), F.coalesce(F.sum("units"), F.lit(0)).alias("units"),
        F.count(F.lit(1)).alias("buyers"))
    rank = F.row_number().over(Window.partitionBy("Label").orderBy(F.desc("sales"), "StockCode"))
    top = totals.withColumn("rank", rank).where(F.col("rank") <= n)
    names = product_labels(tx).withColumnRenamed("label", "product")
    return top.join(names, "StockCode", "left").select(
        "Label", "rank", "StockCode", "product", F.col("sales").cast("double").alias("sales"),
        F.col("units").cast("long").alias("units"), "buyers")


def price_histogram(tx: DataFrame, bins: int = PRICE_BINS) -> DataFrame:
    """Order lines per log-spaced unit-price bin over positive prices.

    Edges are ``bins + 1`` points evenly spaced in log10 from the smallest to the
    largest price; bin b holds [edge b-1, edge b), the last also the maximum. If
    all prices are equal every line is in bin 1. Always ``bins`` rows.
    """
    spark = SparkSession.getActiveSession()
    # One row for each price, stored once: the bounds and the bins both read it.
    logp = materialize(tx.where(F.col("UnitPrice") > 0).groupBy("UnitPrice").agg(_lines(tx).alias("n"))
                       .select(F.log10("UnitPrice").alias("lp"), "n"))
    bounds = logp.agg(F.struct(F.min("lp").alias("lo"), F.max("lp").alias("hi"))).scalar()
    lo, hi = bounds["lo"], bounds["hi"]
    width = (hi - lo) / bins
    raw_bin = F.floor((F.col("lp") - lo) / width).cast("int") + 1
    b = F.when(hi == lo, F.lit(1)).otherwise(F.least(F.greatest(raw_bin, F.lit(1)), F.lit(bins)))
    counts = logp.groupBy(b.alias("bin")).agg(F.sum("n").alias("lines"))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return grid.join(counts, "bin", "left").select(
        "bin",
        F.pow(F.lit(10.0), lo + (F.col("bin") - 1) * width).alias("lower"),
        F.pow(F.lit(10.0), lo + F.col("bin") * width).alias("upper"),
        F.coalesce(F.col("lines"), F.lit(0)).cast("long").alias("lines"))


def price_quantiles(tx: DataFrame, shares: list[float]) -> DataFrame:
    """One row with an array: the exact quantiles of positive prices over order lines,
    interpolated between neighbours; null when there are none.

    Lines are counted per price. The prices are then sorted over many tasks, and each
    task's running count starts at the total of those before it.
    """
    counts = tx.where(F.col("UnitPrice") > 0).groupBy("UnitPrice").agg(_lines(tx).alias("n"))
    placed = materialize(counts.repartitionByRange("UnitPrice").withColumn("part", F.spark_partition_id()))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("part").agg(F.sum("n").alias("total")).select(
        "part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("offset"))
    running = F.sum("n").over(Window.partitionBy("part").orderBy("UnitPrice"))
    ranked = placed.join(offsets, "part").select("UnitPrice", (F.col("offset") + running).alias("upto"))
    last = placed.agg(F.sum("n") - 1).scalar()

    def at(position):
        return F.min(F.when(F.col("upto") > position, F.col("UnitPrice")))

    found = []
    for share in shares:
        position = last * F.lit(share)
        low, high = at(F.floor(position)), at(F.ceil(position))
        found.append(low + (high - low) * (position - F.floor(position)))
    return ranked.agg(F.array(*found).alias("quantiles"))


def price_quartiles(tx: DataFrame) -> DataFrame:
    """Exact 25th, 50th and 75th percentiles of positive prices."""
    q = F.col("quantiles")
    return price_quantiles(tx, [0.25, 0.5, 0.75]).select(
        q[0].cast("double").alias("p25"), q[1].cast("double").alias("p50"), q[2].cast("double").alias("p75"))


def approx_price_quartiles(tx: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Quartiles from mergeable quantile sketches (rank error about 1/accuracy)."""
    q = F.percentile_approx("UnitPrice", [0.25, 0.5, 0.75], accuracy)
    return tx.where(F.col("UnitPrice") > 0).agg(q.alias("q")).select(
        F.col("q")[0].cast("double").alias("p25"), F.col("q")[1].cast("double").alias("p50"),
        F.col("q")[2].cast("double").alias("p75"))


def approx_top_products(tx: DataFrame, share: float = 0.01) -> DataFrame:
    """Products carrying at least ``share`` of all units, with their unit totals.

    Per-product unit sums combine map-side into one row per product, so this
    exact heavy-hitter answer costs a single shuffle of the product keys; the
    threshold comes from a scalar subquery over the same totals.
    """
    key = product_key(tx)
    totals = tx.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.coalesce(F.sum("Quantity"), F.lit(0)).alias("units"))
    grand = totals.select(F.sum("units")).scalar()
    return totals.where(F.col("units") >= grand * share).select(
        key, F.col("units").cast("long").alias("units"))
