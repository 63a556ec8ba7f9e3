"""Bottom-k fingerprints of texts: the smallest hashes of their word shingles.

All functions take and return columns. A fingerprint is a sorted array of 40-bit
hashes; with fewer than ``k`` of them it holds every shingle and estimates are exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
K = 256
WIDTH = 5
HASH_BITS = 40


def with_fingerprint(df: DataFrame, text_col: str, name: str, k: int = K, width: int = WIDTH) -> DataFrame:
    """Adds the fingerprint of a text column.

    A text of fewer than ``width`` words is one shingle; null, empty and blank texts
    have an empty fingerprint. Equal texts have equal fingerprints.
    """
    words = F.array_remove(F.split(F.coalesce(F.col(text_col), F.lit("")), SPACE), "")
    # The hashes are a column of their own, as the shingles below read them many times.
    hashed = df.withColumn("_words", F.transform(words, lambda w: F.xxhash64(w)))
    h = F.col("_words")
    shingles = F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(h) - width, F.lit(0))),
        lambda i: F.shiftrightunsigned(F.xxhash64(*[F.get(h, i + j) for j in range(width)]), 64 - HASH_BITS))
    smallest = F.slice(F.sort_array(F.array_distinct(shingles)), 1, k)
    return hashed.withColumn(name, F.when(F.size(h) > 0, smallest).otherwise(
        F.array().cast("array<bigint>"))).drop("_words")


def merge(a: Column, b: Column, k: int = K) -> Column:
    """The fingerprint of two parts' shingles together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def resemblance(a: Column, b: Column, k: int = K) -> Column:
    """Estimated share of common shingles among all of both texts; 1 for two empty ones."""
    both = merge(a, b, k)
    common = F.size(F.array_intersect(F.array_intersect(a, b), both))
    return F.when(F.size(both) == 0, 1.0).otherwise(common / F.size(both))


def distinct_shingles(a: Column, k: int = K) -> Column:
    """Estimated number of distinct shingles."""
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise(
        (k - 1) * F.lit(float(1 << HASH_BITS)) / F.element_at(a, k))


def containment(a: Column, b: Column, k: int = K) -> Column:
    """Estimated share of the first text's shingles that the second has; 1 if it has none."""
    common = resemblance(a, b, k) * distinct_shingles(merge(a, b, k), k)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), common / distinct_shingles(a, k)))


def as_text(a: Column) -> Column:
    """A fingerprint as hexadecimal numbers parted by commas."""
    return F.array_join(F.transform(a, lambda x: F.hex(x)), ",")
