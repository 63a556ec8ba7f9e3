"""Exact de-duplication by content hash, with the bytes compared inside a hash group."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: White space that separates words: space, tab, line feed, vertical tab, form feed, return.
SPACE = r"[\x20\x09-\x0D]+"


def normalized(text: Column) -> Column:
    """The text with each run of white space replaced by one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACE, " ")


def content_hash(text: Column) -> Column:
    """128-bit hash of a text, as binary."""
    return F.unhex(F.md5(text))


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                digest: Callable[[Column], Column] = content_hash) -> DataFrame:
    """For every document the one that stays of its group of equal texts.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``. Texts are equal when
    :func:`normalized` gives the same bytes. Texts meet by their 128-bit hash; the
    grouping then compares the texts themselves, so two texts whose hashes collide
    stay apart. Each task first folds its own copies into one row, so a group that
    holds a third of all documents sends one row per task.

    Null and empty texts are copies of each other. Rows that repeat both id and text
    are one document: they give one row and all count in ``group_size``. A null id
    stays only where its group has no other. An empty table gives no rows. Other
    columns are not read.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), normalized(F.col(text_col)).alias("t"))
    groups = (texts.groupBy(digest(F.col("t")).alias("h"), "t")
              .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
              .select("h", F.sha2("t", 256).alias("text_sha256"), "keep_id", "group_size"))
    members = texts.select("doc_id", digest(F.col("t")).alias("h"),
                           F.sha2("t", 256).alias("text_sha256")).distinct()
    return (members.join(groups, ["h", "text_sha256"])
            .select("doc_id", "keep_id", "group_size",
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without copies, all columns as they came.

    Of equal texts the row with the smallest id stays; of rows that repeat that id
    and text, one.
    """
    stay = (mark_copies(docs, id_col, text_col).where("kept")
            .select(F.col("doc_id").alias("_keep_id"), F.col("text_sha256").alias("_keep_sha")))
    keyed = docs.withColumn("_sha", F.sha2(normalized(F.col(text_col)), 256))
    return (keyed.join(stay, keyed[id_col].eqNullSafe(stay["_keep_id"])
                       & (keyed["_sha"] == stay["_keep_sha"]), "left_semi")
            .dropDuplicates([id_col, "_sha"]).select(*docs.columns))
