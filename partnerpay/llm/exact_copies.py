"""Exact copies of texts, found by progressive refinement.

Texts are grouped by their length, then by a hash of their first characters and
last by a hash of the whole. Each step looks only at groups of two or more that
the step before left, so most texts that have no copy are never hashed whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partnerpay.llm.marks import is_marked, mark
from partnerpay.llm.rows import join_groups, stored

PREFIX_CHARS = 128
_WHITE = "\x20\x09\x0a\x0b\x0c\x0d"


def without_blanks(text: Column) -> Column:
    """A text without its ASCII white space; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), _WHITE, "")


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", prefix_chars: int = PREFIX_CHARS, all_digests: bool = False) -> DataFrame:
    """One row per document: ``id``, ``keep_id``, ``group_size``, ``kept`` and ``digest``.

    Texts are equal when they differ in ASCII white space only; null and empty
    texts are equal. Of each group the row with the longest original text
    stays, then the one with the smallest id (null before any other); of rows
    that repeat both, one stays. ``digest`` is the SHA-256 of the text without white
    space; texts that were told apart before the last step have none, unless
    ``all_digests``. Texts of any length are hashed whole. An empty table gives
    an empty result; other columns are ignored.
    """
    body = without_blanks(F.col(text_col))
    size, head = F.octet_length(body), F.xxhash64(F.substring(body, 1, prefix_chars))
    measured = stored(docs.select(F.xxhash64(size).alias("by_size"), F.xxhash64(size, head).alias("by_head")))
    shared = lambda rows, key: mark(rows.groupBy(key).count().filter("count > 1"), key)
    same_size = is_marked(measured, "by_size", shared(measured, "by_size"), "again").filter("again")

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(size, head).alias("by_head"))
    digest = F.sha2(without_blanks(F.col("text")).cast("binary"), 256)
    hashed = stored(is_marked(rows, "by_head", shared(same_size, "by_head"), "again")
                    .select("id", F.coalesce(F.length("text"), F.lit(0)).alias("chars"), "again", F.when(F.col("again") | F.lit(all_digests), digest).alias("digest"),
                            F.monotonically_increasing_id().alias("row")))
    groups = hashed.filter("again").groupBy("digest").agg(F.count("*").alias("group_size"), F.min(F.struct((-F.col("chars")).alias("order"), "id", "row")).alias("best"))
    grouped = join_groups(hashed.filter("again"), groups, "digest", "group_size").select(
        "id", F.col("best.id").alias("keep_id"), "group_size", (F.col("row") == F.col("best.row")).alias("kept"), "digest")
    alone = hashed.filter("not again").select("id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "digest")
    return grouped.unionByName(alone)
