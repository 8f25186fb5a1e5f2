"""Batches of training text with little padding.

Texts are grouped into length buckets and padded to the longest length of
their bucket. Dynamic programming over the length histogram of all documents
picks the bucket limits with the least padding. Inside a bucket, rows form
batches that fill a fixed token budget.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partnerpay.llm.rows import number_rows
from partnerpay.session import new_work_dir

# Words (runs of letters, digits and underscores) and single other signs.
TOKENS = r"[\p{L}\p{M}\p{N}_]+|[^\p{L}\p{M}\p{N}_\s]"


def token_count(text: Column) -> Column:
    """Words and signs in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(TOKENS)), F.lit(0)).cast("long")


def cut_text(text: Column, max_tokens: int) -> Column:
    """A text's pieces of at most ``max_tokens`` words and signs, each with the white space after it; joined they give the text."""
    # Possessive repetition runs as a loop, so long pieces need no deep stack.
    piece = rf"(\s*+(?:(?:[\p{{L}}\p{{M}}\p{{N}}_]++|[^\p{{L}}\p{{M}}\p{{N}}_\s])\s*+){{1,{max_tokens}}}+)"
    return F.when(text.rlike(r"\S"), F.regexp_extract_all(text, F.lit(piece))).otherwise(F.array(text))


def bucket_limits(lengths: np.ndarray, rows: np.ndarray, buckets: int) -> list[int]:
    """The limits, at most ``buckets``, that minimise padding for ``rows[i]`` rows of each limit ``lengths[i]`` (ascending)."""
    n, lengths, before = len(lengths), lengths.tolist(), [0, *np.cumsum(rows).tolist()]
    # Padding is the padded size less a constant, so the padded size is minimised.
    best = [0] + [None] * n
    cuts = []
    for _ in range(min(buckets, n)):
        new, cut = [0] + [None] * n, [0] * (n + 1)
        # A bucket that starts at i costs best[i] - length * before[i] and a term common to all i: lines
        # over the length, of which only the lower hull counts. Lengths ascend, so it is walked once.
        hull: list[int] = []
        at = 0
        for j in range(1, n + 1):
            i = j - 1
            if best[i] is not None:
                while len(hull) > 1 and ((best[i] - best[hull[-2]]) * (before[hull[-1]] - before[hull[-2]])
                                         <= (best[hull[-1]] - best[hull[-2]]) * (before[i] - before[hull[-2]])):
                    hull.pop()
                hull.append(i)
                at = min(at, len(hull) - 1)
            size = lengths[j - 1]
            while at + 1 < len(hull) and best[hull[at + 1]] - size * before[hull[at + 1]] <= best[hull[at]] - size * before[hull[at]]:
                at += 1
            cut[j] = hull[at]
            new[j] = best[cut[j]] + size * (before[j] - before[cut[j]])
        best = new
        cuts.append(cut)
    limits, j = [], n
    for cut in reversed(cuts):
        if j:
            limits.append(int(lengths[j - 1]))
            j = cut[j]
    return limits[::-1]


def pack(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", pieces: Column | None = None, tokens: Callable[[Column], Column] = token_count, max_tokens: int = 2048,
         batch_tokens: int = 16384, buckets: int = 12) -> DataFrame:
    """Place every document in a batch.

    Returns a row for each piece of at most ``max_tokens`` tokens: the id,
    ``piece`` and ``first_token`` (from 0), its ``text``, ``n_tokens``, ``bucket``,
    ``padded_tokens`` (the bucket's limit), ``batch`` (from 0 in the bucket)
    and ``place`` in the batch. A batch holds as many rows as fit ``batch_tokens``
    when padded. Null and empty texts are one piece of 0 tokens; repeated rows
    are packed each on their own. For another tokenizer, ``pieces`` cuts a text
    into an array of full pieces and a last one, and ``tokens`` counts the tokens of a piece; by default
    both go by words and signs.
    """
    if batch_tokens < max_tokens:
        raise ValueError("a batch must hold the longest piece")
    cut = cut_text(F.col(text_col), max_tokens) if pieces is None else pieces
    cut_docs = docs.select(F.col(id_col).alias("id"), F.posexplode(cut).alias("piece", "text"))
    # Only lengths are sorted and numbered; the texts wait in a written table and join their places at the end.
    work = new_work_dir(docs.sparkSession, "packing")
    cut_docs.withColumn("n_tokens", tokens(F.col("text"))).withColumn("row_id", F.monotonically_increasing_id()).write.parquet(work)
    written = docs.sparkSession.read.parquet(work)
    sized = written.drop("text")
    bars = sorted(tuple(r) for r in sized.groupBy("n_tokens").count().collect())
    limits = bucket_limits(np.array([b[0] for b in bars]), np.array([b[1] for b in bars]), buckets) if bars else [max_tokens]
    bounds = F.array(*[F.lit(x).cast("long") for x in limits])
    bucketed = sized.withColumn("bucket", F.size(F.filter(bounds, lambda b: b < F.col("n_tokens"))))
    # Rows of a bucket are dealt to batches in a shuffled, repeatable order.
    placed = number_rows(bucketed.withColumn("dealt", F.xxhash64("id", "piece")), "bucket", ["dealt", "id", "piece"], "row", few_groups=True)
    padded = F.element_at(bounds, F.col("bucket") + 1)
    room = F.floor(F.lit(batch_tokens) / F.greatest(padded, F.lit(1)))
    first = F.col("piece").cast("long") * max_tokens
    return placed.join(written.select("row_id", "text"), "row_id").select(
        F.col("id").alias(id_col), "piece", first.alias("first_token"), "text", "n_tokens", "bucket", padded.alias("padded_tokens"),
        F.floor(F.col("row") / room).alias("batch"), (F.col("row") % room).cast("int").alias("place"))
