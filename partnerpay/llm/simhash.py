"""Near-duplicate documents by 64-bit SimHash and a generalised pigeonhole search.

The 64 bits are split into partitions that hold correlated bits together.
Each partition gets its own distance threshold; the thresholds plus one add up
to ``max_bits + 1``, so two fingerprints within ``max_bits`` agree within the
threshold of at least one partition. Dynamic programming picks the thresholds
with the fewest estimated probes and candidates. Every fingerprint then probes
all partition values within its threshold, and each hit is verified.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partnerpay.llm.components import connected_components
from partnerpay.llm.rows import join_groups, row_key, stored

BITS = 64
HASH_SEED = 42
_SHINGLES_AT_ONCE = 1 << 16
# Flips of one partition that a fingerprint may probe; larger neighbourhoods are never worth it.
_MOST_FLIPS = 3000


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """SimHash of a UTF-8 text as a signed 64-bit integer; 0 if it has no words.

    A-Z are lower-cased and words end at ASCII white space. A bit is set when
    it is set in over half of the shingle hashes, repeats included.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    width = min(shingle_words, len(words))
    starts, stops = (ends - lengths)[:len(words) - width + 1], ends[width - 1:]
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(starts), _SHINGLES_AT_ONCE):
        spans = zip(starts[i:i + _SHINGLES_AT_ONCE].tolist(), stops[i:i + _SHINGLES_AT_ONCE].tolist())
        digests = b"".join([xxhash.xxh64_digest(line[a:b], HASH_SEED) for a, b in spans])
        bits = np.unpackbits(np.frombuffer(digests, np.uint8).reshape(-1, 8), axis=1)
        whole = len(bits) // 255 * 255  # 255 ones still fit a byte
        ones += bits[whole:].sum(axis=0, dtype=np.uint8)
        if whole:
            ones += bits[:whole].reshape(-1, 255, BITS).sum(axis=1, dtype=np.uint8).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(starts)).tobytes(), "big", signed=True)


def fingerprint_column(text: Column, shingle_words: int) -> Column:
    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return fingerprints(text.cast("binary"))


def bit_counts(points: DataFrame) -> np.ndarray:
    """How often two bits are set together, over all fingerprints (64 x 64; each bit's own count on the diagonal)."""
    def together(batches):
        total = np.zeros((BITS, BITS))
        for batch in batches:
            raw = np.ascontiguousarray(batch["fp"].to_numpy(np.int64).astype(">i8")).view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(raw, axis=1)[:, ::-1].astype(np.float32)
            total += bits.T @ bits
        yield pd.DataFrame({"pair": np.arange(BITS * BITS), "n": total.ravel()})

    rows = points.select("fp").mapInPandas(together, "pair int, n double").groupBy("pair").agg(F.sum("n").alias("n")).collect()
    joint = np.zeros(BITS * BITS)
    for pair, n in rows:
        joint[pair] = n
    return joint.reshape(BITS, BITS)


def correlated_groups(joint: np.ndarray, n: float, parts: int) -> list[list[int]]:
    """Split the bits into ``parts`` even groups, adding to each group the bit most correlated with it."""
    share = np.diag(joint) / max(n, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    related = np.abs(joint / max(n, 1) - np.outer(share, share)) / np.outer(spread, spread)
    np.fill_diagonal(related, 0)
    free, groups = set(range(BITS)), []
    for k in range(parts):
        size = BITS // parts + (k < BITS % parts)
        group = [max(sorted(free), key=lambda b: related[b, sorted(free)].sum())]
        free.discard(group[0])
        while len(group) < size:
            group.append(max(sorted(free), key=lambda b: related[b, group].sum()))
            free.discard(group[-1])
        groups.append(sorted(group))
    return groups


def partition_cost(differ: np.ndarray, n: float, threshold: int) -> float:
    """Estimated probes plus candidate pairs of one partition: ``differ`` has each bit's chance to differ in a pair."""
    if threshold < 0:
        return 0.0
    flips = sum(comb(len(differ), d) for d in range(threshold + 1))
    if flips > _MOST_FLIPS:
        return float("inf")
    distances = np.ones(1)
    for q in differ:
        distances = np.convolve(distances, [1 - q, q])
    return n * (1 + flips / 2) + n * n / 2 * distances[:threshold + 1].sum()


def allocate(joint: np.ndarray, n: float, max_bits: int) -> list[tuple[list[int], int]]:
    """The cheapest partitions with their thresholds; thresholds plus one add up to ``max_bits + 1``."""
    share = np.diag(joint) / max(n, 1)
    differ = 2 * share * (1 - share)
    best: tuple[float, list[tuple[list[int], int]]] = (float("inf"), [])
    for parts in range(1, max_bits + 2):
        groups = correlated_groups(joint, n, parts)
        cheapest = {0: (0.0, [])}  # by what is spent so far
        for group in groups:
            after: dict[int, tuple[float, list[tuple[list[int], int]]]] = {}
            for spent, (cost, chosen) in cheapest.items():
                for threshold in range(-1, max_bits - spent + 1):
                    total = cost + partition_cost(differ[group], n, threshold)
                    key = spent + threshold + 1
                    if key not in after or total < after[key][0]:
                        after[key] = (total, [*chosen, (group, threshold)])
            cheapest = after
        if cheapest[max_bits + 1][0] < best[0]:
            best = cheapest[max_bits + 1]
    return [(group, threshold) for group, threshold in best[1] if threshold >= 0]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _flips(group: list[int], threshold: int) -> list[int]:
    return [_signed(sum(1 << b for b in some)) for d in range(threshold + 1) for some in combinations(group, d)]


def _longs(values: list[int]) -> Column:
    return F.array(*[F.lit(v).cast("long") for v in values])


def near_links(points: DataFrame, max_bits: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints within ``max_bits`` of each other.

    ``points``: distinct ``fp`` with its number of ``copies``. Dense groups are
    first tied to their most copied member; pairs tied to the same one are
    already connected, so they are not listed again.
    """
    n = points.count()
    if not n:
        return points.select(F.col("fp").alias("a"), F.col("fp").alias("b"))
    plan = allocate(bit_counts(points), n, max_bits)
    masks = [_signed(sum(1 << b for b in group)) for group, _ in plan]
    close = lambda x, y: F.bit_count(x.bitwiseXOR(y)) <= max_bits

    boxes = F.explode(F.array(*[F.struct(F.lit(k).alias("part"), F.col("fp").bitwiseAND(F.lit(m).cast("long")).alias("value")) for k, m in enumerate(masks)]))
    home = points.select("fp", "copies", boxes.alias("box")).select("fp", "copies", "box.*")
    tops = home.groupBy("part", "value").agg(F.max(F.struct("copies", "fp")).alias("top"), F.count("*").alias("size")).filter("size > 2")
    hubs = (home.join(tops, ["part", "value"]).filter((F.col("fp") != F.col("top.fp")) & close(F.col("fp"), F.col("top.fp")))
            .groupBy("fp").agg(F.max("top").getField("fp").alias("hub")))
    tied = stored(points.join(hubs, "fp", "left").select("fp", F.coalesce("hub", "fp").alias("hub")))

    settled = tied.select("fp", "hub", boxes.alias("box")).select("fp", "hub", "box.*")
    probes = None
    for k, (group, threshold) in enumerate(plan):
        # Of two values that differ, only the one without the lowest differing bit probes the other.
        flips = _flips(group, threshold)
        choices = F.explode(F.arrays_zip(_longs(flips).alias("flip"), _longs([_signed(f % 2**BITS & -f) for f in flips]).alias("lowest"))).alias("probe")
        probing = (tied.select(F.col("fp").alias("from"), F.col("hub").alias("from_hub"), choices)
                   .filter(F.col("from").bitwiseAND(F.col("probe.lowest")) == 0)
                   .select("from", "from_hub", F.lit(k).alias("part"), F.col("from").bitwiseAND(F.lit(masks[k]).cast("long")).bitwiseXOR(F.col("probe.flip")).alias("value")))
        probes = probing if probes is None else probes.union(probing)
    found = (probes.join(settled, (probes["part"] == settled["part"]) & (probes["value"] == settled["value"])
                         & (F.col("from") != F.col("fp")) & (F.col("from_hub") != F.col("hub")) & close(F.col("from"), F.col("fp")))
             .select(F.col("from").alias("a"), F.col("fp").alias("b")))
    return found.union(tied.filter("fp <> hub").select("fp", "hub"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """One row per document: ``id``, ``key`` (id and text), ``fp`` and its group.

    ``group_id`` is the smallest id in the group of documents linked by
    fingerprints at most ``max_bits`` apart, ``group_key`` the key of one such
    document. Null and empty texts have fingerprint 0 and are linked like any
    other; null ids are ignored when the smallest is taken. Repeated rows stay.
    """
    marked = stored(docs.select(F.col(id_col).alias("id"), row_key(F.col(id_col), F.col(text_col)).alias("key"),
                                fingerprint_column(F.col(text_col), shingle_words).alias("fp")))
    # Nulls sort last as a leader, so a document with an id stands for its group.
    leader = F.min(F.struct(F.col("id").isNull().alias("none"), "id", "key"))
    points = stored(marked.groupBy("fp").agg(leader.alias("leader"), F.count("*").alias("copies")))
    roots = connected_components(near_links(points.select("fp", "copies"), max_bits))
    grouped = points.join(roots, points["fp"] == roots["node"], "left").select("fp", "leader", "copies", F.coalesce("root", "fp").alias("root"))
    leaders = grouped.groupBy("root").agg(F.min("leader").alias("first"), F.count("*").alias("members"))
    # One group may hold most fingerprints, and one fingerprint most documents.
    named = join_groups(stored(grouped), leaders, "root", "members").select("fp", "copies", F.col("first.id").alias("group_id"), F.col("first.key").alias("group_key"))
    return join_groups(marked, stored(named), "fp", "copies").select("id", "key", "fp", "group_id", "group_key")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Keep one document of each group, the one with the smallest id; all columns stay as they are."""
    leaders = (near_duplicates(docs, id_col, text_col, shingle_words, max_bits)
               .filter("key = group_key").select(F.col("key").alias("__row_key")).distinct())
    keyed = docs.withColumn("__row_key", row_key(F.col(id_col), F.col(text_col)))
    return keyed.join(leaders, "__row_key", "left_semi").dropDuplicates(["__row_key"]).drop("__row_key")
