"""Even shards that keep linked documents together, by balanced label propagation.

Documents are linked when their texts are equal. Each group first lies spread
over the shards; in every round its members move towards the shard that holds
most of them, as far as that shard's quota allows. What the quotas leave uneven
is settled at the end by moving documents, those without links first.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partnerpay.llm.rows import number_rows, stored, text_key

# Groups of at least this share of a shard start in as few shards as can hold them and move in part; smaller ones move as a whole or stay.
_LARGE_SHARE = 0.1
# While groups gather, a shard may hold this much more than its even part.
_SLACK = 1.1
# A shard that admits less than this share of the moves is full.
_BLOCKED_BELOW = 0.05


def _array(values: list[int]) -> Column:
    return F.array(*[F.lit(int(v)).cast("long") for v in values])


def _running(values: list[int]) -> list[int]:
    total, out = 0, []
    for v in values:
        out.append(total)
        total += v
    return out


def admissions(held: dict[int, int], wanted: dict[tuple[int, int], int], capacity: float) -> dict[int, float]:
    """The share of wished-for moves that each shard admits, so that none ends above ``capacity``.

    ``wanted`` has the rows that wish to move from one shard to another. What
    leaves a shard makes room in it, so the shares are lowered until all hold.
    """
    coming, leaving = defaultdict(int), defaultdict(list)
    for (source, goal), n in wanted.items():
        coming[goal] += n
        leaving[source].append((goal, n))
    share = dict.fromkeys(coming, 1.0)
    for _ in range(100):
        room = {t: capacity - held.get(t, 0) + sum(n * share[g] for g, n in leaving[t]) for t in coming}
        share = {t: min(share[t], max(0.0, room[t]) / coming[t]) for t in coming}
    return share


def propagate(cells: DataFrame, shards: int, capacity: int, rounds: int) -> DataFrame:
    """Move group members between shards: ``cells`` has the number ``n`` of members of ``link`` in ``shard``.

    Only these counts are joined, never the members, so a group of any size is
    a few rows. Large groups move in part, others as a whole or not at all.
    """
    blocked: set[int] = set()
    for turn in range(rounds):
        # A group gathers in the fullest of its shards; those that admitted nothing in the last round keep what they hold.
        is_open = ~F.col("shard").isin(*blocked) if blocked else F.lit(True)
        open_cells = cells.filter(is_open)
        goals = open_cells.groupBy("link").agg(F.max(F.struct("n", F.xxhash64("link", "shard").alias("draw"), "shard")).getField("shard").alias("goal"))
        wishes = cells.join(goals, "link", "left").withColumn("moves", F.col("goal").isNotNull() & is_open & (F.col("shard") != F.col("goal")))
        held = {r["shard"]: r["n"] for r in cells.groupBy("shard").agg(F.sum("n").alias("n")).collect()}
        wanted = {(r["shard"], r["goal"]): r["n"] for r in wishes.filter("moves").groupBy("shard", "goal").agg(F.sum("n").alias("n")).collect()}
        if not wanted:
            break
        share = admissions(held, wanted, _SLACK * capacity)
        blocked = {t for t, a in share.items() if a < _BLOCKED_BELOW}
        admitted = F.element_at(F.array(*[F.lit(share.get(s, 0.0)) for s in range(shards)]), F.col("goal") + 1)
        drawn = F.pmod(F.xxhash64("link", "shard", F.lit(turn)), F.lit(1_000_000)) / 1_000_000
        leaving = F.when(~F.col("moves"), 0).when(F.col("n") >= _LARGE_SHARE * capacity, F.round(F.col("n") * admitted)).otherwise(F.when(drawn < admitted, F.col("n")).otherwise(0))
        parts = F.explode(F.array(F.struct("shard", (F.col("n") - F.col("left")).alias("n")), F.struct(F.coalesce("goal", "shard").alias("shard"), F.col("left").alias("n"))))
        cells = stored(wishes.withColumn("left", leaving.cast("long")).select("link", parts.alias("part")).select("link", "part.*")
                       .filter("n > 0").groupBy("link", "shard").agg(F.sum("n").alias("n")))
    return cells


def shard_documents(docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text", rounds: int = 10) -> DataFrame:
    """Deal all rows to ``shards`` shards whose row counts differ by one at most.

    Returns the id, ``size`` (UTF-8 bytes of the text plus 1), ``text_crc32``,
    ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard). Null texts
    count as empty and all empty texts are linked; repeated rows and null ids
    are placed like any other row. An empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    base = docs.select(F.col(id_col).alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
                       text_key(F.col(text_col)).alias("link"))
    # A group's first spread over the shards follows its members' ids.
    ranked = number_rows(base, "link", ["id", "size"], "member")
    start = F.pmod(F.xxhash64("id", "link"), F.lit(shards)).cast("int")
    cells = ranked.groupBy("link", start.alias("shard")).agg(F.count("*").alias("n"))
    total = ranked.count()
    quotas = [total // shards + (s < total % shards) for s in range(shards)]
    capacity = max(1, quotas[0])
    sizes = cells.groupBy("link").agg(F.sum("n").alias("all")).filter("all > 1")
    is_large = F.col("all") >= _LARGE_SHARE * capacity
    part = F.explode(F.expr(f"sequence(0L, (all - 1) div {capacity})"))
    large = (sizes.filter(is_large).select("link", "all", part.alias("part"))
             .select("link", F.pmod(F.xxhash64("link") + F.col("part"), F.lit(shards)).cast("int").alias("shard"), F.least(F.lit(capacity), F.col("all") - F.col("part") * capacity).alias("n")))
    cells = propagate(stored(cells.join(sizes.filter(~is_large), "link", "left_semi").unionByName(large)), shards, capacity, rounds)

    # Members take the places of their group's cells in order; a group has at most one cell in each shard.
    spans = cells.groupBy("link").agg(F.sort_array(F.collect_list(F.struct("shard", "n"))).alias("cells"), F.sum("n").alias("all"))
    walk = F.aggregate("cells", F.struct(F.col("member").alias("left"), F.lit(-1).alias("shard")),
                       lambda seen, c: F.when(seen["shard"] >= 0, seen).otherwise(F.struct((seen["left"] - c["n"]).alias("left"), F.when(seen["left"] < c["n"], c["shard"]).otherwise(-1).alias("shard"))))
    labelled = (ranked.join(spans, "link", "left")
                .select("id", "size", "text_crc32", "link", F.coalesce(walk["shard"], start).alias("label"), F.coalesce(-F.col("all"), F.lit(0)).alias("rank")))

    # Large groups come first, so rows past a quota belong to small groups or none.
    placed = number_rows(labelled, "label", ["rank", "link", "id", "size"], "place", few_groups=True)
    held = {r["label"]: r["count"] for r in placed.groupBy("label").count().collect()}
    loads = [held.get(s, 0) for s in range(shards)]
    over = [max(0, n - q) for n, q in zip(loads, quotas, strict=True)]
    under = [max(0, q - n) for n, q in zip(loads, quotas, strict=True)]
    at = lambda values, index: F.element_at(_array(values), index + 1)
    label, place = F.col("label").cast("int"), F.col("place")
    # Rows past a shard's quota are numbered through and fill the gaps of the others in turn.
    spare = place - at(quotas, label) + at(_running(over), label)
    gaps = _array([a + b for a, b in zip(_running(under), under, strict=True)])
    goal = F.size(F.filter(gaps, lambda end: end <= spare))
    stays = place < at(quotas, label)
    return placed.select(F.col("id").alias(id_col), "size", "text_crc32", F.when(stays, label).otherwise(goal).cast("int").alias("shard"),
                         F.when(stays, place).otherwise(spare - at(_running(under), F.least(goal, F.lit(shards - 1))) + at(loads, F.least(goal, F.lit(shards - 1)))).alias("slot"))
