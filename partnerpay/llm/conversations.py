"""Chat conversations brought into turn order with the fewest, cheapest edits.

A conversation in order is an optional system turn and then pairs of a user's
and an assistant's turn. Every row is one symbol, its role and fault. Equal symbols in
a row are one run; a run's costs from state to state are a min-plus matrix whose
binary powers are kept, so a run of any length takes a few steps. Going through
the runs once backwards gives the lowest costs, and once forwards the edits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, groupby, islice

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, LongType, StringType, StructField, StructType

from partnerpay.llm.rows import number_rows, stored, text_key

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
BLANK, DUPLICATE, TRUNCATED, SOUND = "b", "d", "t", "-"
LEGAL = {"su", "ua", "au"}
_WHITE = "\x20\x09\x0a\x0b\x0c\x0d"
# Rows of one conversation whose symbols are gathered together; longer conversations are gathered in several parts.
_PART_ROWS = 1 << 16
_BATCH_ROWS = 1000

# States: nothing yet, after a system turn, after a user's turn, after an assistant's turn.
START, SYSTEM, USER, ASSISTANT = range(4)
_STATE_OF = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
# The state that an added or renamed turn leads to; its role is always settled.
_NEXT = (USER, USER, ASSISTANT, USER)
_ROLE = {USER: "user", ASSISTANT: "assistant"}
# What it costs to end a conversation in each state.
_END = (0, 2 * INSERT_COST, INSERT_COST, 0)

Costs = tuple[int, ...]


def _edits(symbol: str, state: int) -> list[tuple[str, int, int]]:
    """The ways to deal with one row: edit, cost and next state."""
    role, fault = symbol
    edits = [(DELETE, DELETE_COST, state)]
    if fault not in (BLANK, DUPLICATE):
        extra = TRUNCATED_COST * (fault == TRUNCATED)
        to = _STATE_OF.get(role)
        if to == _NEXT[state] or to == SYSTEM and state == START:
            edits.append((KEEP, extra, to))
        edits.append((REROLE, REROLE_COST + extra, _NEXT[state]))
    return edits


@lru_cache(maxsize=4096)
def _power(symbol: str, k: int) -> tuple[tuple[float, ...], ...]:
    """Lowest costs from state to state over ``2 ** k`` equal rows, insertions before each row included."""
    if k:
        half = _power(symbol, k - 1)
        return tuple(tuple(min(half[p][m] + half[m][q] for m in range(4)) for q in range(4)) for p in range(4))
    costs = [[float("inf")] * 4 for _ in range(4)]
    for p in range(4):
        state = p
        for inserted in range(3):
            for _, cost, to in _edits(symbol, state):
                costs[p][to] = min(costs[p][to], inserted * INSERT_COST + cost)
            state = _NEXT[state]
    return tuple(map(tuple, costs))


def _before(symbol: str, k: int, after: Costs) -> Costs:
    """The costs to the end from before ``2 ** k`` equal rows, given those from after them."""
    return tuple(min(a + b for a, b in zip(row, after, strict=True)) for row in _power(symbol, k))


@lru_cache(maxsize=65536)
def _unroll(symbol: str, k: int, after: Costs, state: int) -> tuple[str, int]:
    """The edits of ``2 ** k`` equal rows from ``state`` on, the first in ASCII order of the cheapest, and the state they lead to."""
    if k:
        first, middle = _unroll(symbol, k - 1, _level(_before(symbol, k - 1, after)), state)
        second, last = _unroll(symbol, k - 1, after, middle)
        return first + second, last
    costs, edits = _before(symbol, 0, after), ""
    while True:
        ways = [(edit, to) for edit, cost, to in _edits(symbol, state) if cost + after[to] == costs[state]]
        if INSERT_COST + costs[_NEXT[state]] == costs[state]:
            ways.append((INSERT, _NEXT[state]))
        edit, state = min(ways)
        edits += edit
        if edit != INSERT:
            return edits, state


def _level(costs: Costs) -> Costs:
    """Costs above the lowest one: only differences decide, and there are few of them to remember."""
    return tuple(c - min(costs) for c in costs)


def cheapest_edits(symbols: str) -> tuple[int, str]:
    """The lowest cost of all edits and their initials; ``symbols`` has two letters a row, its role's initial and its fault.

    Of equally cheap edits the first in ASCII order is taken.
    """
    rows = map("".join, zip(symbols[::2], symbols[1::2], strict=True))
    runs = [(symbol, k) for symbol, run in groupby(rows) for n in [sum(1 for _ in run)] for k in range(n.bit_length()) if n >> k & 1]
    costs, after = _END, []
    for symbol, k in reversed(runs):
        after.append(_level(costs))
        costs = _before(symbol, k, costs)
    state, edits = START, []
    for symbol, k in runs:
        some, state = _unroll(symbol, k, after.pop(), state)
        edits.append(some)
    edits.append(INSERT * (_END[state] // INSERT_COST))
    return int(costs[START]), "".join(edits)


def _repair_column(symbols: Column) -> Column:
    @F.pandas_udf("illegal long, cost long, audit string")
    def repair_symbols(columns: pd.Series) -> pd.DataFrame:
        rows = []
        for text in columns:
            roles = text[::2]
            rows.append((sum(a + b not in LEGAL for a, b in zip(roles, roles[1:], strict=False)), *cheapest_edits(text)))
        return pd.DataFrame(rows, columns=["illegal", "cost", "audit"])

    return repair_symbols(symbols)


def _plain(conversations: DataFrame, conv: str, turn: str, role: str, text: str) -> DataFrame:
    """The four columns under fixed names; a null role or text counts as one space."""
    filled = [F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in (role, text)]
    return conversations.select(F.col(conv).alias("conv"), F.col(turn).alias("turn"), filled[0].alias("role"), filled[1].alias("text"), text_key(filled[1]).alias("key"))


def _joined(parts: Column) -> Column:
    """The strings of an array of ``at`` and ``s``, in order of ``at``."""
    return F.array_join(F.transform(F.array_sort(parts), lambda p: p["s"]), "")


def review(conversations: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: its faults and the cheapest edits that bring it into order.

    Returns ``conv``, ``gaps`` (turn numbers missing between the first and the last), ``blank``,
    ``duplicate`` and ``truncated`` rows (a row's first fault counts), ``illegal``
    (neighbours that may not follow each other), ``cost`` and ``audit``, the
    edits' initials: keep, rerole, delete, insert. Blank rows and repeated ones
    must go, truncated ones cost more to stay.

    Rows follow ``turn``, null first, then role and a hash of the text. Null
    conversations are one conversation; a null role or text counts as a space;
    an empty table gives an empty result. A conversation of any length is
    spread over many tasks but for its symbols and edits, a few letters a row. Other columns are ignored.
    """
    rows = _plain(conversations, conv, turn, role, text)
    last = F.substring(F.rtrim("text", F.lit(_WHITE)), -1, 1)
    slim = rows.select("conv", "turn", "role", "key", F.when(last == "", BLANK).when(last.isin(".", "!", "?"), SOUND).otherwise(TRUNCATED).alias("fault"))
    placed = number_rows(slim, "conv", ["turn", "role", "key"], "at")
    first = placed.groupBy("conv", "role", "key").agg(F.min("at").alias("at")).select(F.col("conv").alias("__conv"), F.col("at").alias("__at"))
    seen = placed.join(first, F.col("conv").eqNullSafe(F.col("__conv")) & (F.col("at") == F.col("__at")), "left")
    fault = F.when((F.col("fault") != BLANK) & F.col("__at").isNull(), DUPLICATE).otherwise(F.col("fault"))
    initial = F.when(F.col("role") == "", " ").otherwise(F.substring("role", 1, 1))
    marked = stored(seen.select("conv", "turn", "at", fault.alias("fault"), F.concat(initial, fault).alias("s")))

    parts = marked.groupBy("conv", (F.col("at") / _PART_ROWS).cast("long").alias("part")).agg(_joined(F.collect_list(F.struct("at", "s"))).alias("s"))
    repaired = parts.groupBy("conv").agg(_joined(F.collect_list(F.struct(F.col("part").alias("at"), "s"))).alias("s")).select("conv", _repair_column(F.col("s")).alias("found"))
    count = lambda kind: F.count_if(F.col("fault") == kind)
    faults = marked.groupBy("conv").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        count(BLANK).alias("blank"), count(DUPLICATE).alias("duplicate"), count(TRUNCATED).alias("truncated")).withColumnRenamed("conv", "__conv")
    return stored(repaired.join(faults, F.col("conv").eqNullSafe(F.col("__conv"))).select("conv", "gaps", "blank", "duplicate", "truncated", "found.*"))


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, str | None, str | None]]:
    """Rows sorted by conversation, each led by its edits, become the repaired rows: conversation, role and text; the first has neither."""
    edits, at, state, now = "", 0, START, None

    def inserted():
        nonlocal at, state
        while edits[at:at + 1] == INSERT:
            at, state = at + 1, _NEXT[state]
            yield now, _ROLE[state], ""

    for batch in batches:
        for row in zip(*(batch.column(c).to_pylist() for c in ("conv", "leads", "role", "text")), strict=True):
            conv, leads, role, text = row
            if leads:
                yield from inserted()
                edits, at, state, now = text, 0, START, conv
                yield conv, None, None
                continue
            yield from inserted()
            edit, at = edits[at], at + 1
            if edit == REROLE:
                state = _NEXT[state]
                role = _ROLE[state]
            elif edit == KEEP:
                state = _STATE_OF[role[0]]
            if edit != DELETE:
                yield conv, role, text
    yield from inserted()


def _with_edits(conversations: DataFrame, reviewed: DataFrame, conv: str, turn: str, role: str, text: str) -> DataFrame:
    """All rows in order behind the edits of their conversation, each conversation in one partition."""
    rows = _plain(conversations, conv, turn, role, text)
    lead = reviewed.select("conv", F.lit(None).cast(rows.schema["turn"].dataType).alias("turn"), F.lit("").alias("role"), F.col("audit").alias("text"), F.lit("").alias("key"))
    return (rows.withColumn("leads", F.lit(False)).unionByName(lead.withColumn("leads", F.lit(True)))
            .repartition("conv").sortWithinPartitions("conv", F.desc("leads"), "turn", "role", "key").select("conv", "leads", "role", "text"))


def _numbered(rows: Iterator[tuple]) -> Iterator[tuple]:
    place = 0
    for conv, role, text in rows:
        place = 0 if role is None else place + 1
        if place:
            yield conv, place, role, text


def _hashed(rows: Iterator[tuple]) -> Iterator[tuple]:
    digest = now = None
    for conv, role, text in rows:
        if role is None:
            if digest:
                yield now, digest.hexdigest()
            digest, now, between = hashlib.sha256(), conv, ""
        else:
            digest.update(f"{between}{role}:{text}".encode())
            between = "\n"
    if digest:
        yield now, digest.hexdigest()


def _stream(rows: DataFrame, take, fields: list[tuple[str, DataType, pa.DataType]]) -> DataFrame:
    """Apply ``take`` to the repaired rows of each partition; ``fields`` describes what it gives after the conversation."""
    def batched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first in batches:  # the rest is read inside
            made = take(_edited(chain([first], batches)))
            kinds = [first.schema.field("conv").type, *(kind for _, _, kind in fields)]
            while some := list(islice(made, _BATCH_ROWS)):
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*some, strict=True), kinds, strict=True)], names=["conv", *(name for name, _, _ in fields)])

    return rows.mapInArrow(batched, StructType([rows.schema["conv"], *(StructField(name, kind) for name, kind, _ in fields)]))


def repair(conversations: DataFrame, reviewed: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The repaired rows: ``conv``, ``place`` (from 1), ``role`` and ``text``; ``reviewed`` comes from ``review``.

    Inserted turns have an empty text. Rows stream through the tasks, so a
    conversation of any length takes no more memory than its edits.
    """
    rows = _with_edits(conversations, reviewed, conv, turn, role, text)
    return _stream(rows, _numbered, [("place", LongType(), pa.int64()), ("role", StringType(), pa.string()), ("text", StringType(), pa.string())])


def repaired_digests(conversations: DataFrame, reviewed: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """``conv`` and the SHA-256 of its repaired rows, each ``role:text`` on a line of its own."""
    return _stream(_with_edits(conversations, reviewed, conv, turn, role, text), _hashed, [("sha256", StringType(), pa.string())])
