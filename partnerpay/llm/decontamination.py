"""Benchmark passages in training text, found with a generalised suffix automaton.

The automaton holds every word sequence of the test items. A document is
streamed through it word by word, which gives the longest item passage that
ends at each word. Passages of ``window`` words or more, and whole items that
are shorter, count as leaks.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partnerpay.llm.rows import stored, text_key

WINDOW_WORDS = 10
# Item words that one automaton may hold (about 100 MB); more items are spread over several.
BLOCK_WORDS = 200_000
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_NOT_WORD = bytes(b + 32 if 65 <= b <= 90 else b if _WORD.match(bytes([b])) else 32 for b in range(256))


def words_of(text: bytes | None) -> list[bytes]:
    """Words of a UTF-8 text: A-Z lower-cased, split at every other ASCII character that is no digit or letter."""
    return (text or b"").translate(_NOT_WORD).split()


@dataclass
class Automaton:
    """Suffix automaton over the word ids of many items, with the items that own each window."""

    window: int
    ids: dict[bytes, int] = field(default_factory=dict)
    steps: list[dict[int, int]] = field(default_factory=lambda: [{}])
    link: list[int] = field(default_factory=lambda: [-1])
    length: list[int] = field(default_factory=lambda: [0])
    owners: dict[int, set[str]] = field(default_factory=dict)
    short: dict[int, list[tuple[int, str]]] = field(default_factory=dict)
    pairs: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    shortest: int = 1

    def _state(self, length: int, link: int, steps: dict[int, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.steps.append(steps)
        return len(self.steps) - 1

    def _split(self, at: int, word: int, to: int) -> int:
        """The state for exactly the words of ``at`` and then ``word``."""
        if self.length[to] == self.length[at] + 1:
            return to
        copy = self._state(self.length[at] + 1, self.link[to], dict(self.steps[to]))
        self.link[to] = copy
        while at >= 0 and self.steps[at].get(word) == to:
            self.steps[at][word] = copy
            at = self.link[at]
        return copy

    def _append(self, last: int, word: int) -> int:
        if word in self.steps[last]:
            return self._split(last, word, self.steps[last][word])
        new, at = self._state(self.length[last] + 1, 0, {}), last
        while at >= 0 and word not in self.steps[at]:
            self.steps[at][word] = new
            at = self.link[at]
        if at >= 0:
            self.link[new] = self._split(at, word, self.steps[at][word])
        return new

    def _window_state(self, at: int, size: int) -> int:
        """The state of the last ``size`` words of ``at``."""
        while self.length[self.link[at]] >= size:
            at = self.link[at]
        return at

    @classmethod
    def of(cls, items: list[tuple[str, bytes]], window: int) -> Automaton:
        self = cls(window)
        texts = [(item, [self.ids.setdefault(w, len(self.ids)) for w in words_of(text)]) for item, text in items]
        texts = [(item, words) for item, words in texts if words]
        for _, words in texts:
            last = 0
            for w in words:
                last = self._append(last, w)
        for item, words in texts:
            at = 0
            for i, w in enumerate(words):
                at = self.steps[at][w]
                if i + 1 >= window:
                    at = self._window_state(at, window)
                    self.owners.setdefault(at, set()).add(item)
            if len(words) < window:
                self.short.setdefault(at, []).append((len(words), item))
        pairs = {a * len(self.ids) + b for _, words in texts for a, b in zip(words, words[1:], strict=False)}
        self.pairs = np.array(sorted(pairs), np.int64)
        self.shortest = min([window, *(len(words) for _, words in texts)])
        return self

    def _runs(self, ids: np.ndarray) -> list[tuple[int, int]]:
        """Stretches of words whose neighbours also stand side by side in an item: no passage crosses their ends."""
        joined = np.zeros(len(ids) + 1, bool)
        if len(ids) > 1 and len(self.pairs):
            codes = np.where((ids[:-1] >= 0) & (ids[1:] >= 0), ids[:-1] * len(self.ids) + ids[1:], -1)
            joined[1:-1] = self.pairs[np.minimum(np.searchsorted(self.pairs, codes), len(self.pairs) - 1)] == codes
        starts = np.flatnonzero(~joined[:-1])
        ends = np.append(starts[1:], len(ids))
        long = (ends - starts >= self.shortest) & (ids[starts] >= 0) if len(ids) else starts
        return list(zip(starts[long].tolist(), ends[long].tolist(), strict=True)) if len(ids) else []

    def passages(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """The leaked spans (first word, word after the last; merged) and the items they come from."""
        get = self.ids.get
        ids = np.array([get(w, -1) for w in words], np.int64)
        spans: list[tuple[int, int]] = []
        items: set[str] = set()
        for start, end in self._runs(ids):
            at = matched = 0
            for i, w in enumerate(ids[start:end].tolist(), start):
                while at and w not in self.steps[at]:
                    at = self.link[at]
                    matched = self.length[at]
                if w in self.steps[at]:
                    at, matched = self.steps[at][w], matched + 1
                found = 0
                if matched >= self.window:
                    found = matched
                    items |= self.owners[self._window_state(at, self.window)]
                if self.short:
                    up = at
                    while up > 0:
                        for size, item in self.short.get(up, ()):
                            if size <= matched:
                                found = max(found, size)
                                items.add(item)
                        up = self.link[up]
                if found:
                    first = i + 1 - found
                    while spans and spans[-1][1] >= first:
                        first = min(first, spans.pop()[0])
                    spans.append((first, i + 1))
        return spans, items


def block_count(items: DataFrame, block_words: int) -> int:
    """How many blocks of about ``block_words`` words the test items fill."""
    return 1 + items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0] // (6 * block_words)


def letter_spans(text: bytes, spans: list[tuple[int, int]]) -> list[dict[str, int]]:
    """Spans of words with the characters they take up: ``first`` and ``past`` count words, ``begin`` and ``end`` characters."""
    found, letters, at, words = [], 0, 0, [m.span() for m in _WORD.finditer(text.lower())] if spans else []
    for first, past in spans:
        begin = letters + len(text[at:words[first][0]].decode(errors="replace"))
        letters, at = begin + len(text[words[first][0]:words[past - 1][1]].decode(errors="replace")), words[past - 1][1]
        found.append({"first": first, "past": past, "begin": begin, "end": letters})
    return found


def _scan_column(shared: Broadcast, text: Column) -> Column:
    @F.pandas_udf("n_words long, spans array<struct<first: int, past: int, begin: int, end: int>>, items array<string>")
    def scan(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words = words_of(text)
            spans, items = shared.value.passages(words)
            rows.append((len(words), letter_spans(text, spans), sorted(items)))
        return pd.DataFrame(rows, columns=["n_words", "spans", "items"])

    # Spark may repeat a step that it takes for repeatable; this one is worth running once.
    return scan.asNondeterministic()(text.cast("binary"))


def leaked_passages(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
                    window: int = WINDOW_WORDS, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Add ``leaks``: ``n_words``, merged ``spans`` and ``items`` of each document.

    A span gives its first word (``first``, from 0) and the one after its last
    (``past``), and the same in characters (``begin``, ``end``). Null and empty
    texts have no words; texts of any length are read whole. Items with a null id or text are left
    out; an item shorter than the window counts only as a whole. Rows and
    their other columns stay as they are.

    One automaton holds ``block_words`` words of the items at most. With more
    items the texts are scanned once for each block, one block at a time, so
    neither the driver nor a task ever holds more than one.
    """
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).cast("binary").alias("text")).filter("item is not null and text is not null")
    blocks = block_count(items, block_words)

    def automaton(k: int) -> Broadcast:
        block = items.filter(F.pmod(F.xxhash64("item"), F.lit(blocks)) == k).collect()
        return docs.sparkSession.sparkContext.broadcast(Automaton.of([(r.item, bytes(r.text)) for r in block], window))

    if blocks == 1:
        return docs.withColumn("leaks", _scan_column(automaton(0), F.col(text_col)))
    found = None
    for k in range(blocks):
        shared = automaton(k)
        scanned = docs.select(text_key(F.col(text_col)).alias("__key"), _scan_column(shared, F.col(text_col)).alias("leaks"))
        hits = stored(scanned.filter(F.size("leaks.items") > 0).dropDuplicates(["__key"]))
        shared.unpersist()
        found = hits if found is None else found.unionByName(hits)
    merged = found.groupBy("__key").agg(F.array_sort(F.flatten(F.collect_list("leaks.spans"))).alias("__spans"), F.flatten(F.collect_list("leaks.items")).alias("__items"))
    n_words = F.regexp_count(F.coalesce(F.col(text_col), F.lit("")), F.lit(WORD)).cast("long")
    none = lambda column, kind: F.coalesce(column, F.array().cast(kind))
    leaks = F.struct(n_words.alias("n_words"), none(merge_spans(F.col("__spans")), "array<struct<first: int, past: int, begin: int, end: int>>").alias("spans"),
                     none(F.col("__items"), "array<string>").alias("items"))
    keyed = docs.withColumn("__key", text_key(F.col(text_col)))
    return keyed.join(merged, "__key", "left").withColumn("leaks", leaks).select(*docs.columns, "leaks")


def merge_spans(spans: Column) -> Column:
    """Sorted spans of several blocks, joined where they meet."""
    def add(seen: Column, s: Column) -> Column:
        last = F.element_at(seen, -1)
        longer = F.struct(last["first"].alias("first"), F.greatest(last["past"], s["past"]).alias("past"), last["begin"].alias("begin"), F.greatest(last["end"], s["end"]).alias("end"))
        meets = (F.size(seen) > 0) & (F.try_element_at(seen, F.lit(-1))["past"] >= s["first"])
        return F.when(meets, F.concat(F.slice(seen, 1, F.size(seen) - 1), F.array(longer))).otherwise(F.concat(seen, F.array(s)))

    return F.aggregate(spans, F.filter(spans, lambda _: F.lit(False)), add)


def hit_words(spans: Column) -> Column:
    """Words inside the spans."""
    return F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["past"] - s["first"])


def without_spans(text: Column, spans: Column, cut_words: int) -> Column:
    """``text`` without the spans of ``cut_words`` words or more; one space stays where a span was."""
    start = F.struct(F.lit("").alias("kept"), F.lit(0).alias("at"))
    cut = F.aggregate(F.filter(spans, lambda s: s["past"] - s["first"] >= cut_words), start, lambda seen, s: F.struct(
        F.concat(seen["kept"], F.substring(text, seen["at"] + 1, s["begin"] - seen["at"]), F.lit(" ")).alias("kept"), s["end"].alias("at")))
    return F.concat(cut["kept"], F.substring(text, cut["at"] + 1, F.length(text)))


def remove_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", cut_words: int = 1, max_share: float = 0.5, **scan) -> DataFrame:
    """Cut leaked passages out of the texts and drop documents that are mostly benchmark.

    Passages of ``cut_words`` words or more go; a document whose leaked words
    exceed ``max_share`` of its words goes as a whole. Clean documents, null
    texts and all other columns stay as they are.
    """
    plain = docs.withColumnRenamed("leaks", "__own_leaks") if "leaks" in docs.columns else docs
    found = leaked_passages(plain, benchmark, text_col, **scan)
    kept = found.filter(hit_words(F.col("leaks.spans")) <= max_share * F.col("leaks.n_words"))
    text = F.when(F.size("leaks.spans") > 0, without_spans(F.col(text_col), F.col("leaks.spans"), cut_words)).otherwise(F.col(text_col))
    return kept.withColumn(text_col, text).drop("leaks").withColumnsRenamed({"__own_leaks": "leaks"}).select(*docs.columns)
