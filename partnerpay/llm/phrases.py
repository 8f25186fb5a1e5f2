"""Phrases of two to four words that stand together more often than chance.

The text is seen as a weighted de Bruijn graph: its nodes are sequences of
three words, its edges the four-word sequences that lead from one node to the
next. Only edges are counted. How often a shorter sequence occurs follows from
the flow out of it, plus the pieces of text that end with it. Stretches of the
graph without a branch are joined to one path.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partnerpay.llm.marks import as_array, mark, marked_in
from partnerpay.llm.rows import stored

EDGE_WORDS = 4
MIN_COUNT = 30
CONTAINED_PERCENT = 80
SCORE_SCALE = 2_000_000
TOP = 2000
# No UTF-8 text holds this byte; it stands for the end of a piece.
_END = b"\xff"
_SIGNS = bytes(b + 32 if 65 <= b <= 90 else 0xFF if b in b".,;:!?\n\x0b\x0c\r" else b for b in range(256))
# Texts are read together up to this many bytes; a longer text is read alone.
_READ_BYTES = 4 << 20


def words_of(texts: list[bytes]) -> list[bytes]:
    """Lower-cased words of all texts in order, with ``_END`` after every piece."""
    return (_END.join([*texts, b""])).translate(_SIGNS).replace(_END, b" " + _END + b" ").split()


def _readings(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str, list[bytes]]]:
    waiting, size = defaultdict(list), 0
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"], strict=True):
            if size and size + len(text) > _READ_BYTES:
                yield from ((of, words_of(texts)) for of, texts in waiting.items())
                waiting, size = defaultdict(list), 0
            waiting[lang].append(text)
            size += len(text)
    yield from ((of, words_of(texts)) for of, texts in waiting.items())


class _Hashes(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


def _pair_hashes(lang: str, words: list[bytes]) -> np.ndarray:
    """A hash of each word with its follower."""
    seen = np.fromiter(map(_Hashes().__getitem__, words), np.uint64, len(words))
    return (seen[:-1] * np.uint64(0x9E3779B97F4A7C15) + seen[1:]) ^ np.uint64(xxhash.xxh64_intdigest(lang))


def _inside(words: list[bytes]) -> np.ndarray:
    """Which words are no piece ends."""
    return np.fromiter(map(_END.__ne__, words), bool, len(words))


def _pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for lang, words in _readings(batches):
        inside = _inside(words)
        pairs, n = np.unique(_pair_hashes(lang, words)[inside[:-1] & inside[1:]], return_counts=True)
        yield pd.DataFrame({"pair": pairs.view(np.int64), "n": n})


def _window_reader(frequent):
    """Reads the up to four words from each word on, not beyond the end of its piece or a pair that is too rare for any phrase."""
    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for lang, words in _readings(batches):
            inside = _inside(words)
            numbers: dict[bytes, int] = {}
            ids = np.fromiter((numbers.setdefault(w, len(numbers) + 1) for w in words), np.int64, len(words))
            linked = np.zeros(len(words) + EDGE_WORDS, bool)
            linked[:len(words) - 1] = inside[:-1] & inside[1:] & marked_in(frequent.value, _pair_hashes(lang, words))
            ids = np.append(ids, np.zeros(EDGE_WORDS, np.int64))
            second = linked[:len(words)]
            third = second & linked[1:len(words) + 1]
            fourth = third & linked[2:len(words) + 2]
            front = ids[:len(words)] << 32 | ids[1:len(words) + 1] * second
            back = (ids[2:len(words) + 2] * third) << 32 | ids[3:len(words) + 3] * fourth
            front, back = front[inside], back[inside]
            order = np.lexsort((back, front))
            front, back = front[order], back[order]
            first = np.flatnonzero(np.append(True, (front[1:] != front[:-1]) | (back[1:] != back[:-1]))) if len(order) else order
            names = [b"", *numbers]
            low = (1 << 32) - 1
            columns = [[names[i] for i in part.tolist()] for part in (front[first] >> 32, front[first] & low, back[first] >> 32, back[first] & low)]
            grams = [b" ".join(filter(None, gram)) for gram in zip(*columns, strict=True)]
            yield pd.DataFrame({"lang": lang, "phrase": [g.decode("utf-8", "replace") for g in grams], "n": np.diff(np.append(first, len(order)))})

    return windows


def _n_words(phrase: Column) -> Column:
    return F.length(phrase) - F.length(F.translate(phrase, " ", "")) + 1


def _first(phrase: Column, words: int) -> Column:
    return F.substring_index(phrase, " ", words)


def _last(phrase: Column, words: int) -> Column:
    return F.substring_index(phrase, " ", -words)


def count_windows(docs: DataFrame, text_col: str, lang_col: str, min_count: int) -> DataFrame:
    """How often each window occurs: ``lang``, ``phrase``, ``words`` and ``n``; every word of every text begins one window.

    Windows of four words are the edges, shorter ones the ends of pieces. No
    phrase crosses a pair of words that is seen less than ``min_count`` times,
    so a piece also ends there. Such pairs are told by a bitmap of the others.
    """
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).cast("binary").alias("text")).filter("text is not null")
    pairs = texts.mapInPandas(_pairs, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)
    frequent = docs.sparkSession.sparkContext.broadcast(as_array(mark(pairs, "pair")))
    windows = texts.mapInPandas(_window_reader(frequent), "lang string, phrase string, n long")
    return windows.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).withColumn("words", _n_words(F.col("phrase")))


def flows(windows: DataFrame) -> dict[int, DataFrame]:
    """The counts (``lang``, ``phrase``, ``n``) of all sequences by their number of words, the longest first.

    A shorter sequence occurs as often as all that continue it, plus the
    windows that end with it.
    """
    counts = {EDGE_WORDS: windows.filter(F.col("words") == EDGE_WORDS).select("lang", "phrase", "n")}
    for size in range(EDGE_WORDS - 1, 0, -1):
        out = counts[size + 1].select("lang", _first(F.col("phrase"), size).alias("phrase"), "n")
        ends = windows.filter(F.col("words") == size).select("lang", "phrase", "n")
        counts[size] = stored(out.unionByName(ends).groupBy("lang", "phrase").agg(F.sum("n").alias("n")))
    return counts


def widest(counts: DataFrame, longer: DataFrame, size: int) -> DataFrame:
    """Add to sequences of ``size`` words ``into`` and ``onward``: the count of the most frequent one that ends or begins with them."""
    around = longer.select("lang", F.explode(F.array(
        F.struct(_last(F.col("phrase"), size).alias("phrase"), F.col("n").alias("into"), F.lit(0).cast("long").alias("onward")),
        F.struct(_first(F.col("phrase"), size).alias("phrase"), F.lit(0).cast("long").alias("into"), F.col("n").alias("onward")))).alias("side"))
    most = around.select("lang", "side.*").groupBy("lang", "phrase").agg(F.max("into").alias("into"), F.max("onward").alias("onward"))
    return counts.join(most, ["lang", "phrase"], "left").fillna(0, ["into", "onward"])


def phrase_paths(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Join edges to paths wherever a node has one edge in, one edge out and no piece end.

    ``edges`` and ``nodes`` come from ``flows`` and ``widest``. Returns ``lang``,
    ``words`` (array), ``n`` (all edges of a path occur equally often) and the
    counts of its first and last node, ``from_n`` and ``to_n``. Each round joins
    two paths at every node that has a higher hash than the nodes at their
    other ends; closed rings stay open at one node.
    """
    unary = (F.col("into") == F.col("n")) & (F.col("onward") == F.col("n"))
    node = nodes.select("lang", "phrase", F.col("n").alias("flow"), F.when(unary, F.xxhash64("lang", "phrase")).alias("rank"))
    end = lambda name: node.select("lang", F.col("phrase").alias(f"{name}_node"), F.col("flow").alias(f"{name}_n"), F.col("rank").alias(f"{name}_rank"))
    paths = stored(edges.select("lang", F.split("phrase", " ").alias("words"), "n", _first(F.col("phrase"), EDGE_WORDS - 1).alias("from_node"), _last(F.col("phrase"), EDGE_WORDS - 1).alias("to_node"))
                   .join(end("from"), ["lang", "from_node"]).join(end("to"), ["lang", "to_node"]))
    lowest = F.lit(-2**63).cast("long")
    while True:
        begin, stop = F.coalesce("from_rank", lowest), F.coalesce("to_rank", lowest)
        at = F.when(stop > begin, F.col("to_node")).when(begin > stop, F.col("from_node"))
        offers = paths.select("lang", at.alias("at"), (stop > begin).alias("arrives"), F.struct(*paths.columns).alias("path"))
        still = offers.filter("at is null").select("path.*")
        met = offers.filter("at is not null").groupBy("lang", "at").agg(
            F.max(F.when(F.col("arrives"), F.col("path"))).alias("a"), F.max(F.when(~F.col("arrives"), F.col("path"))).alias("b"))
        whole = F.struct(*[{"words": F.concat("a.words", F.expr(f"slice(b.words, {EDGE_WORDS}, size(b.words))")).alias("words")}.get(
            c, F.col(f"{'b' if c.startswith('to_') else 'a'}.{c}").alias(c)) for c in paths.columns])
        joined = met.select(F.explode(F.when(F.col("a").isNotNull() & F.col("b").isNotNull(), F.array(whole)).otherwise(F.array_compact(F.array("a", "b")))).alias("path")).select("path.*")
        before, paths = paths, stored(still.unionByName(joined))
        if paths.count() == before.count():
            return paths.select("lang", "words", "n", "from_n", "to_n")


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", min_count: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    A phrase has two to four words and occurs ``a >= min_count`` times inside
    the pieces between punctuation marks and line ends. It is cut after the
    word that gives the lowest score ``2000000 * a / (l + r)``, ``l`` and ``r``
    being the counts of both parts (of equal scores the first cut); ``n`` is
    the number of all words of the language. Phrases that mostly occur inside a longer
    one are left out. Equal scores rank by ``a``, then by the phrase. A null
    language is ``und``; null and empty texts have no words; repeated rows count each
    time; an empty table gives an empty result. Other columns are ignored.
    """
    windows = stored(count_windows(docs, text_col, lang_col, min_count))
    counts = flows(windows)
    often = {size: rows.filter(F.col("n") >= min_count) for size, rows in counts.items()}
    nodes = stored(widest(often[3], often[4], 3))
    inside = lambda: F.greatest("into", "onward") * 100 >= CONTAINED_PERCENT * F.col("n")
    unknown = F.lit(None).cast("long")

    # A path's edges are the four-word phrases; the nodes between them occur as often as they do.
    steps = phrase_paths(often[4], nodes).select("*", F.posexplode(F.expr(f"sequence(1, size(words) - {EDGE_WORDS - 1})")).alias("i", "at"))
    last = F.size("words") - EDGE_WORDS
    long = steps.select("lang", F.array_join(F.slice("words", F.col("at"), EDGE_WORDS), " ").alias("phrase"), F.lit(4).alias("size"), F.col("n").alias("a"),
                        F.when(F.col("i") == 0, F.col("from_n")).otherwise(F.col("n")).alias("head_n"), F.when(F.col("i") == last, F.col("to_n")).otherwise(F.col("n")).alias("tail_n"))
    short = [rows.filter(~inside()).select("lang", "phrase", F.lit(size).alias("size"), F.col("n").alias("a"), unknown.alias("head_n"), unknown.alias("tail_n"))
             for size, rows in ((3, nodes), (2, widest(often[2], often[3], 2)))]
    candidates = long.unionByName(short[0]).unionByName(short[1])

    cuts = candidates.select("*", F.explode(F.expr("sequence(1, size - 1)")).alias("k")).select(
        "lang", "phrase", "a", "k", F.expr("substring_index(phrase, ' ', k)").alias("left"), F.expr("substring_index(phrase, ' ', k - size)").alias("right"),
        F.when(F.col("k") == 3, F.col("head_n")).alias("head_n"), F.when(F.col("k") == 1, F.col("tail_n")).alias("tail_n"))
    parts = stored(often[1].unionByName(often[2]))
    part = lambda side: parts.select("lang", F.col("phrase").alias(side), F.col("n").alias(f"{side}_n"))
    known = cuts.join(part("left"), ["lang", "left"], "left").join(part("right"), ["lang", "right"], "left")
    l, r = F.coalesce("head_n", "left_n").alias("l"), F.coalesce("tail_n", "right_n").alias("r")
    # Decimals hold products beyond 64 bits.
    score = F.expr(f"(cast(a as decimal(20, 0)) * {SCORE_SCALE}) div (cast(l as decimal(20, 0)) + r)").alias("score")
    weakest = (known.select("lang", "phrase", "a", "k", l, r).select("lang", "phrase", "a", F.struct(score, "k", "l", "r").alias("cut"))
               .groupBy("lang", "phrase", "a").agg(F.min("cut").alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    rank = F.expr("row_number() over (partition by lang order by score desc, a desc, phrase)")
    totals = windows.groupBy("lang").agg(F.sum("n").alias("n"))
    return (weakest.withColumn("rank", rank.cast("long")).filter(F.col("rank") <= top).join(totals, "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
