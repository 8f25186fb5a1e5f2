"""Toxicity of texts by a bidirectional gated recurrent network with attention pooling.

Each word enters as its own vector plus the mean of the vectors of its letter
sequences, so unseen words are judged by their letters. The network reads all
overlapping windows of a text; the worst window gives the score of the text.
The network is trained in numpy on a bounded sample of labelled documents.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partnerpay.llm.rows import sample_below

WINDOW, STRIDE = 32, 16
INPUTS, HIDDEN = 16, 8
LETTER_ROWS = 1 << 14
# Letters of a word that enter the network; a longer word is read as several.
WORD_BYTES = 24
MOST_WORDS = 20_000
# Labelled documents of each class to train on, chosen by a hash of the id.
SAMPLE_PER_CLASS = 1500
STEPS = 240
_WORDS = re.compile(rb"[0-9a-z\x80-\xff]{1,%d}" % WORD_BYTES)
_KNOWN_AT_ONCE = 300_000
_WINDOWS_AT_ONCE = 1024
_WORDS_AT_ONCE = 100_000
_STRETCH = 1024 * STRIDE


def words_of(text: str | None) -> list[bytes]:
    return _WORDS.findall((text or "").lower().encode("utf-8", "replace"))


def windows_of(n: int) -> np.ndarray:
    """First words of the overlapping windows that cover ``n`` words; one window for an empty text."""
    return np.arange(0, max(1, n - WINDOW + STRIDE), STRIDE)


class Letters:
    """Rows of the letter table for many words: sequences of three to five letters with the word's edges marked.

    ``rows`` has the sequences of all words one after another, ``starts`` each
    word's first and ``scale`` the factor for its sum. An empty word is row 0.
    """

    def __init__(self, words: list[bytes]):
        width, n = WORD_BYTES + 2, len(words)
        raw = np.zeros((n, width + 4), np.uint32)
        raw[:, 1:WORD_BYTES + 1] = np.array(words, f"S{WORD_BYTES}").view(np.uint8).reshape(n, WORD_BYTES)
        size = np.fromiter(map(len, words), np.int64, n)
        raw[:, 0] = 1
        raw[np.arange(n), size + 1] = 1
        found = np.zeros((n, 3, width), np.int64)
        code = raw[:, :width]
        for k in range(2, 6):
            code = code * np.uint32(0x01000193) ^ raw[:, k - 1:k - 1 + width]
            if k > 2:
                found[:, k - 3] = 1 + (code * np.uint32(0x9E3779B1) >> np.uint32(8)) % np.uint32(LETTER_ROWS - 1)
        there = (np.arange(width) + np.array([[3], [4], [5]]))[None] <= size[:, None, None] + 2
        there[size == 0] = False
        there[size == 0, 0, 0] = True
        found[size == 0] = 0
        counts = there.sum(axis=(1, 2))
        self.rows, self.starts = found[there], np.cumsum(counts) - counts
        self.counts, self.scale = counts, (counts ** -0.5).astype(np.float32)[:, None]

    def sums(self, table: np.ndarray) -> np.ndarray:
        return np.add.reduceat(table[self.rows], self.starts, axis=0) * self.scale

    def pick(self, words: np.ndarray) -> Letters:
        """The same for a choice of the words."""
        chosen = object.__new__(Letters)
        chosen.counts, chosen.scale = self.counts[words], self.scale[words]
        chosen.starts = np.cumsum(chosen.counts) - chosen.counts
        chosen.rows = self.rows[np.repeat(self.starts[words] - chosen.starts, chosen.counts) + np.arange(chosen.counts.sum())]
        return chosen


def added(rows: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """A table of ``size`` rows with ``values`` added at ``rows``."""
    return np.stack([np.bincount(rows, v, size) for v in values.T], axis=1).astype(np.float32)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


class Network:
    """Parameters by name; ``known`` maps frequent training words to rows of the word table."""

    def __init__(self, known: dict[bytes, int], seed: int = 3):
        draw = np.random.default_rng(seed)
        normal = lambda *shape, by: (draw.standard_normal(shape) * by).astype(np.float32)
        self.known = known
        self.p = {"words": normal(len(known) + 1, INPUTS, by=0.1), "letters": normal(LETTER_ROWS, INPUTS, by=0.3),
                  "attend": normal(2 * HIDDEN, by=0.1), "out": normal(2 * HIDDEN, by=0.3), "bias": np.zeros(1, np.float32)}
        for side in "fb":
            self.p |= {f"w{side}": normal(INPUTS, 3 * HIDDEN, by=INPUTS ** -0.5), f"u{side}": normal(HIDDEN, 3 * HIDDEN, by=HIDDEN ** -0.5), f"c{side}": np.zeros(3 * HIDDEN, np.float32)}
        self.p["words"][0] = 0
        self.p["letters"][0] = 0

    def inputs(self, word_rows: np.ndarray, letters: Letters) -> np.ndarray:
        return self.p["words"][word_rows] + letters.sums(self.p["letters"])

    def read(self, gates: np.ndarray, mask: np.ndarray, side: str, keep: list | None = None) -> np.ndarray:
        """Hidden states (steps, windows, HIDDEN) of one direction from its projected inputs (steps, windows, 3 HIDDEN)."""
        u, h = self.p[f"u{side}"], np.zeros((gates.shape[1], HIDDEN), np.float32)
        states = np.zeros((*gates.shape[:2], HIDDEN), np.float32)
        for t in range(len(gates)) if side == "f" else reversed(range(len(gates))):
            hu = h @ u
            zr = sigmoid(gates[t, :, :2 * HIDDEN] + hu[:, :2 * HIDDEN])
            z, r = zr[:, :HIDDEN], zr[:, HIDDEN:]
            new = np.tanh(gates[t, :, 2 * HIDDEN:] + r * hu[:, 2 * HIDDEN:])
            there = mask[t][:, None]
            if keep is not None:
                keep.append((t, h, z, r, new, hu[:, 2 * HIDDEN:]))
            h = np.where(there, h + z * (new - h), h)
            states[t] = h
        return states

    def pool(self, states: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Logits, attention shares and pooled states of the windows."""
        pull = np.where(mask, states @ self.p["attend"], -1e9)
        share = np.exp(pull - pull.max(axis=0)) * mask
        share /= np.maximum(share.sum(axis=0), 1e-9)
        pooled = (share[:, :, None] * states).sum(axis=0)
        return pooled @ self.p["out"] + self.p["bias"][0], share, pooled

    def gradients(self, word_rows: np.ndarray, letters: Letters, at: np.ndarray, mask: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss; ``at`` (steps, windows) points into the distinct words."""
        x = self.inputs(word_rows, letters)
        kept: dict[str, list] = {"f": [], "b": []}
        states = np.concatenate([self.read((x @ self.p[f"w{s}"] + self.p[f"c{s}"])[at], mask, s, kept[s]) for s in "fb"], axis=2)
        logit, share, pooled = self.pool(states, mask)
        wrong = (sigmoid(logit) - labels) / len(labels)
        g = {"bias": wrong.sum(keepdims=True), "out": pooled.T @ wrong}
        d_pooled = wrong[:, None] * self.p["out"]
        d_share = (states * d_pooled).sum(axis=2)
        d_pull = share * (d_share - (share * d_share).sum(axis=0))
        g["attend"] = np.einsum("tbh,tb->h", states, d_pull)
        d_states = share[:, :, None] * d_pooled + d_pull[:, :, None] * self.p["attend"]
        d_x = np.zeros_like(x)
        for i, s in enumerate("fb"):
            u, w = self.p[f"u{s}"], self.p[f"w{s}"]
            d_gates = np.zeros((*at.shape, 3 * HIDDEN), np.float32)
            g[f"u{s}"], d_h = np.zeros_like(u), np.zeros((at.shape[1], HIDDEN), np.float32)
            for t, h, z, r, new, hn in reversed(kept[s]):
                d_h = d_h + d_states[t, :, i * HIDDEN:(i + 1) * HIDDEN]
                there = mask[t][:, None]
                d_new = np.where(there, d_h * z, 0) * (1 - new * new)
                d_z = np.where(there, d_h * (new - h), 0) * z * (1 - z)
                d_r = d_new * hn * r * (1 - r)
                d_gates[t] = np.concatenate([d_z, d_r, d_new], axis=1)
                d_hu = np.concatenate([d_z, d_r, d_new * r], axis=1)
                g[f"u{s}"] += h.T @ d_hu
                d_h = np.where(there, d_h * (1 - z), d_h) + d_hu @ u.T
            flat = added(at.ravel(), d_gates.reshape(-1, 3 * HIDDEN), len(x))
            g[f"c{s}"], g[f"w{s}"] = flat.sum(axis=0), x.T @ flat
            d_x += flat @ w.T
        g["words"] = added(word_rows, d_x, len(self.p["words"]))
        g["letters"] = added(letters.rows, np.repeat(d_x * letters.scale, letters.counts, axis=0), LETTER_ROWS)
        g["words"][0] = 0
        g["letters"][0] = 0
        return g


class Scorer:
    """A trained network with the projected inputs of the words it has met."""

    def __init__(self, net: Network):
        self.net = net
        self._forget()

    def _forget(self) -> None:
        self.rows: dict[bytes, int] = {}
        self.gates = {s: np.zeros((_KNOWN_AT_ONCE, 3 * HIDDEN), np.float32) for s in "fb"}  # row 0 is no word

    def _learn(self, words: set[bytes]) -> None:
        if len(self.rows) + len(words) >= _KNOWN_AT_ONCE:
            self._forget()
        new = [w for w in words if w not in self.rows]
        for i in range(0, len(new), 10_000):
            part = new[i:i + 10_000]
            x = self.net.inputs(np.array([self.net.known.get(w, 0) for w in part]), Letters(part))
            start = len(self.rows) + 1
            self.rows.update(zip(part, range(start, start + len(part)), strict=True))
            for s in "fb":
                self.gates[s][start:start + len(part)] = x @ self.net.p[f"w{s}"] + self.net.p[f"c{s}"]

    def windows(self, at: np.ndarray, mask: np.ndarray) -> np.ndarray:
        states = np.concatenate([self.net.read(self.gates[s][at], mask, s) for s in "fb"], axis=2)
        return sigmoid(self.net.pool(states, mask)[0])

    def _part_windows(self, words: list[bytes]) -> np.ndarray:
        """The known words of each window of a stretch of text."""
        starts = windows_of(len(words))
        ids = np.zeros(starts[-1] + WINDOW, np.int64)
        ids[:len(words)] = np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words))
        return ids[starts[:, None] + np.arange(WINDOW)]

    def window_scores(self, texts) -> Iterator[np.ndarray]:
        """The scores of all windows of each text, computed for many texts at a time."""
        group: list[list[bytes]] = []
        size = 0
        for text in texts:
            group.append(words_of(text))
            size += len(group[-1])
            if size >= _WORDS_AT_ONCE:
                yield from self._group_scores(group)
                group, size = [], 0
        if group:
            yield from self._group_scores(group)

    def _group_scores(self, group: list[list[bytes]]) -> list[np.ndarray]:
        # A very long text is read in stretches that overlap like its windows.
        stretches = [(i, words[k:k + _STRETCH + WINDOW - STRIDE]) for i, words in enumerate(group) for k in range(0, max(1, len(words) - (WINDOW - STRIDE)), _STRETCH)]
        found: list[list[np.ndarray]] = [[] for _ in group]
        ends = np.cumsum([len(words) for _, words in stretches])
        for k in range(int(ends[-1]) // _WORDS_AT_ONCE + 1):
            part = [s for s, end in zip(stretches, ends, strict=True) if end // _WORDS_AT_ONCE == k]
            if not part:
                continue
            self._learn(set().union(*[words for _, words in part]))
            tables = [self._part_windows(words) for _, words in part]
            at = np.concatenate(tables).T
            scores = np.concatenate([self.windows(at[:, i:i + _WINDOWS_AT_ONCE], at[:, i:i + _WINDOWS_AT_ONCE] > 0) for i in range(0, at.shape[1], _WINDOWS_AT_ONCE)])
            for (i, _), values in zip(part, np.split(scores, np.cumsum([len(t) for t in tables])[:-1]), strict=True):
                found[i].append(values)
        return [np.concatenate(x) for x in found]

    def scores(self, texts) -> np.ndarray:
        return np.array([s.max() for s in self.window_scores(texts)])


def _telling_letters(docs: list[list[bytes]], labels: np.ndarray) -> np.ndarray:
    """For each letter sequence, the log of how much likelier toxic documents hold it."""
    seen = {1: np.ones(LETTER_ROWS), 0: np.ones(LETTER_ROWS)}
    for words, label in zip(docs, labels, strict=True):
        if words:
            seen[int(label)][np.unique(Letters(sorted(set(words))).rows)] += 1
    return np.log(seen[1] / (labels.sum() + 2)) - np.log(seen[0] / ((1 - labels).sum() + 2))


def fit(texts: list[str | None], labels: np.ndarray, steps: int = STEPS, batch: int = 256, rate: float = 0.01, seed: int = 5) -> Network:
    """Train on labelled documents.

    A toxic document has at least one toxic window. At first that is the window
    with the most telling letters, later the one that the network itself finds
    worst. Clean documents give their worst and a random window.
    """
    docs = [words_of(t) for t in texts]
    counts = Counter(w for words in docs for w in set(words))
    known = {w: i + 1 for i, (w, n) in enumerate(sorted(counts.items(), key=lambda x: (-x[1], x[0]))[:MOST_WORDS]) if n > 2}
    net = Network(known)
    if not len(labels) or labels.min() == labels.max():
        net.p["out"][:] = 0
        net.p["bias"][:] = 6.0 if len(labels) and labels.min() else -6.0
        return net
    vocabulary = [b"", *sorted(counts)]
    rows = {w: i for i, w in enumerate(vocabulary)}
    letters = Letters(vocabulary)
    word_rows = np.array([known.get(w, 0) for w in vocabulary])
    telling = _telling_letters(docs, labels)
    telling[0] = 0
    # A word is as telling as its most telling letters.
    weight = np.maximum.reduceat(telling[letters.rows], letters.starts)
    spans = []
    for words in docs:
        starts = windows_of(len(words))
        ids = np.zeros(starts[-1] + WINDOW, np.int64)
        ids[:len(words)] = [rows[w] for w in words]
        spans.append(ids[starts[:, None] + np.arange(WINDOW)])
    draw = np.random.default_rng(seed)
    first = {k: np.zeros_like(v) for k, v in net.p.items()}
    second = {k: np.zeros_like(v) for k, v in net.p.items()}
    clean = [s for s, y in zip(spans, labels, strict=True) if not y]
    for step in range(steps):
        if step == 0:
            worst = [int(np.argmax(np.sort(weight[s], axis=1)[:, -3:].sum(axis=1))) for s in spans]
        elif step in (steps // 2, steps * 3 // 4):
            worst = [int(np.argmax(s)) for s in Scorer(net).window_scores(texts)]
        picked = draw.integers(0, len(spans), batch * 3 // 4)
        others = [clean[i] for i in draw.integers(0, len(clean), batch // 4)]
        part = np.array([*[spans[i][worst[i]] for i in picked], *[s[draw.integers(len(s))] for s in others]])
        target = np.concatenate([labels[picked], np.zeros(len(others))]).astype(np.float32)
        used, at = np.unique(part, return_inverse=True)
        # Half of the words are seen by their letters alone, so that unseen words are judged as well.
        g = net.gradients(word_rows[used] * draw.integers(0, 2, len(used)), letters.pick(used), at.reshape(part.shape).T, part.T > 0, target)
        for k, v in g.items():  # Adam
            first[k] += 0.1 * (v - first[k])
            second[k] += 0.001 * (v * v - second[k])
            net.p[k] -= (rate * first[k] / (1 - 0.9 ** (step + 1)) / (np.sqrt(second[k] / (1 - 0.999 ** (step + 1))) + 1e-7)).astype(np.float32)
    return net


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", per_class: int = SAMPLE_PER_CLASS) -> Network:
    """Fit the network on about ``per_class`` labelled documents of each class, chosen by a hash of the id.

    Labels without an id or a value are left out; a document with several
    labels is toxic if any says so. Without both classes the scores are constant.
    """
    marked = labels.filter(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("__id")).agg(F.max(label_col).alias("__toxic"))
    sizes = {r["__toxic"]: r["count"] for r in marked.groupBy("__toxic").count().collect()}
    drawn = F.lit(False)
    for value, n in sizes.items():
        drawn = F.when(F.col("__toxic") == value, sample_below(per_class / n, "__id")).otherwise(drawn)
    sample = marked.filter(drawn)
    # About two times per_class rows of two numbers, whatever the input.
    rows = (docs.join(F.broadcast(sample), F.col(id_col) == F.col("__id")).select("__id", F.col(text_col).alias("text"), "__toxic")
            .orderBy("__id", "text").collect())
    return fit([r["text"] for r in rows], np.array([float(r["__toxic"]) for r in rows]))


def toxicity_column(spark, net: Network, text: Column) -> Column:
    """Score (0 to 1) of the worst window of the whole text; null and empty texts have one empty window."""
    shared = spark.sparkContext.broadcast(net)

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = Scorer(shared.value)
        for texts in batches:
            yield pd.Series(scorer.scores(texts), dtype="float64")

    return scored(text)
