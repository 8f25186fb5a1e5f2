"""Quality rules for documents, applied as a short-circuit cascade.

Each rule is timed on a sample and its share of rejected rows is counted. The
rules then run in order of rejections per cost, and a document that fails one
is not tested against the rest.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
MIN_WORDS = 50
MAX_REPEATED_SHARE = 0.5
# Rows of the sample on which costs and selectivities are estimated.
SAMPLE_ROWS = 2000
# A rule so cheap that it still hides behind the reading of the sample is not repeated any further.
_MOST_TURNS = 256
RESULTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "failed_rule", "base_failed", "kept"]


def word_list(text: Column) -> Column:
    """Words between ASCII white space; none for null."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACE), lambda w: w != "")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column) -> Column:
    """How many words lie in runs of three words that occur again in the list, the first occurrence included."""
    run_hashes = lambda h: F.when(F.size(h) < 3, F.array().cast("array<bigint>")).otherwise(
        F.transform(F.sequence(F.lit(0), F.greatest(F.size(h) - 3, F.lit(0))), lambda i: F.xxhash64(F.get(h, i), F.get(h, i + 1), F.get(h, i + 2))))
    recurs = lambda runs, x, k: F.coalesce(x["run"] == F.get(runs, k - 1)["run"], F.lit(False)) | F.coalesce(x["run"] == F.get(runs, k + 1)["run"], F.lit(False))
    starts = lambda runs: F.sort_array(F.transform(F.filter(runs, lambda x, k: recurs(runs, x, k)), lambda x: x["at"]))
    # A start covers three words, less those that the next start covers as well.
    covered = lambda at: F.aggregate(F.transform(at, lambda p, k: F.least(F.lit(3), F.coalesce(F.get(at, k + 1) - p, F.lit(3)))), F.lit(0), lambda a, b: a + b)
    in_order = lambda hashes: F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("run"), i.alias("at"))))
    # Most texts repeat no run; only the others are sorted to find which words recur.
    count = lambda hashes: F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), _let(in_order(hashes), lambda runs: _let(starts(runs), covered))).otherwise(0)
    return _let(F.transform(words, lambda w: F.xxhash64(w)), lambda h: _let(run_hashes(h), count))


def with_text_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the counts the rules use; null texts count as empty.

    ``n_words``, ``word_chars`` (letters and signs in words), ``n_symbols``,
    ``n_lines`` (lines with a word), ``n_dup_lines`` (those equal to an earlier
    one) and ``n_repeat_words`` (words in runs of three that occur again).
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    split = docs.withColumns({"__words": word_list(F.col(text_col)), "__lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))})
    return split.select(
        *docs.columns, F.size("__words").cast("long").alias("n_words"), F.length(F.regexp_replace(text, SPACE, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"), F.size("__lines").cast("long").alias("n_lines"),
        (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long").alias("n_dup_lines"), repeated_words(F.col("__words")).cast("long").alias("n_repeat_words"))


@dataclass(frozen=True)
class Rule:
    name: str
    rejects: Column


def standard_rules(text_col: str = "text") -> list[Rule]:
    """Rules on top of the base limits; each rejects texts that are plainly no prose."""
    text, words = F.coalesce(F.col(text_col), F.lit("")), F.greatest("n_words", F.lit(1))
    return [
        Rule("symbols", F.col("n_symbols") > 0.4 * words),
        Rule("repeated lines", F.col("n_dup_lines") > 0.5 * F.col("n_lines")),
        Rule("word length", (F.col("word_chars") < 2 * words) | (F.col("word_chars") > 20 * words)),
        Rule("exclamations", F.regexp_count(text, F.lit("!!")) > 0.4 * words),
        Rule("few letters", F.regexp_count(text, F.lit(r"\p{L}")) < 0.5 * F.col("word_chars")),
        Rule("capitals", F.regexp_count(text, F.lit(r"\p{Lu}")) > 0.6 * F.col("word_chars")),
    ]


def rule_seconds(sample: DataFrame, rejects: Column, idle_factor: int = 4) -> tuple[float, int]:
    """Seconds that one pass of a rule over the stored ``sample`` takes, and how many rows it rejects.

    The sample is read again and again in one job until that job takes
    ``idle_factor`` times as long as one that tests nothing, whose time is taken off.
    """
    def run(turns: int, test: Column) -> tuple[float, int]:
        rows = sample.withColumn("__turn", F.explode(F.sequence(F.lit(1), F.lit(turns))))
        began = time.perf_counter()
        # An aggregate is computed for every repeated row; a filter would be moved below the repetition.
        found = rows.agg(F.count_if(test & (F.col("__turn") > 0))).first()[0]
        return time.perf_counter() - began, found

    turns, nothing = 1, F.lit(True)
    run(turns, rejects)  # the first run also compiles the rule
    while True:
        (spent, found), (idle, _) = run(turns, rejects), run(turns, nothing)
        if spent >= idle_factor * idle or turns >= _MOST_TURNS:
            return max(spent - idle, 1e-9) / turns, found // turns
        turns *= 4


def order_rules(sample: DataFrame, rules: list[Rule]) -> list[Rule]:
    """Rules by rejected rows per second on ``sample``, best first.

    Rules that reject nothing come last, the cheapest of them first.
    """
    sample = sample.cache()
    sample.count()
    worth = {}
    for rule in rules:
        seconds, rejected = rule_seconds(sample, rule.rejects)
        worth[rule.name] = (rejected / seconds, -seconds)
    sample.unpersist()
    return sorted(rules, key=lambda r: worth[r.name], reverse=True)


def judge(docs: DataFrame, text_col: str = "text", rules: list[Rule] | None = None, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Add the text counts, ``base_failed``, ``failed_rule`` (null if none) and ``kept``.

    The base limits ask for ``MIN_WORDS`` words, at most half of them in
    repeated runs. The sample only orders the rules; every row gets the full
    verdict, over its whole text. Null and empty texts fail. Repeated rows and other columns stay, but
    those named like a result are replaced by it.
    """
    rules = standard_rules(text_col) if rules is None else rules
    docs = docs.drop(*[c for c in RESULTS if c != text_col])
    # Rows are drawn one by one, so copies of a text are not all in the sample together.
    drawn = docs.select(text_col).filter(F.rand(7) < min(1.0, sample_rows / max(docs.count(), 1)))
    counted = with_text_counts(docs, text_col)
    base = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED_SHARE * F.col("n_words"))
    verdict = F.when(base, F.lit("base"))
    for rule in order_rules(with_text_counts(drawn, text_col), rules):
        verdict = verdict.when(rule.rejects, F.lit(rule.name))
    judged = counted.withColumn("failed_rule", verdict)
    return judged.withColumn("base_failed", base).withColumn("kept", F.col("failed_rule").isNull())
