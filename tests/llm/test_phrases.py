"""Phrase counts against plain counting. All texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

from partnerpay.llm import phrases

SCHEMA = "lang string, text string, phrase string, n long"


def plain_collocations(rows, min_count, top):
    counts, totals, out = defaultdict(Counter), Counter(), []
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    for lang, n in counts.items():
        often = {g: a for g, a in n.items() if len(g) > 1 and a >= min_count}
        inside = {g[i:i + k] for g, a in often.items() for k in range(2, len(g)) for i in range(len(g) - k + 1) if 100 * a >= 80 * often[g[i:i + k]]}
        scored = []
        for g, a in often.items():
            if g not in inside:
                score, _, left, right = min((2_000_000 * a // (n[g[:k]] + n[g[k:]]), k, n[g[:k]], n[g[k:]]) for k in range(1, len(g)))
                scored.append((-score, -a, " ".join(g).encode(), left, right))
        out += [(lang, i, p.decode(), -a, left, right, totals[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def made_up_texts():
    draw = random.Random(8)
    some = ["new york", "as soon as possible", "Ünïted  kingdom", "a a a a a", "one two three four five six seven", "x\ty", "日本 語", "in one"]
    rows = []
    for i in range(500):
        parts = [draw.choice(some) if draw.random() < 0.6 else f"w{draw.randrange(12)}" for _ in range(draw.randrange(12))]
        rows.append((draw.choice(["en", "de", None, "und"]), draw.choice([" ", " ", ", ", ".\n"]).join(parts)))
    ring = " ".join(["round and about it goes"] * 200)
    return [*rows, ("en", None), ("en", ""), (None, " .\n"), ("ring", ring), ("ring", ring), ("end", "tail " * 7)]


def test_against_plain_counting(spark):
    rows = made_up_texts()
    df = spark.createDataFrame([(*r, "own", 5) for r in rows], SCHEMA).repartition(5)
    for min_count, top in ((5, 2000), (2, 15)):
        assert sorted(map(tuple, phrases.collocations(df, min_count=min_count, top=top).collect())) == plain_collocations(rows, min_count, top)


def test_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).collect() == []


def test_products_beyond_64_bits(spark):
    score = spark.sql(f"select (cast(9000000000000000 as decimal(20, 0)) * {phrases.SCORE_SCALE}) div (cast(9000000000000000 as decimal(20, 0)) + 9000000000000001) as s").first().s
    assert score == 9000000000000000 * phrases.SCORE_SCALE // (2 * 9000000000000000 + 1)


def test_paths_join_all_edges_of_a_passage(spark):
    passage = " ".join(f"p{i}" for i in range(60))
    df = spark.createDataFrame([("en", passage)] * 3 + [("en", "p20 p21 p22 other")] * 2, "lang string, text string")
    counts = phrases.flows(phrases.count_windows(df, "text", "lang", 2))
    paths = phrases.phrase_paths(counts[4], phrases.widest(counts[3], counts[4], 3)).collect()
    # The side branch after "p20 p21 p22" splits the passage there.
    assert sorted(" ".join(p.words) for p in paths) == sorted([" ".join(f"p{i}" for i in range(23)), " ".join(f"p{i}" for i in range(20, 60)), "p20 p21 p22 other"])
    assert sorted(p.n for p in paths) == [2, 3, 3]
