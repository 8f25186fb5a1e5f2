"""Licence and secret scans against plain versions and fresh findings. All credentials here are made up for the tests."""

import math
import random
import re
import string
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from partnerpay.llm import licenses, secret_scan


def plain_matches(passages, notices, min_cosine):
    """Each passage's most similar notice, by comparing it with every notice."""
    terms = lambda text: Counter(re.findall(r"[^\W_]+(?:\.[0-9]+)*", text.lower()))
    spread = Counter()
    for text, files in [*passages.items(), *((body, 1) for _, body in notices)]:
        spread.update({t: files for t in terms(text)} if text in passages else dict.fromkeys(terms(text), 1))
    total = sum(passages.values()) + len(notices)

    def weights(text):
        w = {t: n * (math.log((1 + total) / (1 + spread[t])) + 1) for t, n in terms(text).items()}
        size = math.sqrt(sum(x * x for x in w.values()))
        return {t: x / size for t, x in w.items()}

    known = [(name, weights(body)) for name, body in notices]
    found = {}
    for text in passages:
        own = weights(text)
        near, name = min((-round(sum(x * v.get(t, 0) for t, x in own.items()), 9), name) for name, v in known)
        if -near >= min_cosine:
            found[text] = (name, -near)
    return found


def test_notices_match_plain_cosine(spark):
    draw = random.Random(5)
    passages = {}
    for _, body in draw.sample(licenses.NOTICES, 40):
        words = body.split()
        for _ in range(draw.randrange(len(words))):
            words[draw.randrange(len(words))] = draw.choice(["licence", "of", "the", "acme", "version", "4.0"])
        passages[" ".join(words)] = draw.randrange(1, 9)
    table = spark.createDataFrame(list(passages.items()), "passage string, files long")
    found = {r.passage: (r.license, r.cosine) for r in licenses.match_notices(table).collect()}
    expected = plain_matches(passages, licenses.NOTICES, licenses.MIN_COSINE)
    assert 5 < len(expected) < 40 and set(found) == set(expected)
    for text, (name, near) in expected.items():
        assert found[text] == (name, pytest.approx(near, abs=1e-6))


def test_fresh_findings_are_told_apart(spark):
    draw = random.Random(8)
    run = lambda signs, n: "".join(draw.choice(signs) for _ in range(n))
    hexed = lambda n: run("0123456789abcdef", n)
    prose = lambda: " ".join(draw.choice(["river", "lantern", "the", "under", "market", "old", "walked"]) for _ in range(12))
    made = []
    for _ in range(60):
        made += [
            (f'token = "{(s := hexed(40))}"', s, True),
            (f"api_key: {(s := run(string.ascii_letters + string.digits, 32))}", s, True),
            (f'password = "{(s := run(string.ascii_letters, 5) + run(string.digits, 2) + draw.choice("!$@") + run(string.ascii_lowercase, 3))}"', s, True),
            (f"commit {(s := hexed(40))}", s, False),
            (f"uuid {(s := str(uuid.UUID(int=draw.getrandbits(128))))}", s, False),
            (f"see the file {(s := 'river_lantern_market_' + str(draw.randrange(2000, 2100)))}", s, False),
        ]
    table = spark.createDataFrame([(i, f"{prose()} {text} {prose()}", "src/app.py") for i, (text, *_) in enumerate(made)], "doc_id long, text string, source string")
    judged = {r.secret: r.is_secret for r in secret_scan.scan_secrets(table).collect()}
    right = [judged.get(s, False) == is_secret for _, s, is_secret in made]
    assert sum(right) / len(right) >= 0.95


def test_search_keeps_only_words_near_candidates(spark):
    words = [f"w{i}" for i in range(500)]
    key = "0123456789abcdef0123"
    words[100] = words[103] = words[400] = key
    text = " ".join(words[:250]) + "\n" + " ".join(words[250:])
    table = spark.createDataFrame([(text,)], "text string").select(secret_scan.marked_words(F.col("text")).alias("words"))
    assert table.select(F.size("words")).first()[0] < 25
    found = table.select(F.explode(secret_scan.candidates("words")).alias("c")).select("c.*").collect()
    assert [(r.secret, r.before.strip(), r.after) for r in found] == [
        (key, "w97 w98 w99", "w101 w102"), (key, f"{key} w101 w102", "w104 w105"), (key, "w397 w398 w399", "w401 w402")]


def test_search_of_texts_stands_once_in_the_plan(spark):
    table = spark.createDataFrame([("token = 0123456789abcdef0123",)], "text string")
    found = secret_scan.found_candidates(table, F.col("text"), F.lit("src/app.py"))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_replace(text") == 1
