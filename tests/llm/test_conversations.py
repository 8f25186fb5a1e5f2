"""Conversation repair against a search over all edits. All chat turns are made up for the tests."""

import hashlib
import random
from functools import cache

from partnerpay.llm import conversations

AFTER = {"": "user", "system": "user", "user": "assistant", "assistant": "user"}
SCHEMA = "conv_id long, turn long, role string, text string, at int, key string"


def plain_repair(rows):
    """Cost, edits and repaired rows of (role, text, fault)."""
    @cache
    def best(i, last, inserted):
        ways = [(0, "", ())] if i == len(rows) and last in ("", "assistant") else []
        if i < len(rows):
            role, text, fault = rows[i]
            cost, edits, out = best(i + 1, last, 0)
            ways.append((cost + 3, "D" + edits, out))
            for edit, to, price in [("K", role, 0), ("R", AFTER[last], 2)] if fault in "-t" else []:
                if to == AFTER[last] or to == "system" and not last:
                    cost, edits, out = best(i + 1, to, 0)
                    ways.append((cost + price + (fault == "t"), edit + edits, ((to, text), *out)))
        if inserted < 3:
            cost, edits, out = best(i, AFTER[last], inserted + 1)
            ways.append((cost + 2, "I" + edits, ((AFTER[last], ""), *out)))
        return min(ways, default=(10**6, "", ()))

    return best(0, "", 0)


def test_edits_against_all_others():
    draw = random.Random(5)
    for size in [0, 1, 2, 3, 5, 9, 40] * 12:
        rows = []
        while len(rows) < size:
            rows += [(draw.choice(["user", "user", "assistant", "assistant", "system", "tool"]), "", draw.choice("---tbd"))] * draw.choice([1, 1, 2, 7])
        cost, edits, _ = plain_repair(tuple(rows))
        assert conversations.cheapest_edits("".join(r[0] + f for r, _, f in rows)) == (cost, edits)


def test_a_run_of_a_million_rows():
    cost, edits = conversations.cheapest_edits("u-" * 1_000_000)
    # Every second turn becomes the assistant's.
    assert cost == 1_000_000 and len(edits) == 1_000_000


def chats():
    draw = random.Random(6)
    rows = [(c, t, draw.choice(["user", "assistant", "system"]), draw.choice(["Yes.", "No!", "cut off", " \n", "", "Why? \t", f"Number {c} {t}."]), 1, "x") for c in range(40) for t in range(0, draw.randrange(1, 12))]
    return [*rows, *rows[:9], (None, 1, "user", "Hello.", 1, None), (None, None, None, None, None, None), (50, None, "user", "Hi.", 1, ""), (50, 7, "", "No role.", 1, ""), (51, 2, "assistant", "Long. " * 20_000, 1, "")]


def test_faults_edits_and_repaired_rows(spark, monkeypatch):
    monkeypatch.setattr(conversations, "_PART_ROWS", 4)
    rows = chats()
    df = spark.createDataFrame(rows, SCHEMA).repartition(6)
    found = conversations.review(df)
    digests = {r["conv"]: r["sha256"] for r in conversations.repaired_digests(df, found).collect()}
    texts = {}
    for r in sorted(conversations.repair(df, found).collect(), key=lambda r: r.place):
        texts.setdefault(r.conv, []).append((r.role, r.text))
    found = found.collect()
    assert {r["conv"] for r in found} == {r[0] for r in rows} and len(found) == len(digests)
    for r in found:
        own = [(t, role or (" " if role is None else ""), " " if text is None else text) for c, t, role, text, *_ in rows if c == r["conv"]]
        own.sort(key=lambda x: (x[0] is not None, x[0], x[1], hashlib.md5(x[2].encode()).hexdigest()))
        faults = ["b" if not text.strip() else "d" if (role, text) in [x[1:] for x in own[:i]] else "-" if text.strip()[-1] in ".!?" else "t" for i, (_, role, text) in enumerate(own)]
        turns = {t for t, *_ in own if t is not None}
        cost, edits, repaired = plain_repair(tuple((role, text, f) for (_, role, text), f in zip(own, faults, strict=True)))
        assert (r.cost, r.audit, texts.get(r["conv"], [])) == (cost, edits, list(repaired))
        assert (r.blank, r.duplicate, r.truncated) == tuple(map(faults.count, "bdt"))
        assert r.gaps == (max(turns) - min(turns) + 1 - len(turns) if turns else 0)
        assert r.illegal == sum((a[1][:1] or " ") + (b[1][:1] or " ") not in ("su", "ua", "au") for a, b in zip(own, own[1:], strict=False))
        assert digests[r["conv"]] == hashlib.sha256("\n".join(f"{role}:{text}" for role, text in repaired).encode()).hexdigest()


def test_no_rows(spark):
    df = spark.createDataFrame([], SCHEMA)
    found = conversations.review(df)
    assert found.isEmpty() and conversations.repair(df, found).isEmpty() and conversations.repaired_digests(df, found).isEmpty()
