"""Exact copies against grouping by the whole text. All texts are made up for the tests."""

import random
import re
from collections import defaultdict

from partnerpay.llm.exact_copies import exact_copies
from partnerpay.llm.rows import join_groups


def found(df, **options):
    return [tuple(r) for r in exact_copies(df, **options).select("id", "keep_id", "group_size", "kept").collect()]


def test_groups_and_the_row_that_stays(spark):
    draw = random.Random(3)
    same_start = "x" * 500
    texts = ["a b c", "abc", "a\tb\n c ", "acb", "", None, " \r\x0b\x0c", same_start + "1", same_start + "2", same_start + " 1", " abc", "ABC", "é" * 70_000, "é" * 70_000 + " "]
    texts += ["copy of the hot text"] * 300 + [f"text {draw.random()}" for _ in range(300)]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    groups = defaultdict(list)
    for i, text, *_ in rows:
        groups[re.sub(r"[\x20\x09-\x0d]", "", text or "")].append((-len(text or ""), i))
    want = [(i, min(g)[1], len(g), i == min(g)[1]) for g in groups.values() for _, i in g]
    df = spark.createDataFrame(rows, "doc_id long, text string, digest string, again int").repartition(4)
    assert sorted(found(df)) == sorted(want)


def test_repeated_rows_null_ids_and_empty_tables(spark):
    schema = "doc_id long, text string"
    rows = found(spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, "b")], schema))
    assert sorted(rows, key=str) == sorted([(1, None, 3, False), (1, None, 3, False), (None, None, 3, True), (None, None, 1, True)], key=str)
    assert sum(kept for _, _, _, kept in found(spark.createDataFrame([(1, "a"), (1, "a")], schema))) == 1
    assert found(spark.createDataFrame([], schema)) == []


def test_whole_digests_only_where_needed(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b b"), (3, "bb"), (4, "longer than the others")], "doc_id long, text string")
    assert {r["id"] for r in exact_copies(df).filter("digest is not null").collect()} == {2, 3}
    assert exact_copies(df, all_digests=True).filter("digest is null").isEmpty()


def test_large_groups_are_joined_without_a_shuffle(spark):
    rows = spark.range(5000).selectExpr("if(id < 4000, 'hot', cast(id as string)) as k", "id")
    groups = rows.groupBy("k").count()
    joined = join_groups(rows, groups, "k", "count", share=0.1)
    assert joined.count() == 5000 and joined.filter("k = 'hot' and count <> 4000").isEmpty()
