"""The text jobs from tables to results. All texts and credentials here are made up for the tests."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from partnerpay.llm import decontamination, jobs, quality, secret_scan
from partnerpay.llm.rows import sample_below

ITEM = "the seventh lantern was lit before any of the other keepers had climbed the narrow stair to the gallery"
PASSWORD = "Wd4!quartz9"


def words(draw, n, lang):
    return " ".join(draw.choice(["un", "el", "la"] if lang == "es" else ["the", "and", "of"]) + " " + draw.choice("abcdefgh") * 2 + str(draw.randrange(900)) for _ in range(n))


def test_pipeline_leaves_no_benchmark_secret_or_copy(spark, tmp_path):
    draw = random.Random(1)
    texts = [(i, words(draw, 60, "es" if i % 2 else "en"), "es" if i % 2 else "en") for i in range(40)]
    texts += [(100, texts[0][1], "en"), (101, f"{words(draw, 60, 'en')} {ITEM} {words(draw, 40, 'en')}", "en"), (102, f'{words(draw, 60, "en")}\npassword = "{PASSWORD}"', "en"), (103, None, None), (104, "?!", "en")]
    spark.createDataFrame([(i, t, lang, "src", len(t or "")) for i, t, lang in texts], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("q1", ITEM)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    packed = {r["doc_id"]: r["text"] for r in rows}
    assert set(packed) == {i for i, *_ in texts} - {100, 103, 104}
    assert all(packed[i].split() == t.split() for i, t, _ in texts[:40])
    assert "lantern" not in packed[101] and PASSWORD not in packed[102] and "[removed]" in packed[102]


def test_held_out_labels_change_no_score(spark, small, tmp_path):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    labels = spark.read.parquet(f"{small}/labels.parquet")
    changed = F.when(jobs.held_out(F.col("doc_id")), 1 - F.col("toxic")).otherwise(F.col("toxic")).cast(labels.schema["toxic"].dataType)
    scores = []
    for name, rows in (("a", labels), ("b", labels.withColumn("toxic", changed))):
        docs.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        rows.write.parquet(f"{tmp_path}/{name}/labels.parquet")
        scores.append(sorted(map(tuple, jobs.run_toxicity(spark, f"{tmp_path}/{name}").collect())))
    assert scores[0] == scores[1]


def test_samples_stay_near_their_limit_however_many_rows_there_are(spark):
    rows = spark.range(2_000_000)
    assert 350 < rows.filter(sample_below(500 / 2_000_000, "id")).count() < 650
    # A share far below a millionth draws nothing from so few rows.
    assert rows.filter(sample_below(500 / 50_000_000_000, "id")).count() == 0
    assert rows.filter(sample_below(3.0, "id")).count() == 2_000_000


def test_secrets_go_whole_and_other_words_stay(spark):
    texts = {
        'token = "Kk9zebra7!xQq8Lm2" and password = "zebra7!x"': 'token = "[removed]" and password = "[removed]"',
        'password: "hello2!x" for hello2!xtra and hello2024': 'password: "[removed]" for hello2!xtra and hello2024',
        None: None, "": "", "plain " * 50_000: "plain " * 50_000,
    }
    table = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, source string")
    assert [r["text"] for r in secret_scan.redact_secrets(table).orderBy("doc_id").collect()] == list(texts.values())
    assert secret_scan.redact_secrets(table.limit(0)).collect() == []


def test_spans_of_several_blocks_are_cut_once(spark):
    draw = random.Random(9)
    items = [(str(i), " ".join(f"é{draw.randrange(400)}" for _ in range(30))) for i in range(12)]
    docs = [(i, f"Start. {text}, {items[i - 1][1]}! End") for i, (_, text) in enumerate(items)] + [(99, None)]
    table, benchmark = spark.createDataFrame(docs, "doc_id int, text string"), spark.createDataFrame(items, "item_id string, text string")
    # The passages stand side by side, so they are one span, whichever blocks their items are in.
    for block_words in (100, 200_000):
        left = decontamination.remove_leaks(table, benchmark, max_share=1.0, block_words=block_words).collect()
        assert {r["text"] for r in left} == {"Start.  ! End", None}


def test_slow_rules_come_after_fast_ones_that_reject_as_much(spark):
    sample = spark.createDataFrame([("word " * 300,)] * 300, "text string").withColumn("n_words", F.lit(300))
    slow = quality.Rule("slow", F.regexp_count("text", F.lit("(w|o|r)+d")) > 10)
    fast = quality.Rule("fast", F.col("n_words") > 10)
    never = quality.Rule("never", F.col("n_words") < 10)
    for rules in ([slow, never, fast], [fast, slow, never]):
        assert [r.name for r in quality.order_rules(sample, rules)] == ["fast", "slow", "never"]


def test_columns_named_like_a_count_are_replaced(spark):
    judged = quality.judge(spark.createDataFrame([("one two", 7, "x")], "text string, n_words int, kept string")).first()
    assert judged.n_words == 2 and judged.kept is False
