"""Text jobs on the tables of a data folder: ``documents``, ``pages``, ``benchmark`` and ``labels``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partnerpay.llm import decontamination, exact_copies, html_article, languages, packing, phrases, quality, secret_scan, sharding, simhash, toxicity
from partnerpay.llm.rows import text_key
from partnerpay.session import configure

SHARDS = 16
TOXIC_FROM = 0.3
# Whole texts go to Python tasks; small batches keep their memory low.
TEXTS_PER_BATCH = 1000


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXTS_PER_BATCH)
    return configure(spark).read.parquet(f"{folder}/{table}.parquet")


def held_out(id_: Column) -> Column:
    """Rows that no model learns from: a quarter of the ids, chosen by their checksum."""
    return F.coalesce(F.crc32(id_.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def run_secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every candidate secret of every document with its chance to be one."""
    docs = read(spark, folder, "documents")
    found = secret_scan.scan_secrets(docs)
    ids = docs.filter(secret_scan.suspect(F.col("text"))).select("doc_id", text_key(F.col("text")).alias("key"), F.col("source").alias("of"))
    return ids.join(found, (ids["key"] == found["key"]) & ids["of"].eqNullSafe(found["path"])).select("doc_id", "path", "secret", "before", "after", "chance", "is_secret")


def run_article_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = read(spark, folder, "pages")
    return pages.select("page_id", "url", html_article.article_column(F.col("html")).alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def run_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How much benchmark text every document holds, and of which items."""
    found = decontamination.leaked_passages(read(spark, folder, "documents").select("doc_id", "text"), read(spark, folder, "benchmark"))
    hits = decontamination.hit_words(F.col("leaks.spans"))
    return found.select("doc_id", F.col("leaks.n_words").alias("n_words"), hits.alias("n_hit"), F.size("leaks.items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(F.array_sort("leaks.items"), ","), 256).alias("items_sha256"), (hits > 0).alias("contaminated"))


def run_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in one of 16 shards with equal row counts; equal texts stay together."""
    placed = sharding.shard_documents(read(spark, folder, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash and the group of near duplicates it belongs to."""
    found = simhash.near_duplicates(read(spark, folder, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), F.col("group_id").alias("component_id"))


def run_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in the training batches."""
    return packing.pack(read(spark, folder, "documents"))


def run_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learnt from the labelled ones that are not held out."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    known = docs.filter(~held_out(F.col("doc_id")))
    labels = read(spark, folder, "labels")
    net = toxicity.train(known, labels.filter(~held_out(F.col("doc_id"))))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity.toxicity_column(spark, net, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def run_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from those that are not held out."""
    docs = read(spark, folder, "documents")
    model = languages.train(docs.filter(~held_out(F.col("doc_id"))))
    seen = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), languages.language_column(spark, model, F.col("text")).alias("seen"))
    return seen.select("doc_id", "held_out", "seen.lang_pred", "seen.score")


def run_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text counts and verdict of every document."""
    judged = quality.judge(read(spark, folder, "documents").select("doc_id", "text"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed_rule")


def run_exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of equal texts and whether it is the one that stays."""
    found = exact_copies.exact_copies(read(spark, folder, "documents"), all_digests=True)
    return found.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def run_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language that stand together most."""
    return phrases.collocations(read(spark, folder, "documents"))
