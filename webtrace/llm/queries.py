"""Corpus jobs over the tables of a data folder: each takes the session and the folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webtrace.llm import alignment, contamination, main_text, mixing, pii_spans, quality_model, quality_rules, repeats, secret_scan, sharding, simhash, url_rules
from webtrace.llm.labelled import held_out
from webtrace.llm.spans import as_text, of_kinds
from webtrace.sources.tables import table_path

MIX_WEIGHTS = (5, 2, 1)
SHARDS = 40
URL_RULES = tuple(url_rules.UrlRule(*rule) for rule in (
    ("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"), ("block", "net", "/fr/")))


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources by weight takes from every document."""
    plan = mixing.plan_mix(documents(spark, data_dir), MIX_WEIGHTS)
    return plan.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def shard_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, and its shard if there were one more."""
    text = F.coalesce("text", F.lit(""))
    rows = documents(spark, data_dir).select("doc_id", (F.octet_length(text) + F.lit(16).cast("long")).alias("size"),
                                             F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"))
    placed = sharding.assign_shards(rows, [1.0] * SHARDS)
    grown = sharding.assign_shards(placed, [1.0] * (SHARDS + 1), shard_col="grown_shard")
    return (sharding.number_slots(grown, ["doc_id", "text_crc32"])
            .select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts and a digest of the plain spans, and all spans."""
    found = pii_spans.find_personal_data(documents(spark, data_dir))
    counts = [F.size(of_kinds([kind], "plain")).cast("long").alias(f"n_{kind}") for kind in pii_spans.KINDS]
    return found.select("doc_id", *counts, F.sha2(as_text(F.col("plain")), 256).alias("base_sha256"),
                        as_text(F.col("spans")).alias("spans"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts and a digest of the three general kinds, and all spans."""
    found = secret_scan.find_secrets(documents(spark, data_dir))
    kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    counts = [F.size(of_kinds([kind])).cast("long").alias(f"n_{kind}") for kind in kinds]
    return found.select("doc_id", *counts, F.sha2(as_text(of_kinds(kinds)), 256).alias("base_sha256"),
                        as_text(F.col("spans")).alias("spans"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, and which."""
    return contamination.find_leaks(documents(spark, data_dir), spark.read.parquet(table_path(data_dir, "benchmark")))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document by the byte network, and whether its label was held out."""
    docs = documents(spark, data_dir)
    net = quality_model.fit_quality_net(docs, spark.read.parquet(table_path(data_dir, "labels")))
    return quality_model.score_quality(docs, net).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= quality_model.GOOD_FROM).cast("int").alias("predicted"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of the quality rules and the verdict for every document."""
    docs = documents(spark, data_dir)
    model = quality_rules.fit_ngram_model(docs, spark.read.parquet(table_path(data_dir, "labels")))
    return quality_rules.judge_quality(docs, model)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by the rules on hosts and paths and by its aliases."""
    return url_rules.judge_urls(spark.read.parquet(table_path(data_dir, "pages")), URL_RULES)


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers match on the bytes of every document, with a digest of their groups."""
    groups = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return alignment.align_tokens(documents(spark, data_dir)).select("doc_id", *alignment.COUNTS, groups.alias("groups_sha256"))


def article_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length."""
    return (main_text.main_text(spark.read.parquet(table_path(data_dir, "pages")))
            .withColumn("n_chars", F.length("text").cast("long")))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document, those that repeat earlier passages, and a digest of the rest."""
    return repeats.remove_repeats(documents(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
