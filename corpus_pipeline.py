"""From raw documents to training shards: score, deduplicate, decontaminate, mix and place them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from webtrace.llm import contamination, mixing, quality_model, sharding, simhash
from webtrace.llm.queries import MIX_WEIGHTS, SHARDS
from webtrace.llm.tables import stored
from webtrace.sources.tables import table_path


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality network accepts; it is fitted to the labelled ones among them."""
    net = quality_model.fit_quality_net(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    return quality_model.keep_good(docs, net)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return contamination.drop_leaks(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix by source weights takes them."""
    return mixing.take_mix(docs, MIX_WEIGHTS)


def place_in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with the shard of each."""
    return sharding.assign_shards(docs, [1.0] * SHARDS)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("sharding", place_in_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder, each written before the next reads it."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
