"""One entry point per corpus job: each takes (spark, data_dir), reads whole tables and returns a report per row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundmart.llm import (
    decontamination,
    licenses,
    main_text,
    mixing,
    negatives,
    passages,
    quality,
    ranking,
    secrets,
    simhash,
    suffixes,
    toxicity,
    urls,
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix of sources takes."""
    return mixing.mix_report(_table(spark, data_dir, "documents"))


def rate_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements and verdict of the quality rules for each document."""
    return quality.quality_report(_table(spark, data_dir, "documents"))


def rule_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that each quality rule rejects, and those that would come back without it."""
    return quality.rule_effects(_table(spark, data_dir, "documents"))


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The URL rule that decides on each page, and its verdict."""
    return urls.judge_urls(_table(spark, data_dir, "pages"))


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strings in documents that may be secrets, with the forest's score and verdict."""
    return secrets.secret_report(_table(spark, data_dir, "documents"))


def find_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices in each document."""
    return licenses.license_report(_table(spark, data_dir, "documents"))


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of each document."""
    return simhash.near_duplicate_report(_table(spark, data_dir, "documents"))


def find_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in each document."""
    return decontamination.contamination_report(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def remove_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without byte strings that also occur elsewhere."""
    return suffixes.substring_report(_table(spark, data_dir, "documents"))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages that occur earlier."""
    return passages.passage_report(_table(spark, data_dir, "documents"))


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each web page."""
    return main_text.page_texts(_table(spark, data_dir, "pages"))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is toxic, learned from the labelled ones."""
    return toxicity.toxicity_report(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def rank_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match the words of each benchmark item best."""
    return ranking.best_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def mine_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of other labels that score close to an anchor's positives."""
    return negatives.negatives_report(_table(spark, data_dir, "embeddings"))
