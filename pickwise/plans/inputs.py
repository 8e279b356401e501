"""Inputs shared by the jobs: tables, observations, stream records, factor models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickwise.functions import parsing
from pickwise.operators import observations as obs
from pickwise.sources.tables import read_table, spread


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def purchase_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """r(user, item) from the deduplicated order lines."""
    return obs.observations_from_purchases(table(spark, data_dir, "purchase_lines"))


def classified_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsing.classify_observation_lines(spread(table(spark, data_dir, "observation_lines")))


def file_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid observation-file lines, summed per (user, item)."""
    return obs.sum_observations(parsing.valid_observations(classified_file_lines(spark, data_dir)))


def stream_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable rating records (32-bit ids) of every rating event, replays included."""
    return parsing.stream_ratings(spread(table(spark, data_dir, "rating_events")))


def factors(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The stored model: ``user_factors`` and ``item_factors`` (``id, features``)."""
    return table(spark, data_dir, "user_factors"), table(spark, data_dir, "item_factors")


def split_observations(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    return obs.hash_split(purchase_observations(spark, data_dir), seed)


def require_rows(df: DataFrame, what: str) -> None:
    if df.limit(1).count() == 0:
        raise ValueError(f"{what}: input has no valid row")
