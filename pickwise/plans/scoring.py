"""Jobs scoring pairs with the stored factor model, and measuring its error."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickwise.functions import preferences
from pickwise.operators import observations as obs
from pickwise.operators import scoring
from pickwise.plans import inputs
from pickwise.plans.ingest import STREAM_RECORDS_SQL
from pickwise.plans.purchases import HASH_SPLIT_SQL, PURCHASE_OBSERVATIONS_SQL
from pickwise.session import new_run_folder
from pickwise.sources.bucketed import save_bucketed
from pickwise.sources.keyed import KeyedStore

# Reference SQL pieces (DuckDB): a dot product that is null unless both
# vectors exist, hold no null and have the same length.
_DOT = """CASE WHEN u.features IS NOT NULL AND i.features IS NOT NULL
  AND len(u.features) = len(i.features)
  AND list_count(u.features) = len(u.features) AND list_count(i.features) = len(i.features)
  THEN list_sum(list_transform(range(1, len(u.features) + 1), lambda k: u.features[k]::DOUBLE * i.features[k]::DOUBLE)) END"""

SCORE_PAIRS_SQL = f"""
SELECT r.seq, r.batch_id, r."user", r.item, r.preference,
       coalesce(({_DOT})::FLOAT, 'NaN'::FLOAT) AS prediction
FROM ({STREAM_RECORDS_SQL}) r
LEFT JOIN user_factors u ON u.id = r."user" LEFT JOIN item_factors i ON i.id = r.item
"""

SCORE_PAIRS_DROP_SQL = f"""
SELECT r.seq, r.batch_id, r."user", r.item, r.preference, ({_DOT})::FLOAT AS prediction
FROM ({STREAM_RECORDS_SQL}) r
JOIN user_factors u ON u.id = r."user" JOIN item_factors i ON i.id = r.item
WHERE ({_DOT}) IS NOT NULL
"""

SCORE_OBSERVED_PAIRS_SQL = f"""
SELECT o."user", o.item, o.preference, coalesce(({_DOT})::FLOAT, 'NaN'::FLOAT) AS prediction
FROM ({PURCHASE_OBSERVATIONS_SQL}) o
LEFT JOIN user_factors u ON u.id = o."user" LEFT JOIN item_factors i ON i.id = o.item
"""

BATCH_SCORING_SAVED_MODEL_SQL = f"""
SELECT o."user", o.item, o.preference, coalesce(({_DOT})::FLOAT, 'NaN'::FLOAT) AS prediction
FROM ({HASH_SPLIT_SQL}) o
LEFT JOIN user_factors u ON u.id = o."user" LEFT JOIN item_factors i ON i.id = o.item
WHERE o.subset = 'test'
"""

RANKED_PREDICTIONS_FOR_USER_SQL = f"""
SELECT (row_number() OVER (ORDER BY prediction DESC, item))::INT AS rank, "user", item, preference, prediction
FROM ({SCORE_OBSERVED_PAIRS_SQL}) s
WHERE "user" = 1000042 AND NOT isnan(prediction)
ORDER BY prediction DESC, item LIMIT 20
"""

COLD_START_PAIRS_SQL = f"""
SELECT r."user", r.item, u.id IS NULL AS missing_user, i.id IS NULL AS missing_item,
       count(DISTINCT r.seq) AS records
FROM ({STREAM_RECORDS_SQL}) r
LEFT JOIN user_factors u ON u.id = r."user" LEFT JOIN item_factors i ON i.id = r.item
WHERE u.id IS NULL OR i.id IS NULL
GROUP BY 1, 2, 3, 4
"""

RMSE_HOLDOUT_SQL = f"""
WITH s AS (
  SELECT o.preference, ({_DOT}) AS score
  FROM ({HASH_SPLIT_SQL}) o JOIN user_factors u ON u.id = o."user" JOIN item_factors i ON i.id = o.item
  WHERE o.subset = 'test'
)
SELECT count(score) AS pairs,
       sqrt(avg((score - preference) ^ 2) FILTER (WHERE score IS NOT NULL)) AS rmse_preference,
       sqrt(avg((score - CASE WHEN preference > 0 THEN 1 ELSE 0 END) ^ 2) FILTER (WHERE score IS NOT NULL)) AS rmse_binary
FROM s
"""


def score_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every streamed rating record with the stored model's prediction (NaN when unknown)."""
    uf, itf = inputs.factors(spark, data_dir)
    records = inputs.stream_records(spark, data_dir).select("seq", "batch_id", "user", "item", "preference")
    return scoring.score_pairs(records, uf, itf, cold_start="nan")


def score_pairs_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streamed rating records the stored model can score, with their predictions."""
    uf, itf = inputs.factors(spark, data_dir)
    records = inputs.stream_records(spark, data_dir).select("seq", "batch_id", "user", "item", "preference")
    return scoring.score_pairs(records, uf, itf, cold_start="drop")


def score_observed_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every purchased (user, item) pair scored with the stored model."""
    uf, itf = inputs.factors(spark, data_dir)
    return scoring.score_pairs(inputs.purchase_observations(spark, data_dir), uf, itf, cold_start="nan")


def score_bucketed_pairs(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Every purchased pair scored from tables that are stored in buckets of customers.

    Observations and customers' factors are laid out once, below ``root``, and meet without a
    shuffle in each later scoring; only then does laying them out pay.
    """
    root = root or new_run_folder(spark, "bucketed-model")
    uf, itf = inputs.factors(spark, data_dir)
    run = uuid.uuid4().hex[:12]
    pairs = save_bucketed(inputs.purchase_observations(spark, data_dir), f"observations_{run}", f"{root}/observations", "user")
    users = save_bucketed(uf, f"user_factors_{run}", f"{root}/user_factors", "id")
    return scoring.score_pairs(pairs, users, itf, cold_start="nan")


def ranked_predictions_for_user(spark: SparkSession, data_dir: str, user: int = 1000042, limit: int = 20) -> DataFrame:
    """One customer's scored purchases, best first, as the batch job previews them.

    The customer filter is applied to the order lines themselves, where the
    Parquet scan can use it (the INT ``user`` column is a narrowing cast that
    the scan cannot filter on).
    """
    uf, itf = inputs.factors(spark, data_dir)
    lines = inputs.table(spark, data_dir, "purchase_lines").where(F.col("customer_id") == F.lit(user))
    observed = obs.observations_from_purchases(lines)
    scored = scoring.score_pairs(observed, uf.where(F.col("id") == F.lit(user)), itf, cold_start="nan")
    return scoring.ranked_for_user(scored, user, limit)


def cold_start_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streamed pairs the stored model cannot score, flagging the unknown side."""
    uf, itf = inputs.factors(spark, data_dir)
    records = inputs.stream_records(spark, data_dir)
    flagged = scoring.unknown_sides(records.select("user", "item", "seq"), uf, itf)
    return (
        flagged.where(F.col("missing_user") | F.col("missing_item"))
        .groupBy("user", "item", "missing_user", "missing_item")
        .agg(F.countDistinct("seq").alias("records"))
    )


def rmse_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored model's RMSE on held-out purchase pairs, against counts and against 0/1."""
    uf, itf = inputs.factors(spark, data_dir)
    test = inputs.split_observations(spark, data_dir).where(F.col("subset") == "test")
    scored = scoring.score_pairs(test, uf, itf, cold_start="drop")
    pred = F.col("prediction").cast("double")
    e1 = pred - F.col("preference").cast("double")
    e2 = pred - preferences.binary_preference(F.col("preference")).cast("double")
    return scored.agg(
        F.count(F.lit(1)).alias("pairs"),
        F.sqrt(F.avg(e1 * e1)).alias("rmse_preference"),
        F.sqrt(F.avg(e2 * e2)).alias("rmse_binary"),
    )


PREDICTIONS_TABLE_SCHEMA = "user int, item int, preference float, prediction float"


def batch_scoring_saved_model(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Held-out purchase pairs scored with the stored model, written once to the predictions table.

    With a lasting ``root`` a second call refuses to write, as the table then holds rows.
    """
    uf, itf = inputs.factors(spark, data_dir)
    test = inputs.split_observations(spark, data_dir).where(F.col("subset") == "test").drop("subset")
    scored = scoring.score_pairs(test, uf, itf, cold_start="nan")
    store = KeyedStore(spark, root or new_run_folder(spark, "batch-scoring"))
    store.ensure_table("predictions", PREDICTIONS_TABLE_SCHEMA, ["user", "item"], ["prediction"], replace_catalog=True)
    store.write_once(scored, "predictions")
    return store.log("predictions").where(F.col("part_run") >= 0).select("user", "item", "preference", "prediction")
