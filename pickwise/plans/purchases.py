"""Jobs over the sales extract: deduplication, observations, splits, confidence."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pickwise.operators import baskets
from pickwise.operators import observations as obs
from pickwise.plans import inputs
from pickwise.session import new_run_folder
from pickwise.sources.keyed import complete_versions, next_version, replace_table, write_version

# Reference SQL (DuckDB) over the same tables, used by the tests.
PURCHASE_OBSERVATIONS_SQL = """
SELECT customer_id::INT AS "user", product_id::INT AS item, sum(quantity)::FLOAT AS preference
FROM (SELECT DISTINCT ON (line_id) line_id, customer_id, product_id, quantity FROM purchase_lines)
WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND quantity IS NOT NULL
  AND customer_id BETWEEN -2147483648 AND 2147483647
  AND product_id BETWEEN -2147483648 AND 2147483647
GROUP BY 1, 2
"""

DEDUPED_PURCHASE_LINES_SQL = """
SELECT DISTINCT ON (line_id) line_id, order_id, customer_id, product_id, quantity, unit_price,
       lower(trim(channel, ' \t\n\r\f' || chr(11))) AS channel, ordered_at, loaded_at
FROM purchase_lines
"""

OBSERVATION_CONFIDENCE_SQL = f"""
SELECT "user", item, preference, CASE WHEN preference > 0 THEN 1 ELSE 0 END AS binary,
       1.0 + 1.0 * preference::DOUBLE AS confidence
FROM ({PURCHASE_OBSERVATIONS_SQL})
"""

HASH_SPLIT_SQL = f"""
SELECT "user", item, preference,
       CASE WHEN ('0x' || substr(md5('42:' || "user"::VARCHAR || ':' || item::VARCHAR), 1, 8))::UBIGINT % 100 < 80
            THEN 'train' ELSE 'test' END AS subset
FROM ({PURCHASE_OBSERVATIONS_SQL})
"""


def dedupe_purchase_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per order line of the sales extract, channel trimmed and lower-cased."""
    return obs.dedupe_purchase_lines(inputs.table(spark, data_dir, "purchase_lines"))


def observations_from_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """r(user, item) = units each customer picked of each product, stored as a keyed table."""
    result = inputs.purchase_observations(spark, data_dir)
    return replace_table(spark, result, new_run_folder(spark, "observations"), "purchase_observations")


def observation_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binary preference and confidence weight of every purchase observation (alpha = 1)."""
    return obs.with_confidence(inputs.purchase_observations(spark, data_dir), alpha=1.0)


def hash_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproducible 80/20 train/test labels of purchase observations (seed 42)."""
    return inputs.split_observations(spark, data_dir, seed=42)


CUTOFF = "2026-04-01 00:00:00"


def loaded_before(lines: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    """Order lines that reached the extract before ``cutoff`` (UTC)."""
    return lines.where(F.col("loaded_at") < F.to_timestamp(F.lit(cutoff + "+00:00"), "yyyy-MM-dd HH:mm:ssXXX"))


def loaded_since(lines: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    """Order lines that reached the extract at ``cutoff`` (UTC) or later."""
    return lines.where(F.col("loaded_at") >= F.to_timestamp(F.lit(cutoff + "+00:00"), "yyyy-MM-dd HH:mm:ssXXX"))


def incremental_run(spark: SparkSession, root: str, new_lines: DataFrame) -> DataFrame:
    """One incremental run: fold ``new_lines`` into the observations stored under ``root``.

    Each run appends one version: the ids and order times of the lines it counted, then their sums per pair
    (DOUBLE). Lines counted by an earlier run are skipped, so repeating a run adds nothing. A
    version counts once its sums, written last, are complete; what an interrupted run left is
    ignored and its lines are counted by the next run. Returns the sums over all versions.
    """
    sums_path, seen_path = f"{root}/purchase_observations", f"{root}/counted_lines"
    done = complete_versions(spark, sums_path)
    fresh = new_lines
    if done:
        seen = spark.read.parquet(*(f"{seen_path}/v={v}" for v in done))
        fresh = new_lines.join(seen.select("line_id"), "line_id", "left_anti")
    if not done or not fresh.isEmpty():
        version = max(next_version(spark, sums_path), next_version(spark, seen_path))
        write_version(fresh.select("line_id", "ordered_at").distinct(), seen_path, version)
        write_version(obs.observations_from_purchases(fresh, value_type="double"), sums_path, version)
        done.append(version)
    stored = spark.read.parquet(*(f"{sums_path}/v={v}" for v in done))
    return stored.groupBy("user", "item").agg(F.sum("preference").alias("preference"))


def incremental_observations(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stored observations kept current by merging lines loaded since the last run.

    Run 1 stores observations of lines loaded before the cutoff; run 2 merges
    only the lines loaded at or after it (late loads for old orders included).
    Run 2 is then repeated to show that it changes nothing.
    """
    lines = inputs.table(spark, data_dir, "purchase_lines")
    cutoff = F.to_timestamp(F.lit(CUTOFF + "+00:00"), "yyyy-MM-dd HH:mm:ssXXX")
    root = root or new_run_folder(spark, "incremental")
    incremental_run(spark, root, lines.where(F.col("loaded_at") < cutoff))
    newer = lines.where(F.col("loaded_at") >= cutoff)
    incremental_run(spark, root, newer)
    stored = incremental_run(spark, root, newer)
    return stored.select("user", "item", F.col("preference").cast("float").alias("preference"))


PRODUCT_PAIRS_BOUGHT_TOGETHER_SQL = """
WITH h AS (SELECT DISTINCT order_id, product_id AS item FROM purchase_lines WHERE product_id IS NOT NULL AND quantity > 0),
c AS (SELECT item, count(*) AS orders FROM h GROUP BY 1),
p AS (
  SELECT a.item, b.item AS other_item, count(*) AS k, any_value(x.orders) AS a, any_value(y.orders) AS b, (SELECT count(DISTINCT order_id) FROM h) AS n
  FROM h a JOIN h b ON a.order_id = b.order_id AND a.item < b.item JOIN c x ON x.item = a.item JOIN c y ON y.item = b.item GROUP BY 1, 2
), g AS (
  SELECT *, unnest([k, a - k, b - k, n - a - b + k])::DOUBLE AS own, unnest([a, a, n - a, n - a])::DOUBLE AS r, unnest([b, n - b, b, n - b])::DOUBLE AS c
  FROM p WHERE k::HUGEINT * n > a::HUGEINT * b
)
SELECT item, other_item, a AS item_orders, b AS other_orders, k AS shared_orders,
       round(2 * sum(CASE WHEN own > 0 THEN own * ln(own * n / (r * c)) ELSE 0 END), 4) AS score
FROM g GROUP BY item, other_item, a, b, k
"""


def product_pairs_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product pairs that share orders more often than their sales explain, for "bought together" hints."""
    return baskets.bought_together(inputs.table(spark, data_dir, "purchase_lines"))


HALF_LIFE_DAYS = 90
LANDMARK = 1_577_836_800  # 2020-01-01 UTC: stored weights are relative to it, so they never change

RECENCY_WEIGHTED_OBSERVATIONS_SQL = """
WITH d AS (SELECT DISTINCT ON (line_id) * FROM purchase_lines), t AS (SELECT epoch_us(max(ordered_at)) AS now FROM purchase_lines)
SELECT customer_id::INT AS "user", product_id::INT AS item,
       sum(quantity * 2 ** (-((SELECT now FROM t) - epoch_us(ordered_at)) / 1e6 / 86400 / 90))::FLOAT AS preference
FROM d WHERE customer_id BETWEEN -2147483648 AND 2147483647 AND product_id BETWEEN -2147483648 AND 2147483647 AND quantity IS NOT NULL
GROUP BY 1, 2
"""


def _half_lives(seconds: Column) -> Column:
    return (seconds - LANDMARK) / (86400 * HALF_LIFE_DAYS)


def add_recent_lines(spark: SparkSession, root: str, new_lines: DataFrame) -> None:
    """Fold order lines into the decaying observations stored under ``root``; lines counted before are skipped.

    A line is stored with a weight that doubles every 90 days of its order time. Older lines then
    lose weight by comparison alone: what is stored need never be touched again.
    """
    weight = F.pow(F.lit(2.0), _half_lives(F.unix_micros("ordered_at") / 1e6))
    incremental_run(spark, root, new_lines.withColumn("quantity", F.col("quantity").cast("double") * weight))


def recent_observations(spark: SparkSession, root: str, at: float | None = None) -> DataFrame:
    """The stored observations as of ``at`` (seconds since 1970), by default the latest order time seen.

    Of two equal purchases, one made 90 days earlier counts half.
    """
    done = complete_versions(spark, f"{root}/purchase_observations")
    if at is None:
        seen = spark.read.parquet(*(f"{root}/counted_lines/v={v}" for v in done))
        at = (seen.agg(F.max(F.unix_micros("ordered_at"))).first()[0] or 0) / 1e6
    stored = spark.read.parquet(*(f"{root}/purchase_observations/v={v}" for v in done))
    return stored.groupBy("user", "item").agg(
        (F.sum("preference") / F.pow(F.lit(2.0), _half_lives(F.lit(at)))).cast("float").alias("preference")
    )


def recency_weighted_observations(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Purchase observations in which recent buying counts more, kept current in two runs around the cut-off."""
    root = root or new_run_folder(spark, "recent-observations")
    lines = inputs.table(spark, data_dir, "purchase_lines")
    add_recent_lines(spark, root, loaded_before(lines))
    add_recent_lines(spark, root, loaded_since(lines))
    return recent_observations(spark, root)


PERIODS = (7, 30, 90, 365)
PERIODS_END = 20_635  # 2026-07-01, in days since 1970

PRODUCT_REACH_BY_PERIOD_SQL = """
SELECT product_id AS item, days::INT AS days, count(DISTINCT customer_id) AS buyers
FROM purchase_lines, unnest([7, 30, 90, 365]) AS p(days)
WHERE product_id IS NOT NULL AND quantity > 0 AND customer_id IS NOT NULL AND ordered_at < TIMESTAMPTZ '2026-07-01 00:00:00+00'
  AND ordered_at >= TIMESTAMPTZ '2026-07-01 00:00:00+00' - days * INTERVAL 1 DAY
GROUP BY 1, 2
"""


def summarise_buyers(spark: SparkSession, root: str, new_lines: DataFrame) -> None:
    """Add order lines to the sketches of each product's buyers per UTC day, stored under ``root``.

    A sketch takes a few kilobytes however many buyers it stands for. Adding lines again changes no
    estimate, and late-loaded lines join the day they were ordered.
    """
    day = F.floor(F.unix_seconds("ordered_at") / 86400).cast("int").alias("day")
    bought = new_lines.where("product_id is not null and customer_id is not null and quantity > 0")
    daily = bought.groupBy(F.col("product_id").alias("item"), day).agg(F.hll_sketch_agg("customer_id").alias("buyers"))
    write_version(daily.sortWithinPartitions("day"), f"{root}/daily_buyers", next_version(spark, f"{root}/daily_buyers"))


def product_reach(spark: SparkSession, root: str, periods: list[tuple[int, int, int]]) -> DataFrame:
    """Estimated number of different buyers per product and period, from the stored sketches alone.

    ``periods`` are (name, first day, day after the last), in days since 1970.
    """
    done = complete_versions(spark, f"{root}/daily_buyers")
    daily = spark.read.parquet(*(f"{root}/daily_buyers/v={v}" for v in done))
    inside = [F.when(F.col("day").between(begin, end - 1), F.lit(days)) for days, begin, end in periods]
    spread = daily.select("item", "buyers", F.explode(F.array_compact(F.array(*inside))).alias("days"))
    estimate = F.greatest(F.lit(1), F.hll_sketch_estimate(F.hll_union_agg("buyers"))).cast("bigint")
    return spread.groupBy("item", "days").agg(estimate.alias("buyers"))


def product_reach_by_period(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """How many different customers bought each product in the 7, 30, 90 and 365 days before July 2026, within 15%."""
    root = root or new_run_folder(spark, "product-reach")
    lines = inputs.table(spark, data_dir, "purchase_lines")
    summarise_buyers(spark, root, loaded_before(lines))
    summarise_buyers(spark, root, loaded_since(lines))
    return product_reach(spark, root, [(days, PERIODS_END - days, PERIODS_END) for days in PERIODS])
