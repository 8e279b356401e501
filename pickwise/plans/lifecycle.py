"""Jobs over a model's life: retraining, choosing the version that serves, and measuring how fast it ages."""

from __future__ import annotations

import datetime
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickwise.operators import evaluation, topk, training
from pickwise.operators import observations as obs
from pickwise.plans import inputs
from pickwise.session import new_run_folder
from pickwise.sources.keyed import latest_version, next_version, write_version

REGISTRY_SCHEMA = (
    "version int, users bigint, items bigint, evaluated_users bigint, precision_at_10 double, active boolean, settings map<string,string>"
)


class ModelRegistry:
    """Model versions below a folder, and the table that says which of them is active.

    Every change writes the whole table as a new version, which counts once it is complete, so the
    active model changes in one step. Factors of earlier versions stay for a return to them.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.models = f"{root}/models"
        self.table = f"{root}/registry"

    def rows(self) -> list[dict]:
        """One entry per registered version, by version."""
        last = latest_version(self.spark, self.table)
        if last is None:
            return []
        return [row.asDict() for row in self.spark.read.parquet(f"{self.table}/v={last}").orderBy("version").collect()]

    def write(self, rows: list[dict]) -> DataFrame:
        names = [column.split()[0] for column in REGISTRY_SCHEMA.split(", ")]
        table = self.spark.createDataFrame([tuple(row[name] for name in names) for row in rows], REGISTRY_SCHEMA)
        return write_version(table.coalesce(1), self.table, next_version(self.spark, self.table))

    def save(self, model: training.FactorModel) -> int:
        """Store a model's factors; returns its version."""
        version = next_version(self.spark, self.models)
        model.save(f"{self.models}/v={version}")
        return version

    def load(self, version: int) -> training.FactorModel:
        return training.FactorModel.load(self.spark, f"{self.models}/v={version}")

    def activate(self, version: int) -> DataFrame:
        """Make a registered version the active one."""
        rows = self.rows()
        if version not in [row["version"] for row in rows]:
            raise ValueError(f"version {version} is not registered")
        return self.write([{**row, "active": row["version"] == version} for row in rows])

    def active(self) -> training.FactorModel | None:
        """The model that scoring jobs should use."""
        return next((self.load(row["version"]) for row in self.rows() if row["active"]), None)


def _measured(model: training.FactorModel, train: DataFrame, positives: DataFrame, users: DataFrame) -> dict:
    own = train.select("user", "item")
    lists = topk.recommend(model.user_factors, model.item_factors, k=10, users=users, exclude=own)
    metrics = evaluation.ranking_metrics(lists, positives, users, k=10).first()
    return {
        "users": model.user_factors.select("id").distinct().count(),
        "items": model.item_factors.select("id").distinct().count(),
        "evaluated_users": metrics["users"],
        "precision_at_10": metrics["precision_at_10"],
    }


def retrain_and_promote_model(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Retrain on purchases, compare with the active model on held-out purchases, and activate the better one.

    The first call on a ``root`` registers the stored model as version 1. Both models are measured on the
    same users: those known to the stored model with purchases in both parts of the split. The
    new version becomes active only if its precision at 10 is higher.
    """
    registry = ModelRegistry(spark, root or new_run_folder(spark, "model-registry"))
    stored = training.FactorModel(*inputs.factors(spark, data_dir))
    split = inputs.split_observations(spark, data_dir).checkpoint()
    train = split.where("subset = 'train'").select("user", "item", "preference")
    positives = split.where("subset = 'test' and preference > 0").select("user", "item")
    known = stored.user_factors.select(F.col("id").alias("user"))
    users = positives.select("user").distinct().join(train, "user", "left_semi").join(known, "user", "left_semi").checkpoint()
    rows = registry.rows()
    if not rows:
        rows = [{"version": registry.save(stored), "active": True, "settings": {"source": "stored factors"}}]
    fitted = training.fit(train, **training.DEFAULT_PARAMS)
    version = registry.save(fitted)
    new = {"version": version, "active": False, "settings": {k: str(v) for k, v in fitted.params.items()}}
    fitted.release()
    old = next(row for row in rows if row["active"])
    for row in (old, new):
        row.update(_measured(registry.load(row["version"]), train, positives, users))
    better = (new["precision_at_10"] or 0.0) > (old["precision_at_10"] or 0.0)
    old["active"], new["active"] = not better, better
    return registry.write([*rows, new]).drop("settings")


FIRST_MONTH = datetime.date(2026, 1, 1)
MONTHS = 6
METHODS = ("fresh", "stale", "popularity")
BACKTEST_SCHEMA = "month date, method string, users bigint, precision_at_10 double"


def backtest(lines: DataFrame, first: datetime.date = FIRST_MONTH, months: int = MONTHS, parallelism: int = 3) -> DataFrame:
    """Precision at 10 per month and method on what customers buy for the first time in that month.

    ``fresh`` is trained on all order lines before the month, ``stale`` on those before ``first``, and
    ``popularity`` ranks items by their buyers before the month. Measured are customers known before
    ``first``. ``lines`` are order lines with repeated copies; months are in UTC. ``parallelism``
    months are worked on at once.
    """
    spark = lines.sparkSession
    columns = ["line_id", "customer_id", "product_id", "quantity", "ordered_at"]
    lines = lines.select(columns).dropDuplicates(columns).checkpoint()
    starts = [datetime.date(first.year + (first.month - 1 + i) // 12, (first.month - 1 + i) % 12 + 1, 1) for i in range(months + 1)]

    def observed(begin: datetime.date | None, end: datetime.date) -> DataFrame:
        ordered = [F.to_timestamp(F.lit(f"{day} 00:00:00+00:00"), "yyyy-MM-dd HH:mm:ssXXX") for day in (begin or end, end)]
        own = lines.where(F.col("ordered_at") < ordered[1])
        own = own.where(F.col("ordered_at") >= ordered[0]) if begin else own
        return obs.observations_from_purchases(own, deduplicated=True).checkpoint()

    before = observed(None, first)
    if before.isEmpty():  # nobody is known, so nobody is measured
        rows = [(start, method, 0, None) for start in starts[:-1] for method in METHODS]
        return spark.createDataFrame(rows, BACKTEST_SCHEMA)
    known = before.select("user").distinct().checkpoint()
    stale = training.fit(before, **training.DEFAULT_PARAMS)

    def month(start: datetime.date, end: datetime.date) -> list[tuple]:
        history = before if start == first else observed(None, start)
        own = history.select("user", "item")
        bought = observed(start, end).where("preference > 0").select("user", "item")
        targets = bought.join(own, ["user", "item"], "left_anti").join(known, "user", "left_semi").checkpoint()
        users = targets.select("user").distinct()
        fresh = stale if start == first else training.fit(history, **training.DEFAULT_PARAMS)
        rows = []
        for method, model in zip(METHODS, (fresh, stale, None)):
            if model:
                lists = topk.recommend(model.user_factors, model.item_factors, k=10, users=users, exclude=own)
            else:
                lists = evaluation.popularity_lists(history, users, k=10)
            metrics = evaluation.ranking_metrics(lists, targets, users, k=10).first()
            rows.append((start, method, metrics["users"], metrics["precision_at_10"]))
        if fresh is not stale:
            fresh.release()
        return rows

    with ThreadPoolExecutor(parallelism) as pool:
        rows = [row for part in pool.map(month, starts, starts[1:]) for row in part]
    stale.release()
    return spark.createDataFrame(rows, BACKTEST_SCHEMA)


# Reference SQL (DuckDB): the rows of the popularity baseline.
_PAIRS_SQL = """
SELECT customer_id AS "user", product_id AS item, sum(quantity)::FLOAT AS preference
FROM (SELECT DISTINCT ON (line_id) * FROM purchase_lines) WHERE {period}
  AND customer_id BETWEEN -2147483648 AND 2147483647 AND product_id BETWEEN -2147483648 AND 2147483647 AND quantity IS NOT NULL
GROUP BY 1, 2
"""


def popularity_month_sql(start: str, end: str, first: str = "2026-01-01") -> str:
    """Reference SQL for one month's row of the popularity baseline."""
    history = _PAIRS_SQL.format(period=f"ordered_at < TIMESTAMPTZ '{start} 00:00:00+00'")
    early = _PAIRS_SQL.format(period=f"ordered_at < TIMESTAMPTZ '{first} 00:00:00+00'")
    month = _PAIRS_SQL.format(
        period=f"ordered_at >= TIMESTAMPTZ '{start} 00:00:00+00' AND ordered_at < TIMESTAMPTZ '{end} 00:00:00+00'"
    )
    return f"""
WITH h AS ({history}), t AS (
  SELECT "user", item FROM ({month}) m
  WHERE preference > 0 AND NOT EXISTS (SELECT 1 FROM h WHERE h."user" = m."user" AND h.item = m.item)
    AND "user" IN (SELECT "user" FROM ({early}))
), p AS (SELECT item, count(*) FILTER (WHERE preference > 0) AS buyers FROM h GROUP BY 1),
u AS (SELECT DISTINCT "user" FROM t), l AS (
  SELECT "user", item FROM u CROSS JOIN p WHERE NOT EXISTS (SELECT 1 FROM h WHERE h."user" = u."user" AND h.item = p.item)
  QUALIFY row_number() OVER (PARTITION BY "user" ORDER BY buyers DESC, item) <= 10
)
SELECT (SELECT count(*) FROM u) AS users, (SELECT count(*) FROM l JOIN t USING ("user", item)) / 10.0 / nullif((SELECT count(*) FROM u), 0) AS precision_at_10
"""


def retraining_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How fast a model ages: January to June 2026, one trained once against one retrained monthly."""
    return backtest(inputs.table(spark, data_dir, "purchase_lines"))
