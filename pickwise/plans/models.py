"""Jobs that train, refine, extend, explain and evaluate factor models."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickwise.functions import parsing
from pickwise.operators import evaluation, factor_models, scoring, topk, training
from pickwise.operators import observations as obs
from pickwise.operators.ratings import latest_stream_rating
from pickwise.plans import inputs
from pickwise.plans.purchases import HASH_SPLIT_SQL
from pickwise.plans.ratings import recent_ratings
from pickwise.session import new_run_folder
from pickwise.sources.keyed import KeyedStore, next_version, replace_table
from pickwise.sources.lines import read_observation_files
from pickwise.streaming.runner import preview

PREDICTIONS_TABLE_SCHEMA = "user int, item int, preference float, prediction float"

# Reference SQL (DuckDB) for the metrics of the stored model's lists.
RANKING_METRICS_HOLDOUT_SQL = f"""
WITH sp AS ({HASH_SPLIT_SQL}),
pos AS (SELECT "user", item FROM sp WHERE subset = 'test' AND preference > 0),
ev AS (SELECT DISTINCT p."user" FROM pos p JOIN user_factors u ON u.id = p."user"),
s AS (
  SELECT e."user", i.id AS item,
         list_sum(list_transform(range(1, len(u.features) + 1), lambda k: u.features[k]::DOUBLE * i.features[k]::DOUBLE))::FLOAT AS prediction
  FROM ev e JOIN user_factors u ON u.id = e."user" JOIN item_factors i ON len(u.features) = len(i.features)
  WHERE list_count(u.features) = len(u.features) AND list_count(i.features) = len(i.features)
    AND NOT EXISTS (SELECT 1 FROM sp t WHERE t.subset = 'train' AND t."user" = e."user" AND t.item = i.id)
),
l AS (SELECT *, row_number() OVER (PARTITION BY "user" ORDER BY prediction DESC, item) AS rank FROM s QUALIFY rank <= 10),
h AS (SELECT l."user", count(*) AS hits, sum(1.0 / log2(rank + 1)) AS dcg FROM l JOIN pos USING ("user", item) GROUP BY 1),
r AS (SELECT "user", count(*) AS nrel FROM pos WHERE "user" IN (SELECT "user" FROM ev) GROUP BY 1)
SELECT count(*) AS users, avg(coalesce(hits, 0) / 10.0) AS precision_at_10, avg(coalesce(hits, 0) / nrel) AS recall_at_10,
       avg(coalesce(dcg, 0) / list_sum(list_transform(range(1, least(nrel, 10) + 1), lambda p: 1.0 / log2(p + 1)))) AS ndcg_at_10
FROM r LEFT JOIN h USING ("user")
"""


def _file_training_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid observation-file lines summed per pair (fitting fails when there is none)."""
    return inputs.file_observations(spark, data_dir)


def _new_model_path(spark: SparkSession, root: str | None, kind: str) -> str:
    """Where a fitted model goes: the next version below ``<root>/<kind>-models``."""
    models = f"{root or new_run_folder(spark, 'models')}/{kind}-models"
    return f"{models}/v={next_version(spark, models)}"


def fit_implicit_factors(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Implicit ALS on the observation file (rank 10, 5 iterations, lambda 0.01, alpha 1, seed 42).

    Both factor tables are saved for scoring and restarts; returns ``side, id, features``.
    """
    model = training.fit(_file_training_input(spark, data_dir), **training.DEFAULT_PARAMS)
    path = _new_model_path(spark, root, "implicit")
    model.save(path)
    return training.FactorModel.load(spark, path).factor_rows()


def fit_explicit_factors(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Explicit-feedback ALS on the observation file, preferences taken as ratings."""
    params = {**training.DEFAULT_PARAMS, "implicit": False}
    model = training.fit(_file_training_input(spark, data_dir), **params)
    path = _new_model_path(spark, root, "explicit")
    model.save(path)
    return training.FactorModel.load(spark, path).factor_rows()


def batch_recommendations(
    spark: SparkSession, data_dir: str, show: int = 20, root: str | None = None, observation_files: str | None = None
) -> DataFrame:
    """Train on 80% of the observation file, score the other 20%, preview one user, store every score.

    The split is the id hash of seed 42. Unknown ids score NaN and are stored.
    The preview is the 20 best rows of the smallest user with a score. The
    predictions table is created when absent and never overwritten: with a lasting
    ``root`` a second call refuses to write. ``observation_files`` names delimited files
    to train on instead of the ``observation_lines`` table.
    """
    root = root or new_run_folder(spark, "batch-recommendations")
    store = KeyedStore(spark, root)
    store.ensure_table("predictions", PREDICTIONS_TABLE_SCHEMA, ["user", "item"], ["prediction"], replace_catalog=True)
    if observation_files:
        lines = parsing.classify_observation_lines(read_observation_files(spark, observation_files)).persist()
    else:
        lines = inputs.classified_file_lines(spark, data_dir).persist()
    parsing.observation_rejects(lines).write.mode("overwrite").parquet(f"{root}/quarantine")
    history = obs.sum_observations(parsing.valid_observations(lines))
    inputs.require_rows(history, "observation file")
    split = obs.hash_split(history, seed=42)
    train = split.where(F.col("subset") == "train").drop("subset")
    test = split.where(F.col("subset") == "test").drop("subset")
    model = training.fit(train, **training.DEFAULT_PARAMS)
    scored = scoring.score_pairs(test, model.user_factors, model.item_factors).select(
        "user", "item", "preference", "prediction"
    )
    store.write_once(scored, "predictions")
    stored = store.log("predictions").where(F.col("part_run") >= 0).select("user", "item", "preference", "prediction")
    if show:
        first = stored.where(~F.isnan("prediction")).agg(F.min("user")).first()[0]
        if first is not None:
            preview(scoring.ranked_for_user(stored, first, show), show)
    lines.unpersist()
    return stored


def fold_in_user_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Factors for purchasing customers missing from the stored model, item factors held fixed."""
    uf, itf = inputs.factors(spark, data_dir)
    purchases = inputs.purchase_observations(spark, data_dir).select("user", "item", F.col("preference").alias("r"))
    missing = purchases.join(uf.select(F.col("id").alias("user")), "user", "left_anti")
    solved = factor_models.fold_in(missing, itf, alpha=1.0, reg=0.01)
    return solved.select(F.col("id").alias("user"), "features")


def cold_start_user_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-10 lists for streamed customers the stored model lacks, by folding in their ratings."""
    uf, itf = inputs.factors(spark, data_dir)
    current = latest_stream_rating(inputs.stream_records(spark, data_dir)).select(
        "user", "item", F.col("preference").alias("r")
    )
    new_users = current.join(uf.select(F.col("id").alias("user")), "user", "left_anti")
    vectors = factor_models.fold_in(new_users, itf, alpha=1.0, reg=0.01, value_type="double")
    rated = new_users.select("user", "item")
    lists = topk.top_k(vectors, itf, k=10, exclude=rated, metric="dot_double")
    return lists.select(
        F.col("user").cast("int").alias("user"), "rank", "item", F.col("score").alias("prediction")
    )


def explain_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each streamed pair's score split into one contribution per purchased history item."""
    _, itf = inputs.factors(spark, data_dir)
    history = inputs.purchase_observations(spark, data_dir).select("user", "item", F.col("preference").alias("r"))
    pairs = inputs.stream_records(spark, data_dir).select("user", "item")
    return factor_models.explain(pairs, history, itf, alpha=1.0, reg=0.01)


def warm_start_als_iterations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five deterministic implicit ALS iterations on purchases, starting from the stored factors."""
    uf, itf = inputs.factors(spark, data_dir)
    ratings = inputs.purchase_observations(spark, data_dir).select("user", "item", F.col("preference").alias("r"))
    users, items = factor_models.warm_start(ratings, uf, itf, iterations=5, alpha=1.0, reg=0.01)
    return users.select(F.lit("user").alias("side"), F.col("id").cast("bigint").alias("id"), "features").unionByName(
        items.select(F.lit("item").alias("side"), F.col("id").cast("bigint").alias("id"), "features")
    )


def _holdout(spark: SparkSession, data_dir: str):
    split = inputs.split_observations(spark, data_dir).persist()
    train = split.where(F.col("subset") == "train").select("user", "item", "preference")
    test = split.where(F.col("subset") == "test").select("user", "item", "preference")
    return train, test


def _evaluated_users(train: DataFrame, test: DataFrame) -> tuple[DataFrame, DataFrame]:
    positives = test.where(F.col("preference") > 0).select("user", "item")
    users = positives.select("user").distinct().join(train.select("user").distinct(), "user", "left_semi")
    return users, positives


def ranking_metrics_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and NDCG at 10 of the stored model's lists on held-out purchases."""
    uf, itf = inputs.factors(spark, data_dir)
    train, test = _holdout(spark, data_dir)
    positives = test.where(F.col("preference") > 0).select("user", "item")
    users = positives.select("user").distinct().join(uf.select(F.col("id").alias("user")), "user", "left_semi")
    lists = topk.recommend(uf, itf, k=10, users=users, exclude=train.select("user", "item"))
    return evaluation.ranking_metrics(lists, positives, users, k=10).select(
        "users", "precision_at_10", "recall_at_10", "ndcg_at_10"
    )


TUNE_RANKS = (5, 10)
TUNE_REGS = (0.01, 0.1)
TUNE_ALPHAS = (1.0, 40.0)


def tune_grid(spark: SparkSession, data_dir: str, parallelism: int = 4) -> DataFrame:
    """Implicit ALS over rank x lambda x alpha, compared by precision at 10 on held-out purchases."""
    train, test = _holdout(spark, data_dir)
    train = train.persist()
    grid = [
        {"rank": r, "reg_param": reg, "alpha": a}
        for r, reg, a in itertools.product(TUNE_RANKS, TUNE_REGS, TUNE_ALPHAS)
    ]
    results = evaluation.tune(train, test, grid, k=10, parallelism=parallelism, max_iter=5, seed=42, implicit=True)
    train.unpersist()
    rows = [(r["rank"], float(r["reg_param"]), float(r["alpha"]), r["users"], r["precision_at_10"]) for r in results]
    return spark.createDataFrame(rows, "rank int, reg_param double, alpha double, users bigint, precision_at_10 double")


SEARCH_RANKS = (5, 10)
SEARCH_REGS = (0.01, 0.1, 1.0)
SEARCH_ALPHAS = (1.0, 10.0, 40.0)


def tune_by_halving(spark: SparkSession, data_dir: str, parallelism: int = 4) -> DataFrame:
    """The best of 18 implicit ALS settings on held-out purchases, found with 40 iterations instead of 90.

    One row per setting: the iterations of its longest fit and that fit's precision at 10. ``place``
    1 is the setting to use.
    """
    train, test = _holdout(spark, data_dir)
    grid = [
        {"rank": r, "reg_param": reg, "alpha": a}
        for r, reg, a in itertools.product(SEARCH_RANKS, SEARCH_REGS, SEARCH_ALPHAS)
    ]
    results = evaluation.tune_by_halving(train, test, grid, parallelism=parallelism, seed=42, implicit=True)
    rows = [
        (place, r["rank"], r["reg_param"], r["alpha"], r["iterations"], r["users"], r["precision_at_10"])
        for place, r in enumerate(results, 1)
    ]
    schema = "place int, rank int, reg_param double, alpha double, iterations int, users bigint, precision_at_10 double"
    return spark.createDataFrame(rows, schema)


def recommendation_quality_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision at 10 of a freshly trained model versus a popularity baseline."""
    train, test = _holdout(spark, data_dir)
    users, positives = _evaluated_users(train, test)
    model = training.fit(train, **training.DEFAULT_PARAMS)
    own = train.select("user", "item")
    als_lists = topk.recommend(model.user_factors, model.item_factors, k=10, users=users, exclude=own)
    pop_lists = evaluation.popularity_lists(train, users, k=10)
    out = None
    for method, lists in (("als", als_lists), ("popularity", pop_lists)):
        m = evaluation.ranking_metrics(lists, positives, users, k=10).select(
            F.lit(method).alias("method"), "users", "precision_at_10"
        )
        out = m if out is None else out.unionByName(m)
    return out


def model_gain_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Differences in precision at 10 between a new model, the stored one and popularity, with 95% intervals.

    All three are measured on the same customers' held-out purchases.
    """
    uf, itf = inputs.factors(spark, data_dir)
    train, test = _holdout(spark, data_dir)
    users, positives = _evaluated_users(train, test)
    users = users.join(uf.select(F.col("id").alias("user")), "user", "left_semi").persist()
    rows = [("trained", "stored"), ("trained", "popularity"), ("stored", "popularity")]
    schema = "method string, baseline string, users bigint, gain double, low double, high double"
    if users.isEmpty():
        return spark.createDataFrame([(*row, 0, None, None, None) for row in rows], schema)
    own = train.select("user", "item")
    model = training.fit(train, **training.DEFAULT_PARAMS)
    lists = {
        "trained": topk.recommend(model.user_factors, model.item_factors, k=10, users=users, exclude=own),
        "stored": topk.recommend(uf, itf, k=10, users=users, exclude=own),
        "popularity": evaluation.popularity_lists(train, users, k=10),
    }
    hits = evaluation.hits_per_user(lists, positives, users).toPandas()
    counts = hits["users"].to_numpy()
    found = [(a, b, int(counts.sum()), *evaluation.gain_interval((hits[a] - hits[b]).to_numpy() / 10, counts)) for a, b in rows]
    return spark.createDataFrame(found, schema)


def daily_recommendation_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nightly: rebuild observations, merge current ratings, retrain, publish top-10 lists.

    Candidates are trained items marked available (null counts as not) that
    the user never bought on any order line. The lists table is replaced in
    one step and the fitted model is kept for later scoring.
    """
    root = new_run_folder(spark, "daily-refresh")
    # Copies are dropped on the four columns the observations use: the same
    # lines as a full-row dedupe, with a narrower shuffle.
    history = obs.observations_from_purchases(inputs.table(spark, data_dir, "purchase_lines"))
    training_input = obs.training_set(history, recent_ratings(spark, data_dir), "replace")
    model = training.fit(training_input, **training.DEFAULT_PARAMS)
    model.save(f"{root}/model")
    available = inputs.table(spark, data_dir, "products").where(F.col("available")).select("product_id")
    bought = (
        inputs.table(spark, data_dir, "purchase_lines")
        .where(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull())
        .select(F.col("customer_id").alias("user"), F.col("product_id").alias("item"))
        .distinct()
    )
    lists = topk.recommend(model.user_factors, model.item_factors, k=10, items=available, exclude=bought)
    published = lists.select(F.col("user").cast("int").alias("user"), "rank", F.col("item").cast("int").alias("item"), "prediction")
    return replace_table(spark, published, root, "daily_top_k")
