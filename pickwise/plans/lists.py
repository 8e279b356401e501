"""Jobs producing per-customer top-K product lists and item neighbour lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickwise.functions import parsing
from pickwise.operators import factor_models, topk
from pickwise.plans import inputs
from pickwise.plans.ingest import STREAM_RECORDS_SQL
from pickwise.plans.purchases import loaded_before
from pickwise.session import new_run_folder
from pickwise.sources.keyed import KeyedStore, replace_table
from pickwise.sources.tables import stream_table
from pickwise.streaming import runner
from pickwise.streaming.live_lists import LiveLists

# Reference SQL (DuckDB): exhaustive scoring, ranked with a window.
_VALID = "list_count({v}.features) = len({v}.features)"
_PAIR_SCORE = """list_sum(list_transform(range(1, len(u.features) + 1), lambda k: u.features[k]::DOUBLE * i.features[k]::DOUBLE))::FLOAT"""


def _top_k_sql(user_filter: str = "", item_filter: str = "", exclude: str = "") -> str:
    return f"""
WITH s AS (
  SELECT u.id AS "user", i.id AS item, {_PAIR_SCORE} AS prediction
  FROM user_factors u JOIN item_factors i ON len(u.features) = len(i.features)
  WHERE {_VALID.format(v='u')} AND {_VALID.format(v='i')} {user_filter} {item_filter} {exclude}
), r AS (
  SELECT *, row_number() OVER (PARTITION BY "user" ORDER BY prediction DESC, item) AS rank FROM s
)
SELECT "user", rank::INT AS rank, item, prediction FROM r WHERE rank <= 10
"""


TOP_K_ALL_USERS_SQL = _top_k_sql()
TOP_K_AVAILABLE_ITEMS_SQL = _top_k_sql(item_filter="AND i.id IN (SELECT product_id FROM products WHERE available)")
TOP_K_UNPURCHASED_SQL = _top_k_sql(
    exclude="AND NOT EXISTS (SELECT 1 FROM purchase_lines p WHERE p.customer_id = u.id AND p.product_id = i.id)"
)
TOP_K_FOR_STREAM_USERS_SQL = _top_k_sql(user_filter=f'AND u.id IN (SELECT "user" FROM ({STREAM_RECORDS_SQL}))')

SIMILAR_ITEMS_SQL = """
WITH d AS (
  SELECT len(features) AS dim FROM item_factors WHERE list_count(features) = len(features)
  GROUP BY 1 ORDER BY count(*) DESC, dim LIMIT 1
), v AS (
  SELECT id, features, sqrt(list_sum(list_transform(features, lambda x: x::DOUBLE * x::DOUBLE))) AS nrm
  FROM item_factors WHERE list_count(features) = len(features) AND len(features) = (SELECT dim FROM d)
    AND list_bool_or(list_transform(features, lambda x: x <> 0))
), s AS (
  SELECT a.id AS item, b.id AS neighbor,
         list_sum(list_transform(range(1, len(a.features) + 1), lambda k: a.features[k]::DOUBLE * b.features[k]::DOUBLE)) / (a.nrm * b.nrm) AS cosine
  FROM v a JOIN v b ON a.id <> b.id
), r AS (SELECT *, row_number() OVER (PARTITION BY item ORDER BY cosine DESC, neighbor) AS rank FROM s)
SELECT item, rank::INT AS rank, neighbor, cosine FROM r WHERE rank <= 10
"""


def top_k_all_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's 10 best products under the stored model, written as a lists table."""
    uf, itf = inputs.factors(spark, data_dir)
    lists = topk.recommend(uf, itf, k=10)
    return replace_table(spark, lists, new_run_folder(spark, "top-k"), "top_k_lists")


def top_k_available_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's 10 best products among those the catalog marks available."""
    uf, itf = inputs.factors(spark, data_dir)
    available = inputs.table(spark, data_dir, "products").where(F.col("available")).select("product_id")
    return topk.recommend(uf, itf, k=10, items=available)


def bought_pairs(purchase_lines: DataFrame) -> DataFrame:
    """Every (user, item) with an order line, whatever its quantity."""
    known = purchase_lines.where(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull())
    return known.select(F.col("customer_id").alias("user"), F.col("product_id").alias("item")).distinct()


def top_k_unpurchased(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's 10 best products among those they never bought (any line, any quantity)."""
    uf, itf = inputs.factors(spark, data_dir)
    bought = bought_pairs(inputs.table(spark, data_dir, "purchase_lines")).join(uf.select(F.col("id").alias("user")), "user", "left_semi")
    return topk.recommend(uf, itf, k=10, exclude=bought)


def top_k_for_stream_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """10 products for each customer active on the rating stream who has factors."""
    uf, itf = inputs.factors(spark, data_dir)
    active = parsing.stream_ratings(inputs.table(spark, data_dir, "rating_events")).select("user")
    return topk.recommend(uf, itf, k=10, users=active)


def popularity_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's 10 most popular products not yet bought: a fallback list.

    Popularity is a product's number of distinct customers with a positive
    purchase sum; it needs no factor model, so it covers new customers and
    products the model has not seen. Ties go to the smaller product id.
    """
    from pickwise.operators import evaluation

    observed = inputs.purchase_observations(spark, data_dir)
    customers = observed.select("user").distinct()
    lists = evaluation.popularity_lists(observed, customers, k=10)
    return lists.select(
        F.col("user").cast("int").alias("user"), "rank", F.col("item").cast("int").alias("item"),
        "buyers",
    )


POPULARITY_TOP_K_SQL = """
WITH o AS (
  SELECT customer_id::INT AS "user", product_id::INT AS item, sum(quantity) AS preference
  FROM (SELECT DISTINCT ON (line_id) line_id, customer_id, product_id, quantity FROM purchase_lines)
  WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND quantity IS NOT NULL
    AND customer_id BETWEEN -2147483648 AND 2147483647 AND product_id BETWEEN -2147483648 AND 2147483647
  GROUP BY 1, 2
), pop AS (SELECT item, count(DISTINCT "user") FILTER (WHERE preference > 0) AS buyers FROM o GROUP BY 1),
u AS (SELECT DISTINCT "user" FROM o),
c AS (
  SELECT u."user", pop.item, pop.buyers FROM u JOIN pop ON true
  WHERE NOT EXISTS (SELECT 1 FROM o WHERE o."user" = u."user" AND o.item = pop.item)
), r AS (SELECT *, row_number() OVER (PARTITION BY "user" ORDER BY buyers DESC, item) AS rank FROM c)
SELECT "user", rank::INT AS rank, item, buyers::BIGINT AS buyers FROM r WHERE rank <= 10
"""


def approx_top_k_all_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """About the 10 best products per customer, scored from shortlists that customers alike share."""
    uf, itf = inputs.factors(spark, data_dir)
    return topk.recommend(uf, itf, k=10, exact=False)


def similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's 10 nearest products by cosine of the item factors."""
    return topk.similar_items(inputs.table(spark, data_dir, "item_factors"), k=10)


def approx_similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near neighbours of every product by cosine, from shortlists that products alike share."""
    return topk.similar_items(inputs.table(spark, data_dir, "item_factors"), k=10, exact=False)


PUBLISHED_SCHEMA = "user bigint, item bigint, old_rank int, new_rank int, prediction float, version bigint"

PUBLISH_LIST_CHANGES_SQL = f"""
WITH old AS ({_top_k_sql(exclude="""AND NOT EXISTS (SELECT 1 FROM purchase_lines p WHERE p.customer_id = u.id AND p.product_id = i.id
  AND p.loaded_at < TIMESTAMPTZ '2026-04-01 00:00:00+00')""")}), new AS ({TOP_K_UNPURCHASED_SQL})
SELECT coalesce(o."user", n."user") AS "user", coalesce(o.item, n.item) AS item, o.rank AS old_rank, n.rank AS new_rank,
       coalesce(o.prediction, n.prediction) AS prediction
FROM old o FULL JOIN new n ON o."user" = n."user" AND o.item = n.item
WHERE o.rank IS DISTINCT FROM n.rank
"""


def published_lists(store: KeyedStore) -> DataFrame:
    """The lists as they stand after all changes: user, item, rank, prediction."""
    return store.current("published_lists").where("new_rank is not null").select("user", "item", F.col("new_rank").alias("rank"), "prediction")


def apply_list_changes(store: KeyedStore, user_factors: DataFrame, item_factors: DataFrame, bought: DataFrame, k: int = 10) -> DataFrame:
    """Bring the published lists up to date with ``bought`` (user, item), and return the entries that changed.

    A list changes only if its user bought one of its items, so only those users' lists are worked
    out anew. Changes are upserted as one version of the table; without any, none is written.
    """
    old = published_lists(store)
    touched = old.join(bought, ["user", "item"], "left_semi").select("user").distinct().checkpoint()
    own = bought.join(touched, "user", "left_semi")
    new = topk.recommend(user_factors, item_factors, k=k, users=touched, exclude=own)
    before = old.join(touched, "user", "left_semi").withColumnsRenamed({"rank": "old_rank", "prediction": "old_prediction"})
    both = before.join(new.withColumnRenamed("rank", "new_rank"), ["user", "item"], "full_outer")
    version = (store.log("published_lists").agg(F.max("version")).first()[0] or 0) + 1
    changes = both.where(~F.col("old_rank").eqNullSafe(F.col("new_rank"))).select(
        "user", "item", "old_rank", "new_rank", F.coalesce("old_prediction", "prediction").alias("prediction"), F.lit(version).cast("long").alias("version")
    ).checkpoint()
    if not changes.isEmpty():
        store.upsert(changes, "published_lists", epoch=version)
    return changes.drop("version")


def publish_list_changes(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Entries of the published top-10 lists that purchases loaded since 2026-04-01 changed, applied to the stored table.

    The first call on a ``root`` publishes the lists as of that day. A repeated call finds no change.
    """
    store = KeyedStore(spark, root or new_run_folder(spark, "published-lists"))
    store.ensure_table("published_lists", PUBLISHED_SCHEMA, ["user", "item"], ["version"], replace_catalog=True)
    uf, itf = inputs.factors(spark, data_dir)
    lines = inputs.table(spark, data_dir, "purchase_lines")
    if store.is_empty("published_lists"):
        first = topk.recommend(uf, itf, k=10, exclude=bought_pairs(loaded_before(lines)))
        rows = first.select("user", "item", F.lit(None).cast("int").alias("old_rank"), F.col("rank").alias("new_rank"), "prediction", F.lit(1).cast("long").alias("version"))
        store.upsert(rows, "published_lists", epoch=1)
    return apply_list_changes(store, uf, itf, bought_pairs(lines))


def new_product_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 customers most likely to want each available product that the stored model doesn't know yet.

    A product's factors are solved from its first buyers, user factors held fixed. Customers with an
    order line for the product, returns included, are no candidates; ties go to the smaller user id.
    """
    uf, itf = inputs.factors(spark, data_dir)
    products = inputs.table(spark, data_dir, "products").where("available").select(F.col("product_id").alias("item"))
    unknown = products.join(itf.select(F.col("id").alias("item")), "item", "left_anti")
    observed = inputs.purchase_observations(spark, data_dir).join(unknown, "item", "left_semi")
    # The roles of users and items are swapped: products get vectors, and customers are ranked for them.
    sides = observed.select(F.col("item").alias("user"), F.col("user").alias("item"), F.col("preference").alias("r"))
    vectors = factor_models.fold_in(sides, uf, alpha=1.0, reg=0.01, value_type="double").checkpoint()
    bought = bought_pairs(inputs.table(spark, data_dir, "purchase_lines")).join(unknown, "item", "left_semi")
    buyers = bought.select(F.col("item").alias("user"), F.col("user").alias("item"))
    best = topk.top_k(vectors, uf, k=10, exclude=buyers, metric="dot_double")
    return best.select(F.col("user").alias("item"), "rank", F.col("item").alias("user"), F.col("score").alias("prediction"))


def live_customer_lists(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Each customer's 10 best products, renewed in the micro-batch that brings a rating of theirs.

    Called again with the same ``root``, the job keeps its lists and goes on from its checkpoint.
    """
    root = root or new_run_folder(spark, "live-lists")
    live = LiveLists(KeyedStore(spark, root), *inputs.factors(spark, data_dir), inputs.purchase_observations(spark, data_dir))
    try:
        live.publish()
        runner.run_to_end(stream_table(spark, data_dir, "rating_events"), live.handle, f"{root}/checkpoint")
    finally:
        live.close()
    return live.lists()
