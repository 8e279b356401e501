"""Products that are bought together more often than chance explains."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pickwise.operators.joins import bounded_broadcast

PART = 256  # products of one order that meet all of its others in one task


def _evidence(groups: list[tuple[Column, Column, Column]], total: Column) -> Column:
    """Twice the log-likelihood ratio of a table of counts: (count, its row's sum, its column's sum)."""

    def part(count: Column, row: Column, column: Column) -> Column:
        return F.when(count > 0, count * F.log(count.cast("double") * total / (row.cast("double") * column))).otherwise(0.0)

    return 2 * reduce(Column.__add__, (part(*group) for group in groups))


def bought_together(lines: DataFrame, order: str = "order_id", item: str = "product_id", quantity: str = "quantity") -> DataFrame:
    """Pairs of products in more common orders than their sales explain, with the evidence for it.

    An order contains a product if a line of it has a positive quantity. Columns: item < other_item,
    item_orders, other_orders, shared_orders and score, a log-likelihood ratio. An order with many
    products is split into parts, and each part meets the whole order in a group of its own, so no
    large order is compared in one task.
    """
    rows = lines.where(F.col(order).isNotNull() & F.col(item).isNotNull() & (F.col(quantity) > 0))
    held = rows.select(F.col(order).alias("order"), F.col(item).alias("item")).distinct().persist()
    total = held.select("order").distinct().count()
    sales = bounded_broadcast(held.groupBy("item").agg(F.count(F.lit(1)).alias("orders")))
    parts = held.groupBy("order").agg(F.ceil(F.count(F.lit(1)) / PART).cast("int").alias("parts")).where("parts > 1")
    split = held.join(bounded_broadcast(parts), "order", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    one = split.select("order", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "item")
    other = split.select("order", F.pmod(F.xxhash64("item"), "parts").cast("int").alias("part"), F.col("item").alias("other_item"))
    pairs = one.join(other, ["order", "part"]).where("item < other_item").groupBy("item", "other_item").agg(F.count(F.lit(1)).alias("shared_orders"))
    counted = pairs.join(sales.withColumnRenamed("orders", "item_orders"), "item").join(
        sales.select(F.col("item").alias("other_item"), F.col("orders").alias("other_orders")), "other_item"
    )
    a, b, both, n = F.col("item_orders"), F.col("other_orders"), F.col("shared_orders"), F.lit(total)
    groups = [(both, a, b), (a - both, a, n - b), (b - both, n - a, b), (n - a - b + both, n - a, n - b)]
    exact = "decimal(19,0)"  # products of counts may exceed a BIGINT
    more = both.cast(exact) * n.cast(exact) > a.cast(exact) * b.cast(exact)
    return counted.where(more).select(
        "item", "other_item", "item_orders", "other_orders", "shared_orders", F.round(_evidence(groups, n), 4).alias("score")
    )
