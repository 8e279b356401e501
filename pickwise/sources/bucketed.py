"""Tables stored in buckets of one key, which are joined on it without shuffling them again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def save_bucketed(df: DataFrame, table: str, path: str, key: str, buckets: int | None = None) -> DataFrame:
    """Write ``df`` to ``path`` as the catalog table ``table``, one sorted file per bucket of ``key``.

    Tables of the same number of buckets join on their keys where they lie, and a lookup of one key
    reads one file. Spark shuffles them after all if there are fewer buckets than
    ``spark.sql.shuffle.partitions``, which is therefore the default. Refuses a table or a path that exists.
    """
    buckets = buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    laid_out = df.repartition(buckets, key).sortWithinPartitions(key)
    laid_out.write.bucketBy(buckets, key).sortBy(key).option("path", path).mode("errorifexists").saveAsTable(table)
    return df.sparkSession.table(table)


def open_bucketed(spark: SparkSession, table: str, path: str, key: str, buckets: int) -> DataFrame:
    """A table that another session saved at ``path``, with its buckets."""
    columns = ", ".join(f"`{name}` {kind}" for name, kind in spark.read.parquet(path).dtypes)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet "
        f"CLUSTERED BY (`{key}`) SORTED BY (`{key}`) INTO {buckets} BUCKETS LOCATION '{path}'"
    )
    return spark.table(table)
