"""Project tables stored as one Parquet file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


FILES_PER_BATCH = 64


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch scan of one table; Catalyst pushes filters and projections into it."""
    return spark.read.parquet(table_path(data_dir, name))


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin a scan over more tasks when it has fewer partitions than cores.

    For CPU-heavy per-row work (line parsing) on inputs stored as a few large
    row groups. A scan that already has enough splits is returned unchanged,
    so on large inputs this adds no shuffle.
    """
    want = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < want:
        return df.repartition(want)
    return df


def is_folder(spark: SparkSession, path: str) -> bool:
    context = spark.sparkContext
    target = context._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(context._jsc.hadoopConfiguration()).getFileStatus(target).isDirectory()


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a table, one file or a folder of part files, as a stream of new files.

    The file source records which files each micro-batch consumed in the
    checkpoint, so a restarted query resumes after the last committed batch.
    Part files may arrive in any order of their contents; a micro-batch takes
    ``max_files_per_trigger`` of them, ``FILES_PER_BATCH`` by default.
    """
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(read_table(spark, data_dir, name).schema)
    reader = reader.option("maxFilesPerTrigger", max_files_per_trigger or FILES_PER_BATCH)
    if is_folder(spark, path):
        return reader.option("recursiveFileLookup", "true").parquet(path)
    # A file stream watches a folder; the filter leaves it this one file.
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir.rstrip("/"))
