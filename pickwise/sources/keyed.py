"""Keyed tables on plain Parquet: idempotent per-batch upserts and a latest-row view.

A keyed table ``<db>.<name>`` is a view over its log folder ``<name>_log``,
laid out as ``part_run=<r>/part_epoch=<e>/``. Each micro-batch overwrites exactly
its own ``(run, epoch)`` folder, so replaying a batch after a failure rewrites
the same rows and changes nothing. The view keeps, per key, the row with the
largest ordering tuple (``max_by`` of a struct, combined map-side), which is
what a primary key in a wide-column store computes. SQL readers query the view
and see every committed batch without a reload. Writes are not atomic for
concurrent readers.

:meth:`KeyedStore.compact` writes a log's latest rows as a new generation of the
log, ``<name>_compacted/v=<n>/log``, which later batches are added to. Readers
change over in one step once it is complete; an interrupted compaction leaves the
old log in use. Earlier generations stay for queries that still read them, and
may be deleted once those have ended.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pickwise.operators.ratings import latest_by_key


# A saved model is complete once its item factors (written last) are.
MODEL_MARKER = "item_factors/_SUCCESS"
# A log's generation is complete once its report (written last) is.
REPORT_MARKER = "report/_SUCCESS"
COMPACTED = -2  # the run and epoch of rows that a compaction kept


class KeyedStore:
    """Keyed tables below ``root``, registered in catalog database ``database``."""

    def __init__(self, spark: SparkSession, root: str, database: str = "recommendations"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        self.tables: dict[str, dict] = {}

    def log_path(self, name: str) -> str:
        """The folder of the table's log: its last complete generation, or the first log."""
        generation = latest_version(self.spark, self.generations(name), REPORT_MARKER)
        return f"{self.root}/{self.database}/{name}_log" if generation is None else f"{self.generations(name)}/v={generation}/log"

    def generations(self, name: str) -> str:
        return f"{self.root}/{self.database}/{name}_compacted"

    def ensure_table(self, name: str, schema: str, key, order, replace_catalog: bool = False, keep: str = "newest") -> None:
        """Create the namespace and the keyed table when absent.

        ``schema``: DDL of the stored columns; ``key``: key columns; ``order``:
        the columns deciding which write wins (all part of ``schema``);
        ``keep='newest'`` keeps the largest tuple, ``'first'`` the smallest.
        """
        struct = T._parse_datatype_string(schema)
        self.tables[name] = {"schema": struct, "key": list(key), "order": list(order), "keep": keep}
        path = self.log_path(name)
        if not self._exists(path):
            seed = self.spark.createDataFrame([], struct)
            seed.write.mode("overwrite").parquet(f"{path}/part_run=-1/part_epoch=-1")
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database}")
        if replace_catalog or not self.spark.catalog.tableExists(f"{self.database}.{name}"):
            self._point_view(name)

    def _point_view(self, name: str) -> None:
        """Let the catalog view read the log in use."""
        meta = self.tables[name]
        values = [c for c in meta["schema"].fieldNames() if c not in meta["key"]]
        cols = ", ".join(f"`{c}`" for c in meta["key"])
        picks = ", ".join(f"w.`{c}` AS `{c}`" for c in values)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.database}.{name} AS SELECT {cols}, {picks} FROM ("
            f"SELECT {cols}, {'max_by' if meta['keep'] == 'newest' else 'min_by'}(struct({', '.join(f'`{c}`' for c in values)}), "
            f"struct({', '.join(f'`{c}`' for c in meta['order'])})) AS w "
            f"FROM parquet.`{self.log_path(name)}` GROUP BY {cols})"
        )

    def _exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(hpath)

    def run_of(self, query_id: str) -> int:
        """The number of a stream's run, from 1: kept for the query's checkpoint, and higher for every new one."""
        folder, fs = _fs(self.spark, f"{self.root}/{self.database}/runs")
        names = [st.getPath().getName() for st in fs.listStatus(folder)] if fs.exists(folder) else []
        runs = {own: int(number) for number, own in (name.split("_", 1) for name in names)}
        if query_id not in runs:
            runs[query_id] = max(runs.values(), default=0) + 1
            fs.mkdirs(_fs(self.spark, f"{self.root}/{self.database}/runs/{runs[query_id]}_{query_id}")[0])
        return runs[query_id]

    def log(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.log_path(name))

    def current(self, name: str, covered: Column | None = None) -> DataFrame:
        """The newest row per key (the table as SQL readers see it), or that of the log rows ``covered`` only."""
        meta = self.tables[name]
        stored = self.log(name) if covered is None else self.log(name).where(covered)
        stored = stored.select(*meta["schema"].fieldNames())
        values = [c for c in meta["schema"].fieldNames() if c not in meta["key"]]
        return latest_by_key(stored, meta["key"], meta["order"], values, keep=meta["keep"])

    def upsert(self, df: DataFrame, name: str, epoch: int, run_id: int = 0, every_row: bool = False) -> None:
        """Write one micro-batch; idempotent per ``(run_id, epoch)`` folder.

        The batch is reduced to its newest row per key first, so the log holds
        at most one row per key and batch. ``every_row`` logs all of them, for
        a table whose writes are counted.
        """
        meta = self.tables[name]
        values = [c for c in meta["schema"].fieldNames() if c not in meta["key"]]
        rows = df.select(*meta["schema"].fieldNames())
        if not every_row:
            rows = latest_by_key(rows, meta["key"], meta["order"], values, keep=meta["keep"])
        # Files sorted by key give tight row-group statistics, so a lookup of
        # one key (WHERE user = ...) skips most of the log.
        rows.sortWithinPartitions(*meta["key"]).write.mode("overwrite").parquet(
            f"{self.log_path(name)}/part_run={run_id}/part_epoch={epoch}"
        )

    def compact(self, name: str, covered: Column | None = None, **about) -> None:
        """Replace the log by its latest row per key, and report the log rows ``added``, ``kept`` and ``removed``.

        With ``covered``, a condition on log rows, the others go into the new log as they are and
        count at a later compaction. ``added`` counts those covered for the first time. ``about``
        (integers) is stored with the report; see :meth:`compactions`.
        """
        generation = next_version(self.spark, self.generations(name))
        target = f"{self.generations(name)}/v={generation}"
        key, earlier = self.tables[name]["key"], F.col("part_run") == COMPACTED
        covered = F.lit(True) if covered is None else earlier | F.coalesce(covered, F.lit(False))
        before = self.log(name).agg(
            F.count_if(earlier).alias("kept"), F.count_if(covered & ~earlier).alias("added"), F.count_if(~covered).alias("waiting")
        ).first()
        if before["waiting"]:
            parts = ["part_run", "part_epoch"]
            self.log(name).where(~covered).sortWithinPartitions(*parts, *key).write.partitionBy(*parts).parquet(f"{target}/log")
        compacted = f"{target}/log/part_run={COMPACTED}/part_epoch={COMPACTED}"
        self.current(name, covered).sortWithinPartitions(*key).write.parquet(compacted)
        kept = self.spark.read.parquet(compacted).count()
        report = {**about, "added": before["added"], "kept": kept, "removed": before["kept"] + before["added"] - kept}
        columns = ", ".join(f"{column} bigint" for column in report)
        self.spark.createDataFrame([tuple(report.values())], columns).coalesce(1).write.parquet(f"{target}/report")
        self._point_view(name)

    def compactions(self, name: str) -> DataFrame | None:
        """A row per complete compaction, with its ``generation``; None before the first."""
        done = complete_versions(self.spark, self.generations(name), REPORT_MARKER)
        if not done:
            return None
        paths = [f"{self.generations(name)}/v={v}/report" for v in done]
        return self.spark.read.option("basePath", self.generations(name)).parquet(*paths).withColumnRenamed("v", "generation")

    def is_empty(self, name: str) -> bool:
        return self.log(name).where((F.col("part_run") >= 0) | (F.col("part_run") == COMPACTED)).isEmpty()

    def write_once(self, df: DataFrame, name: str, run_id: int = 0) -> None:
        """Save a whole result, refusing a table that already holds rows."""
        if not self.is_empty(name):
            raise RuntimeError(f"{self.database}.{name} is not empty; refusing to write")
        meta = self.tables[name]
        df.select(*meta["schema"].fieldNames()).sortWithinPartitions(*meta["key"]).write.mode("overwrite").parquet(
            f"{self.log_path(name)}/part_run={run_id}/part_epoch=0"
        )


def replace_table(spark: SparkSession, df: DataFrame, root: str, name: str, database: str = "recommendations") -> DataFrame:
    """Publish ``df`` as a new version folder and repoint ``database.name`` at it in one step.

    Readers see either the old or the new version, never a mix: the data is
    fully written before the catalog view switches. Returns the published table.
    """
    import uuid

    path = f"{root.rstrip('/')}/{database}/{name}/v-{uuid.uuid4().hex[:12]}"
    df.write.mode("overwrite").parquet(path)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS SELECT * FROM parquet.`{path}`")
    return spark.read.parquet(path)



def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def complete_versions(spark: SparkSession, path: str, marker: str = "_SUCCESS") -> list[int]:
    """The complete ``v=<n>`` folders below ``path``, in order.

    A version is complete once ``v=<n>/<marker>`` exists (the file Spark
    writes after the last part of a table).
    """
    hpath, fs = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(
        int(st.getPath().getName()[2:])
        for st in fs.listStatus(hpath)
        if st.isDirectory() and st.getPath().getName().startswith("v=")
        and fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(st.getPath(), marker))
    )


def latest_version(spark: SparkSession, path: str, marker: str = "_SUCCESS") -> int | None:
    """Highest complete version below ``path``, or None when there is none yet."""
    return max(complete_versions(spark, path, marker), default=None)


def next_version(spark: SparkSession, path: str) -> int:
    """A version number above every ``v=<n>`` folder, complete or not."""
    hpath, fs = _fs(spark, path)
    if not fs.exists(hpath):
        return 1
    taken = [
        int(st.getPath().getName()[2:])
        for st in fs.listStatus(hpath)
        if st.isDirectory() and st.getPath().getName().startswith("v=")
    ]
    return max(taken, default=0) + 1


def write_version(df: DataFrame, path: str, version: int) -> DataFrame:
    """Write ``df`` as version ``version`` of the versioned table at ``path``.

    A version counts only once its ``_SUCCESS`` marker exists, so readers and
    restarted jobs never pick up a half-written version.
    """
    target = f"{path}/v={version}"
    df.write.mode("overwrite").parquet(target)
    return df.sparkSession.read.parquet(target)
