"""Sinks: columnar folders, positional table loads, quarantine and keyed merges.

Outputs are path-based ORC or Parquet folders so that they work with any
catalog.  Where a job needs a place of its own (quarantine, state tables,
streaming checkpoints) it asks :func:`work_dir`, which lives under the shared
folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder: the session's checkpoint directory.

    On a cluster it must be set (``spark.checkpoint.dir``); only a local
    session without one gets a fresh folder of its own.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except Exception:  # Spark Connect: the server owns the checkpoint folder
        if configured:
            return configured.rstrip("/")
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster") from None
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="casework-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return sc.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/casework/{name}-{uuid.uuid4().hex[:12]}"


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write rows that several steps read to a new folder once, and read them back."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_orc(df: DataFrame, path: str) -> None:
    """Replace the contents of ``path`` with ``df`` as unpartitioned ORC."""
    df.write.mode("overwrite").orc(path)


def check_layout(df: DataFrame, columns: list[str]) -> DataFrame:
    """Select ``columns`` in order, failing if any is missing or repeated.

    Positional loads swap same-typed columns silently; naming the layout
    turns such a mistake into an error before anything is written.
    """
    if len(set(columns)) != len(columns):
        raise ValueError("layout repeats a column name")
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"layout columns missing from the result: {missing}")
    return df.select(*columns)


def overwrite_table(df: DataFrame, path: str, columns: list[str] | None = None, fmt: str = "orc") -> None:
    """Replace all rows of the table stored at ``path``; columns in layout order."""
    out = check_layout(df, columns) if columns else df
    out.write.mode("overwrite").format(fmt).save(path)


def insert_overwrite(df: DataFrame, table: str, columns: list[str]) -> None:
    """Replace all rows of an existing catalog table, columns matched by the named layout order."""
    check_layout(df, columns).write.insertInto(table, overwrite=True)


def conform(df: DataFrame, layout: list[tuple[str, str | Column]]) -> DataFrame:
    """Fit rows to an ordered layout of (name, source): a column name to copy or a Column (constant, rule)."""
    cols = [(F.col(src) if isinstance(src, str) else src).alias(name) for name, src in layout]
    return df.select(*cols)


def write_quarantine(df: DataFrame, path: str) -> None:
    """Write a run's rejected rows to its quarantine folder (Parquet); running again replaces them."""
    df.write.mode("overwrite").parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_cols: list[str], fmt: str = "parquet") -> None:
    """Replace only the partitions present in ``df`` (dynamic partition overwrite)."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .format(fmt)
        .save(path)
    )


def read_keyed(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read a table written by partition, with the columns of ``like``; one without rows has no file to name them."""
    found = _read_if_exists(spark, path)
    return like.limit(0) if found is None else found.select(*like.columns)


def key_bucket(key: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def touched_buckets(updates: DataFrame) -> list[int]:
    """The bucket numbers of keyed updates: at most as many as there are buckets."""
    return [row[0] for row in updates.select("key_bucket").distinct().collect()]


def in_buckets(table: DataFrame, numbers: list[int]) -> DataFrame:
    """The rows of some buckets; stating their numbers lets Spark skip the other buckets' files."""
    return table.where(F.col("key_bucket").isin(numbers))


def _read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if err.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def merge_by_key(
    spark: SparkSession,
    updates: DataFrame,
    path: str,
    key: str,
    combine=None,
    buckets: int = 64,
    files_per_bucket: int = 4,
) -> None:
    """Merge ``updates`` into the keyed table at ``path``.

    The table is partitioned by a hash bucket of ``key``.  Only buckets that
    receive updates are read and rewritten (dynamic partition overwrite);
    other buckets are not touched.  With ``combine`` None an update row
    replaces the rows of its key; otherwise ``combine`` maps the union of old
    and new rows to the merged rows, and must be idempotent and order-free
    (for example "newest wins" by a total order) so that replaying a merge
    changes nothing.  The merged rows are checkpointed to the shared folder
    before the rewrite, because a folder cannot be overwritten while it is
    being read.  A bucket gets ``files_per_bucket`` files at most.  Choose both numbers for the
    table's size when it is first written; ``buckets`` must stay the same afterwards.
    """
    shared_dir(spark)
    upd = updates.withColumn("key_bucket", key_bucket(F.col(key), buckets))
    current = _read_if_exists(spark, path)
    if current is None:
        merged_in = upd
    else:
        # The updates feed three branches below; materialise them once instead of recomputing.
        upd = upd.checkpoint(eager=True)
        old = in_buckets(current, touched_buckets(upd)).select(*upd.columns)
        if combine is None:
            old = old.join(upd.select(key).distinct(), key, "left_anti")
        merged_in = old.unionByName(upd)
    body = merged_in.drop("key_bucket")
    merged = (body if combine is None else combine(body)).withColumn("key_bucket", key_bucket(F.col(key), buckets))
    # Reading and rewriting the same folder needs the merged rows materialised first.
    merged = merged if current is None else merged.checkpoint(eager=True)
    # Without this, every task would write a file into every bucket.
    part = F.pmod(F.xxhash64(F.lit(1), key), F.lit(files_per_bucket))
    overwrite_partitions(merged.repartition("key_bucket", part), path, ["key_bucket"])


def merge_versions(
    spark: SparkSession,
    versions: DataFrame,
    log_path: str,
    state_path: str,
    key: str,
    summarize,
    buckets: int = 64,
) -> None:
    """Record distinct versions in a log table, then rebuild the state rows of the keys they touch.

    The log is keyed like the state and merged by ``distinct``, so applying
    the same versions twice adds nothing.  ``summarize`` turns all logged
    versions of the touched keys into one state row per key (for example the
    newest version plus a count); those rows replace the old ones.  Counts are
    aggregations over the log, so no key's versions are ever gathered into
    one row, however many there are.
    """
    shared_dir(spark)
    versions = versions.checkpoint(eager=True)
    merge_by_key(spark, versions, log_path, key, lambda rows: rows.distinct(), buckets)
    touched = versions.select(key).distinct()
    log = read_keyed(spark, log_path, versions.withColumn("key_bucket", key_bucket(F.col(key), buckets)))
    numbers = touched_buckets(touched.select(key_bucket(F.col(key), buckets).alias("key_bucket")))
    mine = in_buckets(log, numbers).drop("key_bucket").join(touched, key, "left_semi")
    merge_by_key(spark, summarize(mine), state_path, key, None, buckets)
