"""Scans of the input tables.

Tables live as ``<tables_dir>/<name>.parquet``.  Scans name their columns so
that only those columns are read (``ReadSchema`` in the plan) and filters
applied later reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Scan one input table, keeping only ``columns`` when given."""
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df


def read_optional_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame | None:
    """Scan an input table that a delivery may lack; None if it does."""
    try:
        return read_table(spark, tables_dir, name)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def scan_table(spark: SparkSession, name: str, columns: list[str]) -> DataFrame:
    """Read named columns of a catalog table."""
    return spark.table(name).select(*columns)


def read_case_files(spark: SparkSession, tables_dir: str, columns: list[str] | None = None, partitions: int | None = None) -> DataFrame:
    """The inbound case-file table: doc_seq, file_name, arrived_ts, body.

    Parsing the bodies is the most expensive step of every case-file query.  A table stored as one
    large row group is parsed by a single task; pass ``partitions`` to deal such a table out first.
    """
    df = read_table(spark, tables_dir, "case_documents", columns)
    return df.repartition(partitions) if partitions else df


#: Numbers for the files of one millisecond.
_PATHS = 1 << 20


def read_json_case_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read landed JSON case files (one document or array per file) as case-file rows.

    Each file becomes one row whose body is the whole file text, so that a
    file is parsed, validated and quarantined as a unit.  ``doc_seq`` rises with
    the time at which files landed, and files of one millisecond are told apart
    by a hash of their path.  So no task has to number files, and reloading the
    same files gives the same keys.
    """
    landed, path = F.col("_metadata.file_modification_time"), F.col("_metadata.file_path")
    return spark.read.text(folder, wholetext=True).select(
        (F.unix_millis(landed) * _PATHS + F.pmod(F.xxhash64(path), F.lit(_PATHS))).alias("doc_seq"),
        path.alias("file_name"),
        landed.alias("arrived_ts"),
        F.col("value").alias("body"),
    )
