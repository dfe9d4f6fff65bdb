"""Session settings sized to the input.

Spark's defaults (200 shuffle partitions, 128 MB file splits) fit neither a
laptop nor a 100 TB input.  :func:`recommended_settings` sizes shuffles so that
a post-shuffle partition holds roughly ``target_partition_bytes`` of input, and
switches on the adaptive features the jobs rely on: partition coalescing for
small stages and skew-join splitting for hot keys (a corporate customer or
account may own a large share of all rows).
"""

from __future__ import annotations

from pyspark.sql import SparkSession

MB = 1 << 20


def recommended_settings(input_bytes: int, cores: int, target_partition_bytes: int = 256 * MB) -> dict[str, str]:
    shuffle_partitions = max(cores, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * MB),
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.files.maxPartitionBytes": str(128 * MB),
    }


def apply_settings(spark: SparkSession, settings: dict[str, str]) -> None:
    for key, value in settings.items():
        spark.conf.set(key, value)
