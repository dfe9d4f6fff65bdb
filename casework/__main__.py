"""Run one query or job from the command line and write its result.

    python -m casework casework.plans.cases:publish_compensation_events \\
        --tables /data/care --out /warehouse/published_compensation_events --format orc

On a cluster, ship the package (``--py-files casework.zip``) and pass this
file to ``spark-submit`` with the same arguments.

``target`` names a function ``f(spark, tables_dir) -> DataFrame`` as
``module:function``.  The result is written with mode ``overwrite`` to
``--out``; without ``--out`` its row count is printed.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def resolve(target: str):
    module, _, name = target.partition(":")
    if not name:
        raise SystemExit(f"expected module:function, got {target!r}")
    return getattr(importlib.import_module(module), name)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="casework", description="Run a casework query or job.")
    parser.add_argument("target", help="module:function taking (spark, tables_dir)")
    parser.add_argument("--tables", required=True, help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--out", help="folder to write the result to (overwritten)")
    parser.add_argument("--format", default="parquet", choices=["parquet", "orc", "json", "csv"])
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"casework {args.target}").getOrCreate()
    result = resolve(args.target)(spark, args.tables)
    if args.out:
        result.write.mode("overwrite").format(args.format).save(args.out)
    else:
        print(result.count())
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
