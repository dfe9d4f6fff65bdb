"""Batch ingest of case files: validate, gate, flatten, join, curate and publish.

One run reads a batch of case files and

1. quarantines files whose body is not valid JSON, so a load never half-writes
   (they are listed from the staged table of step 2);
2. validates and parses every body in one pass and writes the result to a
   staged table in the shared folder, which every later step reads (no
   re-parsing, and the lineage is cut, so a lost executor does not re-run the
   JSON parse);
3. stops without touching any target when no case object carries an award;
4. overwrites the curated compensation, booking, ticket and feedback tables and
   the published compensation events.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.operators import entities as E
from casework.operators import joins as J
from casework.operators import publish as P
from casework.sources import sinks
from casework.sources.documents import explode_case_objects, parse_case_files
from casework.sources.tables import read_case_files, read_optional_table


@dataclass(frozen=True)
class IngestTargets:
    """Folders the ingest writes."""

    quarantine: str
    staged_files: str
    staged_recipients: str
    curated_compensation: str
    curated_bookings: str
    curated_tickets: str
    curated_feedback: str
    published: str

    @staticmethod
    def under(base: str) -> "IngestTargets":
        return IngestTargets(
            quarantine=f"{base}/quarantine",
            staged_files=f"{base}/staged_case_files",
            staged_recipients=f"{base}/staged_recipients",
            curated_compensation=f"{base}/curated_compensation",
            curated_bookings=f"{base}/curated_bookings",
            curated_tickets=f"{base}/curated_tickets",
            curated_feedback=f"{base}/curated_feedback",
            published=f"{base}/published_compensation_events",
        )


def ingest_files(
    spark: SparkSession, files: DataFrame, targets: IngestTargets, overrides: DataFrame | None = None, tag: str = P.DEFAULT_SOURCE_TAG
) -> bool:
    """Run the ingest over ``files`` (doc_seq, file_name, arrived_ts, body); True when targets were loaded.

    ``overrides`` are paying partners' messages about the files' awards.
    """
    parse_case_files(files).write.mode("overwrite").parquet(targets.staged_files)
    parsed = spark.read.parquet(targets.staged_files)
    sinks.write_quarantine(parsed.where(~F.col("valid")).select("doc_seq", "file_name", "arrived_ts"), targets.quarantine)
    objs = explode_case_objects(parsed.where("valid"), keep=("doc_seq", "file_name"))

    gate = E.has_compensation(objs).first()
    if not gate["has_compensation"]:
        return False

    J.recipient_stage(objs).write.mode("overwrite").parquet(targets.staged_recipients)
    j3 = spark.read.parquet(targets.staged_recipients)
    bookings = E.case_bookings(objs)
    loads = [
        (P.curated_compensation_of(objs), targets.curated_compensation),
        (P.curated_bookings(objs), targets.curated_bookings),
        (P.curated_tickets(objs), targets.curated_tickets),
        (P.curated_feedback(objs), targets.curated_feedback),
        (P.publish_compensation_events(j3, bookings, overrides, tag), targets.published),
    ]
    for df, path in loads:
        sinks.overwrite_table(df, path, df.columns, fmt="orc")
    return True


def ingest_json_files(spark: SparkSession, path: str, targets: IngestTargets, overrides: DataFrame | None = None) -> bool:
    """Ingest landed JSON files (one document or array per file) from ``path``."""
    from casework.sources.tables import read_json_case_files

    return ingest_files(spark, read_json_case_files(spark, path), targets, overrides)


def ingest_case_documents(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest the case-file table; returns the published compensation events (empty if gated)."""
    targets = IngestTargets.under(out_dir or sinks.work_dir(spark, "ingest"))
    overrides = read_optional_table(spark, tables_dir, "case_award_overrides")
    loaded = ingest_files(spark, read_case_files(spark, tables_dir), targets, overrides)
    if not loaded:
        objs = explode_case_objects(spark.read.parquet(targets.staged_files), keep=("doc_seq", "file_name"))
        return P.publish_compensation_events(J.recipient_stage(objs), E.case_bookings(objs)).limit(0)
    return spark.read.orc(targets.published)
