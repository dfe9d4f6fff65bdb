"""Queries over inbound case files: scans, entities, the wide view and published tables.

Each query parses only the document fields it needs (a pruned declared
schema), so the JSON parser skips the rest of every body.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.operators import entities as E
from casework.operators import joins as J
from casework.operators import publish as P
from casework.operators.fields import field_inventory
from casework.sources import sinks
from casework.schema import CUSTOMER_CASE, document_schema
from casework.sources.documents import body_is_valid, case_objects, invalid_case_files as _invalid
from casework.sources.tables import read_case_files, read_optional_table, read_table

OWNER = ["persistentCustomerId", "customerAgent"]
CASE_KEYS = ["customerCaseAgent", "caseNum"]


def objects(spark: SparkSession, tables_dir: str, customer=None, case=None, keep=("doc_seq",)) -> DataFrame:
    """Case objects of the case-file table, parsing only the named customer and case fields."""
    files = read_case_files(spark, tables_dir, [*keep, "body"] if "body" not in keep else list(keep))
    return case_objects(files, customer, case, keep)


# Case blocks the wide view and the tables built from it read (no complaints or related contacts).
WIDE_CASE_FIELDS = [
    f.name for f in CUSTOMER_CASE.fields if f.name not in ("customerCaseComplaint", "customerCaseRelationship")
]


def staged_objects(
    spark: SparkSession, tables_dir: str, name: str, customer: list[str] | None = None, case: list[str] | None = WIDE_CASE_FIELDS
) -> DataFrame:
    """Parse every case object once and write them to a staged Parquet table in the shared folder.

    Queries that join several entities of the same documents read this table
    instead of parsing the JSON once per entity: Parquet gives them nested
    column pruning, and the written table cuts the lineage back to the parse.
    """
    path = sinks.work_dir(spark, name)
    objects(spark, tables_dir, customer, case).write.parquet(path)
    return spark.read.parquet(path)


def case_document_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per case object: file and position, owner ids, case id and number, update time text."""
    objs = objects(spark, tables_dir, OWNER, CASE_KEYS)
    return objs.select(
        "doc_seq",
        "elem_pos",
        F.col("customer.persistentCustomerId").alias("pcid"),
        F.col("customer.customerAgent.recordId").alias("sfdc_acct_id"),
        F.col("customer_case.customerCaseAgent.recordId").alias("case_sfdc_case_id"),
        F.col("customer_case.caseNum").alias("case_nb"),
        F.col("customer_case.customerCaseAgent.recordLastUpdatedUtcTs").alias("case_lst_mdfd_txt"),
    )


def invalid_case_files(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Quarantine files whose body is not valid JSON; returns the quarantined rows."""
    bad = _invalid(read_case_files(spark, tables_dir))
    target = quarantine_dir or sinks.work_dir(spark, "quarantine-case-files")
    sinks.write_quarantine(bad, target)
    return spark.read.parquet(target)


def case_field_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every field that valid case files carry, with its JSON types and whether the ingest declares it."""
    files = read_case_files(spark, tables_dir, ["doc_seq", "body"])
    return field_inventory(files.where(body_is_valid(F.col("body"))), document_schema())


def compensation_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: whether any case object carries an award element, the ingest's batch gate."""
    return E.has_compensation(objects(spark, tables_dir, ["persistentCustomerId"], ["customerCaseCompensation"]))


def array_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Absent/NULL arrays, empty arrays and NULL elements per guarded child-array path."""
    case = ["customerCaseRelationship", "customerCaseComplaint", "customerCaseFlightLeg"]
    return E.array_completeness(objects(spark, tables_dir, ["loyaltyMembers"], case))


def customers_flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct flattened customer blocks (names, contacts, mailing address, two risk flags)."""
    return E.customers_flat(objects(spark, tables_dir, case=["caseNum"]))


def customer_loyalty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loyalty memberships pooled per customer across case objects; '' pair when none."""
    return E.customer_loyalty(staged_objects(spark, tables_dir, "loyalty-objects", ["persistentCustomerId", "loyaltyMembers"], ["caseNum"]))


def cases_flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct case headers with the owner's customer and account ids."""
    case = [
        "customerCaseAgent",
        "caseNum",
        "caseOriginDesc",
        "caseClosedUtcTs",
        "caseCreatedDate",
        "caseStatusCode",
        "caseTypeDesc",
        "accountNum",
        "baggageClaimAmt",
        "inboundLanguageCode",
    ]
    return E.cases_flat(objects(spark, tables_dir, OWNER, case))


def compensation_awards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per award element, values still as parallel arrays."""
    return E.compensation_awards(objects(spark, tables_dir, ["persistentCustomerId"], [*CASE_KEYS, "customerCaseCompensation"]))


def compensation_values_paired(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per award value, amount, currency and miles kept together."""
    objs = objects(spark, tables_dir, ["persistentCustomerId"], [*CASE_KEYS, "customerCaseCompensation"])
    return E.compensation_values_paired(objs)


def compensation_values_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Award values unnested independently: every amount x currency x miles combination."""
    objs = objects(spark, tables_dir, ["persistentCustomerId"], [*CASE_KEYS, "customerCaseCompensation"])
    return E.compensation_values_product(objs)


def case_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per booking record of each case."""
    return E.case_bookings(objects(spark, tables_dir, ["persistentCustomerId"], [*CASE_KEYS, "booking"]))


def case_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per ticket (accountable document) of each case."""
    return E.case_tickets(objects(spark, tables_dir, ["persistentCustomerId"], [*CASE_KEYS, "accountableDocument"]))


def case_flight_legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per flight-leg record of each case with cost, mileage and parsed leg payload."""
    objs = objects(spark, tables_dir, ["persistentCustomerId"], [*CASE_KEYS, "customerCaseFlightLeg"])
    return E.case_flight_legs(objs)


def case_complaints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per complaint record of each case, with its code list and leg count."""
    objs = objects(spark, tables_dir, ["persistentCustomerId"], [*CASE_KEYS, "customerCaseComplaint"])
    return E.case_complaints(objs)


def complaint_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per complaint and complaint code."""
    objs = objects(spark, tables_dir, ["persistentCustomerId"], [*CASE_KEYS, "customerCaseComplaint"])
    return E.complaint_codes(objs)


def complaint_legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per complaint, code and complained-about flight leg."""
    objs = objects(spark, tables_dir, ["persistentCustomerId"], [*CASE_KEYS, "customerCaseComplaint"])
    return E.complaint_legs(objs)


def compensation_recipients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each award with the owner's pcid and its recipient customer (by account id)."""
    objs = staged_objects(
        spark,
        tables_dir,
        "recipient-objects",
        [*OWNER, "customerName", "primaryEmailAdr"],
        [*CASE_KEYS, "customerCaseCompensation"],
    )
    return J.compensation_recipients(objs)


def case_compensation_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cases with their award values and the type, status, amount and currency rules."""
    objs = staged_objects(spark, tables_dir, "event-objects", ["persistentCustomerId"], [*CASE_KEYS, "customerCaseCompensation"])
    return P.case_compensation_events(objs)


def wide_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 88-column wide case view."""
    return J.wide_cases(staged_objects(spark, tables_dir, "wide-objects"))


def published_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100-column detail view: the wide view plus keys, channel, aliases and loyalty attribution."""
    return P.published_detail(J.wide_cases(staged_objects(spark, tables_dir, "detail-objects")))


def publish_compensation_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct published compensation events (45 columns) with all business rules and partners' overrides."""
    objs = staged_objects(spark, tables_dir, "publish-objects")
    overrides = read_optional_table(spark, tables_dir, "case_award_overrides")
    return P.publish_compensation_events(J.recipient_stage(objs), E.case_bookings(objs), overrides)


def published_event_changes(spark: SparkSession, tables_dir: str, published_at: str = "2025-07-01T00:00:00Z") -> DataFrame:
    """What a publish of everything changes for consumers that hold the events as of ``published_at``.

    An event that only the new publish has is an ``insert``, one that only the old had a ``delete``, so an
    altered event gives both.  Events are compared in all their columns by one aggregation.
    """
    before = F.lit(published_at).cast("timestamp")
    path = sinks.work_dir(spark, "changed-objects")
    objects(spark, tables_dir, None, WIDE_CASE_FIELDS, keep=("doc_seq", "arrived_ts")).write.parquet(path)
    overrides = read_table(spark, tables_dir, "case_award_overrides")

    def publish(files: Column, messages: Column, side: int) -> DataFrame:
        objs = spark.read.parquet(path).where(files)
        events = P.publish_compensation_events(J.recipient_stage(objs), E.case_bookings(objs), overrides.where(messages))
        return events.withColumn("side", F.lit(side))

    old = publish(F.col("arrived_ts") < before, F.col("received_ts") < before, -1)
    both = old.unionByName(publish(F.lit(True), F.lit(True), 1))
    columns = [c for c in both.columns if c != "side"]
    changed = both.groupBy(*columns).agg(F.sum("side").alias("side")).where("side <> 0")
    return changed.select(F.when(F.col("side") > 0, "insert").otherwise("delete").alias("change"), *columns)


def curated_compensation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated compensation rows (111 columns) keyed by case id and award id."""
    return P.curated_compensation_of(staged_objects(spark, tables_dir, "curated-objects"))


def _load(spark: SparkSession, df: DataFrame, name: str, target: str | None) -> DataFrame:
    """Overwrite the table at ``target`` (or a new folder) as ORC and return it read back."""
    path = target or sinks.work_dir(spark, name)
    sinks.overwrite_table(df, path, df.columns, fmt="orc")
    return spark.read.orc(path)


def curated_bookings(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Overwrite the curated booking table and return its rows."""
    objs = staged_objects(spark, tables_dir, "booking-objects", OWNER, [*CASE_KEYS, "customerCaseCompensation", "booking"])
    return _load(spark, P.curated_bookings(objs), "curated-bookings", target)


def curated_tickets(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Overwrite the curated ticket table and return its rows."""
    objs = staged_objects(spark, tables_dir, "ticket-objects", OWNER, [*CASE_KEYS, "customerCaseCompensation", "accountableDocument"])
    return _load(spark, P.curated_tickets(objs), "curated-tickets", target)


def curated_feedback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated feedback rows keyed by case id and feedback id: complaints x codes x legs."""
    objs = objects(spark, tables_dir, ["persistentCustomerId"], [*CASE_KEYS, "customerCaseComplaint"])
    return P.curated_feedback(objs)


def loyalty_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loyalty carrier and account for each award from the case owner's first membership."""
    objs = objects(spark, tables_dir, ["persistentCustomerId", "loyaltyMembers"], [*CASE_KEYS, "customerCaseCompensation"])
    return P.loyalty_attribution(objs)


def case_created_iso(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each case's creation time re-written as UTC ISO-8601 text with milliseconds."""
    return P.case_created_iso(objects(spark, tables_dir, ["persistentCustomerId"], ["customerCaseAgent", "caseCreatedDate"]))


def published_row_keys(spark: SparkSession, tables_dir: str, tag: str = P.DEFAULT_SOURCE_TAG) -> DataFrame:
    """Published row key and event id for each award of each case object."""
    objs = objects(spark, tables_dir, ["persistentCustomerId"], [*CASE_KEYS, "caseCreatedDate", "customerCaseCompensation"])
    return P.published_row_keys(objs, tag)
