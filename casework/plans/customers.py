"""Views that join case files with the histories: settlements, profiles, timelines and flight costs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.functions.text import none_label, parse_utc, strip_leading_zeros, trim_upper, utc_month
from casework.operators import entities as E
from casework.operators.latest import latest_by
from casework.operators.matching import match_customers
from casework.operators.overrides import SETTLED_FROM, newest_overrides, newest_values, settlement
from casework.operators.timeline import max_before
from casework.operators.versions import version_order
from casework.plans.cases import objects
from casework.sources import sinks
from casework.sources.tables import read_table


def award_settlement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every award's state, time, amount, currency and loyalty account, partners' overrides first."""
    awards = newest_values(read_table(spark, tables_dir, "compensation_history"), SETTLED_FROM)
    own = newest_overrides(read_table(spark, tables_dir, "award_overrides"))
    return awards.join(own, "sfdc_comp_typ_id", "left").select("sfdc_comp_typ_id", *(c.alias(name) for name, c in settlement().items()))


def award_recipient_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every award with what case files had said about its recipient by the time it was made.

    An account's newest earlier version is found in (account, month) windows with a summary per month,
    so that an account with very many awards is spread over tasks.
    """
    history = read_table(spark, tables_dir, "compensation_history", ["sfdc_comp_typ_id", "comp_typ_acct_nb", "comp_crtd_ts", "comp_lst_mdfd_ts"])
    awards = newest_values(history, ["comp_typ_acct_nb"], F.min("comp_crtd_ts").alias("awarded_ts")).drop("comp_lst_mdfd_ts")

    paths = {**E.OWNER_FIELDS, **E.CUSTOMER_FIELDS}
    fields = {name: paths[name] for name in ("pcid", "frst_nm", "lst_nm", "acct_email_adr", "ph_nb", "frd_ind", "excsv_comp_ind")}
    customer = sorted({path.split(".")[0] for path in fields.values()} | {"customerAgent"})
    found = objects(spark, tables_dir, customer, ["customerCaseAgent"])
    versions = found.select(
        F.col("customer.customerAgent.recordId").alias("comp_typ_acct_nb"),
        parse_utc(F.col("customer_case.customerCaseAgent.recordLastUpdatedUtcTs")).alias("valid_from"),
        "doc_seq",
        (-F.col("elem_pos")).alias("first_of_file"),
        *E.fields("customer", fields),
    ).where("comp_typ_acct_nb is not null and valid_from is not null")

    # At one instant a version comes before an award.
    version = F.struct("valid_from", "doc_seq", "first_of_file", *fields)
    events = versions.select("comp_typ_acct_nb", F.col("valid_from").alias("at"), F.lit(0).alias("is_award"), version.alias("version")).unionByName(
        awards.where("comp_typ_acct_nb is not null").select(
            "comp_typ_acct_nb", F.col("awarded_ts").alias("at"), F.lit(1).alias("is_award"), "sfdc_comp_typ_id"
        ),
        allowMissingColumns=True,
    )
    known = max_before(events, "comp_typ_acct_nb", utc_month("at"), [F.col("at"), F.col("is_award")], F.col("version")).where("is_award = 1")
    rows = known.select("sfdc_comp_typ_id", "comp_typ_acct_nb", F.col("at").alias("awarded_ts"), F.col("before.valid_from"), *(F.col(f"before.{x}") for x in fields))
    return rows.unionByName(awards.where("comp_typ_acct_nb is null"), allowMissingColumns=True)


def customer_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers of case files that are probably one person registered under several ids, by their newest file."""
    fields = {
        "id": "persistentCustomerId",
        "first_name": "customerName.firstName",
        "last_name": "customerName.lastName",
        "birth_date": "birthDate",
        "email": "primaryEmailAdr",
        "phone": "primaryPhoneNum",
        "street": "mailingAdr.addressLine1Text",
        "postal_code": "mailingAdr.postalCode",
    }
    found = objects(spark, tables_dir, sorted({path.split(".")[0] for path in fields.values()}), ["caseNum"])
    versions = found.select("doc_seq", "elem_pos", *E.fields("customer", fields))
    return match_customers(latest_by(versions, ["id"], ["doc_seq", -F.col("elem_pos")], list(fields)[1:]))


def customer_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per customer: who they are, how to reach them, and how many cases, awards and feedbacks they had."""
    customer = ["persistentCustomerId", "customerAgent", "customerName", "primaryEmailAdr", "loyaltyMembers"]
    found = objects(spark, tables_dir, customer, ["customerCaseAgent"]).where("customer.persistentCustomerId is not null")
    agent = "customer_case.customerCaseAgent"
    known = sinks.stage(found.select(
        F.col("customer.persistentCustomerId").alias("pcid"),
        F.col(f"{agent}.recordId").alias("case_id"),
        "doc_seq",
        "elem_pos",
        parse_utc(F.col(f"{agent}.recordLastUpdatedUtcTs")).alias("version_ts"),
        F.col("customer.customerAgent.recordId").alias("sfdc_acct_id"),
        F.col("customer.customerName.firstName").alias("frst_nm"),
        F.col("customer.customerName.lastName").alias("lst_nm"),
        F.lower(F.trim("customer.primaryEmailAdr")).alias("email"),
        F.col("customer.loyaltyMembers.loyaltyMemberId").alias("members"),
    ), "customer-versions")
    who = latest_by(known, ["pcid"], version_order(), ["sfdc_acct_id", "frst_nm", "lst_nm", "email"])
    members = known.select("pcid", F.explode("members").alias("member")).groupBy("pcid").agg(F.sort_array(F.collect_set("member")).alias("loyalty_ids"))

    awards = read_table(spark, tables_dir, "compensation_history", ["pcid", "sfdc_case_id", "sfdc_comp_typ_id"])
    feedback = read_table(spark, tables_dir, "feedback_history", ["pcid", "sfdc_case_id", "sfdc_case_fdbk_id"])
    # One row per thing that counts, so that a customer with very many is counted by many tasks.
    things = [(known, "case_id", "cases"), (awards, "sfdc_case_id", "cases"), (feedback, "sfdc_case_id", "cases")]
    things += [(awards, "sfdc_comp_typ_id", "awards"), (feedback, "sfdc_case_fdbk_id", "feedbacks")]
    rows = None
    for table, column, kind in things:
        part = table.where("pcid is not null").select("pcid", F.lit(kind).alias("kind"), F.col(column).alias("thing"))
        rows = part if rows is None else rows.unionByName(part)
    counts = rows.distinct().groupBy("pcid").agg(
        *(F.count(F.when(F.col("kind") == kind, F.col("thing"))).alias(kind) for kind in ("cases", "awards", "feedbacks"))
    )
    joined = counts.join(who, "pcid", "left").join(members, "pcid", "left")
    loyalty = F.coalesce("loyalty_ids", F.array().cast("array<string>")).alias("loyalty_ids")
    return joined.select("pcid", "sfdc_acct_id", "frst_nm", "lst_nm", "email", loyalty, "cases", "awards", "feedbacks")


def case_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All that happened on each case, from case files and histories, numbered in order."""
    found = objects(spark, tables_dir, ["persistentCustomerId"], ["customerCaseAgent", "caseCreatedDate", "caseClosedUtcTs"])
    case_id = F.col("customer_case.customerCaseAgent.recordId").alias("sfdc_case_id")
    created, closed = (parse_utc(F.col(f"customer_case.{x}")) for x in ("caseCreatedDate", "caseClosedUtcTs"))
    times = sinks.stage(found.groupBy(case_id).agg(F.min(created).alias("created"), F.max(closed).alias("closed")), "case-times")

    def event(rows: DataFrame, at: str, kind: str, record: str, detail: Column | None = None) -> DataFrame:
        text = F.lit(None).cast("string") if detail is None else detail
        return rows.select("sfdc_case_id", F.col(at).alias("event_ts"), F.lit(kind).alias("event_type"), F.col(record).alias("record_id"), text.alias("detail"))

    events = event(times, "created", "created", "sfdc_case_id").unionByName(event(times, "closed", "closed", "sfdc_case_id"))
    for table, at, kind, record, detail in (
        ("compensation_history", "comp_lst_mdfd_ts", "award", "sfdc_comp_typ_id", "comp_stt_cd"),
        ("feedback_history", "fdbk_crtd_ts", "feedback", "sfdc_case_fdbk_id", None),
        ("booking_history", "pnr_crtd_ts", "booking", "sfdc_pnr_id", "pnr_rec_locr_id"),
        ("ticket_history", "tkt_crtd_ts", "ticket", "sfdc_tkt_id", "tkt_doc_nb"),
    ):
        events = events.unionByName(event(read_table(spark, tables_dir, table), at, kind, record, F.col(detail) if detail else None))
    order = "partition by sfdc_case_id order by event_ts, event_type, record_id, detail"
    rows = events.where("sfdc_case_id is not null and event_ts is not null").distinct()
    return rows.select("sfdc_case_id", F.expr(f"row_number() over ({order})").alias("event_no"), "event_ts", "event_type", "record_id", "detail")


def flight_compensation_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each flight cost per currency, every paid award shared evenly among the flights its case complains about."""
    legs = read_table(spark, tables_dir, "feedback_history", ["sfdc_case_id", "flightnum", "flightorigindate"])
    day = F.trim("flightorigindate")
    flight_date = F.when(day.rlike(r"\A\d{4}-\d{2}-\d{2}\z"), F.try_to_date(day, "yyyy-MM-dd")).when(
        day.rlike(r"\A\d{2}/\d{2}/\d{4}\z"), F.try_to_date(day, "MM/dd/yyyy")
    )
    flights = legs.select("sfdc_case_id", strip_leading_zeros("flightnum").alias("flight_num"), flight_date.alias("flight_date")).dropna().distinct()
    sharing = flights.groupBy("sfdc_case_id").agg(F.count(F.lit(1)).alias("flights"))
    history = read_table(spark, tables_dir, "compensation_history")
    awards = newest_values(history, ["sfdc_case_id", "comp_stt_cd", "comp_amt", "curr_cd_txt"])
    paid = awards.where((trim_upper("comp_stt_cd") == "COMPLETED") & F.col("comp_amt").isNotNull())
    # Sum per case and currency first, so that a case with many awards isn't joined award by award.
    per_case = paid.groupBy("sfdc_case_id", none_label(trim_upper("curr_cd_txt")).alias("currency")).agg(
        F.sum("comp_amt").alias("amount"), F.count(F.lit(1)).alias("awards")
    )
    shares = per_case.join(sharing, "sfdc_case_id").join(flights, "sfdc_case_id")
    share = F.col("amount").cast("double") / F.col("flights")
    return shares.groupBy("flight_num", "flight_date", "currency").agg(
        F.count(F.lit(1)).alias("cases"), F.sum("awards").alias("awards"), F.sum(share).alias("cost")
    )


def case_relationships(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per related contact of each case."""
    found = objects(spark, tables_dir, ["persistentCustomerId"], ["customerCaseAgent", "caseNum", "customerCaseRelationship"])
    related = found.select("customer", "customer_case", F.explode("customer_case.customerCaseRelationship").alias("contact"))
    fields = F.from_json("contact", "contactId string, role string")
    return related.where("contact is not null").select(
        F.col("customer.persistentCustomerId").alias("pcid"),
        F.col("customer_case.customerCaseAgent.recordId").alias("case_sfdc_case_id"),
        F.col("customer_case.caseNum").alias("case_nb"),
        fields["contactId"].alias("contact_id"),
        fields["role"].alias("role"),
    ).distinct()
