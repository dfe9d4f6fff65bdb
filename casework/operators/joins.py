"""The left-outer join chain that builds the wide case view.

cases -> award values (on case id and number) -> recipient customer with
loyalty (on account id) -> bookings -> tickets (on case id) -> leg payloads
(on the leg's own case id).  Every right side is projected to the columns the
view needs and deduplicated *before* its join: left-joining duplicate-free
inputs keeps the result duplicate-free, so no 46- to 88-column ``distinct``
is needed after each join.  No join is forced to broadcast, since every side
grows with the input; AQE converts a side that turns out small at run time and
splits skewed partitions (a corporate account may receive a tenth of all
awards).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casework.operators import entities as E

J2_COLUMNS = ["pcid", "sfdc_acct_id", *E.CASE_COLUMNS, *E.AWARD_COLUMNS, "cust_nm", "comp_stt_cd"]
CUSTOMER_BLOCK = [*E.CUSTOMER_COLUMNS, "loyaltymemberid", "carriercode"]
J3_COLUMNS = ["pcid", "sfdc_acct_id", *CUSTOMER_BLOCK, *E.CASE_COLUMNS, *E.AWARD_COLUMNS, "cust_nm", "comp_stt_cd"]
BOOKING_COLUMNS = list(E.BOOKING_FIELDS)
TICKET_COLUMNS = list(E.TICKET_FIELDS)
J4_COLUMNS = [*J3_COLUMNS, *BOOKING_COLUMNS]
J5_COLUMNS = [*J4_COLUMNS, *TICKET_COLUMNS]
WIDE_COLUMNS = [*J5_COLUMNS, "flightleg"]


J1_COLUMNS = ["pcid", "sfdc_acct_id", *CUSTOMER_BLOCK]


def customer_with_loyalty(objs: DataFrame) -> DataFrame:
    """Distinct customers with each pooled loyalty membership, '' where a customer has none (31 columns)."""
    cust = objs.select(*E.owner_columns(), *E.fields("customer", E.CUSTOMER_FIELDS)).distinct()
    # A customer without memberships finds no match and gets '' below, which is
    # what pooling the memberships per customer gives, without a second pass.
    j = cust.join(E.loyalty_members(objs), "pcid", "left")
    return j.select(
        "pcid",
        "sfdc_acct_id",
        *E.CUSTOMER_COLUMNS,
        F.coalesce("loyaltymemberid", F.lit("")).alias("loyaltymemberid"),
        F.coalesce("carriercode", F.lit("")).alias("carriercode"),
    )


def case_compensation(cases: DataFrame, values: DataFrame) -> DataFrame:
    """Cases left-joined to their award values on case id and case number (46 columns).

    A NULL case number never matches, so such a case keeps one row with NULL
    award columns.
    """
    left = cases.drop("accountnum").distinct()
    j = left.join(values, ["case_sfdc_case_id", "case_nb"], "left")
    return j.select(*J2_COLUMNS)


def with_recipient(j2: DataFrame, recipients: DataFrame) -> DataFrame:
    """Attach the award recipient's customer columns and loyalty (75 columns).

    ``pcid`` stays the case owner's; ``sfdc_acct_id`` and the personal fields
    become the recipient's, NULL when the case has no award or the recipient
    is unknown.
    """
    left = j2.drop("sfdc_acct_id", *E.CUSTOMER_COLUMNS)
    right = recipients.withColumnRenamed("sfdc_acct_id", "r_acct")
    j = left.join(right, left["comp_typ_acct_nb"] == right["r_acct"], "left")
    return j.withColumnRenamed("r_acct", "sfdc_acct_id").select(*J3_COLUMNS)


def with_bookings(j3: DataFrame, bookings: DataFrame) -> DataFrame:
    right = bookings.select("case_sfdc_case_id", *BOOKING_COLUMNS).distinct()
    return j3.join(right, "case_sfdc_case_id", "left").select(*J4_COLUMNS)


def with_tickets(j4: DataFrame, tickets: DataFrame) -> DataFrame:
    right = tickets.select("case_sfdc_case_id", *TICKET_COLUMNS).distinct()
    return j4.join(right, "case_sfdc_case_id", "left").select(*J5_COLUMNS)


def with_leg_payloads(j5: DataFrame, legs: DataFrame) -> DataFrame:
    """Add the payload of every leg that names the case (88 columns)."""
    right = legs.withColumnRenamed("flt_sfdc_case_id", "l_case")
    j = j5.join(right, j5["case_sfdc_case_id"] == right["l_case"], "left")
    return j.select(*WIDE_COLUMNS)


def recipient_stage(objs: DataFrame, pairing: str = "paired") -> DataFrame:
    """Cases, award values and recipients, from case objects (75 columns)."""
    j2 = case_compensation(E.cases(objs, deduplicate=False), E.compensation_values(objs, pairing))
    return with_recipient(j2, E.recipient_customers(objs))


def distinct_recipient_rows(objs: DataFrame, columns: list[str]) -> DataFrame:
    """The named columns of :func:`recipient_stage`, which include its join keys, as distinct rows.

    Other columns are dropped from each side before it is deduplicated, so the joined rows, far more
    and wider than either side's, are distinct without an aggregation that would hold them in memory.
    """

    def kept(df: DataFrame, but: str | None = None) -> DataFrame:
        return df.select(*[c for c in df.columns if c in columns and c != but]).distinct()

    cases = kept(E.cases(objs, deduplicate=False), "sfdc_acct_id")
    values = kept(E.award_values(objs).select("case_sfdc_case_id", "case_nb", *E.award_value_columns()))
    recipients = kept(customer_with_loyalty(objs), "pcid").withColumnRenamed("sfdc_acct_id", "r_acct")
    j = cases.join(values, ["case_sfdc_case_id", "case_nb"], "left")
    j = j.join(recipients, F.col("comp_typ_acct_nb") == F.col("r_acct"), "left")
    return j.withColumnRenamed("r_acct", "sfdc_acct_id").select(*columns)


def wide_cases(objs: DataFrame, pairing: str = "paired") -> DataFrame:
    """The 88-column wide case view from case objects; ``pairing`` as in :func:`compensation_values`."""
    j3 = recipient_stage(objs, pairing)
    j4 = with_bookings(j3, E.case_bookings(objs))
    j5 = with_tickets(j4, E.case_tickets(objs))
    return with_leg_payloads(j5, E.leg_payloads(objs))


def compensation_recipients(objs: DataFrame) -> DataFrame:
    """Each award with the case owner's pcid and the recipient's account, names and e-mail."""
    custs = objs.select(
        F.col("customer.customerAgent.recordId").alias("r_acct"),
        F.col("customer.customerName.firstName").alias("frst_nm"),
        F.col("customer.customerName.lastName").alias("lst_nm"),
        F.col("customer.primaryEmailAdr").alias("acct_email_adr"),
    ).distinct()
    a = E.awards(objs, [F.col("customer.persistentCustomerId").alias("pcid")]).select(
        "pcid",
        "case_sfdc_case_id",
        F.col("a.customerCaseAgent.recordId").alias("sfdc_comp_typ_id"),
        F.col("a.compensationCustomerId").alias("comp_typ_acct_nb"),
    ).distinct()
    j = a.join(custs, a["comp_typ_acct_nb"] == custs["r_acct"], "left")
    return j.select(
        "pcid",
        "case_sfdc_case_id",
        "sfdc_comp_typ_id",
        "comp_typ_acct_nb",
        F.col("r_acct").alias("sfdc_acct_id"),
        "frst_nm",
        "lst_nm",
        "acct_email_adr",
    ).distinct()
