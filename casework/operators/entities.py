"""Flat entity tables unnested from case objects.

Input is the output of :func:`casework.sources.documents.case_objects`:
``customer`` and ``customer_case`` structs per case object.  Field maps are
data (output column -> path), so one projection helper serves every entity.
Child arrays are unnested with an inner ``explode``: NULL and empty arrays give
no row; NULL elements are dropped where the entity says "non-null element".
All unnesting is row-local (no shuffle); only the final ``distinct`` shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Customer block: output column -> path under ``customer``.
CUSTOMER_FIELDS: dict[str, str] = {
    "frst_nm": "customerName.firstName",
    "lst_nm": "customerName.lastName",
    "mid_nm": "customerName.middleName",
    "acct_sfx_cd": "customerName.nameSuffixCode",
    "brth_dt": "birthDate",
    "acct_email_adr": "primaryEmailAdr",
    "wrk_email_adr": "workEmailAdr",
    "othr_email_adr": "otherEmailAdr",
    "mlng_str_adr": "mailingAdr.addressLine1Text",
    "mlng_cty_nm": "mailingAdr.cityLocalityName",
    "mlng_st_cd": "mailingAdr.districtTownName",
    "mlng_ctry_txt": "mailingAdr.countryCode",
    "mlng_pstl_cd": "mailingAdr.postalCode",
    "mobl_ph_nb": "mobileNum",
    "othr_str_adr": "otherAdr.addressLine1Text",
    "othr_cty_nm": "otherAdr.cityLocalityName",
    "oth_st_cd": "otherAdr.districtTownName",
    "othr_ctry_txt": "otherAdr.countryCode",
    "othr_pstl_cd": "otherAdr.postalCode",
    "othr_ph_nb": "otherPhoneNum",
    "ph_nb": "primaryPhoneNum",
    "ctcd_dot_ind": "contactedDot",
    "excsv_comp_ind": "excessiveCompensation",
    "frd_ind": "fraud",
    "no_fly_ind": "noFly",
    "dot_thrt_ind": "threatenedDot",
    "wrng_lttr_ind": "warningLetter",
}
CUSTOMER_COLUMNS = list(CUSTOMER_FIELDS)

OWNER_FIELDS = {"pcid": "persistentCustomerId", "sfdc_acct_id": "customerAgent.recordId"}

# Case header: output column -> path under ``customer_case``.
CASE_FIELDS: dict[str, str] = {
    "case_sfdc_case_id": "customerCaseAgent.recordId",
    "case_nb": "caseNum",
    "case_orig_src_nm": "caseOriginDesc",
    "case_rec_typ_id": "customerCaseRecordTypeCode",
    "case_clsd_ts": "caseClosedUtcTs",
    "case_crtd_ts": "caseCreatedDate",
    "case_orgl_ds_txt": "caseComplaintDesc",
    "case_stt_nm": "caseStatusCode",
    "case_srt_ds_txt": "subjectDesc",
    "case_typ_nm": "caseTypeDesc",
    "case_sfdc_usr_id": "customerCaseAgent.createdbyUserId",
    "dot_dsbly_rsn_txt": "baggageDOTDisabilityCode",
    "case_shrt_ds_txt": "caseSummaryText",
    "clm_amt": "baggageClaimAmt",
    "dnd_bag_clm_rsn_ds": "deniedBagClaimReasonText",
    "baggagedisabilityitemtext": "baggageDisabilityItemText",
    "excld_rsn_txt": "psrExcludedReasonText",
    "excn_amt": "baggageExclusionAmt",
    "excn_rsn_txt": "baggageExclusionReasonText",
    "ib_lang_cd": "inboundLanguageCode",
    "init_case_rcvd_dt": "initialReceivedDate",
}
CASE_COLUMNS = list(CASE_FIELDS)

# Award element: output column -> path under the award struct ``a``.
AWARD_FIELDS: dict[str, str] = {
    "sfdc_comp_typ_id": "customerCaseAgent.recordId",
    "comp_typ_crtd_by_usr_id": "customerCaseAgent.createdbyUserId",
    "comp_crtd_ts": "customerCaseAgent.recordLastUpdatedUtcTs",
    "comp_typ_lst_mdfd_ts": "customerCaseAgent.recordLastUpdatedUtcTs",
    "comp_typ_acct_nb": "compensationCustomerId",
    "comp_typ_assd_sfdc_case_id": "compensationCaseId",
    "uuid_txt": "compensationUuidNum",
    "comp_typ_ds": "compensationRecordTypeCode",
    "comp_rsn_txt": "compensationReasonText",
    "comp_amt": "VALUE.compensationAmt.currencyAmt",
    "curr_cd_txt": "VALUE.compensationAmt.currencyCode",
    "sm_val_nb": "VALUE.compensationMilesCnt",
    "gift_bskt_val_txt": "giftBasketMessageText",
    "rfnd_rsn_txt": "refundReasonText",
    "tkdc_nb": "documentNum",
    "bnk_nm": "issuingBankName",
    "bnk_adr": "bankAdr",
    "bnk_ph_nb": "bankPhoneNum",
    "bnk_brch_nb": "bankCode",
    "branchname": "branchName",
    "branchcode": "branchCode",
}
AWARD_COLUMNS = list(AWARD_FIELDS)
AWARD_TAIL_FIELDS = {"cust_nm": "customerName", "comp_stt_cd": "statusCode"}

BOOKING_FIELDS = {
    "sfdc_pnr_id": "customerCaseAgent.recordId",
    "pnr_crtd_by_usr_id": "customerCaseAgent.createdbyUserId",
    "pnr_lst_mdfd_ts": "customerCaseAgent.recordLastUpdatedUtcTs",
    "pnr_sfdc_case_id": "bookingCaseId",
    "pnr_rec_locr_id": "recordLocatorId",
}
TICKET_FIELDS = {
    "sfdc_tkt_id": "customerCaseAgent.recordId",
    "tkt_crtd_by_usr_id": "customerCaseAgent.createdbyUserId",
    "tkt_lst_mdfd_ts": "customerCaseAgent.recordLastUpdatedUtcTs",
    "tkt_sfdc_case_id": "accountableDocumentCaseId",
    "tkt_doc_nb": "accountableDocumentNum",
    "tkt_dsgtr_cd": "ticketDesignatorCode",
    "seat_id": "seatId",
}
LEG_FIELDS = {
    "sfdc_flt_leg_id": "customerCaseAgent.recordId",
    "flt_sfdc_case_id": "caseFlightLegCaseId",
    "costpersegmentamt": "costPerSegmentAmt",
    "mileagecnt": "mileageCnt",
    "mileagepercentagenum": "mileagePercentageNum",
    "flight_num": "flightleg.flightNum",
    "flight_origin_date": "flightleg.flightOriginDate",
    "orig_airport_cd": "flightleg.scheduledOriginAirportCode",
    "dest_airport_cd": "flightleg.scheduledDestinationAirportCode",
}
COMPLAINT_FIELDS = {
    "sfdc_case_fdbk_id": "customerCaseAgent.recordId",
    "fdbk_crtd_ts": "customerCaseAgent.recordLastUpdatedUtcTs",
    "rec_typ_id": "complaintRecordTypeCode",
    "cabn_cls_cd": "cabinNum",
    "oprg_crr_cd": "cabinClassOperatingCarrierCode",
    "case_fdbk_cty_nm": "complaintCityCode",
    "case_fdbk_loc_nm": "complaintLocationText",
    "ssr_psnt_ind": "complaintSsrText",
}


def fields(prefix: str, mapping: dict[str, str]) -> list[Column]:
    """Columns ``prefix.path AS name`` for a field map."""
    return [F.col(f"{prefix}.{path}").alias(name) for name, path in mapping.items()]


def case_key_columns() -> list[Column]:
    return [
        F.col("customer_case.customerCaseAgent.recordId").alias("case_sfdc_case_id"),
        F.col("customer_case.caseNum").alias("case_nb"),
    ]


def owner_columns() -> list[Column]:
    return fields("customer", OWNER_FIELDS)


# ---------------------------------------------------------------- customers


def customers(objs: DataFrame) -> DataFrame:
    """Every customer column of each case object, keeping the loyalty array (not deduplicated)."""
    return objs.select(
        *owner_columns(),
        *fields("customer", CUSTOMER_FIELDS),
        F.col("customer.loyaltyMembers").alias("loyaltymembers"),
    )


def customers_flat(objs: DataFrame) -> DataFrame:
    """Distinct named customer columns of the case objects."""
    cols = ["pcid", "sfdc_acct_id", "frst_nm", "lst_nm", "mid_nm", "acct_email_adr", "ph_nb"]
    cols += ["mlng_str_adr", "mlng_cty_nm", "mlng_st_cd", "mlng_ctry_txt", "mlng_pstl_cd", "frd_ind", "no_fly_ind"]
    mapping = {**OWNER_FIELDS, **CUSTOMER_FIELDS}
    return objs.select(*[F.col(f"customer.{mapping[c]}").alias(c) for c in cols]).distinct()


def loyalty_members(objs: DataFrame) -> DataFrame:
    """Distinct (pcid, loyaltymemberid, carriercode) from non-null membership elements."""
    m = objs.select(F.col("customer.persistentCustomerId").alias("pcid"), F.explode("customer.loyaltyMembers").alias("m"))
    return (
        m.where(F.col("m").isNotNull() & F.col("pcid").isNotNull())
        .select("pcid", F.col("m.loyaltyMemberId").alias("loyaltymemberid"), F.col("m.carrierCode").alias("carriercode"))
        .distinct()
    )


def customer_loyalty(objs: DataFrame) -> DataFrame:
    """Memberships pooled per customer across case objects; '' pair for customers without one."""
    members = loyalty_members(objs)
    owners = objs.select(F.col("customer.persistentCustomerId").alias("pcid")).where(F.col("pcid").isNotNull()).distinct()
    without = owners.join(members.select("pcid"), "pcid", "left_anti").select(
        "pcid", F.lit("").alias("loyaltymemberid"), F.lit("").alias("carriercode")
    )
    return members.unionByName(without)


def recipient_customers(objs: DataFrame) -> DataFrame:
    """Distinct customer versions keyed by account id, with pooled loyalty (the recipient side of awards).

    Columns: sfdc_acct_id, the 27 customer columns, loyaltymemberid, carriercode.
    Deduplicated before any join so that repeated documents add nothing.
    """
    from casework.operators.joins import customer_with_loyalty

    return customer_with_loyalty(objs).drop("pcid").distinct()


# -------------------------------------------------------------------- cases


def cases(objs: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Case headers with the owner's two identifiers and the account number (24 columns)."""
    rows = objs.select(
        *owner_columns(), *fields("customer_case", CASE_FIELDS), F.col("customer_case.accountNum").alias("accountnum")
    )
    return rows.distinct() if deduplicate else rows


def cases_flat(objs: DataFrame) -> DataFrame:
    cols = ["case_sfdc_case_id", "case_sfdc_usr_id", "case_nb", "case_orig_src_nm", "case_clsd_ts", "case_crtd_ts"]
    cols += ["case_stt_nm", "case_typ_nm"]
    return objs.select(
        *owner_columns(),
        *[F.col(f"customer_case.{CASE_FIELDS[c]}").alias(c) for c in cols],
        F.col("customer_case.accountNum").alias("accountnum"),
        F.col("customer_case.baggageClaimAmt").alias("clm_amt"),
        F.col("customer_case.inboundLanguageCode").alias("ib_lang_cd"),
    ).distinct()


def relationships(objs: DataFrame) -> DataFrame:
    """The related-contact arrays that hold at least one element, unflattened."""
    rel = F.col("customer_case.customerCaseRelationship")
    return objs.select(rel.alias("customercaserelationship")).where(F.size(rel) > 0)


# ----------------------------------------------------------- child records


def explode_child(objs: DataFrame, path: str, alias: str, extra: list[Column] | None = None) -> DataFrame:
    """One row per non-null element of ``customer_case.<path>`` with the parent's keys."""
    keep = [*case_key_columns(), *(extra or [])]
    return objs.select(*keep, F.explode(f"customer_case.{path}").alias(alias)).where(F.col(alias).isNotNull())


def awards(objs: DataFrame, extra: list[Column] | None = None) -> DataFrame:
    """Non-null award elements with the parent case id and number (column ``a``)."""
    return explode_child(objs, "customerCaseCompensation", "a", extra)


def compensation_awards(objs: DataFrame) -> DataFrame:
    """One row per award, with its values still as three parallel arrays."""
    a = awards(objs)
    return a.select(
        "case_sfdc_case_id",
        "case_nb",
        F.col("a.customerCaseAgent.recordId").alias("sfdc_comp_typ_id"),
        F.col("a.customerCaseAgent.recordLastUpdatedUtcTs").alias("comp_typ_lst_mdfd_ts"),
        F.col("a.compensationCustomerId").alias("comp_typ_acct_nb"),
        F.col("a.compensationRecordTypeCode").alias("comp_typ_ds"),
        F.col("a.compensationReasonText").alias("comp_rsn_txt"),
        F.col("a.statusCode").alias("comp_stt_cd"),
        F.col("a.documentNum").alias("tkdc_nb"),
        F.col("a.compensationUuidNum").alias("uuid_txt"),
        F.col("a.compensationValue.compensationAmt.currencyAmt").alias("comp_amt_arr"),
        F.col("a.compensationValue.compensationAmt.currencyCode").alias("curr_cd_txt_arr"),
        F.col("a.compensationValue.compensationMilesCnt").alias("sm_val_nb_arr"),
    ).distinct()


def award_values(objs: DataFrame, extra: list[Column] | None = None) -> DataFrame:
    """One row per award value element (award struct ``a``, value struct ``v``); values stay together.

    Awards with a NULL, absent or empty value array give no row; a NULL value
    element gives a row with NULL amount, currency and miles.
    """
    a = awards(objs, extra)
    return a.select("*", F.explode("a.compensationValue").alias("v"))


def award_value_columns() -> list[Column]:
    """The 21 award columns plus cust_nm and comp_stt_cd, from ``a`` and ``v``."""
    cols = []
    for name, path in AWARD_FIELDS.items():
        src = f"v.{path[len('VALUE.'):]}" if path.startswith("VALUE.") else f"a.{path}"
        cols.append(F.col(src).alias(name))
    cols += fields("a", AWARD_TAIL_FIELDS)
    return cols


def compensation_values(objs: DataFrame, pairing: str = "paired") -> DataFrame:
    """One row per award value (25 columns): case keys, award columns, cust_nm, comp_stt_cd.

    ``pairing="product"`` instead unnests amounts, currencies and miles
    independently, every combination becoming a row, as the original load did.
    """
    if pairing == "paired":
        return award_values(objs).select("case_sfdc_case_id", "case_nb", *award_value_columns()).distinct()
    if pairing != "product":
        raise ValueError(f"pairing must be 'paired' or 'product', not {pairing!r}")
    a = awards(objs).select(
        "*",
        F.explode(F.col("a.compensationValue.compensationAmt.currencyAmt")).alias("p_amt"),
    ).select("*", F.explode(F.col("a.compensationValue.compensationAmt.currencyCode")).alias("p_cur"))
    a = a.select("*", F.explode(F.col("a.compensationValue.compensationMilesCnt")).alias("p_mil"))
    picked = {"comp_amt": "p_amt", "curr_cd_txt": "p_cur", "sm_val_nb": "p_mil"}
    cols = [F.col(picked[c]).alias(c) if c in picked else col for c, col in zip(AWARD_COLUMNS, award_value_columns())]
    cols += award_value_columns()[len(AWARD_COLUMNS):]
    return a.select("case_sfdc_case_id", "case_nb", *cols).distinct()


def compensation_values_paired(objs: DataFrame) -> DataFrame:
    return (
        award_values(objs)
        .select(
            "case_sfdc_case_id",
            "case_nb",
            F.col("a.customerCaseAgent.recordId").alias("sfdc_comp_typ_id"),
            F.col("a.compensationRecordTypeCode").alias("comp_typ_ds"),
            F.col("a.statusCode").alias("comp_stt_cd"),
            F.col("v.compensationAmt.currencyAmt").alias("comp_amt"),
            F.col("v.compensationAmt.currencyCode").alias("curr_cd_txt"),
            F.col("v.compensationMilesCnt").alias("sm_val_nb"),
        )
        .distinct()
    )


def compensation_values_product(objs: DataFrame) -> DataFrame:
    """Amounts, currencies and miles unnested independently: n values give up to n^3 rows."""
    a = awards(objs).select(
        "case_sfdc_case_id",
        "case_nb",
        F.col("a.customerCaseAgent.recordId").alias("sfdc_comp_typ_id"),
        F.col("a.compensationValue.compensationAmt.currencyAmt").alias("amts"),
        F.col("a.compensationValue.compensationAmt.currencyCode").alias("currs"),
        F.col("a.compensationValue.compensationMilesCnt").alias("miles"),
    )
    return (
        a.select("*", F.explode("amts").alias("comp_amt"))
        .select("*", F.explode("currs").alias("curr_cd_txt"))
        .select("*", F.explode("miles").alias("sm_val_nb"))
        .select("case_sfdc_case_id", "case_nb", "sfdc_comp_typ_id", "comp_amt", "curr_cd_txt", "sm_val_nb")
        .distinct()
    )


def case_bookings(objs: DataFrame) -> DataFrame:
    b = explode_child(objs, "booking", "b")
    return b.select("case_sfdc_case_id", "case_nb", *fields("b", BOOKING_FIELDS)).distinct()


def case_tickets(objs: DataFrame) -> DataFrame:
    t = explode_child(objs, "accountableDocument", "t")
    return t.select("case_sfdc_case_id", "case_nb", *fields("t", TICKET_FIELDS)).distinct()


def case_flight_legs(objs: DataFrame) -> DataFrame:
    legs = explode_child(objs, "customerCaseFlightLeg", "l")
    return legs.select("case_sfdc_case_id", *fields("l", LEG_FIELDS)).distinct()


def leg_payloads(objs: DataFrame) -> DataFrame:
    """Distinct (flt_sfdc_case_id, flightleg JSON text): the leg side of the wide view.

    The payload is re-serialised from its parsed struct, so equal legs written
    with different whitespace or key order compare equal.
    """
    legs = explode_child(objs, "customerCaseFlightLeg", "l")
    return legs.select(
        F.col("l.caseFlightLegCaseId").alias("flt_sfdc_case_id"), F.to_json("l.flightleg").alias("flightleg")
    ).distinct()


def case_complaints(objs: DataFrame) -> DataFrame:
    c = explode_child(objs, "customerCaseComplaint", "c")
    legs = F.filter(F.col("c.flightleg"), lambda x: x.isNotNull())
    return c.select(
        "case_sfdc_case_id",
        "case_nb",
        *fields("c", COMPLAINT_FIELDS),
        F.col("c.complaintCodes").alias("complaintcodes_arr"),
        F.coalesce(F.size(legs), F.lit(0)).cast("int").alias("leg_count"),
    ).distinct()


def complaint_codes(objs: DataFrame) -> DataFrame:
    c = explode_child(objs, "customerCaseComplaint", "c")
    return c.select(
        "case_sfdc_case_id",
        F.col("c.customerCaseAgent.recordId").alias("sfdc_case_fdbk_id"),
        F.explode("c.complaintCodes").alias("complaintcodes"),
    ).distinct()


def complaint_legs(objs: DataFrame) -> DataFrame:
    c = explode_child(objs, "customerCaseComplaint", "c")
    codes = c.select(
        "case_sfdc_case_id",
        F.col("c.customerCaseAgent.recordId").alias("sfdc_case_fdbk_id"),
        F.col("c.flightleg").alias("legs"),
        F.explode("c.complaintCodes").alias("complaintcodes"),
    )
    legs = codes.select("*", F.explode("legs").alias("g")).where(F.col("g").isNotNull())
    return legs.select(
        "case_sfdc_case_id",
        "sfdc_case_fdbk_id",
        "complaintcodes",
        F.col("g.customerCaseAgent.recordId").alias("flt_leg_id"),
        F.col("g.flightleg.flightNum").alias("flight_num"),
        F.col("g.flightleg.scheduledOriginAirportCode").alias("orig_airport_cd"),
        F.col("g.flightleg.scheduledDestinationAirportCode").alias("dest_airport_cd"),
    ).distinct()


# -------------------------------------------------------------- batch checks


def has_compensation(objs: DataFrame) -> DataFrame:
    """One row: whether any case object has a non-empty award array (a NULL element counts).

    Each task stops at its first match (``limit``), so the gate does not
    need a full pass once an award is found.
    """
    found = objs.where(F.size("customer_case.customerCaseCompensation") > 0).select(F.lit(1).alias("one")).limit(1)
    return found.agg((F.count("*") > 0).alias("has_compensation"))


def first_compensation(objs: DataFrame) -> DataFrame:
    """Any one award's compensationCaseId (at most one row): the probe behind the gate."""
    a = objs.select(F.explode("customer_case.customerCaseCompensation").alias("a")).where(F.col("a").isNotNull())
    return a.select(F.col("a.compensationCaseId").alias("compensationcaseid")).limit(1)


COMPLETENESS_PATHS = {
    "customer.loyaltyMembers": "customer.loyaltyMembers",
    "customerCase.customerCaseRelationship": "customer_case.customerCaseRelationship",
    "customerCase.customerCaseComplaint": "customer_case.customerCaseComplaint",
    "customerCase.customerCaseFlightLeg": "customer_case.customerCaseFlightLeg",
}


def array_completeness(objs: DataFrame) -> DataFrame:
    """Per guarded array path: case objects with a NULL array, with an empty one, and NULL elements.

    One aggregation pass over the case objects computes all paths at once
    (partial counts per task, then a tiny final merge); the four result rows
    come from unpivoting that single row.
    """
    aggs = []
    for i, path in enumerate(COMPLETENESS_PATHS.values()):
        arr = F.col(path)
        aggs += [
            F.count(F.when(arr.isNull(), 1)).alias(f"n{i}"),
            F.count(F.when(F.size(arr) == 0, 1)).alias(f"e{i}"),
            F.coalesce(F.sum(F.size(F.filter(arr, lambda x: x.isNull()))), F.lit(0)).cast("bigint").alias(f"x{i}"),
        ]
    row = objs.agg(*aggs)
    stack = ", ".join(f"'{name}', n{i}, e{i}, x{i}" for i, name in enumerate(COMPLETENESS_PATHS))
    return row.selectExpr(f"stack({len(COMPLETENESS_PATHS)}, {stack}) as (array_path, null_arrays, empty_arrays, null_elements)")
