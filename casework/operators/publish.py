"""Curated tables and the published compensation events.

Layouts are ordered lists of (column, expression): loads into positional
target tables depend on the order, so it is data here, checked by
:func:`casework.sources.sinks.check_layout` before anything is written.
Constants and copies are added *after* deduplication, which keeps the
``distinct`` narrow and the widest projections inside code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casework.functions import rules as R
from casework.functions.text import iso_timestamp, parse_utc, row_key
from casework.operators import entities as E
from casework.operators import joins as J
from casework.operators.overrides import OVERRIDES, digits, newest_overrides

DEFAULT_SOURCE_TAG = "CARE"
CHANNEL = "Care"


def blank(name: str, value: str = "") -> Column:
    return F.lit(value).alias(name)


# ----------------------------------------------------------- curated tables


def curated_compensation_layout() -> list[Column]:
    c = F.col
    blanks_after_bank = ["nm_on_acct_txt", "exctn_dt"]
    relationship_blanks = [
        "void_apvd_ind",
        "void_rsn_txt",
        "str_adr",
        "sfdc_case_ctac_id",
        "rlnshp_usr_creation_id",
        "rlnshp_created_ts",
        "obj_dld_ind",
        "lst_atvy_dt",
        "rlnshp_modified_user_id",
        "rlnshp_modified_ts",
        "rlnshp_lst_rfrnd_ts",
        "rlnshp_lst_vwd_ts",
        "case_ctac_rshp_typ_cd",
    ]
    return [
        row_key("case_sfdc_case_id", "sfdc_comp_typ_id").alias("tbl_row_id"),
        c("pcid"),
        c("sfdc_acct_id"),
        c("case_sfdc_case_id"),
        *[c(x) for x in E.CUSTOMER_COLUMNS],
        c("loyaltymemberid").alias("sm_loy_pgm_acct_id"),
        blank("fb_nb"),
        blank("oa_loy_pgm_nm"),
        blank("oa_loy_pgm_id"),
        c("case_sfdc_case_id").alias("case_sfdc_case_id_2"),
        *[c(x) for x in ["case_nb", "case_orig_src_nm", "case_rec_typ_id", "case_typ_nm", "case_sfdc_usr_id"]],
        *[c(x) for x in ["case_clsd_ts", "case_crtd_ts", "case_orgl_ds_txt", "case_stt_nm", "case_shrt_ds_txt"]],
        c("clm_amt"),
        c("dnd_bag_clm_rsn_ds"),
        blank("dot_dsbly_rsn_txt"),
        c("excld_rsn_txt"),
        c("excn_amt"),
        c("excn_rsn_txt"),
        blank("fstk_al_cd_nb"),
        c("ib_lang_cd"),
        c("init_case_rcvd_dt"),
        blank("baggage_ind", " "),
        *[c(x) for x in ["sfdc_comp_typ_id", "comp_typ_crtd_by_usr_id", "comp_crtd_ts", "comp_typ_lst_mdfd_ts"]],
        blank("comp_typ_lst_mdfd_usr_id", " "),
        *[c(x) for x in ["comp_typ_acct_nb", "comp_typ_assd_sfdc_case_id", "uuid_txt"]],
        blank("comp_typ_rec_typ_id"),
        c("comp_typ_ds"),
        c("comp_rsn_txt"),
        c("comp_amt"),
        c("comp_amt").alias("chk_amt"),
        c("comp_amt").alias("etcv_amt"),
        c("comp_amt").alias("dl_chc_amt"),
        c("sm_val_nb"),
        c("sm_val_nb").alias("fb_mls_ct"),
        blank("qty_nb"),
        c("gift_bskt_val_txt"),
        blank("gift_bskt_curr_cd"),
        blank("tot_ecv_amt"),
        blank("chk_nb"),
        c("curr_cd_txt"),
        blank("gift_bskt_msg_txt"),
        *[c(x) for x in ["rfnd_rsn_txt", "bnk_nm", "bnk_adr", "bnk_ph_nb", "bnk_brch_nb"]],
        *[blank(x) for x in blanks_after_bank],
        c("comp_stt_cd"),
        c("comp_crtd_ts").alias("stt_updt_ts"),
        c("cust_nm"),
        c("tkdc_nb"),
        *[blank(x) for x in relationship_blanks],
        blank("relationship_name", "PRI"),
        blank("rlnshp_sys_mdfcn_ts"),
        blank("case_ctac_rep_ind"),
        blank("rlnshp_rec_ld_gts"),
        c("comp_typ_crtd_by_usr_id").alias("ppr_nb"),
        blank("gift_bskt_cur_cd"),
        blank("dl_chc_curr_txt"),
    ]


# Recipient-stage columns the curated compensation layout reads; the others are not carried.
CURATED_COMPENSATION_SOURCES = [
    c
    for c in J.J3_COLUMNS
    if c not in ("carriercode", "case_srt_ds_txt", "dot_dsbly_rsn_txt", "baggagedisabilityitemtext", "branchname", "branchcode")
]


def curated_compensation(j3: DataFrame) -> DataFrame:
    """Curated compensation rows (111 columns) keyed by case id and award id.

    Rows are deduplicated on the columns the layout reads, before its copies
    and constants are added, so the shuffle carries 69 columns, not 111.
    """
    return j3.select(*CURATED_COMPENSATION_SOURCES).distinct().select(*curated_compensation_layout())


def curated_compensation_of(objs: DataFrame) -> DataFrame:
    """The rows of :func:`curated_compensation` from case objects, deduplicated before they are joined."""
    return J.distinct_recipient_rows(objs, CURATED_COMPENSATION_SOURCES).select(*curated_compensation_layout())


def _recipient_accounts(objs: DataFrame) -> DataFrame:
    """Distinct account ids of all customer blocks: the accounts a recipient can resolve to."""
    return objs.select(F.col("customer.customerAgent.recordId").alias("known_acct")).where(
        F.col("known_acct").isNotNull()
    ).distinct()


def _case_children_with_recipients(objs: DataFrame, child_path: str, child_alias: str) -> DataFrame:
    """Per case object: each recipient account (or one NULL) x each child element (or one NULL).

    Recipients are the accounts of awards that have at least one value and a
    case number.  Both lists are built inside the row; the only shuffles are
    the lookup of known accounts and the final ``distinct``.
    """
    has_case_nb = F.col("customer_case.caseNum").isNotNull()
    awards = F.filter(
        F.col("customer_case.customerCaseCompensation"),
        lambda a: a.isNotNull() & (F.coalesce(F.size(a["compensationValue"]), F.lit(0)) > 0),
    )
    recips = F.when(has_case_nb, F.transform(awards, lambda a: a["compensationCustomerId"]))
    children = F.filter(F.col(f"customer_case.{child_path}"), lambda x: x.isNotNull())
    one_null_str = F.array(F.lit(None).cast("string"))
    base = objs.select(
        F.col("customer.persistentCustomerId").alias("pcid"),
        F.col("customer_case.customerCaseAgent.recordId").alias("case_sfdc_case_id"),
        F.explode(F.when(F.size(recips) > 0, recips).otherwise(one_null_str)).alias("recipient"),
        children.alias("children"),
    )
    known = _recipient_accounts(objs)
    resolved = base.join(known, base["recipient"] == known["known_acct"], "left").select(
        "pcid", "case_sfdc_case_id", F.col("known_acct").alias("sfdc_acct_id"), "children"
    )
    return resolved.select("*", F.explode_outer("children").alias(child_alias)).drop("children")


def curated_bookings(objs: DataFrame) -> DataFrame:
    """Curated bookings: one row per case object, recipient account and booking (12 columns)."""
    b = _case_children_with_recipients(objs, "booking", "b")
    flat = b.select("pcid", "sfdc_acct_id", "case_sfdc_case_id", *E.fields("b", E.BOOKING_FIELDS)).distinct()
    return flat.select(
        row_key("case_sfdc_case_id", "sfdc_pnr_id").alias("tbl_row_id"),
        "pcid",
        "sfdc_acct_id",
        "case_sfdc_case_id",
        "sfdc_pnr_id",
        "pnr_crtd_by_usr_id",
        "pnr_lst_mdfd_ts",
        blank("sfdc_pnr_nm"),
        "pnr_sfdc_case_id",
        blank("pnr_lst_mdfd_usr_id"),
        "pnr_rec_locr_id",
        blank("pnr_bkg_crtn_dt"),
    )


def curated_tickets(objs: DataFrame) -> DataFrame:
    """Curated tickets: one row per case object, recipient account and ticket (15 columns)."""
    t = _case_children_with_recipients(objs, "accountableDocument", "t")
    flat = t.select("pcid", "sfdc_acct_id", "case_sfdc_case_id", *E.fields("t", E.TICKET_FIELDS)).distinct()
    return flat.select(
        row_key("case_sfdc_case_id", "sfdc_tkt_id").alias("tbl_row_id"),
        "pcid",
        "sfdc_acct_id",
        "case_sfdc_case_id",
        "sfdc_tkt_id",
        "tkt_crtd_by_usr_id",
        "tkt_lst_mdfd_ts",
        blank("tkt_lst_mdfd_usr_id"),
        "tkt_sfdc_case_id",
        "tkt_doc_nb",
        blank("tkt_doc_iss_dt"),
        blank("fare_bas_cd"),
        "tkt_dsgtr_cd",
        "seat_id",
        blank("tkt_nm"),
    )


def curated_feedback(objs: DataFrame) -> DataFrame:
    """Curated feedback keyed by case id and feedback id: complaints x codes x legs (15 columns).

    Built row-locally from each complaint element, so the complaint's own
    attributes come along without a join.
    """
    c = E.explode_child(objs, "customerCaseComplaint", "c")
    codes = c.select("case_sfdc_case_id", "c", F.explode("c.complaintCodes").alias("complaintcodes"))
    legs = codes.select("*", F.explode("c.flightleg").alias("g")).where(F.col("g").isNotNull())
    return legs.select(
        row_key("case_sfdc_case_id", F.col("c.customerCaseAgent.recordId")).alias("tbl_row_id"),
        "case_sfdc_case_id",
        F.col("c.customerCaseAgent.recordId").alias("sfdc_case_fdbk_id"),
        *[F.col(f"c.{p}").alias(n) for n, p in E.COMPLAINT_FIELDS.items() if n != "sfdc_case_fdbk_id"],
        "complaintcodes",
        F.col("g.customerCaseAgent.recordId").alias("flt_leg_id"),
        F.col("g.flightleg.flightNum").alias("flight_num"),
        F.col("g.flightleg.scheduledOriginAirportCode").alias("orig_airport_cd"),
        F.col("g.flightleg.scheduledDestinationAirportCode").alias("dest_airport_cd"),
    ).distinct()


# ---------------------------------------------------------- published view


def event_id(award_id: Column | str, tag: str) -> Column:
    return row_key(F.lit(tag), award_id)


def published_row_key(pcid: Column | str, created: Column, award_id: Column | str, tag: str) -> Column:
    return row_key(pcid, created, F.lit(tag), award_id)


def published_detail(wide: DataFrame, tag: str = DEFAULT_SOURCE_TAG) -> DataFrame:
    """The wide view plus row key, event id, channel, aliases and loyalty attribution (100 columns)."""
    c = F.col
    links = [*J.BOOKING_COLUMNS, *J.TICKET_COLUMNS, "flightleg"]
    return wide.select(
        published_row_key("pcid", c("case_crtd_ts"), "sfdc_comp_typ_id", tag).alias("tbl_row_id"),
        c("pcid"),
        c("case_crtd_ts"),
        event_id("sfdc_comp_typ_id", tag).alias("comp_evt_id"),
        blank("comp_req_chnl_nm", CHANNEL),
        c("case_sfdc_usr_id").alias("agt_id"),
        c("case_sfdc_usr_id").alias("ppr_nb"),
        c("cust_nm").alias("cust_full_nm"),
        c("sfdc_acct_id"),
        c("frst_nm"),
        c("lst_nm"),
        c("mid_nm"),
        R.loyalty_carrier("comp_typ_ds", "loyaltymemberid", None).alias("comp_evt_loy_pgm_crr_cd"),
        R.loyalty_account("comp_typ_ds", "loyaltymemberid", None).alias("comp_evt_loy_pgm_acct_id"),
        c("acct_email_adr").alias("comp_evt_email_adr"),
        c("ph_nb").alias("comp_evt_ph_nb"),
        c("mlng_str_adr").alias("comp_evt_gphc_adr_ln_1_txt"),
        blank("comp_evt_gphc_adr_ln_2_txt"),
        *[c(x) for x in E.CUSTOMER_COLUMNS[3:]],
        c("loyaltymemberid"),
        c("carriercode"),
        *[c(x).alias("case_crtd_ts_2") if x == "case_crtd_ts" else c(x) for x in E.CASE_COLUMNS],
        *[c(x) for x in E.AWARD_COLUMNS],
        c("comp_stt_cd"),
        *[c(x) for x in links],
    )


def publish_layout(tag: str) -> list[Column]:
    """The 45 published columns; ``own_`` columns are what paying partners override."""
    c = F.col
    created = iso_timestamp("case_crtd_ts")
    amount = R.compensation_amount("comp_typ_ds", "comp_amt", digits(c("own_qty_nb")), "gift_bskt_val_txt")
    return [
        published_row_key("pcid", created, "sfdc_comp_typ_id", tag).alias("tbl_row_id"),
        c("pcid"),
        created.alias("comp_crtd_ts"),
        event_id("sfdc_comp_typ_id", tag).alias("comp_evt_id"),
        blank("comp_req_chnl_nm", CHANNEL),
        c("case_sfdc_usr_id").alias("agt_id"),
        c("case_sfdc_usr_id").alias("ppr_nb"),
        c("cust_nm").alias("cust_full_nm"),
        c("frst_nm").alias("cust_frst_nm"),
        c("mid_nm").alias("cust_mid_nm"),
        c("lst_nm").alias("cust_lst_nm"),
        R.loyalty_carrier("comp_typ_ds", "loyaltymemberid", "own_fb_nb").alias("comp_evt_loy_pgm_crr_cd"),
        R.loyalty_account("comp_typ_ds", "loyaltymemberid", "own_fb_nb").alias("comp_evt_loy_pgm_acct_id"),
        c("acct_email_adr").alias("comp_evt_email_adr"),
        c("ph_nb").alias("comp_evt_ph_nb"),
        c("mlng_str_adr").alias("comp_evt_gphc_adr_ln_1_txt"),
        blank("comp_evt_gphc_adr_ln_2_txt"),
        c("mlng_cty_nm").alias("comp_evt_cty_nm"),
        c("mlng_st_cd").alias("comp_evt_st_cd"),
        c("mlng_ctry_txt").alias("comp_evt_ctry_cd"),
        c("mlng_pstl_cd").alias("comp_evt_pstl_area_cd"),
        blank("vlry_invlt_ind"),
        blank("cmlt_rsn_txt"),
        R.reason_category("comp_rsn_txt").alias("comp_rsn_txt"),
        blank("prmo_nm"),
        blank("wavr_cd"),
        R.compensation_type("comp_typ_ds").alias("comp_typ_cd"),
        R.fulfilment_status("comp_typ_ds", "comp_stt_cd", "tkdc_nb", c("own_comp_stt_typ_cd")).alias("comp_stt_typ_cd"),
        R.status_timestamp(parse_utc("comp_typ_lst_mdfd_ts"), c("own_comp_stt_lts")).alias("comp_stt_lts"),
        amount.alias("comp_amt"),
        R.compensation_currency("comp_typ_ds", "curr_cd_txt", c("own_comp_curr_cd")).alias("comp_curr_cd"),
        R.compensation_miles("comp_typ_ds", "sm_val_nb").alias("comp_mi_ct"),
        c("case_nb").alias("chnl_case_nb"),
        R.voucher_number("comp_typ_ds", "uuid_txt").alias("emd_tkt_doc_nb"),
        R.transaction_reference("comp_typ_ds", F.coalesce("own_chk_nb", F.lit("")), "uuid_txt").alias("trns_rfrn_cd"),
        blank("comp_dlry_meth_typ_cd"),
        blank("comp_dlry_uts"),
        blank("opas_crr_cd"),
        blank("mkd_crr_cd"),
        c("pnr_rec_locr_id").alias("rec_locr_id"),
        blank("bkg_crtn_gts"),
        blank("ssr_ind"),
        blank("tkt_doc_nb"),
        blank("tkt_doc_iss_dt"),
        blank("comp_flt_legs"),
    ]


def publish_compensation_events(j3: DataFrame, bookings: DataFrame, overrides: DataFrame | None = None, tag: str = DEFAULT_SOURCE_TAG) -> DataFrame:
    """Distinct compensation events (45 columns), one per case, award value, recipient and booking.

    ``overrides`` are paying partners' messages about the awards; their newest word on status, its time,
    currency, quantity, check number and miles account wins over the case files.

    Built from the recipient stage plus only the booking locator, never from
    the full wide product: a left join never removes a left row, so this
    equals the same projection of the wide view.
    """
    locators = bookings.select("case_sfdc_case_id", "pnr_rec_locr_id").distinct()
    j = j3.join(locators, "case_sfdc_case_id", "left")
    if overrides is None:
        j = j.select("*", *(F.lit(None).cast("timestamp" if f == "comp_stt_lts" else "string").alias(f"own_{f}") for f in OVERRIDES))
    else:
        j = j.join(newest_overrides(overrides), "sfdc_comp_typ_id", "left")
    return j.select(*publish_layout(tag)).distinct()


def case_compensation_events(objs: DataFrame) -> DataFrame:
    """Cases with their award values and the type, status, amount and currency rules."""
    values = E.award_values(objs).select(
        "case_sfdc_case_id",
        "case_nb",
        F.col("a.customerCaseAgent.recordId").alias("sfdc_comp_typ_id"),
        F.col("a.compensationRecordTypeCode").alias("comp_typ_ds"),
        F.col("a.statusCode").alias("comp_stt_cd"),
        F.col("a.documentNum").alias("tkdc_nb"),
        F.col("a.giftBasketMessageText").alias("gift_txt"),
        F.col("v.compensationAmt.currencyAmt").alias("raw_amt"),
        F.col("v.compensationAmt.currencyCode").alias("raw_curr"),
    ).distinct()
    keys = objs.select(*E.case_key_columns()).distinct()
    j = keys.join(values, ["case_sfdc_case_id", "case_nb"], "left")
    return j.select(
        "case_sfdc_case_id",
        "case_nb",
        "sfdc_comp_typ_id",
        "comp_typ_ds",
        "comp_stt_cd",
        "raw_amt",
        "raw_curr",
        R.compensation_type("comp_typ_ds").alias("comp_typ_cd"),
        R.fulfilment_status("comp_typ_ds", "comp_stt_cd", "tkdc_nb").alias("comp_stt_typ_cd"),
        R.compensation_amount("comp_typ_ds", "raw_amt", None, "gift_txt").alias("comp_amt"),
        R.compensation_currency("comp_typ_ds", "raw_curr").alias("comp_curr_cd"),
    ).distinct()


def published_row_keys(objs: DataFrame, tag: str = DEFAULT_SOURCE_TAG) -> DataFrame:
    a = E.awards(
        objs,
        [F.col("customer.persistentCustomerId").alias("pcid"), F.col("customer_case.caseCreatedDate").alias("created")],
    )
    return a.select(
        "pcid",
        "case_sfdc_case_id",
        F.col("a.customerCaseAgent.recordId").alias("sfdc_comp_typ_id"),
        event_id(F.col("a.customerCaseAgent.recordId"), tag).alias("comp_evt_id"),
        published_row_key("pcid", iso_timestamp("created"), F.col("a.customerCaseAgent.recordId"), tag).alias("tbl_row_id"),
    ).distinct()


def case_created_iso(objs: DataFrame) -> DataFrame:
    return (
        objs.select(
            F.col("customer_case.customerCaseAgent.recordId").alias("case_sfdc_case_id"),
            F.col("customer_case.caseCreatedDate").alias("case_crtd_txt"),
        )
        .distinct()
        .select("case_sfdc_case_id", "case_crtd_txt", iso_timestamp("case_crtd_txt").alias("comp_crtd_ts"))
    )


def loyalty_attribution(objs: DataFrame) -> DataFrame:
    """Loyalty carrier and account for each award from its case owner's first membership."""
    members = F.filter(F.col("customer.loyaltyMembers"), lambda m: m.isNotNull())
    a = E.awards(objs, [F.get(members, 0)["loyaltyMemberId"].alias("member_id")])
    return a.select(
        F.col("a.customerCaseAgent.recordId").alias("sfdc_comp_typ_id"),
        F.col("a.compensationRecordTypeCode").alias("comp_typ_ds"),
        "member_id",
    ).distinct().select(
        "sfdc_comp_typ_id",
        "comp_typ_ds",
        "member_id",
        R.loyalty_carrier("comp_typ_ds", "member_id", None).alias("carrier_cd"),
        R.loyalty_account("comp_typ_ds", "member_id", None).alias("loyalty_acct_id"),
    )
