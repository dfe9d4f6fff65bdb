WITH ob AS (SELECT * FROM {{objs}} o),
cases AS (
  SELECT DISTINCT cu->>'$.persistentCustomerId' AS pcid, cu->>'$.customerAgent.recordId' AS sfdc_acct_id,
         cc->>'$.customerCaseAgent.recordId' AS case_sfdc_case_id,
         cc->>'$.caseNum' AS case_nb,
         cc->>'$.caseOriginDesc' AS case_orig_src_nm,
         cc->>'$.customerCaseRecordTypeCode' AS case_rec_typ_id,
         cc->>'$.caseClosedUtcTs' AS case_clsd_ts,
         cc->>'$.caseCreatedDate' AS case_crtd_ts,
         cc->>'$.caseComplaintDesc' AS case_orgl_ds_txt,
         cc->>'$.caseStatusCode' AS case_stt_nm,
         cc->>'$.subjectDesc' AS case_srt_ds_txt,
         cc->>'$.caseTypeDesc' AS case_typ_nm,
         cc->>'$.customerCaseAgent.createdbyUserId' AS case_sfdc_usr_id,
         cc->>'$.baggageDOTDisabilityCode' AS dot_dsbly_rsn_txt,
         cc->>'$.caseSummaryText' AS case_shrt_ds_txt,
         CAST(cc->>'$.baggageClaimAmt' AS DECIMAL(18,2)) AS clm_amt,
         cc->>'$.deniedBagClaimReasonText' AS dnd_bag_clm_rsn_ds,
         cc->>'$.baggageDisabilityItemText' AS baggagedisabilityitemtext,
         cc->>'$.psrExcludedReasonText' AS excld_rsn_txt,
         CAST(cc->>'$.baggageExclusionAmt' AS DECIMAL(18,2)) AS excn_amt,
         cc->>'$.baggageExclusionReasonText' AS excn_rsn_txt,
         cc->>'$.inboundLanguageCode' AS ib_lang_cd,
         cc->>'$.initialReceivedDate' AS init_case_rcvd_dt
  FROM ob
),
a AS (
  SELECT cc->>'$.customerCaseAgent.recordId' AS case_sfdc_case_id, cc->>'$.caseNum' AS case_nb,
         unnest(json_extract(cc, '$.customerCaseCompensation[*]')) AS a
  FROM ob
),
v AS (SELECT *, unnest(json_extract(a, '$.compensationValue[*]')) AS v FROM a WHERE json_type(a) <> 'NULL'),
vals AS (
  SELECT DISTINCT case_sfdc_case_id AS v_case, case_nb AS v_nb,
         a->>'$.customerCaseAgent.recordId' AS sfdc_comp_typ_id,
         a->>'$.customerCaseAgent.createdbyUserId' AS comp_typ_crtd_by_usr_id,
         a->>'$.customerCaseAgent.recordLastUpdatedUtcTs' AS comp_crtd_ts,
         a->>'$.customerCaseAgent.recordLastUpdatedUtcTs' AS comp_typ_lst_mdfd_ts,
         a->>'$.compensationCustomerId' AS comp_typ_acct_nb,
         a->>'$.compensationCaseId' AS comp_typ_assd_sfdc_case_id,
         a->>'$.compensationUuidNum' AS uuid_txt,
         a->>'$.compensationRecordTypeCode' AS comp_typ_ds,
         a->>'$.compensationReasonText' AS comp_rsn_txt,
         CAST(v->>'$.compensationAmt.currencyAmt' AS DECIMAL(18,2)) AS comp_amt,
         v->>'$.compensationAmt.currencyCode' AS curr_cd_txt,
         CAST(v->>'$.compensationMilesCnt' AS BIGINT) AS sm_val_nb,
         a->>'$.giftBasketMessageText' AS gift_bskt_val_txt,
         a->>'$.refundReasonText' AS rfnd_rsn_txt,
         a->>'$.documentNum' AS tkdc_nb,
         a->>'$.issuingBankName' AS bnk_nm,
         a->>'$.bankAdr' AS bnk_adr,
         a->>'$.bankPhoneNum' AS bnk_ph_nb,
         a->>'$.bankCode' AS bnk_brch_nb,
         a->>'$.branchName' AS branchname,
         a->>'$.branchCode' AS branchcode,
         a->>'$.customerName' AS cust_nm,
         a->>'$.statusCode' AS comp_stt_cd
  FROM v
),
j2 AS (
  SELECT * FROM cases LEFT JOIN vals ON cases.case_sfdc_case_id = vals.v_case AND cases.case_nb = vals.v_nb
),
custs AS (
  SELECT DISTINCT cu->>'$.persistentCustomerId' AS c_pcid, cu->>'$.customerAgent.recordId' AS r_acct,
         cu->>'$.customerName.firstName' AS frst_nm,
         cu->>'$.customerName.lastName' AS lst_nm,
         cu->>'$.customerName.middleName' AS mid_nm,
         cu->>'$.customerName.nameSuffixCode' AS acct_sfx_cd,
         cu->>'$.birthDate' AS brth_dt,
         cu->>'$.primaryEmailAdr' AS acct_email_adr,
         cu->>'$.workEmailAdr' AS wrk_email_adr,
         cu->>'$.otherEmailAdr' AS othr_email_adr,
         cu->>'$.mailingAdr.addressLine1Text' AS mlng_str_adr,
         cu->>'$.mailingAdr.cityLocalityName' AS mlng_cty_nm,
         cu->>'$.mailingAdr.districtTownName' AS mlng_st_cd,
         cu->>'$.mailingAdr.countryCode' AS mlng_ctry_txt,
         cu->>'$.mailingAdr.postalCode' AS mlng_pstl_cd,
         cu->>'$.mobileNum' AS mobl_ph_nb,
         cu->>'$.otherAdr.addressLine1Text' AS othr_str_adr,
         cu->>'$.otherAdr.cityLocalityName' AS othr_cty_nm,
         cu->>'$.otherAdr.districtTownName' AS oth_st_cd,
         cu->>'$.otherAdr.countryCode' AS othr_ctry_txt,
         cu->>'$.otherAdr.postalCode' AS othr_pstl_cd,
         cu->>'$.otherPhoneNum' AS othr_ph_nb,
         cu->>'$.primaryPhoneNum' AS ph_nb,
         cu->>'$.contactedDot' AS ctcd_dot_ind,
         cu->>'$.excessiveCompensation' AS excsv_comp_ind,
         cu->>'$.fraud' AS frd_ind,
         cu->>'$.noFly' AS no_fly_ind,
         cu->>'$.threatenedDot' AS dot_thrt_ind,
         cu->>'$.warningLetter' AS wrng_lttr_ind
  FROM ob
),
m AS (SELECT cu->>'$.persistentCustomerId' AS pcid, unnest(json_extract(cu, '$.loyaltyMembers[*]')) AS e FROM ob),
mem AS (
  SELECT DISTINCT pcid AS m_pcid, e->>'$.loyaltyMemberId' AS m_id, e->>'$.carrierCode' AS m_cc
  FROM m WHERE pcid IS NOT NULL AND json_type(e) <> 'NULL'
),
recips AS (
  SELECT DISTINCT r_acct, frst_nm, lst_nm, mid_nm, acct_sfx_cd, brth_dt, acct_email_adr, wrk_email_adr, othr_email_adr, mlng_str_adr, mlng_cty_nm, mlng_st_cd, mlng_ctry_txt, mlng_pstl_cd, mobl_ph_nb, othr_str_adr, othr_cty_nm, oth_st_cd, othr_ctry_txt, othr_pstl_cd, othr_ph_nb, ph_nb, ctcd_dot_ind, excsv_comp_ind, frd_ind, no_fly_ind, dot_thrt_ind, wrng_lttr_ind,
         coalesce(m_id, '') AS loyaltymemberid, coalesce(m_cc, '') AS carriercode
  FROM custs LEFT JOIN mem ON custs.c_pcid = mem.m_pcid
),
j3 AS (
  SELECT j2.pcid, recips.r_acct AS sfdc_acct_id, recips.frst_nm, recips.lst_nm, recips.mid_nm, recips.acct_sfx_cd, recips.brth_dt, recips.acct_email_adr, recips.wrk_email_adr, recips.othr_email_adr, recips.mlng_str_adr, recips.mlng_cty_nm, recips.mlng_st_cd, recips.mlng_ctry_txt, recips.mlng_pstl_cd, recips.mobl_ph_nb, recips.othr_str_adr, recips.othr_cty_nm, recips.oth_st_cd, recips.othr_ctry_txt, recips.othr_pstl_cd, recips.othr_ph_nb, recips.ph_nb, recips.ctcd_dot_ind, recips.excsv_comp_ind, recips.frd_ind, recips.no_fly_ind, recips.dot_thrt_ind, recips.wrng_lttr_ind,
         recips.loyaltymemberid, recips.carriercode,
         j2.case_sfdc_case_id, j2.case_nb, j2.case_orig_src_nm, j2.case_rec_typ_id, j2.case_clsd_ts, j2.case_crtd_ts, j2.case_orgl_ds_txt, j2.case_stt_nm, j2.case_srt_ds_txt, j2.case_typ_nm, j2.case_sfdc_usr_id, j2.dot_dsbly_rsn_txt, j2.case_shrt_ds_txt, j2.clm_amt, j2.dnd_bag_clm_rsn_ds, j2.baggagedisabilityitemtext, j2.excld_rsn_txt, j2.excn_amt, j2.excn_rsn_txt, j2.ib_lang_cd, j2.init_case_rcvd_dt,
         j2.sfdc_comp_typ_id, j2.comp_typ_crtd_by_usr_id, j2.comp_crtd_ts, j2.comp_typ_lst_mdfd_ts, j2.comp_typ_acct_nb, j2.comp_typ_assd_sfdc_case_id, j2.uuid_txt, j2.comp_typ_ds, j2.comp_rsn_txt, j2.comp_amt, j2.curr_cd_txt, j2.sm_val_nb, j2.gift_bskt_val_txt, j2.rfnd_rsn_txt, j2.tkdc_nb, j2.bnk_nm, j2.bnk_adr, j2.bnk_ph_nb, j2.bnk_brch_nb, j2.branchname, j2.branchcode, j2.cust_nm, j2.comp_stt_cd
  FROM j2 LEFT JOIN recips ON j2.comp_typ_acct_nb = recips.r_acct
),
bk AS (SELECT cc->>'$.customerCaseAgent.recordId' AS b_case, unnest(json_extract(cc, '$.booking[*]')) AS b FROM ob),
books AS (
  SELECT DISTINCT b_case,
         b->>'$.customerCaseAgent.recordId' AS sfdc_pnr_id,
         b->>'$.customerCaseAgent.createdbyUserId' AS pnr_crtd_by_usr_id,
         b->>'$.customerCaseAgent.recordLastUpdatedUtcTs' AS pnr_lst_mdfd_ts,
         b->>'$.bookingCaseId' AS pnr_sfdc_case_id,
         b->>'$.recordLocatorId' AS pnr_rec_locr_id
  FROM bk WHERE json_type(b) <> 'NULL'
),
locators AS (SELECT DISTINCT b_case, pnr_rec_locr_id FROM books),
own AS (
  SELECT sfdc_comp_typ_id AS o_id,
         arg_max(comp_stt_typ_cd, override_id) FILTER (WHERE comp_stt_typ_cd IS NOT NULL) AS own_stt,
         arg_max(comp_stt_lts, override_id) FILTER (WHERE comp_stt_lts IS NOT NULL) AS own_lts,
         arg_max(comp_curr_cd, override_id) FILTER (WHERE comp_curr_cd IS NOT NULL) AS own_curr,
         trim(arg_max(qty_nb, override_id) FILTER (WHERE qty_nb IS NOT NULL)) AS own_qty,
         arg_max(chk_nb, override_id) FILTER (WHERE chk_nb IS NOT NULL) AS own_chk,
         arg_max(fb_nb, override_id) FILTER (WHERE fb_nb IS NOT NULL) AS own_fb
  FROM case_award_overrides GROUP BY sfdc_comp_typ_id
)
SELECT DISTINCT
  j3.pcid || '|' || strftime({{utc:j3.case_crtd_ts}}, '%Y-%m-%dT%H:%M:%S.%gZ') || '|' || 'CARE' || '|' || sfdc_comp_typ_id AS tbl_row_id,
  j3.pcid,
  strftime({{utc:j3.case_crtd_ts}}, '%Y-%m-%dT%H:%M:%S.%gZ') AS comp_crtd_ts,
  'CARE' || '|' || sfdc_comp_typ_id AS comp_evt_id,
  'Care' AS comp_req_chnl_nm,
  case_sfdc_usr_id AS agt_id,
  case_sfdc_usr_id AS ppr_nb,
  cust_nm AS cust_full_nm,
  frst_nm AS cust_frst_nm,
  mid_nm AS cust_mid_nm,
  lst_nm AS cust_lst_nm,
  CASE WHEN trim(comp_typ_ds) = 'SkyMiles' AND trim(loyaltymemberid) IS NOT NULL AND trim(loyaltymemberid) <> 'null' THEN 'DL'
       WHEN trim(comp_typ_ds) = 'Flying Blue Miles' AND trim(own_fb) <> 'null' THEN 'AF' ELSE '' END AS comp_evt_loy_pgm_crr_cd,
  CASE WHEN trim(comp_typ_ds) = 'SkyMiles' THEN loyaltymemberid WHEN trim(comp_typ_ds) = 'Flying Blue Miles' THEN own_fb ELSE '' END AS comp_evt_loy_pgm_acct_id,
  acct_email_adr AS comp_evt_email_adr,
  ph_nb AS comp_evt_ph_nb,
  mlng_str_adr AS comp_evt_gphc_adr_ln_1_txt,
  '' AS comp_evt_gphc_adr_ln_2_txt,
  mlng_cty_nm AS comp_evt_cty_nm,
  mlng_st_cd AS comp_evt_st_cd,
  mlng_ctry_txt AS comp_evt_ctry_cd,
  mlng_pstl_cd AS comp_evt_pstl_area_cd,
  '' AS vlry_invlt_ind,
  '' AS cmlt_rsn_txt,
  CASE
      WHEN comp_rsn_txt IN ('Goodwill Gesture', 'Customer Inconvenience', 'Fulfillment', 'FPOC Res', 'FPOC ACS') THEN 'Goodwill Gesture'
      WHEN comp_rsn_txt = 'Customer Changes Seat' THEN 'Seat Issue'
      WHEN comp_rsn_txt IN ('Meal Shortage', 'Lack of Special Meal') THEN 'Meal Service Issue'
      WHEN comp_rsn_txt = 'Medical' THEN 'Medical Assist'
      WHEN comp_rsn_txt = ' IFE issues < 20' THEN 'IFE Issue'
      WHEN comp_rsn_txt = ' EU' THEN 'EU Regulation'
      WHEN comp_rsn_txt = 'Israel ASL' THEN 'Israel Regulation'
      WHEN comp_rsn_txt = 'Reimbursement' THEN 'Out of Pocket Expenses'
      WHEN comp_rsn_txt = 'Employee Issue' THEN 'Employee Behavior'
      WHEN comp_rsn_txt = 'ANAC Directive 141' THEN 'Brazil Regulation'
      WHEN comp_rsn_txt = 'Chile Passenger Protection' THEN 'Chile Regulation'
      WHEN comp_rsn_txt = 'Care & Assistance Chile' THEN 'Care and Assistance Chile'
      WHEN comp_rsn_txt = 'Care & Assistance EU' THEN 'Care and Assistance EU'
      WHEN comp_rsn_txt = 'Care & Assistance Israel' THEN 'Care and Assistance Israel'
      ELSE 'Goodwill Gesture' END AS comp_rsn_txt,
  '' AS prmo_nm,
  '' AS wavr_cd,
  CASE
      WHEN comp_typ_ds = 'ECV' THEN 'TCV'
      WHEN comp_typ_ds IN ('Cash', 'Check', 'International Payments') THEN 'Monetary'
      WHEN comp_typ_ds IN ('Delta Choices', 'Gift Card') THEN 'Gift Card'
      WHEN comp_typ_ds = 'Inflight Coupons' THEN 'Drink Coupons'
      WHEN comp_typ_ds = 'Transportation Voucher' THEN 'Ground Transportation'
      WHEN comp_typ_ds = 'Food Voucher' THEN 'Meal Voucher'
      WHEN comp_typ_ds = 'Refunds' THEN 'Refund'
      WHEN comp_typ_ds = 'Gift Baskets' THEN 'Gift Basket'
      WHEN comp_typ_ds = 'SkyMiles' THEN 'Sky Miles'
      ELSE comp_typ_ds END AS comp_typ_cd,
  CASE
      WHEN own_stt IS NOT NULL THEN own_stt
      WHEN comp_stt_cd = 'Completed' AND ((comp_typ_ds = 'Check' AND tkdc_nb IS NOT NULL) OR comp_typ_ds IN ('Gift Basket', 'Inflight Coupons', 'Sky Club Pass')) THEN 'FULFILLED'
      WHEN comp_stt_cd = 'Failed' AND comp_typ_ds IN ('Wire Transfer', 'Gift Basket', 'Refunds', 'Check', 'Inflight Coupons', 'Sky Club Pass') THEN 'REJECTED'
      WHEN comp_stt_cd = 'Void' AND comp_typ_ds IN ('Wire Transfer', 'Refunds', 'Check') THEN 'VOIDED'
      ELSE 'REQUESTED' END AS comp_stt_typ_cd,
  coalesce(own_lts, timezone('UTC', {{utc:comp_typ_lst_mdfd_ts}})) AS comp_stt_lts,
  CASE
      WHEN comp_typ_ds IN ('Inflight Coupons', 'Sky Club Pass')
        THEN CASE WHEN regexp_full_match(own_qty, '[0-9]+') THEN CAST(own_qty AS DECIMAL(18,2)) ELSE 0 END * CASE comp_typ_ds WHEN 'Sky Club Pass' THEN 50 ELSE 10 END
      WHEN comp_typ_ds = 'Gift Basket' THEN TRY_CAST(trim(gift_bskt_val_txt) AS DECIMAL(18,2))
      ELSE comp_amt END AS comp_amt,
  CASE
      WHEN own_curr IS NOT NULL THEN own_curr
      WHEN comp_typ_ds IN ('Gift Basket', 'Delta Choices', 'Gift Card') THEN ''
      WHEN comp_typ_ds = 'International Payment' THEN 'USD'
      ELSE curr_cd_txt END AS comp_curr_cd,
  CASE WHEN trim(comp_typ_ds) = 'SkyMiles' OR comp_typ_ds = 'Flying Blue Miles' THEN sm_val_nb END AS comp_mi_ct,
  case_nb AS chnl_case_nb,
  CASE WHEN comp_typ_ds = 'ECV' THEN uuid_txt ELSE '' END AS emd_tkt_doc_nb,
  CASE WHEN comp_typ_ds = 'Check' THEN coalesce(own_chk, '') WHEN comp_typ_ds = 'Delta Choices' THEN uuid_txt END AS trns_rfrn_cd,
  '' AS comp_dlry_meth_typ_cd,
  '' AS comp_dlry_uts,
  '' AS opas_crr_cd,
  '' AS mkd_crr_cd,
  pnr_rec_locr_id AS rec_locr_id,
  '' AS bkg_crtn_gts,
  '' AS ssr_ind,
  '' AS tkt_doc_nb,
  '' AS tkt_doc_iss_dt,
  '' AS comp_flt_legs
FROM j3 LEFT JOIN locators ON j3.case_sfdc_case_id = locators.b_case LEFT JOIN own ON j3.sfdc_comp_typ_id = own.o_id
