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
)
SELECT DISTINCT
  j3.case_sfdc_case_id || '|' || sfdc_comp_typ_id AS tbl_row_id,
  j3.pcid,
  j3.sfdc_acct_id,
  j3.case_sfdc_case_id,
  frst_nm,
  lst_nm,
  mid_nm,
  acct_sfx_cd,
  brth_dt,
  acct_email_adr,
  wrk_email_adr,
  othr_email_adr,
  mlng_str_adr,
  mlng_cty_nm,
  mlng_st_cd,
  mlng_ctry_txt,
  mlng_pstl_cd,
  mobl_ph_nb,
  othr_str_adr,
  othr_cty_nm,
  oth_st_cd,
  othr_ctry_txt,
  othr_pstl_cd,
  othr_ph_nb,
  ph_nb,
  ctcd_dot_ind,
  excsv_comp_ind,
  frd_ind,
  no_fly_ind,
  dot_thrt_ind,
  wrng_lttr_ind,
  loyaltymemberid AS sm_loy_pgm_acct_id,
  '' AS fb_nb,
  '' AS oa_loy_pgm_nm,
  '' AS oa_loy_pgm_id,
  j3.case_sfdc_case_id AS case_sfdc_case_id_2,
  case_nb,
  case_orig_src_nm,
  case_rec_typ_id,
  case_typ_nm,
  case_sfdc_usr_id,
  case_clsd_ts,
  case_crtd_ts,
  case_orgl_ds_txt,
  case_stt_nm,
  case_shrt_ds_txt,
  clm_amt,
  dnd_bag_clm_rsn_ds,
  '' AS dot_dsbly_rsn_txt,
  excld_rsn_txt,
  excn_amt,
  excn_rsn_txt,
  '' AS fstk_al_cd_nb,
  ib_lang_cd,
  init_case_rcvd_dt,
  ' ' AS baggage_ind,
  sfdc_comp_typ_id,
  comp_typ_crtd_by_usr_id,
  comp_crtd_ts,
  comp_typ_lst_mdfd_ts,
  ' ' AS comp_typ_lst_mdfd_usr_id,
  comp_typ_acct_nb,
  comp_typ_assd_sfdc_case_id,
  uuid_txt,
  '' AS comp_typ_rec_typ_id,
  comp_typ_ds,
  comp_rsn_txt,
  comp_amt,
  comp_amt AS chk_amt,
  comp_amt AS etcv_amt,
  comp_amt AS dl_chc_amt,
  sm_val_nb,
  sm_val_nb AS fb_mls_ct,
  '' AS qty_nb,
  gift_bskt_val_txt,
  '' AS gift_bskt_curr_cd,
  '' AS tot_ecv_amt,
  '' AS chk_nb,
  curr_cd_txt,
  '' AS gift_bskt_msg_txt,
  rfnd_rsn_txt,
  bnk_nm,
  bnk_adr,
  bnk_ph_nb,
  bnk_brch_nb,
  '' AS nm_on_acct_txt,
  '' AS exctn_dt,
  comp_stt_cd,
  comp_crtd_ts AS stt_updt_ts,
  cust_nm,
  tkdc_nb,
  '' AS void_apvd_ind,
  '' AS void_rsn_txt,
  '' AS str_adr,
  '' AS sfdc_case_ctac_id,
  '' AS rlnshp_usr_creation_id,
  '' AS rlnshp_created_ts,
  '' AS obj_dld_ind,
  '' AS lst_atvy_dt,
  '' AS rlnshp_modified_user_id,
  '' AS rlnshp_modified_ts,
  '' AS rlnshp_lst_rfrnd_ts,
  '' AS rlnshp_lst_vwd_ts,
  '' AS case_ctac_rshp_typ_cd,
  'PRI' AS relationship_name,
  '' AS rlnshp_sys_mdfcn_ts,
  '' AS case_ctac_rep_ind,
  '' AS rlnshp_rec_ld_gts,
  comp_typ_crtd_by_usr_id AS ppr_nb,
  '' AS gift_bskt_cur_cd,
  '' AS dl_chc_curr_txt
FROM j3
