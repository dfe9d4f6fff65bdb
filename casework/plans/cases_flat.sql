SELECT DISTINCT
  cu->>'$.persistentCustomerId' AS pcid,
  cu->>'$.customerAgent.recordId' AS sfdc_acct_id,
  cc->>'$.customerCaseAgent.recordId' AS case_sfdc_case_id,
  cc->>'$.customerCaseAgent.createdbyUserId' AS case_sfdc_usr_id,
  cc->>'$.caseNum' AS case_nb,
  cc->>'$.caseOriginDesc' AS case_orig_src_nm,
  cc->>'$.caseClosedUtcTs' AS case_clsd_ts,
  cc->>'$.caseCreatedDate' AS case_crtd_ts,
  cc->>'$.caseStatusCode' AS case_stt_nm,
  cc->>'$.caseTypeDesc' AS case_typ_nm,
  cc->>'$.accountNum' AS accountnum,
  CAST(cc->>'$.baggageClaimAmt' AS DECIMAL(18,2)) AS clm_amt,
  cc->>'$.inboundLanguageCode' AS ib_lang_cd
FROM {{objs}} o
