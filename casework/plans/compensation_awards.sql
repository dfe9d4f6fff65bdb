WITH a AS (
  SELECT cc->>'$.customerCaseAgent.recordId' AS case_sfdc_case_id, cc->>'$.caseNum' AS case_nb,
         unnest(json_extract(cc, '$.customerCaseCompensation[*]')) AS a
  FROM {{objs}} o
)
SELECT DISTINCT
  case_sfdc_case_id, case_nb,
  a->>'$.customerCaseAgent.recordId' AS sfdc_comp_typ_id,
  a->>'$.customerCaseAgent.recordLastUpdatedUtcTs' AS comp_typ_lst_mdfd_ts,
  a->>'$.compensationCustomerId' AS comp_typ_acct_nb,
  a->>'$.compensationRecordTypeCode' AS comp_typ_ds,
  a->>'$.compensationReasonText' AS comp_rsn_txt,
  a->>'$.statusCode' AS comp_stt_cd,
  a->>'$.documentNum' AS tkdc_nb,
  a->>'$.compensationUuidNum' AS uuid_txt,
  CASE WHEN json_type(a->'$.compensationValue') = 'ARRAY' THEN
    list_transform(json_extract(a, '$.compensationValue[*]'), lambda v: CAST(v->>'$.compensationAmt.currencyAmt' AS DECIMAL(18,2))) END
    AS comp_amt_arr,
  CASE WHEN json_type(a->'$.compensationValue') = 'ARRAY' THEN
    list_transform(json_extract(a, '$.compensationValue[*]'), lambda v: v->>'$.compensationAmt.currencyCode') END
    AS curr_cd_txt_arr,
  CASE WHEN json_type(a->'$.compensationValue') = 'ARRAY' THEN
    list_transform(json_extract(a, '$.compensationValue[*]'), lambda v: CAST(v->>'$.compensationMilesCnt' AS BIGINT)) END
    AS sm_val_nb_arr
FROM a
WHERE json_type(a) <> 'NULL'
