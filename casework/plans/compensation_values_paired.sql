WITH a AS (
  SELECT cc->>'$.customerCaseAgent.recordId' AS case_sfdc_case_id, cc->>'$.caseNum' AS case_nb,
         unnest(json_extract(cc, '$.customerCaseCompensation[*]')) AS a
  FROM {{objs}} o
), v AS (
  SELECT *, unnest(json_extract(a, '$.compensationValue[*]')) AS v FROM a WHERE json_type(a) <> 'NULL'
)
SELECT DISTINCT
  case_sfdc_case_id, case_nb,
  a->>'$.customerCaseAgent.recordId' AS sfdc_comp_typ_id,
  a->>'$.compensationRecordTypeCode' AS comp_typ_ds,
  a->>'$.statusCode' AS comp_stt_cd,
  CAST(v->>'$.compensationAmt.currencyAmt' AS DECIMAL(18,2)) AS comp_amt,
  v->>'$.compensationAmt.currencyCode' AS curr_cd_txt,
  CAST(v->>'$.compensationMilesCnt' AS BIGINT) AS sm_val_nb
FROM v
