WITH a AS (
  SELECT cc->>'$.customerCaseAgent.recordId' AS case_sfdc_case_id, cc->>'$.caseNum' AS case_nb,
         unnest(json_extract(cc, '$.customerCaseCompensation[*]')) AS a
  FROM {{objs}} o
), l AS (
  SELECT case_sfdc_case_id, case_nb, a->>'$.customerCaseAgent.recordId' AS sfdc_comp_typ_id,
         list_transform(json_extract(a, '$.compensationValue[*]'), lambda v: CAST(v->>'$.compensationAmt.currencyAmt' AS DECIMAL(18,2))) AS amts,
         list_transform(json_extract(a, '$.compensationValue[*]'), lambda v: v->>'$.compensationAmt.currencyCode') AS currs,
         list_transform(json_extract(a, '$.compensationValue[*]'), lambda v: CAST(v->>'$.compensationMilesCnt' AS BIGINT)) AS miles
  FROM a WHERE json_type(a) <> 'NULL'
), x AS (SELECT *, unnest(amts) AS comp_amt FROM l),
y AS (SELECT *, unnest(currs) AS curr_cd_txt FROM x),
z AS (SELECT *, unnest(miles) AS sm_val_nb FROM y)
SELECT DISTINCT case_sfdc_case_id, case_nb, sfdc_comp_typ_id, comp_amt, curr_cd_txt, sm_val_nb FROM z
