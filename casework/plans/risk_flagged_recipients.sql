WITH ob AS (SELECT * FROM {{objs}} o),
fl AS (
  SELECT cu->>'$.customerAgent.recordId' AS acct, 'fraud' AS flag FROM ob WHERE lower(trim(cu->>'$.fraud')) IN ('true', 'y')
  UNION SELECT cu->>'$.customerAgent.recordId', 'noFly' FROM ob WHERE lower(trim(cu->>'$.noFly')) IN ('true', 'y')
  UNION SELECT cu->>'$.customerAgent.recordId', 'excessiveCompensation' FROM ob WHERE lower(trim(cu->>'$.excessiveCompensation')) IN ('true', 'y')
), acc AS (
  SELECT acct, list_sort(list(DISTINCT flag)) AS flags FROM fl WHERE acct IS NOT NULL GROUP BY acct
), a AS (
  SELECT cc->>'$.customerCaseAgent.recordId' AS case_id, unnest(json_extract(cc, '$.customerCaseCompensation[*]')) AS a FROM ob
), aw AS (
  SELECT a->>'$.customerCaseAgent.recordId' AS sfdc_comp_typ_id, a->>'$.compensationCustomerId' AS comp_typ_acct_nb, case_id
  FROM a WHERE json_type(a) <> 'NULL'
)
SELECT aw.sfdc_comp_typ_id, aw.comp_typ_acct_nb, min(aw.case_id) AS case_sfdc_case_id, any_value(acc.flags) AS flags
FROM aw JOIN acc ON aw.comp_typ_acct_nb = acc.acct
GROUP BY aw.sfdc_comp_typ_id, aw.comp_typ_acct_nb
