WITH c AS (
  SELECT DISTINCT cc->>'$.customerCaseAgent.recordId' AS case_sfdc_case_id, cc->>'$.caseCreatedDate' AS case_crtd_txt
  FROM {{objs}} o
)
SELECT case_sfdc_case_id, case_crtd_txt,
       strftime({{utc:case_crtd_txt}}, '%Y-%m-%dT%H:%M:%S.%gZ') AS comp_crtd_ts
FROM c
