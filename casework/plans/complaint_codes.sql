WITH c AS (
  SELECT cc->>'$.customerCaseAgent.recordId' AS case_sfdc_case_id,
         unnest(json_extract(cc, '$.customerCaseComplaint[*]')) AS c
  FROM {{objs}} o
), k AS (
  SELECT case_sfdc_case_id, c->>'$.customerCaseAgent.recordId' AS sfdc_case_fdbk_id,
         unnest(json_extract(c, '$.complaintCodes[*]')) AS code
  FROM c WHERE json_type(c) <> 'NULL'
)
SELECT DISTINCT case_sfdc_case_id, sfdc_case_fdbk_id, code->>'$' AS complaintcodes FROM k
