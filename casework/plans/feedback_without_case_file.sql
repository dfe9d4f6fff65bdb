WITH known AS (
  SELECT DISTINCT cc->>'$.customerCaseAgent.recordId' AS case_id FROM {{objs}} o
  WHERE cc->>'$.customerCaseAgent.recordId' IS NOT NULL
)
SELECT sfdc_case_id, count(DISTINCT sfdc_case_fdbk_id) AS feedback_count, count(*) AS leg_rows,
       min(fdbk_crtd_ts) AS first_fdbk_ts
FROM feedback_history
WHERE sfdc_case_id IS NOT NULL AND sfdc_case_id NOT IN (SELECT case_id FROM known)
GROUP BY sfdc_case_id
