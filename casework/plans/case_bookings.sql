WITH b AS (
  SELECT cc->>'$.customerCaseAgent.recordId' AS case_sfdc_case_id, cc->>'$.caseNum' AS case_nb,
         unnest(json_extract(cc, '$.booking[*]')) AS b
  FROM {{objs}} o
)
SELECT DISTINCT case_sfdc_case_id, case_nb,
  b->>'$.customerCaseAgent.recordId' AS sfdc_pnr_id,
  b->>'$.customerCaseAgent.createdbyUserId' AS pnr_crtd_by_usr_id,
  b->>'$.customerCaseAgent.recordLastUpdatedUtcTs' AS pnr_lst_mdfd_ts,
  b->>'$.bookingCaseId' AS pnr_sfdc_case_id,
  b->>'$.recordLocatorId' AS pnr_rec_locr_id
FROM b WHERE json_type(b) <> 'NULL'
