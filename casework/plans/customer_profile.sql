WITH versions AS (
  SELECT cu->>'$.persistentCustomerId' AS pcid, cc->>'$.customerCaseAgent.recordId' AS case_id, doc_seq, elem_pos, cu,
         {{utc:cc->>'$.customerCaseAgent.recordLastUpdatedUtcTs'}} AS changed
  FROM {{objs}} o WHERE (cu->>'$.persistentCustomerId') IS NOT NULL
), newest AS (
  SELECT * FROM versions QUALIFY row_number() OVER (PARTITION BY pcid ORDER BY changed DESC NULLS LAST, doc_seq DESC, elem_pos) = 1
), members AS (SELECT pcid, unnest(json_extract(cu, '$.loyaltyMembers[*]'))->>'$.loyaltyMemberId' AS member FROM versions),
loyalty AS (SELECT pcid, list_sort(list(DISTINCT member)) AS loyalty_ids FROM members WHERE member IS NOT NULL GROUP BY pcid),
things AS (
  SELECT pcid, case_id, NULL AS award, NULL AS feedback FROM versions
  UNION ALL SELECT pcid, sfdc_case_id, sfdc_comp_typ_id, NULL FROM compensation_history
  UNION ALL SELECT pcid, sfdc_case_id, NULL, sfdc_case_fdbk_id FROM feedback_history
), counts AS (
  SELECT pcid, count(DISTINCT case_id) AS cases, count(DISTINCT award) AS awards, count(DISTINCT feedback) AS feedbacks
  FROM things WHERE pcid IS NOT NULL GROUP BY pcid
)
SELECT c.pcid, cu->>'$.customerAgent.recordId' AS sfdc_acct_id, cu->>'$.customerName.firstName' AS frst_nm, cu->>'$.customerName.lastName' AS lst_nm,
       lower(trim(cu->>'$.primaryEmailAdr')) AS email, coalesce(loyalty_ids, []) AS loyalty_ids, cases, awards, feedbacks
FROM counts c LEFT JOIN newest n ON n.pcid = c.pcid LEFT JOIN loyalty l ON l.pcid = c.pcid
