WITH v AS (
  SELECT cc->>'$.customerCaseAgent.recordId' AS case_id, doc_seq,
         {{utc:(cc->>'$.customerCaseAgent.recordLastUpdatedUtcTs')}} AS t
  FROM {{objs}} o
), v2 AS (SELECT * FROM v WHERE case_id IS NOT NULL AND t IS NOT NULL),
bad AS (
  SELECT DISTINCT a.case_id FROM v2 a JOIN v2 b ON a.case_id = b.case_id AND a.t > b.t AND a.doc_seq < b.doc_seq
)
SELECT bad.case_id AS case_sfdc_case_id,
       (SELECT min(doc_seq) FROM v2 WHERE v2.case_id = bad.case_id AND v2.t = (SELECT max(t) FROM v2 x WHERE x.case_id = bad.case_id)) AS newest_doc_seq,
       (SELECT max(doc_seq) FROM v2 WHERE v2.case_id = bad.case_id) AS last_arrived_doc_seq
FROM bad
