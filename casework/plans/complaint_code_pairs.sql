WITH c AS (
  SELECT DISTINCT sfdc_case_fdbk_id, upper(trim(code)) AS code
  FROM (SELECT sfdc_case_fdbk_id, unnest(complaintcodes) AS code FROM feedback_history)
  WHERE code IS NOT NULL AND upper(trim(code)) <> ''
), n AS (SELECT code, count(*) AS n FROM c GROUP BY code)
SELECT a.code AS code_a, b.code AS code_b, count(*) AS together,
       (SELECT n FROM n WHERE n.code = a.code) AS a_count, (SELECT n FROM n WHERE n.code = b.code) AS b_count
FROM c a JOIN c b ON a.sfdc_case_fdbk_id = b.sfdc_case_fdbk_id AND a.code < b.code
GROUP BY a.code, b.code
