WITH v AS (
  SELECT cc->>'$.customerCaseAgent.recordId' AS case_sfdc_case_id, doc_seq, elem_pos,
         {{utc:(cc->>'$.customerCaseAgent.recordLastUpdatedUtcTs')}} AS version_ts,
         cc->>'$.caseStatusCode' AS case_stt_nm
  FROM {{objs}} o
  WHERE cc->>'$.customerCaseAgent.recordId' IS NOT NULL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY case_sfdc_case_id ORDER BY version_ts DESC NULLS LAST, doc_seq DESC, elem_pos ASC) AS rn
  FROM v
)
SELECT case_sfdc_case_id, doc_seq, timezone('UTC', version_ts) AS version_ts, case_stt_nm FROM r WHERE rn = 1
