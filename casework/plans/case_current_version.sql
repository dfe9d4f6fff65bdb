WITH v AS (
  SELECT cc->>'$.customerCaseAgent.recordId' AS case_sfdc_case_id, doc_seq, CAST(elem_pos AS INTEGER) AS elem_pos,
         {{utc:(cc->>'$.customerCaseAgent.recordLastUpdatedUtcTs')}} AS version_ts,
         cc->>'$.caseStatusCode' AS case_stt_nm,
         CAST(len(list_filter(json_extract(cc, '$.customerCaseCompensation[*]'), lambda a: json_type(a) <> 'NULL')) AS INTEGER) AS award_count
  FROM {{objs}} o
  WHERE cc->>'$.customerCaseAgent.recordId' IS NOT NULL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY case_sfdc_case_id ORDER BY version_ts DESC NULLS LAST, doc_seq DESC, elem_pos ASC) AS rn,
         count(*) OVER (PARTITION BY case_sfdc_case_id) AS versions_seen
  FROM v
)
SELECT case_sfdc_case_id, doc_seq, elem_pos, timezone('UTC', version_ts) AS version_ts, case_stt_nm, award_count, versions_seen FROM r WHERE rn = 1
