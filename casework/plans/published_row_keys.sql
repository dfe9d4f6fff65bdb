WITH a AS (
  SELECT cu->>'$.persistentCustomerId' AS pcid, cc->>'$.customerCaseAgent.recordId' AS case_sfdc_case_id,
         cc->>'$.caseCreatedDate' AS created,
         unnest(json_extract(cc, '$.customerCaseCompensation[*]')) AS a
  FROM {{objs}} o
),
r AS (
  SELECT pcid, case_sfdc_case_id, a->>'$.customerCaseAgent.recordId' AS sfdc_comp_typ_id,
         strftime({{utc:created}}, '%Y-%m-%dT%H:%M:%S.%gZ') AS created_iso
  FROM a WHERE json_type(a) <> 'NULL'
)
SELECT DISTINCT pcid, case_sfdc_case_id, sfdc_comp_typ_id,
       'CARE' || '|' || sfdc_comp_typ_id AS comp_evt_id,
       pcid || '|' || created_iso || '|' || 'CARE' || '|' || sfdc_comp_typ_id AS tbl_row_id
FROM r
