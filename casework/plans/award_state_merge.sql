WITH a AS (
  SELECT unnest(json_extract(cc, '$.customerCaseCompensation[*]')) AS a FROM {{objs}} o
), c AS (
  SELECT sfdc_comp_typ_id, comp_stt_cd, timezone('UTC', comp_lst_mdfd_ts) AS state_ts, 'history' AS source FROM compensation_history
  UNION ALL
  SELECT a->>'$.customerCaseAgent.recordId', a->>'$.statusCode',
         {{utc:(a->>'$.customerCaseAgent.recordLastUpdatedUtcTs')}}, 'file'
  FROM a WHERE json_type(a) <> 'NULL'
), r AS (
  SELECT *, row_number() OVER (PARTITION BY sfdc_comp_typ_id ORDER BY state_ts DESC, (source = 'file') DESC, comp_stt_cd DESC NULLS LAST) AS rn
  FROM c WHERE sfdc_comp_typ_id IS NOT NULL AND state_ts IS NOT NULL
)
SELECT sfdc_comp_typ_id, comp_stt_cd, timezone('UTC', state_ts) AS state_ts, source FROM r WHERE rn = 1
