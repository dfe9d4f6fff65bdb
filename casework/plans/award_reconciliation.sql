WITH h AS (
  SELECT sfdc_comp_typ_id, comp_stt_cd AS hist_status FROM (
    SELECT *, row_number() OVER (PARTITION BY sfdc_comp_typ_id ORDER BY comp_lst_mdfd_ts DESC, comp_stt_cd DESC NULLS LAST) AS rn
    FROM compensation_history) WHERE rn = 1
), a AS (
  SELECT doc_seq, unnest(json_extract(cc, '$.customerCaseCompensation[*]')) AS a FROM {{objs}} o
), fa AS (
  SELECT a->>'$.customerCaseAgent.recordId' AS sfdc_comp_typ_id, a->>'$.statusCode' AS s, doc_seq,
         {{utc:(a->>'$.customerCaseAgent.recordLastUpdatedUtcTs')}} AS t
  FROM a WHERE json_type(a) <> 'NULL'
), f AS (
  SELECT sfdc_comp_typ_id, s AS file_status FROM (
    SELECT *, row_number() OVER (PARTITION BY sfdc_comp_typ_id ORDER BY t DESC NULLS LAST, doc_seq DESC, s DESC NULLS LAST) AS rn
    FROM fa WHERE sfdc_comp_typ_id IS NOT NULL) WHERE rn = 1
), j AS (
  SELECT coalesce(h.sfdc_comp_typ_id, f.sfdc_comp_typ_id) AS sfdc_comp_typ_id, h.hist_status, f.file_status,
         h.sfdc_comp_typ_id IS NOT NULL AS in_h, f.sfdc_comp_typ_id IS NOT NULL AS in_f
  FROM h FULL OUTER JOIN f ON h.sfdc_comp_typ_id = f.sfdc_comp_typ_id
)
SELECT sfdc_comp_typ_id, hist_status, file_status,
  CASE WHEN NOT in_f THEN 'only_history' WHEN NOT in_h THEN 'only_files' ELSE 'status_differs' END AS finding
FROM j
WHERE NOT in_f OR NOT in_h OR upper(trim(hist_status)) IS DISTINCT FROM upper(trim(file_status))
