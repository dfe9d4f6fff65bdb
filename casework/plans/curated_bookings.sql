WITH ob AS (SELECT * FROM {{objs}} o),
known AS (SELECT DISTINCT cu->>'$.customerAgent.recordId' AS acct FROM ob WHERE cu->>'$.customerAgent.recordId' IS NOT NULL),
base AS (
  SELECT doc_seq, elem_pos, cu->>'$.persistentCustomerId' AS pcid, cc->>'$.customerCaseAgent.recordId' AS case_id,
         CASE WHEN cc->>'$.caseNum' IS NULL THEN []
              ELSE list_transform(
                     list_filter(json_extract(cc, '$.customerCaseCompensation[*]'),
                                 lambda a: json_type(a) <> 'NULL' AND json_array_length(a->'$.compensationValue') > 0),
                     lambda a: a->>'$.compensationCustomerId') END AS recips,
         list_filter(json_extract(cc, '$.booking[*]'), lambda b: json_type(b) <> 'NULL') AS kids
  FROM ob
),
r AS (
  SELECT doc_seq, elem_pos, pcid, case_id, kids,
         unnest(CASE WHEN len(recips) > 0 THEN recips ELSE [NULL::VARCHAR] END) AS recipient
  FROM base
),
rk AS (
  SELECT r.*, known.acct AS sfdc_acct_id FROM r LEFT JOIN known ON r.recipient = known.acct
),
k AS (
  SELECT pcid, sfdc_acct_id, case_id, unnest(CASE WHEN len(kids) > 0 THEN kids ELSE [NULL::JSON] END) AS b FROM rk
),
f AS (
  SELECT DISTINCT pcid, sfdc_acct_id, case_id AS case_sfdc_case_id,
         b->>'$.customerCaseAgent.recordId' AS sfdc_pnr_id,
         b->>'$.customerCaseAgent.createdbyUserId' AS pnr_crtd_by_usr_id,
         b->>'$.customerCaseAgent.recordLastUpdatedUtcTs' AS pnr_lst_mdfd_ts,
         b->>'$.bookingCaseId' AS pnr_sfdc_case_id,
         b->>'$.recordLocatorId' AS pnr_rec_locr_id
  FROM k
)
SELECT case_sfdc_case_id || '|' || sfdc_pnr_id AS tbl_row_id, pcid, sfdc_acct_id, case_sfdc_case_id,
       sfdc_pnr_id, pnr_crtd_by_usr_id, pnr_lst_mdfd_ts, '' AS sfdc_pnr_nm, pnr_sfdc_case_id,
       '' AS pnr_lst_mdfd_usr_id, pnr_rec_locr_id, '' AS pnr_bkg_crtn_dt
FROM f
