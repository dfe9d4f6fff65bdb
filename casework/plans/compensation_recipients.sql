WITH ob AS (SELECT * FROM {{objs}} o),
custs AS (
  SELECT DISTINCT cu->>'$.customerAgent.recordId' AS r_acct,
         cu->>'$.customerName.firstName' AS frst_nm,
         cu->>'$.customerName.lastName' AS lst_nm,
         cu->>'$.primaryEmailAdr' AS acct_email_adr
  FROM ob
),
a AS (
  SELECT cu->>'$.persistentCustomerId' AS pcid, cc->>'$.customerCaseAgent.recordId' AS case_sfdc_case_id,
         unnest(json_extract(cc, '$.customerCaseCompensation[*]')) AS a
  FROM ob
),
aw AS (
  SELECT DISTINCT pcid, case_sfdc_case_id, a->>'$.customerCaseAgent.recordId' AS sfdc_comp_typ_id,
         a->>'$.compensationCustomerId' AS comp_typ_acct_nb
  FROM a WHERE json_type(a) <> 'NULL'
)
SELECT DISTINCT aw.pcid, aw.case_sfdc_case_id, aw.sfdc_comp_typ_id, aw.comp_typ_acct_nb,
       custs.r_acct AS sfdc_acct_id, custs.frst_nm, custs.lst_nm, custs.acct_email_adr
FROM aw LEFT JOIN custs ON aw.comp_typ_acct_nb = custs.r_acct
