WITH versions AS (
  SELECT cu->>'$.customerAgent.recordId' AS account, {{utc:cc->>'$.customerCaseAgent.recordLastUpdatedUtcTs'}} AS valid_from,
         doc_seq, elem_pos, cu
  FROM {{objs}} o
), kept AS (
  SELECT * FROM versions WHERE account IS NOT NULL AND valid_from IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY account, valid_from ORDER BY doc_seq DESC, elem_pos) = 1
), spans AS (
  SELECT *, lead(valid_from) OVER (PARTITION BY account ORDER BY valid_from) AS valid_to FROM kept
), latest AS (
  SELECT sfdc_comp_typ_id, max(comp_lst_mdfd_ts) AS changed, min(comp_crtd_ts) AS awarded_ts
  FROM compensation_history GROUP BY sfdc_comp_typ_id
), awards AS (
  SELECT l.sfdc_comp_typ_id, max(h.comp_typ_acct_nb) AS comp_typ_acct_nb, l.awarded_ts
  FROM latest l JOIN compensation_history h ON h.sfdc_comp_typ_id = l.sfdc_comp_typ_id AND h.comp_lst_mdfd_ts = l.changed
  GROUP BY l.sfdc_comp_typ_id, l.awarded_ts
)
SELECT a.sfdc_comp_typ_id, a.comp_typ_acct_nb, a.awarded_ts, timezone('UTC', s.valid_from) AS valid_from,
       s.cu->>'$.persistentCustomerId' AS pcid,
       s.cu->>'$.customerName.firstName' AS frst_nm,
       s.cu->>'$.customerName.lastName' AS lst_nm,
       s.cu->>'$.primaryEmailAdr' AS acct_email_adr,
       s.cu->>'$.primaryPhoneNum' AS ph_nb,
       s.cu->>'$.fraud' AS frd_ind,
       s.cu->>'$.excessiveCompensation' AS excsv_comp_ind
FROM awards a LEFT JOIN spans s
  ON s.account = a.comp_typ_acct_nb AND timezone('UTC', s.valid_from) <= a.awarded_ts
 AND (s.valid_to IS NULL OR a.awarded_ts < timezone('UTC', s.valid_to))
