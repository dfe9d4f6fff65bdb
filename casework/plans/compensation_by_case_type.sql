WITH cv AS (
  SELECT cc->>'$.customerCaseAgent.recordId' AS case_id, doc_seq, elem_pos,
         {{utc:(cc->>'$.customerCaseAgent.recordLastUpdatedUtcTs')}} AS version_ts,
         cc->>'$.caseTypeDesc' AS case_typ_nm
  FROM {{objs}} o
  WHERE cc->>'$.customerCaseAgent.recordId' IS NOT NULL
), cur_case AS (
  SELECT case_id, case_typ_nm FROM (
    SELECT *, row_number() OVER (PARTITION BY case_id ORDER BY version_ts DESC NULLS LAST, doc_seq DESC, elem_pos ASC) AS rn FROM cv
  ) WHERE rn = 1
), aw AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY sfdc_comp_typ_id ORDER BY comp_lst_mdfd_ts DESC, comp_stt_cd DESC NULLS LAST,
                                 sfdc_case_id DESC NULLS LAST, curr_cd_txt DESC NULLS LAST, comp_amt DESC NULLS LAST) AS rn
    FROM compensation_history
  ) WHERE rn = 1
), j AS (
  SELECT CASE WHEN c.case_id IS NULL THEN '(unknown)' ELSE coalesce(c.case_typ_nm, '(none)') END AS case_typ_nm,
         coalesce(upper(trim(aw.curr_cd_txt)), '(none)') AS currency,
         coalesce(upper(trim(aw.comp_stt_cd)) = 'COMPLETED', false) AS paid, aw.comp_amt
  FROM aw LEFT JOIN cur_case c ON aw.sfdc_case_id = c.case_id
)
SELECT case_typ_nm, currency, count(*) AS awards, count(*) FILTER (WHERE paid) AS paid_awards,
       CAST(coalesce(sum(comp_amt) FILTER (WHERE paid), 0) AS DECIMAL(28,2)) AS paid_amt,
       CAST(coalesce(sum(comp_amt), 0) AS DECIMAL(28,2)) AS total_amt
FROM j GROUP BY case_typ_nm, currency
