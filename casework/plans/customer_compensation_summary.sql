WITH cur AS (
  SELECT *, row_number() OVER (PARTITION BY sfdc_comp_typ_id ORDER BY comp_lst_mdfd_ts DESC, comp_stt_cd DESC NULLS LAST) AS rn
  FROM compensation_history
), c AS (
  SELECT pcid, coalesce(upper(trim(curr_cd_txt)), '(none)') AS currency, sfdc_case_id,
         coalesce(upper(trim(comp_stt_cd)) = 'COMPLETED', false) AS paid, comp_amt, sm_val_nb
  FROM cur WHERE rn = 1 AND pcid IS NOT NULL
)
SELECT pcid, currency, count(DISTINCT sfdc_case_id) AS cases, count(*) AS awards,
       count(*) FILTER (WHERE paid) AS paid_awards,
       CAST(coalesce(sum(comp_amt) FILTER (WHERE paid), 0) AS DECIMAL(28,2)) AS paid_amt,
       CAST(coalesce(sum(sm_val_nb) FILTER (WHERE paid), 0) AS BIGINT) AS paid_miles
FROM c GROUP BY pcid, currency
