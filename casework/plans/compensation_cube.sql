WITH cur AS (
  SELECT *, row_number() OVER (PARTITION BY sfdc_comp_typ_id ORDER BY comp_lst_mdfd_ts DESC, comp_stt_cd DESC NULLS LAST) AS rn
  FROM compensation_history
), c AS (
  SELECT coalesce(comp_rsn_txt, '(none)') AS reason, coalesce(comp_typ_ds, '(none)') AS type,
         coalesce(upper(trim(curr_cd_txt)), '(none)') AS currency, comp_amt
  FROM cur WHERE rn = 1
)
SELECT reason, type, currency, count(*) AS awards, CAST(coalesce(sum(comp_amt), 0) AS DECIMAL(28,2)) AS total_amt
FROM c GROUP BY CUBE (reason, type, currency)
