WITH r AS (
  SELECT sfdc_comp_typ_id, comp_rsn_txt,
         row_number() OVER (PARTITION BY sfdc_comp_typ_id ORDER BY comp_lst_mdfd_ts DESC, comp_rsn_txt DESC NULLS LAST) AS rn,
         min(comp_crtd_ts) OVER (PARTITION BY sfdc_comp_typ_id) AS first_crtd
  FROM compensation_history
), c AS (
  SELECT CAST(date_trunc('month', timezone('UTC', first_crtd)) AS DATE) AS month, comp_rsn_txt AS reason, count(*) AS awards
  FROM r WHERE rn = 1 AND comp_rsn_txt IS NOT NULL GROUP BY 1, 2
), k AS (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY awards DESC, reason ASC) AS rank FROM c
)
SELECT month, CAST(rank AS INTEGER) AS rank, reason, awards FROM k WHERE rank <= 3
