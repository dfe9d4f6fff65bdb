WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY sfdc_comp_typ_id
              ORDER BY comp_lst_mdfd_ts DESC, comp_stt_cd DESC NULLS LAST, comp_typ_ds DESC NULLS LAST, tkdc_nb DESC NULLS LAST) AS rn
  FROM compensation_history
)
SELECT sfdc_comp_typ_id, comp_typ_ds, comp_stt_cd,
  CASE
    WHEN comp_stt_cd = 'Completed' AND ((comp_typ_ds = 'Check' AND tkdc_nb IS NOT NULL)
         OR comp_typ_ds IN ('Gift Basket', 'Inflight Coupons', 'Sky Club Pass')) THEN 'FULFILLED'
    WHEN comp_stt_cd = 'Failed' AND comp_typ_ds IN ('Wire Transfer', 'Gift Basket', 'Refunds', 'Check', 'Inflight Coupons', 'Sky Club Pass') THEN 'REJECTED'
    WHEN comp_stt_cd = 'Void' AND comp_typ_ds IN ('Wire Transfer', 'Refunds', 'Check') THEN 'VOIDED'
    ELSE 'REQUESTED' END AS stt_typ_cd,
  comp_lst_mdfd_ts AS stt_ts
FROM r WHERE rn = 1
