WITH cur AS (
  SELECT *, row_number() OVER (PARTITION BY sfdc_comp_typ_id ORDER BY comp_lst_mdfd_ts DESC, comp_stt_cd DESC NULLS LAST) AS rn,
         min(comp_crtd_ts) OVER (PARTITION BY sfdc_comp_typ_id) AS first_crtd
  FROM compensation_history
), c AS (
  SELECT CAST(date_trunc('month', timezone('UTC', first_crtd)) AS DATE) AS month,
    coalesce(CASE
      WHEN comp_typ_ds = 'ECV' THEN 'TCV'
      WHEN comp_typ_ds IN ('Cash', 'Check', 'International Payments') THEN 'Monetary'
      WHEN comp_typ_ds IN ('Delta Choices', 'Gift Card') THEN 'Gift Card'
      WHEN comp_typ_ds = 'Inflight Coupons' THEN 'Drink Coupons'
      WHEN comp_typ_ds = 'Transportation Voucher' THEN 'Ground Transportation'
      WHEN comp_typ_ds = 'Food Voucher' THEN 'Meal Voucher'
      WHEN comp_typ_ds = 'Refunds' THEN 'Refund'
      WHEN comp_typ_ds = 'Gift Baskets' THEN 'Gift Basket'
      WHEN comp_typ_ds = 'SkyMiles' THEN 'Sky Miles'
      ELSE comp_typ_ds END, '(none)') AS comp_typ_cd,
    coalesce(upper(trim(curr_cd_txt)), '(none)') AS currency, comp_amt, sm_val_nb
  FROM cur WHERE rn = 1
)
SELECT month, comp_typ_cd, currency, count(*) AS awards,
       CAST(sum(comp_amt) AS DECIMAL(28,2)) AS total_amt, CAST(sum(sm_val_nb) AS BIGINT) AS total_miles
FROM c GROUP BY month, comp_typ_cd, currency
