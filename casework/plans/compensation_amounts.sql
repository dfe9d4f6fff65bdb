WITH d AS (SELECT DISTINCT * FROM compensation_history)
SELECT sfdc_comp_typ_id, comp_lst_mdfd_ts, comp_typ_ds,
  CASE
    WHEN comp_typ_ds = 'Inflight Coupons' THEN CAST(10 * coalesce(TRY_CAST(trim(qty_nb) AS BIGINT), 0) AS DECIMAL(18,2))
    WHEN comp_typ_ds = 'Sky Club Pass' THEN CAST(50 * coalesce(TRY_CAST(trim(qty_nb) AS BIGINT), 0) AS DECIMAL(18,2))
    WHEN comp_typ_ds = 'Gift Basket' THEN TRY_CAST(trim(gift_bskt_msg_txt) AS DECIMAL(18,2))
    ELSE comp_amt END AS amount,
  CASE
    WHEN comp_typ_ds IN ('Gift Basket', 'Delta Choices', 'Gift Card') THEN ''
    WHEN comp_typ_ds = 'International Payment' THEN 'USD'
    ELSE curr_cd_txt END AS currency,
  CASE WHEN trim(comp_typ_ds) = 'SkyMiles' OR comp_typ_ds = 'Flying Blue Miles' THEN sm_val_nb END AS miles
FROM d
