WITH latest AS (
  SELECT sfdc_comp_typ_id AS id, max(comp_lst_mdfd_ts) AS changed FROM compensation_history GROUP BY 1
), awards AS (
  SELECT id, changed, max(comp_typ_ds) AS kind, max(comp_stt_cd) AS status, max(comp_amt) AS amount, max(curr_cd_txt) AS currency,
         max(qty_nb) AS quantity, max(tkdc_nb) AS document, max(gift_bskt_msg_txt) AS gift
  FROM latest JOIN compensation_history ON sfdc_comp_typ_id = id AND comp_lst_mdfd_ts = changed
  GROUP BY id, changed
), own AS (
  SELECT sfdc_comp_typ_id AS o_id,
         arg_max(comp_stt_typ_cd, override_id) FILTER (WHERE comp_stt_typ_cd IS NOT NULL) AS own_status,
         arg_max(comp_stt_lts, override_id) FILTER (WHERE comp_stt_lts IS NOT NULL) AS own_time,
         arg_max(comp_curr_cd, override_id) FILTER (WHERE comp_curr_cd IS NOT NULL) AS own_currency,
         arg_max(qty_nb, override_id) FILTER (WHERE qty_nb IS NOT NULL) AS own_quantity,
         arg_max(fb_nb, override_id) FILTER (WHERE fb_nb IS NOT NULL) AS own_account
  FROM award_overrides GROUP BY 1
), counted AS (SELECT *, trim(coalesce(own_quantity, quantity)) AS units FROM awards LEFT JOIN own ON o_id = id)
SELECT id AS sfdc_comp_typ_id,
  CASE
    WHEN own_status IS NOT NULL THEN own_status
    WHEN status = 'Completed' AND (kind IN ('Gift Basket', 'Inflight Coupons', 'Sky Club Pass') OR (kind = 'Check' AND document IS NOT NULL)) THEN 'FULFILLED'
    WHEN status = 'Failed' AND kind IN ('Wire Transfer', 'Gift Basket', 'Refunds', 'Check', 'Inflight Coupons', 'Sky Club Pass') THEN 'REJECTED'
    WHEN status = 'Void' AND kind IN ('Wire Transfer', 'Refunds', 'Check') THEN 'VOIDED'
    ELSE 'REQUESTED' END AS comp_stt_typ_cd,
  coalesce(own_time, changed) AS comp_stt_lts,
  CASE
    WHEN kind IN ('Inflight Coupons', 'Sky Club Pass')
      THEN CASE WHEN regexp_full_match(units, '[0-9]+') THEN CAST(units AS DECIMAL(18,2)) ELSE 0 END * CASE kind WHEN 'Sky Club Pass' THEN 50 ELSE 10 END
    WHEN kind = 'Gift Basket' THEN TRY_CAST(trim(gift) AS DECIMAL(18,2))
    ELSE amount END AS comp_amt,
  CASE
    WHEN own_currency IS NOT NULL THEN own_currency
    WHEN kind IN ('Gift Basket', 'Delta Choices', 'Gift Card') THEN ''
    WHEN kind = 'International Payment' THEN 'USD'
    ELSE currency END AS comp_curr_cd,
  CASE WHEN kind = 'Flying Blue Miles' THEN own_account END AS loyalty_acct_id
FROM counted
