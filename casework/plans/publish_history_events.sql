WITH latest AS (
  SELECT sfdc_comp_typ_id AS id, max(comp_lst_mdfd_ts) AS changed FROM compensation_history GROUP BY 1
), awards AS (
  SELECT id, changed, max(pcid) AS pcid, max(sfdc_case_id) AS case_id, max(case_nb) AS case_nb, max(comp_rsn_txt) AS reason,
         max(comp_typ_ds) AS kind, max(sm_val_nb) AS miles
  FROM latest JOIN compensation_history ON sfdc_comp_typ_id = id AND comp_lst_mdfd_ts = changed
  GROUP BY id, changed
), bookings AS (SELECT DISTINCT sfdc_case_id AS b_case, sfdc_pnr_id, pnr_rec_locr_id FROM booking_history)
SELECT 'CARE|' || id AS comp_evt_id, sfdc_pnr_id, pcid, case_nb AS chnl_case_nb,
  CASE
    WHEN reason = 'Customer Changes Seat' THEN 'Seat Issue'
    WHEN reason IN ('Meal Shortage', 'Lack of Special Meal') THEN 'Meal Service Issue'
    WHEN reason = 'Medical' THEN 'Medical Assist'
    WHEN reason = ' IFE issues < 20' THEN 'IFE Issue'
    WHEN reason = ' EU' THEN 'EU Regulation'
    WHEN reason = 'Israel ASL' THEN 'Israel Regulation'
    WHEN reason = 'Reimbursement' THEN 'Out of Pocket Expenses'
    WHEN reason = 'Employee Issue' THEN 'Employee Behavior'
    WHEN reason = 'ANAC Directive 141' THEN 'Brazil Regulation'
    WHEN reason = 'Chile Passenger Protection' THEN 'Chile Regulation'
    WHEN reason IN ('Care & Assistance Chile', 'Care & Assistance EU', 'Care & Assistance Israel') THEN replace(reason, '&', 'and')
    ELSE 'Goodwill Gesture' END AS comp_rsn_txt,
  CASE
    WHEN kind = 'ECV' THEN 'TCV'
    WHEN kind IN ('Cash', 'Check', 'International Payments') THEN 'Monetary'
    WHEN kind = 'Delta Choices' THEN 'Gift Card'
    WHEN kind = 'Inflight Coupons' THEN 'Drink Coupons'
    WHEN kind = 'Transportation Voucher' THEN 'Ground Transportation'
    WHEN kind = 'Food Voucher' THEN 'Meal Voucher'
    WHEN kind = 'Refunds' THEN 'Refund'
    WHEN kind = 'Gift Baskets' THEN 'Gift Basket'
    WHEN kind = 'SkyMiles' THEN 'Sky Miles'
    ELSE kind END AS comp_typ_cd,
  comp_stt_typ_cd, comp_stt_lts, comp_amt, comp_curr_cd,
  CASE WHEN trim(kind) = 'SkyMiles' OR kind = 'Flying Blue Miles' THEN miles END AS comp_mi_ct,
  pnr_rec_locr_id AS rec_locr_id, compensationflightlegs_str AS comp_flt_legs
FROM awards JOIN ({{award_settlement}}) settled ON sfdc_comp_typ_id = id
LEFT JOIN bookings ON b_case = case_id LEFT JOIN ({{rollup_flight_legs}}) legs ON fl_sfdc_case_id = case_id
