WITH d AS (SELECT DISTINCT * FROM booking_history),
c AS (SELECT *, upper(trim(pnr_rec_locr_id)) AS clean, coalesce(regexp_full_match(upper(trim(pnr_rec_locr_id)), '[A-Z0-9]{6}'), false) AS valid FROM d)
SELECT sfdc_pnr_id, sfdc_case_id, pnr_rec_locr_id AS raw_locator, CASE WHEN valid THEN clean END AS clean_locator, valid FROM c
