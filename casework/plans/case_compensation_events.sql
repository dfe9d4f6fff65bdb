WITH ob AS (SELECT * FROM {{objs}} o),
keys AS (
  SELECT DISTINCT cc->>'$.customerCaseAgent.recordId' AS case_sfdc_case_id, cc->>'$.caseNum' AS case_nb FROM ob
),
a AS (
  SELECT cc->>'$.customerCaseAgent.recordId' AS case_sfdc_case_id, cc->>'$.caseNum' AS case_nb,
         unnest(json_extract(cc, '$.customerCaseCompensation[*]')) AS a
  FROM ob
),
v AS (
  SELECT *, unnest(json_extract(a, '$.compensationValue[*]')) AS v FROM a WHERE json_type(a) <> 'NULL'
),
vals AS (
  SELECT DISTINCT case_sfdc_case_id, case_nb,
         a->>'$.customerCaseAgent.recordId' AS sfdc_comp_typ_id,
         a->>'$.compensationRecordTypeCode' AS t,
         a->>'$.statusCode' AS s,
         a->>'$.documentNum' AS doc,
         a->>'$.giftBasketMessageText' AS gift,
         CAST(v->>'$.compensationAmt.currencyAmt' AS DECIMAL(18,2)) AS raw_amt,
         v->>'$.compensationAmt.currencyCode' AS raw_curr
  FROM v
),
j AS (
  SELECT k.case_sfdc_case_id, k.case_nb, vals.sfdc_comp_typ_id, vals.t, vals.s, vals.doc, vals.gift, vals.raw_amt, vals.raw_curr
  FROM keys k LEFT JOIN vals ON k.case_sfdc_case_id = vals.case_sfdc_case_id AND k.case_nb = vals.case_nb
)
SELECT DISTINCT
  case_sfdc_case_id, case_nb, sfdc_comp_typ_id, t AS comp_typ_ds, s AS comp_stt_cd, raw_amt, raw_curr,
  CASE
    WHEN t = 'ECV' THEN 'TCV'
    WHEN t IN ('Cash', 'Check', 'International Payments') THEN 'Monetary'
    WHEN t IN ('Delta Choices', 'Gift Card') THEN 'Gift Card'
    WHEN t = 'Inflight Coupons' THEN 'Drink Coupons'
    WHEN t = 'Transportation Voucher' THEN 'Ground Transportation'
    WHEN t = 'Food Voucher' THEN 'Meal Voucher'
    WHEN t = 'Refunds' THEN 'Refund'
    WHEN t = 'Gift Baskets' THEN 'Gift Basket'
    WHEN t = 'SkyMiles' THEN 'Sky Miles'
    ELSE t END AS comp_typ_cd,
  CASE
    WHEN s = 'Completed' AND ((t = 'Check' AND doc IS NOT NULL) OR t IN ('Gift Basket', 'Inflight Coupons', 'Sky Club Pass')) THEN 'FULFILLED'
    WHEN s = 'Failed' AND t IN ('Wire Transfer', 'Gift Basket', 'Refunds', 'Check', 'Inflight Coupons', 'Sky Club Pass') THEN 'REJECTED'
    WHEN s = 'Void' AND t IN ('Wire Transfer', 'Refunds', 'Check') THEN 'VOIDED'
    ELSE 'REQUESTED' END AS comp_stt_typ_cd,
  CASE
    WHEN t IN ('Inflight Coupons', 'Sky Club Pass') THEN CAST(0 AS DECIMAL(18,2))
    WHEN t = 'Gift Basket' THEN TRY_CAST(trim(gift) AS DECIMAL(18,2))
    ELSE raw_amt END AS comp_amt,
  CASE
    WHEN t IN ('Gift Basket', 'Delta Choices', 'Gift Card') THEN ''
    WHEN t = 'International Payment' THEN 'USD'
    ELSE raw_curr END AS comp_curr_cd
FROM j
