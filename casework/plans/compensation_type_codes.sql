SELECT comp_typ_ds,
  CASE
    WHEN comp_typ_ds = 'ECV' THEN 'TCV'
    WHEN comp_typ_ds IN ('Cash', 'Check', 'International Payments') THEN 'Monetary'
    WHEN comp_typ_ds IN ('Delta Choices', 'Gift Card') THEN 'Gift Card'
    WHEN comp_typ_ds = 'Inflight Coupons' THEN 'Drink Coupons'
    WHEN comp_typ_ds = 'Transportation Voucher' THEN 'Ground Transportation'
    WHEN comp_typ_ds = 'Food Voucher' THEN 'Meal Voucher'
    WHEN comp_typ_ds = 'Refunds' THEN 'Refund'
    WHEN comp_typ_ds = 'Gift Baskets' THEN 'Gift Basket'
    WHEN comp_typ_ds = 'SkyMiles' THEN 'Sky Miles'
    ELSE comp_typ_ds END AS comp_typ_cd,
  count(*) AS version_rows
FROM compensation_history
GROUP BY comp_typ_ds
