SELECT comp_rsn_txt,
  CASE
    WHEN comp_rsn_txt IN ('Goodwill Gesture', 'Customer Inconvenience', 'Fulfillment', 'FPOC Res', 'FPOC ACS') THEN 'Goodwill Gesture'
    WHEN comp_rsn_txt = 'Customer Changes Seat' THEN 'Seat Issue'
    WHEN comp_rsn_txt IN ('Meal Shortage', 'Lack of Special Meal') THEN 'Meal Service Issue'
    WHEN comp_rsn_txt = 'Medical' THEN 'Medical Assist'
    WHEN comp_rsn_txt = ' IFE issues < 20' THEN 'IFE Issue'
    WHEN comp_rsn_txt = ' EU' THEN 'EU Regulation'
    WHEN comp_rsn_txt = 'Israel ASL' THEN 'Israel Regulation'
    WHEN comp_rsn_txt = 'Reimbursement' THEN 'Out of Pocket Expenses'
    WHEN comp_rsn_txt = 'Employee Issue' THEN 'Employee Behavior'
    WHEN comp_rsn_txt = 'ANAC Directive 141' THEN 'Brazil Regulation'
    WHEN comp_rsn_txt = 'Chile Passenger Protection' THEN 'Chile Regulation'
    WHEN comp_rsn_txt = 'Care & Assistance Chile' THEN 'Care and Assistance Chile'
    WHEN comp_rsn_txt = 'Care & Assistance EU' THEN 'Care and Assistance EU'
    WHEN comp_rsn_txt = 'Care & Assistance Israel' THEN 'Care and Assistance Israel'
    ELSE 'Goodwill Gesture' END AS category,
  count(DISTINCT sfdc_comp_typ_id) AS award_count
FROM compensation_history
GROUP BY comp_rsn_txt
