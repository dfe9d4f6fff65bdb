WITH a AS (
  SELECT list_filter(json_extract(cu, '$.loyaltyMembers[*]'), lambda x: json_type(x) <> 'NULL')[1]->>'$.loyaltyMemberId' AS member_id,
         unnest(json_extract(cc, '$.customerCaseCompensation[*]')) AS a
  FROM {{objs}} o
),
r AS (
  SELECT DISTINCT a->>'$.customerCaseAgent.recordId' AS sfdc_comp_typ_id,
         a->>'$.compensationRecordTypeCode' AS comp_typ_ds, member_id
  FROM a WHERE json_type(a) <> 'NULL'
)
SELECT sfdc_comp_typ_id, comp_typ_ds, member_id,
  CASE WHEN trim(comp_typ_ds) = 'SkyMiles' AND trim(member_id) IS NOT NULL AND trim(member_id) <> 'null' THEN 'DL' ELSE '' END AS carrier_cd,
  CASE WHEN trim(comp_typ_ds) = 'SkyMiles' THEN member_id
       WHEN trim(comp_typ_ds) = 'Flying Blue Miles' THEN NULL
       ELSE '' END AS loyalty_acct_id
FROM r
