WITH ob AS (SELECT * FROM {{objs}} o),
m AS (
  SELECT cu->>'$.persistentCustomerId' AS pcid, unnest(json_extract(cu, '$.loyaltyMembers[*]')) AS e FROM ob
),
mem AS (
  SELECT DISTINCT pcid, e->>'$.loyaltyMemberId' AS loyaltymemberid, e->>'$.carrierCode' AS carriercode
  FROM m WHERE pcid IS NOT NULL AND json_type(e) <> 'NULL'
),
owners AS (
  SELECT DISTINCT cu->>'$.persistentCustomerId' AS pcid FROM ob WHERE cu->>'$.persistentCustomerId' IS NOT NULL
)
SELECT pcid, loyaltymemberid, carriercode FROM mem
UNION ALL
SELECT pcid, '', '' FROM owners WHERE pcid NOT IN (SELECT pcid FROM mem)
